"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint sums its word shingles' hashes bit by bit; documents
whose fingerprints differ in few bits are near copies. Pairs are found without
comparing all fingerprints, by the pigeonring principle: cut the 64 bits into a
ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits,
then from some segment on, the first segment has no difference, the first two
have at most one and the first three at most two. The index holds, for each
ring start, the bits that such a chain must leave equal; only fingerprints that
meet there are compared, first along the chain and then in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from smogline.sources.tables import read_table

from .components import connected_components
from .tables import free_name, stored, with_row_ids

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints of one index key that are compared in one go; larger keys are cut into blocks.
BLOCK = 20_000
#: Runs of an index key up to this length are compared pair by pair, longer ones by search.
SHORT_RUN = 12


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a null text or one without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit
    is set if more than half of the shingles' hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[shingle_words - 1:] if len(words) > shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts.tolist(), ends.tolist())),
                         np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded scratch for very long texts
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return documents.select(F.col(id_column).alias("doc_id"),
                            simhash(F.col(text_column).cast("binary")).alias("bits"))


def _mask(start: int, width: int) -> int:
    return sum(1 << (63 - bit) for bit in range(start, start + width))


def ring_keys(max_distance: int) -> list[tuple[int, int, int]]:
    """``(equal bits, second segment, second and third segment)`` masks of the index.

    The chain allows one difference in the second segment and two in the second
    and third together. Halving both, two of the four halves must be equal, and
    they are never both in the third segment alone.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    count = max_distance + 1
    edges = [64 * i // count for i in range(count + 1)]
    segments = [(edges[i], edges[i + 1] - edges[i]) for i in range(count)]
    keys = []
    for i in range(count):
        first = _mask(*segments[i])
        if count < 3:
            keys.append((first, (1 << 64) - 1, (1 << 64) - 1))
            continue
        (s2, w2), (s3, w3) = segments[(i + 1) % count], segments[(i + 2) % count]
        second, third = _mask(s2, w2), _mask(s3, w3)
        a2, a3 = _mask(s2, w2 // 2), _mask(s3, w3 // 2)
        b2, b3 = second ^ a2, third ^ a3
        keys += [(first | equal, second, second | third)
                 for equal in (a2 | b2, a2 | a3, a2 | b3, b2 | a3, b2 | b3)]
    return keys


def _close(a: np.ndarray, b: np.ndarray, second, chain, max_distance: int) -> np.ndarray:
    """Which fingerprints differ by at most ``max_distance`` bits, chains first."""
    differing = a ^ b
    if max_distance < 2:
        return np.bitwise_count(differing) <= max_distance
    found = (np.bitwise_count(differing & second) <= 1) & (np.bitwise_count(differing & chain) <= 2)
    found[found] = np.bitwise_count(differing[found]) <= max_distance
    return found


def _spanning_links(bits: np.ndarray, nodes: np.ndarray, second, chain,
                    max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all close pairs of a run connect, one fewer than nodes at most."""
    left, right = [], []
    while len(bits):
        queue = [(bits[0], nodes[0])]
        bits, nodes = bits[1:], nodes[1:]
        while queue and len(bits):
            own, node = queue.pop()
            near = _close(bits, own, second, chain, max_distance)
            if near.any():
                queue += zip(bits[near], nodes[near])
                right.append(nodes[near])
                left.append(np.full(len(right[-1]), node))
                bits, nodes = bits[~near], nodes[~near]
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _links_of_runs(table: pd.DataFrame, masks: np.ndarray, max_distance: int) -> pd.DataFrame:
    """Links inside each run of equal index keys; ``table`` is sorted by key."""
    bits, nodes = table["bits"].to_numpy().view(np.uint64), table["node"].to_numpy()
    way = table["way"].to_numpy()
    key = bits & masks[way, 0]
    change = np.flatnonzero((way[1:] != way[:-1]) | (key[1:] != key[:-1])
                            | (table["block"].to_numpy()[1:] != table["block"].to_numpy()[:-1])) + 1
    starts = np.concatenate(([0], change))
    lengths = np.diff(np.concatenate((starts, [len(table)])))
    left, right = [], []
    run_end = np.repeat(starts + lengths, lengths)
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for gap in range(1, SHORT_RUN):
        at = np.flatnonzero(short & (np.arange(len(table)) + gap < run_end))
        if not len(at):
            break
        near = at[_close(bits[at], bits[at + gap], masks[way[at], 1], masks[way[at], 2], max_distance)]
        left.append(nodes[near])
        right.append(nodes[near + gap])
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        run = slice(start, start + length)
        a, b = _spanning_links(bits[run], nodes[run], *masks[way[start], 1:], max_distance)
        left.append(a)
        right.append(b)
    empty = np.empty(0, np.int64)
    return pd.DataFrame({"a": np.concatenate([empty, *left]), "b": np.concatenate([empty, *right])})


def near_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """``(a, b)`` links that join all of ``nodes(node, bits)`` within ``max_distance`` bits.

    ``bits`` must be distinct. The links connect exactly the nodes that all close
    pairs would connect; a dense group yields a spanning tree instead of every
    pair. An index key with more than ``block`` fingerprints is cut into blocks,
    and each two blocks meet in a task of their own.
    """
    ways = ring_keys(max_distance)
    masks = np.array(ways, np.uint64)
    signed = [int(m) for m in masks[:, 0].view(np.int64)]
    rows = nodes.select("node", "bits", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("way", "mask"))
    rows = rows.select("node", "bits", "way", F.col("bits").bitwiseAND(F.col("mask")).alias("key"))
    crowded = stored(rows.groupBy("way", "key").agg(F.count("*").alias("size")).where(F.col("size") > block)
                     .select("way", "key", F.ceil(F.col("size") * 2 / block).cast("int").alias("parts")), "crowded")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # Blocks i and j share the group (i, j); a single block is the group (i, i).
    split = rows.join(crowded, ["way", "key"]).select("node", "bits", "way", "key", "parts", own.alias("own"),
                                                      other.alias("other"))
    split = split.select("node", "bits", "way", "key",
                         (F.least("own", "other") * F.col("parts") + F.greatest("own", "other") + 1)
                         .cast("long").alias("block"))
    whole = rows.join(crowded, ["way", "key"], "left_anti").withColumn("block", F.lit(0).cast("long"))
    runs = whole.unionByName(split)
    count = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = runs.repartition(count, "way", "key", "block").sortWithinPartitions("way", "key", "block")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last run may go on in the next batch.
            last = (batch[["way", "key", "block"]] == batch[["way", "key", "block"]].iloc[-1]).all(axis=1)
            rest = batch[last].reset_index(drop=True)
            if not last.all():
                yield _links_of_runs(batch[~last], masks, max_distance)
        if rest is not None and len(rest):
            yield _links_of_runs(rest, masks, max_distance)

    return runs.mapInPandas(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over links. A null or
    empty text has fingerprint zero and is linked like any other. A repeated id
    gives a row for each of its rows; no documents give no rows.
    """
    prints = stored(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null")
    nodes = stored(nodes, "distinct-fingerprints")
    groups = connected_components(near_links(nodes, max_distance))
    labels = nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with the smallest id of their near-duplicate group, all columns kept.

    Where ids repeat or are missing, the first row of each group stays instead.
    """
    rows, row_id = with_row_ids(documents, id_column)
    groups = near_duplicate_groups(rows, row_id, text_column, shingle_words, max_distance)
    dropped = stored(groups.where("doc_id <> component_id").select("doc_id"), "near-copies")
    name = free_name(rows, "near_copy_id")
    kept = rows.join(dropped.withColumnRenamed("doc_id", name), rows[row_id] == F.col(name), "left_anti")
    return kept.select(*documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
