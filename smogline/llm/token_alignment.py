"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into consecutive tokens. For each token of one
side, ``merge_asof`` finds the other side's token that covers its first byte; both
directions together give every overlapping pair. Where both sides end a token at
the same byte, a group of tokens closes that stand for the same bytes.

Counts over all documents then tell which tokens usually go together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from smogline.sources.tables import read_table

from .bpe import byte_symbols
from .tables import free_name, stored
from .token_counts import PATTERN

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Text that is aligned in one go.
BATCH_CHARS = 500_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
#: A pair of ids is one number: the first id times this, plus the second.
PAIR_BASE = 2 ** 20
#: Id pairs whose counts are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


class ByteLevelTokens:
    """A byte-level vocabulary file of the ``tokenizers`` library, whose merges are in the order of their ids.

    Read by ``tiktoken``, which gives the same ids several times faster. Special
    tokens in texts are plain text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in settings["model"]["vocab"].items()
                 if token not in special}
        self.bytes = [b""] * (max(*ranks.values(), *special.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A ``sentencepiece`` vocabulary with byte fallback, which puts a blank before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(self.processor.id_to_piece(i)[3:-1], 16)]) if self.processor.is_byte(i)
                      else self.processor.id_to_piece(i).replace("▁", " ").encode()
                      for i in range(self.processor.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class Side:
    """The tokens of one tokenizer for a batch of texts, laid out one after the other."""

    def __init__(self, ids: list[list[int]], table: list[bytes], sizes: np.ndarray):
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.counts = counts
        self.ids = np.concatenate([np.asarray(i, np.int64) for i in ids] or [np.zeros(0, np.int64)])
        self.doc = np.repeat(np.arange(len(ids)), counts)
        self.end = np.cumsum(sizes[self.ids])
        self.start = self.end - sizes[self.ids]

    def tokens(self) -> pd.DataFrame:
        return pd.DataFrame({"at": self.start, "doc": self.doc, "token": np.arange(len(self.ids))})


class Aligner:
    def __init__(self, byte_level_path: str, piece_path: str):
        self.sides = ByteLevelTokens(byte_level_path), PieceTokens(piece_path)
        self.sizes = [np.fromiter(map(len, s.bytes), np.int64, len(s.bytes)) for s in self.sides]
        self.names = [[np.array([f"{i}{mark}" for i in range(len(s.bytes))], object) for mark in (",", last)]
                      for s, last in zip(self.sides, "|;")]

    def encode(self, texts: list[str | None]) -> list[Side]:
        """Both sides' tokens; none for texts that either side doesn't give back byte by byte."""
        full = [t for t in texts if t]
        ids = [side.encode(full) for side in self.sides]
        pairs = iter(zip(full, *ids))
        result: tuple[list, list] = ([], [])
        for text in texts:
            same = [[], []]
            if text:
                _, *both = next(pairs)
                raw = (" " + text).encode()
                if all(b"".join(map(side.bytes.__getitem__, i)) == raw for side, i in zip(self.sides, both)):
                    same = both
            for out, i in zip(result, same):
                out.append(i)
        return [Side(i, side.bytes, sizes) for i, side, sizes in zip(result, self.sides, self.sizes)]

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` for a batch of texts."""
        a, b = self.encode(texts)
        left, right = a.tokens(), b.tokens()
        covering = pd.merge_asof(left, right, on="at", by="doc", suffixes=("_a", "_b"))
        covered = pd.merge_asof(right, left, on="at", by="doc", suffixes=("_b", "_a"))
        # Tokens that start together are found from both directions.
        covered = covered[a.start[covered["token_a"]] < b.start[covered["token_b"]]]
        of_a = np.concatenate((covering["token_a"], covered["token_a"]))
        of_b = np.concatenate((covering["token_b"], covered["token_b"]))
        links = np.sort(a.doc[of_a] << 40 | a.ids[of_a] * PAIR_BASE + b.ids[of_b])
        first = np.flatnonzero(np.diff(links, prepend=-1))
        times = np.diff(np.append(first, len(links)))
        pair_doc = links[first] >> 40

        closes = np.intersect1d(a.end, b.end, assume_unique=True)
        group_a, group_b = np.searchsorted(closes, a.end), np.searchsorted(closes, b.end)
        groups = np.bincount(a.doc[np.isin(a.end, closes, assume_unique=True)], minlength=len(texts))
        # Each group lists its tokens of the first side, then those of the second.
        place_a = np.arange(len(a.ids)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, "right")
        names = np.empty(len(a.ids) + len(b.ids), object)
        for side, place, group, (inner, last) in zip((a, b), (place_a, place_b), (group_a, group_b), self.names):
            closing = np.diff(group, append=-1) != 0
            names[place] = np.where(closing, last[side.ids], inner[side.ids])
        cuts = np.append(0, np.cumsum(a.counts + b.counts)).tolist()
        names = names.tolist()
        offsets = np.searchsorted(pair_doc, np.arange(len(texts) + 1)).astype(np.int32)
        counts = a.counts, b.counts, groups, np.bincount(a.doc[of_a], minlength=len(texts))
        return [*(pa.array(c, pa.int64()) for c in counts),
                pa.array(["".join(names[i:j])[:-1] for i, j in zip(cuts, cuts[1:])], pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(links[first] & (2 ** 40 - 1))),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))]


_loaded: dict[tuple[str, str], Aligner] = {}


def aligner(*paths: str) -> Aligner:
    if paths not in _loaded:
        _loaded[paths] = Aligner(*paths)
    return _loaded[paths]


def aligned_tokens(documents: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None,
                   text_column: str = "text") -> DataFrame:
    """The documents with the alignment of their tokens in place of their text.

    New columns are the tokens of each side (``n_a``, ``n_b``), the ``groups`` as
    text (``a1,a2|b1;a3|b2,b3``) and their number ``n_groups``, the number of
    overlapping pairs ``n_links``, and the distinct ``pairs`` of ids (the first id
    times 2**20 plus the second) with the ``times`` they occur. A text that is null
    or empty, or that a tokenizer doesn't reproduce byte by byte, has no tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = (byte_level_path or os.path.join(folder, BYTE_LEVEL_FILE), piece_path or os.path.join(folder, PIECE_FILE))
    added = StructType.fromDDL(ALIGNED)
    others = [c for c in documents.columns if c != text_column and c not in added.names]
    schema = StructType([*documents.select(*others).schema, *added])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes, dtype=np.int64) // BATCH_CHARS
            cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group)).tolist()
            for start, stop in zip(cuts, cuts[1:]):
                text, *kept = batch.slice(start, stop - start).columns
                columns = kept + aligner(*paths).align(text.to_pylist())
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return documents.select(text_column, *others).mapInArrow(align, schema)


def with_pair_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add to stored rows of ``pairs`` and ``times`` how common their pairs are in the whole table.

    A pair's count is the number of rows that hold it. ``count_sum`` adds the
    counts over all links of a row; ``n_best`` is the number of links whose count
    is the highest of their first id. Both are 0 for rows without links.
    """
    row = free_name(aligned, "aligned_row")
    rows = stored(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned-tokens")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy(F.expr(f"pair div {PAIR_BASE}").alias("first")).agg(F.max("n").alias("most"))
    counts = stored(counts.withColumn("first", F.expr(f"pair div {PAIR_BASE}")).join(highest, "first").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")
    known = F.broadcast(counts) if counts.count() <= broadcast_pairs else counts
    links = rows.select(row, F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("time"))))
    links = links.toDF(row, "pair", "time")
    sums = links.join(known, "pair").groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("time")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("time")).alias("count_sum"))
    return rows.join(sums, row, "left").drop(row).fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers' tokens line up in every text of ``documents``."""
    aligned = aligned_tokens(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
