"""Cuts out passages that an earlier document holds already, byte by byte.

A passage is any string of 50 bytes. Comparing all of them would shuffle every
text 50 times over, so neighbouring passages travel together: each passage is
filed under its anchor, the 12-byte string inside it with the smallest hash, and
a run of passages with one anchor is one piece of text. Equal passages have equal
anchors, so they meet in one bucket.

A bucket keeps a family of suffix arrays over the passages of earlier documents,
cut at 50 bytes. The next batch of documents gets a suffix array of its own, is
scanned in order against each level of the family, and then joins it: levels of
about equal size are merged, so that sizes grow geometrically.

Anchors that very many pieces share would overfill a bucket. Their passages are
filed one by one under their own hash instead, which spreads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from smogline.sources.tables import read_table

from .tables import free_name, stored

PASSAGE_BYTES = 50
ANCHOR_BYTES = 12
#: Pieces that a bucket is meant to hold; about 70 bytes each, before their passages are sorted.
BUCKET_PIECES = 200_000
#: Text that is cut into pieces in one go, and passages that enter the family as one batch.
BATCH_BYTES = 8_000_000
BATCH_PASSAGES = 200_000
#: Cells in which the pieces of each anchor are counted.
CELLS = 2 ** 16
#: Strings hashed together, few enough for a processor's cache.
HASHED_AT_ONCE = 2 ** 14
MIX = np.uint64(0x9E3779B97F4A7C15)
NO_ID = 2 ** 63 - 1


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = keys * MIX
    return keys ^ (keys >> np.uint64(32))


def passage_keys(data: np.ndarray, anchor_bytes: int) -> np.ndarray:
    """For each 50-byte string of ``data``, the smallest hash of the shorter strings inside it."""
    keys = np.empty(len(data) - PASSAGE_BYTES + 1, np.uint64)
    for first in range(0, len(keys), HASHED_AT_ONCE):
        part = data[first:first + HASHED_AT_ONCE + PASSAGE_BYTES - 1]
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        size = len(part) - anchor_bytes + 1
        hashes = np.zeros(size, np.uint64)
        for at in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
            hashes = _mixed(hashes ^ words[at:at + size])
        width, span = PASSAGE_BYTES - anchor_bytes + 1, 1
        while span * 2 <= width:
            hashes = np.minimum(hashes[:-span], hashes[span:])
            span *= 2
        if width > span:
            hashes = np.minimum(hashes[:span - width], hashes[width - span:])
        keys[first:first + HASHED_AT_ONCE] = _mixed(hashes)
    return keys


def cut_pieces(texts: list[bytes], crowded: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(joined texts, document of each piece, its start in the joined texts, passages in it, anchor key)``."""
    joined = b"".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    if len(joined) < PASSAGE_BYTES:
        return joined, *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64)
    data = np.frombuffer(joined, np.uint8)
    keys = passage_keys(data, ANCHOR_BYTES)
    split = crowded[(keys % np.uint64(CELLS)).astype(np.int64)]
    if split.any():
        keys = np.where(split, passage_keys(data, PASSAGE_BYTES), keys)
    # A piece starts where the key changes or a text begins; it ends before the next one, or with its text.
    ends = np.cumsum(lengths)
    start = np.union1d(np.flatnonzero(keys[1:] != keys[:-1]) + 1, (ends - lengths)[lengths >= PASSAGE_BYTES])
    owner = np.searchsorted(ends, start, "right")
    passages = np.minimum(np.append(start[1:], len(keys)), ends[owner] - PASSAGE_BYTES + 1) - start
    whole = passages > 0
    start = start[whole]
    return joined, owner[whole], start, passages[whole], keys[start]


def _by_size(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        group = frame["text"].str.len().cumsum() // BATCH_BYTES
        for _, part in frame.groupby(group, sort=False):
            yield part.sort_values("id", kind="stable")


#: Id (as the difference to the one before), key of the text, start in it, number of passages.
PIECE_TYPES = ("<i8", "<i4", "<i4", "<i4")


def _packed(columns: list[np.ndarray], text: bytes = b"") -> bytes:
    ids, *others = columns
    columns = [np.diff(ids, prepend=0), *others]
    # Bytes of equal weight lie together, which compresses small numbers well.
    planes = [c.astype(t).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, t in zip(columns, PIECE_TYPES)]
    return zstandard.compress(b"".join([*planes, text]), 3)


def _unpacked(blob: bytes, rows: int) -> tuple[list[np.ndarray], bytes]:
    data, columns, at = zstandard.decompress(blob), [], 0
    for kind in PIECE_TYPES:
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(data, np.uint8, rows * width, at).reshape(width, rows)
        columns.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += rows * width
    return [np.cumsum(columns[0]), *columns[1:]], data[at:]


def _filed(buckets: int, crowded: np.ndarray):
    """Task that files pieces by bucket, and apart from them those that a smaller id of the same batch holds too."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _by_size(batches):
            joined, owner, start, passages, keys = cut_pieces(frame["text"].tolist(), crowded)
            if not len(owner):
                continue
            lengths = frame["text"].str.len().to_numpy()
            inside = start - (np.cumsum(lengths) - lengths)[owner]
            ids, texts = frame["id"].to_numpy()[owner], frame["text_key"].to_numpy()[owner]
            pieces = [joined[a:b] for a, b in zip(start.tolist(), (start + passages + PASSAGE_BYTES - 1).tolist())]
            seen: dict[bytes, int] = {}
            earliest = np.fromiter(map(seen.setdefault, pieces, ids.tolist()), np.int64, len(pieces))
            copied = earliest < ids
            rows = []
            where = np.where(copied, ids.astype(np.uint64), keys >> np.uint64(20)) % np.uint64(buckets)
            order = np.lexsort((copied, where))
            groups = np.flatnonzero(np.append(True, np.diff(where[order].astype(np.int64) * 2 + copied[order]) != 0))
            for part in np.split(order, groups[1:]):
                done = bool(copied[part[0]])
                text = b"" if done else b"".join([pieces[i] for i in part.tolist()])
                blob = _packed([c[part] for c in (ids, texts, inside, passages)], text)
                rows.append((int(where[part[0]]), done, len(part), blob))
            yield pd.DataFrame(rows, columns=["bucket", "done", "pieces", "data"])

    return file


class SuffixFamily:
    """Suffix arrays of the passages seen so far, each level at least twice as large as the next."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, passages: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Enter a batch, in the order of its ids, and tell which passages a smaller id holds.

        Every id of a batch must be larger than those of the batches before.
        """
        order = np.argsort(passages, kind="stable")
        ordered = passages[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        first = np.flatnonzero(new)
        distinct = ordered[first]
        known = np.zeros(len(distinct), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, distinct), len(level) - 1)
            known |= level[at] == distinct
        group = np.cumsum(new) - 1
        earlier = np.empty(len(passages), bool)
        earlier[order] = known[group] | (ids[order][first][group] < ids[order])
        level = distinct[~known]
        while self.levels and len(self.levels[-1]) < 2 * len(level):
            level = np.sort(np.concatenate((self.levels.pop(), level)), kind="stable")
        if len(level):
            self.levels.append(level)
        return earlier


def _matched(bucket: pd.DataFrame) -> pd.DataFrame:
    """The spans of one bucket's documents that an earlier document holds."""
    spans = []
    for rows, blob in bucket.loc[bucket["done"], ["pieces", "data"]].itertuples(index=False):
        spans.append(_unpacked(blob, rows)[0])
    parts = [_unpacked(blob, rows) for rows, blob in
             bucket.loc[~bucket["done"], ["pieces", "data"]].itertuples(index=False)]
    if parts:
        ids, texts, inside, passages = (np.concatenate(c) for c in zip(*(p[0] for p in parts)))
        ends = np.cumsum(passages.astype(np.int64) + PASSAGE_BYTES - 1).tolist()
        text = b"".join(p[1] for p in parts)
        pieces = np.empty(len(ids), object)
        pieces[:] = [text[a:b] for a, b in zip([0, *ends], ends)]
        del parts, text
        order = np.argsort(ids, kind="stable")
        ids, texts, inside, passages, pieces = (c[order] for c in (ids, texts, inside, passages, pieces))
        # A piece that an earlier document holds as a whole is gone as a whole.
        seen: dict[bytes, int] = {}
        copied = np.fromiter(map(seen.setdefault, pieces, ids.tolist()), np.int64, len(ids)) < ids
        spans.append([c[copied] for c in (ids, texts, inside, passages)])
        ids, texts, inside, passages = (c[~copied] for c in (ids, texts, inside, passages))
        data = np.frombuffer(b"".join(pieces[~copied]), np.uint8)
        del pieces, seen
        counts = passages.astype(np.int64)
        piece = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(piece)) + piece * (PASSAGE_BYTES - 1)
        starts = np.cumsum(counts) - counts + np.arange(len(counts)) * (PASSAGE_BYTES - 1)
        if len(starts):  # nor can a piece match whose anchor no other one has
            _, group, sizes = np.unique(passage_keys(data, ANCHOR_BYTES)[starts], return_inverse=True, return_counts=True)
            shared = (sizes[group] > 1)[piece]
            piece, at = piece[shared], at[shared]
        family, windows = SuffixFamily(), np.lib.stride_tricks.sliding_window_view(data, PASSAGE_BYTES)
        first, owner = 0, ids[piece]
        while first < len(at):
            last = min(first + BATCH_PASSAGES, len(at)) - 1
            batch = slice(first, np.searchsorted(owner, owner[last], "right"))  # an id is never cut in two
            first = batch.stop
            strings = windows[at[batch]].view(f"S{PASSAGE_BYTES}").ravel()
            hit = np.flatnonzero(family.add(strings, owner[batch])) + batch.start
            if len(hit):
                edge = np.flatnonzero(np.append(True, (np.diff(at[hit]) != 1) | (np.diff(piece[hit]) != 0)))
                found = piece[hit[edge]]
                spans.append([ids[found], texts[found], inside[found] + at[hit[edge]] - starts[found],
                              np.diff(np.append(edge, len(hit)))])
    columns = [np.concatenate(c) for c in zip(*spans)] if spans else [np.zeros(0, np.int64)] * 4
    return pd.DataFrame({"id": columns[0], "text_key": columns[1],
                         "span": columns[2].astype(np.int64) << 32 | columns[3].astype(np.int64) + PASSAGE_BYTES - 1})


def _cut(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """The text without its spans, and the number of gaps; spans that touch are one."""
    spans = np.sort(spans)
    starts = spans >> 32
    ends = np.maximum.accumulate(starts + (spans & 0xFFFFFFFF))
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    closed = ends[np.append(new[1:], len(ends)) - 1]
    kept = zip([0, *closed.tolist()], [*starts[new].tolist(), len(text)])
    return b"".join([text[a:b] for a, b in kept]), len(new)


def _without_spans(text: Column, spans: Column) -> Column:

    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if s is None else _cut(t, s) for t, s in zip(texts, spans)],
                            columns=["kept", "n_spans"])

    return cut(text, spans)


def _crowded_cells(rows: DataFrame, bucket_pieces: int) -> tuple[int, np.ndarray]:
    """The number of all pieces, and which cells hold too many for one bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = np.zeros(CELLS, np.int64)
        for frame in _by_size(batches):
            keys = cut_pieces(frame["text"].tolist(), np.zeros(CELLS, bool))[4]
            sizes += np.bincount((keys % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        filled = np.flatnonzero(sizes)
        yield pd.DataFrame({"cell": filled, "size": sizes[filled]})

    cells = stored(rows.mapInPandas(count, "cell long, size long").groupBy("cell").agg(F.sum("size").alias("size")),
                   "passage-cells")
    total = cells.agg(F.sum("size")).first()[0] or 0
    crowded = np.zeros(CELLS, bool)
    limit = max(bucket_pieces // 8, 4 * total // CELLS)
    crowded[[r.cell for r in cells.where(F.col("size") > limit).collect()]] = True  # at most CELLS numbers
    return total, crowded


def without_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """The documents with ``kept_text``, ``n_removed`` and ``n_spans`` in place of their text.

    Removed is every byte of a 50-byte string that also occurs in a document with
    a smaller id. ``kept_text`` is binary, since a cut may split a character.
    A null text counts as empty. Rows that share an id don't cut each other, and
    rows without an id come after all others. ``bucket_pieces`` sizes the tasks.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    row_id = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    # Only where ids repeat must each piece carry a key of its text to find its row again.
    repeats = documents.groupBy(row_id.alias("id")).count().where("count > 1")
    text_key = F.lit(0) if repeats.isEmpty() else F.hash(text)
    rows = documents.select(row_id.alias("id"), text_key.alias("text_key"), text.alias("text"))
    total, crowded = _crowded_cells(rows, bucket_pieces)
    buckets = total // bucket_pieces + 1
    filed = rows.mapInPandas(_filed(buckets, crowded), "bucket long, done boolean, pieces long, data binary")
    spans = filed.groupBy("bucket").applyInPandas(_matched, "id long, text_key int, span long")
    spans = spans.groupBy("id", "text_key").agg(F.collect_list("span").alias("spans"))
    names = {n: free_name(documents, n) for n in ("id", "text_key", "spans", "cut")}
    keyed = documents.withColumns({names["id"]: row_id, names["text_key"]: text_key})
    found = spans.select(*(F.col(c).alias(names[c]) for c in spans.columns))
    joined = keyed.join(found, [names["id"], names["text_key"]], "left")
    touched = F.when(F.col(names["spans"]).isNotNull(), text)
    joined = joined.withColumn(names["cut"], _without_spans(touched, F.col(names["spans"])))
    kept = F.coalesce(F.col(names["cut"])["kept"], text)
    others = [c for c in documents.columns if c not in (text_column, "kept_text", "n_removed", "n_spans")]
    return joined.select(*others, kept.alias("kept_text"),
                         (F.octet_length(text) - F.octet_length(kept)).cast("long").alias("n_removed"),
                         F.col(names["cut"])["n_spans"].alias("n_spans"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every text of ``documents`` once passages of earlier documents are gone."""
    left = without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", (F.octet_length("kept_text") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                       "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
