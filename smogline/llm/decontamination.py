"""Finds benchmark items inside documents, however long the document.

A whole-document similarity says nothing about a short passage in a long text,
so the search asks for containment: the share of an item's word shingles that
the document has. Items are partitioned by their number of shingles. Each keeps
a MinHash sketch: its smallest shingle hashes, as many as the largest item of its
partition may miss at the wanted containment, plus one. A document that contains
the item therefore holds at least one hash of the sketch. All shingles of a
document are looked up in the sketches, and each item found is checked by the
exact containment of its shingles.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from smogline.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Text of the items that one pass over the documents looks for; more items take more passes.
BLOCK_BYTES = 32 << 20
#: The largest item of a size partition has at most this many times the shingles of the smallest.
PARTITION_RATIO = 1.5

words_of = re.compile(r"\w+").findall


def _windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` consecutive words that all occur in items."""
    if len(codes) < width:
        return np.empty((0, width), np.int64)
    known = np.convolve(codes >= 0, np.ones(width, np.int64), "valid") == width
    starts = np.flatnonzero(known)
    return codes[starts[:, None] + np.arange(width)]


def _hash(windows: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    value = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        value = (value ^ word_hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


class ItemSketches:
    """The items of one block, ready to be found in texts."""

    def __init__(self, texts: list[str | None], shingle_words: int, containment: float):
        self.containment = containment
        self.codes: dict[str, int] = {}
        words = [words_of((t or "").lower()) for t in texts]
        for word in (w for item in words for w in item):
            self.codes.setdefault(word, len(self.codes))
        self.word_hashes = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in self.codes],
                                    np.uint64)
        self.shingles: list[frozenset] = []
        by_width = defaultdict(list)
        for number, item in enumerate(words):
            width = min(shingle_words, len(item))
            rows = _windows(self._encode(item), width) if item else np.empty((0, 0), np.int64)
            self.shingles.append(frozenset(map(tuple, rows.tolist())))
            if item:
                by_width[width].append((len(self.shingles[-1]), number))
        # Per shingle width: the sorted sketch hashes, and the item of each.
        self.sketches = {width: self._sketch(sorted(sizes)) for width, sizes in by_width.items()}

    def _encode(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))

    def _sketch(self, sizes: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        partitions: list[list[tuple[int, int]]] = []
        for size, number in sizes:
            if not partitions or size > PARTITION_RATIO * partitions[-1][0][0]:
                partitions.append([])
            partitions[-1].append((size, number))
        hashes, owners = [], []
        for partition in partitions:
            largest = partition[-1][0]
            kept = largest - math.ceil(self.containment * largest - 1e-9) + 1
            for _, number in partition:
                rows = np.array(sorted(self.shingles[number]), np.int64)
                hashes.append(np.sort(_hash(rows, self.word_hashes))[:kept])
                owners.append(np.full(len(hashes[-1]), number))
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        return hashes[order], owners[order]

    def found_in(self, text: str | None) -> list[tuple[int, float]]:
        """``(item number, containment)`` of the items that the text contains."""
        if not text or not self.sketches:
            return []
        codes = self._encode(words_of(text.lower()))
        found = []
        for width, (hashes, owners) in self.sketches.items():
            windows = _windows(codes, width)
            own = _hash(windows, self.word_hashes)
            first, last = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            hit = np.flatnonzero(last > first)
            if not len(hit):
                continue
            spans = {(a, b) for a, b in zip(first[hit].tolist(), last[hit].tolist())}
            present = set(map(tuple, windows.tolist()))
            for number in sorted({n for a, b in spans for n in owners[a:b].tolist()}):
                share = len(self.shingles[number] & present) / len(self.shingles[number])
                if share >= self.containment - 1e-9:
                    found.append((number, share))
        return found


def _search(sent: Broadcast, item_type: str):
    @F.pandas_udf(f"items array<{item_type}>, shares array<double>")
    def search(texts: pd.Series) -> pd.DataFrame:
        ids, sketches = sent.value
        hits = [sketches.found_in(t) for t in texts]
        return pd.DataFrame({"items": [[ids[n] for n, _ in h] for h in hits],
                             "shares": [[s for _, s in h] for h in hits]})

    return search


def contained_items(benchmark: DataFrame, text: Column, item_column: str = "item_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT,
                    block_bytes: int = BLOCK_BYTES) -> Column:
    """Array column of ``(items, shares)`` structs, an item's id and containment: the benchmark items that ``text`` contains.

    Words are compared in lower case and without punctuation. Items shorter than a
    shingle count as one shingle; items and texts that are null or without words
    contain and match nothing. The benchmark is read in blocks of about
    ``block_bytes``, each sent to the tasks by itself, so its size is not limited.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = size // block_bytes + 1
    kind = items.schema["item"].dataType.simpleString()
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(([r.item for r in rows], ItemSketches([r.text for r in rows],
                                                                                  shingle_words, containment)))

        found.append(_search(sent, kind)(text))
    return F.concat(*(F.arrays_zip(hits["items"], hits["shares"]) for hits in found))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text", **search) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each benchmark item that a document contains."""
    hits = documents.select(F.col(id_column).alias("doc_id"),
                            contained_items(benchmark, F.col(text_column), **search).alias("hits"))
    return hits.select("doc_id", F.explode("hits").alias("hit")).select(
        "doc_id", F.col("hit.items").alias("item_id"), F.col("hit.shares").alias("containment"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      **search) -> DataFrame:
    """The documents that contain no benchmark item, all columns kept."""
    return documents.where(F.size(contained_items(benchmark, F.col(text_column), **search)) == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
