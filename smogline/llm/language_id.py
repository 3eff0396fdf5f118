"""Language of whole texts, word by word, with shorter and shorter letter runs for new words.

A word seen in training speaks for each language by its log frequency there. A
word never seen backs off to its letter n-grams, the longest first: it is scored
by all n-grams of the first length at which any is known, each step back costing
a fixed penalty. The text's language is the one with the largest sum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from smogline.sources.tables import read_table

from .tables import stored

#: Documents that the frequencies are learnt from at most.
TRAINING_DOCUMENTS = 20_000
#: Words kept per language, the most frequent first, and n-grams per language and length.
VOCABULARY = 20_000
LONGEST_GRAM = 4
#: Weight of the evidence after each step back.
BACKOFF = 0.4
UNKNOWN = "und"
#: Words whose evidence a task keeps at hand; it starts anew when there are more.
CACHED_WORDS = 200_000

words_of = regex.compile(r"\p{L}+").findall


def grams(word: str, size: int) -> list[str]:
    """The letter runs of ``size`` letters in a word with marked ends."""
    marked = f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Per-language log frequencies of words and n-grams, the longest n-grams first after the words."""

    languages: list[str]
    rows: list[dict[str, int]]
    frequencies: list[np.ndarray]

    def __post_init__(self):
        self.cached_rows: dict[str, int] = {}
        self.cached: np.ndarray | None = None

    def evidence(self, words: list[str]) -> np.ndarray:
        """Centred log frequency in each language, a row per word."""
        known = np.fromiter((self.rows[0].get(w, -1) for w in words), np.int64, len(words))
        found = np.zeros((len(words), len(self.languages)))
        found[known >= 0] = self.frequencies[0][known[known >= 0]]
        left, weight = np.flatnonzero(known < 0).tolist(), 1.0
        for size, rows, table in zip(range(LONGEST_GRAM, 0, -1), self.rows[1:], self.frequencies[1:]):
            weight *= BACKOFF
            runs = [[rows[g] for g in grams(words[i], size) if g in rows] for i in left]
            backed = [i for i, run in zip(left, runs) if run]
            if backed:
                sizes = np.fromiter(map(len, filter(None, runs)), np.int64, len(backed))
                sums = np.add.reduceat(table[list(chain.from_iterable(runs))], np.cumsum(sizes) - sizes, axis=0)
                found[backed] = weight * sums / sizes[:, None]
            left = [i for i, run in zip(left, runs) if not run]
            if not left:
                break
        return found

    def rows_of(self, words: list[str]) -> np.ndarray:
        """Rows of ``cached`` that hold the evidence of each word."""
        new = {w for w in set(words) if w not in self.cached_rows}
        if self.cached is None or len(self.cached_rows) + len(new) > len(self.cached):
            self.cached_rows, new = {}, set(words)
            self.cached = np.zeros((max(CACHED_WORDS, len(new)), len(self.languages)))
        if new:
            first, new = len(self.cached_rows), list(new)
            self.cached[first:first + len(new)] = self.evidence(new)
            self.cached_rows.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.cached_rows.__getitem__, words), np.int64, len(words))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the probability; ``und`` and 0 without a letter."""
        words = words_of((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(words), 100_000):  # bounded scratch for very long texts
            rows = self.rows_of(words[at:at + 100_000])
            total += self.cached[rows].sum(axis=0)
        total -= total.max()
        return self.languages[int(total.argmax())], float(1 / np.exp(np.maximum(total, -700)).sum())


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without a text or language are left out.

    Uses at most ``most`` documents, chosen by a hash of their id, and keeps at most
    ``vocabulary`` words per language, and n-grams per language and length, so the
    model's size is bounded.
    """
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64(F.col("doc_id").cast("string")).alias("turn"))
    last = rows.select("turn").orderBy("turn").limit(most).agg(F.max("turn")).first()[0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"], batch["text"]):
                sums.setdefault(lang, Counter()).update(words_of(text.lower()))
            yield pd.DataFrame([(lang, w, n) for lang, c in sums.items() for w, n in c.items()],
                               columns=["lang", "part", "n"])

    words = stored(rows.where(F.col("turn") <= F.lit(last)).select("lang", "text")
                   .mapInPandas(count, "lang string, part string, n long")
                   .groupBy("lang", "part").agg(F.sum("n").alias("n")), "language-words")
    marked = F.concat(F.lit("<"), "part", F.lit(">"))
    tables = [words.select("lang", F.lit(0).alias("level"), "part", "n")]
    for level, size in enumerate(range(LONGEST_GRAM, 0, -1), 1):
        starts = F.sequence(F.lit(1), F.length(marked) - size + 1)
        runs = F.when(F.length(marked) >= size, F.transform(starts, lambda i: F.substring(marked, i, F.lit(size))))
        tables.append(words.select("lang", F.lit(level).alias("level"), F.explode(runs).alias("part"), "n"))
    parts = reduce(DataFrame.unionByName, tables).groupBy("lang", "level", "part").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("lang", "level")
    kept = parts.withColumn("total", F.sum("n").over(own)).withColumn(
        "place", F.row_number().over(own.orderBy(F.desc("n"), "part"))).where(
        (F.col("place") <= vocabulary) & ((F.col("level") > 0) | (F.col("n") > 1))).drop("place").toPandas()
    languages = sorted(kept["lang"].unique())
    model = LanguageModel(languages, [], [])
    for level in range(LONGEST_GRAM + 1):
        table = kept[kept["level"] == level]
        totals = table.groupby("lang")["total"].first().reindex(languages).fillna(1).to_numpy(np.float64)
        counts = table.pivot(index="part", columns="lang", values="n").reindex(columns=languages).fillna(0)
        logs = np.log((counts.to_numpy(np.float64) + 0.5) / totals) if len(counts) else np.empty((0, len(languages)))
        model.rows.append({part: i for i, part in enumerate(counts.index)})
        model.frequencies.append(logs - logs.mean(axis=1, keepdims=True) if len(logs) else logs)
    return model


def predicted_language(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """Struct column ``(lang, score)`` for whole texts."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out_languages(documents: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` of every document.

    Documents whose id's CRC-32 leaves remainder 2 by 4 are held out of training.
    Texts that are null or have no letter get ``und`` with score 0.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(documents.where(~held_out).select("doc_id", "text", "lang"))
    guess = predicted_language(model, F.col("text"), documents.sparkSession)
    return documents.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every text of ``documents``."""
    return held_out_languages(read_table(spark, folder, "documents"))
