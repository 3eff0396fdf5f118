"""Document quality by co-training a text view and a metadata view.

One classifier sees only what a text is made of, the other only what is known
about the document: its source, language and length. Both start from labelled
documents. In each round, either one labels the unlabelled documents that it is
sure of, and the other learns from them. At the end, held-back labelled documents
calibrate each view and weigh the two against each other, and all documents are
scored in one pass.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from smogline.sources.tables import read_table

from .tables import stored

#: Labelled documents, and as many unlabelled ones, that the classifiers learn from at most.
TRAINING_DOCUMENTS = 20_000
#: Words that speak against a document; the strongest ones are kept.
LEXICON_WORDS = 5_000
#: Labelled documents that must hold a word before it counts.
LEXICON_DOCUMENTS = 5
ROUNDS = 3
#: How sure a view must be of a document to teach the other.
CONFIDENCE = 0.97
#: Documents scoring below this are rejected.
THRESHOLD = 0.5

letters_of = re.compile(r"[^\W\d_]+").findall
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_CAPITALS = slice(ord("A"), ord("Z") + 1)
_DIGITS = slice(ord("0"), ord("9") + 1)


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """What a text is made of: size, word length, character mix, repetition, words that speak against it."""
    text = text or ""
    words = text.split()
    count = max(len(words), 1)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(int(raw.sum()), 1)
    repeats = sum(map(str.__eq__, words, words[1:]))
    against = sorted((lexicon[w] for w in lexicon.keys() & set(letters_of(text.lower()))), reverse=True)[:3]
    against += [0.0] * (3 - len(against))
    return [math.log1p(len(words)), size / count if words else 0.0, math.sqrt(raw[_PUNCTUATION].sum() / size),
            math.sqrt(raw[_CAPITALS].sum() / size), math.sqrt(raw[_DIGITS].sum() / size),
            math.sqrt(repeats / count), len(set(words)) / count, *against]


@dataclass
class Logistic:
    """A logistic regression on standardized columns."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> Logistic:
        mean, scale = rows.mean(axis=0), rows.std(axis=0)
        scale = np.where(scale > 1e-9, scale, 1.0)
        x = np.column_stack([np.ones(len(rows)), (rows - mean) / scale])
        weights = np.zeros(x.shape[1])
        penalty = np.diag([1e-6] + [ridge] * rows.shape[1])
        for _ in range(50):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (good - p) - penalty @ weights
            step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, slope)
            weights = weights + step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-8:
                break
        return cls(mean, scale, weights)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        return self.weights[0] + ((rows - self.mean) / self.scale) @ self.weights[1:]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def _log_odds(labels: pd.Series, good: np.ndarray) -> dict[str, float]:
    """Smoothed log odds of being good for each value, relative to all rows."""
    base = math.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    sums = pd.Series(good).groupby(labels.to_numpy()).agg(["sum", "count"])
    return {k: math.log((r["sum"] + 2) / (r["count"] - r["sum"] + 2)) - base for k, r in sums.iterrows()}


@dataclass
class QualityModel:
    """Both views and how they are combined; ``views`` is empty if there was nothing to learn from."""

    lexicon: dict[str, float] = field(default_factory=dict)
    sources: dict[str, float] = field(default_factory=dict)
    languages: dict[str, float] = field(default_factory=dict)
    views: tuple[Logistic, ...] = ()
    calibration: tuple[Logistic, ...] = ()
    combination: Logistic | None = None

    def metadata_features(self, source: pd.Series, lang: pd.Series, size: pd.Series) -> np.ndarray:
        length = np.log1p(size.astype("float64").fillna(0).clip(lower=0))
        return np.column_stack([source.map(self.sources).astype("float64").fillna(0),
                                lang.map(self.languages).astype("float64").fillna(0), length, length ** 2])

    def combine(self, text_rows: np.ndarray, metadata_rows: np.ndarray) -> np.ndarray:
        margins = [c.margin(v.margin(rows)[:, None])
                   for c, v, rows in zip(self.calibration, self.views, (text_rows, metadata_rows))]
        return self.combination.probability(np.clip(np.column_stack(margins), -15, 15))


def _bounded(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of the id."""
    return rows.orderBy(F.xxhash64("id"), "id").limit(most)


def _lexicon(training: DataFrame) -> dict[str, float]:
    """Words with the log odds by which they speak against a document."""
    words = training.select("good", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    total = training.agg(F.sum("good"), F.count("*")).first()
    good, bad = (total[0] or 0) + 1, total[1] - (total[0] or 0) + 1
    weight = F.log((F.count("*") - F.sum("good") + 0.5) / bad) - F.log((F.sum("good") + 0.5) / good)
    kept = words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n"), weight.alias("weight")).where(
        (F.col("n") >= LEXICON_DOCUMENTS) & (F.col("weight") > 1.5))
    return {r.word: r.weight for r in kept.orderBy(F.desc("weight"), "word").limit(LEXICON_WORDS).collect()}


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, rounds: int = ROUNDS,
          confidence: float = CONFIDENCE) -> QualityModel:
    """Learn from ``documents(doc_id, text, source, lang, n_chars)`` and ``labels(doc_id, quality, toxic)``.

    A good document has quality 1 and is not toxic; rows with a null label count
    as unlabelled. Learns from at most ``most`` labelled documents and as many
    unlabelled ones, whatever the corpus size. Labels that name no document or
    are all of one kind give a model that rejects nothing.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.min((F.col("quality") > 0) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))
    ids = documents.select(F.col("doc_id").alias("id")).where("id is not null").distinct().join(labels, "id", "left")
    sample = stored(_bounded(ids.where("good is not null"), most).union(_bounded(ids.where("good is null"), most)),
                    "quality-sample")
    rows = documents.select(F.col("doc_id").alias("id"), "text", "source", "lang", "n_chars").join(
        F.broadcast(sample), "id")
    fold = F.when(F.col("good").isNull(), "pool").when(F.crc32(F.col("id").cast("string")) % 8 < 4, "words").when(
        F.crc32(F.col("id").cast("string")) % 8 < 7, "fit").otherwise("weigh")
    rows = stored(rows.withColumn("fold", fold), "quality-training")
    model = QualityModel(lexicon=_lexicon(rows.where("fold = 'words'")))
    lexicon = rows.sparkSession.sparkContext.broadcast(model.lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicon.value) for t in texts])

    table = rows.select("id", "good", "fold", "source", "lang", "n_chars", features("text").alias("features")).toPandas()
    table = table.sort_values(["id", "n_chars", "source", "lang"], ignore_index=True)
    labelled = table["good"].notna()
    first, fit, weigh, pool = (np.flatnonzero(table["fold"] == f) for f in ("words", "fit", "weigh", "pool"))
    good = table["good"].fillna(0).to_numpy(np.float64)
    if any(len(set(good[part])) < 2 for part in (first, fit, weigh)):  # too few to hold any back
        first = fit = weigh = np.flatnonzero(labelled)
        if len(set(good[first])) < 2:
            return QualityModel()
    for column, name in (("source", "sources"), ("lang", "languages")):
        setattr(model, name, _log_odds(table[column].iloc[first], good[first]))
    views = [np.array(table["features"].tolist()),
             model.metadata_features(table["source"], table["lang"], table["n_chars"])]
    taught: list[dict[int, float]] = [{}, {}]  # pool rows that the other view has labelled
    for round_ in range(rounds + 1):
        fitted = []
        for rows_, own in zip(views, taught):
            extra = np.fromiter(own, np.int64, len(own))
            fitted.append(Logistic.fit(rows_[np.concatenate([fit, extra])],
                                       np.concatenate([good[fit], np.fromiter(own.values(), np.float64, len(own))])))
        if round_ == rounds or not len(pool):
            break
        for teacher, other in ((0, 1), (1, 0)):
            sure = fitted[teacher].probability(views[teacher][pool])
            for at in np.flatnonzero((sure >= confidence) | (sure <= 1 - confidence)):
                taught[other][int(pool[at])] = float(sure[at] > 0.5)
    model.views = tuple(fitted)
    margins = [v.margin(rows_[weigh])[:, None] for v, rows_ in zip(fitted, views)]
    model.calibration = tuple(Logistic.fit(m, good[weigh]) for m in margins)
    calibrated = np.column_stack([c.margin(m) for c, m in zip(model.calibration, margins)])
    model.combination = Logistic.fit(np.clip(calibrated, -15, 15), good[weigh])
    return model


def quality_score(model: QualityModel, documents: DataFrame) -> Column:
    """Column of the probability that a document is good; 1 if the model has learnt nothing."""
    if not model.views:
        return F.lit(1.0)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, size: pd.Series) -> pd.Series:
        own = sent.value
        return pd.Series(own.combine(np.array([text_features(t, own.lexicon) for t in text]),
                                     own.metadata_features(source, lang, size)))

    return score("text", "source", "lang", "n_chars")


def without_rejected(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, all columns kept."""
    return documents.where(quality_score(train(documents, labels), documents) >= threshold)


def scored_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, kept)`` of every document; a null text is scored as an empty one."""
    score = quality_score(train(documents, labels), documents)
    return documents.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, learnt from ``labels``."""
    return scored_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
