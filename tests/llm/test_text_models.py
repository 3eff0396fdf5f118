import os

import pytest
from pyspark.sql import functions as F

from smogline.llm import decontamination, language_id, quality


def containment(item, text):
    """Share of the item's word shingles that the text has; an item of under five words is one shingle."""
    item, text = (decontamination.words_of((t or "").lower()) for t in (item, text))
    width = min(5, len(item))
    own, others = ({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} for w in (item, text))
    return len(own & others) / len(own) if item else 0


def test_leaks_equal_comparing_every_item_with_every_text(spark):
    item = " ".join(f"b{i}" for i in range(30))
    edited = item.replace("b0 ", "c0 ").replace("b29", "c29")
    long = " ".join(f"w{i % 531}" for i in range(20_000))
    items = [(1, item), (2, "Short one."), (3, None), (4, "!!"), (5, "b3 b4 b5 b6 b7 b8"), (6, long), (1, item)]
    texts = [item.upper(), f"{long} {item}, {long}", edited, item.replace("b9 ", "x "), "a short ONE", None, "", long]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((d, i) for d, t in enumerate(texts) for i, b in items
                  if containment(b, t) >= 0.8)
    for block in (1 << 25, 100_000):  # the second takes several passes
        got = decontamination.contaminated_documents(docs, benchmark, block_bytes=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == want
    kept = decontamination.without_benchmark(docs.withColumn("items", F.lit(1)), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated_documents(docs.limit(0), benchmark).count() == 0


def test_languages_of_held_out_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = language_id.document_languages(spark, folder)
    known = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(known, "doc_id").where("lang is not null and held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark, documents):
    rows = {r.doc_id: r for r in language_id.held_out_languages(documents).collect()}
    assert len(rows) == documents.count()
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (0, 1, 2))
    nothing = language_id.held_out_languages(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert language_id.held_out_languages(documents.limit(0)).count() == 0


def test_new_words_back_off_to_shorter_runs(spark):
    docs = spark.createDataFrame([(i, "the thing thinks thereby", "en") for i in range(3)]
                                 + [(i + 3, "über schön schnee", "de") for i in range(3)],
                                 "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert model.predict("thinkers")[0] == "en" and model.predict("schöner")[0] == "de"
    assert model.predict("ü")[0] == "de"


def test_quality_of_held_back_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    seen = F.crc32(F.concat(F.lit("test"), F.col("doc_id").cast("string"))) % 4 > 0
    scores = quality.scored_documents(docs, labels.where(seen)).join(labels.where(~seen), "doc_id").collect()
    clean = [r.kept for r in scores if r.quality == 1 and r.toxic == 0]
    poor = [r.kept for r in scores if r.quality == 0]
    toxic = [r.kept for r in scores if r.toxic == 1]
    assert sum(clean) >= 0.98 * len(clean) and sum(poor) <= 0.05 * len(poor) and sum(toxic) <= 0.2 * len(toxic)


@pytest.mark.parametrize("labels", [[], [(3, 1, 0), (4, 1, None)], [(3, 1, 0), (6, 0, 0), (7, None, 1), (None, 0, 0)]])
def test_quality_with_few_labels_scores_every_row(spark, documents, labels):
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = quality.scored_documents(documents.withColumn("score", F.lit("x")), known).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    if len(labels) < 3:
        assert all(r.kept for r in rows)
    assert quality.scored_documents(documents.limit(0), known).count() == 0


def test_numbers_that_are_no_letters_have_no_words():
    assert language_id.words_of("½ ² ① Ⅷ 12_3") == [] and language_id.words_of("a½é_ж") == ["a", "é", "ж"]
