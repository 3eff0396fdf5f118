import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogline.llm import bpe, token_counts

ODD = ["", "aaaaaaaa aaaaaaa", "<|endoftext|>hi <|startoftext|><|endoftext|> <|x|>", "ΣΑΣ ὈΔΥΣΣΕΎΣ", "I'll don't 12345 ½ x²",
       "é É é", " !!!!!&&&&&&&&&" * 50, "z" * 5000, "a\x00b\x1cc\x85d", "中文 🙂🙂"]


def reference():
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def test_ids_and_decoded_text_equal_the_tokenizers_library(spark, data_dir):
    path, tokenizer = bpe.default_vocabulary(), reference()
    texts = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).select("text").union(
        spark.createDataFrame([(t,) for t in ODD], "text string"))
    ids = bpe.encoded(F.col("text"), path)
    rows = texts.select("text", ids.alias("ids")).withColumn("back", bpe.decoded(F.col("ids"), path)).collect()
    for r in rows:
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.back == tokenizer.decode(want, skip_special_tokens=False)
    both = texts.select(bpe.encoded_and_decoded(F.col("text"), path).alias("both"))
    assert both.selectExpr("both.*").collect() == [(r.ids, r.back) for r in rows]


def test_random_words_equal_the_tokenizers_library():
    rng, tokenizer = random.Random(2), reference()
    letters = ["a", "b", "é", "É", "'", "s", "'LL", " ", "\n", "1", "&", "<|endoftext|>", "<|", "ß", "Σ", "́"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(5000)]
    got = bpe.WordVocabulary(bpe.default_vocabulary()).encode(texts)
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == want


def test_encoded_documents_keep_other_columns(documents):
    got = bpe.encode_documents(documents.withColumn("n_tokens", F.lit("old")))
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in got.collect()}[0] == 0
    assert bpe.encode_documents(documents.limit(0)).count() == 0


def test_counts_after_random_edits_equal_a_new_encoding():
    counter, rng = token_counts.PieceCounter(token_counts.default_ranks()), random.Random(4)
    letters = list("ab'sre tlvmd  \n\n1é&.") + ["'re", "  "]
    for _ in range(1000):
        text = "".join(rng.choices(letters, k=rng.choice([0, 3, 30, 900])))
        tree = token_counts.TokenTree.build(text, counter)
        for _ in range(4):
            inserted = "".join(rng.choices(letters, k=rng.choice([0, 1, 2, 20, 2000])))
            text, _ = tree.edit(text, rng.randrange(-1, len(text) + 3), rng.choice([0, 1, 2, 50, 400]), inserted, counter)
            assert tree.n_tokens == len(counter.encoding.encode_ordinary(text))
            assert tree.sums[0, 1] == len(text)


def test_edits_recount_little_of_a_long_text(spark, documents):
    edit = F.struct(F.lit(70_000).alias("start"), F.lit(3).alias("removed"), F.lit("new").alias("inserted"))
    nothing = F.lit(None).cast("struct<start:int,removed:int,inserted:string>")
    rows = token_counts.counts_after_edits(documents.withColumn("edits", F.array(edit, nothing))).collect()
    by_id = {r.doc_id: r for r in rows}
    assert 0 < by_id[6].recounted_chars < 2000
    assert by_id[0].n_tokens_before == 0 and by_id[0].n_tokens == 1
    none = token_counts.counts_after_edits(documents.withColumn("edits", F.array(edit)).withColumn(
        "edits", F.when(F.lit(False), F.col("edits"))))
    assert all(r.n_tokens == r.n_tokens_before for r in none.collect())
