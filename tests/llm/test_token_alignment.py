import os
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogline.llm import token_alignment
from smogline.llm.token_alignment import PAIR_BASE, aligned_tokens, aligner, with_pair_counts

ODD = ["a", " ", "<|endoftext|> <s> </s> <unk>", "▁ piece blank", "中文 🙂🙂 ü", "line\n\n  two\t", "a\x00b", "x" * 3000,
       "The the THE antidisestablishmentarianism 12345", None, "", "repeated text", "repeated text"]


def plain(text):
    """Groups and links of one text by comparing every pair of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    sides = aligner(*(os.path.join(folder, f) for f in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE))).sides
    spans = []
    for side in sides:
        at, out = 0, []
        for i in side.encode([text])[0] if text else []:
            out.append((at, at + len(side.bytes[i]), i))
            at = out[-1][1]
        spans.append(out)
        if b"".join(side.bytes[i] for *_, i in out) != (" " + (text or "")).encode():
            return [], [], "", Counter()
    a, b = spans
    links = Counter((x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1])
    groups, start = [], 0
    for end in sorted({x[1] for x in a} & {y[1] for y in b}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans))
        start = end
    return a, b, ";".join(groups), links


def test_alignment_and_counts_equal_a_plain_comparison(spark, data_dir):
    sample = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).where("length(text) < 600")
    texts = [r.text for r in sample.select("text").collect()] + ODD
    assert len(texts) > 30
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = aligned_tokens(frame)
    want = {i: plain(t) for i, t in enumerate(texts)}
    counts = Counter(pair for *_, links in want.values() for pair in links)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for limit in (0, 10 ** 6):  # counts joined by a shuffle, and sent to every task
        for r in with_pair_counts(rows, limit).collect():
            a, b, groups, links = want[r.doc_id]
            assert (r.n_a, r.n_b, r.groups) == (len(a), len(b), groups)
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
            assert r.n_links == sum(links.values())
            assert dict(zip(r.pairs, r.times)) == {x * PAIR_BASE + y: n for (x, y), n in links.items()}
            assert r.count_sum == sum(counts[p] * n for p, n in links.items())
            assert r.n_best == sum(n for p, n in links.items() if counts[p] == best[p[0]])


def test_byte_level_ids_equal_the_tokenizers_library(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_LEVEL_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [r.text for r in spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).collect()] + ODD
    texts = [t for t in texts if t]
    want = [e.ids for e in tokenizer.encode_batch([" " + t for t in texts], add_special_tokens=False)]
    assert token_alignment.ByteLevelTokens(path).encode(texts) == want


def test_other_columns_and_empty_table(spark, documents):
    got = aligned_tokens(documents.withColumn("groups", F.lit(1)))
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "n_a", "n_b", "n_groups", "n_links", "groups",
                           "pairs", "times"]
    assert with_pair_counts(aligned_tokens(documents.limit(0))).count() == 0
