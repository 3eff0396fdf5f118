import random

import numpy as np

from smogline.llm import repeated_passages
from smogline.llm.repeated_passages import SuffixFamily, without_repeated_passages


def plain(rows):
    """The same rule with a dictionary of all 50-byte strings."""
    first, result = {}, []
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for at in range(len(t) - 49):
            first[t[at:at + 50]] = min(i, first.get(t[at:at + 50], i))
    for i, t in data:
        gone = bytearray(len(t))
        for at in range(len(t) - 49):
            if first[t[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        spans = sum(1 for at in range(len(t)) if gone[at] and not (at and gone[at - 1]))
        result.append((i, bytes(b for b, g in zip(t, gone) if not g), sum(gone), spans))
    return sorted(result)


def made_up_rows(seed):
    """Texts joined from few passages, with cuts at odd places, runs of one letter, nulls and repeated ids."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgü\0", k=rng.randrange(1, 9))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(4, 30))) for _ in range(20)]
    passages += ["a" * 130, "common line that many of the documents hold, word for word"]
    rows = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 50), (4, "x" * 400), (5, passages[0]), (5, passages[0])]
    for i in range(6, 300):
        parts = [rng.choice(passages)[rng.randrange(5):] if rng.random() < .4 else " ".join(rng.choices(words, k=9))
                 for _ in range(rng.randrange(6))]
        rows.append((i if i % 20 else i - 1, " ".join([*parts, passages[-1], *parts[:1]])))
    rng.shuffle(rows)
    return rows


def check(spark, rows, **options):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = without_repeated_passages(frame, **options).collect()
    assert sorted((r.doc_id, bytes(r.kept_text), r.n_removed, r.n_spans) for r in got) == plain(rows)


def test_equals_the_plain_rule(spark):
    check(spark, made_up_rows(1))


def test_many_small_buckets_and_crowded_anchors_give_the_same(spark):
    check(spark, made_up_rows(2), bucket_pieces=60)


def test_columns_and_empty_table(spark, documents):
    got = without_repeated_passages(documents)
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "kept_text", "n_removed", "n_spans"]
    assert without_repeated_passages(documents.limit(0)).count() == 0


def test_family_levels_grow_geometrically():
    family, rng, seen = SuffixFamily(), np.random.default_rng(3), set()
    for batch in range(40):
        strings = np.array([f"{n:050d}" for n in rng.integers(0, 4000, 100)], "S50")
        earlier = family.add(strings, np.full(100, batch))
        assert earlier.tolist() == [s in seen for s in strings.tolist()]
        seen.update(strings.tolist())
        assert all(len(a) >= 2 * len(b) for a, b in zip(family.levels, family.levels[1:]))
    assert sum(map(len, family.levels)) == len(seen)


def test_pieces_hold_every_passage_once():
    texts = [b"0123456789" * 12, b"short", bytes(range(200))]
    _, owner, _, passages, _ = repeated_passages.cut_pieces(texts, np.zeros(repeated_passages.CELLS, bool))
    assert np.bincount(owner, passages, 3).tolist() == [71, 0, 151]
