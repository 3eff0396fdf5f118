import hashlib
import random
from collections import defaultdict

import numpy as np

from smogline.llm import exact_duplicates, near_duplicates
from smogline.llm.components import connected_components


def smallest_reachable(ids, bits, distance):
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance
    label = ids.copy()
    while True:
        new = np.where(near, label[None, :], ids.max() + 1).min(axis=1)
        if (new == label).all():
            return label
        label = new


def test_near_groups_equal_comparing_all_pairs(documents):
    rows = near_duplicates.near_duplicate_groups(documents).collect()
    assert len(rows) == documents.count()
    ids = np.array([r.doc_id for r in rows])
    bits = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    assert [r.component_id for r in rows] == smallest_reachable(ids, bits, 4).tolist()
    assert {r.fingerprint for r in rows if r.doc_id < 3} == {"0" * 16}


def test_links_of_random_fingerprints_at_all_distances(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):  # chains of neighbours at growing distance
        for bits in range(1, 9):
            for _ in range(bits):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    bits = np.array(sorted(values), np.uint64)
    ids = np.arange(len(bits))
    nodes = spark.createDataFrame(list(zip(ids.tolist(), bits.view(np.int64).tolist())), "node long, bits long")
    for distance in (0, 1, 2, 4, 7):
        for block in (20_000, 40):  # the second cuts index keys into blocks
            links = near_duplicates.near_links(nodes, distance, block)
            found = {r.node: r.component for r in connected_components(links).collect()}
            assert [found.get(i, i) for i in ids.tolist()] == smallest_reachable(ids, bits, distance).tolist()


def test_dense_group_yields_few_links(spark):
    centre = 0x0123456789ABCDEF
    bits = {centre ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)}
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(sorted(bits))]
    links = near_duplicates.near_links(spark.createDataFrame(rows, "node long, bits long"), 4)
    assert links.count() < 25 * len(rows)  # at most one per node and index key, not one per pair
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_fingerprint_of_a_text():
    import xxhash

    shingles = ["a b c d", "b c d a", "c d a b", "d a b c", "a b c d"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))
    assert near_duplicates.fingerprint(b"A b\tc\n d a b c  D") == want
    assert near_duplicates.fingerprint(b"a b") == xxhash.xxh64_intdigest("a b", 42)
    assert near_duplicates.fingerprint(None) == near_duplicates.fingerprint(b" ") == 0


def test_exact_groups_equal_a_dictionary_of_texts(documents):
    groups = defaultdict(list)
    for r in documents.collect():
        groups[r.text or ""].append(r.doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    for limit in (1, 1_000_000):  # the first splits buckets as far as they go
        got = exact_duplicates.exact_duplicate_groups(documents, bucket_entries=limit).collect()
        assert len(got) == documents.count() and set(map(tuple, got)) == want


def test_directory_splits_only_overfull_buckets(spark):
    keys = spark.range(1000).selectExpr("if(id < 900, id, id - 9223372036854775807 - 1) AS key")
    cells = {r.cell: r for r in exact_duplicates.bucket_directory(keys, 200, bits=3).collect()}
    assert {c: (r.bucket, r.depth) for c, r in cells.items()} == {0: (0, 3), 4: (1, 1)}


def test_kept_documents_have_all_columns(documents):
    clash = documents.selectExpr("*", "doc_id AS near_copy_id", "text AS exact_copy_id", "1 AS component_id", "2 AS key")
    near = near_duplicates.keep_one_of_each_group(clash)
    exact = exact_duplicates.keep_one_of_each_text(clash)
    assert near.columns == exact.columns == clash.columns
    assert exact.count() == documents.selectExpr("coalesce(text, '')").distinct().count()
    assert 0 < near.count() <= exact.count()
    for empty in (near_duplicates.keep_one_of_each_group(clash.limit(0)), exact_duplicates.keep_one_of_each_text(clash.limit(0))):
        assert empty.count() == 0


def test_repeated_ids_lose_no_text(spark):
    texts = ["one text only here", "another text, nothing like it", "one text only here", "the third of these texts"]
    rows = spark.createDataFrame(list(zip([1, 1, 2, None], texts)) + [(1, texts[0])], "doc_id long, text string")
    for keep in (near_duplicates.keep_one_of_each_group, exact_duplicates.keep_one_of_each_text):
        assert sorted(r.text for r in keep(rows).collect()) == sorted(set(texts))
