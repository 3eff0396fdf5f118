import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from smogline.llm.manifest import bitmap_positions, build_manifest, verify_documents, with_position


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """The root over ``nodes`` and each node's siblings from the bottom up."""
    proofs, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [slice(i, i + 16) for i in range(0, len(nodes), 16)]
        for run in runs:
            for at, members in zip(range(run.start, len(nodes)), owners[run]):
                for leaf in members:
                    proofs[leaf] += "".join(n for i, n in enumerate(nodes[run], run.start) if i != at)
        owners = [sum(owners[run], []) for run in runs]
        nodes = [digest(*nodes[run]) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    rows = sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id))
    sources = [list(g) for _, g in groupby(rows, key=lambda r: r.source)]
    leaves = [[digest(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, r.text))) for r in g] for g in sources]
    trees = [plain_tree(g) for g in leaves]
    root, tops = plain_tree([t[0] for t in trees])
    return {r.doc_id: (leaf, subroot, root, below + top)
            for g, own, (subroot, proofs), top in zip(sources, leaves, trees, tops)
            for r, leaf, below in zip(g, own, proofs)}


def made_up(spark, count):
    """Documents of a large source, small ones and one without a name, with scattered and negative ids."""
    source = F.expr("case when id % 3 = 0 then 'big' when id % 50 = 1 then null when id % 50 = 2 then '' "
                    "when id = 4 then 'lone' else concat('é', id % 19) end")
    return spark.range(count).select(
        F.expr("case when id % 7 = 0 then id * 1000003 - 5000000 else id end").alias("doc_id"),
        F.expr("case when id % 11 > 0 then concat('Text ü ', id) end").alias("text"), source.alias("source"),
        F.expr("if(id % 5 = 0, null, 'en')").alias("lang"), F.expr("if(id % 4 = 0, null, id)").alias("n_chars"))


def test_manifest_equals_a_plain_tree(spark):
    documents = made_up(spark, 1500)
    want = plain_manifest(documents.collect())
    got = verify_documents(documents, build_manifest(documents)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == want
    assert len(got) == 1500 and all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_unknown_documents_fail(spark):
    documents = made_up(spark, 100)
    manifest = build_manifest(documents)
    changed = documents.withColumn("text", F.when(F.col("doc_id") == 10, "x").otherwise(F.col("text")))
    new = documents.where("doc_id = 10").withColumn("doc_id", F.lit(-1).cast("long"))
    bad = verify_documents(changed.union(new), manifest).where("not verified").collect()
    assert {r.doc_id: r.folded_root is None for r in bad} == {10: False, -1: True}


def test_small_and_repeated_inputs(spark, documents):
    assert verify_documents(documents, build_manifest(documents.limit(0))).where("verified").count() == 0
    one = documents.where("doc_id = 3").withColumn("tree", F.lit("extra column"))
    row = verify_documents(one, build_manifest(one)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == "" and row.verified
    repeated = documents.union(documents).withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    checked = verify_documents(repeated, build_manifest(repeated))
    # Ids 0 and 1 became null but lie in different sources, so every row is its own leaf or a copy of it.
    assert checked.count() == 2 * documents.count() and checked.where("not verified").count() == 0


def test_positions_count_smaller_ids(spark):
    ids = [-2 ** 63, -70, -1, 0, 1, 63, 64, 65, 70_000, 2 ** 40, 2 ** 63 - 1]
    rows = spark.createDataFrame([("a", i) for i in ids] + [("b", i) for i in ids[3:]], "tree string, id long")
    got = with_position(rows, bitmap_positions(rows)).orderBy("tree", "id").collect()
    assert [r.position for r in got] == [*range(len(ids)), *range(len(ids) - 3)]
