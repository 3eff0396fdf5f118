"""Merkle manifest of a document table: one root digest that proves every row.

Every document is a leaf. A source's leaves, in the order of their ids, form a
tree in which up to 16 consecutive nodes share a parent; the sources' own roots
form the tree above, up to one root for the whole table.

Where a leaf stands follows from a bitmap instead of a sort: each source keeps
one bit per id in 64-bit words (only words with a bit are stored, and the words
of all tasks merge by ``or``), with a directory of running popcounts above them.
A leaf's position is the number of bits below its own. The digests of each level
then go into arrays of 16 slots keyed by position, which make the next level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stored

FANOUT_BITS = 4
#: Bits of an id that one level of the popcount directory tells apart.
DIRECTORY_BITS = 10


def _field(column: str) -> Column:
    """A value as text with its length in front, so that no two rows read the same."""
    value = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digests(documents: DataFrame) -> DataFrame:
    """``(tree, id, doc_id, source, leaf)`` of each document.

    ``tree`` names the source, a null one sorting first. A null id stands below
    all others.
    """
    fields = F.concat(*map(_field, ("doc_id", "source", "lang", "n_chars", "text")))
    return documents.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("id"),
        "doc_id", "source", F.sha2(fields, 256).alias("leaf"))


def bitmap_positions(ids: DataFrame) -> DataFrame:
    """``(tree, word, bits, before)``: the bitmap words of ``ids(tree, id)`` and the bits before each word.

    The directory has a level for every 10 bits that the ids span. On each one
    the running count covers at most 1,024 entries below one parent, so no
    window holds a whole source.
    """
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = stored(ids.groupBy("tree", F.shiftright("id", 6).alias("word")).agg(F.bit_or(bit).alias("bits")),
                   "bitmap-words")
    span = words.agg(F.min("word"), F.max("word")).first()
    if span[0] is None:
        return words.withColumn("before", F.lit(0).cast("long"))
    levels = 1
    while (span[1] >> DIRECTORY_BITS * (levels - 1)) - (span[0] >> DIRECTORY_BITS * (levels - 1)) >= 2 ** DIRECTORY_BITS:
        levels += 1
    counts = words.select("tree", F.col("word").alias("entry"), F.bit_count("bits").cast("long").alias("size"))
    directory = []
    for level in range(levels):
        top = level == levels - 1
        parent = F.lit(0).cast("long") if top else F.shiftright("entry", DIRECTORY_BITS)
        running = F.expr("sum(size) over (partition by tree, parent order by entry "
                         "rows between unbounded preceding and 1 preceding)")
        directory.append(counts.withColumn("parent", parent).select(
            "tree", "entry", "parent", F.coalesce(running, F.lit(0)).alias("before")))
        counts = counts.groupBy("tree", F.shiftright("entry", DIRECTORY_BITS).alias("entry")).agg(F.sum("size").alias("size"))
    before = directory.pop()
    while directory:
        above = before.select("tree", F.col("entry").alias("parent"), F.col("before").alias("earlier"))
        before = directory.pop().join(above, ["tree", "parent"]).select(
            "tree", "entry", (F.col("before") + F.col("earlier")).alias("before"))
    return words.join(before.select("tree", F.col("entry").alias("word"), "before"), ["tree", "word"])


def with_position(rows: DataFrame, bitmap: DataFrame) -> DataFrame:
    """``rows(tree, id)`` with the number of smaller ids in the same tree as ``position``."""
    below = F.expr("bits & ~shiftleft(-1L, cast(id & 63 as int))")
    placed = rows.withColumn("word", F.shiftright("id", 6)).join(bitmap, ["tree", "word"])
    return placed.withColumn("position", F.col("before") + F.bit_count(below)).drop("word", "bits", "before")


def _parent() -> Column:
    return F.shiftright("position", FANOUT_BITS)


def _runs(nodes: DataFrame) -> DataFrame:
    """``(tree, run, slots)``: the digests of up to 16 consecutive nodes, in order."""
    slot = F.struct("position", "digest")
    return nodes.groupBy("tree", _parent().alias("run")).agg(
        F.array_sort(F.collect_list(slot)).getField("digest").alias("slots"))


def _beside(slots: str, position: str) -> Column:
    """The siblings of a node as two texts: those to its left and those to its right."""
    at = f"cast({position} & {2 ** FANOUT_BITS - 1} as int)"
    return F.expr(f"struct(array_join(slice({slots}, 1, {at}), '') as left, "
                  f"array_join(slice({slots}, {at} + 2, {2 ** FANOUT_BITS}), '') as right)")


def _steps() -> Column:
    """The siblings on the way up from a node; none for the only node of a tree."""
    alone = (F.col("position") == 0) & (F.size("slots") == 1)
    return F.when(alone, F.col("path")).otherwise(F.concat(F.array(_beside("slots", "position")), "path"))


def reduced(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees over ``nodes(tree, position, digest)``: their runs and their roots.

    Runs are ``(tree, run, slots, path)``, where ``path`` lists the siblings of
    the run's own node and of those above it, upwards. Roots are ``(tree,
    digest)``. A tree of one node has that node as its root, a run and an empty path.
    """
    levels, roots = [], []
    while True:
        runs = stored(_runs(nodes), "manifest-runs")
        levels.append(runs)
        tops = runs.groupBy("tree").agg(F.count("*").alias("n"), F.min_by("slots", "run").alias("slots"))
        if len(levels) == 1:
            roots.append(tops.where("n = 1 and size(slots) = 1").select("tree", F.col("slots")[0].alias("digest")))
        digest = F.sha2(F.array_join("slots", ""), 256)
        roots.append(tops.where("n = 1 and size(slots) > 1").select("tree", digest.alias("digest")))
        nodes = runs.join(tops.where("n > 1").select("tree"), "tree", "left_semi").select(
            "tree", F.col("run").alias("position"), digest.alias("digest"))
        if nodes.isEmpty():
            break
    nowhere = F.expr("cast(array() as array<struct<left:string,right:string>>)")
    paths = levels.pop().withColumn("path", nowhere)
    while levels:
        above = paths.select("tree", F.col("run").alias("up"), F.col("slots").alias("around"), F.col("path").alias("rest"))
        below = levels.pop().withColumn("up", F.shiftright("run", FANOUT_BITS))
        path = F.when(F.col("around").isNull(), nowhere).otherwise(
            F.concat(F.array(_beside("around", "run")), "rest"))
        paths = below.join(above, ["tree", "up"], "left").select("tree", "run", "slots", path.alias("path"))
    all_roots = roots[0]
    for more in roots[1:]:
        all_roots = all_roots.union(more)
    return paths, stored(all_roots, "manifest-roots")


@dataclass
class Manifest:
    """Stored tables that prove documents: ``leaves(tree, id, leaf, position)`` and ``runs(tree, run, slots,
    path, subroot, root)``, where ``path`` leads up to the root of the whole table."""

    leaves: DataFrame
    runs: DataFrame


def build_manifest(documents: DataFrame) -> Manifest:
    """The manifest of ``documents(doc_id, source, lang, n_chars, text)``; other columns are ignored.

    An id names one leaf of its source: where several rows share both, the
    manifest holds the one with the smallest digest, and the others don't pass
    verification. Rows without an id count as rows of one id. No documents give
    an empty manifest.
    """
    digests = leaf_digests(documents).groupBy("tree", "id").agg(F.min("leaf").alias("leaf"))
    digests = stored(digests, "manifest-digests")
    leaves = stored(with_position(digests, bitmap_positions(digests)), "manifest-leaves")
    runs, subroots = reduced(leaves.select("tree", "position", F.col("leaf").alias("digest")))
    # Sources rank by name: the running ids of the sorted names are ranked by a bitmap of their own.
    named = stored(subroots.orderBy("tree").select(
        F.lit("").alias("tree"), F.monotonically_increasing_id().alias("id"),
        F.col("tree").alias("source_tree"), "digest"), "manifest-subroots")
    ranked = stored(with_position(named, bitmap_positions(named)), "manifest-subroots")
    top_runs, roots = reduced(ranked.select("tree", "position", "digest"))
    tops = ranked.withColumn("run", _parent()).join(top_runs, ["tree", "run"]).join(
        roots.select("tree", F.col("digest").alias("root")), "tree")
    upper = _steps()
    tops = tops.select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", upper.alias("upper"))
    runs = runs.join(tops, "tree").withColumn("path", F.concat("path", "upper")).drop("upper")
    return Manifest(leaves, stored(runs, "manifest-paths"))


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Check documents against a manifest, each by its own siblings.

    Returns ``(doc_id, leaf, subroot, root, proof, folded_root, verified)``:
    ``leaf`` is the digest that the manifest holds, ``proof`` the digests of the
    siblings from the leaf up, and ``folded_root`` the root that the document as
    it is now leads to. A document that the manifest doesn't know has only its id,
    and ``verified`` is false.
    """
    now = leaf_digests(documents).select("tree", "id", "doc_id", F.col("leaf").alias("current"))
    placed = now.join(manifest.leaves, ["tree", "id"], "left").withColumn("run", _parent())
    proven = placed.join(manifest.runs, ["tree", "run"], "left")
    steps = _steps()
    proven = proven.withColumn("steps", steps)
    folded = F.aggregate("steps", F.col("current"), lambda node, at: F.sha2(F.concat(at.left, node, at.right), 256))
    return proven.select(
        "doc_id", "leaf", "subroot", "root",
        F.array_join(F.transform("steps", lambda at: F.concat(at.left, at.right)), "").alias("proof"),
        folded.alias("folded_root"), F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"))
