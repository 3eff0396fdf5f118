"""Exact duplicate documents through an extendible-hash index of their texts.

The index has one entry per distinct text: its 64-bit key, its SHA-256, the id
that stays and the number of copies. Copies are counted before the shuffle, so a
text that a third of all rows share is one entry like any other. A directory
maps the leading bits of a key to a bucket; a bucket that holds too many entries
is split by one more bit until it fits. The index is written to the shared
folder in key order, each task owning a range of buckets.

A key that several rows share opens a chain: there the texts themselves are
compared, byte by byte, so that two texts of one key never fall together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from smogline.sources.tables import read_table

from .tables import free_name, stored, with_row_ids

#: Entries that a bucket may hold before it is split.
BUCKET_ENTRIES = 1_000_000
#: Leading key bits that the directory can tell apart; deeper buckets are chained.
DIRECTORY_BITS = 12


def _cell(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits)


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES,
                     bits: int = DIRECTORY_BITS) -> DataFrame:
    """``(cell, bucket, depth)`` for each of the leading-bit cells that ``entries(key)`` fills.

    Every level of the directory halves the buckets of the level above. A cell
    belongs to the first level at which its bucket holds at most
    ``bucket_entries`` entries, or to the last. Has at most ``2 ** bits`` rows.
    """
    cells = entries.groupBy(_cell(bits).alias("cell")).agg(F.count("*").alias("size"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    levels = levels.withColumn("bucket", F.expr(f"shiftright(cell, {bits} - depth)"))
    fits = levels.groupBy("depth", "bucket").agg(F.sum("size").alias("size")).where(
        (F.col("size") <= bucket_entries) | (F.col("depth") == bits))
    return levels.drop("size").join(fits, ["depth", "bucket"]).groupBy("cell").agg(
        F.min_by(F.struct("bucket", "depth"), "depth").alias("at")).select("cell", "at.bucket", "at.depth")


def text_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               bucket_entries: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """The stored index: ``(bucket, depth, key, text_sha256, keep_id, group_size)`` per distinct text.

    A null text counts as empty. The largest id of equal texts stays.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    digests = rows.select("id", "key", F.sha2("text", 256).alias("text_sha256"))
    shared = stored(rows.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    group = (F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    chained = rows.join(shared, "key", "left_semi").groupBy("key", "text").agg(*group).select(
        "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    single = digests.join(shared, "key", "left_anti").select(
        "key", "text_sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    entries = stored(single.unionByName(chained), "text-entries")
    directory = bucket_directory(entries, bucket_entries, bits)
    placed = entries.withColumn("cell", _cell(bits)).join(F.broadcast(directory), "cell").drop("cell")
    return stored(placed.repartitionByRange("bucket", "depth", "key").sortWithinPartitions("key"), "text-index")


def exact_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           bucket_entries: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` of every document.

    Of equal texts the row with the largest id stays. A null text equals an empty
    one. Rows that repeat an id count one by one, and a null id stays only if its
    whole group has none. No documents give no rows.
    """
    index = text_index(documents, id_column, text_column, bucket_entries, bits)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("key"),
                            F.sha2(text, 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_of_each_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, all columns kept: of equal texts the one with the largest id.

    Where ids repeat or are missing, the last row of each text stays instead.
    """
    rows, row_id = with_row_ids(documents, id_column)
    groups = exact_duplicate_groups(rows, row_id, text_column)
    dropped = stored(groups.where(~F.col("kept")).select("doc_id"), "exact-copies")
    name = free_name(rows, "exact_copy_id")
    kept = rows.join(dropped.withColumnRenamed("doc_id", name), rows[row_id] == F.col(name), "left_anti")
    return kept.select(*documents.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts in ``documents`` stays."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))
