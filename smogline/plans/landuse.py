"""Land-use extraction from a table of map elements.

A land-use element carries the exact tag key ``landuse`` (key case matters;
``LANDUSE`` or ``landuse:note`` do not count; null tags never match). The
map-key test runs right after the scan, so only matching elements move on;
node references and relation members are kept as stored, never resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import tables

LANDUSE_KEY = "landuse"


def is_landuse(kind: str) -> Column:
    return (F.col("type") == kind) & F.coalesce(F.map_contains_key("tags", LANDUSE_KEY),
                                                F.lit(False))


def landuse_ways_of(elements: DataFrame) -> DataFrame:
    return elements.where(is_landuse("way")).select(
        "id", F.col("tags")[LANDUSE_KEY].alias("landuse"), "tags", "node_refs")


def landuse_relations_of(elements: DataFrame) -> DataFrame:
    return elements.where(is_landuse("relation")).select(
        "id", F.col("tags")[LANDUSE_KEY].alias("landuse"), "tags", "members")


def landuse_counts_of(elements: DataFrame) -> DataFrame:
    agg = elements.agg(F.count_if(is_landuse("way")).alias("ways"),
                       F.count_if(is_landuse("relation")).alias("relations"))
    return agg.select(F.col("ways").cast("bigint"), F.col("relations").cast("bigint"),
                      (F.col("ways") + F.col("relations")).cast("bigint").alias("total"))


def extract_landuse(spark: SparkSession, elements: DataFrame, out: str) -> DataFrame:
    """Write land-use ways and relations as two tables under ``out`` and
    return their counts, read back from what was written."""
    landuse_ways_of(elements).write.mode("overwrite").parquet(f"{out}/landuse_ways")
    landuse_relations_of(elements).write.mode("overwrite").parquet(f"{out}/landuse_relations")
    ways = spark.read.parquet(f"{out}/landuse_ways").agg(F.count(F.lit(1)).alias("ways"))
    rels = spark.read.parquet(f"{out}/landuse_relations").agg(
        F.count(F.lit(1)).alias("relations"))
    return ways.crossJoin(rels).select(
        "ways", "relations", (F.col("ways") + F.col("relations")).alias("total"))


def landuse_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Land-use ways with their tags and node references."""
    return landuse_ways_of(tables.map_elements(spark, folder))


def landuse_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Land-use relations with their members."""
    return landuse_relations_of(tables.map_elements(spark, folder))


def landuse_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of land-use ways and relations and their total."""
    return landuse_counts_of(tables.map_elements(spark, folder))


def landuse_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Whole land-use job into a fresh folder under the shared checkpoint folder."""
    return extract_landuse(spark, tables.map_elements(spark, folder),
                           scratch_path(spark, "landuse"))
