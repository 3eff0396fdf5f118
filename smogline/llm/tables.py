"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from smogline.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and return it as read back.

    Cuts the lineage with files that outlive any executor, and gives the planner
    the table's real size, so that a later join broadcasts it only when small.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, stem: str) -> str:
    """``stem``, or a variation of it that no column of ``frame`` has."""
    taken = {c.lower() for c in frame.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem


def with_row_ids(documents: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """The documents and the name of a column that tells their rows apart.

    This is the id, unless ids repeat or are missing: then the rows are stored
    with a number each, so that none is taken for another.
    """
    repeats = documents.groupBy(id_column).agg(F.count("*").alias("n")).where((F.col("n") > 1) | F.col(id_column).isNull())
    if repeats.isEmpty():
        return documents, id_column
    row = free_name(documents, "row_id")
    return stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row
