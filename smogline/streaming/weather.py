"""Streaming load of weather report files.

Each micro-batch of newly arrived report files is split into accepted rows
(parsed ``ts``, lower-case columns) and rejects (unreadable ``DATE``). Both are
written under a folder named by the batch id with overwrite mode, so a batch
Spark replays after a stop replaces its own earlier output instead of adding
to it: together with the stream checkpoint, every row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.weather import CSV_OPTIONS, accepted_reports, rejected_reports


class ReportBatches:
    """``foreachBatch`` sink writing accepted and rejected rows per batch."""

    def __init__(self, root: str):
        self.accepted_path = f"{root.rstrip('/')}/accepted"
        self.rejects_path = f"{root.rstrip('/')}/rejects"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (accepted_reports(batch).write.mode("overwrite")
             .parquet(f"{self.accepted_path}/batch={batch_id}"))
            (rejected_reports(batch).write.mode("overwrite")
             .parquet(f"{self.rejects_path}/batch={batch_id}"))
        finally:
            batch.unpersist()


def run_report_stream(spark: SparkSession, source: str, schema: StructType, root: str,
                      checkpoint: str, file_format: str = "parquet",
                      max_files_per_trigger: int | None = None) -> ReportBatches:
    """Load every report file available now, resuming from ``checkpoint``."""
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    sink = ReportBatches(root)
    query = (reader.load(source).writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def loaded_reports(spark: SparkSession, sink: ReportBatches) -> DataFrame:
    return spark.read.parquet(sink.accepted_path).drop("batch")


def rejected_report_rows(spark: SparkSession, sink: ReportBatches) -> DataFrame:
    return spark.read.parquet(sink.rejects_path).drop("batch")
