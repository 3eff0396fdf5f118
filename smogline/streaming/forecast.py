"""Streaming forecast scoring of request documents as they arrive.

Request files land in a source folder, each request's cases in one file. Every
micro-batch is validated leniently: invalid cases go to the rejects with their
error, valid cases get their 24 scored rows. Both outputs are written under
the batch id with overwrite mode, so a batch replayed after a restart replaces
its own output and no request is scored twice. The model and its scaler are
loaded once, before the stream starts; a missing model path fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..models import gbt
from ..plans.serving import PREDICTION_COLUMNS, forecast_rows


class ScoreBatches:
    """``foreachBatch`` sink scoring each batch of forecast requests."""

    def __init__(self, model, scaler, root: str):
        self.model = model
        self.scaler = scaler
        self.predictions_path = f"{root.rstrip('/')}/predictions"
        self.rejects_path = f"{root.rstrip('/')}/rejects"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = forecast_rows(batch, self.model, self.scaler, strict=False,
                                 rejects_path=f"{self.rejects_path}/batch={batch_id}")
            (rows.select(*PREDICTION_COLUMNS).write.mode("overwrite")
             .parquet(f"{self.predictions_path}/batch={batch_id}"))
        finally:
            batch.unpersist()


def run_scoring_stream(spark: SparkSession, source: str, schema: StructType, model_path: str,
                       root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> ScoreBatches:
    """Score every request file available now, resuming from ``checkpoint``."""
    model, scaler = gbt.load_model(spark, model_path)
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    sink = ScoreBatches(model, scaler, root)
    query = (reader.load(source).writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def scored_rows(spark: SparkSession, sink: ScoreBatches) -> DataFrame:
    return spark.read.parquet(sink.predictions_path).select(*PREDICTION_COLUMNS)


def rejected_cases(spark: SparkSession, sink: ScoreBatches) -> DataFrame:
    return spark.read.parquet(sink.rejects_path).drop("batch")
