"""Streaming maintenance of the current readings table and its hourly means.

Deliveries land as Parquet files in a source folder. Each micro-batch is
upserted into a :class:`~smogline.sources.readings.ReadingsStore` through
``foreachBatch``; the batch id doubles as the batch name the store records, so
a batch Spark replays after a failure or restart is skipped, and the upsert
itself is idempotent. The stream's checkpoint lives under the shared
``spark.checkpoint.dir`` (or a folder the caller gives), never on a local disk.

The hourly table is derived, not accumulated: after each upsert the hours of
the months the batch touched are recomputed from the stored current rows, so a
correction replaces its earlier value instead of adding to it, and a late row
updates its hour however late it arrives. Only the touched month partitions
are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.timecols import floor_hour
from ..plans.readings import hourly_readings
from ..sources.readings import ReadingsStore, current_readings, touched_months

DELIVERY_COLUMNS = ["monitor_code", "observed_at", "pm10", "pm25", "loaded_at", "delivery_seq"]
HOURLY_COLUMNS = ["monitor_code", "hour", "pm10", "n_readings", "n_values"]


def delivery_stream(spark: SparkSession, source: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery files of ``source`` as a stream with a declared schema."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


class HourlyTable:
    """Hourly PM10 means per monitor, partitioned by year and month under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/hourly"

    def refresh(self, store: ReadingsStore, months: list[tuple[int, int]]) -> None:
        if not months:
            return
        hourly = (hourly_readings(store.stored(months))
                  .withColumn("year", F.year("hour")).withColumn("month", F.month("hour")))
        # Balanced by size: a month with many monitors is written by several tasks.
        (hourly.hint("rebalance", "year", "month").write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("year", "month").parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*HOURLY_COLUMNS)


class UpsertBatches:
    """``foreachBatch`` sink: upsert into the store, then refresh touched hours."""

    def __init__(self, store: ReadingsStore, stream: str, hourly: HourlyTable | None = None):
        """``stream`` tells this stream's batches from those of others, whose numbers start at 0 too."""
        self.store = store
        self.stream = stream
        self.hourly = hourly

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.store.merge_batch(batch, f"stream-{self.stream}-{batch_id}")
            if self.hourly is not None:
                # Recomputed even when the upsert was skipped as a replay, so a
                # stop between the two writes cannot leave stale hours behind.
                self.hourly.refresh(self.store, touched_months(batch))
        finally:
            batch.unpersist()


def run_upsert_stream(spark: SparkSession, source: str, schema: StructType, root: str,
                      checkpoint: str, with_hourly: bool = False,
                      max_files_per_trigger: int | None = None
                      ) -> tuple[ReadingsStore, HourlyTable | None]:
    """Process every delivery file available now, resuming from ``checkpoint``."""
    store = ReadingsStore(spark, root)
    hourly = HourlyTable(spark, root) if with_hourly else None
    query = (delivery_stream(spark, source, schema, max_files_per_trigger)
             .writeStream.foreachBatch(UpsertBatches(store, uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex, hourly))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store, hourly


# ------------------------------------------------- hours that close

class ClosedHours:
    """``foreachBatch`` sink: hourly PM10 means that are emitted once, when their hour has closed.

    An hour closes, for all monitors at once, with the earliest load of any row
    observed at least ``lateness_hours`` after the hour's end. Rows of the hour
    that were loaded later are dropped. The closing time follows from the data
    alone, so the size of the batches and restarts change nothing; deliveries must
    arrive in the order of ``loaded_at``.

    Each batch N writes ``final/batch=N`` (its closed hours), ``open/batch=N`` (rows
    of hours still open) and ``loads/batch=N`` (first and last load per observed
    hour: one row an hour, whatever the number of readings), all derived from the
    state of batch N - 1, so a batch that runs again gives the same files.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_hours: int = 6):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness_hours = lateness_hours

    def _read(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}/batch={batch_id}")

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")

    def _counted(self, rows: DataFrame, loads: DataFrame) -> DataFrame:
        """The rows that count, with the time at which their hour closed, if it has."""
        # Latest hour first: a frame that starts at the first row grows with each hour instead of being read anew.
        hours = Window.orderBy(-F.unix_seconds(F.col("hour").cast("timestamp")))
        later = hours.rangeBetween(Window.unboundedPreceding, -(self.lateness_hours + 1) * 3600)
        closings = loads.select("hour", F.min("first_load").over(later).alias("closed_at"))
        # One row an hour: sent to all tasks, so that no reading moves to meet its hour.
        return rows.withColumn("hour", floor_hour("observed_at")).join(F.broadcast(closings), "hour").where(
            "closed_at is null or loaded_at <= closed_at")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("observed_at is not null").select(*DELIVERY_COLUMNS)
        loads = rows.groupBy(floor_hour("observed_at").alias("hour")).agg(
            F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"))
        if batch_id:
            rows = self._read("open", batch_id - 1).unionByName(rows)
            loads = self._read("loads", batch_id - 1).unionByName(loads).groupBy("hour").agg(
                F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"))
        self._write(loads, "loads", batch_id)
        loads = self._read("loads", batch_id)
        newest = loads.agg(F.max("last_load")).first()[0]
        counted = self._counted(rows, loads)
        # Rows loaded at the newest time may still follow, so hours closed right then wait.
        final = F.coalesce(F.col("closed_at") < F.lit(newest).cast("timestamp_ntz"), F.lit(False))
        self._write(hourly_readings(current_readings(counted.where(final))), "final", batch_id)
        self._write(counted.where(~final).select(*DELIVERY_COLUMNS), "open", batch_id)

    def read(self, input_ended: bool = False) -> DataFrame:
        """The closed hours; with ``input_ended`` also those that the very last load closed."""
        final = self.spark.read.parquet(f"{self.root}/final").select(*HOURLY_COLUMNS)
        if not input_ended:
            return final
        last = self.spark.read.parquet(f"{self.root}/loads").agg(F.max("batch")).first()[0]
        if last is None:
            return final
        waiting = self._counted(self._read("open", last), self._read("loads", last)).where("closed_at is not null")
        return final.unionByName(hourly_readings(current_readings(waiting)).select(*HOURLY_COLUMNS))


def run_closed_hours(spark: SparkSession, source: str, schema: StructType, root: str, checkpoint: str,
                     lateness_hours: int = 6, max_files_per_trigger: int | None = None) -> ClosedHours:
    """Process every delivery file available now, resuming from ``checkpoint``."""
    hours = ClosedHours(spark, root, lateness_hours)
    query = (delivery_stream(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(hours)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return hours
