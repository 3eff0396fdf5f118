"""Raw PM deliveries to the current readings table.

Deliveries are dirty: whole rows arrive more than once (same ``delivery_seq``),
corrections re-send a ``(monitor_code, observed_at)`` with a later
``loaded_at`` and a new ``delivery_seq``, and arrival order has nothing to do
with measurement time. The current table keeps, per key, the delivery with the
greatest ``(loaded_at, delivery_seq)`` and counts the distinct deliveries seen.

Scale notes: both reductions are hash aggregates with a map-side partial step,
so a group of copies collapses inside each map task before anything is
shuffled, and the shuffle key ``(monitor_code, observed_at)`` is fine-grained
even when one monitor holds a large share of all rows.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordered import spread_long

KEY = ["monitor_code", "observed_at"]
CURRENT_COLUMNS = ["monitor_code", "observed_at", "pm10", "pm25", "loaded_at",
                   "delivery_seq", "versions"]
QUARANTINE_COLUMNS = ["delivery_seq", "monitor_code", "batch_id", "loaded_at", "reason"]
MISSING_OBSERVED_AT = "missing_observed_at"


def nan_to_null(c: str | Column) -> Column:
    """NaN is never a measurement; treat it as missing from the first step on."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def _record() -> Column:
    return F.struct(nan_to_null("pm10").alias("pm10"), nan_to_null("pm25").alias("pm25"),
                    F.col("loaded_at"), F.col("delivery_seq"))


def _version_order() -> Column:
    return F.struct(F.col("loaded_at"), F.col("delivery_seq"))


def accepted_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("observed_at").isNotNull())


def current_readings(raw: DataFrame, rows: int = 0) -> DataFrame:
    """One row per (monitor_code, observed_at): the latest delivery and its version count.

    With the number of ``rows``, a long table is grouped in more parts, not in larger ones.
    """
    agg = (spread_long(accepted_rows(raw), *KEY, rows=rows).groupBy(*KEY)
           .agg(F.max_by(_record(), _version_order()).alias("cur"),
                F.count_distinct("delivery_seq").alias("versions")))
    return agg.select(*KEY, "cur.pm10", "cur.pm25", "cur.loaded_at", "cur.delivery_seq",
                      "versions")


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Rows ingestion rejects, one per distinct delivery, with the reason."""
    rejected = raw.where(F.col("observed_at").isNull())
    return (rejected.groupBy("delivery_seq")
            .agg(F.min("monitor_code").alias("monitor_code"),
                 F.min("batch_id").alias("batch_id"),
                 F.min("loaded_at").alias("loaded_at"))
            .withColumn("reason", F.lit(MISSING_OBSERVED_AT))
            .select(*QUARANTINE_COLUMNS))


def reading_versions(raw: DataFrame) -> DataFrame:
    """Every delivery of each reading with the time span in which it was current.

    Versions of a ``(monitor_code, observed_at)`` are numbered from 1 by load time
    and ``delivery_seq``; copies of a delivery count once. ``valid_to`` is null for
    the current version, and equals ``valid_from`` where the next was loaded at once.
    """
    deliveries = accepted_rows(raw).groupBy(*KEY, "delivery_seq", "loaded_at").agg(
        F.max(nan_to_null("pm10")).alias("pm10"), F.max(nan_to_null("pm25")).alias("pm25"))
    order = Window.partitionBy(*KEY).orderBy("loaded_at", "delivery_seq")
    return deliveries.select(*KEY, F.row_number().over(order).alias("version"), "pm10", "pm25", "delivery_seq",
                             F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"))


def readings_at(versions: DataFrame, moment) -> DataFrame:
    """The readings that were current at ``moment``, rebuilt from their versions."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _batch_state(raw: DataFrame) -> DataFrame:
    """Each accepted delivery in the form of a stored row: its record and the set of its own id."""
    return accepted_rows(raw).select(*KEY, _record().alias("cur"),
                                     F.array_compact(F.array("delivery_seq")).alias("seqs"))


def _merge_states(states: DataFrame) -> DataFrame:
    """Per key the latest record and all deliveries seen; copies of a delivery collapse before the shuffle."""
    merged = (states.groupBy(*KEY)
              .agg(F.max_by(F.col("cur"), F.struct(F.col("cur.loaded_at"),
                                                   F.col("cur.delivery_seq"))).alias("cur"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("seqs"))))
                   .alias("seqs")))
    return merged


def _stored_rows(states: DataFrame) -> DataFrame:
    return (states.select(*KEY, "cur.pm10", "cur.pm25", "cur.loaded_at", "cur.delivery_seq",
                          F.size("seqs").cast("bigint").alias("versions"), "seqs")
            .withColumn("year", F.year("observed_at"))
            .withColumn("month", F.month("observed_at")))


def touched_months(rows: DataFrame) -> list[tuple[int, int]]:
    """Distinct (year, month) of observation times: at most a few per batch."""
    return [(r["y"], r["m"]) for r in rows.where(F.col("observed_at").isNotNull()).select(
        F.year("observed_at").alias("y"), F.month("observed_at").alias("m"))
        .distinct().collect()]


BATCH_SCHEMA = "batch string, number int, version string, year int, month int"


class ConcurrentMergeError(RuntimeError):
    """Another batch is being merged into the store, or its merge was stopped half-way."""


class ReadingsStore:
    """The current readings table on shared storage, kept up to date by upserts.

    Layout under ``root``:

    * ``current/version=V/year=Y/month=M`` - the table by observation month; an
      upsert writes the months that a batch touches as a new version and leaves
      the old one as it is. Each row also stores the sorted set of delivery ids
      it has absorbed;
    * ``quarantine/batch=ID`` - rejected rows of each batch;
    * ``claims/N`` - the batch that the N-th merge takes in; written before it
      starts, so that two merges at the same time can't both build on one state;
    * ``batches/ID`` - the version and months of each merged batch. This
      record is written last: until it is there, readers see the old version.

    A merge is idempotent: re-merging a batch (for example after a crash
    between the table write and the marker) leaves the table unchanged,
    because version counts come from the stored delivery sets, not from
    running totals. Merging batches in any order gives the same table. While one
    batch is being merged, another is refused with ``ConcurrentMergeError``; a
    merge that was stopped must be repeated before the next batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current_path = f"{self.root}/current"
        self.quarantine_path = f"{self.root}/quarantine"
        self.batches_path = f"{self.root}/batches"

    def _file(self, path: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        files, jpath = self._file(path)
        return files.exists(jpath)

    def _claim(self, number: int, batch: str) -> None:
        """Take the ``number``-th merge for ``batch``; the file system lets only one writer create the file."""
        files, jpath = self._file(f"{self.root}/claims/{number}")
        try:
            claim = files.create(jpath, False)
        except Py4JJavaError:
            if not files.exists(jpath):
                raise
            claim = files.open(jpath)
            owner = claim.readUTF()
            claim.close()
            if owner != batch:
                raise ConcurrentMergeError(f"batch {owner} is being merged; repeat it if it was stopped") from None
            return
        claim.writeUTF(batch)
        claim.close()

    def _batches(self) -> DataFrame | None:
        return self.spark.read.schema(BATCH_SCHEMA).option("recursiveFileLookup", True).parquet(self.batches_path) if self._exists(self.batches_path) else None

    def merged_batches(self) -> set[str]:
        batches = self._batches()
        return set() if batches is None else {r.batch for r in batches.select("batch").distinct().collect()}

    def stored(self, months: list[tuple[int, int]] | None = None) -> DataFrame | None:
        """The stored rows in their latest version, of some months or all; None before the first."""
        batches = self._batches()
        if batches is None:
            return None
        latest = batches.where("month is not null").groupBy("year", "month").agg(
            F.max_by("version", "number").alias("version")).collect()  # one row per month
        parts = [r for r in latest if months is None or (r.year, r.month) in set(months)]
        if not latest:
            return None
        wanted = F.lit(False)
        for r in parts:
            wanted = wanted | ((F.col("version") == r.version) & (F.col("year") == r.year) & (F.col("month") == r.month))
        return self.spark.read.option("basePath", self.current_path).parquet(
            *sorted({f"{self.current_path}/version={r.version}" for r in latest})).where(wanted)

    def merge_batch(self, raw: DataFrame, batch: str) -> bool:
        """Upsert one delivery batch; returns False when it was merged before."""
        batches, number = self._batches(), 0
        if batches is not None:
            known, last = batches.agg(F.max(F.col("batch") == batch), F.max("number")).first()
            if known:
                return False
            number = 0 if last is None else last + 1
        self._claim(number, batch)
        (quarantined_readings(raw).write.mode("overwrite")
         .parquet(f"{self.quarantine_path}/batch={batch}"))
        months = touched_months(raw)
        version = f"v{uuid.uuid4().hex}"
        if months:
            states, existing = _batch_state(raw), self.stored(months)
            if existing is not None:
                states = existing.select(*KEY, F.struct("pm10", "pm25", "loaded_at", "delivery_seq").alias("cur"),
                                         "seqs").unionByName(states)
            merged = _stored_rows(_merge_states(states))
            # Balanced by size: a month with many rows is written by several tasks.
            (merged.hint("rebalance", "year", "month").write.partitionBy("year", "month")
             .parquet(f"{self.current_path}/version={version}"))
        self._record(batch, number, version, months)
        return True

    def _record(self, batch: str, number: int, version: str, months: list[tuple[int, int]]) -> None:
        rows = [(batch, number, version, y, m) for y, m in months or [(None, None)]]
        (self.spark.createDataFrame(rows, BATCH_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.batches_path}/{uuid.uuid5(uuid.NAMESPACE_URL, batch).hex}"))

    def current(self) -> DataFrame:
        return self.stored().select(*CURRENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        q = self.spark.read.parquet(self.quarantine_path)
        return (q.groupBy("delivery_seq")
                .agg(F.min("monitor_code").alias("monitor_code"),
                     F.min("batch_id").alias("batch_id"),
                     F.min("loaded_at").alias("loaded_at"),
                     F.min("reason").alias("reason"))
                .select(*QUARANTINE_COLUMNS))


def ingest_readings(spark: SparkSession, raw: DataFrame, root: str,
                    batch: str = "full-load") -> ReadingsStore:
    """Write the current table (partitioned by observation year) and the quarantine."""
    store = ReadingsStore(spark, root)
    store.merge_batch(raw, batch)
    return store


def default_cutoff(raw: DataFrame) -> Column:
    """The latest ``loaded_at`` within 2022, or at all, the default split of a replayed delivery."""
    latest = F.max(F.when(F.year("loaded_at") == 2022, F.col("loaded_at")))
    return raw.agg(F.coalesce(latest, F.max("loaded_at"))).first()[0]


def split_by_cutoff(raw: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(cutoff).cast("timestamp_ntz")
    early = F.coalesce(F.col("loaded_at") < cut, F.lit(False))
    return raw.where(early), raw.where(~early)
