"""Spark session settings and shared scratch locations.

All jobs read wall-clock ``TIMESTAMP_NTZ`` values and never convert between
zones; the session zone is pinned to UTC so that the few expressions that pass
through a zoned ``TIMESTAMP`` round-trip unchanged. ANSI mode stays on, so
malformed input must go through ``try_*`` functions or explicit guards.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "smogline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    On a cluster, leave ``master`` unset and let the launcher decide; the
    shuffle partition count should then be sized so that one partition of the
    largest shuffle fits in executor memory (roughly input bytes / 128 MB).
    ``checkpoint_dir`` names the folder shared by driver and executors; it is
    used only where ``spark.checkpoint.dir`` is unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  driver_memory: str = "16g", app_name: str = "smogline-local",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A single-machine session for tests and benchmarks (driver = executor)."""
    return build_session(f"local[{cores}]", app_name=app_name,
                         shuffle_partitions=shuffle_partitions or cores,
                         extra={"spark.driver.memory": driver_memory},
                         checkpoint_dir=checkpoint_dir)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, naming ``fallback`` only if none is set.

    ``spark.checkpoint.dir`` wins, then a folder given earlier to
    ``setCheckpointDir``. A session with neither must say where shared files go:
    on a cluster a machine-local default would lose them.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    active = context.getCheckpointDir()
    if active is None:
        folder = configured or fallback
        if not folder:
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir or pass a shared folder")
        context.setCheckpointDir(folder)
        active = context.getCheckpointDir()
    return configured or active


def stored_once(df: DataFrame) -> DataFrame:
    """The rows kept in the shared checkpoint folder, so that no later step derives them again.

    A session without such a folder gets them as they are.
    """
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "smogline", f"{name}-{uuid.uuid4().hex[:12]}")
