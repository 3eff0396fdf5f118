"""Readers for the six raw inputs of the air-quality workload.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Readers
only declare the scan: Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("monitors", "pm_readings", "sheet_rows", "weather_reports",
          "forecast_requests", "map_elements")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw table; the folder is given by the caller."""
    return spark.read.parquet(table_path(folder, name))


def pm_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pm_readings")


def monitors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monitors")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def weather_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_reports")


def forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_requests")


def map_elements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "map_elements")
