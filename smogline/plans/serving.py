"""Forecast serving: score validated forecast cases with a saved boosted model
and write the predictions as JSON documents.

A case's 24 feature rows are built from its own request (see
:mod:`smogline.plans.forecast`), scaled with the scaler saved next to the
model, scored, and the label scaling is inverted back to ug/m3. Scoring is a
per-row model transform: it adds no shuffle beyond the joins on the case key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import gbt
from ..models.scaling import ColumnScaler
from ..session import scratch_path
from ..sources import requests as rq
from ..sources import tables
from . import forecast as fc
from . import models

KEY = rq.CASE_KEY
PREDICTION_COLUMNS = ["request_id", "case_pos", "case_id", "timestamp", "pm10_pred"]
# Forecast feature columns in the model's feature order.
FORECAST_FEATURES = ["year", "dayofyear", "hour", "week", "month", "dayofweek", "day",
                     "month_dummy", "hour_dummy", "day_dummy", "station_code", "latitude",
                     "longitude", "wind_dir", "wind_speed", "temperature",
                     "sea_level_pressure", "cloud_amount"]


def train_forecast_model(spark: SparkSession, folder: str, path: str) -> str:
    """Fit the boosted PM10 model on the project's tables and save it with its scaler."""
    result, scaler, _, _ = models.fit_boosted(models.frame(spark, folder))
    gbt.save_model(spark, result.model, scaler, path)
    return path


def score_features(model, scaler: ColumnScaler, feats: DataFrame) -> DataFrame:
    x = feats.select(*KEY, "h", F.array(*[F.col(c).cast("double") for c in FORECAST_FEATURES])
                     .alias("features"))
    return (gbt.predict(model, scaler.apply(x))
            .select(*KEY, "h", scaler.invert_label(F.col("prediction")).alias("pm10_pred")))


def forecast_rows(requests: DataFrame, model, scaler: ColumnScaler, strict: bool = True,
                  rejects_path: str | None = None) -> DataFrame:
    """24 formatted, scored rows per valid case.

    Strict mode fails on the first invalid case by (request_id, case_pos)
    before anything is written; lenient mode writes invalid cases with their
    error to ``rejects_path`` (when given) and scores the rest.
    """
    validated = rq.validate_cases(requests)
    if strict:
        rq.require_valid(validated)
    elif rejects_path:
        (validated.where(F.col("error").isNotNull()).select(*KEY, "case_id", "error")
         .write.mode("overwrite").parquet(rejects_path))
    hours_df = fc.horizon(validated)
    latest = rq.latest_observation(rq.flatten_history(requests))
    feats = fc.feature_rows(hours_df, latest, fc.case_fallbacks(requests))
    scored = score_features(model, scaler, feats)
    stamped = hours_df.select(*KEY, "case_id", "h", fc.format_instant("ts").alias("timestamp"))
    return stamped.join(scored, [*KEY, "h"], "inner")


def write_forecasts(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Store the rows, then the nested JSON documents built from the stored rows."""
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    fc.write_prediction_documents(fc.nest(stored), f"{out}/documents")
    return stored.select(*PREDICTION_COLUMNS)


def serve_forecasts(spark: SparkSession, requests: DataFrame, model_path: str, out: str,
                    strict: bool = True) -> DataFrame:
    """Load the saved model (a missing path fails), score and write the documents."""
    model, scaler = gbt.load_model(spark, model_path)
    rows = forecast_rows(requests, model, scaler, strict,
                         None if strict else f"{out}/rejects")
    return write_forecasts(spark, rows, out)


def forecast_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for every valid forecast case; invalid cases go to the rejects.

    The request tables carry invalid cases on purpose, so this job runs in
    lenient mode; :func:`serve_forecasts` defaults to strict.
    """
    model_path = train_forecast_model(spark, folder, scratch_path(spark, "forecast_model"))
    return serve_forecasts(spark, tables.forecast_requests(spark, folder), model_path,
                           scratch_path(spark, "forecasts"), strict=False)


def forecast_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Nested forecasts written as prediction documents and read back."""
    nested = fc.nest_forecasts(spark, folder)
    out = scratch_path(spark, "prediction_documents")
    fc.write_prediction_documents(nested, out)
    return fc.read_prediction_documents(spark, out)
