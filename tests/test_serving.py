"""Forecast serving: strict validation before any write, a missing model path
fails, lenient scoring gives 24 finite predictions per valid case, and the
written documents read back to the same nested rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from smogline.plans import forecast as fc
from smogline.plans import serving
from smogline.sources import requests as rq
from smogline.sources.tables import forecast_requests


@pytest.fixture(scope="module")
def model_path(spark, small):
    from smogline.session import scratch_path
    return serving.train_forecast_model(spark, small, scratch_path(spark, "test_model"))


def test_strict_mode_names_first_bad_case_and_writes_nothing(spark, odd, model_path, scratch):
    req = forecast_requests(spark, odd)
    bad = rq.first_failure(rq.validate_cases(req))
    assert bad is not None
    out = os.path.join(scratch, "strict")
    with pytest.raises(ValueError, match=f"request_id={bad['request_id']!r} "
                                         f"case_pos={bad['case_pos']}"):
        serving.serve_forecasts(spark, req, model_path, out, strict=True)
    assert not os.path.exists(out)


def test_missing_model_path_fails(spark, small, scratch):
    with pytest.raises(FileNotFoundError):
        serving.serve_forecasts(spark, forecast_requests(spark, small),
                                os.path.join(scratch, "no-model"), os.path.join(scratch, "o"))


def test_lenient_scoring_and_documents(spark, odd, model_path, scratch):
    req = forecast_requests(spark, odd)
    out = os.path.join(scratch, "lenient")
    rows = serving.serve_forecasts(spark, req, model_path, out, strict=False)
    valid = rq.validate_cases(req).where(F.col("error").isNull()).count()
    invalid = rq.validate_cases(req).where(F.col("error").isNotNull()).count()
    got = rows.collect()
    assert len(got) == 24 * valid
    assert all(math.isfinite(r["pm10_pred"]) for r in got)
    assert all(r["timestamp"].endswith("Z") and len(r["timestamp"]) == 17 for r in got)
    assert spark.read.parquet(f"{out}/rejects").count() == invalid
    docs = fc.read_prediction_documents(spark, f"{out}/documents")
    assert docs.count() == valid
    per_case = {(r["request_id"], r["case_id"], r["position"]): len(r["forecast"])
                for r in docs.collect()}
    assert set(per_case.values()) == {24}
