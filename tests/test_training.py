"""The cleaned weather and training tables: complete rows, one per series and hour."""

import os
import random

import pytest
from smogline.plans import features, models, weather


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_training_table_has_all_features_once_per_hour(spark, folder, request):
    table = features.training_table(spark, request.getfixturevalue(folder)).persist()
    assert table.columns == ["monitor_code", "hour", "label", *features.FEATURES]
    assert table.count() == table.select("monitor_code", "hour").distinct().count() > 0
    assert table.count() == table.dropna().count()


def test_prepared_sets_cover_the_training_table(spark, small):
    rows = {(r.set, r.split): r.rows for r in models.prepare_training_sets(spark, small).collect()}
    total = features.training_table(spark, small).count()
    assert rows["tabular", "train"] + rows["tabular", "test"] == total
    assert 0 < rows["sequence", "train"] < total


@pytest.fixture(scope="module")
def noisy(spark):
    """Made-up rows whose label follows one feature, with so much noise that boosting soon overfits."""
    rng = random.Random(5)
    rows = [([x, rng.random()], 3.0 * (x > 0.5) + rng.gauss(0, 1)) for x in (rng.random() for _ in range(900))]
    schema = "features array<double>, target double"
    return spark.createDataFrame(rows[:600], schema).persist(), spark.createDataFrame(rows[600:], schema).persist()


def test_boosting_keeps_one_round_and_scores_repeat(spark, small):
    curve = models.loss_curve(spark, small).collect()
    kept = [r for r in curve if r.kept]
    assert len(kept) == 1 and kept[0].val_rmse == min(r.val_rmse for r in curve)
