"""Model jobs on the model frame: scaling, splits, windows, kNN, boosted trees.

Each job checkpoints the model frame once (a reliable checkpoint in the
shared folder) so that the long preparation lineage is cut before the
iterative model steps, and an executor loss never replays it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..models import gbt, knn, splits
from ..models.metrics import regression_metrics as metrics_of
from ..models.scaling import ColumnScaler
from ..operators.select import best_candidate, top_rows
from ..session import scratch_path
from . import features

N_FEATURES = len(features.FEATURES)
SPLIT_SEED = 42
VALIDATION_SEED = 2025
KNN_K = 5
SWEEP_MAX_K = 20
# Rounds that the jobs train for, so that one ends within minutes: every round is
# several Spark jobs. For runs that may take thousands there is gbt.train_boosted.
JOB_ROUNDS = 40
JOB_PATIENCE = 10
SEQUENCE_PASSES = 30
SEQUENCE_DEPTH = 4


def frame(spark: SparkSession, folder: str) -> DataFrame:
    return features.model_frame(spark, folder).checkpoint(eager=True)


# ---------------------------------------------------------------- scaling and splits

def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature and the label standardized by mean and population deviation."""
    mf = frame(spark, folder)
    scaler = ColumnScaler.fit(mf, "standard", N_FEATURES)
    scaler.save(spark, scratch_path(spark, "standard_scaler"))
    return scaler.apply(mf).select("monitor_code", "hour", "features", "label")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature and the label scaled to the unit interval."""
    mf = frame(spark, folder)
    scaler = ColumnScaler.fit(mf, "minmax", N_FEATURES)
    scaler.save(spark, scratch_path(spark, "minmax_scaler"))
    return scaler.apply(mf).select("monitor_code", "hour", "features", "label")


def model_store(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the standard scaler, save it, load it back and show the loaded statistics."""
    mf = frame(spark, folder)
    scaler = ColumnScaler.fit(mf, "standard", N_FEATURES)
    path = scratch_path(spark, "scaler")
    scaler.save(spark, path)
    return ColumnScaler.load(spark, path).to_frame(spark)


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random train/test split with an exact test size."""
    return splits.random_split(frame(spark, folder), 0.2, SPLIT_SEED) \
        .select("monitor_code", "hour", "split")


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per-monitor split in time order: the earliest 80 percent train."""
    return splits.ordered_split(frame(spark, folder)).select("monitor_code", "hour", "pos",
                                                              "split")


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-step feature windows per monitor, labelled by the following row."""
    return splits.sequence_windows(frame(spark, folder))


def sequence_windows_global(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-step windows over one global station-by-station order."""
    return splits.global_sequence_windows(frame(spark, folder))


def tabular_sets(mf: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, ColumnScaler]:
    """Random split; standard scaler fitted on train rows, applied to both."""
    sp = splits.random_split(mf, 0.2, seed)
    scaler = ColumnScaler.fit(sp.where(F.col("split") == "train"), "standard", N_FEATURES)
    sets = scaler.apply(sp).select("monitor_code", "hour", "split", "features",
                                   F.col("label").alias("target"))
    return sets, scaler


def write_tabular_sets(spark: SparkSession, sets: DataFrame, scaler: ColumnScaler,
                       out: str) -> None:
    """CSV per split with header feature_0..feature_N,target (no index), plus the scaler."""
    cols = [F.col("features")[i].alias(f"feature_{i}") for i in range(N_FEATURES)]
    for split in ("train", "test"):
        (sets.where(F.col("split") == split).select(*cols, "target")
         .write.mode("overwrite").option("header", True).csv(f"{out}/{split}"))
    scaler.save(spark, f"{out}/scaler", overwrite=True)


def tabular_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled train and test rows for tabular models, also written as CSV with their scaler."""
    sets, scaler = tabular_sets(frame(spark, folder))
    write_tabular_sets(spark, sets, scaler, scratch_path(spark, "tabular_sets"))
    return sets.select("split", "features", "target")


def sequence_sets(mf: DataFrame) -> tuple[DataFrame, ColumnScaler]:
    sp = splits.ordered_split(mf)
    scaler = ColumnScaler.fit(sp.where(F.col("split") == "train"), "minmax", N_FEATURES)
    return splits.split_windows(scaler.apply(sp), mf.count()), scaler


def store_windows(spark: SparkSession, windows: DataFrame, scaler: ColumnScaler,
                  out: str) -> DataFrame:
    """Store windows partitioned by split, save the fitted minima and maxima,
    and return the windows read back."""
    windows.write.mode("overwrite").partitionBy("split").parquet(f"{out}/windows")
    scaler.save(spark, f"{out}/scaler", overwrite=True)
    return spark.read.parquet(f"{out}/windows").select("split", "monitor_code", "hour", "steps",
                                                       "label")


def sequence_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaled ten-step windows per monitor and split, stored and reloaded."""
    windows, scaler = sequence_sets(frame(spark, folder))
    return store_windows(spark, windows, scaler, scratch_path(spark, "sequence_sets"))


# ---------------------------------------------------------------- nearest neighbours

def knn_inputs(mf: DataFrame) -> tuple[DataFrame, DataFrame]:
    sp = splits.ordered_split(mf).checkpoint()
    train = sp.where(F.col("split") == "train")
    scaler = ColumnScaler.fit(train, "standard", N_FEATURES)
    cols = ["monitor_code", "hour", "features", "label"]
    scaled = scaler.scale_features(F.col("features"))
    tr = train.select(*cols).withColumn("features", scaled)
    te = sp.where(F.col("split") == "test").select(*cols).withColumn("features", scaled)
    return tr, te


def knn_rows(spark: SparkSession, folder: str, k: int = KNN_K,
             approximate: bool = False) -> DataFrame:
    tr, te = knn_inputs(frame(spark, folder))
    return knn.knn_regress(tr, te, k, approximate)


def knn_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distance-weighted kNN predictions (k = 5) for every test row."""
    return knn_rows(spark, folder)


def knn_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate kNN predictions, from the cells nearest to each test row."""
    return knn_rows(spark, folder, approximate=True)


def sweep_inputs(mf: DataFrame) -> tuple[DataFrame, DataFrame]:
    sp = splits.ordered_split(mf).where(F.col("split") == "train").checkpoint()
    inner = F.floor(F.lit(0.8) * F.col("_cut"))
    pool = sp.where(F.col("pos") < inner)
    val = sp.where(F.col("pos") >= inner)
    scaler = ColumnScaler.fit(pool, "standard", N_FEATURES)
    cols = ["monitor_code", "hour", "features", "label"]
    scaled = scaler.scale_features(F.col("features"))
    return (pool.select(*cols).withColumn("features", scaled),
            val.select(*cols).withColumn("features", scaled))


def knn_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Validation MSE and R^2 for k = 1..20, best k marked; the pool and that k are saved as the model."""
    pool, val = sweep_inputs(frame(spark, folder))
    sweep = knn.knn_sweep(pool, val, SWEEP_MAX_K)
    save_knn_model(pool, sweep, scratch_path(spark, "knn"))
    return sweep


def save_knn_model(pool: DataFrame, sweep: DataFrame, out: str) -> None:
    """Keep the neighbour pool and the chosen k as the model."""
    pool.write.parquet(f"{out}/pool")
    sweep.where("best").select("k").write.parquet(f"{out}/k")


def best_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """The k with the lowest validation MSE, the smallest on a tie."""
    return best_candidate(knn_sweep(spark, folder), "k", "mse")


def mean_model_rows(mf: DataFrame) -> DataFrame:
    sp = splits.ordered_split(mf)
    means = sp.where(F.col("split") == "train").groupBy("monitor_code") \
        .agg(F.avg("label").alias("prediction"))
    return sp.where(F.col("split") == "test").join(means, "monitor_code", "left") \
        .select(F.lit("mean").alias("model"), "label", "prediction")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE, RMSE and R^2 of kNN and of a per-monitor mean baseline."""
    mf = frame(spark, folder)
    tr, te = knn_inputs(mf)
    rows = knn.knn_regress(tr, te, KNN_K).select(F.lit("knn").alias("model"), "label",
                                                   "prediction")
    return metrics_of(rows.unionByName(mean_model_rows(mf)))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 test rows in time order beside their kNN predictions."""
    train, test = knn_inputs(frame(spark, folder))
    first = top_rows(test, [F.col("hour"), F.col("monitor_code")], 100)
    rows = knn.knn_regress(train, first, KNN_K)
    w = Window.orderBy("hour", "monitor_code")
    # At most 100 rows: numbering them in one partition is bounded by the limit.
    return rows.select(F.row_number().over(w).alias("_i"), "monitor_code", "hour", "label",
                       "prediction").select((F.col("_i") - 1).cast("int").alias("idx"),
                                            "monitor_code", "hour", "label", "prediction")


# ---------------------------------------------------------------- boosted trees

def boosting_parts(mf: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, ColumnScaler]:
    """(fit rows, validation rows, test rows, scaler) of the tabular sets."""
    sets, scaler = tabular_sets(mf)
    train = sets.where(F.col("split") == "train").drop("split")
    inner = splits.random_split(train, 0.2, VALIDATION_SEED)
    return (inner.where(F.col("split") == "train"), inner.where(F.col("split") == "test"),
            sets.where(F.col("split") == "test"), scaler)


def fit_boosted(mf: DataFrame, max_rounds: int = JOB_ROUNDS, patience: int = JOB_PATIENCE):
    fit_rows, val_rows, test_rows, scaler = boosting_parts(mf)
    result = gbt.train_rounds(fit_rows, val_rows, "target", max_rounds, patience)
    return result, scaler, val_rows, test_rows


def gbt_train(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees on the tabular sets; metrics on validation and test rows."""
    result, scaler, val_rows, test_rows = fit_boosted(frame(spark, folder))
    path = scratch_path(spark, "gbt")
    gbt.save_model(spark, result.model, scaler, path)
    spark.createDataFrame(result.curve, "round int, train_rmse double, val_rmse double") \
        .write.mode("overwrite").parquet(f"{path}/loss_curve")
    scored = gbt.predict(result.model, val_rows.withColumn("split", F.lit("validation"))) \
        .unionByName(gbt.predict(result.model, test_rows))
    m = metrics_of(scored, ["split"], "target", "prediction")
    return m.select("split", F.lit(result.kept_rounds).cast("int").alias("rounds"),
                    "mae", "mse", "rmse", "r2")


def loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation RMSE after each boosting round, kept round marked."""
    result, _, _, _ = fit_boosted(frame(spark, folder))
    curve = spark.createDataFrame(result.curve, "round int, train_rmse double, val_rmse double")
    return curve.withColumn("kept", F.col("round") == result.kept_rounds)


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the tabular sets with a saved boosted model loaded from storage."""
    mf = frame(spark, folder)
    result, scaler, _, _ = fit_boosted(mf)
    path = scratch_path(spark, "gbt")
    gbt.save_model(spark, result.model, scaler, path)
    model, _ = gbt.load_model(spark, path)
    sets, _ = tabular_sets(mf)
    return gbt.predict(model, sets.select("split", "features", "target")) \
        .select("split", "target", "prediction")


# ---------------------------------------------------------------- sequence model

def sequence_parts(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train windows split per monitor in time order: the last 20 percent validate."""
    train = windows.where(F.col("split") == "train").withColumn("features", splits.flatten_steps())
    counts = train.groupBy("monitor_code").agg(F.count(F.lit(1)).alias("_n"))
    ranked = splits.ordered_positions(train).join(counts, "monitor_code")
    cut = F.floor(F.lit(0.8) * F.col("_n"))
    return (ranked.where(F.col("pos") < cut).select("features", "label"),
            ranked.where(F.col("pos") >= cut).select("features", "label"))


def train_sequence_model(spark: SparkSession, windows: DataFrame, out: str,
                         passes: int = SEQUENCE_PASSES) -> DataFrame:
    """Fit the window regressor; save the kept and the last model; return the pass curve."""
    fit_rows, val_rows = sequence_parts(windows)
    result = gbt.train_rounds(fit_rows, val_rows, "label", passes, passes,
                               depth=SEQUENCE_DEPTH)
    result.model.write().overwrite().save(f"{out}/kept")
    result.last.write().overwrite().save(f"{out}/last")
    rows = [(r, tr * tr, va * va) for r, tr, va in result.curve]
    curve = spark.createDataFrame(rows, "epoch int, train_loss double, val_loss double")
    return curve.withColumn("kept", F.col("epoch") == result.kept_rounds)


def sequence_train(spark: SparkSession, folder: str) -> DataFrame:
    """Per-pass training and validation loss of the ten-step window regressor."""
    windows, _ = sequence_sets(frame(spark, folder))
    return train_sequence_model(spark, windows, scratch_path(spark, "sequence_model"))


def score_windows(spark: SparkSession, windows: DataFrame, model_path: str) -> DataFrame:
    if not gbt._path_exists(spark, model_path):
        raise FileNotFoundError(f"no saved sequence model at {model_path}")
    model = gbt.GBTRegressionModel.load(model_path)
    test = windows.where(F.col("split") == "test").withColumn("features", splits.flatten_steps())
    return gbt.predict(model, test).select("monitor_code", "hour", "label", "prediction")


def sequence_score(spark: SparkSession, folder: str) -> DataFrame:
    """Test windows scored with the kept sequence model loaded from storage."""
    windows, _ = sequence_sets(frame(spark, folder))
    out = scratch_path(spark, "sequence_model")
    train_sequence_model(spark, windows, out)
    return score_windows(spark, windows, f"{out}/kept")


# ---------------------------------------------------------------- whole preparation job

def prepare_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tables to stored tabular CSVs, scalers and sequence windows; returns
    the row count of every written part, read back from storage."""
    out = scratch_path(spark, "training_sets")
    values = F.array(*(F.col(c).cast("double") for c in features.FEATURES)).alias("features")
    mf = features.training_table(spark, folder).select("monitor_code", "hour", values, "label").checkpoint()
    sets, scaler = tabular_sets(mf)
    write_tabular_sets(spark, sets, scaler, f"{out}/tabular")
    windows, mm = sequence_sets(mf)
    store_windows(spark, windows, mm, f"{out}/sequence")
    parts = []
    for split in ("train", "test"):
        t = spark.read.option("header", True).csv(f"{out}/tabular/{split}")
        parts.append(t.agg(F.lit("tabular").alias("set"), F.lit(split).alias("split"),
                           F.count(F.lit(1)).alias("rows")))
    seq = spark.read.parquet(f"{out}/sequence/windows").groupBy("split") \
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("sequence").alias("set"), "split",
                                                     "rows")
    out_df = parts[0].unionByName(parts[1]).unionByName(seq)
    return out_df

