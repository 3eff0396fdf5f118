"""Column scalers fitted with one aggregate and applied as projections.

A scaler holds, per feature position and for the label, an offset and a
scale: ``scaled = (x - offset) / scale``, and 0 for a constant column (scale
0). Standard scaling uses the mean and the population deviation; min-max
scaling the minimum and the range. Only the fitted statistics (a few numbers
per column) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.readings import ReadingsStore


def _path_exists(spark: SparkSession, path: str) -> bool:
    return ReadingsStore(spark, path)._exists(path)


@dataclass(frozen=True)
class ColumnScaler:
    kind: str
    names: tuple[str, ...]
    offsets: tuple[float, ...]
    scales: tuple[float, ...]

    @property
    def n_features(self) -> int:
        return len(self.names) - 1

    @staticmethod
    def _names(n: int) -> tuple[str, ...]:
        return tuple([f"feature_{i}" for i in range(n)] + ["label"])

    @classmethod
    def fit(cls, df: DataFrame, kind: str, n_features: int, features: str = "features",
            label: str = "label") -> "ColumnScaler":
        cols = [F.col(features)[i] for i in range(n_features)] + [F.col(label)]
        if kind == "standard":
            aggs = [f(c) for c in cols for f in (F.avg, F.stddev_pop)]
        elif kind == "minmax":
            aggs = [f(c) for c in cols for f in (F.min, F.max)]
        else:
            raise ValueError("kind must be 'standard' or 'minmax'")
        row = df.agg(*(a.alias(f"_{i}") for i, a in enumerate(aggs))).first()
        vals = [row[f"_{i}"] for i in range(len(aggs))]
        firsts, seconds = vals[0::2], vals[1::2]
        if any(v is None for v in vals):
            raise ValueError("cannot fit a scaler on an empty table")
        if kind == "standard":
            offsets, scales = firsts, seconds
        else:
            offsets, scales = firsts, [hi - lo for lo, hi in zip(firsts, seconds)]
        return cls(kind, cls._names(n_features), tuple(map(float, offsets)),
                   tuple(map(float, scales)))

    def _scale(self, x: Column, i: int) -> Column:
        off, sc = self.offsets[i], self.scales[i]
        if sc == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(off)) / F.lit(sc)

    def scale_features(self, features: Column) -> Column:
        return F.array(*(self._scale(features[i], i) for i in range(self.n_features)))

    def scale_label(self, label: Column) -> Column:
        return self._scale(label, self.n_features)

    def invert_label(self, scaled: Column) -> Column:
        off, sc = self.offsets[-1], self.scales[-1]
        return scaled * F.lit(sc) + F.lit(off)

    def apply(self, df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
        out = df.withColumn(features, self.scale_features(F.col(features)))
        if label in df.columns:
            out = out.withColumn(label, self.scale_label(F.col(label)))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        first, second = ("mean", "deviation") if self.kind == "standard" else ("min", "max")
        seconds = (self.scales if self.kind == "standard"
                   else [o + s for o, s in zip(self.offsets, self.scales)])
        rows = [(n, float(o), float(s)) for n, o, s in zip(self.names, self.offsets, seconds)]
        return spark.createDataFrame(rows, f"column string, {first} double, {second} double")

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        if _path_exists(spark, path) and not overwrite:
            raise FileExistsError(f"scaler path already exists: {path}")
        (self.to_frame(spark).withColumn("kind", F.lit(self.kind)).coalesce(1)
         .write.mode("overwrite").parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ColumnScaler":
        if not _path_exists(spark, path):
            raise FileNotFoundError(f"no saved scaler at {path}")
        rows = spark.read.parquet(path).collect()
        order = {r["column"]: r for r in rows}
        n = len(rows) - 1
        names = cls._names(n)
        kind = rows[0]["kind"]
        if kind == "standard":
            offsets = [order[c]["mean"] for c in names]
            scales = [order[c]["deviation"] for c in names]
        else:
            offsets = [order[c]["min"] for c in names]
            scales = [order[c]["max"] - order[c]["min"] for c in names]
        return cls(kind, names, tuple(offsets), tuple(scales))
