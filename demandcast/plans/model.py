"""The forecasting model: design matrix, boosted trees, scoring and the bundle.

One gradient-boosted regression-tree model (squared loss, fixed seed) is
fitted over all series at once on log quantity, with MLlib's distributed
tree learner. A bundle keeps the model with the encoding maps, the global
mean and the metrics it was trained with, in one directory.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_FORECAST
from demandcast.functions import clean_double
from demandcast.operators.joins import apply_target_encoding
from demandcast.runtime import path_exists, read_text, write_text

# Settings the tree learner honours, with their defaults.
DEFAULT_SETTINGS = {"num_leaves": 31.0, "min_data_in_leaf": 20.0, "n_estimators": 100.0,
                    "learning_rate": 0.1}
# Leaf penalties of other learners; MLlib's trees have none, so a non-zero
# value is rejected rather than silently ignored.
PENALTY_SETTINGS = ("lambda_l1", "lambda_l2", "reg_alpha", "reg_lambda")


class UnsupportedSetting(ValueError):
    """A model setting the tree learner cannot honour."""


class MissingBundle(FileNotFoundError):
    """No saved model where one was expected."""


def gbt_params(settings: dict | None) -> dict:
    """MLlib parameters for a settings map.

    ``num_leaves`` caps leaves per tree; a level-wise tree of depth
    ceil(log2(leaves)) is the closest MLlib tree, further capped by
    ``max_depth``. ``min_data_in_leaf`` (or ``min_child_samples``) is the
    minimum rows per node; ``n_estimators`` the trees; ``learning_rate`` the
    share of the residual that each tree after the first adds. MLlib fits
    trees to twice the residual, so its step size is half of that.
    """
    s = dict(DEFAULT_SETTINGS)
    s.update({k: float(v) for k, v in (settings or {}).items()})
    for k in PENALTY_SETTINGS:
        if s.get(k, 0.0) != 0.0:
            raise UnsupportedSetting(f"{k}={s[k]} cannot be honoured by the tree learner")
    known = set(DEFAULT_SETTINGS) | set(PENALTY_SETTINGS) | {"max_depth", "min_child_samples",
                                                             "max_bins"}
    unknown = set(s) - known
    if unknown:
        raise UnsupportedSetting(f"unknown settings {sorted(unknown)}")
    depth = max(1, math.ceil(math.log2(max(2.0, s["num_leaves"]))))
    if s.get("max_depth", 0) and s["max_depth"] > 0:
        depth = min(depth, int(s["max_depth"]))
    min_rows = s["min_child_samples"] if "min_child_samples" in s else s["min_data_in_leaf"]
    return {"maxDepth": int(depth), "minInstancesPerNode": int(min_rows),
            "maxIter": int(s["n_estimators"]), "stepSize": float(s["learning_rate"]) / 2,
            "maxBins": int(s.get("max_bins", 64))}


def design_matrix(df: DataFrame, features, target: str = "Quantity_log",
                  as_array: bool = False) -> DataFrame:
    """Add ``features`` (the ordered inputs, null or NaN as 0) and ``label``."""
    arr = F.array(*[F.coalesce(clean_double(c), F.lit(0.0)) for c in features])
    return df.withColumn("features", arr if as_array else array_to_vector(arr)).withColumn(
        "label", F.col(target).cast("double"))


def fit_gbt(train: DataFrame, settings: dict | None = None, seed: int = 42) -> GBTRegressionModel:
    """Fit one boosted regression-tree model with squared loss on ``label``."""
    p = gbt_params(settings)
    est = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                       lossType="squared", seed=seed, subsamplingRate=1.0,
                       featureSubsetStrategy="all", checkpointInterval=10, **p)
    return est.fit(train)


def feature_importance(model: GBTRegressionModel, features, spark: SparkSession) -> DataFrame:
    """Split gain per feature and its share of the total, largest first."""
    imp = model.featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    rows = [(name, float(imp[i]), 100.0 * float(imp[i]) / total) for i, name in enumerate(features)]
    df = spark.createDataFrame(rows, "Variable string, Ganancia double, Porcentaje double")
    return df.orderBy(F.col("Ganancia").desc(), F.col("Variable"))


@dataclass
class ForecastBundle:
    """A trained model with what scoring needs: encoding maps and global mean."""

    model: GBTRegressionModel
    encodings: DataFrame | None
    global_mean: float | None
    metrics: dict = field(default_factory=dict)
    features: tuple = DEFAULT_FORECAST.features
    encoded: tuple = DEFAULT_FORECAST.encoded
    settings: dict = field(default_factory=dict)
    target: str = DEFAULT_FORECAST.target

    def require_encodings(self) -> None:
        if self.encodings is None or self.global_mean is None:
            raise ValueError("the model bundle holds no encoding maps; retrain to score")

    def encode(self, df: DataFrame) -> DataFrame:
        self.require_encodings()
        return apply_target_encoding(df, self.encodings, self.global_mean, self.encoded)

    def score(self, df: DataFrame) -> DataFrame:
        """Encode, assemble and predict ``prediction`` (log scale) for every row."""
        dm = design_matrix(self.encode(df), self.features, self.target)
        return self.model.transform(dm)

    def save(self, path: str) -> None:
        """Write model, maps, global mean and metrics together under ``path``."""
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        self.model.write().overwrite().save(f"{path}/model")
        if self.encodings is not None:
            (self.encodings.select("encoded_column", "category", "n", "te")
             .write.mode("overwrite").parquet(f"{path}/encodings"))
        meta = {"format": 1, "global_mean": self.global_mean, "metrics": self.metrics,
                "features": list(self.features), "encoded": list(self.encoded),
                "settings": self.settings, "target": self.target,
                "has_encodings": self.encodings is not None}
        write_text(spark, f"{path}/bundle.json", json.dumps(meta))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForecastBundle":
        """Restore a bundle saved by :meth:`save`; nothing is refitted."""
        if not path_exists(spark, f"{path}/bundle.json"):
            raise MissingBundle(f"no saved model at {path}")
        meta = json.loads(read_text(spark, f"{path}/bundle.json"))
        model = GBTRegressionModel.load(f"{path}/model")
        enc = spark.read.parquet(f"{path}/encodings") if meta.get("has_encodings") else None
        return cls(model=model, encodings=enc, global_mean=meta.get("global_mean"),
                   metrics=meta.get("metrics") or {}, features=tuple(meta["features"]),
                   encoded=tuple(meta["encoded"]), settings=meta.get("settings") or {},
                   target=meta.get("target", DEFAULT_FORECAST.target))


def bundle_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/bundle.json")


def metrics_frame(spark: SparkSession, metrics: dict, names) -> DataFrame:
    """A one-row table of the named metrics (missing or NaN as null)."""
    def clean(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
    schema = ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame([tuple(clean(metrics.get(n)) for n in names)], schema)


TRAIN_METRICS = ("train_MAE", "train_RMSE", "train_R2", "test_MAE", "test_RMSE", "test_R2")
