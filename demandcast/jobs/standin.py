"""Report jobs with the three-month trailing mean standing in for the model.

They run the exact operators the model's output feeds (metrics, rounding,
purchase list, verdicts) over a prediction any engine can recompute, so the
reports themselves can be checked row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_FORECAST
from demandcast.jobs.features import BUILD_TRAINING_FEATURES_SQL, monthly, training_features
from demandcast.jobs.horizon import FUTURE_FEATURE_ROWS_SQL, fitted_encodings
from demandcast.operators.filters import side_label
from demandcast.operators.metrics import regression_metrics, train_test_metrics
from demandcast.plans.horizon import future_features
from demandcast.plans.reports import (
    forecast_units,
    model_health,
    purchase_list,
    quality_gate,
    validation_report,
)
from demandcast.sources.tables import read_table

SPLIT = "DATE '2025-01-01'"


def _metrics_sql(where: str, group: str = "", prefix: str = "") -> str:
    """MAE, RMSE and R² of e^roll_3 - 1 against e^Quantity_log - 1."""
    sel = f"{group}, " if group else ""
    grp = f"GROUP BY {group}" if group else ""
    count = "count(*) AS n_rows, " if group else ""
    return f"""
SELECT {sel}{count}
  CASE WHEN count(*) >= 2 THEN avg(abs(y - yhat)) END AS {prefix}MAE,
  CASE WHEN count(*) >= 2 THEN sqrt(avg((y - yhat) * (y - yhat))) END AS {prefix}RMSE,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - yhat) * (y - yhat)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((y - yhat) * (y - yhat)) / (var_pop(y) * count(*)) END AS {prefix}R2
FROM (SELECT *, exp(Quantity_log) - 1 AS y, exp(roll_3) - 1 AS yhat
      FROM ({BUILD_TRAINING_FEATURES_SQL}) f WHERE {where}) s
{grp}
"""


# Train and holdout accuracy of the stand-in prediction, one row.
REGRESSION_METRICS_STANDIN_SQL = f"""
SELECT * FROM ({_metrics_sql(f"date < {SPLIT}", prefix="train_")}) a,
              ({_metrics_sql(f"date >= {SPLIT}", prefix="test_")}) b
"""
REGRESSION_METRICS_BY_WAREHOUSE_STANDIN_SQL = _metrics_sql(f"date >= {SPLIT}", "IdWarehouse")
REGRESSION_METRICS_BY_MONTH_STANDIN_SQL = _metrics_sql(f"date >= {SPLIT}", "date")

# Holdout rows: actual and stand-in units rounded to cents (halves to even), and their difference.
VALIDATION_REPORT_STANDIN_SQL = f"""
SELECT date, IdProduct, IdWarehouse,
       round_even((exp(Quantity_log) - 1) * 100, 0) / 100 AS Actual_Quantity,
       round_even((exp(roll_3) - 1) * 100, 0) / 100 AS Predicted_Quantity,
       round_even((exp(Quantity_log) - 1) * 100, 0) / 100
         - round_even((exp(roll_3) - 1) * 100, 0) / 100 AS Error
FROM ({BUILD_TRAINING_FEATURES_SQL}) f WHERE date >= {SPLIT}
"""

# Whole units per active series: ceiling of the rounded stand-in.
FORECAST_NEXT_MONTH_STANDIN_SQL = f"""
SELECT date, IdCompany, IdProduct, NameProduct, IdBranchCompany, IdWarehouse,
       CAST(ceil(round_even((exp(coalesce(roll_3, 0)) - 1) * 100, 0) / 100) AS BIGINT) AS Predicted_Quantity
FROM ({FUTURE_FEATURE_ROWS_SQL}) r
"""

PURCHASE_LIST_STANDIN_SQL = f"""
SELECT date, IdProduct, coalesce(NameProduct, 'SIN NOMBRE') AS NameProduct, IdWarehouse,
       Predicted_Quantity
FROM ({FORECAST_NEXT_MONTH_STANDIN_SQL}) f WHERE Predicted_Quantity > 0
"""
EXPORT_REPORT_CSV_SQL = PURCHASE_LIST_STANDIN_SQL

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
_T, _TR, _L = _NAN.format(c="test_R2"), _NAN.format(c="train_R2"), _NAN.format(c="R2")

QUALITY_GATE_SQL = f"""
SELECT IdModel, low AS low_quality, over AS overfit,
       CASE WHEN low IS NULL THEN 'unknown' WHEN low AND coalesce(over, false) THEN 'both'
            WHEN low THEN 'low' WHEN coalesce(over, false) THEN 'overfit' ELSE 'pass' END AS status
FROM (SELECT IdModel, CASE WHEN {_T} IS NOT NULL THEN {_T} < 0.40 END AS low,
             CASE WHEN {_T} IS NOT NULL AND {_TR} IS NOT NULL THEN {_TR} - {_T} > 0.15 END AS over
      FROM model_runs) q
"""

MODEL_HEALTH_SQL = f"""
SELECT IdModel, r2_used, source, low AS low_quality, over AS overfit,
       CASE WHEN low IS NULL THEN 'unknown' WHEN low AND coalesce(over, false) THEN 'both'
            WHEN low THEN 'low' WHEN coalesce(over, false) THEN 'overfit' ELSE 'pass' END AS status
FROM (SELECT IdModel, coalesce({_T}, {_L}) AS r2_used,
             CASE WHEN {_T} IS NOT NULL THEN 'test_R2' WHEN {_L} IS NOT NULL THEN 'R2' END AS source,
             CASE WHEN coalesce({_T}, {_L}) IS NOT NULL THEN coalesce({_T}, {_L}) < 0.40 END AS low,
             CASE WHEN {_T} IS NOT NULL AND {_TR} IS NOT NULL THEN {_TR} - {_T} > 0.15 END AS over
      FROM model_runs) q
"""


def _standin_rows(spark: SparkSession, base: str) -> DataFrame:
    f = training_features(spark, base)
    return f.withColumn("side", side_label(DEFAULT_FORECAST.split_date))


def regression_metrics_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """Train and holdout MAE, RMSE, R² with roll_3 as the log prediction."""
    return train_test_metrics(_standin_rows(spark, base), "Quantity_log", "roll_3")


def regression_metrics_by_warehouse_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """Holdout accuracy per warehouse with roll_3 as the prediction."""
    test = _standin_rows(spark, base).where(F.col("side") == "test")
    return regression_metrics(test, "Quantity_log", "roll_3", by=("IdWarehouse",), with_count=True)


def regression_metrics_by_month_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """Holdout accuracy per month with roll_3 as the prediction."""
    test = _standin_rows(spark, base).where(F.col("side") == "test")
    return regression_metrics(test, "Quantity_log", "roll_3", by=("date",), with_count=True)


def validation_report_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """The validation report over holdout rows with roll_3 as the prediction."""
    test = _standin_rows(spark, base).where(F.col("side") == "test")
    return validation_report(test, label="Quantity_log", prediction="roll_3")


def forecast_next_month_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """Next month's whole units per active series with roll_3 (0 if null) as prediction."""
    m = monthly(spark, base)
    enc, g = fitted_encodings(m)
    rows = future_features(m, enc, g, DEFAULT_FORECAST.encoded, DEFAULT_FORECAST.recency_months)
    return forecast_units(rows.withColumn("_p", F.coalesce("roll_3", F.lit(0.0))), "_p")


def purchase_list_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """The published purchase list from the stand-in forecast, sorted for buyers."""
    return purchase_list(forecast_next_month_standin_job(spark, base))


def quality_gate_job(spark: SparkSession, base: str) -> DataFrame:
    """Low-accuracy and overfit flags of each stored model's metrics."""
    return quality_gate(read_table(spark, base, "model_runs"))


def model_health_job(spark: SparkSession, base: str) -> DataFrame:
    """Health verdict of each stored model, with the legacy R² as fallback."""
    return model_health(read_table(spark, base, "model_runs"))
