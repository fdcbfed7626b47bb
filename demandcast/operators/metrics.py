"""Regression accuracy in real units: MAE, RMSE and R², in one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions import r2_from_sums, to_real_units


def metric_columns(y: Column, yhat: Column, prefix: str = "") -> list[Column]:
    """Aggregate expressions of MAE, RMSE and R² (null below two rows).

    SST uses the population variance times n, SSE the sum of squared errors.
    """
    e = y - yhat
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    guard = n >= 2
    return [
        F.when(guard, F.avg(F.abs(e))).alias(f"{prefix}MAE"),
        F.when(guard, F.sqrt(F.avg(e * e))).alias(f"{prefix}RMSE"),
        r2_from_sums(n, sse, sst).alias(f"{prefix}R2"),
    ]


def regression_metrics(df: DataFrame, label: str, prediction: str, by=(),
                       log_scale: bool = True, with_count: bool = False) -> DataFrame:
    """MAE, RMSE and R² of ``prediction`` against ``label``.

    With ``log_scale`` both columns are log1p values and are turned back into
    units first. ``by`` groups the metrics; without it the result has one row.
    """
    y = to_real_units(label) if log_scale else F.col(label)
    yhat = to_real_units(prediction) if log_scale else F.col(prediction)
    base = df.select(*by, y.alias("_y"), yhat.alias("_yhat"))
    aggs = metric_columns(F.col("_y"), F.col("_yhat"))
    if with_count:
        aggs = [F.count(F.lit(1)).alias("n_rows")] + aggs
    if by:
        return base.groupBy(*by).agg(*aggs)
    return base.agg(*aggs)


def train_test_metrics(scored: DataFrame, label: str, prediction: str,
                       side_col: str = "side") -> DataFrame:
    """One row: train_* and test_* metrics, computed in a single pass."""
    y = to_real_units(label)
    yhat = to_real_units(prediction)
    base = scored.select(F.col(side_col).alias("_side"), y.alias("_y"), yhat.alias("_yhat"))
    cols = []
    for side in ("train", "test"):
        pick = F.col("_side") == side
        ys = F.when(pick, F.col("_y"))
        e = F.when(pick, F.col("_y") - F.col("_yhat"))
        n = F.count(ys)
        sse = F.sum(e * e)
        sst = F.var_pop(ys) * n
        guard = n >= 2
        cols += [F.when(guard, F.avg(F.abs(e))).alias(f"{side}_MAE"),
                 F.when(guard, F.sqrt(F.avg(e * e))).alias(f"{side}_RMSE"),
                 r2_from_sums(n, sse, sst).alias(f"{side}_R2")]
    return base.agg(*cols)
