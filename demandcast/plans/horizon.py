"""Next month's placeholder rows and their features.

The horizon (last date, target month, cutoff) is read first, as one row, and
then used as constants, so the filter on recent months reaches the table scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.config import DEFAULT_FEATURES, FeatureConfig
from demandcast.operators.aggregates import SERIES_OF_ROWS, forecast_horizon, latest_per_series
from demandcast.operators.joins import apply_target_encoding
from demandcast.operators.tails import last_values, next_row_features, tail_length
from demandcast.plans.features import base_columns


def recent_sales(monthly: DataFrame, months_back: int = 4) -> DataFrame:
    """Monthly rows on or after the global cutoff (last date minus the months)."""
    cutoff = forecast_horizon(monthly, months_back).first()["cutoff_date"]
    return monthly.where(F.col("CreateDate") >= F.lit(cutoff).cast("date"))


def future_rows(monthly: DataFrame, months_back: int = 4) -> DataFrame:
    """One placeholder per series sold since the cutoff, dated the target month.

    Quantity is 0; the price is the series' last known price, or 0.
    """
    horizon = forecast_horizon(monthly, months_back).first()
    recent = monthly.where(F.col("CreateDate") >= F.lit(horizon["cutoff_date"]).cast("date"))
    return latest_per_series(recent).select(
        F.lit(horizon["target_month"]).cast("date").alias("CreateDate"), *SERIES_OF_ROWS,
        F.lit(0.0).alias("Quantity"), F.coalesce("UnitPrice", F.lit(0.0)).alias("UnitPrice"))


def future_series(monthly: DataFrame, months_back: int = 4, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """The placeholder rows with ``recent``, the latest log quantities of their series, newest first.

    ``recent`` is null for a series with a null key, which has no lags.
    """
    with_key = "IdProduct_Unique" in cfg.keys
    history = base_columns(monthly.select(*schemas.MONTHLY_COLUMNS), with_key)
    tails = last_values(history, cfg.keys, ("date", *cfg.tie_break), tail_length(cfg))
    return base_columns(future_rows(monthly, months_back), with_key).join(tails, list(cfg.keys), "left")


def future_features(monthly: DataFrame, encodings: DataFrame, global_mean: DataFrame,
                    encoded=("IdCompany", "IdProduct_Unique", "IdBranchCompany", "IdWarehouse"),
                    months_back: int = 4, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Features of the placeholder rows as if they followed their series' history, encoded with the given maps."""
    rows = future_series(monthly, months_back, cfg)
    rows = rows.select("*", *next_row_features(F.col("recent"), cfg.lags, cfg.windows)).drop("recent")
    return apply_target_encoding(rows, encodings, global_mean, encoded)
