"""Forecast-horizon jobs: last month, recent rows, latest prices, placeholders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import DEFAULT_FORECAST
from demandcast.jobs.features import ALL_FEATURES_SQL, FIT_TARGET_ENCODING_SQL, monthly
from demandcast.operators.aggregates import forecast_horizon, latest_per_series
from demandcast.plans.features import build_features
from demandcast.plans.forecaster import fit_encodings
from demandcast.plans.horizon import future_features, future_rows, recent_sales
from demandcast.runtime import cut_lineage

# Last date, the month after it, and the cutoff four calendar months back.
FORECAST_HORIZON_SQL = """
SELECT max(CreateDate) AS last_date,
       CAST(date_trunc('month', max(CreateDate)) + INTERVAL 1 MONTH AS DATE) AS target_month,
       CAST(max(CreateDate) - INTERVAL 4 MONTH AS DATE) AS cutoff_date
FROM monthly_sales
"""

RECENT_SALES_ROWS_SQL = f"""
SELECT m.* FROM monthly_sales m, ({FORECAST_HORIZON_SQL}) h WHERE m.CreateDate >= h.cutoff_date
"""

_SERIES = "IdCompany, IdProduct, NameProduct, IdBranchCompany, IdWarehouse"

# Per series over all history: last date and the highest price on that date.
LATEST_PRICE_PER_SERIES_SQL = f"""
WITH m AS (SELECT *, max(CreateDate) OVER (PARTITION BY {_SERIES}) AS last_date FROM monthly_sales)
SELECT {_SERIES}, last_date, max(UnitPrice) FILTER (WHERE CreateDate = last_date) AS UnitPrice
FROM m GROUP BY {_SERIES}, last_date
"""

# One placeholder per series sold since the cutoff: target month, quantity 0, last price or 0.
FUTURE_PLACEHOLDER_ROWS_SQL = f"""
WITH r AS ({RECENT_SALES_ROWS_SQL}),
m AS (SELECT *, max(CreateDate) OVER (PARTITION BY {_SERIES}) AS series_last FROM r)
SELECT any_value(h.target_month) AS CreateDate, {_SERIES}, CAST(0 AS DOUBLE) AS Quantity,
       coalesce(max(UnitPrice) FILTER (WHERE CreateDate = series_last), 0) AS UnitPrice
FROM m, ({FORECAST_HORIZON_SQL}) h
GROUP BY {_SERIES}
"""

_UNION = f"""
SELECT CreateDate, IdCompany, IdWarehouse, IdBranchCompany, IdProduct, NameProduct, Quantity, UnitPrice
FROM monthly_sales
UNION ALL
SELECT CreateDate, IdCompany, IdWarehouse, IdBranchCompany, IdProduct, NameProduct, Quantity, UnitPrice
FROM ({FUTURE_PLACEHOLDER_ROWS_SQL}) p
"""
_UNION_FEATURES = ALL_FEATURES_SQL.replace("FROM monthly_sales", f"FROM ({_UNION}) u", 1)

# Features of the placeholders over history plus placeholders, encoded with maps
# fitted on the training rows of the monthly feed.
FUTURE_FEATURE_ROWS_SQL = f"""
WITH f AS (SELECT * FROM ({_UNION_FEATURES}) x
           WHERE date = (SELECT target_month FROM ({FORECAST_HORIZON_SQL}) h)),
enc AS ({FIT_TARGET_ENCODING_SQL}),
g AS (SELECT avg(Quantity_log) AS g FROM ({ALL_FEATURES_SQL}) t
      WHERE date < DATE '2025-01-01' AND CreateDate IS NOT NULL AND IdCompany IS NOT NULL
        AND IdWarehouse IS NOT NULL AND IdBranchCompany IS NOT NULL AND IdProduct IS NOT NULL
        AND NameProduct IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
        AND IdProduct_Unique IS NOT NULL AND Quantity_log IS NOT NULL AND UnitPrice_log IS NOT NULL
        AND lag_1 IS NOT NULL AND lag_3 IS NOT NULL AND lag_6 IS NOT NULL AND roll_3 IS NOT NULL
        AND roll_6 IS NOT NULL AND roll_12 IS NOT NULL)
SELECT f.date, f.IdCompany, f.IdProduct, f.NameProduct, f.IdBranchCompany, f.IdWarehouse,
       f.IdProduct_Unique, f.Month, f.Year, f.UnitPrice_log, f.lag_1, f.lag_3, f.lag_6,
       f.roll_3, f.roll_6, f.roll_12,
       coalesce(e1.te, g.g) AS IdCompany_te, coalesce(e2.te, g.g) AS IdProduct_Unique_te,
       coalesce(e3.te, g.g) AS IdBranchCompany_te, coalesce(e4.te, g.g) AS IdWarehouse_te
FROM f CROSS JOIN g
LEFT JOIN enc e1 ON e1.encoded_column = 'IdCompany' AND e1.category = CAST(f.IdCompany AS VARCHAR)
LEFT JOIN enc e2 ON e2.encoded_column = 'IdProduct_Unique' AND e2.category = f.IdProduct_Unique
LEFT JOIN enc e3 ON e3.encoded_column = 'IdBranchCompany' AND e3.category = CAST(f.IdBranchCompany AS VARCHAR)
LEFT JOIN enc e4 ON e4.encoded_column = 'IdWarehouse' AND e4.category = CAST(f.IdWarehouse AS VARCHAR)
"""

FUTURE_FEATURE_COLUMNS = (
    "date", "IdCompany", "IdProduct", "NameProduct", "IdBranchCompany", "IdWarehouse",
    "IdProduct_Unique", "Month", "Year", "UnitPrice_log", "lag_1", "lag_3", "lag_6",
    "roll_3", "roll_6", "roll_12", "IdCompany_te", "IdProduct_Unique_te",
    "IdBranchCompany_te", "IdWarehouse_te")


def forecast_horizon_job(spark: SparkSession, base: str) -> DataFrame:
    """Last date, target month and recency cutoff of the monthly feed."""
    return forecast_horizon(monthly(spark, base), DEFAULT_FORECAST.recency_months)


def recent_sales_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rows on or after the recency cutoff."""
    return recent_sales(monthly(spark, base), DEFAULT_FORECAST.recency_months)


def latest_price_per_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Each series' last date and its price on that date."""
    return latest_per_series(monthly(spark, base))


def future_placeholder_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """One next-month placeholder per recently sold series."""
    return future_rows(monthly(spark, base), DEFAULT_FORECAST.recency_months)


def fitted_encodings(monthly_df: DataFrame, cfg=DEFAULT_FORECAST) -> tuple[DataFrame, float]:
    """(encoding maps, global mean) fitted on the training feature rows of the feed."""
    f = cut_lineage(build_features(monthly_df, inference=False, cfg=cfg.features_cfg))
    return fit_encodings(f, cfg)


def future_feature_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Encoded features of next month's placeholder rows."""
    m = monthly(spark, base)
    enc, g = fitted_encodings(m)
    rows = future_features(m, enc, g, DEFAULT_FORECAST.encoded, DEFAULT_FORECAST.recency_months)
    return rows.select(*FUTURE_FEATURE_COLUMNS)
