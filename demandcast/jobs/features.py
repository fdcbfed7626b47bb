"""Feature jobs over the monthly feed: keys, lags, means, splits and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_FEATURES, DEFAULT_FORECAST, FEATURES, SERIES_KEYS
from demandcast.functions import product_key
from demandcast.operators.aggregates import fit_target_encoding, global_mean
from demandcast.operators.filters import side_label
from demandcast.operators.ordering import order_by_date, preview
from demandcast.operators.positions import add_test_fold, with_positions
from demandcast.operators.windows import add_lags, add_rolling_means
from demandcast.plans.features import base_columns, build_features
from demandcast.plans.forecaster import encoded_features
from demandcast.plans.model import design_matrix
from demandcast.schemas import MONTHLY_COLUMNS
from demandcast.sources.tables import read_table

# Row-level derived columns of the monthly feed.
BASE_SQL = """
SELECT *, CreateDate AS date,
       CAST(IdProduct AS VARCHAR) || '_' || NameProduct AS IdProduct_Unique,
       CAST(month(CreateDate) AS INTEGER) AS Month, CAST(year(CreateDate) AS INTEGER) AS Year,
       CASE WHEN Quantity > -1 AND NOT isnan(Quantity) THEN ln(1 + Quantity) END AS Quantity_log,
       CASE WHEN UnitPrice > -1 AND NOT isnan(UnitPrice) THEN ln(1 + UnitPrice) END AS UnitPrice_log
FROM monthly_sales
"""
NO_NULL_KEY = ("(IdCompany IS NOT NULL AND IdProduct_Unique IS NOT NULL "
               "AND IdBranchCompany IS NOT NULL AND IdWarehouse IS NOT NULL)")
SERIES_WINDOW = ("PARTITION BY IdCompany, IdProduct_Unique, IdBranchCompany, IdWarehouse "
                 "ORDER BY date, Quantity NULLS FIRST, UnitPrice NULLS FIRST")

# Every monthly row with its lags and trailing means (nulls for null-keyed rows).
ALL_FEATURES_SQL = f"""
SELECT *,
  CASE WHEN {NO_NULL_KEY} THEN lag(Quantity_log, 1) OVER w END AS lag_1,
  CASE WHEN {NO_NULL_KEY} THEN lag(Quantity_log, 3) OVER w END AS lag_3,
  CASE WHEN {NO_NULL_KEY} THEN lag(Quantity_log, 6) OVER w END AS lag_6,
  CASE WHEN {NO_NULL_KEY} THEN avg(Quantity_log) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS roll_3,
  CASE WHEN {NO_NULL_KEY} THEN avg(Quantity_log) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS roll_6,
  CASE WHEN {NO_NULL_KEY} THEN avg(Quantity_log) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS roll_12
FROM ({BASE_SQL}) b
WINDOW w AS ({SERIES_WINDOW})
"""
SERIES_LAG_FEATURES_SQL = ALL_FEATURES_SQL
SERIES_ROLLING_MEANS_SQL = ALL_FEATURES_SQL
BUILD_INFERENCE_FEATURES_SQL = ALL_FEATURES_SQL

FEATURE_TABLE_COLUMNS = (
    "CreateDate", "IdCompany", "IdWarehouse", "IdBranchCompany", "IdProduct", "NameProduct",
    "Quantity", "UnitPrice", "date", "IdProduct_Unique", "Month", "Year", "Quantity_log",
    "UnitPrice_log", "lag_1", "lag_3", "lag_6", "roll_3", "roll_6", "roll_12")

# Complete feature rows: no null in any column.
BUILD_TRAINING_FEATURES_SQL = f"""
SELECT * FROM ({ALL_FEATURES_SQL}) f
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURE_TABLE_COLUMNS)}
"""

# Complete rows labelled by side of the 2025-01-01 split.
SPLIT_TRAIN_TEST_SQL = f"""
SELECT date, IdCompany, IdProduct_Unique, IdBranchCompany, IdWarehouse, Quantity_log,
       CASE WHEN date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS side
FROM ({BUILD_TRAINING_FEATURES_SQL}) t
"""

GLOBAL_TARGET_MEAN_SQL = f"""
SELECT avg(Quantity_log) AS global_mean, count(*) AS n_rows
FROM ({BUILD_TRAINING_FEATURES_SQL}) t WHERE date < DATE '2025-01-01'
"""

# Smoothed encodings (m = 15) of the four series columns, fitted on training rows.
FIT_TARGET_ENCODING_SQL = f"""
WITH tr AS (SELECT * FROM ({BUILD_TRAINING_FEATURES_SQL}) t WHERE date < DATE '2025-01-01'),
g AS (SELECT avg(Quantity_log) AS g FROM tr),
long AS (
  SELECT 'IdCompany' AS encoded_column, CAST(IdCompany AS VARCHAR) AS category, Quantity_log FROM tr
  UNION ALL SELECT 'IdProduct_Unique', IdProduct_Unique, Quantity_log FROM tr
  UNION ALL SELECT 'IdBranchCompany', CAST(IdBranchCompany AS VARCHAR), Quantity_log FROM tr
  UNION ALL SELECT 'IdWarehouse', CAST(IdWarehouse AS VARCHAR), Quantity_log FROM tr)
SELECT encoded_column, category, count(Quantity_log) AS n, avg(Quantity_log) AS mu,
       (count(Quantity_log) * avg(Quantity_log) + 15 * any_value(g.g)) / (count(Quantity_log) + 15) AS te
FROM long, g WHERE category IS NOT NULL
GROUP BY encoded_column, category
"""

# Every complete row with its side and its four encodings.
ENCODED_ROWS_SQL = f"""
WITH f AS (SELECT * FROM ({BUILD_TRAINING_FEATURES_SQL}) t),
enc AS ({FIT_TARGET_ENCODING_SQL}),
g AS (SELECT avg(Quantity_log) AS g FROM f WHERE date < DATE '2025-01-01')
SELECT f.*, CASE WHEN f.date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS side,
       coalesce(e1.te, g.g) AS IdCompany_te, coalesce(e2.te, g.g) AS IdProduct_Unique_te,
       coalesce(e3.te, g.g) AS IdBranchCompany_te, coalesce(e4.te, g.g) AS IdWarehouse_te
FROM f CROSS JOIN g
LEFT JOIN enc e1 ON e1.encoded_column = 'IdCompany' AND e1.category = CAST(f.IdCompany AS VARCHAR)
LEFT JOIN enc e2 ON e2.encoded_column = 'IdProduct_Unique' AND e2.category = f.IdProduct_Unique
LEFT JOIN enc e3 ON e3.encoded_column = 'IdBranchCompany' AND e3.category = CAST(f.IdBranchCompany AS VARCHAR)
LEFT JOIN enc e4 ON e4.encoded_column = 'IdWarehouse' AND e4.category = CAST(f.IdWarehouse AS VARCHAR)
"""

APPLY_TARGET_ENCODING_SQL = f"""
SELECT date, IdCompany, IdProduct_Unique, IdBranchCompany, IdWarehouse, Quantity_log, side,
       IdCompany_te, IdProduct_Unique_te, IdBranchCompany_te, IdWarehouse_te
FROM ({ENCODED_ROWS_SQL}) a
"""

_Z = "coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END, 0)"
# The thirteen ordered inputs, nulls as 0, and the label.
DESIGN_MATRIX_SQL = f"""
SELECT date, IdCompany, IdProduct_Unique, IdBranchCompany, IdWarehouse, side,
       [{', '.join(_Z.format(c=c) for c in FEATURES)}] AS features,
       Quantity_log AS label
FROM ({ENCODED_ROWS_SQL}) a
"""

SERIES_KEYS_SQL = """
SELECT IdProduct, NameProduct, CAST(IdProduct AS VARCHAR) || '_' || NameProduct AS IdProduct_Unique,
       count(*) AS n_rows
FROM monthly_sales GROUP BY IdProduct, NameProduct
"""

PREVIEW_MONTHLY_SALES_SQL = """
SELECT * FROM monthly_sales
ORDER BY CreateDate NULLS FIRST, IdCompany NULLS FIRST, IdWarehouse NULLS FIRST,
         IdBranchCompany NULLS FIRST, IdProduct NULLS FIRST, NameProduct NULLS FIRST,
         Quantity NULLS FIRST, UnitPrice NULLS FIRST
LIMIT 5
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH tr AS (SELECT * FROM ({BUILD_TRAINING_FEATURES_SQL}) t WHERE date < DATE '2025-01-01'),
p AS (SELECT date, IdCompany, IdProduct_Unique, IdBranchCompany, IdWarehouse, Quantity, UnitPrice,
             row_number() OVER (ORDER BY date, IdCompany, IdProduct_Unique, IdBranchCompany,
                                IdWarehouse, Quantity, UnitPrice) - 1 AS position,
             count(*) OVER () AS n
      FROM tr)
SELECT date, IdCompany, IdProduct_Unique, IdBranchCompany, IdWarehouse, Quantity, UnitPrice, position,
       CASE WHEN n // 6 > 0 AND position >= n - 5 * (n // 6)
            THEN CAST((position - (n - 5 * (n // 6))) // (n // 6) AS INTEGER) END AS test_fold
FROM p
"""


def monthly(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "monthly_sales")


def training_features(spark: SparkSession, base: str) -> DataFrame:
    return build_features(monthly(spark, base), inference=False)


def series_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (id, name) pairs with their composite series key and row count."""
    return (monthly(spark, base).groupBy("IdProduct", "NameProduct")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("IdProduct", "NameProduct",
                    product_key("IdProduct", "NameProduct").alias("IdProduct_Unique"), "n_rows"))


def preview_monthly_sales_job(spark: SparkSession, base: str) -> DataFrame:
    """First five monthly rows in the stated column order."""
    return preview(monthly(spark, base), MONTHLY_COLUMNS, 5)


def _logged(spark, base):
    b = base_columns(monthly(spark, base))
    return b.select(*MONTHLY_COLUMNS, "date", "IdProduct_Unique", "Quantity_log")


def series_lag_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Log quantity 1, 3 and 6 rows earlier in each series, for every row."""
    cfg = DEFAULT_FEATURES
    out = add_lags(_logged(spark, base), cfg.keys, ("date",) + cfg.tie_break, lags=cfg.lags)
    return out.select(*MONTHLY_COLUMNS, "IdProduct_Unique", "Quantity_log", "lag_1", "lag_3", "lag_6")


def series_rolling_means_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean log quantity of up to 3, 6 and 12 earlier rows in each series."""
    cfg = DEFAULT_FEATURES
    out = add_rolling_means(_logged(spark, base), cfg.keys, ("date",) + cfg.tie_break,
                            windows=cfg.windows)
    return out.select(*MONTHLY_COLUMNS, "IdProduct_Unique", "Quantity_log", "roll_3", "roll_6", "roll_12")


def build_training_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Complete feature rows, oldest first."""
    f = training_features(spark, base).select(*FEATURE_TABLE_COLUMNS)
    return order_by_date(f, then=SERIES_KEYS)


def build_inference_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows for scoring: every monthly row kept."""
    return build_features(monthly(spark, base), inference=True).select(*FEATURE_TABLE_COLUMNS)


def split_train_test_job(spark: SparkSession, base: str) -> DataFrame:
    """Each complete row with its side of the split date."""
    f = training_features(spark, base)
    return f.select("date", *SERIES_KEYS, "Quantity_log",
                    side_label(DEFAULT_FORECAST.split_date).alias("side"))


def _train_rows(spark, base):
    f = training_features(spark, base)
    return f.where(side_label(DEFAULT_FORECAST.split_date) == "train")


def global_target_mean_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean log quantity and count of the complete training rows."""
    return global_mean(_train_rows(spark, base))


def fit_target_encoding_job(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed encodings of the four series columns, fitted on training rows."""
    cfg = DEFAULT_FORECAST
    return fit_target_encoding(_train_rows(spark, base), cfg.encoded, cfg.target, cfg.smoothing)


def apply_target_encoding_job(spark: SparkSession, base: str) -> DataFrame:
    """Every complete row with its four encodings; unseen or null values get the mean."""
    cfg = DEFAULT_FORECAST
    encoded, _, _ = encoded_features(training_features(spark, base), cfg)
    return encoded.select("date", *SERIES_KEYS, "Quantity_log", "side",
                          *[f"{c}_te" for c in cfg.encoded])


def design_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    """The thirteen ordered inputs (nulls as 0) and the label of every complete row."""
    cfg = DEFAULT_FORECAST
    encoded, _, _ = encoded_features(training_features(spark, base), cfg)
    dm = design_matrix(encoded, cfg.features, cfg.target, as_array=True)
    return dm.select("date", *SERIES_KEYS, "side", "features", "label")


def time_series_folds_job(spark: SparkSession, base: str) -> DataFrame:
    """Positions of the training rows in time order and the fold testing each."""
    cfg = DEFAULT_FORECAST
    train = _train_rows(spark, base)
    order = ("date", *SERIES_KEYS, "Quantity", "UnitPrice")
    ranked = with_positions(train.select(*order), order)
    n = ranked.count()
    return add_test_fold(ranked, n, cfg.n_folds).select(*order, "position", "test_fold")

