"""Jobs of the exploratory workflow over the flat sales export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import DEFAULT_FORECAST, ID_SERIES_KEYS
from demandcast.operators.aggregates import monthly_sales_by_id
from demandcast.operators.filters import filter_monthly_price, side_label
from demandcast.operators.positions import add_test_fold, with_positions
from demandcast.plans.features import notebook_features
from demandcast.plans.reports import actual_vs_predicted, comparison_report, top_error_report
from demandcast.runtime import cut_lineage, fresh_dir
from demandcast.sources.export_csv import typed_export_lines
from demandcast.sources.reports import write_report
from demandcast.sources.tables import read_table

_ID = "CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END"
_NUM = "CASE WHEN regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END"
_TS = ("CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}"
       "( [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?)?') THEN TRY_CAST(v AS TIMESTAMP) END")
_KIND = {"IdSale": _ID, "IdDocument": _ID, "IdSaleDetails": _ID, "IdCompany": _ID,
         "IdBranchCompany": _ID, "IdWarehouse": _ID, "IdProduct": _ID,
         "Quantity": _NUM, "UnitPrice": _NUM, "TotalSale": _NUM, "CreateDate": _TS}


def _typed(c: str) -> str:
    return _KIND[c].replace("(v", f"(nullif(trim({c}, ' '), '')")


# Export rows whose every non-empty value parses, typed (ids, numbers, timestamps).
TYPED_EXPORT_LINES_SQL = f"""
SELECT {', '.join(f'{_typed(c)} AS {c}' for c in _KIND)},
       nullif(SaleNumber, '') AS SaleNumber, nullif(NameProduct, '') AS NameProduct
FROM sales_export
WHERE {' AND '.join(f"(nullif(trim({c}, ' '), '') IS NULL OR {_typed(c)} IS NOT NULL)" for c in _KIND)}
"""

# Id-only monthly rollup of the typed lines; null keys dropped.
MONTHLY_SALES_BY_ID_SQL = f"""
SELECT CAST(date_trunc('month', CreateDate) AS DATE) AS CreateDate, IdCompany, IdProduct,
       IdBranchCompany, IdWarehouse, CAST(coalesce(sum(Quantity), 0) AS DOUBLE) AS Quantity,
       CAST(avg(UnitPrice) AS DOUBLE) AS UnitPrice
FROM ({TYPED_EXPORT_LINES_SQL}) l
WHERE CreateDate IS NOT NULL AND IdCompany IS NOT NULL AND IdProduct IS NOT NULL
  AND IdBranchCompany IS NOT NULL AND IdWarehouse IS NOT NULL
GROUP BY 1, IdCompany, IdProduct, IdBranchCompany, IdWarehouse
"""

FILTER_MONTHLY_PRICE_SQL = f"SELECT * FROM ({MONTHLY_SALES_BY_ID_SQL}) m WHERE UnitPrice > 1"

_IDW = ("PARTITION BY IdCompany, IdProduct, IdBranchCompany, IdWarehouse "
        "ORDER BY date, Quantity NULLS FIRST, UnitPrice NULLS FIRST")

# Id-only feature rows: lags and trailing means per id series, complete rows only.
NOTEBOOK_FEATURES_SQL = f"""
SELECT * FROM (
  SELECT date, IdCompany, IdProduct, IdBranchCompany, IdWarehouse, Quantity, UnitPrice, Month, Year,
         Quantity_log, UnitPrice_log,
         lag(Quantity_log, 1) OVER w AS lag_1, lag(Quantity_log, 3) OVER w AS lag_3,
         lag(Quantity_log, 6) OVER w AS lag_6,
         avg(Quantity_log) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll_3,
         avg(Quantity_log) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS roll_6,
         avg(Quantity_log) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS roll_12
  FROM (SELECT *, CreateDate AS date, CAST(month(CreateDate) AS INTEGER) AS Month,
               CAST(year(CreateDate) AS INTEGER) AS Year,
               CASE WHEN Quantity > -1 AND NOT isnan(Quantity) THEN ln(1 + Quantity) END AS Quantity_log,
               CASE WHEN UnitPrice > -1 AND NOT isnan(UnitPrice) THEN ln(1 + UnitPrice) END AS UnitPrice_log
        FROM ({FILTER_MONTHLY_PRICE_SQL}) m) b
  WINDOW w AS ({_IDW})) f
WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND Quantity_log IS NOT NULL
  AND UnitPrice_log IS NOT NULL AND lag_1 IS NOT NULL AND lag_3 IS NOT NULL AND lag_6 IS NOT NULL
  AND roll_3 IS NOT NULL AND roll_6 IS NOT NULL AND roll_12 IS NOT NULL
"""

# Holdout rows of the id-only features with e^roll_3 - 1 as the predicted units. The ceiling
# of a value that is a whole number up to rounding depends on the last bit, so this statement
# needs an accurate expm1 function (DuckDB has none built in; tests register NumPy's).
COMPARISON_REPORT_STANDIN_SQL = f"""
SELECT date AS Fecha, IdProduct AS Producto, IdWarehouse AS Bodega,
       expm1(Quantity_log) AS Real, expm1(roll_3) AS Predicho,
       expm1(Quantity_log) - expm1(roll_3) AS Diferencia,
       abs(expm1(Quantity_log) - expm1(roll_3)) AS Error_Abs,
       CAST(ceil(expm1(roll_3)) AS DOUBLE) AS Sugerencia_Compra
FROM ({NOTEBOOK_FEATURES_SQL}) f WHERE date >= DATE '2025-01-01'
"""

ACTUAL_VS_PREDICTED_STANDIN_SQL = f"""
SELECT Fecha AS date, Producto AS IdProduct, Bodega AS IdWarehouse, Real AS actual,
       Predicho AS predicted, min(Real) OVER () AS min_actual, max(Real) OVER () AS max_actual
FROM ({COMPARISON_REPORT_STANDIN_SQL}) c
"""

TOP_ERROR_PRODUCTS_STANDIN_SQL = f"""
SELECT Producto AS IdProduct, avg(Error_Abs) AS mean_abs_error
FROM ({COMPARISON_REPORT_STANDIN_SQL}) c
GROUP BY Producto ORDER BY mean_abs_error DESC, IdProduct LIMIT 10
"""

TIME_SERIES_FOLDS_NOTEBOOK_SQL = f"""
WITH p AS (SELECT date, IdCompany, IdProduct, IdBranchCompany, IdWarehouse,
                  row_number() OVER (ORDER BY date, IdCompany, IdProduct, IdBranchCompany,
                                     IdWarehouse) - 1 AS position,
                  count(*) OVER () AS n
           FROM ({NOTEBOOK_FEATURES_SQL}) f WHERE date < DATE '2025-01-01')
SELECT date, IdCompany, IdProduct, IdBranchCompany, IdWarehouse, position,
       CASE WHEN n // 4 > 0 AND position >= n - 3 * (n // 4)
            THEN CAST((position - (n - 3 * (n // 4))) // (n // 4) AS INTEGER) END AS test_fold
FROM p
"""


def export_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed export lines from the export table as delivered (all text)."""
    return typed_export_lines(read_table(spark, base, "sales_export"))


def monthly_sales_by_id_job(spark: SparkSession, base: str) -> DataFrame:
    """Id-only monthly rollup of the export's lines."""
    return monthly_sales_by_id(export_lines(spark, base))


def filter_monthly_price_job(spark: SparkSession, base: str) -> DataFrame:
    """Id-only monthly rows whose mean price is above 1."""
    return filter_monthly_price(monthly_sales_by_id(export_lines(spark, base)), 1.0)


def notebook_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows of the exploratory workflow."""
    return notebook_features(export_lines(spark, base))


def _notebook_test(spark, base):
    f = notebook_features(export_lines(spark, base))
    return f.where(side_label(DEFAULT_FORECAST.split_date) == "test")


def _comparison(spark: SparkSession, base: str) -> DataFrame:
    return comparison_report(_notebook_test(spark, base), label="Quantity_log", prediction="roll_3")


def comparison_report_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """Per holdout row: actual and roll_3-predicted units and their differences, also written as headed CSV."""
    report = cut_lineage(_comparison(spark, base))
    write_report(report, fresh_dir(spark, "comparison_report"))
    return report


def actual_vs_predicted_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """Actual and stand-in units per holdout row with the actual range."""
    return actual_vs_predicted(_comparison(spark, base))


def top_error_products_standin_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten products with the largest mean absolute stand-in error."""
    return top_error_report(_comparison(spark, base), 10)


def time_series_folds_notebook_job(spark: SparkSession, base: str) -> DataFrame:
    """Three expanding folds over the exploratory training rows."""
    f = notebook_features(export_lines(spark, base))
    train = f.where(side_label(DEFAULT_FORECAST.split_date) == "train")
    order = ("date", *ID_SERIES_KEYS)
    ranked = with_positions(train.select(*order), order)
    n = ranked.count()
    return add_test_fold(ranked, n, 3).select(*order, "position", "test_fold")

