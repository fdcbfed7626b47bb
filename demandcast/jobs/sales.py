"""Extraction jobs: joined lines, filters, eligibility, monthly rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_EXTRACT
from demandcast.functions import normalize_name
from demandcast.jobs.features import BUILD_TRAINING_FEATURES_SQL, FEATURE_TABLE_COLUMNS
from demandcast.operators.aggregates import eligible_products
from demandcast.operators.joins import sales_lines
from demandcast.plans.extraction import (
    eligible_lines,
    extract_monthly_sales,
    filtered_lines,
    sales_to_features,
)
from demandcast.runtime import fresh_dir
from demandcast.sources.reports import write_report
from demandcast.sources.tables import read_table

# Joined lines: every line with a header, with the header's fields.
SALES_LINES_SQL = """
SELECT s.IdSale, s.CreateDate, s.IdCompany, s.IdWarehouse, s.IdBranchCompany, s.IdStatus,
       d.IdSaleDetails, d.IdProduct, d.NameProduct, d.Quantity, d.UnitPrice
FROM sale s JOIN sale_details d ON s.IdSale = d.IdSale
"""

# Lines of company 150, status 19, from 2023 on, priced above 1.
FILTERED_LINES_SQL = SALES_LINES_SQL + """
WHERE s.IdCompany = 150 AND s.IdStatus = 19
  AND s.CreateDate >= TIMESTAMP '2023-01-01 00:00:00' AND d.UnitPrice > 1
"""

# Products with filtered lines in at least six distinct months.
ELIGIBLE_PRODUCTS_SQL = f"""
SELECT IdProduct, CAST(count(DISTINCT date_trunc('month', CreateDate)) AS BIGINT) AS n_months
FROM ({FILTERED_LINES_SQL}) f
GROUP BY IdProduct
HAVING count(DISTINCT date_trunc('month', CreateDate)) >= 6
"""

ELIGIBLE_LINES_SQL = f"""
SELECT * FROM ({FILTERED_LINES_SQL}) f
WHERE IdProduct IN (SELECT IdProduct FROM ({ELIGIBLE_PRODUCTS_SQL}) e)
"""

# The cleaned product name: three passes of double space to one, lower case, trim spaces.
CLEAN_NAME_SQL = ("trim(lower(replace(replace(replace(NameProduct, '  ', ' '), '  ', ' '), '  ', ' ')), ' ')")

# Monthly rows of eligible products, grouped on the raw name (case-insensitive,
# trailing spaces ignored), emitting the cleaned name.
EXTRACT_MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', CreateDate) AS DATE) AS CreateDate, IdCompany, IdWarehouse,
       IdBranchCompany, IdProduct, min({CLEAN_NAME_SQL}) AS NameProduct,
       CAST(sum(Quantity) AS DOUBLE) AS Quantity, CAST(avg(UnitPrice) AS DOUBLE) AS UnitPrice
FROM ({ELIGIBLE_LINES_SQL}) l
GROUP BY date_trunc('month', CreateDate), IdCompany, IdWarehouse, IdBranchCompany, IdProduct,
         rtrim(lower(NameProduct), ' ')
"""

# The same rollup grouped on the cleaned name: one row per series and month.
EXTRACT_MONTHLY_SALES_CLEAN_SQL = f"""
SELECT CAST(date_trunc('month', CreateDate) AS DATE) AS CreateDate, IdCompany, IdWarehouse,
       IdBranchCompany, IdProduct, {CLEAN_NAME_SQL} AS NameProduct,
       CAST(sum(Quantity) AS DOUBLE) AS Quantity, CAST(avg(UnitPrice) AS DOUBLE) AS UnitPrice
FROM ({ELIGIBLE_LINES_SQL}) l
GROUP BY date_trunc('month', CreateDate), IdCompany, IdWarehouse, IdBranchCompany, IdProduct,
         {CLEAN_NAME_SQL}
"""

# Every distinct non-null spelling and its cleaned form.
NORMALIZE_PRODUCT_NAMES_SQL = f"""
SELECT DISTINCT NameProduct, {CLEAN_NAME_SQL} AS clean_name
FROM sale_details WHERE NameProduct IS NOT NULL
"""


# The training feature job run over the extraction instead of the monthly feed.
SALES_TO_FEATURES_SQL = BUILD_TRAINING_FEATURES_SQL.replace(
    "FROM monthly_sales", f"FROM ({EXTRACT_MONTHLY_SALES_SQL}) x", 1)

STAGE_COUNTS_SQL = f"""
SELECT 'fetched' AS stage, count(*) AS n_rows FROM ({EXTRACT_MONTHLY_SALES_SQL}) a
UNION ALL
SELECT 'processed', count(*) FROM ({SALES_TO_FEATURES_SQL}) b
"""


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "sale"), read_table(spark, base, "sale_details")


def sales_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Sale lines joined to their headers."""
    return sales_lines(*_tables(spark, base))


def filter_sales_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Joined lines passing the default company, status, date and price filters."""
    return filtered_lines(*_tables(spark, base), DEFAULT_EXTRACT)


def eligible_products_job(spark: SparkSession, base: str) -> DataFrame:
    """Products with filtered sales in at least six distinct months."""
    return eligible_products(filtered_lines(*_tables(spark, base)), DEFAULT_EXTRACT.min_months)


def eligible_sales_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Filtered lines of eligible products."""
    return eligible_lines(*_tables(spark, base))


def extract_monthly_sales_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole extraction, raw-name grouping, newest month first."""
    return extract_monthly_sales(*_tables(spark, base), DEFAULT_EXTRACT)


def extract_monthly_sales_clean_job(spark: SparkSession, base: str) -> DataFrame:
    """The extraction grouped on cleaned names."""
    return extract_monthly_sales(*_tables(spark, base), DEFAULT_EXTRACT.with_(name_grouping="clean"))


def normalize_product_names_job(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct product name spelling with its cleaned form."""
    details = read_table(spark, base, "sale_details")
    return (details.select("NameProduct").where(F.col("NameProduct").isNotNull()).distinct()
            .select("NameProduct", normalize_name("NameProduct").alias("clean_name")))


def sales_to_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Extraction then the training feature job; fails if extraction finds nothing.

    The row counts of both stages are written as a headed CSV report.
    """
    features, counts = sales_to_features(*_tables(spark, base), DEFAULT_EXTRACT)
    write_report(counts, fresh_dir(spark, "stage_counts"))
    return features.select(*FEATURE_TABLE_COLUMNS)


def stage_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of monthly rows fetched and of complete feature rows kept."""
    _, counts = sales_to_features(*_tables(spark, base), DEFAULT_EXTRACT)
    return counts
