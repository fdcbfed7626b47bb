"""Jobs that keep the monthly rollup current: a stream and resumable batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import DEFAULT_EXTRACT
from demandcast.jobs.sales import EXTRACT_MONTHLY_SALES_SQL, FILTERED_LINES_SQL
from demandcast.runtime import fresh_dir, is_folder
from demandcast.sources.tables import read_table, table_path
from demandcast.streaming.refresh import read_monthly_store, refresh_monthly_sales
from demandcast.streaming.rollup import read_rollup, start_monthly_rollup

# Final state of the streamed rollup: filtered lines per month and series, no names.
STREAM_MONTHLY_ROLLUP_SQL = f"""
SELECT CAST(date_trunc('month', CreateDate) AS DATE) AS CreateDate, IdCompany, IdWarehouse,
       IdBranchCompany, IdProduct, CAST(sum(Quantity) AS DOUBLE) AS Quantity,
       CAST(avg(UnitPrice) AS DOUBLE) AS UnitPrice
FROM ({FILTERED_LINES_SQL}) f
GROUP BY 1, IdCompany, IdWarehouse, IdBranchCompany, IdProduct
"""

# After every batch is merged, the store equals the whole extraction.
INCREMENTAL_MONTHLY_REFRESH_SQL = EXTRACT_MONTHLY_SALES_SQL

# The refresh job takes a large table in about this many batches, a small one in batches of so many lines.
REFRESH_BATCHES = 20
LEAST_BATCH_ROWS = 100_000


def stream_monthly_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the sale-line table through the rollup and return its final state."""
    out = fresh_dir(spark, "rollup")
    # A table is one file, found by its name in the parent folder, or a folder of part files.
    lines = table_path(base, "sale_details")
    parts = is_folder(spark, lines)
    query = start_monthly_rollup(spark, lines if parts else base, read_table(spark, base, "sale"),
                                 f"{out}/rollup", f"{out}/checkpoint", DEFAULT_EXTRACT,
                                 file_filter=None if parts else "sale_details.parquet")
    query.awaitTermination()
    return read_rollup(spark, f"{out}/rollup")


def incremental_monthly_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge the sale lines batch by batch into a stored monthly table; return it."""
    store = fresh_dir(spark, "monthly_store")
    details = read_table(spark, base, "sale_details")
    batch_rows = max(LEAST_BATCH_ROWS, details.count() // REFRESH_BATCHES)
    refresh_monthly_sales(read_table(spark, base, "sale"), details, store, batch_rows, DEFAULT_EXTRACT)
    return read_monthly_store(spark, store, DEFAULT_EXTRACT)
