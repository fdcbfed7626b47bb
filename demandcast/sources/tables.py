"""Parquet tables of the sales system, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast import schemas

KNOWN_SCHEMAS: dict[str, StructType] = {
    "sale": schemas.SALE,
    "sale_details": schemas.SALE_DETAILS,
    "monthly_sales": schemas.MONTHLY_SALES,
    "model_runs": schemas.MODEL_RUNS,
    "sales_export": schemas.EXPORT_TEXT,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``, binding the schema by column name.

    Filters and projections applied later are pushed into the parquet scan.
    """
    schema = schema or KNOWN_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
