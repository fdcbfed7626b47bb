"""Swap merged months into a month-partitioned table, each batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.runtime import path_exists

BATCH = "_batch"


def stage_months(root: str, batch: int, merged: DataFrame) -> None:
    """Write the whole new content of the months that a batch touches, marked with its number.

    There is one staging folder, which every batch overwrites: the batch
    before is in the table by then. So staging never outgrows one batch.
    """
    merged.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{root}/_staging")


def staged_rows(spark: SparkSession, root: str, batch: int, merge: Callable[[], DataFrame]) -> DataFrame:
    """The staged rows of ``batch``; they are ``merge()``, unless they were fully staged before a stop."""
    staging = f"{root}/_staging"
    marked = spark.read.parquet(staging).select(BATCH).first() if path_exists(spark, f"{staging}/_SUCCESS") else None
    if marked is None or marked[0] != batch:
        stage_months(root, batch, merge())
    return spark.read.parquet(staging).drop(BATCH)


def publish_months(spark: SparkSession, root: str, table: str, batch: int, merge: Callable[[], DataFrame]) -> None:
    """Replace the months that ``batch`` touches in ``table`` by ``merge()``.

    If the batch was fully staged before a stop, its staged rows are swapped
    in again, which gives the same table; otherwise ``merge`` is computed
    from the table, which the batch has not changed yet.
    """
    (staged_rows(spark, root, batch, merge).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("CreateDate").parquet(table))
