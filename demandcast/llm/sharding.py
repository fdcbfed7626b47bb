"""Deal a corpus into shards that all have the corpus's mixture of sources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running_offsets(counts: DataFrame, within: list[str], order: str) -> DataFrame:
    """Rows before each bucket (``before``) and in all buckets (``total``) of its group."""
    w = Window.partitionBy(*within)
    return counts.select(
        *within, order, F.sum("n").over(w).alias("total"),
        (F.sum("n").over(w.orderBy(order)) - F.col("n")).alias("before"))


def interleave(rows: DataFrame, stratum: str, order_by: Column, shards: int, seed: int = 0,
               bucket_rows: int = 20_000) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard) to every row.

    Rows are shuffled by a seeded hash of ``order_by`` within their stratum
    (a null stratum is one of its own). The row of rank r among n gets the
    fraction (r - u) / n, where u is between 0 and 1 and differs by stratum,
    so that small strata do not all meet in one shard; all rows in the order of these fractions are cut
    into shards whose counts differ by one at most, so each shard holds
    every stratum in its share of the corpus, to within one or two rows.

    Ranks come from counts per hash bucket plus a rank inside the bucket, so
    no task sorts a whole stratum, however much of the corpus it holds.
    Columns already called ``shard`` or ``slot`` are replaced. Rows that tie
    in everything are interchangeable.
    """
    n = rows.count()
    bits = min(16, max(1, math.ceil(math.log2(max(1, n) / bucket_rows + 1))))
    rows = rows.drop("shard", "slot").withColumns({
        "_stratum": F.struct(F.col(stratum).isNull(), F.coalesce(F.col(stratum).cast("string"), F.lit(""))),
        "_hash": F.xxhash64(F.lit(seed), order_by)})
    rows = rows.withColumn("_bucket", F.shiftrightunsigned("_hash", 64 - bits))
    counts = rows.groupBy("_stratum", "_bucket").agg(F.count("*").alias("n"))
    offsets = _running_offsets(counts, ["_stratum"], "_bucket")
    shift = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_stratum"), 11) / (1 << 53)
    inside = Window.partitionBy("_stratum", "_bucket").orderBy("_hash", order_by)
    ranked = (rows.join(offsets, ["_stratum", "_bucket"])
              .withColumn("_at", (F.col("before") + F.row_number().over(inside) - shift) / F.col("total"))
              .drop("before", "total", "_bucket")
              .withColumn("_slice", F.floor(F.col("_at") * (1 << bits))))
    # One row per slice, 65,536 at most.
    slices = _running_offsets(
        ranked.groupBy("_slice").agg(F.count("*").alias("n")).withColumn("_all", F.lit(0)), ["_all"], "_slice")
    inside = Window.partitionBy("_slice").orderBy("_at", "_stratum", "_hash", order_by)
    placed = (ranked.join(slices.drop("_all", "total"), "_slice")
              .withColumn("_position", F.col("before") + F.row_number().over(inside) - 1)
              .withColumn("shard", F.floor(F.col("_position") * shards / F.lit(max(1, n))).cast("int")))
    first = F.ceil(F.col("shard").cast("long") * n / shards)
    return (placed.withColumn("slot", F.col("_position") - first)
            .drop("_stratum", "_hash", "_at", "_slice", "_position", "before"))
