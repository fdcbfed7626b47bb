"""Global 0-based positions in a total order, without a single-task window.

An unpartitioned ``row_number`` moves every row into one task. Instead the
rows are range-partitioned on the order and sorted within each partition;
each partition's row count gives its offset (a table of one row per
partition, so its size is bounded by the partition count and it can be
broadcast), and ``monotonically_increasing_id`` gives the rank inside the
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.runtime import cut_lineage


def with_positions(df: DataFrame, order, num_partitions: int | None = None,
                   col: str = "position") -> DataFrame:
    """Add ``col``: the row's 0-based position when ordered by ``order``.

    Rows tied on every order column get consecutive positions in an
    unspecified order. The ordered rows are checkpointed first, so the counts
    and the numbering are taken from the same materialised partitions. Without
    ``num_partitions`` the session's shuffle settings size them by their data.
    """
    # A unique last key lets the range partitioner split a large group of
    # rows that tie on every order column (such rows are interchangeable).
    sort_cols = [F.col(c).asc_nulls_first() for c in order] + [F.col("_tie").asc()]
    ranked = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*([num_partitions] if num_partitions else []), *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = cut_lineage(ranked)
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).cast("long").alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranked.join(F.broadcast(offsets), "_pid")
            .withColumn(col, (F.col("_off") + local).cast("long"))
            .drop("_pid", "_mid", "_off", "_tie"))


def with_scan_positions(df: DataFrame, col: str = "position") -> DataFrame:
    """Add ``col``: the row's 0-based position in scan order (file, then row).

    ``monotonically_increasing_id`` already numbers rows in scan order within
    each partition, so only a row count per partition is needed for the
    offsets; the rows themselves are not shuffled. The scan is read twice
    (once for the counts), with the same deterministic split into partitions.
    """
    ids = (df.withColumn("_pid", F.spark_partition_id())
           .withColumn("_mid", F.monotonically_increasing_id()))
    counts = ids.select("_pid").groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ids.join(F.broadcast(offsets), "_pid")
            .withColumn(col, (F.col("_off") + local).cast("long"))
            .drop("_pid", "_mid", "_off"))


def fold_bounds(n: int, k: int) -> list[tuple[int, int]]:
    """Test blocks ``[start, end)`` of k expanding folds over n ordered rows."""
    t = n // (k + 1)
    return [(n - (k - i) * t, n - (k - i - 1) * t) for i in range(k)]


def add_test_fold(df: DataFrame, n: int, k: int, position: str = "position",
                  col: str = "test_fold") -> DataFrame:
    """``test_fold``: the fold whose test block holds the row, else null."""
    t = n // (k + 1)
    first = n - k * t
    pos = F.col(position)
    if t == 0:
        return df.withColumn(col, F.lit(None).cast("int"))
    return df.withColumn(col, F.when(pos >= first, ((pos - first) / t).cast("int")))
