"""A stored monthly table kept current by merging sale lines batch by batch.

The store holds partial sums per month, series and name group (quantity
sum and count, price sum and count), so means merge exactly. Lines are
numbered in table order and cut into batches of a fixed size.

Numbering uses each scan partition's row count for offsets, so the lines
are never sorted or shuffled to be batched.

The store has levels; level i holds the merged rows of 2^i batches or
nothing. A batch is merged with all levels below the first empty one, and the
result fills that one, as a carry does in a binary number. So of n batches
each is rewritten at most log2(n) times, however many months it touches, and
a reader merges at most as many levels.

Each batch is made idempotent in two steps. First its merged rows are written
to the staging folder; then they fill their level, and the batch number is
recorded as done, which empties the levels below. After a stop, a batch whose
staging is complete is only republished; one whose staging is incomplete is
recomputed from the levels, which it has not changed. So no batch is counted
twice, and the run resumes after the last batch done.

Eligibility (distinct months per product) depends on all history, so it is
applied when the store is read, not when batches are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast import schemas
from demandcast.config import DEFAULT_EXTRACT, ExtractConfig
from demandcast.operators.aggregates import finish_monthly, monthly_partials, with_product_months
from demandcast.operators.filters import filter_sales
from demandcast.operators.joins import sales_lines
from demandcast.operators.positions import with_scan_positions
from demandcast.runtime import path_exists, read_text, write_text
from demandcast.streaming.staging import staged_rows

PARTIAL_KEYS = ("CreateDate", "IdCompany", "IdWarehouse", "IdBranchCompany", "IdProduct", "_name_key")
# Stored partial sums.
STORE_SCHEMA = T.StructType(
    [T.StructField("IdCompany", T.LongType()), T.StructField("IdWarehouse", T.LongType()),
     T.StructField("IdBranchCompany", T.LongType()), T.StructField("IdProduct", T.LongType()),
     T.StructField("_name_key", T.StringType()), T.StructField("NameProduct", T.StringType()),
     T.StructField("q_sum", T.DoubleType()), T.StructField("q_n", T.LongType()),
     T.StructField("p_sum", T.DoubleType()), T.StructField("p_n", T.LongType()),
     T.StructField("CreateDate", T.DateType())])


def _levels(batches: int) -> list[int]:
    """The levels that hold the first ``batches`` batches: the ones of that binary number."""
    return [i for i in range(batches.bit_length()) if batches >> i & 1]


def _target(b: int) -> int:
    """The level that batch ``b`` fills: the lowest one that the batches before it leave empty."""
    return _levels(b + 1)[0]


def _read_levels(spark: SparkSession, store: str, levels: list[int]) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(*[f"{store}/data/level-{i}" for i in levels])


def _done(spark, store: str) -> int:
    p = f"{store}/_progress/last_done"
    return int(read_text(spark, p).strip()) if path_exists(spark, p) else -1


def _merge(partials: DataFrame) -> DataFrame:
    return (partials.groupBy(*PARTIAL_KEYS, "NameProduct")
            .agg(F.sum("q_sum").alias("q_sum"),
                 F.sum("q_n").alias("q_n"), F.sum("p_sum").alias("p_sum"),
                 F.sum("p_n").alias("p_n")))


def numbered_lines(details: DataFrame, work: str, batch_rows: int) -> DataFrame:
    """Lines with their position in table order and batch number, saved once.

    Table order is the scan order (file, then row within file). The numbered
    lines are stored partitioned by batch, so each batch later reads only its
    own files, and a restart batches exactly the same rows.
    """
    spark = details.sparkSession
    path = f"{work}/numbered-{batch_rows}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        numbered = with_scan_positions(details)
        (numbered.withColumn("batch", (F.col("position") / F.lit(batch_rows)).cast("long"))
         .write.mode("overwrite").partitionBy("batch").parquet(path))
    return spark.read.parquet(path)


def refresh_monthly_sales(sale: DataFrame, details: DataFrame, store: str, batch_rows: int,
                          cfg: ExtractConfig = DEFAULT_EXTRACT,
                          max_batches: int | None = None) -> int:
    """Merge every not-yet-done batch of ``details`` into the store at ``store``.

    Returns the number of the last batch done. ``max_batches`` stops early
    (as a stop between batches would).
    """
    spark = sale.sparkSession
    lines = numbered_lines(details, f"{store}/_work", batch_rows)
    n = lines.agg(F.max("batch")).first()[0]
    total = 0 if n is None else int(n) + 1
    last = _done(spark, store)
    ran = 0
    for b in range(last + 1, total):
        if max_batches is not None and ran >= max_batches:
            break
        publish_batch(spark, sale, lines, store, b, cfg)
        ran += 1
    return _done(spark, store)


def merged_months(spark: SparkSession, sale: DataFrame, lines: DataFrame, store: str, b: int,
                  cfg: ExtractConfig) -> DataFrame:
    """The months of batch ``b`` and of the levels below the one that it fills, merged.

    Sale ids rise with entry order, so the batch's range of ids prunes the
    scan of the headers to those sold at about the same time.
    """
    batch_lines = lines.where(F.col("batch") == b).drop("position", "batch")
    first, last = batch_lines.agg(F.min("IdSale"), F.max("IdSale")).first()
    headers = sale.where(F.col("IdSale").between(F.lit(first), F.lit(last)))
    partial = monthly_partials(filter_sales(sales_lines(headers, batch_lines), cfg), cfg.name_grouping)
    partial = partial.select(*PARTIAL_KEYS, "NameProduct", "q_sum", "q_n", "p_sum", "p_n")
    below = list(range(_target(b)))
    return _merge(partial.unionByName(_read_levels(spark, store, below))) if below else partial


def publish_batch(spark: SparkSession, sale: DataFrame, lines: DataFrame, store: str, b: int,
                  cfg: ExtractConfig) -> None:
    """Merge batch ``b`` into the store and record it as done."""
    merged = staged_rows(spark, store, b, lambda: merged_months(spark, sale, lines, store, b, cfg))
    merged.write.mode("overwrite").parquet(f"{store}/data/level-{_target(b)}")
    write_text(spark, f"{store}/_progress/last_done", str(b))


def read_monthly_store(spark: SparkSession, store: str, cfg: ExtractConfig = DEFAULT_EXTRACT) -> DataFrame:
    """The stored monthly table, with the eligibility rule applied."""
    levels = _levels(_done(spark, store) + 1)
    if not levels:
        return spark.createDataFrame([], schemas.MONTHLY_SALES)
    partials = _merge(_read_levels(spark, store, levels))
    kept = with_product_months(partials).where(F.col("n_months") >= cfg.min_months)
    return finish_monthly(kept).select(*schemas.MONTHLY_COLUMNS)
