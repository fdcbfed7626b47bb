"""Aggregations: monthly rollups, eligibility, encodings, horizon, latest price."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions import month_start, name_group_key, normalize_name, shift_months

GROUP_KEYS = ("IdCompany", "IdWarehouse", "IdBranchCompany", "IdProduct")


def monthly_partials(lines: DataFrame, name_grouping: str = "raw") -> DataFrame:
    """Per month, company, warehouse, branch, product and name group: partial sums.

    Keeps ``q_sum, q_n, p_sum, p_n`` (sums and counts of non-null quantities
    and prices) so that groups can be merged later without losing the mean.
    ``name_grouping`` "raw" groups names case-insensitively with trailing
    spaces ignored and emits the cleaned name; "clean" groups on the cleaned
    name; "none" drops names. The emitted name is computed from the group key
    after aggregation (cleaning the case-folded, right-trimmed name gives the
    same text as cleaning any of its spellings), so the aggregation holds only
    fixed-width buffers and runs as a hash aggregate with map-side combining.
    """
    month = month_start("CreateDate").alias("CreateDate")
    if name_grouping == "raw":
        name_key = name_group_key("NameProduct")
        emit = normalize_name("_name_key")
    elif name_grouping == "clean":
        name_key = normalize_name("NameProduct")
        emit = F.col("_name_key")
    elif name_grouping == "none":
        name_key = F.lit(None).cast("string")
        emit = F.lit(None).cast("string")
    else:
        raise ValueError(f"unknown name grouping {name_grouping!r}")
    return (lines.select(month, *GROUP_KEYS, name_key.alias("_name_key"), "Quantity", "UnitPrice")
            .groupBy("CreateDate", *GROUP_KEYS, "_name_key")
            .agg(F.sum("Quantity").alias("q_sum"), F.count("Quantity").alias("q_n"),
                 F.sum("UnitPrice").alias("p_sum"), F.count("UnitPrice").alias("p_n"))
            .withColumn("NameProduct", emit))


def with_product_months(partials: DataFrame) -> DataFrame:
    """Add ``n_months``: distinct months of the row's product across all its groups.

    A window over monthly groups partitioned by product. Groups are already
    aggregated, so a product's partition holds at most one row per month,
    location and name, however many lines a popular product has.
    """
    w = Window.partitionBy("IdProduct")
    return partials.withColumn("n_months", F.size(F.collect_set("CreateDate").over(w)))


def finish_monthly(partials: DataFrame) -> DataFrame:
    """Turn partial sums into monthly rows: summed quantity, mean price."""
    return partials.select(
        "CreateDate", "IdCompany", "IdWarehouse", "IdBranchCompany", "IdProduct", "NameProduct",
        F.when(F.col("q_n") > 0, F.col("q_sum")).cast("double").alias("Quantity"),
        (F.col("p_sum") / F.when(F.col("p_n") > 0, F.col("p_n"))).cast("double").alias("UnitPrice"),
    )


def monthly_sales(lines: DataFrame, name_grouping: str = "raw") -> DataFrame:
    """Monthly quantity (sum of non-null) and mean price per series and month."""
    return finish_monthly(monthly_partials(lines, name_grouping))


def monthly_sales_by_id(lines: DataFrame) -> DataFrame:
    """Id-only rollup of export lines: no names, null keys dropped.

    Quantity sums non-null values and is 0 when all are null; UnitPrice is
    the mean of non-null prices.
    """
    keys = ("CreateDate", "IdCompany", "IdProduct", "IdBranchCompany", "IdWarehouse")
    return (lines.select(month_start("CreateDate").alias("CreateDate"), "IdCompany", "IdProduct",
                         "IdBranchCompany", "IdWarehouse", "Quantity", "UnitPrice")
            .dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(F.coalesce(F.sum("Quantity"), F.lit(0.0)).cast("double").alias("Quantity"),
                 F.avg("UnitPrice").cast("double").alias("UnitPrice")))


def eligible_products(monthly_or_lines: DataFrame, min_months: int = 6) -> DataFrame:
    """Products present in at least ``min_months`` distinct calendar months.

    Works on lines or on any monthly rollup of them, since a product's months
    with lines are exactly the months of its monthly groups.
    """
    month = month_start("CreateDate")
    return (monthly_or_lines.select("IdProduct", month.alias("_m"))
            .groupBy("IdProduct").agg(F.count_distinct("_m").alias("n_months"))
            .where(F.col("n_months") >= min_months)
            .select("IdProduct", F.col("n_months").cast("long")))


def global_mean(train: DataFrame, target: str = "Quantity_log") -> DataFrame:
    """One row: the mean target over training rows and their count."""
    return train.agg(F.avg(target).alias("global_mean"), F.count(F.lit(1)).alias("n_rows"))


# Category value of the row that carries the mean over all training rows.
ALL_ROWS = "*"


def target_stats(train: DataFrame, columns, target: str = "Quantity_log") -> DataFrame:
    """Count and mean of the target per (column, value), plus one all-rows entry.

    Each training row is unpivoted into one ``(encoded_column, category, y)``
    row per column, plus one with ``encoded_column`` = ``category`` = "*",
    and aggregated once; map-side partial aggregation keeps the shuffle to
    one row per category per task. Null categories get no row.
    """
    pairs = [F.struct(F.lit(c).alias("encoded_column"), F.col(c).cast("string").alias("category"))
             for c in columns]
    pairs.append(F.struct(F.lit(ALL_ROWS).alias("encoded_column"), F.lit(ALL_ROWS).alias("category")))
    long = (train.select(F.explode(F.array(*pairs)).alias("p"), F.col(target).alias("_y"))
            .select("p.encoded_column", "p.category", "_y")
            .where(F.col("category").isNotNull()))
    return long.groupBy("encoded_column", "category").agg(
        F.count("_y").cast("long").alias("n"), F.avg("_y").alias("mu"))


def encodings_from_stats(stats: DataFrame, g: float, smoothing: float = 15.0) -> DataFrame:
    """Smoothed encodings from :func:`target_stats` rows and a known global mean."""
    m = F.lit(float(smoothing))
    gl = F.lit(float(g))
    return (stats.where(F.col("encoded_column") != ALL_ROWS)
            .select("encoded_column", "category", "n", "mu",
                    ((F.col("n") * F.col("mu") + m * gl) / (F.col("n") + m)).alias("te")))


def fit_target_encoding(train: DataFrame, columns, target: str = "Quantity_log",
                        smoothing: float = 15.0, g=None) -> DataFrame:
    """Smoothed mean-target encoding of several columns in one pass.

    te = (n*mu + m*g)/(n + m), n counting non-null targets and g the mean
    target over all training rows (taken from the same aggregation unless
    given as a number). Null categories get no row.
    """
    stats = target_stats(train, columns, target)
    maps = stats.where(F.col("encoded_column") != ALL_ROWS)
    if g is None:
        gcol = stats.where(F.col("encoded_column") == ALL_ROWS).select(F.col("mu").alias("_g"))
        maps = maps.crossJoin(F.broadcast(gcol))
    else:
        maps = maps.withColumn("_g", F.lit(float(g)))
    m = F.lit(float(smoothing))
    return maps.select("encoded_column", "category", "n", "mu",
                       ((F.col("n") * F.col("mu") + m * F.col("_g")) / (F.col("n") + m)).alias("te"))


def forecast_horizon(monthly: DataFrame, months_back: int = 4, date_col: str = "CreateDate") -> DataFrame:
    """One row: last date, the month after it, and the recency cutoff."""
    last = F.max(F.to_date(date_col)).alias("last_date")
    return (monthly.agg(last)
            .select("last_date",
                    F.add_months(F.trunc("last_date", "month"), 1).alias("target_month"),
                    shift_months("last_date", -months_back).alias("cutoff_date")))


SERIES_OF_ROWS = ("IdCompany", "IdProduct", "NameProduct", "IdBranchCompany", "IdWarehouse")


def latest_per_series(monthly: DataFrame, keys=SERIES_OF_ROWS) -> DataFrame:
    """Per series: its last date and the highest non-null price on that date.

    A single grouped pass: the maximum of the struct (date, price is not
    null, price) picks the last date, then a non-null price, then the
    highest one.
    """
    best = F.max(F.struct(F.col("CreateDate").alias("d"),
                          F.col("UnitPrice").isNotNull().alias("has"),
                          F.col("UnitPrice").alias("p"))).alias("_b")
    return (monthly.groupBy(*keys).agg(best)
            .select(*keys, F.col("_b.d").alias("last_date"), F.col("_b.p").alias("UnitPrice")))


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named stage, one row per stage."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
             for name, df in stages.items()]
    return reduce(DataFrame.unionByName, parts)


__all__ = [
    "monthly_partials", "finish_monthly", "monthly_sales", "monthly_sales_by_id",
    "eligible_products", "global_mean", "fit_target_encoding", "forecast_horizon",
    "latest_per_series", "stage_counts",
]
