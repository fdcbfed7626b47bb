"""Joins of the extraction and of the target encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.runtime import cut_lineage

BROADCAST_CATEGORIES = 100_000


def sales_lines(sale: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join of sale lines to their headers on ``IdSale``.

    Lines without a header drop; a header is unique per id, so no line is
    multiplied. The planner picks broadcast or sort-merge from table sizes.
    """
    header = sale.select("IdSale", "CreateDate", "IdCompany", "IdWarehouse",
                         "IdBranchCompany", "IdStatus")
    line = details.select("IdSale", "IdSaleDetails", "IdProduct", "NameProduct",
                          "Quantity", "UnitPrice")
    return header.join(line, "IdSale", "inner").select(*schemas.SALES_LINE_COLUMNS)


def keep_eligible(lines: DataFrame, products: DataFrame, key: str = "IdProduct") -> DataFrame:
    """Rows whose product is in ``products`` (a semi-join: rows are never multiplied)."""
    return lines.join(products.select(key), key, "left_semi").select(*lines.columns)


def encoding_lookup(encodings: DataFrame, column: str) -> DataFrame:
    """The ``(category, te)`` map of one encoded column."""
    return (encodings.where(F.col("encoded_column") == column)
            .select(F.col("category").alias(f"_{column}_key"), F.col("te").alias(f"{column}_te")))


def apply_target_encoding(df: DataFrame, encodings: DataFrame, global_mean, columns) -> DataFrame:
    """Add ``<col>_te`` for each column: the fitted value, else the global mean.

    ``encodings`` is the long ``(encoded_column, category, te)`` table;
    ``global_mean`` a number, or a one-row table with ``global_mean``. Each
    lookup is a left join on the category text, so rows are never added or
    removed; a value absent from the map, or null, gets the global mean. The
    maps are stored and counted first: one of up to ``BROADCAST_CATEGORIES``
    rows is broadcast, so the table is not shuffled on a column with few
    values; a larger product map is joined as the planner sees fit.
    """
    encodings = cut_lineage(encodings)
    sizes = {r["encoded_column"]: r["count"] for r in encodings.groupBy("encoded_column").count().collect()}
    if isinstance(global_mean, DataFrame):
        out = df.crossJoin(F.broadcast(global_mean.select(F.col("global_mean").alias("_g"))))
    else:
        out = df.withColumn("_g", F.lit(float(global_mean)))
    for c in columns:
        lookup = encoding_lookup(encodings, c)
        if sizes.get(c, 0) <= BROADCAST_CATEGORIES:
            lookup = F.broadcast(lookup)
        key = f"_{c}_key"
        out = (out.join(lookup, F.col(c).cast("string") == F.col(key), "left")
               .withColumn(f"{c}_te", F.coalesce(F.col(f"{c}_te"), F.col("_g")))
               .drop(key))
    return out.drop("_g")
