"""Approximate nearest neighbours by angle, with exact scores.

Each table of the index turns all vectors by a fast pseudo-random rotation
(three rounds of random signs and a Hadamard transform) and files a vector
under the signed axis nearest to it. A query looks in the few nearest axes of
every table, and all vectors found there are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from demandcast.runtime import cut_lineage

TABLES = 14
PROBES = 5
BLOCK_ROWS = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of every row (a power of two long)."""
    n, h = x.shape[1], 1
    while h < n:
        x = x.reshape(-1, n // (2 * h), 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(-1, n)
        h *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For every row the ``probes`` nearest signed axes after the table's rotation, nearest first."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    rng = np.random.default_rng(table)
    for _ in range(3):
        turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
    signed = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :probes]


def _unit_rows(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """``vector, cell``: one row for each table and probed axis."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # Vectors of one length at a time; others never come near them.
            lengths = np.array([len(v) for v in batch.column(0)])
            for n in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == n)))
                unit = _unit_rows(part.column(0))
                for t in range(tables):
                    for axis in nearest_axes(unit, t, probes).T:
                        cells = (int(n) << 32) + (t << 24) + axis.astype(np.int64)
                        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells)],
                                                         names=[*part.schema.names, "cell"])

    return vectors.mapInArrow(file, StructType([*vectors.schema.fields, StructField("cell", LongType())]))


def _best_in_blocks(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query, row, score``: each query's ``k`` best rows in every block (``cell, part``) they share.

    Of rows with equal scores those with the smallest ids are kept.
    """
    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids = right["row"].to_numpy()
            q, r = (np.array(v.to_list(), np.float64) for v in (left["vector"], right["vector"]))
            unit = (r / np.linalg.norm(r, axis=1, keepdims=True)).T
            top = min(k, len(ids))
            # More than the rounding by which a product may differ from the exact score below.
            slack = 8 * q.shape[1] * np.finfo(np.float64).eps * np.linalg.norm(q, axis=1)
            for lo in range(0, len(q), 256):
                near = q[lo:lo + 256] @ unit
                least = np.partition(near, len(ids) - top, axis=1)[:, len(ids) - top] - slack[lo:lo + 256]
                for name, own, close in zip(left["query"][lo:lo + 256], q[lo:lo + 256], near >= least[:, None]):
                    others = np.flatnonzero(close)
                    # Summed in one fixed order, so equal pairs have equal scores in every block.
                    dots = (r[others] * own).sum(axis=1)
                    scores = dots / (np.sqrt((r[others] ** 2).sum(axis=1)) * np.sqrt((own ** 2).sum()))
                    best_first = np.lexsort((ids[others], -scores))[:top]
                    found.append(pd.DataFrame({"query": name, "row": ids[others[best_first]],
                                               "score": scores[best_first]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "row": [], "score": []})

    return (queries.groupBy("cell", "part").cogroup(rows.groupBy("cell", "part"))
            .applyInPandas(best, "query long, row long, score double"))


def _in_blocks(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Search within cells, whose rows and queries are dealt to blocks of bounded size."""
    # One row per cell, of which there are at most twice the padded width per table.
    sizes = F.broadcast(rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")))
    dealt = rows.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("row"), "parts")).drop("parts")
    q_sizes = F.broadcast(queries.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("strips")))
    strip = F.pmod(F.xxhash64("query"), "strips")
    asked = (queries.join(sizes, "cell").join(q_sizes, "cell")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("part", F.col("part") * F.col("strips") + strip).drop("parts", "strips"))
    dealt = (dealt.join(q_sizes, "cell")
             .withColumn("strip", F.explode(F.sequence(F.lit(0).cast("long"), F.col("strips") - 1)))
             .withColumn("part", F.col("part") * F.col("strips") + F.col("strip")).drop("strip", "strips"))
    return _best_in_blocks(asked, dealt, k)


def nearest(vectors: DataFrame, is_query: str, k: int = 5, tables: int = TABLES, probes: int = PROBES,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors of every query row.

    ``is_query`` is a SQL condition on the input's columns. The score is the
    cosine in double precision; equal scores go to the smaller id. Vectors
    that are null, zero or hold a null or non-finite component take no part.
    Equal vectors are searched once and then stand for all their rows, so a
    very common vector costs no more than a rare one. A query that finds
    fewer than ``k`` rows in its cells is compared with all rows instead, so
    it gets all there are if the table is that small.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (vectors.where(finite & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                     F.expr(is_query).alias("asks")))
    # The k + 1 smallest ids of equal vectors suffice: k for the result and one that may ask.
    ids = Window.partitionBy("vector", "salt").orderBy("id")
    few = (valid.select("vector", "id", F.pmod(F.xxhash64("id"), F.lit(64)).alias("salt"))
           .withColumn("n", F.dense_rank().over(ids)).where(F.col("n") <= k + 1))
    distinct = cut_lineage(few.groupBy("vector").agg(
        F.slice(F.array_sort(F.collect_set("id")), 1, k + 1).alias("ids")).withColumn("row", F.element_at("ids", 1)))
    asking = cut_lineage(valid.where("asks").select("vector", F.col("id").alias("query_id"))
                         .join(distinct.select("vector", F.col("row").alias("query")), "vector"))
    queries = distinct.join(asking.select(F.col("query").alias("row")).distinct(), "row", "left_semi").select(
        F.col("vector").alias("vector"), F.col("row").alias("query"))
    rows = distinct.select(F.col("vector").alias("vector"), F.col("row").alias("row"))
    found = cut_lineage(_in_blocks(_filed(queries, tables, probes), _filed(rows, tables, 1), k + 1).distinct())

    def ranked(found: DataFrame) -> DataFrame:
        expanded = (asking.drop("vector").join(found, "query")
                    .join(distinct.select("row", F.explode("ids").alias("vec_id")), "row").where("vec_id != query_id"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (expanded.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    result = cut_lineage(ranked(found))
    enough = result.where(F.col("rank") == k).select("query_id")
    short = asking.join(enough, "query_id", "left_anti").select("query").distinct()
    if short.isEmpty():
        return result
    everywhere = F.size("vector").cast("long").alias("cell")
    more = _in_blocks(queries.join(short, "query", "left_semi").select("*", everywhere),
                      rows.select("*", everywhere), k + 1)
    return result.join(enough, "query_id", "left_semi").union(
        ranked(more).join(enough, "query_id", "left_anti"))
