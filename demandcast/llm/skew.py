"""Joins on keys of which a few hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFTEN = 1000  # a key with more than a thousandth of all rows; there are fewer than this many


def join_counted(rows: DataFrame, keyed: DataFrame, keys: list[str], total: int, counted: str = "n") -> DataFrame:
    """Inner join of ``rows``, ``total`` in number, with ``keyed``: one row a key, with its rows' count.

    The rows of frequent keys stay where they are and meet a broadcast table of
    fewer than ``OFTEN`` rows. Only the others are shuffled by key.
    """
    often = F.broadcast(keyed.where(F.col(counted) > total // OFTEN))
    seldom = keyed.where(F.col(counted) <= total // OFTEN)
    rest = rows.join(often.select(keys), keys, "left_anti")
    return rows.join(often, keys).unionByName(rest.join(seldom, keys))
