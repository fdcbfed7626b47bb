"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_future(history: DataFrame, future: DataFrame) -> DataFrame:
    """Bag union by column name; columns absent on one side become null."""
    return history.unionByName(future, allowMissingColumns=True)
