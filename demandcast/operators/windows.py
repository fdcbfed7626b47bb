"""Per-series window features: lags and trailing means counted in rows.

All features share one window specification, so Spark plans them as a single
shuffle by series key and a single sort within each series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys, order) -> Window:
    """Rows of one series in order. Rows with a null key form no series and are spread over tasks."""
    spread = F.when(_any_null(keys), F.xxhash64(*keys, *order))
    return Window.partitionBy(*keys, spread).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def _any_null(keys) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def series_features(df: DataFrame, keys, order, col: str = "Quantity_log",
                    lags=(1, 3, 6), windows=(3, 6, 12)) -> DataFrame:
    """Add ``lag_k`` and ``roll_n`` of ``col`` per series.

    ``lag_k`` is the value k rows earlier; ``roll_n`` the mean of the
    non-null values among up to n rows before the current one (the current
    row is excluded; null when there is none). Rows of a series with a null
    key get nulls, since such rows do not form a series.
    """
    w = series_window(keys, order)
    masked = _any_null(keys)
    cols = [F.when(~masked, F.lag(col, k).over(w)).alias(f"lag_{k}") for k in lags]
    cols += [F.when(~masked, F.avg(col).over(w.rowsBetween(-n, -1))).alias(f"roll_{n}")
             for n in windows]
    return df.select("*", *cols)


def add_lags(df: DataFrame, keys, order, col: str = "Quantity_log", lags=(1, 3, 6)) -> DataFrame:
    """Lags only (see :func:`series_features`)."""
    return series_features(df, keys, order, col, lags=lags, windows=())


def add_rolling_means(df: DataFrame, keys, order, col: str = "Quantity_log",
                      windows=(3, 6, 12)) -> DataFrame:
    """Trailing means only (see :func:`series_features`)."""
    return series_features(df, keys, order, col, lags=(), windows=windows)
