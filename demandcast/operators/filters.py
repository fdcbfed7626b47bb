"""Row filters. Each is a plain ``where`` that Catalyst pushes toward the scan."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_EXTRACT, ExtractConfig


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def filter_sales(lines: DataFrame, cfg: ExtractConfig = DEFAULT_EXTRACT) -> DataFrame:
    """Lines of one company and status, from a date on, priced above a floor.

    Each predicate is applied per line; a null fails it; a predicate whose
    setting is ``None`` is not applied.
    """
    cond = F.lit(True)
    if cfg.company is not None:
        cond = cond & (F.col("IdCompany") == F.lit(cfg.company))
    if cfg.status is not None:
        cond = cond & (F.col("IdStatus") == F.lit(cfg.status))
    if cfg.since is not None:
        # As text, since a Python datetime would pass through the host's time zone.
        since = F.lit(f"{_as_date(cfg.since).isoformat()} 00:00:00").cast("timestamp_ntz")
        cond = cond & (F.col("CreateDate") >= since)
    if cfg.min_price is not None:
        cond = cond & (F.col("UnitPrice") > F.lit(float(cfg.min_price)))
    return lines.where(cond)


def filter_monthly_price(monthly: DataFrame, min_price: float = 1.0) -> DataFrame:
    """Monthly rows whose mean unit price is above ``min_price``; null fails."""
    return monthly.where(F.col("UnitPrice") > F.lit(float(min_price)))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null (or NaN) in any column."""
    return df.dropna(how="any")


def split_by_date(df: DataFrame, split_date: str, date_col: str = "date") -> tuple[DataFrame, DataFrame]:
    """(rows before ``split_date``, rows on or after it)."""
    d = F.lit(_as_date(split_date))
    return df.where(F.col(date_col) < d), df.where(F.col(date_col) >= d)


def side_label(split_date: str, date_col: str = "date"):
    """'train' before the split date, 'test' on or after it."""
    return F.when(F.col(date_col) < F.lit(_as_date(split_date)), F.lit("train")).otherwise(F.lit("test"))


def positive_demand(df: DataFrame, col: str = "Predicted_Quantity") -> DataFrame:
    """Rows with a positive forecast."""
    return df.where(F.col(col) > 0)


def target_month_rows(df: DataFrame, month, date_col: str = "date") -> DataFrame:
    """Rows of the forecast month; ``month`` is a date, ISO text or a Column.

    No row matches a month without data, giving an empty result.
    """
    target = month if isinstance(month, Column) else F.lit(_as_date(month))
    return df.where(F.col(date_col) == target)
