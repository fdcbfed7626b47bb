"""Scalar column functions.

Every function returns a Spark ``Column`` built from ``pyspark.sql.functions``
so that it stays inside whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.config import UNNAMED_PRODUCT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c) -> Column:
    """Clean a product name as the sales database does.

    Each pass replaces every pair of spaces with one, left to right without
    overlap; three passes, then lower case, then spaces trimmed from both
    ends. Only the space character is touched: tabs and other white space
    stay, so runs of 2 to 8 spaces end as one and 9 to 16 as two.
    """
    x = _col(c)
    for _ in range(3):
        x = F.replace(x, F.lit("  "), F.lit(" "))
    return F.trim(F.lower(x))


def name_group_key(c) -> Column:
    """Grouping key of a raw name: case-insensitive, trailing spaces ignored."""
    return F.rtrim(F.lower(_col(c)))


def product_key(id_col, name_col) -> Column:
    """``<id>_<name>``; null when the name is null, so the key is null too."""
    return F.concat(_col(id_col).cast("string"), F.lit("_"), _col(name_col))


def clean_double(c) -> Column:
    """Cast to double and turn NaN into null."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def log1p_or_null(c) -> Column:
    """ln(1 + x); null when x is null, NaN or at most -1."""
    x = clean_double(c)
    return F.when(x > -1.0, F.log1p(x))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def shift_months(c, n: int) -> Column:
    """Calendar-month arithmetic on dates, clamped to the end of a shorter month."""
    return F.add_months(F.to_date(_col(c)), n)


def calendar_parts(c) -> tuple[Column, Column]:
    """(Month 1-12, Year) of a date."""
    return F.month(_col(c)).cast("int"), F.year(_col(c)).cast("int")


def to_real_units(c) -> Column:
    """Invert the log1p transform: e^x - 1."""
    return F.expm1(_col(c))


def round2(c) -> Column:
    """Round to two decimals with halves to even, as x*100 rounded then /100."""
    return F.rint(_col(c) * 100.0) / 100.0


def purchase_units(c, pre_round: bool = True) -> Column:
    """Whole units to buy: ceiling of the (rounded) prediction, as a long."""
    x = round2(c) if pre_round else _col(c)
    return F.ceil(x).cast("long")


def residuals(actual, predicted) -> tuple[Column, Column]:
    """(actual minus predicted, its absolute value)."""
    e = _col(actual) - _col(predicted)
    return e, F.abs(e)


def fill_name(c) -> Column:
    """A missing product name becomes the placeholder used in reports."""
    return F.coalesce(_col(c), F.lit(UNNAMED_PRODUCT))


def r2_from_sums(n, sse, sst) -> Column:
    """Coefficient of determination from row count and sums of squares.

    1 - SSE/SST; for constant actuals (SST = 0) it is 1 when the fit is exact
    and 0 otherwise; null below two rows.
    """
    n, sse, sst = _col(n), _col(sse), _col(sst)
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
