"""Column expressions shared by the operators (all JVM-side built-ins)."""

from demandcast.functions.scalar import (
    calendar_parts,
    clean_double,
    fill_name,
    log1p_or_null,
    month_start,
    name_group_key,
    normalize_name,
    product_key,
    purchase_units,
    r2_from_sums,
    residuals,
    round2,
    shift_months,
    to_real_units,
)

__all__ = [
    "calendar_parts", "clean_double", "fill_name", "log1p_or_null", "month_start",
    "name_group_key", "normalize_name", "product_key", "purchase_units", "r2_from_sums", "residuals",
    "round2", "shift_months", "to_real_units",
]
