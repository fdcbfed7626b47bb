"""The feature table: calendar parts, logs, lags and trailing means per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_FEATURES, ID_FEATURE_CONFIG, FeatureConfig
from demandcast.functions import calendar_parts, log1p_or_null, product_key
from demandcast.operators.aggregates import monthly_sales_by_id
from demandcast.operators.filters import complete_rows, filter_monthly_price
from demandcast.operators.windows import series_features

FEATURE_COLUMNS = ("date", "IdProduct_Unique", "Month", "Year", "Quantity_log", "UnitPrice_log",
                   "lag_1", "lag_3", "lag_6", "roll_3", "roll_6", "roll_12")


def base_columns(monthly: DataFrame, with_product_key: bool = True) -> DataFrame:
    """Row-level derived columns: date, product key, calendar parts and logs."""
    date = F.to_date("CreateDate") if "CreateDate" in monthly.columns else F.col("date")
    month, year = calendar_parts(date)
    extra = [date.alias("date")]
    if with_product_key:
        extra.append(product_key("IdProduct", "NameProduct").alias("IdProduct_Unique"))
    extra += [month.alias("Month"), year.alias("Year"),
              log1p_or_null("Quantity").alias("Quantity_log"),
              log1p_or_null("UnitPrice").alias("UnitPrice_log")]
    keep = [c for c in monthly.columns if c != "date"]
    return monthly.select(*keep, *extra)


def build_features(monthly: DataFrame, inference: bool = False,
                   cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Feature table of monthly rows.

    Training (``inference=False``) keeps only rows without any null; scoring
    keeps every row. Series are ordered by date, then by ``cfg.tie_break``,
    so two rows of one series in one month lag each other deterministically.
    """
    with_key = "IdProduct_Unique" in cfg.keys
    base = base_columns(monthly, with_product_key=with_key)
    feats = series_features(base, cfg.keys, ("date",) + tuple(cfg.tie_break),
                            lags=cfg.lags, windows=cfg.windows)
    return feats if inference else complete_rows(feats)


def notebook_features(lines: DataFrame, min_price: float = 1.0) -> DataFrame:
    """Exploratory feature table: id-only monthly series of typed export lines.

    Rolls lines up by month and ids (names play no part), keeps months whose
    mean price is above ``min_price``, then derives the same features with
    the series keyed on the ids.
    """
    monthly = filter_monthly_price(monthly_sales_by_id(lines), min_price)
    feats = build_features(monthly, inference=False, cfg=ID_FEATURE_CONFIG)
    return feats.select("date", "IdCompany", "IdProduct", "IdBranchCompany", "IdWarehouse",
                        "Quantity", "UnitPrice", "Month", "Year", "Quantity_log", "UnitPrice_log",
                        "lag_1", "lag_3", "lag_6", "roll_3", "roll_6", "roll_12")
