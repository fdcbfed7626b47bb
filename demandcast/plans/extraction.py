"""From sale headers and lines to monthly sales per series.

The plan scans and joins the lines once: filtered lines are rolled up to
monthly groups first (hash aggregate with map-side combining), then product
eligibility (distinct months) is read off those groups with a window by
product. Groups are far fewer than lines and bounded per product, so a
product holding a large share of all lines does not make a large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.config import DEFAULT_EXTRACT, ExtractConfig
from demandcast.operators.aggregates import (
    eligible_products,
    finish_monthly,
    monthly_partials,
    stage_counts,
    with_product_months,
)
from demandcast.operators.filters import filter_sales
from demandcast.operators.joins import keep_eligible, sales_lines
from demandcast.operators.ordering import order_by_date
from demandcast.plans.features import build_features
from demandcast.runtime import cut_lineage


class NoMonthlyRows(ValueError):
    """The extraction found no monthly rows."""


def filtered_lines(sale: DataFrame, details: DataFrame,
                   cfg: ExtractConfig = DEFAULT_EXTRACT) -> DataFrame:
    """Joined lines that pass the company, status, date and price filters."""
    return filter_sales(sales_lines(sale, details), cfg)


def eligible_lines(sale: DataFrame, details: DataFrame,
                   cfg: ExtractConfig = DEFAULT_EXTRACT) -> DataFrame:
    """Filtered lines of products sold in at least ``cfg.min_months`` months."""
    lines = filtered_lines(sale, details, cfg)
    return keep_eligible(lines, eligible_products(lines, cfg.min_months))


def monthly_from_lines(lines: DataFrame, cfg: ExtractConfig = DEFAULT_EXTRACT) -> DataFrame:
    """Filtered, eligible monthly rows from joined lines (unordered).

    ``lines`` need the header and line columns; the filters of ``cfg`` are
    applied here, before grouping.
    """
    partials = with_product_months(monthly_partials(filter_sales(lines, cfg), cfg.name_grouping))
    return finish_monthly(partials.where(F.col("n_months") >= cfg.min_months))


def extract_monthly_sales(sale: DataFrame, details: DataFrame,
                          cfg: ExtractConfig = DEFAULT_EXTRACT, ordered: bool = True) -> DataFrame:
    """Monthly quantity and mean price per product, warehouse, branch and name.

    Rows come newest month first when ``ordered``.
    """
    monthly = monthly_from_lines(sales_lines(sale, details), cfg)
    monthly = monthly.select(*schemas.MONTHLY_COLUMNS)
    if not ordered:
        return monthly
    return order_by_date(monthly, descending=True, col="CreateDate",
                         then=("IdCompany", "IdWarehouse", "IdBranchCompany", "IdProduct", "NameProduct"))


def sales_to_features(sale: DataFrame, details: DataFrame,
                      cfg: ExtractConfig = DEFAULT_EXTRACT) -> tuple[DataFrame, DataFrame]:
    """The application's first two stages: extraction, then training features.

    Returns the complete feature rows and a table of the two stage counts
    (``fetched`` monthly rows, ``processed`` feature rows). Both stages are
    checkpointed, so the counts and the rows come from one computation; an
    extraction without rows is an error.
    """
    monthly = cut_lineage(extract_monthly_sales(sale, details, cfg, ordered=False))
    if monthly.isEmpty():
        raise NoMonthlyRows("the extraction returned no monthly rows; check the filters")
    features = cut_lineage(build_features(monthly, inference=False))
    return features, stage_counts({"fetched": monthly, "processed": features})
