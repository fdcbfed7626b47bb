"""Extraction jobs against their SQL statements, at two data sizes."""

import pytest

from demandcast.jobs import sales as J
from tests.oracle import assert_same

CASES = [
    (J.sales_lines_job, J.SALES_LINES_SQL),
    (J.filter_sales_lines_job, J.FILTERED_LINES_SQL),
    (J.eligible_products_job, J.ELIGIBLE_PRODUCTS_SQL),
    (J.eligible_sales_lines_job, J.ELIGIBLE_LINES_SQL),
    (J.extract_monthly_sales_job, J.EXTRACT_MONTHLY_SALES_SQL),
    (J.extract_monthly_sales_clean_job, J.EXTRACT_MONTHLY_SALES_CLEAN_SQL),
    (J.normalize_product_names_job, J.NORMALIZE_PRODUCT_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


FEATURE_CASES = [
    (J.sales_to_features_job, J.SALES_TO_FEATURES_SQL),
    (J.stage_counts_job, J.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", FEATURE_CASES, ids=[c[0].__name__ for c in FEATURE_CASES])
def test_stages_match_sql(spark, sf01, odd, job, sql):
    assert_same(job(spark, sf01), sf01, sql)
    assert_same(job(spark, odd), odd, sql)
