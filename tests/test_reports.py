"""Horizon, stand-in report and export-workflow jobs against their SQL."""

import glob
import os

import pytest

from demandcast.jobs import export as E
from demandcast.jobs import horizon as H
from demandcast.jobs import standin as S
from demandcast.runtime import run_dir
from tests.oracle import assert_same

CASES = [
    (H.forecast_horizon_job, H.FORECAST_HORIZON_SQL),
    (H.recent_sales_rows_job, H.RECENT_SALES_ROWS_SQL),
    (H.latest_price_per_series_job, H.LATEST_PRICE_PER_SERIES_SQL),
    (H.future_placeholder_rows_job, H.FUTURE_PLACEHOLDER_ROWS_SQL),
    (H.future_feature_rows_job, H.FUTURE_FEATURE_ROWS_SQL),
    (S.regression_metrics_standin_job, S.REGRESSION_METRICS_STANDIN_SQL),
    (S.regression_metrics_by_warehouse_standin_job, S.REGRESSION_METRICS_BY_WAREHOUSE_STANDIN_SQL),
    (S.regression_metrics_by_month_standin_job, S.REGRESSION_METRICS_BY_MONTH_STANDIN_SQL),
    (S.validation_report_standin_job, S.VALIDATION_REPORT_STANDIN_SQL),
    (S.forecast_next_month_standin_job, S.FORECAST_NEXT_MONTH_STANDIN_SQL),
    (S.purchase_list_standin_job, S.PURCHASE_LIST_STANDIN_SQL),
    (S.quality_gate_job, S.QUALITY_GATE_SQL),
    (S.model_health_job, S.MODEL_HEALTH_SQL),
    (E.monthly_sales_by_id_job, E.MONTHLY_SALES_BY_ID_SQL),
    (E.filter_monthly_price_job, E.FILTER_MONTHLY_PRICE_SQL),
    (E.notebook_features_job, E.NOTEBOOK_FEATURES_SQL),
    (E.actual_vs_predicted_standin_job, E.ACTUAL_VS_PREDICTED_STANDIN_SQL),
    (E.top_error_products_standin_job, E.TOP_ERROR_PRODUCTS_STANDIN_SQL),
    (E.time_series_folds_notebook_job, E.TIME_SERIES_FOLDS_NOTEBOOK_SQL),
]


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_comparison_report(spark, tables, request):
    base = request.getfixturevalue(tables)
    report = E.comparison_report_standin_job(spark, base)
    assert_same(report, base, E.COMPARISON_REPORT_STANDIN_SQL,
                columns=[c for c in report.columns if c != "Sugerencia_Compra"])
    # A ceiling of a value that is whole but for its last bit depends on the machine's expm1.
    assert report.where("NOT (Sugerencia_Compra <=> ceil(Predicho))").count() == 0
    stored = sorted(glob.glob(run_dir(spark, "comparison_report-*").removeprefix("file:")), key=os.path.getmtime)[-1]
    assert spark.read.option("header", True).csv(stored).count() == report.count()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
