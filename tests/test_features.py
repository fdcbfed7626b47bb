"""Feature jobs against their SQL statements."""

import pytest

from demandcast.jobs import features as J
from tests.oracle import assert_same

CASES = [
    (J.series_keys_job, J.SERIES_KEYS_SQL),
    (J.preview_monthly_sales_job, J.PREVIEW_MONTHLY_SALES_SQL),
    (J.series_lag_features_job, J.SERIES_LAG_FEATURES_SQL),
    (J.series_rolling_means_job, J.SERIES_ROLLING_MEANS_SQL),
    (J.build_training_features_job, J.BUILD_TRAINING_FEATURES_SQL),
    (J.build_inference_features_job, J.BUILD_INFERENCE_FEATURES_SQL),
    (J.split_train_test_job, J.SPLIT_TRAIN_TEST_SQL),
    (J.global_target_mean_job, J.GLOBAL_TARGET_MEAN_SQL),
    (J.fit_target_encoding_job, J.FIT_TARGET_ENCODING_SQL),
    (J.apply_target_encoding_job, J.APPLY_TARGET_ENCODING_SQL),
    (J.design_matrix_job, J.DESIGN_MATRIX_SQL),
    (J.time_series_folds_job, J.TIME_SERIES_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
