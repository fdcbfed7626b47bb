"""Physical-plan properties that keep the jobs cheap on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from demandcast.jobs import export as E
from demandcast.jobs import features as FJ
from demandcast.jobs import horizon as H
from demandcast.jobs import sales as S
from demandcast.jobs import standin as SI
from demandcast.operators.joins import apply_target_encoding
from demandcast.operators.windows import series_features
from demandcast.plans.features import build_features
from demandcast.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(pattern: str, text: str) -> int:
    return len(re.findall(pattern, text))


def test_features_use_one_window(spark, sf01):
    p = plan(build_features(read_table(spark, sf01, "monthly_sales")))
    assert count(r"\bWindow\b", p) == 1


def test_extraction_scans_each_table_once_with_hash_aggregates(spark, sf01):
    p = plan(S.extract_monthly_sales_job(spark, sf01))
    assert count(r"FileScan parquet", p) == 2
    assert "SortAggregate" not in p and "HashAggregate" in p


def test_extraction_filters_reach_the_scan(spark, sf01):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(S.extract_monthly_sales_job(spark, sf01))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "EqualTo(IdCompany,150)" in text and "EqualTo(IdStatus,19)" in text
    assert "GreaterThan(UnitPrice,1.0)" in text


JOBS = [S.extract_monthly_sales_job, S.sales_to_features_job, FJ.build_training_features_job,
        FJ.fit_target_encoding_job, H.future_feature_rows_job, SI.purchase_list_standin_job,
        E.notebook_features_job, E.comparison_report_standin_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, sf01, job):
    p = plan(job(spark, sf01))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_unpartitioned_window_over_rows(spark, sf01, job):
    p = plan(job(spark, sf01))
    for line in p.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_hot_values_are_not_shuffled_together(spark):
    rows = spark.createDataFrame([(150, None, i, float(i)) for i in range(64)],
                                 "IdCompany long, name string, month int, Quantity_log double")
    parts = series_features(rows, ["IdCompany", "name"], ["month"]).select(F.spark_partition_id()).distinct()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert parts.count() > 2
        maps = spark.createDataFrame([("IdCompany", "150", 1.5)], "encoded_column string, category string, te double")
        plan = apply_target_encoding(rows, maps, 0.0, ["IdCompany"])._jdf.queryExecution().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
