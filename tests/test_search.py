"""The joint search scores each setting and fold as a separate fit would."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from demandcast.operators.positions import fold_bounds
from demandcast.plans import joint_boosting
from demandcast.plans.model import fit_gbt, gbt_params
from demandcast.plans.tuning import grid_search

GRID = [{"num_leaves": 8, "min_data_in_leaf": 10, "n_estimators": 6},
        {"num_leaves": 4, "min_data_in_leaf": 40, "n_estimators": 4, "learning_rate": 0.3},
        {"num_leaves": 16, "min_data_in_leaf": 500, "n_estimators": 3}]


@pytest.fixture(scope="module")
def rows(spark):
    """600 made-up rows whose label depends on two of three features with few values each."""
    a, b, c = (F.pmod(F.hash("id", F.lit(i)), F.lit(n)).cast("double") for i, n in ((1, 17), (2, 9), (3, 40)))
    noise = F.pmod(F.hash("id", F.lit(4)), F.lit(1000)) / 500
    return spark.range(600).select(
        F.col("id").alias("at"), array_to_vector(F.array(a, b, c)).alias("features"),
        (a * 0.7 + F.when(b > 4, a).otherwise(3.0) + noise).alias("label")).persist()


@pytest.mark.parametrize("partition_rows", [200_000, 150])
def test_fold_scores_equal_separate_fits(rows, monkeypatch, partition_rows):
    monkeypatch.setattr(joint_boosting, "ROWS_PER_PARTITION", partition_rows)
    scores = {r["candidate"]: r["fold_scores"] for r in grid_search(rows, GRID, ("at",), 2).scores.collect()}
    for candidate, settings in enumerate(GRID):
        for fold, (start, end) in enumerate(fold_bounds(600, 2)):
            model = fit_gbt(rows.where(F.col("at") < start), settings)
            error = model.transform(rows.where((F.col("at") >= start) & (F.col("at") < end))).agg(
                F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
            assert scores[candidate][fold] == pytest.approx(error, rel=1e-6)


def test_batches_without_rows_of_a_fold(spark, rows, monkeypatch):
    # Rows arrive in time order here, so many small batches lie wholly after the first fold's end.
    whole = grid_search(rows, GRID[:1], ("at",), 2).scores.first()["fold_scores"]
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "7")
    monkeypatch.setattr(joint_boosting, "BLOCK_ROWS", 20)
    try:
        small = grid_search(rows, GRID[:1], ("at",), 2).scores.first()["fold_scores"]
    finally:
        spark.conf.set(batch_rows, before)
    assert small == pytest.approx(whole, rel=1e-9)


def test_rows_are_spread_over_all_cores(spark, rows, monkeypatch):
    # One task held all tables of up to 200,000 rows, however many cores were free.
    monkeypatch.setattr(joint_boosting, "LEAST_ROWS", 100)
    data = rows.select(F.col("at").alias("position"), "features", "label")
    blocks, widths = joint_boosting._blocks(data, fold_bounds(600, 2), 64, 1)
    assert blocks.getNumPartitions() == min(6, spark.sparkContext.defaultParallelism) > 1
    found = blocks.collect()
    assert [sum(len(b.label) for b in found if b.fold == f) for f in (0, 1)] == [400, 600]
    assert [sum(b.training for b in found if b.fold == f) for f in (0, 1)] == [200, 400]
    assert widths == [[17, 9, 40]] * 2


def test_r2_and_settings_with_other_bins(rows):
    found = grid_search(rows, [*GRID, {**GRID[0], "max_bins": 8}], ("at",), 2, "r2")
    scores = [r["mean_score"] for r in found.scores.orderBy("candidate").collect()]
    assert found.best_index == max(range(4), key=lambda i: scores[i])
    assert scores[0] > 0.7 and scores[2] < 0.1  # no leaf of 500 rows fits into a fold, so the third only knows the mean


def test_many_values_are_cut_at_quantiles():
    import numpy as np
    sample = np.random.default_rng(0).normal(size=(5000, 1))
    (cuts,) = joint_boosting._thresholds(sample, 64)
    counts = np.bincount(np.searchsorted(cuts, sample[:, 0]))
    assert len(counts) <= gbt_params({})["maxBins"] and counts[1:-1].max() < 3 * 5000 / 64
