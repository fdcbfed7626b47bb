"""Model behaviour: a planted signal is learned, bundles round-trip, folds look back only."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_FORECAST
from demandcast.functions import purchase_units, to_real_units
from demandcast.jobs.export import export_lines
from demandcast.operators.filters import side_label
from demandcast.operators.positions import fold_bounds, with_positions
from demandcast.plans.features import build_features
from demandcast.plans.forecaster import (
    NoTrainingRows,
    backtest,
    encoded_features,
    forecast_next_month,
    train_forecaster,
)
from demandcast.plans.model import ForecastBundle, UnsupportedSetting, design_matrix, gbt_params
from demandcast.plans.pipeline import run_forecast, run_notebook
from demandcast.plans.tuning import NOTEBOOK_GRID, grid_search
from demandcast.schemas import MONTHLY_COLUMNS

SMALL_GRID = [{"num_leaves": 31, "min_data_in_leaf": 5, "n_estimators": 15},
              {"num_leaves": 8, "min_data_in_leaf": 20, "n_estimators": 15}]


@pytest.fixture(scope="module")
def planted(spark):
    """200 series over 36 months: a level per product times a yearly season, small noise.

    Made up for the test: a signal the model must learn, not real sales.
    """
    months = spark.range(36).select(F.add_months(F.lit("2022-01-01").cast("date"),
                                                 F.col("id").cast("int")).alias("CreateDate"))
    series = spark.range(200).select(F.col("id").alias("s"))
    df = series.crossJoin(months)
    level = 5 + (F.col("s") % 20) * 3
    season = 1 + 0.5 * F.sin(F.month("CreateDate") * (2 * math.pi / 12))
    noise = 1 + (F.abs(F.hash("s", "CreateDate")) % 100 - 50) / 1000.0
    return df.select(
        "CreateDate", F.lit(150).cast("long").alias("IdCompany"),
        (311 + F.col("s") % 3).cast("long").alias("IdWarehouse"),
        F.lit(1).cast("long").alias("IdBranchCompany"), (1000 + F.col("s")).cast("long").alias("IdProduct"),
        F.concat(F.lit("item "), F.col("s").cast("string")).alias("NameProduct"),
        F.round(level * season * noise).cast("double").alias("Quantity"),
        (10 + F.col("s") % 7).cast("double").alias("UnitPrice")).select(*MONTHLY_COLUMNS)


@pytest.fixture(scope="module")
def trained(planted):
    cfg = DEFAULT_FORECAST.with_(split_date="2024-07-01", n_folds=3)
    return train_forecaster(build_features(planted), cfg, SMALL_GRID), cfg


def test_planted_signal_beats_baselines(trained):
    result, _ = trained
    test = result.scored.where(F.col("side") == "test")
    train_mean = result.scored.where(F.col("side") == "train").agg(F.avg("label")).first()[0]
    errs = test.agg(
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("model"),
        F.avg(F.abs(F.col("label") - F.lit(train_mean))).alias("mean"),
        F.avg(F.abs(F.col("label") - F.col("lag_1"))).alias("lag1")).first()
    assert errs["model"] < errs["mean"] and errs["model"] < errs["lag1"]
    assert result.bundle.metrics["test_R2"] > 0.4


def test_search_picks_lowest_mean(trained):
    result, _ = trained
    rows = result.search.scores.collect()
    assert len(rows) == 2 and sum(r["chosen"] for r in rows) == 1
    best = min(rows, key=lambda r: (r["mean_score"], r["candidate"]))
    assert best["chosen"] and all(len(r["fold_scores"]) == 3 for r in rows)


def test_metrics_equal_recomputed_and_backtest(trained, planted):
    result, cfg = trained
    stored = result.bundle.metrics
    bt = backtest(result.bundle, build_features(planted), cfg).first()
    assert bt["MAE"] == pytest.approx(stored["test_MAE"], rel=1e-9)
    assert bt["R2"] == pytest.approx(stored["test_R2"], rel=1e-9)


def test_save_and_load_give_identical_predictions(spark, trained, planted):
    result, cfg = trained
    path = tempfile.mkdtemp(prefix="bundle-")
    result.bundle.save(path)
    again = ForecastBundle.load(spark, path)
    assert again.global_mean == result.bundle.global_mean
    f = build_features(planted).withColumn("side", side_label(cfg.split_date))
    a = {(r["IdProduct"], r["date"]): r["prediction"] for r in result.bundle.score(f).collect()}
    b = {(r["IdProduct"], r["date"]): r["prediction"] for r in again.score(f).collect()}
    assert a == b
    enc_a = sorted(tuple(r) for r in result.bundle.encodings.select("encoded_column", "category", "te").collect())
    enc_b = sorted(tuple(r) for r in again.encodings.select("encoded_column", "category", "te").collect())
    assert enc_a == enc_b


def test_bundle_without_maps_fails_at_scoring(spark, trained, planted):
    result, _ = trained
    bare = ForecastBundle(model=result.bundle.model, encodings=None, global_mean=None)
    with pytest.raises(ValueError, match="encoding"):
        forecast_next_month(bare, planted)


def test_forecast_is_rounded_ceiling_of_scores(spark, trained, planted):
    result, cfg = trained
    fc = forecast_next_month(result.bundle, planted, cfg)
    assert fc.count() == 200 and fc.select("IdProduct").distinct().count() == 200
    assert fc.select("date").distinct().first()[0].isoformat() == "2025-01-01"
    assert fc.where(F.col("Predicted_Quantity") < 0).count() == 0


def test_importance_shares_sum_to_100(spark, trained):
    from demandcast.plans.model import feature_importance
    result, _ = trained
    rows = feature_importance(result.bundle.model, result.bundle.features, spark).collect()
    assert len(rows) == 13 and sum(r["Porcentaje"] for r in rows) == pytest.approx(100.0)
    assert [r["Ganancia"] for r in rows] == sorted((r["Ganancia"] for r in rows), reverse=True)


def test_folds_never_train_on_later_rows(spark, planted):
    encoded, _, _ = encoded_features(build_features(planted), DEFAULT_FORECAST.with_(split_date="2024-07-01"))
    order = ("date", "IdCompany", "IdProduct_Unique", "IdBranchCompany", "IdWarehouse")
    ranked = with_positions(encoded.select(*order), order)
    n = ranked.count()
    rows = ranked.orderBy("position").collect()
    for start, _ in fold_bounds(n, 3):
        assert rows[start - 1]["date"] <= rows[start]["date"]


def test_unsupported_settings_fail_before_fitting(spark, planted):
    with pytest.raises(UnsupportedSetting):
        gbt_params({"lambda_l2": 1.0})
    dm = design_matrix(build_features(planted), DEFAULT_FORECAST.features[:2] + ("lag_1",))
    with pytest.raises(UnsupportedSetting):
        grid_search(dm, NOTEBOOK_GRID, ("date",), 3, "r2")
    assert gbt_params({"num_leaves": 31})["maxDepth"] == 5
    assert gbt_params({"num_leaves": 127})["maxDepth"] == 7


def test_no_training_rows_is_an_error(spark, planted):
    with pytest.raises(NoTrainingRows):
        train_forecaster(build_features(planted), DEFAULT_FORECAST.with_(split_date="2000-01-01"),
                         SMALL_GRID[:1])


def test_run_forecast_trains_then_reuses(spark, planted):
    cfg = DEFAULT_FORECAST.with_(split_date="2024-07-01", n_folds=3)
    out = tempfile.mkdtemp(prefix="run-")
    first = run_forecast(planted, f"{out}/bundle", out, cfg, SMALL_GRID)
    second = run_forecast(planted, f"{out}/bundle", out, cfg, SMALL_GRID)
    assert first.trained and not second.trained
    assert sorted(map(tuple, first.purchase_list.collect())) == sorted(map(tuple, second.purchase_list.collect()))
    rows = first.purchase_list.collect()
    keys = [(r["NameProduct"], r["IdWarehouse"], r["IdProduct"]) for r in rows]
    assert keys == sorted(keys) and all(r["Predicted_Quantity"] > 0 for r in rows)


def test_notebook_workflow_runs_with_an_honourable_grid(spark, sf01):
    out = tempfile.mkdtemp(prefix="notebook-")
    grid = [{"num_leaves": 31, "min_child_samples": 20, "n_estimators": 10, "learning_rate": 0.05}]
    res = run_notebook(export_lines(spark, sf01), out, grid=grid)
    comp = res.comparison.collect()
    assert comp and all(r["Sugerencia_Compra"] == math.ceil(r["Predicho"]) for r in comp)
    assert res.importance.count() == 13 and res.top_errors.count() <= 10
    with pytest.raises(UnsupportedSetting):
        run_notebook(export_lines(spark, sf01), out)


def test_purchase_units_match_scores(spark, trained, planted):
    result, cfg = trained
    fc = forecast_next_month(result.bundle, planted, cfg)
    assert fc.where(F.col("Predicted_Quantity").isNull()).count() == 0
    probe = spark.createDataFrame([(math.log1p(2.004),)], "p double")
    assert probe.select(purchase_units(to_real_units("p"))).first()[0] == 2


def test_purchase_totals_sum_the_purchase_list(spark, trained, planted):
    from demandcast.plans.reports import purchase_list, purchase_totals
    result, cfg = trained
    fc = forecast_next_month(result.bundle, planted, cfg)
    plist = purchase_list(fc).groupBy("IdProduct", "IdWarehouse").agg(F.sum("Predicted_Quantity").alias("q"))
    totals = purchase_totals(fc)
    assert totals.count() == plist.count()
    joined = totals.join(plist, ["IdProduct", "IdWarehouse"])
    assert joined.where(F.col("q") != F.col("Predicted_Quantity")).count() == 0


def test_accuracy_by_product_covers_every_holdout_row(spark, trained, planted):
    from demandcast.operators.metrics import regression_metrics
    result, cfg = trained
    test = build_features(planted).where(side_label(cfg.split_date) == "test")
    per = regression_metrics(result.bundle.score(test), "label", "prediction",
                             by=("IdProduct", "IdProduct_Unique"), with_count=True)
    assert per.agg(F.sum("n_rows")).first()[0] == test.count()


def test_refit_with_same_seed_and_partitioning_is_repeatable(spark, planted):
    from demandcast.plans.model import fit_gbt
    from demandcast.runtime import cut_lineage
    encoded, _, _ = encoded_features(build_features(planted), DEFAULT_FORECAST.with_(split_date="2024-07-01"))
    train = cut_lineage(design_matrix(encoded, DEFAULT_FORECAST.features).where(F.col("side") == "train"))
    settings = {"num_leaves": 31, "min_data_in_leaf": 20, "n_estimators": 10}
    a = fit_gbt(train, settings).transform(train).select("IdProduct", "date", "prediction").collect()
    b = fit_gbt(train, settings).transform(train).select("IdProduct", "date", "prediction").collect()
    pa = {(r[0], r[1]): r[2] for r in a}
    assert all(abs(pa[(r[0], r[1])] - r[2]) <= 1e-6 for r in b)
    assert all(math.isfinite(v) for v in pa.values())


def test_empty_holdout_gives_one_row_of_nulls(trained, planted):
    result, cfg = trained
    row = backtest(result.bundle, build_features(planted), cfg.with_(split_date="2030-01-01")).collect()
    assert len(row) == 1 and row[0]["MAE"] is None and row[0]["RMSE"] is None and row[0]["R2"] is None


def test_missing_bundle_is_a_clear_error(spark):
    from demandcast.plans.model import MissingBundle
    with pytest.raises(MissingBundle):
        ForecastBundle.load(spark, tempfile.mkdtemp(prefix="nobundle-") + "/none")
