"""The application run: extract, featurise, load or train, validate, forecast, publish."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_FORECAST, NOTEBOOK_FORECAST, ForecastConfig
from demandcast.operators.aggregates import stage_counts
from demandcast.plans.features import build_features, notebook_features
from demandcast.plans.forecaster import forecast_next_month, train_forecaster
from demandcast.plans.model import (
    TRAIN_METRICS,
    ForecastBundle,
    bundle_exists,
    feature_importance,
    metrics_frame,
)
from demandcast.plans.reports import (
    actual_vs_predicted,
    comparison_report,
    model_health,
    purchase_list,
    quality_gate,
    top_error_report,
    validation_report,
)
from demandcast.plans.tuning import NOTEBOOK_GRID, PIPELINE_GRID
from demandcast.runtime import cut_lineage
from demandcast.sources.reports import write_report


class NoSalesData(ValueError):
    """The extraction returned no monthly rows."""


@dataclass
class RunResult:
    purchase_list: DataFrame
    trained: bool
    counts: dict
    verdict: DataFrame
    bundle: ForecastBundle


def run_forecast(monthly: DataFrame, bundle_path: str, output_dir: str,
                 cfg: ForecastConfig = DEFAULT_FORECAST, grid=PIPELINE_GRID,
                 retrain: bool = False) -> RunResult:
    """Run the application over monthly rows.

    Loads the bundle at ``bundle_path`` if present (its stored metrics get the
    health check), else trains, saves it with its metrics, writes the
    validation report and computes the advisory quality flags. Then forecasts
    next month and writes the purchase list as headed CSV under
    ``output_dir``, even when it is empty. The monthly rows are checkpointed
    once because every stage reads them.
    """
    monthly = cut_lineage(monthly)
    features = cut_lineage(build_features(monthly, inference=False, cfg=cfg.features_cfg))
    counts_row = {r["stage"]: r["n_rows"] for r in
                  stage_counts({"fetched": monthly, "processed": features}).collect()}
    if not counts_row.get("fetched"):
        raise NoSalesData("the extraction returned no monthly rows")
    spark = monthly.sparkSession
    if bundle_exists(spark, bundle_path) and not retrain:
        bundle = ForecastBundle.load(spark, bundle_path)
        m = metrics_frame(spark, {**bundle.metrics, "R2": bundle.metrics.get("R2")},
                          TRAIN_METRICS + ("R2",))
        verdict = model_health(m.withColumn("IdModel", F.lit(0).cast("long")))
        trained = False
    else:
        result = train_forecaster(features, cfg, grid)
        bundle = result.bundle
        bundle.save(bundle_path)
        test = result.scored.where(F.col("side") == "test")
        write_report(validation_report(test), f"{output_dir}/validation_report")
        verdict = quality_gate(result.metrics.withColumn("IdModel", F.lit(0).cast("long")),
                               cfg.min_r2, cfg.max_r2_gap)
        trained = True
    plist = purchase_list(forecast_next_month(bundle, monthly, cfg))
    write_report(plist, f"{output_dir}/purchase_list")
    return RunResult(purchase_list=plist, trained=trained, counts=counts_row, verdict=verdict,
                     bundle=bundle)


@dataclass
class NotebookResult:
    comparison: DataFrame
    metrics: DataFrame
    importance: DataFrame
    top_errors: DataFrame
    actual_vs_predicted: DataFrame
    search: object
    bundle: ForecastBundle


def run_notebook(lines: DataFrame, output_dir: str, grid=NOTEBOOK_GRID,
                 cfg: ForecastConfig = NOTEBOOK_FORECAST) -> NotebookResult:
    """The exploratory workflow over typed export lines.

    Id-only monthly series filtered on the monthly mean price, three
    expanding folds scored by log-scale R², refit, then the diagnostics:
    train and holdout metrics, feature importance, the ten products with the
    highest mean absolute holdout error, actual-versus-predicted pairs with
    the actual range, and the per-row comparison. Each is also written as
    headed CSV under ``output_dir``.
    The default grid crosses an L2 leaf penalty, which the tree learner
    cannot honour, so it is rejected before any fit; pass a grid without
    penalties to run.
    """
    features = notebook_features(lines)
    result = train_forecaster(features, cfg, grid)
    test = result.scored.where(F.col("side") == "test")
    comparison = cut_lineage(comparison_report(test, label="label", prediction="prediction"))
    spark = lines.sparkSession
    out = NotebookResult(
        comparison=comparison,
        metrics=result.metrics,
        importance=feature_importance(result.bundle.model, cfg.features, spark),
        top_errors=top_error_report(comparison, 10),
        actual_vs_predicted=actual_vs_predicted(comparison),
        search=result.search,
        bundle=result.bundle,
    )
    for name, report in (("comparison_report", comparison), ("metrics", out.metrics), ("importance", out.importance),
                         ("top_errors", out.top_errors), ("actual_vs_predicted", out.actual_vs_predicted)):
        write_report(report, f"{output_dir}/{name}")
    return out
