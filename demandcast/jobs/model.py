"""Model jobs: fitting, search, training, bundles, scoring and the application run.

Training searches 15 settings over 5 time-ordered folds, so jobs that only use
a model share one trained bundle for the same tables. It is stored in the
session's shared folder under a key made of the library's code, the input
tables' paths, sizes and modification times, and the settings; such a job
loads the bundle it finds, otherwise it trains and saves it. The training and
search jobs themselves always do their work.
"""

from __future__ import annotations

import hashlib
import json
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.config import DEFAULT_EXTRACT, DEFAULT_FORECAST, SERIES_KEYS
from demandcast.functions import to_real_units
from demandcast.jobs.export import export_lines
from demandcast.jobs.features import monthly, training_features
from demandcast.operators.filters import side_label
from demandcast.plans.extraction import extract_monthly_sales, monthly_from_lines
from demandcast.plans.forecaster import (
    TrainResult,
    backtest,
    encoded_features,
    forecast_next_month,
    search_settings,
    train_forecaster,
)
from demandcast.plans.model import (
    TRAIN_METRICS,
    ForecastBundle,
    bundle_exists,
    design_matrix,
    feature_importance,
    fit_gbt,
    metrics_frame,
)
from demandcast.plans.pipeline import run_forecast, run_notebook
from demandcast.operators.metrics import regression_metrics
from demandcast.plans.reports import actual_vs_predicted, purchase_totals, top_error_report, validation_report
from demandcast.plans.tuning import PENALTY_FREE_GRID, PIPELINE_GRID
from demandcast.runtime import cut_lineage, file_stamps, fresh_dir, path_exists, rename_path, shared_dir
from demandcast.sources.export_csv import parse_export_text, quarantined_rows
from demandcast.sources.reports import read_report, write_report
from demandcast.sources.tables import read_table, table_path


@cache
def code_digest() -> str:
    """Checksum of the modules that decide what a trained model looks like."""
    digest = hashlib.sha1()
    package = files("demandcast")
    for module in [package / "config.py", *(package / part for part in ("functions", "operators", "plans"))]:
        for source in sorted(module.iterdir(), key=lambda f: f.name) if module.is_dir() else [module]:
            if source.name.endswith(".py"):
                digest.update(source.read_bytes())
    return digest.hexdigest()


def _fingerprint(spark: SparkSession, base: str, tables, extra) -> str:
    parts = [code_digest(), json.dumps(extra, sort_keys=True, default=str)]
    for t in tables:
        parts += file_stamps(spark, table_path(base, t))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def bundle_location(spark: SparkSession, base: str, tables=("monthly_sales",), extra=None) -> str:
    """Where the shared bundle for these tables and settings lives."""
    key = _fingerprint(spark, base, tables, {"grid": list(PIPELINE_GRID),
                                             "cfg": str(DEFAULT_FORECAST), **(extra or {})})
    return f"{shared_dir(spark).rstrip('/')}/demandcast/bundles/{key}"


def train_and_publish(spark: SparkSession, base: str) -> TrainResult:
    """Train on the monthly feed's feature rows and store the bundle for other jobs.

    The bundle is written to a private folder of this run and then renamed
    into place, so a job in another process sees either no bundle or a
    whole one. A bundle that is already there stays: it was trained by the
    same code from the same tables.
    """
    result = train_forecaster(training_features(spark, base), DEFAULT_FORECAST, PIPELINE_GRID)
    private = fresh_dir(spark, "bundle")
    result.bundle.save(private)
    rename_path(spark, private, bundle_location(spark, base))
    return result


def trained_bundle(spark: SparkSession, base: str) -> ForecastBundle:
    """The stored bundle of the monthly feed, trained now if there is none."""
    path = bundle_location(spark, base)
    if not bundle_exists(spark, path):
        train_and_publish(spark, base)
    return ForecastBundle.load(spark, path)


def fit_regressor_job(spark: SparkSession, base: str) -> DataFrame:
    """One boosted-tree fit with default settings on the training design rows."""
    encoded, _, _ = encoded_features(training_features(spark, base), DEFAULT_FORECAST)
    dm = design_matrix(encoded, DEFAULT_FORECAST.features)
    train = cut_lineage(dm.where(F.col("side") == "train"))
    model = fit_gbt(train, {}, DEFAULT_FORECAST.seed)
    return model.transform(train).select("date", *SERIES_KEYS, "label", "prediction")


def train_forecaster_job(spark: SparkSession, base: str) -> DataFrame:
    """Train and holdout MAE, RMSE, R² in units of the tuned, refitted model."""
    return metrics_frame(spark, train_and_publish(spark, base).bundle.metrics, TRAIN_METRICS)


def grid_search_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Per candidate setting: fold scores (log-scale MAE), mean, and the choice."""
    return search_settings(training_features(spark, base), DEFAULT_FORECAST, PIPELINE_GRID).scores


def save_and_reload_bundle_job(spark: SparkSession, base: str) -> DataFrame:
    """Save the trained bundle to a new folder, load it back, return its maps."""
    bundle = trained_bundle(spark, base)
    target = fresh_dir(spark, "bundle")
    bundle.save(target)
    again = ForecastBundle.load(spark, target)
    return again.encodings.select("encoded_column", "category", "n", "te",
                                  F.lit(again.global_mean).cast("double").alias("global_mean"))


def backtest_holdout_job(spark: SparkSession, base: str) -> DataFrame:
    """Holdout accuracy of the saved model with its saved maps."""
    bundle = trained_bundle(spark, base)
    return backtest(bundle, training_features(spark, base))


def score_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Saved-model predictions for every complete feature row, both sides."""
    bundle = trained_bundle(spark, base)
    f = training_features(spark, base).withColumn("side", side_label(DEFAULT_FORECAST.split_date))
    scored = bundle.score(f)
    return scored.select("date", *SERIES_KEYS, "side", "label", "prediction",
                         to_real_units("prediction").alias("prediction_units"))


def feature_importance_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of split gain per model input, largest first."""
    bundle = trained_bundle(spark, base)
    return feature_importance(bundle.model, bundle.features, spark)


def validation_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Holdout rows with actual and predicted units in cents, written as CSV."""
    bundle = trained_bundle(spark, base)
    test = training_features(spark, base).where(side_label(DEFAULT_FORECAST.split_date) == "test")
    report = validation_report(bundle.score(test))
    out = fresh_dir(spark, "validation_report")
    write_report(report, out)
    return read_report(spark, out, schemas.VALIDATION_REPORT)


def forecast_next_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Next month's whole units per active series from the saved model."""
    bundle = trained_bundle(spark, base)
    return forecast_next_month(bundle, monthly(spark, base))


def holdout_accuracy_by_product_job(spark: SparkSession, base: str) -> DataFrame:
    """Holdout MAE, RMSE and R² per product key of the saved model, worst MAE first.

    Shows which series the single global model serves badly.
    """
    bundle = trained_bundle(spark, base)
    test = training_features(spark, base).where(side_label(DEFAULT_FORECAST.split_date) == "test")
    per = regression_metrics(bundle.score(test), "label", "prediction",
                             by=("IdProduct", "IdProduct_Unique"), with_count=True)
    return per.orderBy(F.col("MAE").desc_nulls_last(), "IdProduct_Unique")


def purchase_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Next month's positive demand summed per product and warehouse."""
    bundle = trained_bundle(spark, base)
    return purchase_totals(forecast_next_month(bundle, monthly(spark, base)))


def run_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """The application over the sale tables: the published purchase list."""
    sale, details = read_table(spark, base, "sale"), read_table(spark, base, "sale_details")
    mon = extract_monthly_sales(sale, details, DEFAULT_EXTRACT, ordered=False)
    path = bundle_location(spark, base, ("sale", "sale_details"), {"run": "database"})
    result = run_forecast(mon, path, fresh_dir(spark, "run_forecast"))
    return result.purchase_list


def run_forecast_from_export_job(spark: SparkSession, base: str) -> DataFrame:
    """The application over the flat export: lines rolled up to months first.

    Rows that do not parse are written to a quarantine folder next to the
    run's outputs; the export has no status, so that filter is off.
    """
    parsed = parse_export_text(read_table(spark, base, "sales_export"), keep_raw=True)
    out = fresh_dir(spark, "run_forecast_from_export")
    quarantined_rows(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    lines = parsed.where(F.col("_ok")).select(*schemas.EXPORT_TEXT_COLUMNS)
    mon = monthly_from_lines(lines.withColumn("IdStatus", F.lit(None).cast("long")),
                             DEFAULT_EXTRACT.with_(status=None))
    path = bundle_location(spark, base, ("sales_export",), {"run": "export"})
    return run_forecast(mon, path, out).purchase_list


def notebook_reports(spark: SparkSession, base: str) -> str:
    """The folder with the exploratory workflow's reports over the export, run now if there is none."""
    path = bundle_location(spark, base, ("sales_export",), {"run": "notebook", "grid": list(PENALTY_FREE_GRID)})
    if not path_exists(spark, path):
        private = fresh_dir(spark, "notebook")
        run_notebook(export_lines(spark, base), private, PENALTY_FREE_GRID)
        rename_path(spark, private, path)
    return path


def notebook_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Per holdout row of the export's id-only series: actual units and those of the exploratory model."""
    return read_report(spark, f"{notebook_reports(spark, base)}/comparison_report", schemas.COMPARISON_REPORT)


def top_error_products_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten products that the exploratory model misses most, largest mean absolute error first."""
    return top_error_report(notebook_forecast_job(spark, base))


def actual_vs_predicted_job(spark: SparkSession, base: str) -> DataFrame:
    """Actual and predicted units of the exploratory model per holdout row, with the actual range."""
    return actual_vs_predicted(notebook_forecast_job(spark, base))


def export_report_csv_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the stand-in purchase list as headed CSV and read it back by header."""
    from demandcast.jobs.standin import purchase_list_standin_job
    out = fresh_dir(spark, "purchase_list")
    write_report(purchase_list_standin_job(spark, base), out)
    return read_report(spark, out, schemas.PURCHASE_LIST)

