"""Training, backtesting and forecasting with one global boosted-tree model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_FORECAST, ForecastConfig
from demandcast.functions import calendar_parts, purchase_units, to_real_units
from demandcast.operators.aggregates import ALL_ROWS, SERIES_OF_ROWS, encodings_from_stats, target_stats
from demandcast.operators.filters import side_label
from demandcast.operators.joins import apply_target_encoding
from demandcast.operators.metrics import regression_metrics, train_test_metrics
from demandcast.operators.tails import next_row_features, push_value, tail_length
from demandcast.plans.horizon import future_features, future_series
from demandcast.plans.model import TRAIN_METRICS, ForecastBundle, design_matrix, fit_gbt
from demandcast.plans.reports import forecast_units
from demandcast.plans.tuning import PIPELINE_GRID, SearchResult, grid_search
from demandcast.runtime import cut_lineage


class NoTrainingRows(ValueError):
    """The split left no rows to train on."""


@dataclass
class TrainResult:
    bundle: ForecastBundle
    metrics: DataFrame
    search: SearchResult | None
    scored: DataFrame


def fit_encodings(features: DataFrame, cfg: ForecastConfig = DEFAULT_FORECAST):
    """(maps, global mean as a float) fitted on rows before the split date.

    One aggregation pass gives every map and the global mean; the maps are
    checkpointed, as they are small and read by several joins.
    """
    train = features.where(side_label(cfg.split_date) == "train")
    stats = cut_lineage(target_stats(train, cfg.encoded, cfg.target))
    row = stats.where(F.col("encoded_column") == ALL_ROWS).first()
    if row is None or not row["n"]:
        raise NoTrainingRows(f"no feature rows before {cfg.split_date} to train on")
    g = float(row["mu"])
    return encodings_from_stats(stats, g, cfg.smoothing), g


def encoded_features(features: DataFrame, cfg: ForecastConfig = DEFAULT_FORECAST):
    """(every row with ``side`` and its encodings, maps, global mean).

    The feature rows are checkpointed once, since fitting and applying the
    encodings both read them.
    """
    f = cut_lineage(features.withColumn("side", side_label(cfg.split_date)))
    enc, g = fit_encodings(f, cfg)
    return apply_target_encoding(f, enc, g, cfg.encoded), enc, g


def _search(train: DataFrame, cfg: ForecastConfig, grid) -> SearchResult:
    order = ("date",) + tuple(cfg.features_cfg.keys) + tuple(cfg.features_cfg.tie_break)
    return grid_search(train, grid, order, cfg.n_folds, cfg.scoring)


def search_settings(features: DataFrame, cfg: ForecastConfig = DEFAULT_FORECAST, grid=PIPELINE_GRID) -> SearchResult:
    """The scores of every candidate setting on the training rows, without the final fit."""
    encoded, _, _ = encoded_features(features, cfg)
    train = encoded.where(F.col("side") == "train")
    return _search(cut_lineage(design_matrix(train, cfg.features, cfg.target)), cfg, grid)


def train_forecaster(features: DataFrame, cfg: ForecastConfig = DEFAULT_FORECAST,
                     grid=PIPELINE_GRID) -> TrainResult:
    """Split, encode, search, refit and evaluate.

    Encodings are fitted on training rows only; the search runs on training
    rows only; the chosen settings are refitted on all training rows; the
    metrics are in real units on both sides.
    """
    encoded, enc, g = encoded_features(features, cfg)
    dm = cut_lineage(design_matrix(encoded, cfg.features, cfg.target))
    train = dm.where(F.col("side") == "train")
    grid = list(grid)
    search = None
    if len(grid) > 1:
        search = _search(train, cfg, grid)
        best = search.best
    else:
        best = grid[0] if grid else {}
    model = fit_gbt(train, best, cfg.seed)
    scored = model.transform(dm)
    metrics = train_test_metrics(scored, "label", "prediction")
    values = metrics.first().asDict()
    bundle = ForecastBundle(model=model, encodings=enc, global_mean=g,
                            metrics={k: values.get(k) for k in TRAIN_METRICS},
                            features=tuple(cfg.features), encoded=tuple(cfg.encoded),
                            settings=dict(best), target=cfg.target)
    return TrainResult(bundle=bundle, metrics=metrics, search=search, scored=scored)


def backtest(bundle: ForecastBundle, features: DataFrame,
             cfg: ForecastConfig = DEFAULT_FORECAST) -> DataFrame:
    """Holdout MAE, RMSE and R² of a saved model, without refitting it.

    The bundle's maps are used; if it has none they are refitted from rows
    before the split date. An empty holdout gives one row of nulls.
    """
    if bundle.encodings is None or bundle.global_mean is None:
        enc, g = fit_encodings(features, cfg)
        bundle = ForecastBundle(model=bundle.model, encodings=enc, global_mean=g,
                                metrics=bundle.metrics, features=bundle.features,
                                encoded=bundle.encoded, settings=bundle.settings,
                                target=bundle.target)
    test = features.where(side_label(cfg.split_date) == "test")
    return regression_metrics(bundle.score(test), "label", "prediction")


def score_next_month(bundle: ForecastBundle, monthly: DataFrame,
                     cfg: ForecastConfig = DEFAULT_FORECAST) -> DataFrame:
    """The log-scale ``prediction`` for next month for every series sold since the cutoff."""
    bundle.require_encodings()
    rows = future_features(monthly, bundle.encodings, bundle.global_mean, bundle.encoded,
                           cfg.recency_months, cfg.features_cfg)
    return bundle.model.transform(design_matrix(rows, bundle.features, bundle.target))


def forecast_next_month(bundle: ForecastBundle, monthly: DataFrame,
                        cfg: ForecastConfig = DEFAULT_FORECAST) -> DataFrame:
    """Whole units for next month for every series sold since the cutoff."""
    return forecast_units(score_next_month(bundle, monthly, cfg))


def forecast_months_ahead(bundle: ForecastBundle, monthly: DataFrame, months: int = 3,
                          cfg: ForecastConfig = DEFAULT_FORECAST) -> DataFrame:
    """Demand for each of the next ``months`` months for every series sold since the cutoff.

    One month is forecast at a time. Its prediction then counts as the newest
    value of its series, so the month after it sees it in its lags and means.
    Only the latest values of each series are carried on, never its history,
    and each month is stored before the next, so the plan does not grow.
    ``Demand`` is in units, ``Predicted_Quantity`` in whole units to buy.
    """
    if months < 1:
        raise ValueError("at least one month must be forecast")
    bundle.require_encodings()
    fcfg = cfg.features_cfg
    state = cut_lineage(bundle.encode(future_series(monthly, cfg.recency_months, fcfg)))
    forecasts = []
    for ahead in range(months):
        date = F.add_months("date", 1) if ahead else F.col("date")
        month, year = calendar_parts(date)
        rows = state.withColumns({"date": date, "Month": month, "Year": year})
        rows = rows.select("*", *next_row_features(F.col("recent"), fcfg.lags, fcfg.windows))
        scored = cut_lineage(bundle.model.transform(design_matrix(rows, bundle.features, bundle.target))
                             .select(*state.columns, "prediction"))
        forecasts.append(scored.select(
            "date", *SERIES_OF_ROWS, to_real_units("prediction").alias("Demand"),
            purchase_units(to_real_units("prediction")).alias("Predicted_Quantity")))
        state = scored.withColumn(
            "recent", push_value(F.col("recent"), F.col("prediction"), tail_length(fcfg))).drop("prediction")
    return reduce(DataFrame.unionByName, forecasts)
