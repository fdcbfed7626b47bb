"""Forecasts further ahead, replayed forecasts, and orders set against stock."""

import math
import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.operators.aggregates import SERIES_OF_ROWS
from demandcast.plans.articles import product_articles
from demandcast.plans.features import build_features
from demandcast.plans.forecaster import (
    NoTrainingRows,
    forecast_months_ahead,
    forecast_next_month,
    train_forecaster,
)
from demandcast.plans.joint_boosting import BIN_SAMPLE_ROWS, sampling_step
from demandcast.plans.launches import forecast_new_products
from demandcast.runtime import cut_lineage
from demandcast.sources.tables import read_table


@pytest.fixture(scope="module")
def monthly(spark, sf001):
    return cut_lineage(read_table(spark, sf001, "monthly_sales"))


@pytest.fixture(scope="module")
def bundle(monthly):
    return train_forecaster(build_features(monthly), grid=[{"n_estimators": 8, "num_leaves": 8}]).bundle


def _by_series(df, *values):
    rows = df.collect()
    out = {tuple(r[k] for k in ("date", *SERIES_OF_ROWS)): tuple(r[v] for v in values) for r in rows}
    assert len(out) == len(rows)
    return out


def test_months_ahead_begin_with_next_month_and_do_not_depend_on_their_number(monthly, bundle):
    three = _by_series(forecast_months_ahead(bundle, monthly, 3), "Predicted_Quantity", "Demand")
    one = _by_series(forecast_months_ahead(bundle, monthly, 1), "Predicted_Quantity", "Demand")
    following = _by_series(forecast_next_month(bundle, monthly), "Predicted_Quantity")
    assert {k: v[:1] for k, v in one.items()} == following
    assert {k: v for k, v in three.items() if k in one} == one
    assert len(three) == 3 * len(one)


def test_second_month_equals_a_forecast_from_history_with_the_first_month_sold(monthly, bundle):
    """The recursion agrees with writing the first forecast into the history and forecasting again."""
    ahead = cut_lineage(forecast_months_ahead(bundle, monthly, 2))
    dates = sorted(r["date"] for r in ahead.select("date").distinct().collect())
    sold = ahead.where(F.col("date") == dates[0]).select(F.col("date").alias("CreateDate"), *SERIES_OF_ROWS,
                                                         F.col("Demand").alias("Quantity"))
    prices = build_prices(monthly)
    longer = monthly.select(*schemas.MONTHLY_COLUMNS).unionByName(
        sold.join(prices, [sold[k].eqNullSafe(prices[k]) for k in SERIES_OF_ROWS], "left")
        .select("CreateDate", *[sold[k] for k in SERIES_OF_ROWS], "Quantity", "UnitPrice"))
    again = _by_series(forecast_next_month(bundle, longer), "Predicted_Quantity")
    second = _by_series(ahead.where(F.col("date") == dates[1]), "Predicted_Quantity")
    assert second == {k: v for k, v in again.items() if k in second}


def build_prices(monthly):
    from demandcast.plans.horizon import future_rows
    return future_rows(monthly).select(*SERIES_OF_ROWS, "UnitPrice")


def _monthly(spark, rows):
    """(month, product, warehouse, quantity) as monthly rows, made up for the test."""
    return spark.createDataFrame([(date.fromisoformat(d), 150, w, 1, p, "x", q, 2.0) for d, p, w, q in rows],
                                 schemas.MONTHLY_SALES)


def _stock(spark, rows):
    """(id, month, warehouse, product, available, closing) as stock records, made up for the test."""
    return spark.createDataFrame([(i, date.fromisoformat(d), *rest) for i, d, *rest in rows], schemas.STOCK_LEVELS)


def _transfers_one_by_one(places):
    """Fill the largest shortage from the largest surplus until either runs out."""
    give = sorted(([s, w, s] for w, s, _ in places if s), key=lambda x: (-x[0], x[1]))
    take = sorted(([n, w, n] for w, _, n in places if n), key=lambda x: (-x[0], x[1]))
    moved = []
    while give and take:
        units = min(give[0][2], take[0][2])
        moved.append((give[0][1], take[0][1], units, give[0][0], take[0][0]))
        for side in (give, take):
            side[0][2] -= units
            if not side[0][2]:
                side.pop(0)
    return moved


def _lines(spark, rows):
    """(day, product, warehouse, quantity) as sale lines, made up for the test."""
    return spark.createDataFrame([(*r, 3.0) for r in rows],
                                 "CreateDate string, IdProduct long, IdWarehouse long, Quantity double, UnitPrice double")


def test_new_products_are_forecast_from_how_others_started(spark):
    started = [(f"2024-{m:02d}-10", p, 311, float(p % 5 + 1)) for p in range(60) for m in range(1, 13)]
    new = [("2025-03-05", 900, 311, 4.0), ("2025-02-05", 900, None, None), ("2024-10-05", 901, 311, 2.0),
           ("2025-01-05", 902, 312, 50.0), ("2025-03-09", 1, 311, 2.0)]
    forecast, accuracy = forecast_new_products(_lines(spark, started + new))
    got = {(r["IdProduct"], r["IdWarehouse"]): (r["date"], r["months_sold"], r["Sold_Quantity"]) for r in forecast.collect()}
    day = date(2025, 4, 1)
    assert got == {(900, 311): (day, 1, 4.0), (900, None): (day, 1, 0.0), (902, 312): (day, 1, 50.0)}
    assert all(r["Predicted_Quantity"] >= 0 for r in forecast.collect())
    assert accuracy.first()["n_rows"] == 2
    with pytest.raises(NoTrainingRows):
        forecast_new_products(_lines(spark, new[:1]))


def _articles_one_by_one(names):
    """Article of each name: join forms while any has all its words in another."""
    forms = {n: " ".join(unicodedata.normalize("NFC", n.lower()).split()) for n in names}
    groups = [{f} for f in set(forms.values()) if f]
    merged = True
    while merged:
        merged = False
        for a in groups:
            for b in groups:
                if a is not b and any(set(x.split()) <= set(y.split()) or set(y.split()) <= set(x.split())
                                      for x in a for y in b):
                    a |= b
                    groups.remove(b)
                    merged = True
                    break
            if merged:
                break
    return forms, groups


def test_articles_match_comparing_all_names(spark):
    rng = random.Random(11)
    words = ["caja", "roja", "Ñandú", "ñandú", "50m", "azul", "x2"]
    lines = [(f"2025-01-{rng.randint(1, 28):02d}", p, rng.choice(["", " ", "\t"]) + rng.choice([" ", "  "]).join(
        rng.choices(words, k=rng.randint(1, 3)))) for p in range(25) for _ in range(6)]
    lines += [("2025-01-01", 1, None), ("2025-01-01", 99, " \t ")]
    table, spelled = product_articles(spark.createDataFrame(lines, "CreateDate string, IdProduct long, NameProduct string"))
    got = {(r["IdProduct"], r["Article_Name"]): tuple(r)[2:] for r in table.collect()}
    want, stored = {}, set()
    for p in range(25):
        own = [(d, n) for d, q, n in lines if q == p and n]
        forms, groups = _articles_one_by_one({n for _, n in own})
        for group in groups:
            count = {f: sum(forms[n] == f for _, n in own) for f in group}
            name = min(group, key=lambda f: (-count[f], f))
            days = [date.fromisoformat(d) for d, n in own if forms[n] in group]
            want[p, name] = len(group), min(days), max(days), len(groups) > 1
            stored |= {(p, n, name) for _, n in own if forms[n] in group}
    assert got == want
    assert set(map(tuple, spelled.collect())) == stored


def test_bin_sample_never_rounds_to_nothing():
    assert sampling_step(500) == 1
    assert 10 ** 12 / sampling_step(10 ** 12) == pytest.approx(BIN_SAMPLE_ROWS)
