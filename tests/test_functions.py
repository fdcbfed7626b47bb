"""Small hand-computed cases for the scalar functions and the operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demandcast.functions import log1p_or_null, normalize_name, purchase_units, round2, shift_months
from demandcast.operators.aggregates import fit_target_encoding, forecast_horizon, latest_per_series
from demandcast.operators.metrics import regression_metrics
from demandcast.operators.positions import add_test_fold, fold_bounds, with_positions
from demandcast.plans.features import build_features
from demandcast.plans.reports import model_health, quality_gate
from demandcast.schemas import MONTHLY_SALES

D = dt.date


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_name_cleaning_collapses_up_to_eight_spaces(spark):
    rows = [("a" + " " * n + "b",) for n in (2, 8, 9, 16, 17)]
    got = one(spark, rows, "s string", normalize_name("s"))
    assert [x.count(" ") for x in got] == [1, 1, 2, 2, 3]


def test_name_cleaning_keeps_tabs_and_lowers(spark):
    got = one(spark, [("  ÉCOLE\tX  ",)], "s string", normalize_name("s"))
    assert got == ["école\tx"]


def test_log_is_null_at_or_below_minus_one(spark):
    got = one(spark, [(0.0,), (-1.0,), (-2.0,), (float("nan"),), (None,)], "q double",
              log1p_or_null("q"))
    assert got == [0.0, None, None, None, None]


def test_purchase_units_round_then_ceil(spark):
    got = one(spark, [(2.004,), (2.005,), (2.006,), (0.004,), (-0.3,)], "x double", purchase_units("x"))
    assert got == [2, 2, 3, 0, 0]


def test_round2_halves_to_even(spark):
    assert one(spark, [(0.125,), (0.135,)], "x double", round2("x")) == [0.12, 0.14]


def test_shift_months_clamps_to_month_end(spark):
    assert one(spark, [(D(2025, 6, 30),)], "d date", shift_months("d", -4)) == [D(2025, 2, 28)]


def test_encoding_values(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 8.0)], "c string, Quantity_log double")
    got = {r["category"]: r["te"] for r in fit_target_encoding(train, ["c"]).collect()}
    assert got["a"] == pytest.approx((2 * 2 + 15 * 4) / 17)
    assert got["b"] == pytest.approx((8 + 15 * 4) / 16)


def test_metrics_in_units(spark):
    rows = [(math.log1p(a), math.log1p(p)) for a, p in ((1, 2), (2, 4), (3, 6))]
    m = regression_metrics(spark.createDataFrame(rows, "y double, p double"), "y", "p").first()
    assert m["MAE"] == pytest.approx(2.0)
    assert m["RMSE"] == pytest.approx(2.160247, abs=1e-6)
    assert m["R2"] == pytest.approx(-6.0)


@pytest.mark.parametrize("pred,r2", [((1, 1), 1.0), ((2, 1), 0.0)])
def test_r2_for_constant_actuals(spark, pred, r2):
    rows = [(math.log1p(1), math.log1p(p)) for p in pred]
    m = regression_metrics(spark.createDataFrame(rows, "y double, p double"), "y", "p").first()
    assert m["R2"] == r2


def test_metrics_null_below_two_rows(spark):
    m = regression_metrics(spark.createDataFrame([(1.0, 1.0)], "y double, p double"), "y", "p").first()
    assert m["MAE"] is None and m["RMSE"] is None and m["R2"] is None


def test_quality_gate_cases(spark):
    rows = [(1, 0.50, 0.40), (2, 0.90, 0.60), (3, 0.40, 0.39), (4, 0.90, 0.20), (5, 0.55, 0.40),
            (6, None, float("nan"))]
    df = spark.createDataFrame(rows, "IdModel long, train_R2 double, test_R2 double")
    got = {r["IdModel"]: r["status"] for r in quality_gate(df).collect()}
    # 0.55 - 0.40 is just above 0.15 in binary, so model 5 counts as overfit.
    assert got == {1: "pass", 2: "overfit", 3: "low", 4: "both", 5: "overfit", 6: "unknown"}


def test_model_health_falls_back_to_legacy_r2(spark):
    rows = [(1, None, None, 0.3), (2, 0.9, 0.8, None), (3, None, None, None)]
    df = spark.createDataFrame(rows, "IdModel long, train_R2 double, test_R2 double, R2 double")
    got = {r["IdModel"]: (r["source"], r["status"]) for r in model_health(df).collect()}
    assert got == {1: ("R2", "low"), 2: ("test_R2", "pass"), 3: (None, "unknown")}


def test_fold_blocks_of_fourteen_rows(spark):
    assert fold_bounds(14, 5) == [(4, 6), (6, 8), (8, 10), (10, 12), (12, 14)]
    df = with_positions(spark.range(14).select((14 - F.col("id")).alias("k")), ["k"], num_partitions=3)
    folds = add_test_fold(df, 14, 5).orderBy("position").collect()
    assert [r["position"] for r in folds] == list(range(14))
    assert [r["k"] for r in folds] == list(range(1, 15))
    assert [r["test_fold"] for r in folds] == [None] * 4 + [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def _monthly(spark, rows):
    return spark.createDataFrame(rows, MONTHLY_SALES)


def test_lags_and_means_count_rows_not_months(spark):
    months = [1, 2, 3, 4, 7, 8, 9, 10]
    rows = [(D(2024, m, 1), 150, 311, 1, 7, "tea", float(2 ** (k + 1) - 1), 10.0)
            for k, m in enumerate(months)]
    f = {r["date"].month: r for r in build_features(_monthly(spark, rows), inference=True).collect()}
    ln2 = math.log(2)
    assert f[7]["lag_1"] == pytest.approx(4 * ln2) and f[7]["lag_3"] == pytest.approx(2 * ln2)
    assert f[7]["lag_6"] is None and f[7]["roll_6"] == pytest.approx(2.5 * ln2)
    assert f[10]["lag_6"] == pytest.approx(2 * ln2) and f[10]["roll_12"] == pytest.approx(4 * ln2)
    complete = build_features(_monthly(spark, rows), inference=False).collect()
    assert sorted(r["date"].month for r in complete) == [9, 10]


def test_null_name_series_gets_null_lags(spark):
    rows = [(D(2024, m, 1), 150, 311, 1, 7, None, 1.0, 10.0) for m in range(1, 9)]
    f = build_features(_monthly(spark, rows), inference=True).collect()
    assert all(r["lag_1"] is None and r["roll_3"] is None for r in f)


def test_latest_price_prefers_last_date_even_if_null(spark):
    rows = [(D(2025, 1, 1), 150, 311, 1, 7, "tea", 1.0, 5.0),
            (D(2025, 2, 1), 150, 311, 1, 7, "tea", 1.0, None)]
    r = latest_per_series(_monthly(spark, rows)).first()
    assert r["last_date"] == D(2025, 2, 1) and r["UnitPrice"] is None


def test_horizon(spark):
    rows = [(D(2026, 1, 1), 150, 311, 1, 7, "tea", 1.0, 5.0), (D(2025, 8, 1), 150, 311, 1, 8, "x", 1.0, 5.0)]
    h = forecast_horizon(_monthly(spark, rows)).first()
    assert (h["target_month"], h["cutoff_date"]) == (D(2026, 2, 1), D(2025, 9, 1))


def test_scan_positions_follow_scan_order(spark):
    from demandcast.operators.positions import with_scan_positions
    df = spark.range(0, 1000, 1, numPartitions=7).select(F.col("id").alias("v"))
    got = with_scan_positions(df).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1000))
    assert [r["v"] for r in got] == list(range(1000))


def test_scale_conf_sizes_partitions():
    from demandcast.runtime import scale_conf
    conf = scale_conf(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_conf(1024, 8)["spark.sql.shuffle.partitions"] == "16"


def test_target_month_rows_and_split(spark):
    from demandcast.operators.filters import split_by_date, target_month_rows
    df = spark.createDataFrame([(D(2024, 12, 1),), (D(2025, 1, 1),), (D(2025, 2, 1),)], "date date")
    assert target_month_rows(df, "2025-01-01").count() == 1
    assert target_month_rows(df, D(2030, 1, 1)).count() == 0
    train, test = split_by_date(df, "2025-01-01")
    assert (train.count(), test.count()) == (1, 2)


def test_command_line_runs_a_job(spark, sf001):
    import tempfile
    from demandcast.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-") + "/monthly"
    assert main(["job", "forecast_horizon", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_extraction_small_case(spark):
    # Made-up sales for the test: product 1 under two spellings, lines that the
    # filters drop, a product with only five valid months, and one product
    # split across two warehouses.
    from demandcast.config import DEFAULT_EXTRACT
    from demandcast.plans.extraction import extract_monthly_sales
    from demandcast.schemas import SALE, SALE_DETAILS
    sales, lines = [], []

    def add(product, name, month, qty=1.0, price=10.0, company=150, status=19, wh=258, day=None):
        sid = len(sales) + 1
        when = day or dt.datetime(2024, month, 15, 10, 0)
        sales.append((sid, f"F001-{sid:08d}", 1, when, company, 1, wh, status))
        lines.append((1000 + sid, sid, product, name, qty, price, qty * price))

    for m in range(1, 7):
        add(1, "Tea", m)
    add(1, " tea", 1, qty=7.0, price=20.0)
    add(1, "Tea", 2, status=20)
    add(1, "Tea", 2, company=151)
    add(1, "Tea", 1, day=dt.datetime(2022, 12, 31, 9, 0))
    for m in range(1, 6):
        add(2, "Soap", m)
    add(2, "Soap", 6, price=1.0)
    for m in range(1, 7):
        add(3, "Mop", m, wh=258 if m <= 3 else 259)
    sale = spark.createDataFrame(sales, SALE)
    details = spark.createDataFrame(lines, SALE_DETAILS)
    raw = extract_monthly_sales(sale, details, DEFAULT_EXTRACT).collect()
    clean = extract_monthly_sales(sale, details, DEFAULT_EXTRACT.with_(name_grouping="clean")).collect()
    assert (len(raw), len(clean)) == (13, 12)
    jan = [r for r in clean if r["IdProduct"] == 1 and r["CreateDate"] == D(2024, 1, 1)]
    assert len(jan) == 1 and jan[0]["Quantity"] == 8.0 and jan[0]["UnitPrice"] == 15.0
    assert {r["NameProduct"] for r in raw if r["IdProduct"] == 1} == {"tea"}
    assert not [r for r in raw if r["IdProduct"] == 2]
    assert [r["CreateDate"] for r in raw] == sorted((r["CreateDate"] for r in raw), reverse=True)


def test_positions_split_a_large_group_of_copies(spark):
    from demandcast.operators.positions import with_positions
    # Made-up rows: a third of them are identical copies of one row.
    df = spark.range(900).select(F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id")).alias("k"))
    ranked = with_positions(df, ["k"], num_partitions=6)
    assert sorted(r["position"] for r in ranked.collect()) == list(range(900))
    sizes = [n for n in ranked.groupBy(F.spark_partition_id()).count().toPandas()["count"]]
    assert max(sizes) < 300
    ordered = [r["k"] for r in ranked.orderBy("position").collect()]
    assert ordered == sorted(ordered)


def test_purchase_list_fills_filters_and_sorts_by_code_point(spark):
    from demandcast.plans.reports import purchase_list
    # Made-up forecast rows for the test.
    rows = [(D(2026, 2, 1), 150, 9, "zeta", 1, 312, 2), (D(2026, 2, 1), 150, 8, None, 1, 311, 3),
            (D(2026, 2, 1), 150, 7, "écran", 1, 311, 1), (D(2026, 2, 1), 150, 6, "alfa", 1, 312, 4),
            (D(2026, 2, 1), 150, 5, "alfa", 1, 311, 0), (D(2026, 2, 1), 151, 4, "alfa", 2, 311, 5)]
    schema = ("date date, IdCompany long, IdProduct long, NameProduct string, IdBranchCompany long, "
              "IdWarehouse long, Predicted_Quantity long")
    got = [tuple(r) for r in purchase_list(spark.createDataFrame(rows, schema)).collect()]
    assert [(r[2], r[3], r[1]) for r in got] == [
        ("SIN NOMBRE", 311, 8), ("alfa", 311, 4), ("alfa", 312, 6), ("zeta", 312, 9), ("écran", 311, 7)]
