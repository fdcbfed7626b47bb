"""Results that must not depend on how tables are stored or where the session runs."""

import os
import time

from pyspark.sql import functions as F

from demandcast.jobs.model import bundle_location
from demandcast.jobs.streaming import stream_monthly_rollup_job
from demandcast.operators.filters import filter_sales
from demandcast.plans.model import design_matrix, fit_gbt
from demandcast.sources.tables import read_table
from tests.oracle import rows_of


def test_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    for name in ("sale", "sale_details"):
        read_table(spark, sf001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = rows_of(stream_monthly_rollup_job(spark, sf001))
    assert want and rows_of(stream_monthly_rollup_job(spark, str(tmp_path))) == want


def test_bundle_key_follows_every_part_file(spark, tmp_path):
    table = tmp_path / "monthly_sales.parquet"
    spark.range(10).repartition(2).write.parquet(str(table))
    before = bundle_location(spark, str(tmp_path))
    assert bundle_location(spark, str(tmp_path)) == before
    part = next(f for f in sorted(table.iterdir()) if f.name.startswith("part-"))
    os.utime(part, (time.time() + 60, time.time() + 60))
    assert bundle_location(spark, str(tmp_path)) != before


def test_start_date_holds_in_any_time_zone(spark):
    moments = ["2022-12-31 23:00:00", "2023-01-01 00:00:00", "2023-01-01 03:00:00"]
    lines = spark.createDataFrame([(150, 19, m, 5.0) for m in moments],
                                  "IdCompany long, IdStatus long, t string, UnitPrice double")
    lines = lines.withColumn("CreateDate", F.col("t").cast("timestamp_ntz"))
    host, session = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    try:
        for zones in (("America/Lima", "UTC"), ("UTC", "America/Lima")):
            os.environ["TZ"] = zones[0]
            time.tzset()
            spark.conf.set("spark.sql.session.timeZone", zones[1])
            assert sorted(r["t"] for r in filter_sales(lines).collect()) == moments[1:]
    finally:
        os.environ.pop("TZ") if host is None else os.environ.update(TZ=host)
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", session)


def test_second_tree_adds_the_learning_rate(spark):
    rows = spark.createDataFrame([(float(x), float(x * x)) for x in range(8) for _ in range(4)], "x double, y double")
    data = design_matrix(rows, ["x"], "y")
    settings = {"num_leaves": 2, "min_data_in_leaf": 1, "learning_rate": 0.1}
    one, two = (fit_gbt(data, {**settings, "n_estimators": n}).transform(data) for n in (1, 2))
    # The second stump splits the residuals of the first; each side moves by a tenth of its mean residual.
    residual = {r["x"]: r["y"] - r["prediction"] for r in one.collect()}
    moved = {r["x"]: r["prediction"] for r in two.collect()}
    step = {x: moved[x] - (x * x - residual[x]) for x in residual}
    for side in {round(s, 9) for s in step.values()}:
        members = [residual[x] for x in residual if round(step[x], 9) == side]
        assert abs(side - 0.1 * sum(members) / len(members)) < 1e-6
