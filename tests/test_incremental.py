"""Streamed and batch-merged rollups: final state, restarts and replays."""

import os
import tempfile

from pyspark.sql import functions as F

from demandcast.config import DEFAULT_EXTRACT
from demandcast.jobs import streaming as J
from demandcast.sources.tables import read_table
from demandcast.streaming.refresh import (
    merged_months,
    numbered_lines,
    read_monthly_store,
    refresh_monthly_sales,
)
from demandcast.streaming.rollup import read_rollup, start_monthly_rollup
from demandcast.streaming.staging import stage_months
from tests.oracle import assert_same


def test_stream_rollup_matches_sql(spark, sf01):
    assert_same(J.stream_monthly_rollup_job(spark, sf01), sf01, J.STREAM_MONTHLY_ROLLUP_SQL)


def test_stream_rollup_restart_and_late_lines(spark, sf01):
    # Lines arrive as several files, newest-dated lines first; the stream is
    # stopped after two files and restarted from its checkpoint.
    work = tempfile.mkdtemp(prefix="rollup-")
    details = read_table(spark, sf01, "sale_details").withColumn("_k", F.col("IdSaleDetails") % 4)
    landing = os.path.join(work, "landing")
    for k in (3, 2, 1, 0):
        details.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{landing}/part{3 - k}")
    sale = read_table(spark, sf01, "sale")
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(landing) for f in fs
                   if f.endswith(".parquet"))
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"lines-{i:03d}.parquet"))
        os.utime(os.path.join(flat, f"lines-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    q = start_monthly_rollup(spark, flat, sale, out, ck, DEFAULT_EXTRACT, files_per_batch=1,
                             available_now=False)
    q.processAllAvailable()
    q.stop()
    q = start_monthly_rollup(spark, flat, sale, out, ck, DEFAULT_EXTRACT, files_per_batch=1)
    q.awaitTermination()
    assert_same(read_rollup(spark, out), sf01, J.STREAM_MONTHLY_ROLLUP_SQL)


def test_replayed_micro_batch_counts_once(spark, sf01):
    # The same micro-batch merged twice (as after a stop between the merge and
    # the stream's commit) leaves the table as merging it once.
    from demandcast.jobs.streaming import STREAM_MONTHLY_ROLLUP_SQL
    from demandcast.streaming.rollup import merge_updates, rollup_stream
    out = tempfile.mkdtemp(prefix="merge-")
    sale, details = read_table(spark, sf01, "sale"), read_table(spark, sf01, "sale_details")
    first = rollup_stream(details.where(F.col("IdSaleDetails") % 2 == 0), sale)
    merge_updates(spark, out, first, 0)
    full = rollup_stream(details, sale)
    merge_updates(spark, out, full, 1)
    merge_updates(spark, out, full, 1)
    assert_same(read_rollup(spark, out), sf01, STREAM_MONTHLY_ROLLUP_SQL)


def test_refresh_matches_extraction(spark, odd):
    assert_same(J.incremental_monthly_refresh_job(spark, odd), odd, J.INCREMENTAL_MONTHLY_REFRESH_SQL)


def test_refresh_resumes_without_double_counting(spark, sf01):
    store = tempfile.mkdtemp(prefix="store-")
    sale, details = read_table(spark, sf01, "sale"), read_table(spark, sf01, "sale_details")
    rows = 7_000
    # A stop between batches.
    assert refresh_monthly_sales(sale, details, store, rows, max_batches=2) == 1
    # A stop inside batch 2: its staging is written, the store is not yet replaced.
    lines = numbered_lines(details, f"{store}/_work", rows)
    stage_months(store, 2, merged_months(spark, sale, lines, store, 2, DEFAULT_EXTRACT))
    last = refresh_monthly_sales(sale, details, store, rows)
    assert last == (details.count() - 1) // rows
    # Running again after completion changes nothing.
    refresh_monthly_sales(sale, details, store, rows)
    assert_same(read_monthly_store(spark, store), sf01, J.INCREMENTAL_MONTHLY_REFRESH_SQL)
    # Only the last batch is still staged.
    assert {r[0] for r in spark.read.parquet(f"{store}/_staging").select("_batch").distinct().collect()} == {last}


def test_refresh_when_early_batches_are_all_filtered_out(spark, sf01):
    # Batches in table order: the first ones hold only lines dated before the
    # extraction's start date, so they add nothing to the store.
    store = tempfile.mkdtemp(prefix="store-early-")
    sale, details = read_table(spark, sf01, "sale"), read_table(spark, sf01, "sale_details")
    refresh_monthly_sales(sale, details, store, 2_000)
    assert_same(read_monthly_store(spark, store), sf01, J.INCREMENTAL_MONTHLY_REFRESH_SQL)


def test_refresh_rewrites_few_rows_per_batch(spark):
    # Eight made-up lines of eight products in one month, a batch each: every batch touches the whole table's months.
    store = tempfile.mkdtemp(prefix="store-levels-")
    sale = spark.sql("""SELECT id AS IdSale, timestamp_ntz'2024-03-05 10:00:00' AS CreateDate, 150L AS IdCompany,
        1L AS IdWarehouse, 1L AS IdBranchCompany, 19L AS IdStatus FROM range(8)""")
    details = spark.sql("""SELECT id AS IdSaleDetails, id AS IdSale, id AS IdProduct, concat('p', id) AS NameProduct,
        2D AS Quantity, 3D AS UnitPrice FROM range(0, 8, 1, 1)""")
    written = 0
    for batch in range(8):
        assert refresh_monthly_sales(sale, details, store, 1, max_batches=1) == batch
        written += spark.read.parquet(f"{store}/_staging").count()
    assert written == 1 + 2 + 1 + 4 + 1 + 2 + 1 + 8
    months = read_monthly_store(spark, store, DEFAULT_EXTRACT.with_(min_months=1))
    assert sorted(map(tuple, months.select("IdProduct", "Quantity", "UnitPrice").collect())) == [
        (i, 2.0, 3.0) for i in range(8)]
