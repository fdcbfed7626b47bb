"""Command line: run the forecasting application or one ready-made job.

    python -m demandcast forecast --tables DIR --bundle PATH --out DIR [--source export] [--retrain]
    python -m demandcast job NAME --tables DIR --out DIR

``forecast`` extracts monthly rows (from the sale tables, or from the flat
export with rows that do not parse quarantined), loads or trains the model
bundle, and writes the validation report (after training) and the purchase
list as headed CSV under ``--out``. ``job`` runs one job of
``demandcast.jobs`` and writes its rows as parquet under ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.config import DEFAULT_EXTRACT
from demandcast.plans.extraction import extract_monthly_sales, monthly_from_lines
from demandcast.plans.pipeline import run_forecast
from demandcast.sources.export_csv import read_sales_export
from demandcast.sources.tables import read_table

JOB_MODULES = ("sales", "features", "horizon", "standin", "export", "model", "streaming")


def _job(name: str):
    for mod in JOB_MODULES:
        m = importlib.import_module(f"demandcast.jobs.{mod}")
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="demandcast")
    sub = parser.add_subparsers(dest="command", required=True)
    fc = sub.add_parser("forecast", help="run the application and publish the purchase list")
    fc.add_argument("--tables", required=True, help="folder of parquet tables (sale, sale_details)")
    fc.add_argument("--export", help="headed CSV export to read instead of the sale tables")
    fc.add_argument("--bundle", required=True, help="where the model bundle is loaded or saved")
    fc.add_argument("--out", required=True, help="folder for the reports")
    fc.add_argument("--retrain", action="store_true", help="train even if a bundle exists")
    jb = sub.add_parser("job", help="run one ready-made job and store its rows")
    jb.add_argument("name")
    jb.add_argument("--tables", required=True)
    jb.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("demandcast").getOrCreate()
    if args.command == "forecast":
        if args.export:
            read = read_sales_export(spark, args.export, f"{args.out}/quarantine")
            lines = read.lines.withColumn("IdStatus", F.lit(None).cast("long"))
            monthly = monthly_from_lines(lines, DEFAULT_EXTRACT.with_(status=None))
        else:
            monthly = extract_monthly_sales(read_table(spark, args.tables, "sale"),
                                            read_table(spark, args.tables, "sale_details"),
                                            DEFAULT_EXTRACT, ordered=False)
        result = run_forecast(monthly.select(*schemas.MONTHLY_COLUMNS), args.bundle, args.out,
                              retrain=args.retrain)
        print(f"trained={result.trained} stages={result.counts}")
        result.verdict.show(truncate=False)
    else:
        _job(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
