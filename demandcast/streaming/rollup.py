"""Monthly rollup maintained from sale lines arriving as a stream.

Lines are read from a folder of parquet files with an explicit schema,
joined to the (static) headers, filtered, and aggregated per month and
series. Late lines are never dropped: there is no watermark, because a
back-dated line must still change its own month however late it arrives, so
the state holds one entry per series-month (the size of the rollup itself,
not of the lines). The running aggregate is kept in Spark's state store
under the checkpoint folder, so a restart resumes from saved progress.

The query runs in update mode: each micro-batch emits only the groups whose
totals changed, with their full new totals. They are merged into an output
table partitioned by month: the touched months' other rows are kept, the
changed groups replaced. The merged months are first written to the staging
folder and then swapped into the table, and the batch is recorded; a replayed micro-batch finds its complete staging and swaps the
same rows in again, so the table never double counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandcast import schemas
from demandcast.config import DEFAULT_EXTRACT, ExtractConfig
from demandcast.functions import month_start
from demandcast.operators.filters import filter_sales
from demandcast.operators.joins import sales_lines
from demandcast.runtime import path_exists, write_text
from demandcast.streaming.staging import publish_months

ROLLUP_KEYS = ("CreateDate", "IdCompany", "IdWarehouse", "IdBranchCompany", "IdProduct")
ROLLUP_SCHEMA = T.StructType([
    T.StructField("IdCompany", T.LongType()), T.StructField("IdWarehouse", T.LongType()),
    T.StructField("IdBranchCompany", T.LongType()), T.StructField("IdProduct", T.LongType()),
    T.StructField("Quantity", T.DoubleType()), T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CreateDate", T.DateType())])
ROLLUP_COLUMNS = ROLLUP_KEYS + ("Quantity", "UnitPrice")


def rollup_stream(lines: DataFrame, sale: DataFrame, cfg: ExtractConfig = DEFAULT_EXTRACT) -> DataFrame:
    """The streaming aggregate: quantity sum (null if none) and mean price per month and series."""
    kept = filter_sales(sales_lines(sale, lines), cfg)
    return (kept.select(month_start("CreateDate").alias("CreateDate"), "IdCompany", "IdWarehouse",
                        "IdBranchCompany", "IdProduct", "Quantity", "UnitPrice")
            .groupBy(*ROLLUP_KEYS)
            .agg(F.sum("Quantity").cast("double").alias("Quantity"),
                 F.avg("UnitPrice").cast("double").alias("UnitPrice")))


def read_rollup(spark: SparkSession, output: str) -> DataFrame:
    """The rollup table as last published (empty before the first micro-batch)."""
    if not path_exists(spark, f"{output}/table"):
        return spark.createDataFrame([], ROLLUP_SCHEMA).select(*ROLLUP_COLUMNS)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(f"{output}/table").select(*ROLLUP_COLUMNS)


def merge_updates(spark: SparkSession, output: str, updates: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of changed groups into the month-partitioned table."""
    def merged() -> DataFrame:
        changed = updates.select(*ROLLUP_COLUMNS)
        months = changed.select("CreateDate").distinct()
        current = read_rollup(spark, output).join(F.broadcast(months), "CreateDate", "left_semi")
        same_key = reduce(lambda a, b: a & b,
                          [current[k].eqNullSafe(changed[k]) for k in ROLLUP_KEYS])
        return current.join(changed, same_key, "left_anti").unionByName(changed)

    publish_months(spark, output, f"{output}/table", batch_id, merged)
    write_text(spark, f"{output}/_progress/last_batch", str(batch_id))


def start_monthly_rollup(spark: SparkSession, lines_dir: str, sale: DataFrame, output: str,
                         checkpoint: str, cfg: ExtractConfig = DEFAULT_EXTRACT,
                         file_filter: str | None = None, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the rollup over the parquet line files in ``lines_dir``.

    ``file_filter`` restricts which files of the folder are lines (a glob
    on file names); files are taken oldest first, ``files_per_batch`` at a
    time. With ``available_now`` the query processes what is there and stops.
    """
    reader = spark.readStream.schema(schemas.SALE_DETAILS).option("latestFirst", "false")
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    lines = reader.parquet(lines_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_updates(batch.sparkSession, output, batch, batch_id)

    writer = (rollup_stream(lines, sale, cfg).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
