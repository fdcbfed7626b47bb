"""The flat sales export: a headed CSV whose every value is text.

Columns are found by header name. Each value is trimmed and checked against
its type with built-in expressions; a row with any non-empty value that does
not parse is set aside in a quarantine, tagged with the failing columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demandcast import schemas

ID_COLUMNS = ("IdSale", "IdDocument", "IdSaleDetails", "IdCompany", "IdBranchCompany",
              "IdWarehouse", "IdProduct")
NUMBER_COLUMNS = ("Quantity", "UnitPrice", "TotalSale")
TEXT_COLUMNS = ("SaleNumber", "NameProduct")
DATE_COLUMN = "CreateDate"

# Accepted spellings, checked on the trimmed value.
ID_PATTERN = r"^[0-9]+$"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


@dataclass
class ExportRead:
    """Typed export lines, the quarantined rows and the read's row counts."""

    lines: DataFrame
    quarantine: DataFrame
    observation: Observation | None = None

    def counts(self) -> dict[str, int]:
        """Good and quarantined row counts, once an action has run on the rows."""
        if self.observation is None:
            raise RuntimeError("no counts were observed for this read")
        m = self.observation.get
        return {"good": int(m.get("good", 0) or 0), "quarantined": int(m.get("bad", 0) or 0)}


def _blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_export_text(text: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type the text columns of the export.

    Returns the typed columns plus ``_ok`` (true when every non-empty value
    parsed). With ``keep_raw`` it also returns ``_failed`` (the names of the
    columns that did not parse, comma-separated) and the raw text of every
    column under ``_raw``, for the quarantine. All checks are built-in
    expressions, so the parse stays inside generated code.
    """
    missing = [c for c in schemas.EXPORT_TEXT_COLUMNS if c not in text.columns]
    if missing:
        raise ValueError(f"export lacks columns: {missing}")
    typed: list[Column] = []
    bad: list[tuple[str, Column]] = []
    for name in schemas.EXPORT_TEXT_COLUMNS:
        raw = F.col(name)
        if name in TEXT_COLUMNS:
            typed.append(_blank_to_null(raw).alias(name))
            continue
        v = _blank_to_null(F.trim(raw))
        if name in ID_COLUMNS:
            value = F.when(v.rlike(ID_PATTERN), v.try_cast("bigint"))
        elif name in NUMBER_COLUMNS:
            value = F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))
        else:
            value = F.when(v.rlike(DATE_PATTERN), v.try_cast("timestamp_ntz"))
        typed.append(value.alias(name))
        bad.append((name, v.isNotNull() & value.isNull()))
    ok = ~reduce(lambda x, y: x | y, [c for _, c in bad])
    cols = typed + [ok.alias("_ok")]
    if keep_raw:
        cols.append(F.concat_ws(",", *[F.when(c, F.lit(n)) for n, c in bad]).alias("_failed"))
        cols.append(F.struct(*[F.col(c) for c in schemas.EXPORT_TEXT_COLUMNS]).alias("_raw"))
    return text.select(*cols)


def typed_export_lines(text: DataFrame) -> DataFrame:
    """The export's rows that parse, typed; rows with any bad value are left out."""
    return parse_export_text(text).where(F.col("_ok")).select(*schemas.EXPORT_TEXT_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Raw text and failing column names of rows that did not parse."""
    return parsed.where(~F.col("_ok")).select("_raw.*", F.col("_failed").alias("failed_columns"))


def read_sales_export(spark: SparkSession, path: str, quarantine_path: str | None = None,
                      multiline: bool = False) -> ExportRead:
    """Read the headed CSV export at ``path`` into typed lines.

    A missing path is an error. Rows that fail to parse go to
    ``quarantine_path`` (parquet, raw text plus the failing columns) when one
    is given; the first action over the rows fills the good and quarantined
    counts. ``multiline`` allows quoted line breaks at the cost of reading
    each file in one task.
    """
    text = (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    parsed = parse_export_text(text, keep_raw=True)
    obs = Observation("export_read")
    ok = F.col("_ok")
    observed = parsed.observe(obs, F.count_if(ok).alias("good"), F.count_if(~ok).alias("bad"))
    quarantine = quarantined_rows(observed)
    lines = observed.where(ok).select(*schemas.EXPORT_TEXT_COLUMNS)
    if quarantine_path is not None:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
        quarantine = spark.read.parquet(quarantine_path)
    return ExportRead(lines, quarantine, obs)
