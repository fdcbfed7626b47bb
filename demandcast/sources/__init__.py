"""Readers and writers: parquet tables, the flat CSV export, JDBC, CSV reports."""

from demandcast.sources.export_csv import (
    ExportRead,
    parse_export_text,
    read_sales_export,
    typed_export_lines,
)
from demandcast.sources.tables import read_table, table_path

__all__ = [
    "ExportRead", "parse_export_text", "typed_export_lines",
     "read_table",
    "table_path",
]
