"""The CSV export reader on a small file the test writes, with odd values."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from demandcast.sources.export_csv import read_sales_export

HEADER = ("Observation,IdSale,SaleNumber,IdDocument,IdSaleDetails,CreateDate,IdCompany,"
          "IdBranchCompany,IdWarehouse,IdProduct,NameProduct,Quantity,UnitPrice,TotalSale")
# Made-up export rows for the test; columns deliberately out of the usual order.
ROWS = [
    ',1,F001-1,1,11,2024-01-05 10:00:00.123,150,1,311,7,Tea,2,3.5,7',
    ',2,F001-2,1,12,2024-01-06, 150 ,1,311,7,"  Tea, green ",1, 4 ,4',
    'note,3,F001-3,1,13,N/D,150,1,311,7,Tea,1,4,4',
    ',4,F001-4,1,14,2024-02-31 10:00:00,150,1,311,7,Tea,1,4,4',
    ',5,F001-5,1,15,2024-03-01 10:00:00,150,1,311,7,Tea,"1,5",4,6',
    ',6,F001-6,1,16,2024-13-01 10:00:00,150,1,311,7,Tea,1,4,4',
    ',7,,1,17,2024-03-02 10:00:00,150,,311,7,"say ""hi""",,,',
    ',8,F001-8,1,18,2024-03-03 10:00:00,150,1,311,7,Tea,-1,4,-4',
]


@pytest.fixture()
def export_path():
    d = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(d, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "\n".join(ROWS) + "\n")
    return path


def test_typed_rows_and_quarantine(spark, export_path):
    q = export_path + "-quarantine"
    read = read_sales_export(spark, export_path, quarantine_path=q)
    good = {r["IdSale"]: r for r in read.lines.collect()}
    assert sorted(good) == [1, 2, 7, 8]
    assert good[1]["CreateDate"] == dt.datetime(2024, 1, 5, 10, 0, 0, 123000)
    assert good[2]["CreateDate"] == dt.datetime(2024, 1, 6) and good[2]["IdCompany"] == 150
    assert good[2]["NameProduct"] == "  Tea, green " and good[2]["UnitPrice"] == 4.0
    assert good[7]["SaleNumber"] is None and good[7]["IdBranchCompany"] is None
    assert good[7]["NameProduct"] == 'say "hi"' and good[7]["Quantity"] is None
    assert good[8]["Quantity"] == -1.0
    bad = {r["IdSale"]: r["failed_columns"] for r in read.quarantine.collect()}
    assert bad == {"3": "CreateDate", "4": "CreateDate", "5": "Quantity", "6": "CreateDate"}
    assert read.counts() == {"good": 4, "quarantined": 4}


def test_missing_file_is_an_error(spark):
    with pytest.raises(AnalysisException):
        read_sales_export(spark, os.path.join(tempfile.mkdtemp(), "absent.csv")).lines.count()
