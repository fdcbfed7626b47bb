"""Explicit schemas of the inputs and of the published outputs.

Parquet and JDBC sources bind these by column name, so column order in the
stored files does not matter and extra stored columns are not read.
"""

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SALE = _struct(
    ("IdSale", L), ("SaleNumber", S), ("IdDocument", L), ("CreateDate", TS),
    ("IdCompany", L), ("IdBranchCompany", L), ("IdWarehouse", L), ("IdStatus", L),
)
SALE_DETAILS = _struct(
    ("IdSaleDetails", L), ("IdSale", L), ("IdProduct", L), ("NameProduct", S),
    ("Quantity", D), ("UnitPrice", D), ("TotalSale", D),
)
MONTHLY_SALES = _struct(
    ("CreateDate", DT), ("IdCompany", L), ("IdWarehouse", L), ("IdBranchCompany", L),
    ("IdProduct", L), ("NameProduct", S), ("Quantity", D), ("UnitPrice", D),
)
MODEL_RUNS = _struct(
    ("IdModel", L), ("SavedAt", TS), ("ModelPath", S), ("SplitDate", DT),
    ("train_MAE", D), ("train_RMSE", D), ("train_R2", D),
    ("test_MAE", D), ("test_RMSE", D), ("test_R2", D), ("R2", D),
)
# The flat export as delivered: every column is text.
EXPORT_TEXT_COLUMNS = (
    "IdSale", "SaleNumber", "IdDocument", "IdSaleDetails", "CreateDate", "IdCompany",
    "IdBranchCompany", "IdWarehouse", "IdProduct", "NameProduct", "Quantity",
    "UnitPrice", "TotalSale",
)
EXPORT_TEXT = _struct(*[(c, S) for c in EXPORT_TEXT_COLUMNS + ("Observation",)])
# Typed export lines.
EXPORT_LINES = _struct(
    ("IdSale", L), ("SaleNumber", S), ("IdDocument", L), ("IdSaleDetails", L),
    ("CreateDate", TS), ("IdCompany", L), ("IdBranchCompany", L), ("IdWarehouse", L),
    ("IdProduct", L), ("NameProduct", S), ("Quantity", D), ("UnitPrice", D), ("TotalSale", D),
)

# Joined sale lines, as the extraction sees them.
SALES_LINE_COLUMNS = (
    "IdSale", "CreateDate", "IdCompany", "IdWarehouse", "IdBranchCompany", "IdStatus",
    "IdSaleDetails", "IdProduct", "NameProduct", "Quantity", "UnitPrice",
)
MONTHLY_COLUMNS = tuple(f.name for f in MONTHLY_SALES.fields)

PURCHASE_LIST = _struct(
    ("date", DT), ("IdProduct", L), ("NameProduct", S), ("IdWarehouse", L),
    ("Predicted_Quantity", L),
)
VALIDATION_REPORT = _struct(
    ("date", DT), ("IdProduct", L), ("IdWarehouse", L),
    ("Actual_Quantity", D), ("Predicted_Quantity", D), ("Error", D),
)
FORECAST_REPLAY = _struct(
    ("date", DT), ("IdCompany", L), ("IdProduct", L), ("NameProduct", S), ("IdBranchCompany", L),
    ("IdWarehouse", L), ("Predicted_Quantity", L), ("Actual_Quantity", D), ("Error", D),
)
STOCK_LEVELS = _struct(
    ("IdStockLevel", L), ("StockMonth", DT), ("IdWarehouse", L), ("IdProduct", L),
    ("AvailableUnits", D), ("ClosingUnits", D),
)
COMPARISON_REPORT = _struct(
    ("Fecha", DT), ("Producto", L), ("Bodega", L), ("Real", D), ("Predicho", D),
    ("Diferencia", D), ("Error_Abs", D), ("Sugerencia_Compra", D),
)
