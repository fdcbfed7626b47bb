"""Next month's demand for products too new for the global model.

Products sold in few months have no lags to forecast from. One model learns
instead how sales go on after the first months of any product in any
warehouse, from what those months showed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_EXTRACT, DEFAULT_FORECAST
from demandcast.functions import month_start, purchase_units, shift_months, to_real_units
from demandcast.operators.aggregates import eligible_products
from demandcast.operators.metrics import regression_metrics
from demandcast.plans.forecaster import NoTrainingRows
from demandcast.plans.model import design_matrix, fit_gbt
from demandcast.runtime import cut_lineage

PAIR = ("IdProduct", "IdWarehouse")
LAUNCH_FEATURES = ("months_sold", "age", "latest", "per_month", "best", "price_log", "season")
LAUNCH_SETTINGS = {"n_estimators": 40, "num_leaves": 8, "min_data_in_leaf": 10}


def _sales_so_far(lines: DataFrame) -> DataFrame:
    """One row per product, warehouse and month with lines: the month's units and all that was known after it."""
    months = (lines.groupBy(*PAIR, month_start("CreateDate").alias("month"))
              .agg(F.coalesce(F.sum("Quantity"), F.lit(0.0)).alias("units"), F.avg("UnitPrice").alias("price")))
    by_month = Window.partitionBy(*PAIR).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "*", F.row_number().over(by_month).cast("long").alias("months_sold"),
        F.min("month").over(so_far).alias("first"), F.sum("units").over(so_far).alias("total"),
        F.max("units").over(so_far).alias("best_units"),
        F.lead("month").over(by_month).alias("next_month"), F.lead("units").over(by_month).alias("next_units"))


def _inputs(known_until: Column) -> list[Column]:
    """The model's inputs for the month after ``known_until``, which may be a month without sales."""
    age = F.months_between(known_until, "first") + 1
    return [age.alias("age"), _log_units(F.when(F.col("month") == known_until, F.col("units"))).alias("latest"),
            _log_units(F.col("total") / age).alias("per_month"), _log_units(F.col("best_units")).alias("best"),
            F.log1p("price").alias("price_log"), F.month(F.add_months(known_until, 1)).alias("season")]


def _log_units(units: Column) -> Column:
    """ln(1 + units), with nothing sold for null and for more returned than sold."""
    return F.log1p(F.greatest(F.coalesce(units, F.lit(0.0)), F.lit(0.0)))


def forecast_new_products(lines: DataFrame, first_months: int = DEFAULT_EXTRACT.min_months - 1,
                          split_date: str = DEFAULT_FORECAST.split_date,
                          months_back: int = DEFAULT_FORECAST.recency_months) -> tuple[DataFrame, DataFrame]:
    """(next month's whole units per new product and warehouse, accuracy of the model on months since the split).

    New are products with filtered ``lines`` in at most ``first_months``
    months over all warehouses. A pair is forecast if it sold in the last
    month or the ``months_back`` before it. The model learns from months
    before ``split_date`` that followed one of a pair's first months.
    """
    known = cut_lineage(_sales_so_far(lines))
    last = known.agg(F.max("month")).first()[0]
    split = F.lit(date.fromisoformat(split_date))
    after = F.add_months("month", 1)
    examples = (known.where((F.col("months_sold") <= first_months) & (F.col("month") < F.lit(last).cast("date")))
                .select(after.alias("date"), "months_sold", *_inputs(F.col("month")),
                        _log_units(F.when(F.col("next_month") == after, F.col("next_units"))).alias("sold")))
    examples = cut_lineage(design_matrix(examples, LAUNCH_FEATURES, "sold"))
    train = examples.where(F.col("date") < split)
    if train.isEmpty():
        raise NoTrainingRows(f"no first months of products before {split_date} to learn from")
    model = fit_gbt(train, LAUNCH_SETTINGS)
    accuracy = regression_metrics(model.transform(examples.where(F.col("date") >= split)), "label", "prediction",
                                  with_count=True)
    until = F.lit(last).cast("date")
    current = (known.where(F.col("next_month").isNull() & (F.col("month") >= shift_months(until, -months_back)))
               .join(eligible_products(known.withColumnRenamed("month", "CreateDate"), first_months + 1),
                     "IdProduct", "left_anti")
               .select(*PAIR, "total", "months_sold", *_inputs(until), F.lit(0.0).alias("sold")))
    forecast = model.transform(design_matrix(current, LAUNCH_FEATURES, "sold")).select(
        F.add_months(until, 1).alias("date"), *PAIR, "months_sold", F.col("total").alias("Sold_Quantity"),
        F.greatest(purchase_units(to_real_units("prediction")), F.lit(0)).cast("long").alias("Predicted_Quantity"))
    return forecast, accuracy
