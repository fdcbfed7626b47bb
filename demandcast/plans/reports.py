"""Reports and quality verdicts built from scored rows or stored metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_FORECAST
from demandcast.functions import (
    clean_double,
    fill_name,
    purchase_units,
    residuals,
    round2,
    to_real_units,
)
from demandcast.operators.filters import positive_demand
from demandcast.operators.ordering import order_purchase_list, top_error_products


def validation_report(scored: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Actual and predicted units rounded to cents, and their difference."""
    actual = round2(to_real_units(label))
    predicted = round2(to_real_units(prediction))
    error, _ = residuals(actual, predicted)
    return scored.select("date", "IdProduct", "IdWarehouse",
                         actual.alias("Actual_Quantity"), predicted.alias("Predicted_Quantity"),
                         error.alias("Error"))


def comparison_report(scored: DataFrame, label: str = "Quantity_log",
                      prediction: str = "prediction") -> DataFrame:
    """Per-row comparison of actual and predicted units, unrounded."""
    real = to_real_units(label)
    pred = to_real_units(prediction)
    diff, abs_diff = residuals(real, pred)
    return scored.select(F.col("date").alias("Fecha"), F.col("IdProduct").alias("Producto"),
                         F.col("IdWarehouse").alias("Bodega"), real.alias("Real"),
                         pred.alias("Predicho"), diff.alias("Diferencia"),
                         abs_diff.alias("Error_Abs"),
                         F.ceil(pred).cast("double").alias("Sugerencia_Compra"))


def actual_vs_predicted(comparison: DataFrame) -> DataFrame:
    """Each row's actual and predicted units with the range of actual units.

    The range is one aggregated row, broadcast to every task.
    """
    rng = comparison.agg(F.min("Real").alias("min_actual"), F.max("Real").alias("max_actual"))
    return (comparison.crossJoin(F.broadcast(rng))
            .select(F.col("Fecha").alias("date"), F.col("Producto").alias("IdProduct"),
                    F.col("Bodega").alias("IdWarehouse"), F.col("Real").alias("actual"),
                    F.col("Predicho").alias("predicted"), "min_actual", "max_actual"))


def top_error_report(comparison: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest mean absolute error."""
    return top_error_products(comparison, k, product="Producto", error="Error_Abs")


def forecast_units(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Whole units per series for the target month."""
    return scored.select("date", "IdCompany", "IdProduct", "NameProduct", "IdBranchCompany",
                         "IdWarehouse",
                         purchase_units(to_real_units(prediction)).alias("Predicted_Quantity"))


def purchase_list(forecast: DataFrame, ordered: bool = True) -> DataFrame:
    """Named, positive demand per product and warehouse, sorted for buyers.

    Company and branch are dropped without summing, as published.
    """
    out = positive_demand(forecast.withColumn("NameProduct", fill_name("NameProduct")))
    out = out.select("date", "IdProduct", "NameProduct", "IdWarehouse", "Predicted_Quantity")
    return order_purchase_list(out) if ordered else out


def _status(low: Column, overfit: Column) -> Column:
    return (F.when(low.isNull(), F.lit("unknown"))
            .when(low & overfit, F.lit("both"))
            .when(low, F.lit("low"))
            .when(overfit, F.lit("overfit"))
            .otherwise(F.lit("pass")))


def quality_gate(metrics: DataFrame, min_r2: float = DEFAULT_FORECAST.min_r2,
                 max_gap: float = DEFAULT_FORECAST.max_r2_gap, key: str = "IdModel") -> DataFrame:
    """Advisory flags per stored metric set: low test R², large train-test gap.

    NaN counts as missing; a missing test R² gives status 'unknown'.
    """
    test = clean_double("test_R2")
    train = clean_double("train_R2")
    low = F.when(test.isNotNull(), test < F.lit(min_r2))
    overfit = F.when(test.isNotNull() & train.isNotNull(), (train - test) > F.lit(max_gap))
    return metrics.select(key, low.alias("low_quality"), overfit.alias("overfit"),
                          _status(low, F.coalesce(overfit, F.lit(False))).alias("status"))


def model_health(metrics: DataFrame, min_r2: float = DEFAULT_FORECAST.min_r2,
                 max_gap: float = DEFAULT_FORECAST.max_r2_gap, key: str = "IdModel") -> DataFrame:
    """Health verdict of saved models, falling back to the legacy single R²."""
    test = clean_double("test_R2")
    legacy = clean_double("R2")
    train = clean_double("train_R2")
    r2_used = F.coalesce(test, legacy)
    source = F.when(test.isNotNull(), F.lit("test_R2")).when(legacy.isNotNull(), F.lit("R2"))
    low = F.when(r2_used.isNotNull(), r2_used < F.lit(min_r2))
    overfit = F.when(test.isNotNull() & train.isNotNull(), (train - test) > F.lit(max_gap))
    return metrics.select(key, r2_used.alias("r2_used"), source.alias("source"),
                          low.alias("low_quality"), overfit.alias("overfit"),
                          _status(low, F.coalesce(overfit, F.lit(False))).alias("status"))


def purchase_totals(forecast: DataFrame) -> DataFrame:
    """Positive demand summed per product and warehouse over companies and branches.

    One line per item and store, with every name the product was sold under
    (sorted, comma-separated), ordered like the purchase list.
    """
    named = forecast.withColumn("NameProduct", fill_name("NameProduct"))
    out = (positive_demand(named).groupBy("date", "IdProduct", "IdWarehouse")
           .agg(F.array_join(F.array_sort(F.collect_set("NameProduct")), ", ").alias("NameProduct"),
                F.sum("Predicted_Quantity").cast("long").alias("Predicted_Quantity"))
           .select("date", "IdProduct", "NameProduct", "IdWarehouse", "Predicted_Quantity"))
    return order_purchase_list(out)
