"""Detect mistyped prices that pass all static validation rules."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.jobs import job
from tierflow.models.artifacts import store_learned
from tierflow.operators.joins import lookup_join
from tierflow.operators.ranking import compute_distribution, quantile
from tierflow.plans.warehouse import open_layers
from tierflow.session import new_checkpoint_dir


def usual_prices(sales: DataFrame, min_sales: int = 5) -> DataFrame:
    """Return the exact median unit price of each product with at least ``min_sales`` sales."""
    prices = compute_distribution(sales, "unit_price", within=["product"]).filter(
        F.col("rows_total") >= min_sales
    )
    return prices.groupBy("product").agg(
        quantile("unit_price", Fraction(1, 2)).alias("usual_price")
    )


def with_price_verdict(
    sales: DataFrame, median_prices: DataFrame, max_ratio: int = 3
) -> DataFrame:
    """Add a ``verdict`` column that compares each price with the product's median.

    It is high or low if they differ by more than a factor of ``max_ratio``, unknown without a median, and ok otherwise.
    """
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    price_status = (
        F.when(median_price.isNull(), "unknown")
        .when(price > median_price * max_ratio, "high")
        .when(price * max_ratio < median_price, "low")
        .otherwise("ok")
    )
    return lookup_join(sales, median_prices, "product").withColumn(
        "verdict", price_status
    )


@job
def learned_price_limits(
    spark: SparkSession, source: str, cutoff: datetime, target: str | None = None
) -> DataFrame:
    """Compute median product prices from sales ingested before ``cutoff`` and flag outliers in later sales."""
    sales = (
        open_layers(spark, source)
        .reusing_sales("transaction_id", "product", "unit_price", "_ingested_at")
        .sales
    )
    is_before_cutoff = F.col("_ingested_at") < F.lit(cutoff)
    median_prices = store_learned(
        usual_prices(sales.filter(is_before_cutoff)),
        target or new_checkpoint_dir(spark, "prices"),
        "usual_prices",
        "The median unit price of each product",
    )
    labelled_sales = with_price_verdict(sales.filter(~is_before_cutoff), median_prices)
    return labelled_sales.select(
        "transaction_id", "product", "unit_price", "usual_price", "verdict"
    )
