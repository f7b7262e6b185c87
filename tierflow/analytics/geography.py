"""Sales analytics by geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.amounts import growth_percent, to_money, percent, total
from tierflow.functions.geo import position
from tierflow.functions.times import week_start
from tierflow.jobs import job
from tierflow.operators.graphs import with_component
from tierflow.operators.joins import lookup_join
from tierflow.operators.spatial import build_proximity_edges
from tierflow.plans.entities import CARD_BRANDS
from tierflow.plans.reports import PAYMENT_DAILY
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, materialize, new_checkpoint_dir
from tierflow.sources.tables import Table

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


@job
def geography_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales by city, country, region and overall, with exact (non-additive) distinct customer counts."""
    layers = open_layers(spark, source)
    geo_columns = ["region", "country", "city"]
    shop_customer_totals = layers.sales.groupBy("franchise_id", "customer_id").agg(
        F.sum("total_price").alias("revenue"), F.count("*").alias("transactions")
    )
    geo_level = F.lit(["city", "country", "region", "total"])[
        F.bit_count(F.grouping_id())
    ]
    totals = (
        lookup_join(shop_customer_totals, layers.franchises, "franchise_id", "inner")
        .rollup(*geo_columns)
        .agg(
            geo_level.alias("geo_level"),
            total("revenue").alias("revenue"),
            F.sum("transactions").alias("transactions"),
            F.count_distinct("franchise_id").alias("franchises"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return totals.select(
        "geo_level", *geo_columns, "revenue", "transactions", "franchises", "customers"
    )


@job
def franchise_trade_areas(
    spark: SparkSession, source: str, walking_km: float = 1.0
) -> DataFrame:
    """Group shops into trade areas and compute each shop's share of its area's revenue.

    An area is a connected component of the graph linking shops at most ``walking_km`` apart.
    """
    layers = open_layers(spark, source)

    def find_areas() -> DataFrame:
        shop_locations = layers.franchises.select(
            "franchise_id", position("latitude", "longitude")
        ).toDF("id", "position")
        shops = layers.reusable(shop_locations)
        return with_component(
            shops.select("id"), "id", build_proximity_edges(shops, walking_km)
        )

    shop_revenue = layers.sales.groupBy(F.col("franchise_id").alias("id")).agg(
        F.sum("total_price").alias("revenue")
    )
    areas, shop_revenue = run_concurrently(
        spark, [find_areas, lambda: materialize(shop_revenue)]
    )
    area_shops = areas.join(shop_revenue, "id", "left")
    area_totals = area_shops.groupBy("component").agg(
        F.sum("revenue").alias("area_revenue")
    )
    return lookup_join(area_shops, area_totals, "component").select(
        F.col("id").alias("franchise_id"),
        F.col("component").alias("area_id"),
        F.col("size").alias("area_franchises"),
        to_money("revenue").alias("revenue"),
        percent(to_money("revenue"), "area_revenue").alias("area_share_pct"),
    )


@job
def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each country's weekly revenue share by card brand and its week-over-week revenue growth."""
    brand_revenue_aggs = [
        total("revenue", F.col("payment_method") == brand).alias(brand)
        for brand in CARD_BRANDS
    ]
    weekly_revenue = (
        open_layers(spark, source)
        .report(PAYMENT_DAILY)
        .groupBy("country", week_start("sales_date").alias("week_start"))
        .agg(total("revenue").alias("revenue"), *brand_revenue_aggs)
    )
    previous_week_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    top_brand = F.coalesce(
        *[
            F.when(F.col(brand) == F.greatest(*CARD_BRANDS), brand)
            for brand in sorted(CARD_BRANDS)
        ]
    )
    return weekly_revenue.withColumn(
        "previous", F.sum("revenue").over(previous_week_window)
    ).select(
        "country",
        "week_start",
        "revenue",
        *[
            percent(brand, "revenue").alias(f"{brand.lower()}_pct")
            for brand in CARD_BRANDS
        ],
        top_brand.alias("leading_method"),
        growth_percent("revenue", "previous").alias("growth_pct"),
    )


@job
def approx_customer_reach(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct customer counts per country.

    One HyperLogLog sketch is stored per country and day. Merging them with ``hll_union_agg`` gives the estimate for
    any date range without rescanning the sales.
    """
    target = target or new_checkpoint_dir(spark, "reach")
    table = Table(
        spark,
        f"{target}/customer_sketches",
        "A sketch of each country's customers on each day",
        "gold",
    )
    sketches = table.store(
        open_layers(spark, source)
        .sales_with("country")
        .groupBy("country", F.col("txn_date").alias("sales_date"))
        .agg(F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )
    date_window = Window.partitionBy("country").orderBy(F.unix_date("sales_date"))
    period_sketches = {
        "customers_1d": F.col("sketch"),
        "customers_7d": F.hll_union_agg("sketch").over(date_window.rangeBetween(-6, 0)),
        "customers_to_date": F.hll_union_agg("sketch").over(
            date_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name)
        for name, sketch in period_sketches.items()
    ]
    return sketches.select("country", "sales_date", *estimates)


@job
def approx_basket_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 sale amounts per country and card brand, to show the spread that the mean hides."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amounts = F.percentile_approx(
        "total_price", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        open_layers(spark, source)
        .sales_with("country")
        .groupBy("country", "payment_method")
        .agg(
            F.count("*").alias("transactions"),
            *[amounts[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
