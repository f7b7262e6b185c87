"""Supplier analytics: revenue attribution, ingredient performance and distance to shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.analytics.shops import build_shop_scd2
from tierflow.functions.amounts import fraction, to_money, total
from tierflow.functions.geo import great_circle_km, position
from tierflow.functions.times import DAY, period_start, utc_day
from tierflow.jobs import job
from tierflow.operators.joins import lookup_join
from tierflow.operators.ordered import join_as_of
from tierflow.operators.spatial import find_nearest_sites
from tierflow.plans import entities
from tierflow.plans.reports import UNKNOWN_SUPPLIER_ID, shop_day_totals, shop_totals
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, materialize

# No clean supplier has a blank ingredient, so the empty string is safe to use as a wildcard.
_ANY_INGREDIENT = ""


@job
def supplier_revenue_at_sale_time(spark: SparkSession, source: str) -> DataFrame:
    """Compare revenue attributed to each shop's supplier at the time of sale with attribution to its current one."""
    layers = open_layers(spark, source)
    supplier_history = materialize(build_shop_scd2(layers, "supplier_id"))

    # The exact sale time matters only on days when the shop changed supplier; other days are joined at daily grain.
    change_days = supplier_history.filter("version_no > 1").select(
        "franchise_id", utc_day("valid_from").alias("txn_date")
    )
    sales = lookup_join(
        layers.sales,
        change_days.distinct().withColumn("changed", F.lit(True)),
        change_days.columns,
    )
    as_of_ts = (
        F.when(F.col("changed"), F.col("txn_ts"))
        .otherwise(period_start("txn_ts", DAY))
        .alias("moment")
    )
    shop_revenue = sales.groupBy("franchise_id", as_of_ts).agg(
        F.sum("total_price").alias("revenue")
    )

    point_in_time_revenue = join_as_of(
        shop_revenue, supplier_history, "franchise_id", "moment", ["supplier_id"]
    )
    current_suppliers = supplier_history.filter(F.isnull("valid_to")).select(
        "franchise_id", F.col("supplier_id").alias("current_id")
    )
    shop_supplier_revenue = point_in_time_revenue.groupBy(
        "franchise_id", "supplier_id"
    ).agg(total("revenue").alias("revenue"))
    attributions = lookup_join(
        shop_supplier_revenue, current_suppliers, "franchise_id"
    ).unpivot("revenue", ["supplier_id", "current_id"], "as", "named_id")

    known_suppliers = layers.keys(entities.suppliers()).withColumn(
        "named_id", F.col("supplier_id")
    )
    revenue_at_sale_time, revenue_current = (
        total("revenue", F.col("as") == role) for role in ("supplier_id", "current_id")
    )
    return (
        lookup_join(attributions, known_suppliers, "named_id")
        .groupBy(
            F.coalesce("supplier_id", F.lit(UNKNOWN_SUPPLIER_ID)).alias("supplier_id")
        )
        .agg(
            revenue_at_sale_time.alias("revenue_at_sale_time"),
            revenue_current.alias("revenue_current"),
            to_money(revenue_current - revenue_at_sale_time).alias("revenue_shift"),
        )
    )


@job
def ingredient_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare shops' daily revenue, grouped by main ingredient, with peers of the same size and region."""
    layers = open_layers(spark, source)
    daily_revenue = F.col("avg_daily_revenue").cast("double")
    totals = shop_totals(layers, shop_day_totals(layers))
    shops = materialize(
        totals.select(
            "supplier_ingredient",
            "size",
            "region",
            "revenue",
            daily_revenue.alias("daily"),
        )
    )
    peer_averages = shops.groupBy("size", "region").agg(
        F.avg("daily").alias("peer_daily")
    )
    return (
        lookup_join(shops, peer_averages, ["size", "region"], match_nulls=True)
        .groupBy("supplier_ingredient")
        .agg(
            F.count("*").alias("franchises"),
            total("revenue").alias("revenue"),
            F.avg("daily").alias("mean_daily_revenue"),
            F.stddev_samp("daily").alias("stddev_daily_revenue"),
            F.avg(fraction("daily", "peer_daily")).alias("peer_index"),
        )
    )


@job
def nearest_approved_supplier(spark: SparkSession, source: str) -> DataFrame:
    """Find each shop's nearest approved supplier of its ingredient, or of any ingredient if its supplier is unknown."""
    layers = open_layers(spark, source)
    location = position("latitude", "longitude").alias("position")
    suppliers, shops = run_concurrently(
        spark,
        [
            lambda: layers.reusable(
                layers.suppliers.select(
                    "supplier_id", "ingredient", "approved", location
                )
            ),
            lambda: layers.reusable(
                layers.franchises.select(
                    F.col("franchise_id").alias("id"), "supplier_id", location
                )
            ),
        ],
    )
    shops = lookup_join(
        shops,
        suppliers.withColumnRenamed("position", "supplier_position"),
        "supplier_id",
    )
    nearest_suppliers = find_nearest_sites(
        shops.select(
            "id",
            F.coalesce("ingredient", F.lit(_ANY_INGREDIENT)).alias("group"),
            "position",
        ),
        suppliers.filter("approved = 'Y'").select(
            F.col("supplier_id").alias("id"),
            F.explode(F.array("ingredient", F.lit(_ANY_INGREDIENT))).alias("group"),
            "position",
        ),
    )
    return shops.join(nearest_suppliers, "id", "left").select(
        F.col("id").alias("franchise_id"),
        "supplier_id",
        great_circle_km(F.col("position"), F.col("supplier_position")).alias(
            "current_km"
        ),
        F.col("site_id").alias("nearest_supplier_id"),
        F.col("km").alias("nearest_km"),
    )
