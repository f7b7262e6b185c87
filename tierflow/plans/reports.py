"""The eight published reports: six on sales and two on data quality.

Clean sales have one row per transaction ID, so the row count equals the number of distinct transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.amounts import average, growth_percent, to_money, percent, total
from tierflow.operators.conform import QUARANTINE, WARNING
from tierflow.operators.joins import lookup_join, union_all
from tierflow.operators.periods import period_total, with_age_days
from tierflow.operators.ranking import top_bottom_band, with_rank_stats
from tierflow.operators.rules import Rule
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.plans.publishing import Report
from tierflow.session import create_literal_df, materialize

MOMENTUM_DAYS = 7
BAND_SIZE = 10
UNKNOWN_SUPPLIER_ID = -1
UNKNOWN_SUPPLIER_NAME = "Unknown supplier"
SHOP_ATTRIBUTES = ("franchise_name", "city", "country", "region", "size", "supplier_id")

_SHOP_DAY_MEASURES = ("revenue", "transactions", "items_sold", "customers")


def _sales_date() -> Column:
    return F.col("txn_date").alias("sales_date")


def _momentum_measures() -> list[Column]:
    return [
        period_total("revenue", MOMENTUM_DAYS).alias("revenue_last_7d"),
        period_total("revenue", MOMENTUM_DAYS, periods_back=1).alias("revenue_prev_7d"),
    ]


def _aggregate_shop_days(layers: Layers) -> DataFrame:
    return layers.sales.groupBy("franchise_id", _sales_date()).agg(
        total("total_price").alias("revenue"),
        F.count("*").alias("transactions"),
        F.sum("quantity").alias("items_sold"),
        layers.distinct_in_sales("customer_id", ["franchise_id", "txn_date"]).alias(
            "customers"
        ),
    )


def shop_day_totals(layers: Layers) -> DataFrame:
    """Return revenue, transactions, items sold and distinct customers per franchise and day."""
    return layers.part_of(
        FRANCHISE_DAILY,
        ["franchise_id", "sales_date", *_SHOP_DAY_MEASURES],
        _aggregate_shop_days,
    )


def with_shop_attributes(layers: Layers, daily_df: DataFrame) -> DataFrame:
    """Add current franchise attributes and the average basket to daily totals, avoiding a join on individual sales."""
    avg_basket = average("revenue", "transactions").alias("avg_basket")
    enriched_df = lookup_join(daily_df, layers.franchises, "franchise_id", "inner")
    return enriched_df.select(
        "franchise_id", "sales_date", *SHOP_ATTRIBUTES, *_SHOP_DAY_MEASURES, avg_basket
    )


def shop_days(layers: Layers) -> DataFrame:
    """Aggregate sales by franchise and day."""
    return with_shop_attributes(layers, _aggregate_shop_days(layers))


def shop_totals(layers: Layers, daily_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``daily_df`` into all-time totals per franchise, and add franchise and supplier attributes."""
    totals_df = daily_df.groupBy("franchise_id").agg(
        total("revenue").alias("revenue"),
        average(F.sum("revenue"), F.count("*")).alias("avg_daily_revenue"),
        *extra_aggs,
    )
    suppliers_df = layers.suppliers.select(
        "supplier_id", "supplier_name", F.col("ingredient").alias("supplier_ingredient")
    )
    return totals_df.join(
        lookup_join(layers.franchises, suppliers_df, "supplier_id"), "franchise_id"
    )


def shop_league(layers: Layers) -> DataFrame:
    """Rank franchises by revenue, excluding those without sales."""
    franchise_totals_df = shop_totals(
        layers,
        with_age_days(
            layers.reusable(shop_day_totals(layers).drop("customers")), "sales_date"
        ),
        F.sum("transactions").alias("transactions"),
        F.sum("items_sold").alias("items_sold"),
        F.max("as_of").alias("as_of"),
        *_momentum_measures(),
    )
    return with_rank_stats(materialize(franchise_totals_df), "revenue").select(
        "franchise_id",
        "franchise_name",
        "city",
        "district",
        "country",
        "region",
        "size",
        "supplier_id",
        F.coalesce("supplier_name", F.lit(UNKNOWN_SUPPLIER_NAME)).alias(
            "supplier_name"
        ),
        "supplier_ingredient",
        F.isnotnull("supplier_name").alias("supplier_known"),
        "revenue",
        "transactions",
        "items_sold",
        average("revenue", "transactions").alias("avg_basket"),
        "avg_daily_revenue",
        "revenue_last_7d",
        "revenue_prev_7d",
        growth_percent("revenue_last_7d", "revenue_prev_7d").alias("growth_pct"),
        F.col("rank").cast("int").alias("revenue_rank"),
        top_bottom_band(BAND_SIZE).alias("performance_band"),
        "as_of",
    )


def product_days(layers: Layers) -> DataFrame:
    """Aggregate sales by product, day and region. ``_top_price`` lets the product ranking avoid a full sales scan."""
    grouped_sales = layers.sales_with("region").groupBy(
        "product", _sales_date(), "region"
    )
    return grouped_sales.agg(
        F.sum("quantity").alias("units_sold"),
        total("total_price").alias("revenue"),
        F.count("*").alias("transactions"),
        F.max("unit_price").alias("_top_price"),
    )


def product_league(layers: Layers) -> DataFrame:
    """Rank products by revenue. Ties for the best region are broken alphabetically, with nulls last."""
    sum_columns = ["units_sold", "revenue", "transactions"]
    region_totals_df = (
        with_age_days(layers.reusable(layers.report(PRODUCT_DAILY)), "sales_date")
        .groupBy("product", "region")
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            *_momentum_measures(),
            F.max("_top_price").alias("price"),
        )
    )
    product_totals_df = region_totals_df.groupBy("product").agg(
        *[
            F.sum(name).alias(name)
            for name in (*sum_columns, "revenue_last_7d", "revenue_prev_7d")
        ],
        F.max("price").alias("list_price"),
        F.min_by(
            "region", F.struct(-F.col("revenue"), F.isnull("region"), "region")
        ).alias("best_region"),
    )
    return with_rank_stats(
        materialize(product_totals_df.withColumn("revenue", to_money("revenue"))),
        "revenue",
    ).select(
        "product",
        "list_price",
        *sum_columns,
        percent("revenue", "sum_total").alias("revenue_share_pct"),
        F.col("rank").cast("int").alias("revenue_rank"),
        growth_percent("revenue_last_7d", "revenue_prev_7d").alias("growth_pct"),
        "best_region",
    )


def payment_days(layers: Layers) -> DataFrame:
    """Aggregate sales by day, franchise country and card brand."""
    grouped_sales = layers.sales_with("country", "region").groupBy(
        _sales_date(), "country", "payment_method", "region"
    )
    return grouped_sales.agg(
        F.count("*").alias("transactions"), total("total_price").alias("revenue")
    )


def supplier_totals(layers: Layers) -> DataFrame:
    """Aggregate revenue by supplier.

    Franchises without a clean supplier are grouped under a null key, which cannot collide with a real supplier ID.
    """
    totals_df = (
        shop_totals(layers, shop_day_totals(layers))
        .groupBy(
            F.when(F.isnotnull("supplier_name"), F.col("supplier_id")).alias(
                "supplier_id"
            )
        )
        .agg(
            F.count("*").alias("shops"),
            F.sum("revenue").alias("revenue"),
            F.sum("avg_daily_revenue").alias("daily"),
        )
    )
    return layers.suppliers.join(totals_df, "supplier_id", "full").select(
        F.coalesce("supplier_id", F.lit(UNKNOWN_SUPPLIER_ID)).alias("supplier_id"),
        F.coalesce("supplier_name", F.lit(UNKNOWN_SUPPLIER_NAME)).alias(
            "supplier_name"
        ),
        "ingredient",
        "continent",
        "approved",
        F.zeroifnull("shops").alias("franchises_supplied"),
        to_money("revenue").alias("revenue"),
        average("revenue", "shops").alias("avg_revenue_per_franchise"),
        average("daily", "shops").alias("avg_daily_revenue_per_franchise"),
    )


def rule_failures(layers: Layers) -> DataFrame:
    """Count failures per rule, covering the full quarantine history and warnings on current clean rows."""
    failure_dfs = [
        layers.quarantine().select("entity", "dq_failed_rules", F.lit(QUARANTINE))
    ]
    failure_dfs += [
        layers.clean(entity).select(F.lit(entity.name), "_dq_warnings", F.lit(WARNING))
        for entity in layers.entities
        if entity.warnings
    ]
    return (
        union_all(df.toDF("entity", "rules", "severity") for df in failure_dfs)
        .withColumn("rule", F.explode("rules"))
        .groupBy("entity", "rule", "severity")
        .agg(F.count("*").alias("failed_records"))
    )


def layer_counts(layers: Layers) -> DataFrame:
    """Count rows per entity and layer. Rows that are neither clean nor quarantined are duplicates or superseded."""
    # Union in all entity names so that empty entities still appear in the output.
    entity_names_df = create_literal_df(
        layers.spark, [{"entity": e.name} for e in layers.entities], "entity string"
    )
    raw, clean, quarantined, warned = (
        F.zeroifnull(F.sum(name)) for name in ("raw", "clean", "quarantined", "warned")
    )
    return (
        layers.per_entity(layers.row_counts)
        .unionByName(entity_names_df, allowMissingColumns=True)
        .groupBy("entity")
        .agg(
            raw.alias("bronze_records"),
            clean.alias("silver_records"),
            quarantined.alias("quarantined_records"),
            (raw - clean - quarantined).alias("duplicates_removed"),
            warned.alias("warned_records"),
            percent(quarantined, raw).alias("quarantine_pct"),
        )
    )


FRANCHISE_DAILY = Report(
    "franchise_daily",
    "What each shop took on each day, from how many sales and customers",
    shop_days,
    abort=[Rule("pk_not_null", "franchise_id IS NOT NULL AND sales_date IS NOT NULL")],
    monitor=[Rule("non_negative_revenue", "revenue >= 0")],
)
FRANCHISE_PERFORMANCE = Report(
    "franchise_performance",
    "Shops ranked by revenue, with their band, weekly growth and supplier",
    shop_league,
    abort=[Rule("pk_not_null", "franchise_id IS NOT NULL")],
)
PRODUCT_DAILY = Report(
    "product_daily", "What each product sold on each day in each region", product_days
)
PRODUCT_PERFORMANCE = Report(
    "product_performance",
    "Products ranked by revenue, with their share, weekly growth and best region",
    product_league,
)
PAYMENT_DAILY = Report(
    "payment_daily",
    "What was paid with each card brand on each day in each country",
    payment_days,
    monitor=[Rule("known_method", f"payment_method IN {entities.CARD_BRANDS}")],
)
SUPPLIER_PERFORMANCE = Report(
    "supplier_performance",
    "The shops that each supplier serves and what they take",
    supplier_totals,
)
DQ_RULES = Report(
    "dq_rules", "How many records fail each rule or carry each warning", rule_failures
)
DQ_ENTITIES = Report(
    "dq_entities",
    "Where the delivered rows of each entity ended up",
    layer_counts,
    monitor=[Rule("reconciles", "duplicates_removed >= 0")],
)

# Each row of a daily report depends only on that day's sales and the franchise dimension.
DAILY_REPORTS = (FRANCHISE_DAILY, PRODUCT_DAILY, PAYMENT_DAILY)
DOWNSTREAM_REPORTS = {
    FRANCHISE_DAILY.name: (FRANCHISE_PERFORMANCE, SUPPLIER_PERFORMANCE),
    PRODUCT_DAILY.name: (PRODUCT_PERFORMANCE,),
}
QUALITY_REPORTS = (DQ_RULES, DQ_ENTITIES)
ALL_REPORTS = (
    *DAILY_REPORTS,
    *(report for downstream in DOWNSTREAM_REPORTS.values() for report in downstream),
    *QUALITY_REPORTS,
)
