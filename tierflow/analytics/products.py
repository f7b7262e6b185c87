"""Product analytics: top sellers, pricing, market basket analysis and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.amounts import to_money, percent, total
from tierflow.jobs import job
from tierflow.operators.cooccurrence import find_frequent_pairs
from tierflow.operators.joins import lookup_join
from tierflow.operators.latest import top_n_per_key
from tierflow.plans.warehouse import open_layers
from tierflow.session import materialize


@job
def franchise_top_products(
    spark: SparkSession, source: str, count: int = 3
) -> DataFrame:
    """Return each shop's top products by revenue with their share of shop revenue, breaking ties by name."""
    product_sales = materialize(
        open_layers(spark, source)
        .sales.groupBy("franchise_id", "product")
        .agg(
            total("total_price").alias("revenue"), F.sum("quantity").alias("units_sold")
        )
    )
    shop_revenue = product_sales.groupBy("franchise_id").agg(
        F.sum("revenue").alias("takings")
    )
    top_products = top_n_per_key(
        product_sales, ["franchise_id"], [F.desc("revenue"), "product"], count
    )
    return top_products.join(shop_revenue, "franchise_id").select(
        "franchise_id",
        "position",
        "product",
        "revenue",
        "units_sold",
        percent("revenue", "takings").alias("share_pct"),
    )


@job
def list_price_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue lost per product and region by selling below list price, the highest price in any region."""
    sales_by_price = (
        open_layers(spark, source)
        .sales_with("region")
        .groupBy("product", "region", "unit_price")
        .agg(
            F.count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
        )
    )
    # Only a region's own highest price can be the list price, so one row per region is all the window needs.
    region_totals = (
        sales_by_price.groupBy("product", "region")
        .agg(
            F.sum("units").alias("units_sold"),
            total("revenue").alias("revenue"),
            F.sum("sales").alias("sales"),
            F.max(F.struct("unit_price", "sales")).alias("dearest"),
        )
        .withColumn(
            "list_price",
            F.max("dearest.unit_price").over(Window.partitionBy("product")),
        )
    )
    sales_at_list_price = F.when(
        F.col("dearest.unit_price") == F.col("list_price"), F.col("dearest.sales")
    ).otherwise(0)
    potential_revenue = F.col("units_sold") * F.col("list_price")
    gap = to_money(potential_revenue - F.col("revenue"))
    return region_totals.select(
        "product",
        "region",
        "list_price",
        "units_sold",
        "revenue",
        (F.col("sales") - sales_at_list_price).alias("discounted_sales"),
        gap.alias("price_gap"),
        percent(gap, potential_revenue).alias("gap_pct"),
    )


@job
def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs frequently bought in the same basket (customer, shop and day).

    A lift above 1 means the pair co-occurs more often than expected by chance.
    """
    sales = open_layers(spark, source).sales.dropna(subset="customer_id")
    pairs = find_frequent_pairs(
        sales, ["customer_id", "franchise_id", "txn_date"], "product"
    )
    return pairs.withColumnsRenamed(
        {"a": "product_a", "b": "product_b", "together": "pair_baskets"}
    )


@job
def product_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """List the product names that differ from a more common one only in case or whitespace.

    The reports treat each spelling as a separate product, so this shows the revenue missing from the canonical name.
    """
    spellings = materialize(
        open_layers(spark, source)
        .sales.groupBy("product")
        .agg(F.count("*").alias("transactions"), total("total_price").alias("revenue"))
        .withColumn("letters", F.lower(F.regexp_replace("product", r"[\s\p{Z}]", "")))
    )
    most_frequent = top_n_per_key(
        spellings, ["letters"], [F.desc("transactions"), "product"]
    )
    canonical_names = most_frequent.selectExpr(
        "letters", "product AS usual_spelling", "transactions AS usual_transactions"
    )
    variants = lookup_join(spellings, canonical_names, "letters", "inner").filter(
        "product <> usual_spelling"
    )
    return variants.select(
        "product", "usual_spelling", "transactions", "revenue", "usual_transactions"
    )
