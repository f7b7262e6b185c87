"""Shop history and performance over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.amounts import fraction, growth_percent, to_money, total
from tierflow.jobs import job
from tierflow.operators.graphs import page_rank
from tierflow.operators.latest import latest_per_key
from tierflow.operators.ordered import build_validity_periods, with_previous_value
from tierflow.operators.periods import with_age_days
from tierflow.operators.ranking import with_rank_stats
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.plans.reports import MOMENTUM_DAYS, shop_day_totals
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, materialize, new_checkpoint_dir
from tierflow.sources.tables import Table


def build_shop_scd2(layers: Layers, *tracked_columns: str) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_columns``, using one version per shop and ingestion time."""
    shop_entity = entities.franchises().without_warnings
    versions = latest_per_key(
        layers.valid(shop_entity), ["franchise_id", "_ingested_at"], ["_row_hash"]
    )
    return build_validity_periods(
        versions, "franchise_id", "_ingested_at", tracked_columns
    )


def _daily_revenue(layers: Layers) -> DataFrame:
    return shop_day_totals(layers).select("franchise_id", "sales_date", "revenue")


@job
def franchise_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of shop name, country, size and supplier, which the clean table overwrites."""
    target = target or new_checkpoint_dir(spark, "history")
    table = Table(
        spark,
        f"{target}/franchise_history",
        "Validity periods of each shop's main attributes",
        "silver",
    )
    return table.store(
        build_shop_scd2(
            open_layers(spark, source),
            "franchise_name",
            "country",
            "size",
            "supplier_id",
        )
    )


@job
def franchise_league_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Backfill each shop's revenue, growth and rank as of every date on which any shop had sales."""
    layers = open_layers(spark, source)
    daily_revenue = layers.reusable(_daily_revenue(layers)).withColumnRenamed(
        "sales_date", "as_of"
    )
    # The date array, like each shop's window below, is bounded by the number of days rather than the number of sales.
    sales_dates = daily_revenue.select(F.collect_set("as_of")).scalar()
    date_spine = (
        daily_revenue.groupBy("franchise_id")
        .agg(F.min("as_of").alias("opened"))
        .withColumn("calendar", sales_dates)
        .select("franchise_id", "opened", F.explode("calendar").alias("as_of"))
        .filter("as_of >= opened")
    )
    gap_filled = (
        daily_revenue.unionByName(date_spine, allowMissingColumns=True)
        .repartition("franchise_id")
        .groupBy("franchise_id", "as_of")
        .agg(total("revenue").alias("taken"))
    )
    date_window = Window.partitionBy("franchise_id").orderBy(F.unix_date("as_of"))
    frames = {
        "revenue": date_window.rowsBetween(Window.unboundedPreceding, 0),
        "revenue_last_7d": date_window.rangeBetween(1 - MOMENTUM_DAYS, 0),
        "revenue_prev_7d": date_window.rangeBetween(
            1 - 2 * MOMENTUM_DAYS, -MOMENTUM_DAYS
        ),
    }
    sums = [
        to_money(F.sum("taken").over(frame)).alias(name)
        for name, frame in frames.items()
    ]
    rankings = with_rank_stats(
        materialize(gap_filled.select("as_of", "franchise_id", *sums)),
        "revenue",
        within=["as_of"],
    )
    return rankings.select(
        "as_of",
        "franchise_id",
        *frames,
        growth_percent("revenue_last_7d", "revenue_prev_7d").alias("growth_pct"),
        F.col("rank").cast("int").alias("revenue_rank"),
    )


@job
def franchise_trading_gaps(
    spark: SparkSession, source: str, least_days: int = 3
) -> DataFrame:
    """Find shops with past or ongoing sales gaps, or no sales at all, which rankings by daily average do not show."""
    layers = open_layers(spark, source)
    trading_days = materialize(
        layers.sales.select("franchise_id", "txn_date").distinct()
    )
    next_day = F.lead("txn_date").over(
        Window.partitionBy("franchise_id").orderBy("txn_date")
    )
    gap_end = F.coalesce(F.date_sub("next_day", 1), "as_of")
    gaps = (
        with_age_days(trading_days, "txn_date")
        .withColumn("next_day", next_day)
        .select(
            "franchise_id",
            F.date_add("txn_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            F.datediff(gap_end, "txn_date").alias("gap_days"),
            F.when(F.isnull("next_day"), "silent").otherwise("resumed").alias("status"),
        )
        .filter(F.col("gap_days") >= least_days)
    )
    shops_without_sales = layers.keys(entities.franchises()).join(
        trading_days, "franchise_id", "left_anti"
    )
    return gaps.unionByName(
        shops_without_sales.withColumn("status", F.lit("never")),
        allowMissingColumns=True,
    )


@job
def daily_revenue_anomalies(
    spark: SparkSession, source: str, deviations: int = 5, least_days: int = 7
) -> DataFrame:
    """Flag outliers in each shop's daily revenue using the median absolute deviation (MAD).

    Medians are used because the outliers would distort a mean. Each shop has at most one row per calendar day.
    """
    shop_window = Window.partitionBy("franchise_id")

    def lower_median(column: str) -> Column:
        ordered_window = shop_window.orderBy(column)
        is_median_row = F.row_number().over(ordered_window) == F.ceil(
            F.count("*").over(shop_window) / 2
        )
        return F.max(F.when(is_median_row, F.col(column))).over(shop_window)

    difference = F.col("revenue") - F.col("median_revenue")
    mad = F.col("median_deviation")
    return (
        _daily_revenue(open_layers(spark, source))
        .withColumns(
            {
                "days": F.count("*").over(shop_window),
                "median_revenue": lower_median("revenue"),
            }
        )
        .withColumn("deviation", to_money(F.abs(difference)))
        .withColumn("median_deviation", lower_median("deviation"))
        .filter(
            (F.col("days") >= least_days)
            & (mad > 0)
            & (F.col("deviation") > mad * deviations)
        )
        .withColumn("score", fraction(difference, mad))
        .drop("days", "deviation")
    )


@job
def franchise_draw_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score shops by PageRank over the graph of customer transitions between shops.

    A shop scores high when it attracts customers from shops that themselves attract many.
    """
    layers = open_layers(spark, source)
    order_columns = ["txn_ts", "transaction_id"]

    def count_transitions() -> DataFrame:
        sales = layers.sales.dropna(subset="customer_id").select(
            "customer_id", *order_columns, "franchise_id"
        )
        transitions = with_previous_value(
            sales, "customer_id", order_columns, "franchise_id", "origin"
        ).filter("origin <> franchise_id")
        return materialize(
            transitions.groupBy("origin", "franchise_id")
            .count()
            .toDF("origin", "target", "weight")
        )

    edges, shops = run_concurrently(
        spark,
        [
            count_transitions,
            lambda: layers.reusable(layers.keys(entities.franchises())),
        ],
    )
    scores = page_rank(shops.toDF("node"), edges)
    for endpoint, name in (("target", "moves_in"), ("origin", "moves_out")):
        scores = scores.join(
            edges.groupBy(F.col(endpoint).alias("node")).agg(
                F.sum("weight").alias(name)
            ),
            "node",
            "left",
        )
    return scores.fillna(0, ["moves_in", "moves_out"]).select(
        F.col("node").alias("franchise_id"),
        "moves_in",
        "moves_out",
        F.col("score").alias("draw_score"),
    )
