"""Feed-level data quality checks for issues that row-level rules cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.amounts import total
from tierflow.functions.times import seconds_between, utc_day
from tierflow.jobs import job
from tierflow.operators.joins import union_all
from tierflow.operators.latest import changed_columns
from tierflow.operators.ordered import with_previous_value
from tierflow.operators.periods import with_age_days
from tierflow.plans import entities
from tierflow.plans.warehouse import open_layers
from tierflow.session import materialize

# A source's first load is a full backfill, so the median needs two normal days to offset that outlier.
_MIN_DAYS_FOR_MEDIAN = 3


@job
def delivery_volume_alerts(
    spark: SparkSession,
    source: str,
    baseline_days: int = 7,
    factor: int = 3,
    least_rows: int = 10,
) -> DataFrame:
    """Compare each source's daily row count with the rolling median of its previous days with data.

    This detects outages, which row-level rules miss because the rows never arrive. A day is ``silent`` if it has no
    rows, and ``low`` or ``high`` if it deviates from the median by more than ``factor`` times. It is ``unjudged`` if
    there is no median yet, the median is below ``least_rows``, or it is the latest day, which may be incomplete.
    """
    layers = open_layers(spark, source)
    group_columns = [
        F.col("_source_table").alias("source_table"),
        utc_day("_ingested_at").alias("arrival_date"),
    ]
    arrivals = union_all(
        layers.raw(entity).select(*group_columns) for entity in entities.all_entities()
    )
    daily_counts = materialize(arrivals.groupBy(*arrivals.columns).count())
    date_spine = (
        with_age_days(daily_counts, "arrival_date")
        .groupBy("source_table")
        .agg(F.sequence(F.min("arrival_date"), F.max("as_of")).alias("days"))
        .select("source_table", F.explode("days").alias("arrival_date"))
    )
    window = Window.partitionBy("source_table").orderBy("arrival_date")
    median = F.percentile("count", 0.5).over(window.rowsBetween(1 - baseline_days, 0))
    medians = daily_counts.withColumn(
        "median", F.when(F.row_number().over(window) >= _MIN_DAYS_FOR_MEDIAN, median)
    )
    latest_median = F.last("median", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(
            (F.col("age_days") == 0) | (F.zeroifnull(baseline) < least_rows), "unjudged"
        )
        .when(row_count == 0, "silent")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        with_age_days(
            date_spine, "arrival_date", as_of=daily_counts.select(F.max("arrival_date"))
        )
        .join(medians, date_spine.columns, "left")
        .withColumns({"row_count": F.zeroifnull("count"), "usual_rows": latest_median})
        .select(*date_spine.columns, row_count, baseline, status.alias("status"))
    )


@job
def suspected_double_charges(
    spark: SparkSession, source: str, within_seconds: int = 60
) -> DataFrame:
    """Find sales that duplicate another sale's franchise, customer, card, product and amount within seconds.

    A POS terminal that retries with a new ID bypasses deduplication by ID. Each suspected duplicate references the
    preceding matching sale. Only the last four card digits are stored, so guests, who have no customer ID, are told
    apart by those digits alone.
    """
    match_columns = [
        "franchise_id",
        "customer_id",
        "payment_method",
        "card_last4",
        "product",
        "quantity",
        "total_price",
    ]
    order_by = ["txn_ts", "transaction_id"]
    card_sales = open_layers(spark, source).sales.filter(F.trim("card_last4") != "")
    charges = card_sales.select(
        F.struct(*match_columns).alias("charge"),
        *order_by,
        F.struct(*order_by).alias("sale"),
    )
    pairs = with_previous_value(charges, "charge", order_by, "sale", "earlier").select(
        "transaction_id",
        F.col("earlier.transaction_id").alias("earlier_transaction_id"),
        "charge.franchise_id",
        "txn_ts",
        "charge.product",
        "charge.total_price",
        seconds_between("earlier.txn_ts", "txn_ts").alias("seconds_apart"),
    )
    return pairs.filter(F.col("seconds_apart") <= within_seconds)


@job
def sale_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Summarize changes between the first and latest version of each sale, by franchise and set of changed columns.

    The clean table keeps no correction history. A franchise that often lowers amounts afterwards should be reviewed.
    """
    sales = entities.transactions()
    compare_columns = [name for name in sales.columns if name not in sales.key]
    versions = open_layers(spark, source).valid(sales).groupBy(*sales.key)
    first_and_latest = versions.agg(
        F.max(
            F.struct(-F.unix_micros("_ingested_at"), "_row_hash", *compare_columns)
        ).alias("before"),
        F.max(F.struct("_ingested_at", "_row_hash", *compare_columns)).alias("after"),
    )
    price_change = F.col("after.total_price") - F.col("before.total_price")
    return (
        first_and_latest.withColumn(
            "changed_columns", changed_columns("before", "after", compare_columns)
        )
        .filter("changed_columns <> ''")
        .groupBy("before.franchise_id", "changed_columns")
        .agg(
            F.count("*").alias("corrected_sales"),
            F.count_if(price_change < 0).alias("lowered_sales"),
            total(price_change).alias("revenue_change"),
        )
    )
