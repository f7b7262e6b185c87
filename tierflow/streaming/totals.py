"""Streaming aggregations. Each batch reads only the date and ID-block partitions that its rows belong to."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.amounts import to_money, percent
from tierflow.functions.times import DAY, HOUR, period_start, add_duration, utc_day
from tierflow.jobs import job
from tierflow.operators import conform
from tierflow.operators.joins import lookup_join
from tierflow.operators.sessions import merge_sessions
from tierflow.plans import entities
from tierflow.plans.warehouse import open_layers
from tierflow.session import materialize, new_checkpoint_dir
from tierflow.sources.merge import (
    merge_running_totals,
    apply_upsert,
    in_partitions,
    merge,
    preview_upsert,
)
from tierflow.sources.tables import Batch, Table, partition_by_value
from tierflow.streaming.sales import (
    process_checked_sales,
    first_sightings,
    sales_lookup_table,
)


def _gross_measures() -> list[Column]:
    return [
        F.lit(1).cast("bigint").alias("sale_rows"),
        F.col("quantity").cast("bigint").alias("items_sold"),
        to_money("total_price").alias("gross_amount"),
    ]


def _signed_measures(sales_df: DataFrame, sign: int) -> DataFrame:
    return sales_df.select(
        "franchise_id",
        F.col("txn_date").alias("sales_date"),
        to_money(F.col("total_price") * sign).alias("revenue"),
        F.lit(sign).cast("bigint").alias("transactions"),
        (F.col("quantity") * sign).cast("bigint").alias("items_sold"),
    )


@job
def stream_franchise_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain daily totals per franchise, retracting the previous version of a sale when it is corrected."""
    target = target or new_checkpoint_dir(spark, "daily")
    comment = "Running totals per shop and day"
    totals_table = Table(
        spark,
        f"{target}/live_franchise_daily",
        comment,
        "gold",
        [partition_by_value("sales_date")],
    )
    state_table = sales_lookup_table(
        spark,
        f"{target}/counted_sales",
        "The version of each sale that the totals include",
    )
    entity = entities.transactions()
    columns = [
        *entity.key,
        *entity.sequence,
        "franchise_id",
        "txn_date",
        "quantity",
        "total_price",
    ]

    def process_batch(checked_df: DataFrame, batch: Batch) -> None:
        latest_df = conform.current(
            checked_df.filter("_is_valid").select(*columns), entity
        )
        latest_df = materialize(latest_df.withColumn("_row_hash", F.unhex("_row_hash")))
        changes_df = materialize(
            preview_upsert(state_table, latest_df, entity.key, entity.sequence).filter(
                "_effect <> 'ignored'"
            )
        )
        replaced_df = changes_df.filter("_effect = 'replaced'").select("_stored.*")
        # Write the totals first: until this batch is committed to `state_table`, a retry computes the same changes.
        deltas_df = _signed_measures(changes_df, +1).union(
            _signed_measures(replaced_df, -1)
        )
        merge_running_totals(
            totals_table, deltas_df, ["franchise_id", "sales_date"], batch
        )
        apply_upsert(state_table, changes_df, entity.key, batch)

    process_checked_sales(open_layers(spark, source), target, "daily", process_batch)
    return totals_table.read()


@job
def stream_hourly_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain gross sales by transaction hour and region, counting each distinct version of a sale once."""
    target = target or new_checkpoint_dir(spark, "hourly")
    totals_table = Table(
        spark,
        f"{target}/hourly_sales",
        "Gross takings per hour of sale and region",
        "gold",
    )
    seen_table = sales_lookup_table(
        spark, f"{target}/hourly_sales_seen", "The rows that the hourly takings include"
    )
    layers = open_layers(spark, source)
    regions_df = layers.reusable(layers.franchises.select("franchise_id", "region"))
    columns = [
        "transaction_id",
        "_row_hash",
        "franchise_id",
        "txn_ts",
        "quantity",
        "total_price",
    ]

    def process_batch(checked_df: DataFrame, batch: Batch) -> None:
        with first_sightings(
            seen_table, checked_df.filter("_is_valid").select(*columns), batch
        ) as new_df:
            hour = period_start("txn_ts", HOUR).alias("window_start")
            deltas_df = lookup_join(new_df, regions_df, "franchise_id").select(
                hour, "region", *_gross_measures()
            )
            merge_running_totals(
                totals_table, deltas_df, ["window_start", "region"], batch
            )

    process_checked_sales(layers, target, "hourly", process_batch)
    return totals_table.read()


@job
def stream_reject_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window_hours: int = 6,
    least_rows: int = 20,
    alert_pct: int = 25,
) -> DataFrame:
    """Track the rejection rate over ingestion-time windows that slide hourly, flagging those above the threshold."""
    target = target or new_checkpoint_dir(spark, "alerts")
    table = Table(
        spark,
        f"{target}/reject_alerts",
        "Rejected sales per sliding window of arrival",
        "gold",
    )
    keys = ["window_start", "window_end"]

    def aggregate_windows(windows_df: DataFrame) -> DataFrame:
        row_count = F.sum("row_count")
        rejected_count = F.sum("rejected_rows")
        return windows_df.groupBy(*keys).agg(
            row_count.alias("row_count"),
            rejected_count.alias("rejected_rows"),
            percent(rejected_count, row_count).alias("rejected_pct"),
            (
                (row_count >= least_rows)
                & (rejected_count * 100 > row_count * alert_pct)
            ).alias("alert"),
        )

    def process_batch(checked_df: DataFrame, batch: Batch) -> None:
        hourly_df = checked_df.groupBy(
            period_start("_ingested_at", HOUR).alias("hour")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("_is_valid")).alias("rejected_rows"),
        )
        expanded_df = hourly_df.withColumn(
            "window", F.window("hour", f"{window_hours} hours", "1 hour")
        )
        windows_df = expanded_df.select(
            "window.start", "window.end", "row_count", "rejected_rows"
        )
        merge(
            table,
            windows_df.toDF(*keys, "row_count", "rejected_rows"),
            keys,
            aggregate_windows,
            batch,
        )

    process_checked_sales(open_layers(spark, source), target, "alerts", process_batch)
    return table.read()


@job
def stream_customer_visits(
    spark: SparkSession, source: str, target: str | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize sales into visits per customer and franchise; a late-arriving sale may merge two visits."""
    target = target or new_checkpoint_dir(spark, "visits")
    comment = "Sales joined into visits of a customer to a shop"
    visits_table = Table(
        spark,
        f"{target}/customer_visits",
        comment,
        "gold",
        [partition_by_value("_day")],
    )
    seen_table = sales_lookup_table(
        spark, f"{target}/customer_visits_seen", "The rows that the visits include"
    )
    keys = ["customer_id", "franchise_id"]
    gap = timedelta(minutes=gap_minutes)
    columns = [
        "transaction_id",
        "_row_hash",
        *keys,
        "txn_ts",
        "quantity",
        "total_price",
    ]

    def merge_visits(visits_df: DataFrame) -> DataFrame:
        # Visits are partitioned by start date. The rare visit longer than a day goes to the null partition.
        day = F.when(
            F.col("visit_end") <= add_duration("visit_start", DAY),
            utc_day("visit_start"),
        )
        return merge_sessions(
            visits_df.drop("_day"), keys, "visit_start", "visit_end", gap
        ).withColumn("_day", day)

    def process_batch(checked_df: DataFrame, batch: Batch) -> None:
        customer_sales_df = checked_df.filter(
            "_is_valid AND customer_id IS NOT NULL"
        ).select(*columns)
        with first_sightings(seen_table, customer_sales_df, batch) as new_df:
            scan_dates = F.sequence(
                utc_day(add_duration("txn_ts", -gap - DAY)),
                utc_day(add_duration("txn_ts", gap)),
            )
            partition_filter = in_partitions(
                "_day", new_df.select(F.explode(scan_dates))
            ) | F.isnull("_day")
            visit_bounds = [
                F.col("txn_ts").alias("visit_start"),
                F.col("txn_ts").alias("visit_end"),
            ]
            visits_df = new_df.select(*keys, *visit_bounds, *_gross_measures())
            merge(
                visits_table,
                visits_df,
                keys,
                merge_visits,
                batch,
                among=partition_filter,
                identity=[*keys, "visit_start"],
            )

    process_checked_sales(open_layers(spark, source), target, "visits", process_batch)
    return visits_table.read().drop("_day")
