"""Test optimizations for large, skewed data: scan pruning, skew joins and pre-shuffle reduction."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.joins import lookup_join
from tierflow.operators.latest import latest_per_key
from tierflow.operators.ordered import with_previous_value
from tierflow.operators.ranking import with_rank_stats
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.quality.reconciliation import revenue_bridge
from tierflow.sources.batches import process_available_batches
from tierflow.sources.landing import stream_source

ROWS = 120_000


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key, scaling Spark's size thresholds down to match."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(ROWS, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("time")
    )


def assert_no_task_skew(df: DataFrame) -> None:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == ROWS
    assert partition_ids.value_counts().max() < ROWS / 10


def test_lookup_join_splits_hot_key_when_lookup_is_grouped_by_join_key(skewed):
    assert_no_task_skew(lookup_join(skewed, skewed.groupBy("key").count(), "key"))


def test_lookup_join_splits_hot_key_in_micro_batch(spark, skewed, tmp_path, target):
    def process_batch(batch_df: DataFrame, _) -> None:
        assert_no_task_skew(
            lookup_join(batch_df, batch_df.groupBy("key").count(), "key")
        )

    skewed.write.parquet(f"{tmp_path}/events.parquet")
    process_available_batches(
        stream_source(spark, str(tmp_path), "events"), target, "events", process_batch
    )


def test_ranking_avoids_skew_on_tied_rows(skewed):
    assert_no_task_skew(with_rank_stats(skewed, "key"))


def test_previous_value_avoids_skew_on_hot_key(skewed):
    assert_no_task_skew(
        with_previous_value(
            skewed.withColumn("value", F.col("time")), "key", ["time"], "value", "last"
        )
    )


def test_latest_per_key_deduplicates_before_shuffle(skewed, plan_of):
    pre_shuffle_plan = plan_of(latest_per_key(skewed, ["key"], ["time"])).partition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_customer_key_lookup_prunes_columns_and_skips_hashing(spark, sample, plan_of):
    plan = plan_of(Layers(spark, sample).keys(entities.customers()))
    assert (
        "ReadSchema: struct<customerid:bigint,email_address:string,gender:string>"
        in plan
    )
    assert "sha2" not in plan


def test_cleaning_scans_hashes_and_shuffles_sales_once(spark, sample, plan_of):
    plan = plan_of(Layers(spark, sample).sales)
    fragments = [
        "raw_transactions.parquet",
        "sha2(",
        "Exchange hashpartitioning(transaction_id",
    ]
    assert [plan.count(fragment) for fragment in fragments] == [1, 1, 1]


def test_revenue_bridge_scans_and_validates_sales_once(spark, sample, plan_of):
    assert plan_of(revenue_bridge(spark, sample)).count("raw_transactions.parquet") == 1


@pytest.mark.usefixtures("as_if_large")
def test_tables_above_threshold_are_not_broadcast(spark, sample, plan_of):
    assert "Broadcast" not in plan_of(Layers(spark, sample).sales_with("region"))
