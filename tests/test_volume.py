"""Data volume tests: full rows are shuffled at most once, task sizes are bounded and storage is compact."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import values
from tests.landing import customer, make_parent_rows, sale, shipment, shop
from tests.stopping import Stopped, stopping_after
from tierflow.operators import repeats, sizing
from tierflow.plans import entities, reports
from tierflow.plans.erasure import erase
from tierflow.plans.layers import Layers
from tierflow.plans.refresh import load_sources, release_quarantined_rows
from tierflow.plans.upkeep import reprocess_entity
from tierflow.plans.warehouse import Warehouse
from tierflow.quality import profiles
from tierflow.quality.reconciliation import raw_row_fates
from tierflow.quality.replay import quarantine_replay
from tierflow.sources import merge
from tierflow.sources.merge import upsert
from tierflow.sources.tables import Table, partition_by_id_block, partition_by_value
from tierflow.streaming.sales import stream_drop_resends

# One range shuffle of the rows, plus the global aggregate that finds the oldest row, which the plan lists twice.
INCREMENTAL_LOAD_SHUFFLES = ["range", "Single", "Single"]


@pytest.fixture
def events(spark, target) -> Table:
    return Table(
        spark,
        f"{target}/events",
        partitions=[partition_by_value("day"), partition_by_id_block("id")],
    )


def test_sales_are_validated_as_of_arrival_without_shuffle(
    spark, landing, configure, shuffles_into
):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    too_many_to_broadcast = [customer(customer_id) for customer_id in range(3, 6000)]
    early_sale = sale(1, "2024-04-03", customerid=2)
    orphan_sale = sale(4, customerid=-1)
    on_time_sales = sale(2, "2024-04-05", customerid=2), sale(3, customerid=None)
    source = landing.deliver(
        *make_parent_rows(),
        *too_many_to_broadcast,
        customer(2, "2024-04-05"),
        early_sale,
        *on_time_sales,
        orphan_sale,
    )
    assert values(quarantine_replay(spark, source), "transaction_id", "is_current") == [
        (1, True)
    ]
    assert shuffles_into("checked_transactions/rows/_load=v000000000001") == []


def test_task_count_scales_with_rows_and_hot_key_is_pre_aggregated(
    spark, events, monkeypatch, shuffles_into
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    assert [
        sizing.estimate_shuffle(spark.range(row_count), ["id"])
        for row_count in (0, 950)
    ] == [(1, False), (10, False)]
    upsert(
        events,
        spark.range(503).selectExpr("greatest(id, 500) AS id", "id AS n", "1 AS day"),
        ["id"],
        ["n"],
    )
    assert values(events.read(), "id", "n") == [(500, 500), (501, 501), (502, 502)]
    assert shuffles_into("events/rows") == ["range", "hash"]


def load_warehouse(spark, source: str, target: str, *extra_entities) -> Warehouse:
    warehouse = Warehouse(spark, target, [*entities.all_entities(), *extra_entities])
    warehouse.make_current()
    load_sources(warehouse, Layers(spark, source))
    return warehouse


def test_row_lineage_shuffles_validation_results_and_latest_records_once_each(
    spark, landing, target, configure, plan_of
):
    load_warehouse(
        spark,
        landing.deliver(
            *make_parent_rows(), sale(1, "2024-04-03"), sale(1), sale(1), sale(None)
        ),
        target,
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lineage = raw_row_fates(spark, target).filter("entity = 'transactions'")
    assert len(re.findall("Exchange", plan_of(lineage))) == 2
    expected = [(None, "quarantined", 1), (1, "current", 2), (1, "resent", 1)]
    assert values(lineage, "record_id", "fate", "copies") == expected


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    """Lower the rows-per-task target so that even small inputs span several tasks."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)


@pytest.mark.usefixtures("tiny_tasks")
def test_reprocessing_shuffles_sales_once(spark, landing, target, shuffles_into):
    cash_sale = sale(2, paymentmethod="cash")
    warehouse = load_warehouse(
        spark,
        landing.deliver(*make_parent_rows(), sale(1), cash_sale, cash_sale),
        target,
    )
    warehouse.adopt_rule(
        "transactions", "payment_method_valid", "payment_method = 'CASH'"
    )
    assert values(
        reprocess_entity(warehouse, "transactions").sales, "transaction_id"
    ) == [2]
    assert shuffles_into("clean_transactions/rows") == ["range"]


def test_erasing_many_ids_does_not_shuffle_sales(
    spark, landing, target, configure, shuffles_into
):
    erased_ids = [-(2**63), -1, 63, 64, 2**63 - 1]
    retained_ids = [-65, -2, 0, 62, 2**63 - 2]
    sales = [
        sale(transaction_id, customerid=customer_id)
        for transaction_id, customer_id in enumerate(erased_ids + retained_ids)
    ]
    warehouse = load_warehouse(
        spark,
        landing.deliver(
            *make_parent_rows(), *map(customer, erased_ids + retained_ids), *sales
        ),
        target,
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "32k")
    warehouse = erase(
        warehouse,
        spark.range(65, 50_000).union(
            spark.sql(f"SELECT explode(array{tuple(erased_ids)})")
        ),
    )
    assert values(warehouse.customers, "customer_id") == sorted([1, *retained_ids])
    raw_sales = warehouse.raw(entities.transactions())
    assert (
        values(warehouse.sales, "customer_id")
        == values(raw_sales, "customerid")
        == [None] * len(erased_ids) + retained_ids
    )
    assert [
        shuffles_into(f"{layer}_transactions/rows")
        for layer in ("raw", "checked", "clean")
    ] == [[], [], []]


def test_added_entity_uses_less_storage_than_hex_encoded_hashes(spark, landing, target):
    row_count = 5000
    added_entity = entities.shipments()
    warehouse = load_warehouse(
        spark,
        landing.deliver(*make_parent_rows(), *map(shipment, range(row_count))),
        target,
        added_entity,
    )
    for table in (
        warehouse.silver.verdicts(added_entity),
        warehouse.silver.table(added_entity),
    ):
        assert table.read().count() == row_count
        assert (
            sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
            < 50 * row_count
        )


@pytest.mark.usefixtures("tiny_tasks")
def test_released_sales_are_shuffled_once(
    spark, landing, target, configure, shuffles_into
):
    load_warehouse(
        spark,
        landing.deliver(
            *make_parent_rows(),
            *[sale(n, "2024-04-03", customerid=2) for n in (1, 2)],
            sale(2),
        ),
        target,
    )
    warehouse = load_warehouse(spark, landing.deliver(customer(2)), target)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    release_quarantined_rows(warehouse)
    assert values(warehouse.sales, "transaction_id", "customer_id") == [(1, 2), (2, 1)]
    assert shuffles_into("clean_transactions/rows") == INCREMENTAL_LOAD_SHUFFLES


@pytest.mark.usefixtures("as_if_large", "tiny_tasks")
def test_incremental_load_shuffles_once_and_keeps_existing_rows_on_ties(
    spark, events, shuffles_into
):
    def upsert_batch(day: int, values_sql: str) -> None:
        df = spark.sql(
            f"SELECT bigint(col1) AS id, bigint(col2) AS n FROM VALUES {values_sql}"
        )
        upsert(events, df.withColumn("day", F.lit(day)), ["id"], ["n"])

    upsert_batch(1, "(1, 1), (2, 5), (3, 9), (4, NULL), (5, NULL), (6, 1), (NULL, 1)")
    upsert_batch(2, "(1, 5), (2, 5), (3, 5), (4, 5), (7, 5), (NULL, 5)")
    assert shuffles_into("events/rows") == INCREMENTAL_LOAD_SHUFFLES
    upsert_batch(3, "(5, NULL), (6, NULL), (7, 6)")
    assert values(events.read(), "id", "day") == [
        (None, 2),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 1),
        (6, 1),
        (7, 3),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_restarted_upsert_finds_superseded_rows_using_only_keys(
    spark, events, shuffles_into
):
    first_batch, second_batch = (
        spark.range(day, day + 2).selectExpr("id", f"{day} AS day") for day in (1, 2)
    )
    upsert(events, first_batch, ["id"], ["day"])
    with stopping_after(0), pytest.raises(Stopped):
        upsert(events, second_batch, ["id"], ["day"])
    assert values(events.read()) == [(1, 1), (2, 1)]
    upsert(events, second_batch, ["id"], ["day"])
    assert values(events.read()) == [(1, 1), (2, 2), (3, 2)]
    assert shuffles_into("events/outdated") == ["hash", "hash"]


def test_write_partitioned_by_validity_does_not_sort(spark):
    spark.sql(
        "CREATE TABLE by_verdict (id bigint, valid boolean) USING parquet PARTITIONED BY (valid)"
    )
    (plan,) = spark.sql(
        "EXPLAIN INSERT INTO by_verdict SELECT id, id % 2 = 0 FROM range(9)"
    ).first()
    assert "WriteFiles" in plan and "Sort" not in plan


def test_rows_and_outdated_keys_use_zstd_compression(spark, events):
    events.append(
        spark.range(3).selectExpr("id", "1 AS day"),
        outdating=[spark.range(1, numPartitions=1)],
    )
    footers = [pq.read_metadata(file) for file in Path(events.path).rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_profiling_partition_count_scales_with_source_size(
    spark, sample, monkeypatch, plan_of
):
    original_materialize = profiles.materialize
    partition_counts = []

    def spy_materialize(df):
        partition_counts.extend(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(.*value#\d+, (\d+)\)", plan_of(df)
                ),
            )
        )
        return original_materialize(df)

    monkeypatch.setattr(profiles, "materialize", spy_materialize)
    monkeypatch.setattr(
        profiles, "BYTES_PER_TASK", profiles.source_bytes(spark, sample) // 10
    )
    assert profiles.source_column_profile(spark, sample).count() == 43
    assert (
        partition_counts == [20]
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


@pytest.mark.usefixtures("as_if_large", "tiny_tasks")
def test_streaming_deduplication_shuffles_once_per_batch(
    spark, landing, target, shuffles_into
):
    for batch_ids, expected in (
        ((1, 1, None), [None, 1]),
        ((1, 2, 2, None), [None, 1, 2]),
    ):
        deduplicated = stream_drop_resends(
            spark, landing.deliver(*map(sale, batch_ids)), target
        )
        assert values(deduplicated, "transactionid") == expected
        assert shuffles_into("distinct_transactions/rows") == ["range"]


@pytest.fixture
def contested(monkeypatch) -> list[list]:
    """Force the large-load path and record, per load, the keys of the rows that are shuffled in full."""
    original_winners = merge._winners
    shuffled_keys = []

    def spy_winners(table, df, key_columns, *args):
        shuffled_keys.append(values(df, *key_columns))
        return original_winners(table, df, key_columns, *args)

    monkeypatch.setattr(merge, "_winners", spy_winners)
    monkeypatch.setattr(merge, "LARGE_LOAD_BYTES", 0)
    monkeypatch.setattr(merge, "FEWEST_ROWS_PER_FILE", 1)
    return shuffled_keys


def test_reprocessing_shuffles_only_sales_with_several_versions(
    spark, landing, target, contested
):
    cash_sales = [
        sale(transaction_id, "2024-05-02", paymentmethod="cash")
        for transaction_id in (2, 3, 4)
    ]
    card_sales = sale(1), sale(2, "2024-05-01"), sale(3, "2024-05-03")
    warehouse = load_warehouse(
        spark, landing.deliver(*make_parent_rows(), *card_sales, *cash_sales), target
    )
    warehouse.adopt_rule("transactions", "payment_method_valid", "payment_method <> ''")
    sales = reprocess_entity(warehouse, "transactions").sales
    assert values(sales, "transaction_id", "payment_method") == [
        (1, "VISA"),
        (2, "CASH"),
        (3, "VISA"),
        (4, "CASH"),
    ]
    assert contested[-1] == [2, 2, 3, 3]


def test_large_load_keeps_existing_rows_with_equal_or_newer_version(
    spark, events, contested
):
    initial_values_sql = "(1, 1), (2, 5), (3, 9), (4, NULL), (NULL, 1), (NULL, 7)"
    for day, values_sql in enumerate(
        [initial_values_sql, "(1, 5), (2, 5), (3, 5), (4, 5), (5, 5), (NULL, 5)"]
    ):
        df = spark.sql(
            f"SELECT bigint(col1) AS id, col2 AS n, {day} AS day FROM VALUES {values_sql}"
        )
        upsert(events, df, ["id"], ["n"])
    assert values(events.read()) == [
        (None, 7, 0),
        (1, 5, 1),
        (2, 5, 0),
        (3, 9, 0),
        (4, 5, 1),
        (5, 5, 1),
    ]
    assert contested == [[None, None], [None, None, 2, 2, 3, 3]]


def test_load_spanning_many_partitions_is_shuffled_to_avoid_small_files(
    spark, events, contested, monkeypatch
):
    monkeypatch.setattr(merge, "FEWEST_ROWS_PER_FILE", 2)
    upsert(
        events,
        spark.range(20, numPartitions=4).selectExpr("id", "int(id % 5) AS day"),
        ["id"],
        ["day"],
    )
    assert contested == [list(range(20))] and len(events.read().inputFiles()) == 5


def test_saturated_duplicate_key_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_WORDS", 4)
    df = spark.range(1000).selectExpr("id % 900 - 50 AS a", "nullif(id % 2, 0) AS b")
    unique_keys, possible_duplicates = (
        values(split, "a") for split in repeats.split_by_duplicate_keys(df, ["a", "b"])
    )
    assert sorted(unique_keys + possible_duplicates) == values(df, "a")
    assert min(unique_keys) >= 50 and len(possible_duplicates) > 200


@pytest.mark.usefixtures("tiny_tasks")
def test_added_entity_shuffles_only_duplicate_keys_in_bounded_tasks(
    spark, landing, target, contested, shuffles_into
):
    added_entity = entities.shipments()
    corrected_shipment = shipment(7, supplierid=9, arrived="2024-05-30")
    warehouse = load_warehouse(
        spark,
        landing.deliver(
            *make_parent_rows(), *map(shipment, (6, 7, 8)), corrected_shipment
        ),
        target,
        added_entity,
    )
    assert values(warehouse.clean(added_entity), "shipment_id", "supplier_id") == [
        (6, 1),
        (7, 9),
        (8, 1),
    ]
    assert [keys for keys in contested if keys] == [[7, 7]]
    assert shuffles_into("clean_shipments/rows") == ["range"]


def test_daily_shop_aggregation_shuffles_once_unless_skewed(
    spark, landing, target, monkeypatch, plan_of
):
    sales = [
        sale(transaction_id, customerid=customer_id)
        for transaction_id, customer_id in enumerate([1, 1, 2, 2, None])
    ]
    guest_sale = sale(9, customerid=None, datetime="2024-03-01 09:30:00")
    warehouse = load_warehouse(
        spark,
        landing.deliver(*make_parent_rows(), customer(2), *sales, guest_sale),
        target,
    )
    for rows_per_task, expected_shuffles in ((100, 1), (1, 2)):
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
        daily_totals = reports.shop_days(warehouse)
        assert (
            plan_of(daily_totals).count("Exchange hashpartitioning")
            == expected_shuffles
        )
        assert values(daily_totals, "transactions", "customers") == [(1, 0), (5, 2)]
        assert dict(daily_totals.dtypes)["customers"] == "bigint"


def test_rejected_rows_are_quarantined_once_without_shuffle(
    spark, landing, target, shuffles_into
):
    cash_sale = sale(2, paymentmethod="cash")
    source = landing.deliver(*make_parent_rows(), sale(1), cash_sale, cash_sale)
    for _ in range(2):
        assert values(
            load_warehouse(spark, source, target).quarantine(), "record_key"
        ) == ["2", "2"]
    assert shuffles_into("quarantine_records/rows") == []


def test_region_lookup_with_many_shops_does_not_shuffle_sales(
    spark, landing, target, configure, plan_of
):
    warehouse = load_warehouse(
        spark,
        landing.deliver(
            *make_parent_rows(), *map(shop, range(2, 5000)), sale(1), sale(2)
        ),
        target,
    )
    expected = values(warehouse.sales_with("country", "region"))
    configure("spark.sql.autoBroadcastJoinThreshold", "28k")
    enriched_sales = warehouse.sales_with("country", "region")
    assert "Exchange hashpartitioning" not in plan_of(enriched_sales)
    assert values(enriched_sales) == expected and len(expected) == 2


def test_large_file_is_read_in_bounded_tasks_regardless_of_core_count(
    spark, target, configure
):
    configure("spark.sql.files.minPartitionNum", 1)
    df = spark.range(1_500_000, numPartitions=1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("hash")
    )
    rows_per_task = values(
        Table(spark, f"{target}/hashes")
        .store(df)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(rows_per_task) == 1_500_000 and max(rows_per_task) < 1_100_000


def test_consecutive_ids_are_delta_encoded(spark, events):
    events.append(spark.range(200_000, numPartitions=1).selectExpr("id", "1 AS day"))
    assert values(events.read().agg(F.count_distinct("id"), F.max("id"))) == [
        (200_000, 199_999)
    ]
    assert (
        sum(file.stat().st_size for file in Path(events.path).rglob("*.parquet"))
        < 20_000
    )
