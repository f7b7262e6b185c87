"""Tests for auditing, repairing and modifying a warehouse built by two runs. Expected values are calculated by hand."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import values
from tests.landing import Landing, customer, make_parent_rows, sale, shipment, parse_utc
from tierflow.plans import entities, reports
from tierflow.plans.erasure import erase, erase_customers
from tierflow.plans.refresh import summarize_tables, refresh, refresh_incremental
from tierflow.plans.upkeep import fold_tables, reprocess_after_rule_change
from tierflow.plans.warehouse import Warehouse
from tierflow.quality import monitoring, quarantine, reconciliation
from tierflow.quality.repair import quarantine_repair
from tierflow.sources.landing import ARRIVAL_COLUMN
from tierflow.sources.tables import Table

DAY = date(2024, 4, 2)
# Synthetic PII for customer 2.
PII_FIELDS = {
    "customerid": 2,
    "cardnumber": "0000 9999 8888 x777",
    "note": "birthday cake",
}


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory) -> tuple[str, str]:
    """Run two refreshes: sale 2 arrives a run before its customer and stays quarantined; sale 3 arrives with them."""
    landing = Landing(tmp_path_factory.mktemp("landing"))
    target = str(tmp_path_factory.mktemp("two_runs"))
    early_sale = sale(2, "2024-04-03", "10", **PII_FIELDS)
    cash_sale = sale(4, "2024-04-03", "100", paymentmethod="cash")
    source = landing.deliver(
        *make_parent_rows(),
        customer(2, gender="?"),
        sale(1, "2024-04-03", "1"),
        early_sale,
        early_sale,
        cash_sale,
    )
    refresh(spark, source, target, ARRIVAL_COLUMN)
    corrected_sales = [
        sale(1, arrival_date, "2") for arrival_date in ("2024-05-01", "2024-05-02")
    ]
    malformed_sale = sale(
        5, price="$3.00", datetime=" 02/04/2024 09:30", paymentmethod="master card"
    )
    shipments = [
        shipment(1),
        shipment(1, supplierid=9, arrived="2024-05-03"),
        shipment(2, franchiseid=None),
    ]
    landing.deliver(
        customer(2, "2024-05-01"),
        *corrected_sales,
        sale(3, price="4", **PII_FIELDS),
        malformed_sale,
        *shipments,
    )
    refresh(spark, source, target, ARRIVAL_COLUMN)
    return source, target


@pytest.fixture
def copied(two_runs, target) -> tuple[str, str]:
    """Return the source path and the path to a copy of the warehouse, for tests that modify it."""
    source, original_target = two_runs
    return source, shutil.copytree(original_target, target)


def snapshot_tables(warehouse: Warehouse) -> dict:
    return {
        table.name: sorted(map(repr, table.read().collect()))
        for table in warehouse.tables()
    }


def test_quality_jobs_use_stored_validation_results(spark, two_runs):
    _, target = two_runs
    assert values(Warehouse(spark, target).report(reports.DQ_ENTITIES))[-1][:5] == (
        "transactions",
        8,
        2,
        4,
        2,
    )
    assert values(reconciliation.revenue_bridge(spark, target)) == [
        (None, 0, 0, 0, 0, 1),
        (DAY, 129, 120, 3, 6, 0),
    ]
    assert values(reconciliation.duplicate_breakdown(spark, target))[-1] == (
        "transactions",
        4,
        2,
        1,
        1,
        0,
    )
    scorecard = monitoring.franchise_quality_scorecard(spark, target)
    assert values(scorecard) == [(1, "Shop 1", 8, 4, 50, "customer_known", 2)]
    resolution = quarantine.quarantine_resolution(spark, target)
    assert values(resolution, "entity", "record_key", "rejected_rows", "status") == [
        ("customers", "2", 1, "fixed"),
        *[
            ("transactions", key, row_count, "open")
            for key, row_count in (("2", 2), ("4", 1), ("5", 1))
        ],
    ]


def test_row_lineage_reports_run_and_outcome_for_every_raw_row(spark, two_runs):
    lineage = reconciliation.raw_row_fates(spark, two_runs[1]).filter(
        "entity = 'transactions'"
    )
    assert values(lineage, "record_id", "run_no", "fate", "copies") == [
        (1, 1, "replaced", 1),
        (1, 2, "current", 1),
        (1, 2, "resent", 1),
        (2, 1, "quarantined", 2),
        (3, 2, "current", 1),
        (4, 1, "quarantined", 1),
        (5, 2, "quarantined", 1),
    ]


def test_repaired_sale_is_stored_for_resubmission_with_masked_card_number(
    spark, two_runs, target
):
    repairs = quarantine_repair(spark, two_runs[1], target)
    repaired_rows = values(
        repairs, "transaction_id", "fixed_columns", "txn_ts", "repaired"
    )
    assert repaired_rows == [
        (
            5,
            "datetime,unitprice,totalprice,paymentmethod",
            parse_utc("2024-04-02 09:30"),
            True,
        )
    ]
    stored = Table(spark, f"{target}/repaired_transactions").read()
    assert values(stored, "totalprice", "paymentmethod", "cardnumber") == [
        ("3.00", "mastercard", "3333")
    ]


def test_quarantine_release_reads_only_invalid_rows_without_rehashing(
    spark, two_runs, plan_of
):
    warehouse = Warehouse(spark, two_runs[1])
    sales_entity = entities.transactions()
    releasable = warehouse.silver.releasable(
        sales_entity, warehouse.parent_keys(sales_entity)
    )
    plan = plan_of(releasable)
    assert (
        "NOT _is_valid" in plan
        and "sha2" not in plan
        and "raw_transactions" not in plan
    )
    assert values(releasable, "transaction_id") == [2, 2]


def test_erasure_removes_pii_from_active_files_and_reruns_are_idempotent(
    spark, copied, tmp_path
):
    source, target = copied
    hashes = values(Warehouse(spark, target).sales, "transaction_id", "_row_hash")
    spark.sql("SELECT explode(array(2, 2, 99, NULL)) AS customer_id").write.parquet(
        f"{tmp_path}/ids"
    )
    assert values(erase_customers(spark, target, ids=f"{tmp_path}/ids")) == [
        ("customers", "bronze", 3, 1, 2, 1, 0, 0),
        ("customers", "quarantine", 1, 0, 1, 0, 0, 0),
        ("customers", "silver", 2, 1, 1, 1, 0, 0),
        ("transactions", "bronze", 8, 8, 3, 1, 5, 0),
        ("transactions", "quarantine", 4, 4, 2, 1, 2, 0),
        ("transactions", "silver", 2, 2, 1, 1, 1, 0),
    ]
    warehouse = Warehouse(spark, target)
    assert values(warehouse.sales, "transaction_id", "_row_hash") == hashes
    assert set(hashes) < set(
        values(warehouse.typed(entities.transactions()), "transaction_id", "_row_hash")
    )
    assert values(
        warehouse.report(reports.FRANCHISE_DAILY), "revenue", "customers"
    ) == [(6, 1)]

    unused_dirs = tuple(warehouse.unused_folders())
    active_files = [
        file
        for file in Path(target).rglob("*.parquet")
        if not str(file).startswith(unused_dirs)
    ]
    contents = str([pq.ParquetFile(file).read().to_pylist() for file in active_files])
    assert "c1@example.com" in contents
    assert not [
        pii_value
        for pii_value in ("c2@example.com", "x777", "birthday")
        if pii_value in contents
    ]

    before = snapshot_tables(warehouse)
    erase(warehouse, spark.range(2, 3))
    assert snapshot_tables(refresh(spark, source, target, ARRIVAL_COLUMN)) == before


def test_rule_change_applies_to_all_history_and_persists(spark, copied):
    source, target = copied
    rule = "transactions", "payment_method_valid"
    with pytest.raises(AnalysisException):
        reprocess_after_rule_change(spark, target, *rule, "no_such_column")
    payments = reprocess_after_rule_change(spark, target, *rule, "payment_method <> ''")
    assert values(payments) == [
        (DAY, "CASH", 0, 1, 0, 100, 1),
        (DAY, "VISA", 2, 3, 6, 16, 0),
    ]

    warehouse = Warehouse(spark, target)
    assert values(warehouse.quarantine(), "entity", "record_key") == [
        ("customers", "2"),
        ("transactions", "5"),
    ]
    log_by_batch = (
        warehouse.log.table.read()
        .filter("rule = 'payment_method_valid'")
        .groupBy("batch_no")
    )
    assert values(log_by_batch.sum("passed_records", "failed_records")) == [
        (1, 3, 1),
        (2, 3, 1),
        (3, 8, 0),
    ]
    assert values(
        refresh(spark, source, target, ARRIVAL_COLUMN, full=True).sales,
        "transaction_id",
    ) == [1, 2, 3, 4]


def test_stricter_parent_rule_cascades_to_sales(spark, copied):
    payments = reprocess_after_rule_change(
        spark, copied[1], "customers", "email_valid", "email LIKE 'c1@%'"
    )
    assert values(payments) == [(DAY, "VISA", 2, 1, 6, 2, 0)]


def test_added_entity_is_included_in_every_layer_and_persists(spark, copied):
    source, target = copied
    refresh_incremental(spark, source, target, also="shipments")
    warehouse = Warehouse(spark, target)
    assert summarize_tables(warehouse).count() == 19
    assert ("shipments", 3, 1, 1, 1, 1, 33.33) in values(
        warehouse.report(reports.DQ_ENTITIES)
    )
    failures = warehouse.report(reports.DQ_RULES).filter("entity = 'shipments'")
    assert values(failures, "rule", "severity") == [
        ("franchise_known", "quarantine"),
        ("supplier_known", "warning"),
    ]
    with pytest.raises(
        ValueError, match="shipments must come after franchises, suppliers"
    ):
        refresh(
            spark,
            source,
            target,
            ARRIVAL_COLUMN,
            entities=[entities.shipments(), *entities.all_entities()],
        )


def test_compaction_preserves_rows_and_removes_joins_from_reads(spark, copied, plan_of):
    source, target = copied
    warehouse = refresh(spark, source, target, ARRIVAL_COLUMN, release=True)
    tables_before = snapshot_tables(warehouse)
    log_before = values(warehouse.log.table.read().filter("dataset = 'transactions'"))
    assert warehouse.released_rows == 2 and "Join" in plan_of(warehouse.sales)
    assert ("clean_transactions", 3) in values(fold_tables(spark, target))

    compacted = Warehouse(spark, target)
    assert (
        snapshot_tables(compacted) == tables_before
        and values(compacted.log.table.read().filter("dataset = 'transactions'"))
        == log_before
    )
    assert not [
        table.name for table in compacted.tables() if "Join" in plan_of(table.read())
    ]
