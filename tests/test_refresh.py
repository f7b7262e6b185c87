"""Test incremental and full warehouse refreshes across multiple runs."""

from __future__ import annotations

import re
from datetime import date
from unittest import mock

import pytest

from tests.comparing import assert_same_rows, get_scanned_files, run_sql, values
from tests.landing import (
    CARD_NUMBER,
    customer,
    make_parent_rows,
    sale,
    shop,
    make_supplier,
    parse_utc,
)
from tests.stopping import Stopped, stopping_after, run_with_crash_after_each_commit
from tierflow.definitions import get_definition
from tierflow.jobs import all_jobs
from tierflow.plans import cleaning, entities, report_jobs, reports
from tierflow.plans.publishing import publish
from tierflow.plans.refresh import refresh, refresh_full, refresh_incremental
from tierflow.plans.restating import compute_restated_rows, get_restatement_since
from tierflow.plans.warehouse import Warehouse
from tierflow.sources.landing import (
    ARRIVAL_COLUMN,
    BATCH_BYTES_SETTING,
    TABLE_NAME_SETTING,
)


def assert_reports_match_sql(warehouse: Warehouse, source: str) -> None:
    for report in reports.ALL_REPORTS:
        assert_same_rows(
            warehouse.report(report).drop("_top_price"),
            run_sql(get_definition(report.name), source),
        )


def versions(warehouse: Warehouse) -> list[int]:
    return [table.version() for table in (*warehouse.tables(), warehouse.log.table)]


@pytest.fixture(scope="module")
def stocked(spark, awkward, tmp_path_factory) -> Warehouse:
    return refresh(
        spark, awkward, str(tmp_path_factory.mktemp("warehouse")), ARRIVAL_COLUMN
    )


def test_every_table_is_stored_with_description_and_layer(stocked, awkward):
    manifests = [table.manifest() for table in stocked.tables()]
    assert [m["layer"] for m in manifests] == ["bronze"] * 4 + ["silver"] * 4 + [
        "quarantine"
    ] + ["gold"] * 8
    assert all(m["description"] for m in manifests)
    assert (
        stocked.log.table.read().select("dataset", "rule").distinct().count() == 24 + 5
    )
    assert_reports_match_sql(stocked, awkward)


def test_refresh_without_new_rows_writes_nothing(spark, stocked, awkward):
    versions_before = versions(stocked)
    assert (
        versions(
            refresh(spark, awkward, stocked.location, ARRIVAL_COLUMN, release=True)
        )
        == versions_before
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_franchises",
        "email_rule_impact",
        "franchise_league_backfill",
        "quarantine_rule_combinations",
        "report_expectations",
        "revenue_bridge",
        "stream_hourly_sales",
    ],
)
def test_jobs_reading_from_warehouse_match_reference_sql(spark, stocked, awkward, name):
    assert_same_rows(
        all_jobs()[name](spark, stocked.location),
        run_sql(get_definition(name), awkward),
    )


@pytest.mark.usefixtures("as_if_large")
def test_corrections_late_sales_and_shop_relocations_restate_past_dates(
    spark, landing, target, configure, plan_of
):
    initial_sales = [
        sale(day, "2024-04-10", franchiseid=1 + day // 4, datetime=f"2024-04-0{day}")
        for day in range(1, 6)
    ]
    source = landing.deliver(
        *make_parent_rows(), shop(2), *initial_sales, sale(7, "2024-04-10", price="25")
    )
    inputs = (
        refresh(spark, source, target, ARRIVAL_COLUMN)
        .report_table(reports.PAYMENT_DAILY)
        .manifest()["notes"]
    )
    configure(BATCH_BYTES_SETTING, 1)
    landing.deliver(
        sale(6, "2024-05-01"),
        sale(7, "2024-05-01", price="2.50"),
        shop(1, "2024-05-01", name="Renamed"),
    )
    landing.deliver(
        sale(1, "2024-05-01", datetime="2024-04-09"),
        shop(2, "2024-05-01", country="Japan"),
    )
    warehouse = refresh(spark, landing.path, target, ARRIVAL_COLUMN)
    assert_reports_match_sql(warehouse, landing.path)
    restatement = get_restatement_since(warehouse, inputs)
    assert restatement.days == [date(2024, 4, day) for day in (1, 2, 4, 5, 9)]
    written_df = warehouse.report_table(reports.PAYMENT_DAILY).changes(since=1).rows
    assert values(written_df, "sales_date") == restatement.days[1:]
    restated_df, _ = compute_restated_rows(
        warehouse, reports.PAYMENT_DAILY, restatement
    )
    assert re.search(r"PartitionFilters: \[txn_date\S+ IN", plan_of(restated_df))
    assert not [file for file in get_scanned_files(restated_df) if "2024-04-03" in file]


def test_late_parent_releases_quarantined_rows_only_on_request(spark, landing, target):
    orphans = [
        sale(2, "2024-04-03", franchiseid=2),
        sale(3, "2024-04-03", customerid=2),
        sale(4, customerid=9),
    ]
    source = landing.deliver(
        *make_parent_rows(),
        shop(3, supplierid=2),
        sale(1),
        *orphans,
        orphans[0],
        sale(3, price="7"),
    )
    refresh(spark, source, target, ARRIVAL_COLUMN)
    landing.deliver(
        make_supplier(2, "2024-06-01"), shop(2, "2024-06-01"), customer(2, "2024-06-01")
    )

    warehouse = refresh(spark, source, target, ARRIVAL_COLUMN)
    assert values(warehouse.quarantine(), "record_key") == ["2", "2", "3", "4"]
    assert values(warehouse.sales, "transaction_id") == [1, 3]

    warehouse = refresh(spark, source, target, ARRIVAL_COLUMN, release=True)
    assert values(warehouse.quarantine(), "record_key") == ["4"]
    expected = run_sql(get_definition("clean_transactions"), source)
    assert_same_rows(
        warehouse.sales.drop("_dq_warnings"), expected.drop_columns("_dq_warnings")
    )
    assert_same_rows(
        warehouse.report(reports.FRANCHISE_DAILY),
        run_sql(get_definition("franchise_daily"), source),
    )
    assert values(warehouse.clean(entities.franchises()), "_dq_warnings") == [
        [],
        [],
        ["supplier_known"],
    ]


def test_refresh_recovers_from_crash_after_each_commit(spark, landing, target):
    refresh(
        spark,
        landing.deliver(*make_parent_rows(), sale(1, "2024-04-03")),
        target,
        ARRIVAL_COLUMN,
    )
    corrected = sale(1, datetime="2024-04-09")
    invalid = sale(2, quantity="0")
    landing.deliver(
        shop(1, "2024-05-01", country="Japan"),
        corrected,
        invalid,
        invalid,
        sale(3, datetime="2024-04-10"),
    )

    def check_consistency_and_refresh() -> Warehouse:
        snapshot = Warehouse(spark, target)
        for df in (
            snapshot.sales.select("txn_date"),
            snapshot.report(reports.PAYMENT_DAILY).select("sales_date"),
        ):
            assert [day.day for day in values(df)] in ([2], [9, 10])
        return refresh(spark, landing.path, target, ARRIVAL_COLUMN)

    warehouse = run_with_crash_after_each_commit(check_consistency_and_refresh)
    assert_reports_match_sql(warehouse, landing.path)
    log_df = warehouse.log.table.read()
    assert values(
        log_df.filter("rule = 'quantity_in_range'"), "passed_records", "failed_records"
    ) == [(1, 0), (2, 2)]
    assert log_df.filter("rule = 'reconciles'").count() == 2


def test_shop_relocation_restates_dates_partially_published_before_crash(
    spark, landing, target
):
    def crash_on_franchise_daily(report, *args, **kwargs):
        if report is reports.FRANCHISE_DAILY:
            raise Stopped
        return publish(report, *args, **kwargs)

    refresh(
        spark, landing.deliver(*make_parent_rows(), sale(1)), target, ARRIVAL_COLUMN
    )
    with mock.patch(
        "tierflow.plans.restating.publish", crash_on_franchise_daily
    ), pytest.raises(Stopped):
        refresh(
            spark,
            landing.deliver(sale(2, datetime="2024-04-09")),
            target,
            ARRIVAL_COLUMN,
        )
    source = landing.deliver(shop(1, "2024-06-01", country="Japan"))
    assert_reports_match_sql(refresh(spark, source, target, ARRIVAL_COLUMN), source)


def test_full_refresh_replaces_warehouse_atomically(spark, landing, awkward, target):
    original = refresh(spark, awkward, target, ARRIVAL_COLUMN)
    source = landing.deliver(*make_parent_rows(), sale(1))
    with stopping_after(10), pytest.raises(Stopped):
        refresh(spark, source, target, parse_utc("2024-06-01"), full=True)
    assert Warehouse(spark, target).sales.count() == original.sales.count() > 1

    refresh(spark, source, target, parse_utc("2024-06-01"), full=True)
    rebuilt = Warehouse(spark, target)
    assert values(rebuilt.sales, "transaction_id", "_ingested_at") == [
        (1, parse_utc("2024-06-01"))
    ]
    assert_reports_match_sql(rebuilt, source)
    assert original.folder in rebuilt.unused_folders()
    assert not [
        path for path in rebuilt.unused_folders() if path.startswith(rebuilt.folder)
    ]


def test_reads_typed_catalog_tables_with_custom_names_and_publishes_views(
    spark, landing, target, configure
):
    landing.deliver(*make_parent_rows())
    spark.sql("CREATE SCHEMA tills")
    for entity in entities.all_entities():
        configure(f"{TABLE_NAME_SETTING}.{entity.source}", f"daily_{entity.name}")
    for entity in entities.all_entities()[:-1]:
        raw_df = spark.read.parquet(f"{landing.path}/{entity.source}.parquet")
        raw_df.drop(ARRIVAL_COLUMN).write.saveAsTable(f"tills.daily_{entity.name}")
    spark.sql(
        "CREATE TABLE tills.daily_transactions AS SELECT 1L AS TransactionId, 1 AS CustomerId, 1 AS FranchiseId,"
        " TIMESTAMP '2024-05-01 03:00:00Z' AS DateTime, 'Bun' AS Product, 2L AS Quantity, 3L AS UnitPrice,"
        f" 6d AS TotalPrice, 'amex' AS PaymentMethod, {int(CARD_NUMBER)}L AS CardNumber"
    )

    refresh_incremental(spark, "catalog:tills", target, clock=None, schema="chain")
    assert values(spark.table("chain.payment_daily")) == [
        (date(2024, 5, 1), "Germany", "AMEX", "Europe", 1, 6)
    ]
    assert values(spark.table("chain.raw_transactions"), "Quantity") == [2]
    assert (
        spark.catalog.getTable("chain.dq_rules").description
        == reports.DQ_RULES.description
    )
    assert (
        spark.sql("SHOW TBLPROPERTIES chain.clean_customers ('layer')").first().value
        == "silver"
    )

    spark.sql(
        "INSERT INTO tills.daily_transactions"
        " VALUES (1, 1, 1, TIMESTAMP '2026-01-02 03:00:00Z', 'Bun', 2, 4, 8, 'amex', 1),"
        " (2, 1, 1, NULL, '', 0, 0, 0, '', 1)"
    )
    refresh_incremental(spark, "catalog:tills", target, clock=None)
    assert values(spark.table("chain.payment_daily")) == [
        (date(2026, 1, 2), "Germany", "AMEX", "Europe", 1, 8)
    ]
    assert values(spark.table("chain.quarantine_records"), "_source_table") == [
        "tills.daily_transactions"
    ]


def test_standalone_jobs_accept_clock_and_no_job_hardcodes_year(
    spark, landing, tmp_path
):
    landing.deliver(*make_parent_rows(), sale(1, datetime="2026-01-02"))
    source = f"{tmp_path}/without_arrivals"
    for entity in entities.all_entities():
        raw_df = spark.read.parquet(f"{landing.path}/{entity.source}.parquet")
        raw_df.drop(ARRIVAL_COLUMN).write.parquet(f"{source}/{entity.source}.parquet")
    assert values(
        cleaning.clean_transactions(spark, source, clock=parse_utc("2026-01-01")),
        "transaction_id",
    ) == [1]
    assert (
        values(report_jobs.payment_daily(spark, source, clock=parse_utc("2025-12-31")))
        == []
    )
    assert values(
        refresh_full(spark, source).filter("table_name = 'payment_daily'"), "revenue"
    ) == [2.5]
