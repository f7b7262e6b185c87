"""Test published reports and their data quality checks on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.comparing import values
from tests.landing import make_parent_rows, sale, shop, make_supplier
from tierflow.plans import entities, report_jobs, reports
from tierflow.plans.layers import Layers
from tierflow.plans.publishing import CheckFailed, ExpectationLog, publish
from tierflow.plans.takings import try_publishing_takings

LAST_DAY = date(2024, 5, 20)


def days_ago(days: int) -> str:
    return str(LAST_DAY - timedelta(days))


def test_week_over_week_growth_uses_latest_date_across_all_franchises(spark, landing):
    steady_sales = [
        sale(age, price="10", datetime=days_ago(age)) for age in (0, 6, 7, 13, 14)
    ]
    last_week_sale = sale(20, franchiseid=2, price="5", datetime=days_ago(1))
    prev_week_sale = sale(30, franchiseid=3, price="5", datetime=days_ago(8))
    source = landing.deliver(
        *make_parent_rows(),
        shop(2),
        shop(3),
        shop(4),
        *steady_sales,
        last_week_sale,
        prev_week_sale,
    )
    report_df = report_jobs.franchise_performance(spark, source)
    assert values(
        report_df,
        "franchise_id",
        "revenue_last_7d",
        "revenue_prev_7d",
        "growth_pct",
        "revenue_rank",
    ) == [
        (1, 20, 20, 0.0, 1),
        (2, 5, 0, None, 2),
        (3, 0, 5, -100.0, 2),
    ]
    assert set(values(report_df, "as_of")) == {LAST_DAY}


@pytest.mark.parametrize(
    ("revenues", "bands"),
    [
        (range(1, 16), [("Bottom 10", 5), ("Top 10", 10)]),
        (
            [1] * 11 + [2, 3] + [4] * 12,
            [("Bottom 10", 11), ("Middle", 2), ("Top 10", 12)],
        ),
    ],
)
def test_top_band_takes_precedence_and_bands_include_ties(
    spark, landing, revenues, bands
):
    shops = [shop(key) for key in range(len(revenues))]
    sales = [
        sale(key, franchiseid=key, price=str(revenue))
        for key, revenue in enumerate(revenues)
    ]
    report_df = report_jobs.franchise_performance(
        spark, landing.deliver(*make_parent_rows(), *shops, *sales)
    )
    assert values(report_df.groupBy("performance_band").count()) == bands


def test_best_region_can_be_null_but_nulls_sort_last_in_ties(spark, landing):
    shops = [shop(2, country="japan"), shop(3, country="UK")]
    tied = [sale(key, franchiseid=key, price="1") for key in (1, 2, 3)]
    untied = [
        sale(4, product="bun", price="4"),
        sale(5, product="bun", franchiseid=3, price="5"),
    ]
    report_df = report_jobs.product_performance(
        spark, landing.deliver(*make_parent_rows(), *shops, *tied, *untied)
    )
    assert values(
        report_df,
        "product",
        "list_price",
        "revenue_share_pct",
        "revenue_rank",
        "best_region",
    ) == [
        ("Bun", 1, 25.0, 2, "Asia"),
        ("bun", 5, 75.0, 1, None),
    ]


def test_retains_inactive_suppliers_and_groups_unknown_suppliers(spark, landing):
    shops = [
        shop(2),
        shop(3, supplierid=None),
        shop(4, supplierid=9),
        shop(5, supplierid=-1),
    ]
    # The daily means 1.005 and 1.00 are rounded to 1.01 and 1.00 before the report averages them.
    sale_specs = [
        (1, 0, "1.00"),
        (1, 1, "1.01"),
        (2, 0, "1.00"),
        (3, 0, "3"),
        (4, 0, "4"),
    ]
    sales = [
        sale(key, franchiseid=franchise_id, datetime=days_ago(age), price=price)
        for key, (franchise_id, age, price) in enumerate(sale_specs)
    ]
    report_df = report_jobs.supplier_performance(
        spark, landing.deliver(*make_parent_rows(), make_supplier(-1), *shops, *sales)
    )
    assert values(
        report_df,
        "supplier_id",
        "supplier_name",
        "franchises_supplied",
        "avg_daily_revenue_per_franchise",
    ) == [
        (-1, "Mill", 0, None),
        (-1, "Unknown supplier", 2, Decimal("3.50")),
        (1, "Mill", 2, Decimal("1.01")),
    ]


def test_monitored_rule_failure_allows_publish_but_null_primary_key_blocks_it(
    spark, target
):
    def publish_rows(rows: str) -> None:
        df = spark.sql(
            f"SELECT *, DATE '2024-05-01' AS sales_date FROM VALUES {rows} AS days(franchise_id, revenue)"
        )
        table = reports.FRANCHISE_DAILY.table(spark, target)
        publish(reports.FRANCHISE_DAILY, df, table, ExpectationLog(spark, target))

    publish_rows("(1, -5), (2, NULL), (3, 5)")
    with pytest.raises(CheckFailed, match=r"pk_not_null \(1 rows\)"):
        publish_rows("(4, 5), (NULL, 5)")
    assert values(
        reports.FRANCHISE_DAILY.table(spark, target).read(), "franchise_id"
    ) == [1, 2, 3]
    assert values(
        ExpectationLog(spark, target).table.read(),
        "rule",
        "passed_records",
        "failed_records",
    ) == [
        ("non_negative_revenue", 1, 2),
        ("non_negative_revenue", 2, 0),
        ("pk_not_null", 1, 1),
        ("pk_not_null", 3, 0),
    ]


def test_aborted_first_publish_leaves_no_readable_data(spark, landing, target):
    sales_df = Layers(spark, landing.deliver(sale(1), sale(2, datetime="soon"))).typed(
        entities.transactions()
    )
    assert values(try_publishing_takings(sales_df, target)) == [(2, 1, 0, False, 0, 0)]
