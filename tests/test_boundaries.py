"""Hand-computed boundary cases for jobs that are otherwise tested only against their reference SQL."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import values
from tests.landing import (
    make_change,
    customer,
    make_parent_rows,
    sale,
    shop,
    make_supplier,
    parse_utc,
)
from tierflow.analytics import geography, products, shops, suppliers
from tierflow.plans import ingestion
from tierflow.quality import monitoring, profiles, quarantine, reconciliation

CUTOFF = parse_utc("2024-05-01")


def april_date(day: int) -> date:
    """Return the given day in April 2024. April 1 is a Monday."""
    return date(2024, 4, day)


def make_april_sale(key: int, day: int, price: str = "1", **overrides: object):
    return sale(key, price=price, datetime=str(april_date(day)), **overrides)


def test_skipped_commit_drift_reports_only_changed_rows(spark, landing):
    inserts = [make_change(1, "insert", key) for key in (1, 2, 3, 3)]
    rewrite = [
        make_change(2, "update", 1),
        make_change(2, "update", 2, note=""),
        make_change(2, "delete", 3),
        make_change(2, "insert", 4),
    ]
    drift_df = ingestion.skipped_commit_drift(
        spark, landing.deliver(*inserts, *rewrite, make_change(3, "delete", 5))
    )
    assert values(drift_df) == [
        (2, "stale", 1, 2),
        (3, "deleted", 2, 2),
        (4, "missing", 0, 2),
    ]


def test_sale_with_two_unknown_parents_counts_under_both_with_neither_as_sole_cause(
    spark, landing
):
    invalid_rows = [customer(2, gender="?"), customer(2, email_address="none")]
    sales = [
        sale(1, customerid=2),
        sale(1, customerid=2),
        sale(2, customerid=2, franchiseid=9),
    ]
    assert values(
        quarantine.rejection_cascade(
            spark, landing.deliver(*make_parent_rows(), *invalid_rows, *sales)
        )
    ) == [
        ("customers", 2, "rejected", "email_valid,gender_valid", 3, 2, 5),
        ("franchises", 9, "missing", "", 1, 0, 0),
    ]


def test_valid_version_in_same_batch_as_last_rejection_marks_record_fixed(
    spark, landing
):
    invalid_rows = [
        customer(key, "2024-04-05", gender="?") for key in (1, 2, 3, 3, None)
    ]
    valid_rows = [
        customer(1, "2024-04-05"),
        customer(2, "2024-04-04 23:59:59"),
        make_supplier(3),
    ]
    result_df = quarantine.quarantine_resolution(
        spark, landing.deliver(*invalid_rows, *valid_rows)
    )
    assert values(result_df, "record_key", "rejected_rows", "fixed_at", "status") == [
        ("1", 1, parse_utc("2024-04-05"), "fixed"),
        ("2", 1, None, "stale"),
        ("3", 2, None, "open"),
    ]


def test_rule_combinations_preserve_declared_order_and_exclude_nulls_from_key_count(
    spark, landing
):
    rows = [
        customer(None, gender="?"),
        customer(1, "2024-04-02", gender="?"),
        customer(1, "2024-04-03", gender="?"),
    ]
    assert values(
        quarantine.quarantine_rule_combinations(spark, landing.deliver(*rows)).drop(
            "entity"
        )
    ) == [
        (
            "customer_id_not_null,gender_valid",
            1,
            0,
            33.33,
            parse_utc("2024-04-01"),
            parse_utc("2024-04-01"),
        ),
        ("gender_valid", 2, 1, 66.67, parse_utc("2024-04-02"), parse_utc("2024-04-03")),
    ]


def test_reverted_version_is_duplicate_and_whitespace_difference_is_conflict(
    spark, landing
):
    history = [(1, "Ulm"), (1, "Ulm "), (2, "Bonn"), (3, "Ulm"), (3, "Ulm")]
    source = landing.deliver(
        *[customer(1, f"2024-04-0{day}", city=city) for day, city in history]
    )
    assert values(reconciliation.duplicate_breakdown(spark, source))[0] == (
        "customers",
        5,
        1,
        2,
        1,
        1,
    )


def test_revenue_bridge_supersedes_redated_sale_on_original_date_and_includes_null_dates(
    spark, landing
):
    redated_sales = [
        sale(1, "2024-05-01", "3"),
        make_april_sale(1, 9, "4"),
        make_april_sale(1, 9, "4"),
    ]
    invalid_sales = [
        sale(2, price="-1"),
        sale(3, price="lots"),
        sale(4, datetime="soon"),
    ]
    assert values(
        reconciliation.revenue_bridge(
            spark, landing.deliver(*make_parent_rows(), *redated_sales, *invalid_sales)
        )
    ) == [
        (None, 2.5, 2.5, 0, 0, 0),
        (april_date(2), 2, -1, 3, 0, 1),
        (april_date(9), 8, 0, 4, 4, 0),
    ]


def test_scorecard_breaks_top_failed_rule_ties_alphabetically(spark, landing):
    sales = [
        sale(1),
        sale(2),
        sale(3, product=" ", paymentmethod="cash"),
        sale(4, franchiseid=None),
    ]
    assert values(
        monitoring.franchise_quality_scorecard(
            spark, landing.deliver(*make_parent_rows(), *sales)
        )
    ) == [
        (None, None, 1, 1, 100, "franchise_id_not_null", 1),
        (1, "Shop 1", 3, 1, 33.33, "payment_method_valid", 1),
    ]


def test_column_profile_distinguishes_blank_padded_and_unparseable_values(
    spark, landing
):
    source = landing.deliver(
        *[
            sale(1, quantity=text)
            for text in (None, "", "  ", " 1", "1", "1\t", "\t", "🥐🥐🥐")
        ]
    )
    profile_df = profiles.source_column_profile(spark, source).filter(
        "column_name = 'quantity'"
    )
    assert values(profile_df) == [("raw_transactions", "quantity", 8, 1, 2, 1, 7, 3, 2)]


def test_supplier_in_same_batch_as_shop_causes_no_warning(spark, landing):
    supplier_rows = [
        make_supplier(1),
        make_supplier(2, "2024-04-01 00:00:01"),
        make_supplier(3, approved="?"),
    ]
    source = landing.deliver(
        *supplier_rows,
        *[shop(key, supplierid=key if key < 5 else None) for key in range(1, 6)],
    )
    drift = values(
        monitoring.supplier_warning_drift(spark, source), "franchise_id", "status"
    )
    assert drift == [
        (2, "resolved"),
        (3, "rejected"),
        (4, "missing"),
        (5, "no_supplier"),
    ]


def test_relaxed_email_rule_releases_only_distinct_otherwise_valid_sales(
    spark, landing
):
    customers = [
        customer(key, "2024-04-02", email_address=f"c{key}@localhost") for key in (1, 2)
    ]
    sales = [
        sale(1, customerid=2),
        sale(1, customerid=2, price="3"),
        sale(2, customerid=2, quantity="0"),
        sale(3),
    ]
    assert values(
        quarantine.email_rule_impact(
            spark, landing.deliver(*make_parent_rows(), *customers, *sales)
        )
    ) == [
        (1, "changed", "c1@example.com", "c1@localhost", 0),
        (2, "admitted", None, "c2@localhost", 1),
    ]


def test_row_ingested_exactly_at_cutoff_is_late(spark, landing):
    on_time_sales = [
        sale(1, "2024-04-30 23:59:59"),
        sale(2, "2024-04-10", datetime="2024-04-03"),
    ]
    late_sales = [
        sale(1, "2024-05-01", datetime="2024-05-01"),
        make_april_sale(2, 3, "2.50"),
        make_april_sale(3, 30, "2.50"),
    ]
    result_df = reconciliation.late_sales_restatement(
        spark, landing.deliver(*make_parent_rows(), *on_time_sales, *late_sales), CUTOFF
    )
    assert values(result_df) == [
        (1, april_date(2), 2.5, 0, -2.5, 1, 0),
        (1, april_date(30), 0, 2.5, 2.5, 0, 1),
    ]


def test_failure_rate_of_exactly_three_times_baseline_is_not_a_spike(spark, landing):
    def make_daily_batch(day: int, n_invalid: int, n_rows: int) -> list:
        return [
            customer(key, str(april_date(day)), gender="?" if key < n_invalid else None)
            for key in range(n_rows)
        ]

    source = landing.deliver(
        *make_daily_batch(1, 1, 10),
        *make_daily_batch(8, 12, 40),
        *make_daily_batch(15, 10, 11),
        *make_daily_batch(23, 10, 10),
    )
    spikes = values(
        monitoring.rule_failure_spikes(spark, source),
        "arrival_date",
        "baseline_rate",
        "is_spike",
    )
    assert spikes == [
        (april_date(1), None, False),
        (april_date(8), 0.1, False),
        (april_date(15), 0.3, True),
        (april_date(23), None, False),
    ]


def test_customer_snapshot_diff_ignores_differences_removed_by_cleaning(spark, landing):
    late_rows = [
        customer(1, "2024-05-01", first_name=" ANA", address="new"),
        customer(3, "2024-05-01"),
    ]
    source = landing.deliver(
        customer(1),
        customer(2),
        customer(2, "2024-05-01", last_name=None, city="Ulm"),
        *late_rows,
    )
    changes = values(
        reconciliation.customer_snapshot_diff(spark, source, CUTOFF).drop(
            "_ingested_at"
        )
    )
    assert changes == [(2, "changed", "last_name,city"), (3, "added", "")]


def test_sale_moves_to_previous_week_after_seven_days_and_ties_share_rank(
    spark, landing
):
    source = landing.deliver(
        *make_parent_rows(),
        shop(2),
        make_april_sale(1, 1, "4"),
        make_april_sale(2, 7, "4", franchiseid=2),
        make_april_sale(3, 8, "1"),
    )
    assert values(shops.franchise_league_backfill(spark, source)) == [
        (april_date(1), 1, 4, 4, 0, None, 1),
        (april_date(7), 1, 4, 4, 0, None, 1),
        (april_date(7), 2, 4, 4, 0, None, 1),
        (april_date(8), 1, 5, 1, 4, -75, 1),
        (april_date(8), 2, 4, 4, 0, None, 2),
    ]


def test_trading_gap_requires_at_least_three_days_without_sales(spark, landing):
    sales = [
        *[make_april_sale(day, day) for day in (1, 4, 8)],
        make_april_sale(20, 5, franchiseid=2),
        make_april_sale(30, 6, franchiseid=3),
    ]
    source = landing.deliver(*make_parent_rows(), shop(2), shop(3), shop(4), *sales)
    assert values(shops.franchise_trading_gaps(spark, source)) == [
        (1, april_date(5), april_date(7), 3, "resumed"),
        (2, april_date(6), april_date(8), 3, "silent"),
        (4, None, None, None, "never"),
    ]


def test_top_products_break_ties_by_code_point_and_report_share_of_total_revenue(
    spark, landing
):
    revenue_by_product = {"Pie": "16", "Tart": "14", "bun": "1", "Zopf": "1"}
    sales = [
        make_april_sale(key, 1, revenue_by_product[name], product=name)
        for key, name in enumerate(revenue_by_product)
    ]
    source = landing.deliver(*make_parent_rows(), *sales)
    top_products = values(
        products.franchise_top_products(spark, source),
        "position",
        "product",
        "share_pct",
    )
    assert top_products == [(1, "Pie", 50), (2, "Tart", 43.75), (3, "Zopf", 3.13)]


def test_payment_mix_weeks_end_on_sunday_and_growth_requires_consecutive_weeks(
    spark, landing
):
    sales = [
        make_april_sale(1, 1),
        make_april_sale(2, 7, paymentmethod="amex"),
        make_april_sale(3, 8, "3"),
        make_april_sale(4, 22),
    ]
    assert values(
        geography.payment_mix(spark, landing.deliver(*make_parent_rows(), *sales)).drop(
            "country"
        )
    ) == [
        (april_date(1), 2, 50, 0, 50, "AMEX", None),
        (april_date(8), 3, 100, 0, 0, "VISA", 50),
        (april_date(22), 1, 100, 0, 0, "VISA", None),
    ]


def test_shops_with_null_region_form_one_peer_group(spark, landing):
    shop_rows = [shop(2, country="UK"), shop(3, country="UK", supplierid=9)]
    sales = [
        make_april_sale(key, 1, price, franchiseid=key)
        for key, price in ((1, "4"), (2, "2"), (3, "6"))
    ]
    assert values(
        suppliers.ingredient_performance(
            spark, landing.deliver(*make_parent_rows(), *shop_rows, *sales)
        )
    ) == [
        (None, 1, 6, 6, None, 1.5),
        ("oats", 2, 6, 3, pytest.approx(2**0.5), 0.75),
    ]


def test_geography_rollup_counts_distinct_customers_per_level_and_keeps_null_city(
    spark, landing
):
    sales = [
        make_april_sale(1, 1),
        make_april_sale(2, 1, franchiseid=2),
        make_april_sale(3, 1, franchiseid=2, customerid=None),
    ]
    assert values(
        geography.geography_rollup(
            spark, landing.deliver(*make_parent_rows(), shop(2, city=" "), *sales)
        )
    ) == [
        ("city", "Europe", "Germany", None, 2, 2, 1, 1),
        ("city", "Europe", "Germany", "Ulm", 1, 1, 1, 1),
        ("country", "Europe", "Germany", None, 3, 3, 2, 1),
        ("region", "Europe", None, None, 3, 3, 2, 1),
        ("total", None, None, None, 3, 3, 2, 1),
    ]


def test_list_price_is_max_price_across_regions(spark, landing):
    discounted = make_april_sale(
        3, 1, "7.99", franchiseid=2, quantity="3", totalprice="23.97"
    )
    sales = [
        make_april_sale(1, 1, "8"),
        make_april_sale(2, 1, "8", franchiseid=2),
        discounted,
    ]
    assert values(
        products.list_price_gap(
            spark, landing.deliver(*make_parent_rows(), shop(2, country="UK"), *sales)
        )
    ) == [
        ("Bun", None, 8, 4, Decimal("31.97"), 1, Decimal("0.03"), 0.09),
        ("Bun", "Europe", 8, 1, 8, 0, 0, 0),
    ]


def test_revenue_at_exactly_five_median_absolute_deviations_is_not_an_anomaly(
    spark, landing
):
    daily_revenue = ["10", "10", "9", "11", "11", "15", "4.99", "9"]
    source = landing.deliver(
        *make_parent_rows(),
        *[
            make_april_sale(day, day, price)
            for day, price in enumerate(daily_revenue, 1)
        ],
    )
    assert values(shops.daily_revenue_anomalies(spark, source)) == [
        (1, april_date(7), Decimal("4.99"), 10, 1, -5.01)
    ]
