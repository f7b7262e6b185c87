"""Tests for cross-row data quality checks on feeds, using hand-written cases."""

from __future__ import annotations

from tests.comparing import values
from tests.landing import customer, make_parent_rows, sale
from tierflow.analytics.products import product_spelling_variants
from tierflow.quality.feeds import (
    delivery_volume_alerts,
    sale_corrections,
    suspected_double_charges,
)


def test_flags_volume_anomalies_without_false_alerts_after_initial_load(spark, landing):
    volumes = [500, 12, 12, 12, 0, 3, 4, 37, 1]
    source = landing.deliver(
        *[
            sale(1, f"2024-05-0{day}")
            for day, count in enumerate(volumes, 1)
            for _ in range(count)
        ]
    )
    daily_stats = values(
        delivery_volume_alerts(spark, source), "arrival_date", "row_count", "status"
    )
    assert [count for _, count, _ in daily_stats] == volumes
    assert [status for *_, status in daily_stats] == ["unjudged"] * 3 + [
        "ok",
        "silent",
        "low",
        "ok",
        "high",
        "unjudged",
    ]


def test_long_outage_does_not_become_volume_baseline(spark, landing):
    source = landing.deliver(
        *[sale(1, f"2024-05-0{day}") for day in (1, 2, 3)] * 12, sale(2, "2024-05-24")
    )
    assert (
        values(delivery_volume_alerts(spark, source), "status")
        == ["silent"] * 20 + ["unjudged"] * 4
    )


def test_double_charge_check_flags_retry_with_new_id_but_not_redelivery_or_different_card(
    spark, landing
):
    def make_sale_at(key: int, time: str, **overrides):
        return sale(key, datetime=f"2024-04-02 {time}", **overrides)

    retries = [
        make_sale_at(1, "09:00:00"),
        make_sale_at(1, "09:00:00"),
        make_sale_at(2, "09:01:00"),
        make_sale_at(3, "09:02:01"),
    ]
    other_sales = [
        make_sale_at(4, "09:00:01", cardnumber="9999"),
        *[make_sale_at(key, "09:00:02", cardnumber=None) for key in (5, 6)],
    ]
    flagged_df = suspected_double_charges(
        spark, landing.deliver(*make_parent_rows(), *retries, *other_sales)
    )
    assert values(
        flagged_df, "transaction_id", "earlier_transaction_id", "seconds_apart"
    ) == [(2, 1, 60)]


def test_matching_card_last4_flags_guests_but_not_distinct_customers(spark, landing):
    customer_sales = [
        sale(1, cardnumber="0000222233334444"),
        sale(2, customerid=2, cardnumber="0000888877774444"),
    ]
    source = landing.deliver(
        *make_parent_rows(),
        customer(2),
        *customer_sales,
        *[sale(key, customerid=None) for key in (3, 4)],
    )
    assert values(suspected_double_charges(spark, source), "transaction_id") == [4]


def test_only_net_changes_to_cleaned_columns_count_as_corrections(spark, landing):
    source = landing.deliver(
        *make_parent_rows(),
        *[sale(key, "2024-05-01", "5") for key in (1, 2, 3, 4)],
        sale(1, "2024-05-02", "3"),
        sale(2, "2024-05-02", "5", paymentmethod="amex"),
        sale(3, "2024-05-02", "5.00", note="typed again"),
        sale(4, "2024-05-02", "1"),
        sale(4, "2024-05-03", "5"),
    )
    assert values(sale_corrections(spark, source)) == [
        (1, "payment_method", 1, 0, 0),
        (1, "unit_price,total_price", 1, 1, -2),
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark, landing):
    names = ["Rye Bun", "Rye Bun", "RYE BUN", "Rye\xa0Bun\t", "Rye Buns"]
    source = landing.deliver(
        *make_parent_rows(),
        *[sale(key, product=name) for key, name in enumerate(names)],
    )
    variants = values(
        product_spelling_variants(spark, source), "product", "usual_spelling"
    )
    assert variants == [("RYE BUN", "Rye Bun"), ("Rye\xa0Bun\t", "Rye Bun")]
