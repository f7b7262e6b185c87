"""Tests for entity definitions, row validation and quarantining."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql, values
from tests.landing import (
    CARD_NUMBER,
    customer,
    make_parent_rows,
    sale,
    shop,
    make_supplier,
    parse_utc,
)
from tests.stopping import Stopped, stopping_after
from tierflow.definitions import get_definition
from tierflow.functions.parsing import to_id, to_int
from tierflow.operators import conform, rules
from tierflow.operators.rules import Rule
from tierflow.plans import cleaning, entities
from tierflow.plans.layers import Layers
from tierflow.plans.silver import Silver
from tierflow.sources.landing import BATCH_BYTES_SETTING


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        (
            {"warnings": [Rule("approved_valid", "true")]},
            "rule name twice: approved_valid",
        ),
        ({"rules": [Rule("", "true")]}, "without a name"),
        ({"key": ["supplierid"]}, "no column supplierid"),
    ],
)
def test_invalid_entity_definition_raises(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(entities.suppliers(), **changes)


def test_entity_without_rules_accepts_all_rows(spark, landing):
    entity = replace(entities.suppliers(), rules=[])
    checked_df = Layers(spark, landing.deliver(make_supplier(None, name=None))).checked(
        entity
    )
    assert values(checked_df, "_is_valid", "_dq_failed_rules", "_dq_warnings") == [
        (True, [], [])
    ]


def test_enrichment_columns_are_available_to_rules_but_dropped_from_clean_table(
    spark, landing
):
    entity = replace(
        entities.suppliers(),
        enrich=lambda df: df.withColumn("_letters", F.length("supplier_name")),
        derived={"is_short": F.col("_letters") < 5},
        rules=[rules.between("name_fits", "_letters", 2, 8)],
    )
    clean_df = Layers(
        spark,
        landing.deliver(make_supplier(1, name="Mill"), make_supplier(2, name="M")),
    ).clean(entity)
    assert values(clean_df, "supplier_id", "is_short") == [(1, True)]
    assert "_letters" not in clean_df.columns


def test_custom_entity_can_reference_builtin_entity(spark, landing, target):
    ovens = conform.Entity(
        name="ovens",
        source="raw_ovens",
        key=["oven_id"],
        columns={
            "oven_id": to_id("id"),
            "franchise_id": to_id("shop"),
            "decks": to_int("decks"),
        },
        rules=[
            rules.not_null("oven_id"),
            rules.known("shop_known", "franchise_id", entities.franchises()),
        ],
        warnings=[Rule("few_decks", "decks <= 6")],
    )
    raw_data = {
        "id": [1, 2, 3],
        "shop": [1, 1, 9],
        "decks": ["2", "7", "2"],
        "_arrived_at": [parse_utc("2024-05-01")] * 3,
    }
    landing.add(ovens.source, pa.table(raw_data))
    layers = Layers(spark, landing.deliver(shop(1)))
    silver = Silver(spark, target)
    clean_df = silver.load(
        layers.raw_stream(ovens), ovens, layers.parent_keys(ovens)
    ).read()
    assert values(clean_df, "oven_id", "_dq_warnings") == [(1, []), (2, ["few_decks"])]
    assert values(silver.quarantine.read(), "entity", "record_key") == [("ovens", "3")]


def test_failed_rules_are_listed_in_declaration_order(spark, landing):
    cases = [
        ({}, ""),
        ({"customerid": None}, ""),
        ({"quantity": "100", "totalprice": "250"}, ""),
        ({"datetime": "2020-01-01 00:00:00"}, ""),
        ({"datetime": "2024-06-01 00:00:00"}, ""),
        ({"datetime": "2024-06-01 00:00:01"}, "txn_ts_in_range"),
        ({"franchiseid": None}, "franchise_id_not_null"),
        ({"franchiseid": 9, "customerid": 9}, "franchise_known,customer_known"),
        ({"customerid": 2}, "customer_known"),
        ({"quantity": None}, "quantity_in_range,total_price_matches"),
        ({"quantity": "101", "totalprice": "252.50"}, "quantity_in_range"),
        ({"price": "0.004"}, "unit_price_positive"),
        ({"totalprice": "2.51"}, "total_price_matches"),
        (
            {"product": " ", "paymentmethod": "cash"},
            "product_not_null,payment_method_valid",
        ),
    ]
    sales = [sale(key, **overrides) for key, (overrides, _) in enumerate(cases)]
    source = landing.deliver(
        *make_parent_rows(), customer(2, email_address="ana@localhost"), *sales
    )
    actual = values(
        cleaning.checked_transactions(spark, source),
        "transaction_id",
        "dq_failed_rules",
        "is_valid",
    )
    assert actual == [
        (key, failed_rules, not failed_rules)
        for key, (_, failed_rules) in enumerate(cases)
    ]


def test_unknown_supplier_only_warns(spark, landing):
    shops = [shop(1), shop(2, supplierid=2), shop(3, supplierid=None)]
    source = landing.deliver(
        make_supplier(1, size="XS", approved="n"),
        make_supplier(2, approved="pending"),
        *shops,
    )
    warnings = values(
        cleaning.clean_franchises(spark, source), "franchise_id", "_dq_warnings"
    )
    assert warnings == [(1, ""), (2, "supplier_known"), (3, "supplier_known")]


def test_invalid_update_is_quarantined_and_last_valid_version_is_kept(
    spark, landing, target
):
    invalid = sale(1, "2024-05-03", price="-1")
    source = landing.deliver(
        *make_parent_rows(),
        sale(1, "2024-05-01", "1"),
        sale(1, "2024-05-02", "2"),
        invalid,
        invalid,
    )
    assert values(
        cleaning.clean_transactions(spark, source, target), "total_price", "card_last4"
    ) == [(2, "3333")]

    silver = Silver(spark, target)
    rejected_df = silver.quarantine.read()
    assert (
        values(rejected_df, "record_key", "dq_failed_rules")
        == [("1", ["unit_price_positive"])] * 2
    )
    assert all(
        '"cardnumber":"3333"' in record and CARD_NUMBER not in record
        for record in values(rejected_df, "raw_record")
    )
    log_df = silver.log.table.read().withColumn("day", F.dayofmonth("arrival_date"))
    counts = values(log_df, "day", "failed_records", "passed_records")
    assert counts == [(1, 0, 1)] * 10 + [(2, 0, 1)] * 10 + [(3, 0, 2)] * 9 + [(3, 2, 0)]


@pytest.mark.parametrize(
    "commits", [2, 5], ids=["while judging", "while passing the verdicts on"]
)
def test_multi_batch_backlog_is_merged_once_even_after_crash(
    spark, landing, target, configure, commits
):
    configure(BATCH_BYTES_SETTING, 1)
    for day in (2, 3, 1):
        landing.deliver(
            make_supplier(0, f"2024-04-0{day}", name=f"Mill {day}"), make_supplier(day)
        )
    with stopping_after(commits), pytest.raises(Stopped):
        cleaning.clean_suppliers(spark, landing.path, target)

    clean_df = cleaning.clean_suppliers(spark, landing.path, target)
    assert values(clean_df, "supplier_id", "supplier_name") == [
        (0, "Mill 3"),
        (1, "Mill"),
        (2, "Mill"),
        (3, "Mill"),
    ]
    silver = Silver(spark, target)
    assert silver.table(entities.suppliers()).version() == 1
    assert silver.verdicts(entities.suppliers()).read().count() == 6


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [cleaning.checked_transactions, cleaning.clean_franchises]
)
def test_validation_is_unchanged_when_parents_are_too_large_to_broadcast(
    spark, awkward, job
):
    assert_same_rows(
        job(spark, awkward), run_sql(get_definition(job.__name__), awkward)
    )


def test_streaming_validation_matches_batch(spark, awkward, target):
    layers = Layers(spark, awkward)
    entity = entities.transactions()
    stream_df = conform.valid(
        conform.checked(layers.raw_stream(entity), entity, layers.parent_keys(entity)),
        entity,
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{target}/position"
    ).trigger(availableNow=True)
    writer.start(f"{target}/rows").awaitTermination()
    assert values(spark.read.parquet(f"{target}/rows")) == values(layers.valid(entity))
