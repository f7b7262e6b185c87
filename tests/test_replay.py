"""Test quarantine replay for sales with late-arriving parents, and merging of out-of-order loads."""

from __future__ import annotations

from tests.comparing import assert_same_rows, run_sql, values
from tests.landing import customer, make_parent_rows, sale, shop, parse_utc
from tests.stopping import run_with_crash_after_each_commit
from tierflow.definitions import get_definition
from tierflow.plans import entities
from tierflow.plans.cleaning import with_list_as_text
from tierflow.plans.layers import Layers
from tierflow.plans.loads import merge_loads
from tierflow.plans.silver import Silver
from tierflow.quality.replay import quarantine_replay


def test_quarantine_replay_is_idempotent_and_preserves_newer_records(
    spark, landing, target
):
    def run_replay() -> list:
        released_df = quarantine_replay(spark, landing.path, target)
        return values(
            released_df, "transaction_id", "waited_for", "released_at", "is_current"
        )

    orphan = sale(1, "2024-04-03", franchiseid=2, customerid=2)
    landing.deliver(
        *make_parent_rows(),
        orphan,
        orphan,
        sale(2, "2024-04-03", customerid=2),
        sale(2),
        sale(3, customerid=9),
    )
    assert run_replay() == []

    landing.deliver(customer(2, "2024-04-05"), shop(2, "2024-04-07"))
    expected = [(1, "both", parse_utc("2024-04-07"), True)] * 2 + [
        (2, "customer", parse_utc("2024-04-05"), False)
    ]
    assert run_with_crash_after_each_commit(run_replay) == expected

    silver = Silver(spark, target)
    clean_table = silver.table(entities.transactions())
    expected_clean = run_sql(get_definition("clean_transactions"), landing.path)
    assert_same_rows(
        with_list_as_text(clean_table.read(), "_dq_warnings"), expected_clean
    )
    assert values(silver.quarantine.read(), "record_key") == ["3"]

    versions_before = clean_table.version(), silver.quarantine.version()
    assert run_replay() == expected
    assert (clean_table.version(), silver.quarantine.version()) == versions_before


def test_each_load_reports_inserted_updated_and_ignored_counts(spark, landing, target):
    arrivals = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (3, 3), (4, 3)]
    customers = entities.customers()
    layers = Layers(
        spark,
        landing.deliver(
            *[customer(key, f"2024-04-0{day}", city=str(day)) for key, day in arrivals]
        ),
    )
    loads = [layers.valid(customers).filter(f"city = '{day}'") for day in (2, 3, 1, 2)]
    table = Silver(spark, target).table(customers)
    assert values(merge_loads(table, loads, customers)) == [
        (1, 2, 2, 0, 0, 2),
        (2, 2, 1, 1, 0, 3),
        (3, 2, 1, 0, 1, 4),
        (4, 2, 0, 0, 2, 4),
    ]
    assert table.version() == 3
    assert values(table.read(), "customer_id", "city") == [
        (1, "1"),
        (2, "2"),
        (3, "3"),
        (4, "3"),
    ]
