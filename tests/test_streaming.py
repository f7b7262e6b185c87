"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_scanned_files, run_sql, values
from tests.landing import Landing, customer, make_parent_rows, sale, shop, parse_utc
from tests.stopping import run_with_crash_after_each_commit
from tierflow.definitions import get_definition
from tierflow.sources import merge
from tierflow.sources.landing import BATCH_BYTES_SETTING
from tierflow.sources.tables import IDS_PER_BLOCK
from tierflow.streaming import sales, totals
from tierflow.streaming.matching import stream_wait_for_customer


def deliver_random_batches(
    source: str, table_name: str, landing: Landing, pieces: int
) -> Iterator[None]:
    """Split a table into random batches and write one to the landing zone per iteration."""
    table = pq.read_table(f"{source}/{table_name}.parquet")
    for indices in np.array_split(
        np.random.default_rng(0).permutation(table.num_rows), pieces
    ):
        yield landing.add(table_name, table.take(indices))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "open_columns"),
    [
        (sales.stream_validate_and_route, []),
        (sales.stream_upsert_transactions, []),
        (sales.stream_drop_resends, ["_ingested_at"]),
        (totals.stream_franchise_daily, []),
        (totals.stream_hourly_sales, []),
        (totals.stream_reject_alerts, []),
        (totals.stream_customer_visits, []),
    ],
)
def test_output_is_unaffected_by_random_batching_and_crashes(
    spark, awkward, landing, target, job, open_columns
):
    for parent in ("raw_franchises", "raw_customers"):
        landing.add(parent, pq.read_table(f"{awkward}/{parent}.parquet"))
    batches = deliver_random_batches(awkward, "raw_transactions", landing, pieces=2)
    next(batches)
    job(spark, landing.path, target)
    next(batches)
    result = run_with_crash_after_each_commit(lambda: job(spark, landing.path, target))
    assert_same_rows(
        result.drop(*open_columns),
        run_sql(get_definition(job.__name__), awkward).drop_columns(open_columns),
    )


def test_customer_join_is_independent_of_stream_arrival_order(
    spark, awkward, landing, target, configure
):
    configure(BATCH_BYTES_SETTING, 1)
    list(deliver_random_batches(awkward, "raw_transactions", landing, pieces=2))
    list(deliver_random_batches(awkward, "raw_customers", landing, pieces=3))
    result = run_with_crash_after_each_commit(
        lambda: stream_wait_for_customer(spark, landing.path, target)
    )
    assert_same_rows(
        result, run_sql(get_definition("stream_wait_for_customer"), awkward)
    )


def test_unmatched_sale_is_buffered_across_runs_for_exactly_one_day(
    spark, landing, target
):
    def run_stream(watermark: str) -> list:
        matched_df = stream_wait_for_customer(
            spark, landing.path, target, parse_utc(watermark)
        )
        return values(matched_df, "transaction_id", "outcome", "wait_seconds")

    landing.deliver(
        customer(1), *[sale(key, "2024-05-01", customerid=key) for key in (1, 2, 3)]
    )
    assert run_stream("2024-05-01 12:00") == [(1, "known", 0)]
    landing.deliver(
        customer(2, "2024-05-02 00:00:00"), customer(3, "2024-05-02 00:00:01")
    )
    assert run_stream("2024-05-03") == [
        (1, "known", 0),
        (2, "waited", 86400),
        (3, "expired", None),
    ]


def test_correction_retracts_sale_from_original_daily_total(spark, landing, target):
    totals.stream_franchise_daily(
        spark,
        landing.deliver(*make_parent_rows(), shop(2), sale(1, "2024-05-01")),
        target,
    )
    source = landing.deliver(
        sale(1, "2024-05-02", "4", franchiseid=2, datetime="2024-04-09")
    )
    assert values(totals.stream_franchise_daily(spark, source, target)) == [
        (2, date(2024, 4, 9), 4, 1, 1)
    ]


def test_late_sale_merges_sessions_and_duplicate_is_ignored(spark, landing, target):
    def run_stream(*times: str) -> list:
        source = landing.deliver(
            *[
                sale(int(time.replace(":", "")), datetime=f"2024-04-02 {time}")
                for time in times
            ]
        )
        return values(
            totals.stream_customer_visits(spark, source, target).orderBy("visit_start"),
            "sale_rows",
        )

    landing.deliver(*make_parent_rows())
    assert run_stream("09:00:00", "10:00:00", "10:30:01") == [1, 1, 1]
    assert run_stream("09:30:00", "10:00:00") == [1, 3]


def test_sale_extends_multi_day_session(spark, landing, target):
    long_session = [
        sale(n, datetime=str(parse_utc("2024-04-02") + timedelta(minutes=30 * n)))
        for n in range(201)
    ]
    totals.stream_customer_visits(
        spark, landing.deliver(*make_parent_rows(), *long_session[:-1]), target
    )
    assert values(
        totals.stream_customer_visits(spark, landing.deliver(long_session[-1]), target),
        "sale_rows",
    ) == [201]


@pytest.mark.parametrize(
    "job",
    [
        sales.stream_drop_resends,
        totals.stream_hourly_sales,
        totals.stream_customer_visits,
        totals.stream_franchise_daily,
    ],
)
def test_new_sale_and_old_duplicate_scan_only_two_id_blocks(
    spark, landing, target, monkeypatch, job
):
    history = [
        sale(block * IDS_PER_BLOCK, datetime=f"2024-04-{1 + 5 * block}")
        for block in range(6)
    ]
    job(spark, landing.deliver(*make_parent_rows(), *history), target)
    original_stored_matches = merge.stored_matches
    scanned_files = set()

    def spy_stored_matches(*args):
        matches_df = original_stored_matches(*args)
        scanned_files.update(get_scanned_files(matches_df))
        return matches_df

    monkeypatch.setattr(merge, "stored_matches", spy_stored_matches)
    job(
        spark,
        landing.deliver(history[0], sale(5 * IDS_PER_BLOCK + 1, datetime="2024-04-26")),
        target,
    )
    assert set(re.findall(r"_id_block=(\d+)", str(scanned_files))) == {"0", "5"}
    assert set(re.findall(r"=(2024-[\d-]+)", str(scanned_files))) <= {"2024-04-26"}
