"""Tests for incremental ingestion of sources and change feeds across multiple runs."""

from __future__ import annotations

import os
from itertools import permutations
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, run_sql, values
from tests.landing import Landing, make_change, make_parent_rows, sale, parse_utc
from tests.stopping import run_with_crash_after_each_commit
from tierflow.definitions import get_definition
from tierflow.functions.records import fingerprint
from tierflow.plans import cleaning, entities, ingestion
from tierflow.sources.landing import read_source
from tierflow.sources.tables import Table


def test_rerun_appends_only_new_data(spark, landing, target):
    def run(ingested_at: str) -> list:
        counts_df = ingestion.ingest_sources(
            spark, landing.path, target, parse_utc(ingested_at)
        )
        return values(
            counts_df, "_ingested_at", "row_count", "null_keys", "distinct_rows"
        )

    landing.deliver(sale(1), sale(1), sale(None))
    first_result = [(parse_utc("2024-06-01"), 3, 1, 2)]
    assert run("2024-06-01") == first_result
    assert run("2024-06-02") == first_result
    landing.deliver(sale(1))
    assert run("2024-06-03") == [*first_result, (parse_utc("2024-06-03"), 1, 0, 1)]


def test_late_arriving_file_with_old_mtime_is_ingested(spark, landing, target):
    ingestion.ingest(spark, landing.deliver(sale(1)), "raw_transactions", target)
    latest_file = max(
        Path(landing.deliver(sale(2)), "raw_transactions.parquet").iterdir()
    )
    os.utime(latest_file, (parse_utc("2020-01-01").timestamp(),) * 2)
    assert values(
        ingestion.ingest(spark, landing.path, "raw_transactions", target),
        "transactionid",
    ) == [1, 2]


def test_schema_evolution_adds_column_and_preserves_existing_hashes(
    spark, tmp_path, target
):
    def run(query: str) -> list:
        spark.sql(query).write.mode("append").parquet(f"{tmp_path}/tills.parquet")
        raw_df = ingestion.ingest(spark, str(tmp_path), "tills", target, clock=None)
        return values(
            raw_df.drop("_source_table", "_ingested_at").withColumn(
                "hash", fingerprint(raw_df)
            )
        )

    ((_, digest),) = run("SELECT 1 AS id")
    old_row, new_row = run("SELECT 1 AS id, 'by the door' AS note")
    assert old_row == (1, None, digest)
    assert new_row[:2] == (1, "by the door") and new_row[2] != digest


def test_commit_split_across_runs_is_evaluated_as_one_unit(spark, landing, target):
    def run() -> list:
        return values(
            ingestion.ingest_appends_only(spark, landing.path, target), "transactionid"
        )

    landing.deliver(
        make_change(1, "insert", 10),
        make_change(2, "insert", 20),
        make_change(3, "delete", 10),
    )
    assert run() == [10, 20]
    landing.deliver(
        make_change(1, "insert", 11),
        make_change(2, "update", 10),
        make_change(3, "insert", 30),
    )
    assert run_with_crash_after_each_commit(run) == [10, 11]
    assert run() == [10, 11]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_change_feed_handles_out_of_order_and_duplicate_commits(
    spark, landing, target, order
):
    commits = [
        [make_change(1, "insert", key) for key in (1, 2, 3)],
        [
            make_change(2, "delete", 1),
            make_change(2, "delete", 2),
            make_change(2, "delete", 3),
            make_change(2, "insert", 3),
        ],
        [make_change(3, "update", 2, product="Tart")],
    ]
    for index in (*order, 0):
        current_df = ingestion.apply_change_feed(
            spark, landing.deliver(*commits[index]), target
        )
    assert values(current_df, "transactionid", "commit_id", "product") == [
        (2, 3, "Tart"),
        (3, 2, "Bun"),
    ]


def test_clean_transactions_can_be_rebuilt_from_masked_copy(
    spark, awkward, tmp_path, target
):
    ingestion.raw_card_masking(spark, awkward, target)
    masked_df = Table(spark, f"{target}/masked_transactions").read()
    assert masked_df.filter("length(cardnumber) > 4").isEmpty()

    masked_landing = Landing(tmp_path / "copy")
    masked_landing.add("raw_transactions", masked_df.toArrow())
    for parent in (entities.franchises(), entities.customers()):
        masked_landing.add(
            parent.source, read_source(spark, awkward, parent.source).toArrow()
        )
    assert_same_rows(
        cleaning.clean_transactions(spark, masked_landing.path),
        run_sql(get_definition("clean_transactions"), awkward),
    )


def test_quarantine_is_idempotent(spark, landing, target):
    def run() -> list:
        return values(
            cleaning.quarantine_records(spark, landing.path, target),
            "record_key",
            "quarantined_at",
        )

    landing.deliver(*make_parent_rows(), sale(1, quantity="0"))
    first_result = run()
    assert len(first_result) == 1 and run() == first_result
