"""Test versioned tables: atomic commits, idempotent batch writes and merges that write only changed rows."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import get_scanned_files, values
from tierflow.session import run_concurrently
from tierflow.sources import merge
from tierflow.sources.files import add_manifest
from tierflow.sources.tables import (
    IDS_PER_BLOCK,
    Batch,
    Table,
    partition_by_id_block,
    partition_by_value,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a table whose path contains glob and URL special characters."""
    return Table(
        spark, f"{tmp_path}/shop [1] {{a}} 100%/stock", "What is in stock", "silver"
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def rows(spark):
    def make_df(*records: tuple):
        values_sql = ", ".join(map(str, records)).replace("None", "NULL")
        return spark.sql(
            f"SELECT bigint(col1) AS id, bigint(col2) AS n FROM VALUES {values_sql}"
        )

    return make_df


def upsert(table: Table, updates_df) -> None:
    merge.upsert(table, updates_df, key=["id"], sequence=["n"])


def count_rows_on_disk(table: Table) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.path, "rows").rglob("*.parquet")
    )


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError, match="stock"):
        table.read()


def test_overwrite_preserves_reader_snapshot_and_metadata(spark, table, rows):
    snapshot_df = table.store(rows((1, 1)))
    reopened = Table(spark, table.path)
    assert values(reopened.store(rows((2, 2)))) == [(2, 2)]
    assert values(snapshot_df) == [(1, 1)]
    assert (reopened.manifest()["description"], reopened.manifest()["layer"]) == (
        "What is in stock",
        "silver",
    )


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert values(table.read()) == [(1, 1)]


def test_only_superseded_folders_are_listed_as_unused(table, rows):
    table.replace(rows((1, 1)))
    (first_folder,) = Path(table.path).glob("rows/*")
    table.replace(rows((2, 2)))
    table.append(rows((3, 3)))
    assert table.unused_folders() == [str(first_folder)]


def test_committing_existing_version_raises(spark, target):
    add_manifest(spark, target, {"version": 1})
    with pytest.raises(RuntimeError, match="Another writer"):
        add_manifest(spark, target, {"version": 1})


def test_append_is_idempotent_per_writer_and_batch(table, rows):
    for n, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1), Batch("a", 0)]
    ):
        table.append(rows((1, n)), batch)
    assert values(table.read(), "n") == [0, 2, 3]


def test_concurrent_appends_all_commit_and_can_be_compacted(spark, table, rows):
    ids = range(18)
    run_concurrently(
        spark,
        [partial(table.append, rows((n, n)), Batch(f"writer {n}", 0)) for n in ids],
    )
    assert values(table.read(), "id") == list(ids)
    table.fold()
    assert (
        values(table.read(), "id") == list(ids) and len(table.read().inputFiles()) == 1
    )
    assert all(table.has(Batch(f"writer {n}", 0)) for n in ids)


def test_append_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows((1, 1)))
    table.append(rows((2, 2)).select("id", F.lit("new").alias("label"), "n"))
    assert values(table.read()) == [(1, None, 1), (2, "new", 2)]
    with pytest.raises(ValueError, match="holds n:bigint, not n:string"):
        table.append(rows((3, 3)).withColumn("n", F.lit("three")))


@pytest.mark.usefixtures("either_size")
def test_late_replayed_and_empty_loads_preserve_newer_records(table, rows):
    initial_df = rows((1, 5), (2, 5), (None, 5))
    for df in (
        initial_df,
        rows((1, 9), (None, 9), (3, 1)),
        rows((2, 1)),
        initial_df,
        initial_df.limit(0),
        rows((None, 7)),
    ):
        upsert(table, df)
    assert values(table.read()) == [(None, 9), (1, 9), (2, 5), (3, 1)]


@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_sparse_upsert_writes_only_inserted_and_updated_rows(spark, table):
    upsert(table, spark.range(20_000).selectExpr("id", "1L AS n"))
    upsert(
        table,
        spark.range(0, 22_000, 110).selectExpr("id", "if(id < 1100, 0L, 2L) AS n"),
    )
    assert count_rows_on_disk(table) == 20_000 + 190
    expected = sorted(
        (
            dict.fromkeys(range(20_000), 1) | dict.fromkeys(range(1100, 22_000, 110), 2)
        ).items()
    )
    assert values(table.read()) == values(spark.sql(table.as_sql())) == expected

    table.fold()
    assert values(table.read()) == expected and len(table.unused_folders()) == 3
    # Corrupt the superseded files to verify that they are never opened after compaction.
    for file in (
        file
        for folder in table.unused_folders()
        for file in Path(folder).glob("*.parquet")
    ):
        file.write_text("not Parquet")
    assert values(table.read()) == expected


def test_upsert_moves_rows_between_partitions_and_lookup_prunes_id_blocks(
    spark, table, rows
):
    partitioned_table = Table(
        spark,
        table.path,
        partitions=[partition_by_value("n"), partition_by_id_block("id")],
    )
    upsert(partitioned_table, rows((1, 1)).limit(0))
    assert values(table.read()) == values(spark.sql(table.as_sql())) == []

    upsert(
        table,
        rows((None, None), *[(block * IDS_PER_BLOCK, 1) for block in range(-1, 4)]),
    )
    upsert(table, rows((None, 2), (0, 2)))
    expected = [
        (None, 2),
        *[(block * IDS_PER_BLOCK, 1 + (block == 0)) for block in range(-1, 4)],
    ]
    assert values(table.read()) == values(spark.sql(table.as_sql())) == expected
    scanned_files = get_scanned_files(
        merge.stored_matches(table, rows((3 * IDS_PER_BLOCK, 0)), ["id"])
    )
    assert ["_id_block=3" in file for file in scanned_files if "/rows/" in file] == [
        True
    ]


def test_changes_returns_delta_since_version_unless_table_was_rewritten(table, rows):
    upsert(table, rows((1, 1), (2, 1)))
    upsert(table, rows((1, 0), (2, 2), (3, 1)))
    added, (deleted,) = table.changes(since=1)
    assert (values(added), values(deleted), values(table.read(version=1))) == (
        [(2, 2), (3, 1)],
        [2],
        [(1, 1), (2, 1)],
    )
    table.fold()
    assert table.changes(since=2) is None and values(table.changes(since=3).rows) == []


@pytest.mark.usefixtures("either_size")
def test_running_totals_that_reach_zero_are_deleted(table, rows):
    merge.merge_running_totals(table, rows((1, 2), (2, 3), (None, 1)), ["id"])
    merge.merge_running_totals(table, rows((1, -2), (None, 1)), ["id"])
    assert values(table.read()) == [(None, 2), (2, 3)]


@pytest.mark.usefixtures("either_size")
def test_new_key_filter_and_key_deletes_are_null_safe(table, rows):
    table.append(rows((1, 1), (1, 2), (2, 1), (None, 1)))
    assert values(
        merge.filter_new_keys(table, rows((1, 0), (3, 0), (3, 0), (None, 0)), ["id"]),
        "id",
    ) == [3, 3]
    table.append(
        table.read().limit(0), outdating=[rows((1, 0), (None, 0), (9, 0)).select("id")]
    )
    assert values(table.read()) == [(2, 1)]
