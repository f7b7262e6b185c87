"""Helpers for comparing job output with DuckDB reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, source_dir: str | Path) -> pa.Table:
    """Run ``query`` in DuckDB against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', union_by_name = true)"
            )
        return connection.sql(query).to_arrow_table()


def _normalize_table(table: pa.Table) -> tuple[list[tuple[str, str]], list[tuple]]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    sorted_rows = sorted(
        rows,
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )
    return [
        (name, str(column.type))
        for name, column in zip(table.column_names, columns, strict=True)
    ], sorted_rows


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual_columns, actual_rows = _normalize_table(actual.toArrow())
    expected_columns, expected_rows = _normalize_table(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first. Timestamps are in UTC."""
    table = df.select(*columns or "*").toArrow()
    sorted_rows = sorted(
        zip(*[column.to_pylist() for column in table], strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return (
        [value for (value,) in sorted_rows] if table.num_columns == 1 else sorted_rows
    )


def get_scanned_files(df: DataFrame) -> set[str]:
    """Return the Parquet files that the plan for ``df`` scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    listings = [
        scan.selectedPartitions().toPartitionArray()
        for scan in scans
        if "parquet" in scan.nodeName()
    ]
    return {file.urlEncodedPath() for listing in listings for file in listing}
