"""Tests for ordering operators against pure Python references. One key always spans many partitions."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

import pyarrow as pa
import pytest

from tests.comparing import values
from tests.landing import parse_utc
from tierflow.operators.ordered import (
    join_as_of,
    with_row_number,
    build_validity_periods,
    with_previous_value,
)
from tierflow.operators.ranking import compute_distribution, quantile, with_rank_stats
from tierflow.operators.sessions import merge_sessions

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    """Return sorted (key, time, state) rows skewed toward key 2, which has a long run of null states."""
    rng = random.Random(0)
    rows_per_key = {1: 3, 2: 300, 3: 1, 4: 40}
    return [
        (key, 10 * step, None if 80 < step < 220 else rng.choice(["a", "a", "b", None]))
        for key, row_count in rows_per_key.items()
        for step in range(row_count)
    ]


@pytest.fixture
def versions(spark, history):
    return spark.createDataFrame(history, "key int, time int, state string")


@pytest.fixture(scope="module")
def amounts() -> list[tuple]:
    """Return (group, value) rows of mixed magnitude and sign, with one null group and a third of the values tied."""
    rng = random.Random(0)
    dispersed = [
        rng.choice([-1, 1]) * int(10 ** rng.uniform(-1, 12)) for _ in range(200)
    ]
    clustered = [10**6 + rng.randrange(5000) for _ in range(100)]
    return [
        (rng.choice(["a", "b", None]), value)
        for value in dispersed + clustered + [7] * 150
    ]


def test_rank_stats_compute_ranks_counts_and_sums_per_group(spark, amounts):
    df = spark.createDataFrame([*amounts, ("a", None)], "team string, value bigint")
    actual = values(
        with_rank_stats(df, "value", ["team"]),
        "value",
        "team",
        "rank",
        "rows_below",
        "sum_at_least",
    )
    assert len(actual) == len(amounts) + 1
    assert actual[0] == (None, "a", None, None, None)
    for value, team, *rank_stats in actual[1:]:
        group_values = [x for group, x in amounts if group == team]
        rows_above = sum(x > value for x in group_values)
        rows_below = sum(x < value for x in group_values)
        assert rank_stats == [
            rows_above + 1,
            rows_below,
            sum(x for x in group_values if x >= value),
        ]


def test_quantiles_are_exact(spark, amounts):
    probabilities = [Fraction(1, 1000), Fraction(1, 2), Fraction(95, 100), Fraction(1)]
    sorted_values = sorted(value for _, value in amounts)
    distribution_df = compute_distribution(
        spark.createDataFrame(amounts, "team string, value bigint"), "value"
    )
    actual = distribution_df.agg(*[quantile("value", p) for p in probabilities]).first()
    assert list(actual) == [
        sorted_values[math.ceil(p * len(sorted_values)) - 1] for p in probabilities
    ]


def test_previous_value_is_forward_filled_across_all_null_partitions(versions, history):
    expected, last_non_null = [], {}
    for key, time, state in history:
        expected.append((key, time, last_non_null.get(key)))
        last_non_null[key] = state or last_non_null.get(key)
    assert (
        values(
            with_previous_value(versions, "key", ["time"], "state", "before"),
            "key",
            "time",
            "before",
        )
        == expected
    )


def test_row_numbers_are_consecutive_across_partitions(versions, history):
    actual = values(
        with_row_number(versions, "key", ["time"], "place"), "key", "time", "place"
    )
    assert actual == [(key, time, time // 10 + 1) for key, time, _ in history]


def test_validity_periods_start_at_each_change_and_are_contiguous(versions, history):
    period_starts = [
        next(run) for _, run in groupby(history, key=lambda row: (row[0], row[2]))
    ]
    expected = []
    for _, key_rows in groupby(period_starts, key=lambda row: row[0]):
        keys, times, states = zip(*key_rows, strict=True)
        expected += zip(
            keys,
            range(1, len(keys) + 1),
            states,
            times,
            [*times[1:], None],
            strict=True,
        )
    assert (
        values(build_validity_periods(versions, "key", "time", ["state"])) == expected
    )


def test_as_of_join_matches_effective_period_or_falls_back_to_first(
    spark, versions, history
):
    events = [(key, time + offset) for key, time, _ in history for offset in (-5, 0, 0)]
    state_at = {(key, time): state for key, time, state in history}
    periods_df = build_validity_periods(versions, "key", "time", ["state"])
    joined_df = join_as_of(
        spark.createDataFrame(events, "key int, time int"),
        periods_df,
        "key",
        "time",
        ["state"],
    )
    assert values(joined_df) == [
        (key, time, state_at[key, max(time // 10 * 10, 0)]) for key, time in events
    ]


def test_incremental_sessionization_matches_single_pass(spark):
    rng, gap = random.Random(0), timedelta(minutes=30)
    times = [
        parse_utc("2024-04-01") + timedelta(minutes=10 * rng.randrange(400))
        for _ in range(200)
    ]
    expected = []
    for time in sorted(times):
        if expected and time - expected[-1][1] <= gap:
            expected[-1] = (expected[-1][0], time, expected[-1][2] + 1)
        else:
            expected.append((time, time, 1))

    def make_events(timestamps: list):
        ones = [1] * len(timestamps)
        return spark.createDataFrame(
            pa.table(
                {"key": ones, "start": timestamps, "end": timestamps, "events": ones}
            )
        )

    initial_df = merge_sessions(make_events(times[:120]), ["key"], "start", "end", gap)
    merged_df = merge_sessions(
        initial_df.unionByName(make_events(times[120:])), ["key"], "start", "end", gap
    )
    assert values(merged_df, "start", "end", "events") == expected
