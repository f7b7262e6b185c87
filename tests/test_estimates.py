"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql, values
from tierflow.analytics.geography import (
    approx_basket_percentiles,
    approx_customer_reach,
)
from tierflow.definitions import get_definition
from tierflow.operators.profiling import find_frequent_values
from tierflow.sources.tables import Table


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_basket_percentiles_are_observed_amounts_within_half_percent_rank_error(
    spark, source
):
    groups = (
        run_sql(get_definition("shop_sales"), source)
        .to_pandas()
        .groupby(["country", "payment_method"])
        .total_price
    )
    estimates = values(approx_basket_percentiles(spark, source))
    assert len(estimates) == groups.ngroups
    for country, payment_method, transaction_count, *quantiles in estimates:
        amounts = groups.get_group((country, payment_method))
        assert transaction_count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (amounts == estimate).any()
            assert (
                (amounts < estimate).mean() - 0.005
                <= probability
                <= (amounts <= estimate).mean() + 0.005
            )


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    key = (
        F.when(F.col("id") < 1000, -1)
        .when(F.col("id") < 1999, -2)
        .when(F.col("id") >= 30_000, F.col("id"))
    )
    df = spark.range(100_000).select(key.alias("key"))
    assert values(find_frequent_values(df, ["key"], one_in=100)) == [
        ("key", "-1", 1000)
    ]
