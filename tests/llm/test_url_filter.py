"""Test URL filtering and the underlying Bloom filter cascade. All URLs are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql, values
from tests.llm.corpus import make_df, get_physical_plan
from tierflow.definitions import get_definition
from tierflow.llm import queries
from tierflow.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from tierflow.llm.url_filter import apply_url_rules

RULE_COLUMNS = dict.fromkeys(["verdict", "host", "path"], pa.string())
RULES = [
    *queries.URL_RULES,
    ("allow", "tie.test", "/"),
    ("block", "TIE.test", "/"),
    ("block", "any.test", None),
    ("allow", "bad.test", "/good"),
    ("block", None, "/"),
    ("maybe", "test", "/"),
]
CASES = {
    "https://a.example.net/en/1?x=/de/": ("example.net/en/", "allow"),
    "HTTP://Example.NET/en/": ("example.net/en/", "allow"),
    "https://example.net/EN/": ("net/", "block"),
    "https://example.net/en": ("net/", "block"),
    "https://badexample.net/en/": ("net/", "block"),
    "https://example.net": (None, "allow"),
    "https://example.net?/en/": (None, "allow"),
    "https://example.net:80/": (None, "allow"),
    "https://planet/": (None, "allow"),
    "://net/#://org/fr/": ("net/", "block"),
    "https://É.example.com/de/\nü": ("example.com/de/", "block"),
    "https://casino.example.org/fr/": ("org/fr/", "allow"),
    "https://" + "a." * 50_000 + "org/fr/" + "x" * 100_000: ("org/fr/", "allow"),
    "https://tie.test/": ("tie.test/", "block"),
    "https://any.test": ("any.test", "block"),
    "https://www.bad.test/goods": ("bad.test/good", "allow"),
    "https://www.bad.test/": (None, "block"),
    "https://notbad.test/": (None, "allow"),
    "example.net/de/": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def make_hosts_df(spark, *hosts):
    return make_df(spark, [(host,) for host in hosts], {"host": pa.string()})


def pages(spark, urls):
    return make_df(spark, enumerate(urls), {"page_id": pa.int64(), "url": pa.string()})


def test_cascade_is_exact_over_universe_and_smaller_than_key_list(spark):
    universe_df = spark.range(60_000).selectExpr(
        "if(id > 0, concat('host', id), NULL) AS key", "id"
    )
    members_df = spark.range(7, 70_000, 7).selectExpr("concat('host', id)")
    cascade = build_cascade(members_df.union(members_df), universe_df.select("key"))
    assert values(universe_df.filter(cascade.contains(F.col("key"))), "id") == list(
        range(7, 60_000, 7)
    )
    assert (
        len(cascade.levels) >= 3
        and 8 * sum(level.n_words for level in cascade.levels) < 2 * 10_000
    )
    with pytest.raises(CascadeTooLargeError):
        build_cascade(members_df, universe_df.select("key"), max_bytes=1000)


@pytest.mark.parametrize("max_filter_bytes", [2**20, 0])
def test_applies_longest_matching_rule_and_falls_back_to_blocklist(
    spark, max_filter_bytes
):
    pages_df = pages(spark, [*CASES, *CASES]).withColumns(
        {"verdict": F.lit("clash"), "_keys": F.lit("kept")}
    )
    blocklist_df = make_hosts_df(
        spark, "Bad.test", "bad.test", "casino.example.org", None, ""
    )
    result_df = apply_url_rules(
        pages_df,
        make_df(spark, RULES, RULE_COLUMNS),
        blocklist_df,
        max_filter_bytes=max_filter_bytes,
    )
    actual = values(result_df, "url", "rule", "verdict", "_keys")
    assert len(actual) == 2 * len(CASES) and set(actual) == {
        (url, *outcome, "kept") for url, outcome in CASES.items()
    }


def test_handles_empty_pages_rules_and_blocklist(spark):
    assert (
        apply_url_rules(
            pages(spark, []),
            make_df(spark, RULES, RULE_COLUMNS),
            make_hosts_df(spark, "a"),
        ).collect()
        == []
    )
    result_df = apply_url_rules(
        pages(spark, ["http://A.net/b?c"]),
        make_df(spark, [], RULE_COLUMNS),
        make_hosts_df(spark),
    )
    assert values(result_df, "host", "path", "rule", "verdict") == [
        ("a.net", "/b", None, "allow")
    ]


def test_job_matches_reference_sql_without_join_shuffle_or_udf(spark, sample, tmp_path):
    urls = [*values(spark.read.parquet(f"{sample}/pages.parquet"), "url"), *CASES]
    pages(spark, urls).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.url_filters(spark, str(tmp_path))
    assert not [
        operator
        for operator in ("Join", "Exchange", "Python", "Arrow")
        if operator in get_physical_plan(result_df)
    ]
    assert_same_rows(result_df, run_sql(get_definition("url_verdicts"), tmp_path))
