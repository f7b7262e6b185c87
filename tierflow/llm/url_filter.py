"""URL filtering for web pages using hand-written rules and a host blocklist.

Rules and blocklisted hosts are stored as keys in a single Bloom filter cascade. Each URL generates a few candidate keys
and tests them locally, so the pages are neither joined nor shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from tierflow.llm.frames import sanitize_text, unique_column_name, with_struct_fields
from tierflow.operators.joins import lookup_join
from tierflow.session import materialize

# Hostname keywords that indicate advertising, adult content, gambling or spam.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LISTED = "listed"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, from the first ``://`` to the next of ``/?#``, and ``path``, from there up to ``?`` or ``#``.

    ASCII letters in the host are lowercased. Both columns are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url), _URL_PATTERN, group) for group in (1, 2)
    )
    return with_struct_fields(
        pages, F.struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )


def find_suspect_hosts(
    pages: DataFrame, keywords: tuple[str, ...] = SUSPECT_WORDS, url: str = "url"
) -> DataFrame:
    """Build a fallback blocklist: each ``host`` that contains one of ``keywords`` when split on dots and hyphens."""
    hosts_df = with_host_and_path(pages, url).select("host")
    return hosts_df.filter(
        F.arrays_overlap(F.split("host", r"[.\-]"), F.lit(list(keywords)))
    ).distinct()


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url: str = "url",
    max_filter_bytes: int = 2**24,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``listed_host`` to every page.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. ``rule`` is the longest match, as concatenated host and path; ties prefer block over
    allow, then the longer host. A page with no matching rule is blocked if its host or a parent domain is a ``host`` in
    ``blocklist``, and is allowed otherwise. ``listed_host`` is the longest blocklist match.

    Null or malformed URLs are therefore allowed. Entries with no host or an unknown verdict are ignored, and a null
    path matches every path. All rows are kept, including duplicates, and existing columns with the output names are
    overwritten. If the filters would exceed ``max_filter_bytes``, matching falls back to a join with the same result.
    ``pages`` is scanned twice.
    """
    valid_rules_df = rules.filter(F.col("verdict").isin("allow", "block")).select(
        "host", "path", "verdict"
    )
    blocked_hosts_df = blocklist.select(
        "host", F.lit("").alias("path"), F.lit(_LISTED).alias("verdict")
    )
    entry_key = _key(
        _ascii_lower(F.col("host")), F.coalesce("path", F.lit("")), F.col("verdict")
    )
    entries_df = materialize(
        valid_rules_df.unionByName(blocked_hosts_df)
        .filter("host <> ''")
        .select(entry_key.alias("key"))
    )

    keys_col = unique_column_name(pages, "_keys")
    parsed_df = with_host_and_path(pages, url).withColumn(
        keys_col, _candidate_keys(entries_df)
    )
    try:
        cascade = build_cascade(
            entries_df, parsed_df.select(F.explode(keys_col)), max_filter_bytes
        )
        matched_df = with_struct_fields(
            parsed_df, F.struct(F.filter(keys_col, cascade.contains).alias(keys_col))
        )
    except CascadeTooLargeError:
        matched_df = _match_keys_by_join(parsed_df, keys_col, entries_df)

    rule = _longest_match(F.filter(keys_col, lambda key: key["verdict"] != _LISTED))
    listed_host = _longest_match(
        F.filter(keys_col, lambda key: key["verdict"] == _LISTED)
    )["name"]
    verdict = F.coalesce(
        rule["verdict"], F.when(listed_host.isNull(), "allow").otherwise("block")
    )
    return matched_df.withColumns(
        {"rule": rule["name"], "verdict": verdict, "listed_host": listed_host}
    ).drop(keys_col)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _key(host: Column, path: Column, verdict: Column) -> Column:
    return F.struct(host.alias("host"), path.alias("path"), verdict.alias("verdict"))


def _candidate_keys(entries_df: DataFrame) -> Column:
    """Build one lookup key per distinct entry shape: host label count, path length and verdict.

    The number of shapes is bounded by the longest entry, not by the number of entries.
    """
    shapes_df = entries_df.select(
        F.size(F.split("key.host", r"\.")).alias("labels"),
        F.length("key.path").alias("characters"),
        "key.verdict",
    )
    shapes_json = json.dumps(
        [shape.asDict() for shape in sorted(shapes_df.distinct().collect())]
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return _key(domain, F.left("path", shape["characters"]), shape["verdict"])

    return F.transform(
        F.from_json(F.lit(shapes_json), f"array<{shapes_df.schema.simpleString()}>"),
        build_key,
    )


def _match_keys_by_join(
    parsed_df: DataFrame, keys_col: str, entries_df: DataFrame
) -> DataFrame:
    matches_col = unique_column_name(parsed_df, "_found")
    candidates_df = (
        parsed_df.select(keys_col).distinct().withColumn("key", F.explode(keys_col))
    )
    matches_df = (
        lookup_join(candidates_df, entries_df.distinct(), "key", "left_semi")
        .groupBy(keys_col)
        .agg(F.collect_list("key").alias(matches_col))
    )
    return (
        lookup_join(parsed_df, matches_df, keys_col)
        .drop(keys_col)
        .withColumnRenamed(matches_col, keys_col)
    )


def _longest_match(keys: Column) -> Column:
    def build_sort_key(key: Column) -> Column:
        name = F.concat(key["host"], key["path"])
        sort_fields = {
            "length": F.length(name),
            "verdict": key["verdict"],
            "host": F.length(key["host"]),
            "name": name,
        }
        return F.struct(*[value.alias(field) for field, value in sort_fields.items()])

    return F.array_max(F.transform(keys, build_sort_key))
