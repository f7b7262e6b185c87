"""JSON serialisation, hashing and masking of source rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.text import keep_last_chars


def source_columns(df: DataFrame) -> list[str]:
    """Return the source column names, excluding underscore-prefixed metadata columns."""
    return [name for name in df.columns if not name.startswith("_")]


@cache
def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or spaces."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def masked_columns(columns: Sequence[str], sensitive: Collection[str]) -> list[Column]:
    """Return ``columns``, truncating sensitive ones to their last four characters. Names match case-insensitively."""
    masked_names = {name.lower() for name in sensitive}
    return [
        (
            keep_last_chars(named(name)).alias(name)
            if name.lower() in masked_names
            else named(name)
        )
        for name in columns
    ]


def record(columns: Sequence[str], sensitive: Collection[str] = ()) -> Column:
    """Build a struct from the raw values of ``columns``, masking the ``sensitive`` ones."""
    return F.struct(*masked_columns(columns, sensitive))


def to_json_record(value: Column | str) -> Column:
    """Serialise a record as compact JSON. Null fields are omitted so that new columns do not alter existing records."""
    return F.to_json(value, {"timeZone": "UTC", "ignoreNullFields": "true"})


def row_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the unmasked JSON record.

    The hash is identical for redelivered rows and serves as a deterministic tie-breaker between versions.
    """
    return F.sha2(to_json_record(record(columns)), 256)


def fingerprint(raw_df: DataFrame) -> Column:
    """Compute ``_row_hash`` for raw rows, preserving any existing hash, such as one in a masked copy of a source."""
    computed_hash = row_hash(source_columns(raw_df))
    return (
        F.coalesce("_row_hash", computed_hash)
        if "_row_hash" in raw_df.columns
        else computed_hash
    ).alias("_row_hash")


def mask_raw_records(raw_df: DataFrame, sensitive: Collection[str]) -> DataFrame:
    """Mask the ``sensitive`` columns of raw rows, keeping the row hash of the unmasked values."""
    return raw_df.select(
        *masked_columns(raw_df.drop("_row_hash").columns, sensitive),
        fingerprint(raw_df),
    )
