"""String normalisation functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_string(column: Column | str) -> Column:
    """Cast a column, given as a ``Column`` or by name, to string."""
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def blank_to_null(column: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and non-breaking spaces are preserved."""
    return F.nullif(F.trim(to_string(column)), F.lit(""))


def upper_case(column: Column | str) -> Column:
    """Trim and convert to upper case. Used for codes."""
    return F.upper(blank_to_null(column))


def lower_case(column: Column | str) -> Column:
    """Trim and convert to lower case. Used for categories and addresses."""
    return F.lower(blank_to_null(column))


def title_case(column: Column | str) -> Column:
    """Trim and capitalise only the first letter of each space-separated word. Used for names."""
    # `initcap` uses title case, which differs from upper case for some letters, such as the digraph ǆ.
    words = F.split(lower_case(column), " ")
    capitalised = F.transform(
        words,
        lambda word: F.concat(F.upper(word.substr(1, 1)), F.substr(word, F.lit(2))),
    )
    return F.array_join(capitalised, " ")


def keep_last_chars(column: Column | str, n_chars: int = 4) -> Column:
    """Keep the last ``n_chars`` characters of a sensitive value, without trimming. Shorter values are kept in full."""
    return F.right(to_string(column), F.lit(n_chars))


def string_map(mapping: Mapping[str, str]) -> Column:
    """Build a literal ``map<string,string>`` column."""
    return F.create_map(
        *[F.lit(text) for entry in mapping.items() for text in entry]
    ).cast("map<string,string>")


def translate(column: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the value in ``mapping``, returning null if there is no exact match."""
    return F.try_element_at(string_map(mapping), to_string(column))


def canonical_name(column: Column | str, aliases: Mapping[str, str]) -> Column:
    """Resolve an alias to its canonical name, falling back to title case. Alias keys must be upper case."""
    return F.coalesce(translate(upper_case(column), aliases), title_case(column))
