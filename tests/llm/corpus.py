"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ne ti lo ru the an er in qué zü sch".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    "  leading and trailing  ",
    "no break space   x　 y\u0085 z\x1c \x1f w",
    "ÄÖÜ İstanbul ǅ ß 日本語のテキスト 🙂🙂 é",
    "it's we'll 'tis  'd 12345 3.14 ... !!!",
    "line\r\nline\r\n\nline\n \nline\r\n",
    "a\x00b <|endoftext|> <s> ▁ mark▁ ﻿�",
    "#*$%&|<> 100% <b>",
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences and lines of random pseudo-words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [24, 2, 1])[0] for word in words
    ).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by adding symbols, uppercasing or repeating words."""
    words = prose(seed, n_words).split()
    variants = [
        [f"{w}###" for w in words],
        [f"{w.upper()}!!" for w in words],
        [w for w in words[::6] for _ in range(6)],
    ]
    return " ".join(variants[seed % 3])


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: dict[str, pa.DataType]
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(table).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, rows, {"doc_id": pa.int64(), "text": pa.string()})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows as dictionaries, keyed by the value of the first column."""
    return {row[df.columns[0]]: row for row in df.toArrow().to_pylist()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
