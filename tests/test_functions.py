"""Tests for column expressions, using hand-picked values."""

from __future__ import annotations

import hashlib
import json
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.landing import CARD_NUMBER, parse_utc
from tierflow.functions import amounts, geo, parsing, records, text, times
from tierflow.plans.entities import normalize_country, country_to_region


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on column ``v`` maps each dict key to its value."""

    def check(expression: Column, expected: dict) -> None:
        df = spark.createDataFrame(pa.table({"v": list(expected)}))
        assert (
            dict(
                zip(
                    expected,
                    df.select(expression).toArrow()[0].to_pylist(),
                    strict=True,
                )
            )
            == expected
        )

    return check


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_sql_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_blank_to_null_trims_only_ascii_spaces(check):
    check(
        text.blank_to_null("v"),
        {" a ": "a", "": None, "  ": None, None: None, "\t": "\t", "\xa0a": "\xa0a"},
    )


def test_title_case_splits_words_on_spaces_only(check):
    check(
        text.title_case("v"),
        {" mary-ann  O'NEIL": "Mary-ann  O'neil", "ÉVA ö": "Éva Ö", "a\tb": "A\tb"},
    )
    check(text.title_case("v"), {"ǆon": "Ǆon", " ": None})


def test_masking_preserves_trailing_characters(check):
    check(
        text.keep_last_chars("v"),
        {CARD_NUMBER: "3333", "1111 22 ": " 22 ", "12": "12", "": "", None: None},
    )


def test_normalizes_countries_and_maps_them_to_regions(check):
    check(
        normalize_country("v"),
        {" usa": "United States", "uk": "United Kingdom", "U.S.": "U.s.", " ": None},
    )
    check(
        country_to_region(normalize_country("v")),
        {"u.s.a.": "North America", "UK": None, "JAPAN": "Asia", None: None},
    )


@pytest.mark.usefixtures("either_sql_mode")
def test_parses_integers(check):
    valid = {"+7": 7, " -3\t": -3, "007": 7, "2147483647": 2**31 - 1}
    check(
        parsing.to_int("v"),
        valid | dict.fromkeys(["2147483648", "1.0", "1e2", "two", "", None]),
    )


@pytest.mark.usefixtures("either_sql_mode")
def test_parses_decimals(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "2.5e1": "25",
        ".5": "0.5",
        "99999999.994": "99999999.99",
    }
    valid |= dict.fromkeys(["1e-10000", "0e50", "-7e-99999999999999"], "0") | {
        "5e-3": "0.01"
    }
    invalid = ["99999999.995", "1e999999999", "4,50", "$4.50", "NaN", "１２", None]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(parsing.to_decimal("v", precision=10), expected)


@pytest.mark.usefixtures("either_sql_mode")
def test_parses_doubles(check):
    check(
        parsing.to_double("v"),
        {" 48.2 ": 48.2, "-inf": -math.inf, "48,21": None, "12.5d": None, "n/a": None},
    )
    check(F.isnan(parsing.to_double("v")), {"NaN": True})


@pytest.mark.usefixtures("either_sql_mode")
def test_parses_timestamps_as_utc_unless_offset_is_given(check):
    valid = {
        "2024-03-10 02:30:00": "2024-03-10 02:30",
        "2024-05-01T09:30:00.123Z": "2024-05-01 09:30:00.123",
        "2024-05-01T23:30:00-02:00": "2024-05-02 01:30",
        "2024-05-01T09:30+09:00": "2024-05-01 00:30",
        " 2024-05-01\t": "2024-05-01",
        "1969-12-31 23:59:59": "1969-12-31 23:59:59",
    }
    invalid = [
        "01/05/2024",
        "2024-02-30 10:00:00",
        "2024-05-01 25:00:00",
        "09:30:00",
        "now",
        "",
        None,
    ]
    check(
        parsing.to_instant("v"),
        {raw: parse_utc(value) for raw, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_to_instant_leaves_timestamp_column_unchanged(check):
    check(
        parsing.to_instant("v"),
        {parse_utc("2024-05-01 09:30"): parse_utc("2024-05-01 09:30")},
    )


def test_date_arithmetic_ignores_session_time_zone(check):
    check(
        times.utc_day("v"),
        {
            parse_utc("2024-05-02 00:00"): date(2024, 5, 2),
            parse_utc("1969-12-31 23:59"): date(1969, 12, 31),
        },
    )
    check(
        times.add_duration("v", times.DAY),
        {parse_utc("2024-03-09 20:00"): parse_utc("2024-03-10 20:00")},
    )
    check(
        times.week_start("v"),
        {date(2024, 5, 5): date(2024, 4, 29), date(2024, 5, 6): date(2024, 5, 6)},
    )


def test_seconds_between_rounds_down(check):
    elapsed_seconds = times.seconds_between(
        F.lit(parse_utc("2024-05-01 00:00:01")), "v"
    )
    check(
        elapsed_seconds,
        {parse_utc("2024-05-01 00:00:02.9"): 1, parse_utc("2024-05-01 00:00:00.9"): -1},
    )


def test_card_number_is_masked_in_record_but_included_in_hash(spark):
    raw_data = {"id": 1, "a.b c": 'say "hi"\\\n 🥐', "CardNumber": CARD_NUMBER}
    df = spark.createDataFrame([(*raw_data.values(), "metadata")], [*raw_data, "_meta"])
    df = df.withColumn("added_later", F.lit(None).cast("string"))
    masked_json = records.to_json_record(
        records.record(records.source_columns(df), sensitive=["cardnumber"])
    )
    record, digest = df.select(masked_json, records.fingerprint(df)).first()
    unmasked_json = json.dumps(raw_data, ensure_ascii=False, separators=(",", ":"))
    assert record == unmasked_json.replace(CARD_NUMBER, CARD_NUMBER[-4:])
    assert digest == hashlib.sha256(unmasked_json.encode()).hexdigest()


def round_half_up(number: Fraction) -> int:
    return int(abs(number) + Fraction(1, 2)) * (-1 if number < 0 else 1)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), st.integers(1, 10**12)),
        min_size=1,
        max_size=50,
    )
)
@example(
    [(1, 2), (-1, 2), (201, 200), (1, 20000), (-1, 20000), (10**11, 2 * 10**11 + 1)]
)
def test_ratios_are_rounded_once_half_away_from_zero(spark, pairs):
    cents, counts = zip(*pairs, strict=True)
    df = spark.createDataFrame(pa.table({"cents": cents, "count": counts}))
    amount = F.col("cents") * F.lit(Decimal("0.01"))
    actual = df.select(
        amounts.average(amount, "count"), amounts.percent("cents", "count")
    ).collect()
    ratios = [Fraction(*pair) for pair in pairs]
    assert actual == [
        (Decimal(round_half_up(ratio)) / 100, round_half_up(10_000 * ratio) / 100)
        for ratio in ratios
    ]


def test_division_by_zero_returns_null(check):
    for ratio_fn in (
        amounts.average,
        amounts.percent,
        amounts.growth_percent,
        amounts.fraction,
    ):
        check(ratio_fn(F.lit(1), "v"), {0: None})


@pytest.mark.parametrize(
    ("here", "there", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((10, 20), (-10, -160), 180),
        ((48, 9), (48, 9), 0),
    ],
)
def test_great_circle_distance_handles_antimeridian_pole_and_antipodes(
    spark, here, there, degrees
):
    endpoints = [
        geo.position(F.lit(latitude), F.lit(longitude))
        for latitude, longitude in (here, there)
    ]
    (distance_km,) = spark.range(1).select(geo.great_circle_km(*endpoints)).first()
    assert distance_km == pytest.approx(
        math.radians(degrees) * geo.EARTH_RADIUS_KM, rel=1e-12
    )
