"""Test the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparing import values
from tests.landing import make_parent_rows, sale, parse_utc
from tierflow.cli import build_parser, main
from tierflow.jobs import all_jobs


def parse_cli_args(command_line: str):
    return build_parser().parse_args(command_line.split())


def test_options_are_parsed_as_job_parameter_types():
    assert parse_cli_args("franchise_trade_areas in --walking-km 0.5").walking_km == 0.5
    assert parse_cli_args(
        "late_sales_restatement in --cutoff 2024-05-01T02:00+02:00"
    ).cutoff == parse_utc("2024-05-01")
    assert parse_cli_args("refresh_incremental in --release").release
    assert not parse_cli_args("refresh_incremental in").release


@pytest.mark.parametrize(
    ("text", "clock"),
    [("now", None), ("2024-06-01", parse_utc("2024-06-01")), ("sent_at", "sent_at")],
)
def test_clock_option_accepts_now_timestamp_or_column_name(text, clock):
    assert parse_cli_args(f"refresh_full in --clock {text}").clock == clock


def test_date_options_have_no_hardcoded_default(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("late_sales_restatement in")
    assert "required: --cutoff" in capsys.readouterr().err
    assert parse_cli_args("refresh_full in").clock is None


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    help_text = build_parser().format_help()
    assert not [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ]


def test_refresh_then_query_warehouse(spark, landing, target, tmp_path, capsys):
    main(
        [
            "refresh_full",
            landing.deliver(*make_parent_rows(), sale(1)),
            "--target",
            target,
            "--clock",
            "now",
        ]
    )
    assert "supplier_performance" in capsys.readouterr().out
    main(
        [
            "sql",
            target,
            "SELECT product, revenue FROM product_performance",
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/answer")) == [("Bun", 2.5)]
    main(["unused_folders", target])
    assert target not in capsys.readouterr().out
