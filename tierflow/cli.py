"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tierflow.jobs import Job, all_jobs
from tierflow.plans.warehouse import Warehouse
from tierflow.session import build_session, create_literal_df
from tierflow.sources.catalog import create_views
from tierflow.sources.landing import Clock

_DESCRIPTION = "Clean a shop chain's feeds and report on them."
_HELP = {
    "source": "a landing folder, catalog:<schema>, or the target of a refresh",
    "target": "the folder that keeps the tables and read positions between runs",
    "clock": "the time of ingestion: now, an ISO time or the name of a source column",
    "cutoff": "the ISO time that separates earlier deliveries from later ones",
    "schema": "a schema of the catalog in which to offer the tables as views, now and after every later run",
    "also": "further entities to refresh from now on, comma-separated: shipments",
    "ids": "a Parquet table with a column customer_id",
    "lapsed_since": "an ISO day; customers without a sale since then are erased",
    "condition": "SQL over the entity's typed columns",
    "release": "also let out the quarantined sales whose shop and customer have arrived since",
}


def sql(spark: SparkSession, target: str, query: str) -> DataFrame:
    """Run a SQL query against the tables written by a refresh, including its expectation_log."""
    warehouse = Warehouse(spark, target)
    create_views([*warehouse.tables(), warehouse.log.table])
    return spark.sql(query)


def unused_folders(spark: SparkSession, target: str) -> DataFrame:
    """List warehouse folders that no current table references. Run between refreshes; nothing is deleted."""
    return create_literal_df(
        spark,
        [{"path": path} for path in Warehouse(spark, target).unused_folders()],
        "path string",
    )


def build_parser(
    jobs: Mapping[str, Job] | None = None, about: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all library jobs plus ``sql`` and ``unused_folders``."""
    parser = argparse.ArgumentParser(prog="tierflow", description=about)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (
        jobs or {**all_jobs(), "sql": sql, "unused_folders": unused_folders}
    ).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    about: str = _DESCRIPTION,
) -> None:
    """Run the selected job and print its result or write it to Parquet."""
    options = vars(build_parser(jobs, about).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierflow").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name = parameter.name
        default = parameter.default
        converter = _get_arg_converter(hints[parameter.name])
        option = f"--{name.replace('_', '-')}"
        help_text = _HELP.get(name, "")
        if default is inspect.Parameter.empty and hints[name] is datetime:
            parser.add_argument(option, type=converter, required=True, help=help_text)
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, type=converter, help=help_text)
        elif default is False:
            parser.add_argument(option, action="store_true", help=help_text)
        else:
            parser.add_argument(
                option,
                type=converter,
                default=default,
                help=f"{help_text} (default: %(default)s)",
            )


def _get_arg_converter(hint: object) -> Callable[[str], object]:
    if hint == Clock:
        return _clock
    arg_type = next(iter(get_args(hint)), hint)
    return _parse_timestamp if arg_type is datetime else arg_type


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _clock(text: str) -> Clock:
    if text == "now":
        return None
    return _parse_timestamp(text) if text[:1].isdigit() else text
