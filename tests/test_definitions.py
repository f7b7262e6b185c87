"""Tests that every job with a SQL definition matches it on edge-case and empty inputs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.landing import Landing
from tierflow import may_2024
from tierflow.definitions import list_definitions, get_definition
from tierflow.jobs import all_jobs
from tierflow.plans.cleaning import quarantine_records

JOBS = {name: getattr(may_2024, name, job) for name, job in all_jobs().items()}
JOBS_WITH_SQL = [name for name in JOBS if name in list_definitions()]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def job_futures(
    request: pytest.FixtureRequest, source: str
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' jobs in a thread pool, since one job on such small inputs leaves most cores idle."""
    spark = request.getfixturevalue("spark")
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(JOBS[name], spark, source) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return Landing(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(scope="module")
def on_odd_rows(request, awkward):
    yield from job_futures(request, awkward)


@pytest.fixture(scope="module")
def on_no_rows(request, empty):
    yield from job_futures(request, empty)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(on_odd_rows, awkward, name, capsys):
    result_df = on_odd_rows[name].result()
    assert_same_rows(result_df, run_sql(get_definition(name), awkward))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_sources(on_no_rows, empty, name):
    result_df = on_no_rows[name].result()
    if name in JOBS_WITH_SQL:
        assert_same_rows(result_df, run_sql(get_definition(name), empty))
    elif name == "refresh_incremental":
        assert_same_rows(result_df, run_sql(get_definition("refresh_full"), empty))
    else:
        assert result_df.collect() == []


def test_quarantine_matches_sql_definition_except_for_timestamp(spark, awkward):
    result_df = quarantine_records(spark, awkward)
    assert_same_rows(
        result_df.drop("quarantined_at"),
        run_sql(get_definition("rejected_rows"), awkward),
    )
    assert result_df.filter("quarantined_at IS NULL").isEmpty()
