"""Fault injection helpers that crash a job after its data is written but before it is committed."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import TypeVar
from unittest import mock

from tierflow.sources import files, tables

T = TypeVar("T")


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_after(commits: int) -> Iterator[None]:
    """Allow the first ``commits`` table commits, then raise ``Stopped`` on every later attempt."""
    attempt_counter = itertools.count()

    def add_manifest(*args: object) -> None:
        if next(attempt_counter) >= commits:
            raise Stopped
        files.add_manifest(*args)

    with mock.patch.object(tables, "add_manifest", add_manifest):
        yield


def run_with_crash_after_each_commit(job: Callable[[], T], max_attempts: int = 40) -> T:
    """Retry ``job`` until it completes, allowing no commits on the first attempt and one on each retry."""
    for attempt in range(max_attempts):
        with stopping_after(min(attempt, 1)), suppress(Stopped):
            result = job()
            assert attempt, "The job had nothing to store."
            return result
    raise AssertionError("The job makes no progress from one start to the next.")
