"""The jobs that can be run by name.

A job is a function of a session and a source location that returns a DataFrame. A job that keeps tables also takes
a ``target`` folder: pass the same one again to continue from the stored state, or none to start afresh in the
shared working folder.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tierflow.session import apply_defaults, tune_shuffle_partitions
from tierflow.sources.landing import source_bytes

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "quality", "streaming", "analytics", "models")

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer ``function`` on the command line and size its shuffles by its source, unless the caller has done so."""

    @wraps(function)
    def run(spark: SparkSession, source: str, *args, **kwargs) -> DataFrame:
        apply_defaults(spark)
        tune_shuffle_partitions(spark, lambda: source_bytes(spark, source))
        return function(spark, source, *args, **kwargs)

    _job_registry[function.__name__] = run
    return run


def all_jobs() -> dict[str, Job]:
    """Every job of the library, by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"tierflow.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
