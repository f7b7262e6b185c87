"""Spark session configuration, checkpoint directories and materialization helpers."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# The only settings the plans depend on, and therefore the only defaults a job applies to a caller-provided session.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task that writes to a few partitions keep a writer open for each, instead of sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A task may sort its entire input, and rows take at least five times their on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
}

LAUNCH_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Casting and hashing cost far more per byte than reading, so small inputs are worth splitting too.
    "spark.sql.files.openCostInBytes": "256k",
    # Listing a few months of daily partitions on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key from skew handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike legacy INT96, this encoding has the statistics that let pushed-down filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch runs the same plans, so cache the generated code and share it across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet data expands about fourfold when shuffled.
_INPUT_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 200_000
_SIZED_PARTITIONS_SETTING = "spark.tierflow.sizedPartitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tierflow").config(
        map={**LAUNCH_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the SQL defaults that the jobs rely on, without overriding values set by the caller."""
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def tune_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Set the shuffle partition count from the input size, unless the caller has set it explicitly."""
    setting = "spark.sql.shuffle.partitions"
    if spark.conf.get(setting, None) in (
        None,
        spark.conf.get(_SIZED_PARTITIONS_SETTING, None),
    ):
        num_partitions = min(
            get_input_bytes() // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS
        )
        for name in (setting, _SIZED_PARTITIONS_SETTING):
            spark.conf.set(
                name, max(num_partitions, spark.sparkContext.defaultParallelism)
            )


def new_checkpoint_dir(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = _local_temp_dir()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tierflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_checkpoint_dir(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner puts the size of ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to the actions run inside the block, then restore the previous values."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as metrics, without starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
