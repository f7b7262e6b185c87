"""Batch and streaming readers for source tables.

A source is either a landing folder, where each table is a file or growing folder named ``<name>.parquet``, or
``catalog:<schema>`` for the append-only tables of that schema in the Spark catalog. A pattern such as
``catalog:<schema>.sales_*`` replaces the ``raw_`` table prefix. To override a source table's name entirely, set
``spark.tierflow.table.<name>``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierflow.session import estimated_bytes
from tierflow.sources.files import escape_glob, is_folder, get_size_bytes

ARRIVAL_COLUMN = "_arrived_at"
CATALOG_PREFIX = "catalog:"
TABLE_NAME_SETTING = "spark.tierflow.table"
BATCH_BYTES_SETTING = "spark.tierflow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 2**40

# The ingestion timestamp to use: a source column name, a fixed datetime, or None for the current time.
Clock = str | datetime | None


def read_source(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read all rows of a source table, merging the schemas of its landing files."""
    name = resolve_table_name(spark, source, name)
    if source.startswith(CATALOG_PREFIX):
        return spark.read.table(name)
    return _read_files(spark, f"{source}/{name}.parquet")


def stream_source(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table as a stream, using its current schema."""
    name = resolve_table_name(spark, source, name)
    if source.startswith(CATALOG_PREFIX):
        # Table formats that support this option skip commits that rewrite rows; file-based tables ignore it.
        return _rate_limited_reader(spark).option("skipChangeCommits", True).table(name)
    path = f"{source}/{name}.parquet"
    # A file stream cannot monitor a single file, so use a glob that matches only that file.
    stream_path = (
        escape_glob(path)
        if is_folder(spark, path)
        else f"{escape_glob(source)}/{{{name}.parquet}}"
    )
    return stream_files(spark, stream_path, _read_files(spark, path).schema)


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files as a stream."""
    return _rate_limited_reader(spark).schema(schema).parquet(path)


def with_lineage(
    rows: DataFrame, name: str, clock: Clock = ARRIVAL_COLUMN
) -> DataFrame:
    """Add the ``_source_table`` and ``_ingested_at`` lineage columns."""
    return rows.withColumns(
        {"_source_table": F.lit(name), "_ingested_at": _clock_to_timestamp(clock)}
    )


def resolve_table_name(spark: SparkSession, source: str, name: str) -> str:
    """Resolve a logical table ``name`` to its physical name in ``source``, schema-qualified for catalog sources."""
    schema = source.removeprefix(CATALOG_PREFIX)
    pattern = name
    if source.startswith(CATALOG_PREFIX) and "*" in source:
        schema, _, pattern = schema.rpartition(".")
    physical_name = spark.conf.get(
        f"{TABLE_NAME_SETTING}.{name}", pattern.replace("*", name.removeprefix("raw_"))
    )
    return (
        f"{schema}.{physical_name}"
        if source.startswith(CATALOG_PREFIX)
        else physical_name
    )


def source_bytes(spark: SparkSession, source: str) -> int:
    """Return the total size of ``source`` in bytes, from file sizes for a folder or catalog statistics for a schema."""
    if not source.startswith(CATALOG_PREFIX):
        return get_size_bytes(spark, source)
    schema = resolve_table_name(spark, source, "any").rpartition(".")[0]
    tables = spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary").collect()
    sizes = (
        estimated_bytes(spark.table(f"{schema}.`{table.tableName}`"))
        for table in tables
    )
    # Spark reports Long.MaxValue as the size of a table without statistics.
    return sum(size for size in sizes if size < 2**63 - 1)


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(escape_glob(path))


def _rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps the micro-batch size so that a backlog is processed in restartable steps."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    # With the default maxFileAge, Spark silently skips new files last modified over a week before the latest file.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def _clock_to_timestamp(clock: Clock) -> Column:
    if clock is None:
        return F.current_timestamp()
    return F.col(clock).cast("timestamp") if isinstance(clock, str) else F.lit(clock)
