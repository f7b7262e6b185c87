"""Column profiling for source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.records import source_columns
from tierflow.jobs import job
from tierflow.operators.joins import tagged_union
from tierflow.operators.profiling import unpivot_columns
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.plans.warehouse import open_layers
from tierflow.session import configured, create_literal_df, materialize
from tierflow.sources.landing import source_bytes

PROFILE_KEY = ("source_table", "column_name")

# Computing value counts for every column needs about 25 times the data's Parquet size in memory.
BYTES_PER_TASK = 8 * 2**20


def unpivot_sources(layers: Layers, *id_columns: Column | str) -> DataFrame:
    """Unpivot all source columns into string values, keeping ``id_columns`` on each row."""
    tables = {entity.source: layers.raw(entity) for entity in entities.all_entities()}
    unpivoted = {
        name: unpivot_columns(raw, source_columns(raw), *id_columns)
        for name, raw in tables.items()
    }
    return tagged_union("source_table", unpivoted)


@job
def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each source column: nulls, blanks, padding, distinct values, maximum length and parse failures."""
    layers = open_layers(spark, source)
    # Add a zero-count placeholder per column so that empty tables still appear in the profile.
    records = [
        {"source_table": entity.source, "column_name": name, "count": 0}
        for entity in entities.all_entities()
        for name in source_columns(layers.raw(entity))
    ]
    placeholders = create_literal_df(
        spark,
        records,
        "source_table string, column_name string, value string, count bigint",
    )
    value_counts = (
        unpivot_sources(layers)
        .groupBy(*PROFILE_KEY, "value")
        .count()
        .union(placeholders)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value = F.col("value")
    column_name = F.lower("column_name")
    has_content = F.trim(value) != ""
    parsers = entities.COLUMN_PARSERS
    parse_failed = F.coalesce(
        *[
            F.when(column_name == name, parse("value").isNull())
            for name, parse in parsers.items()
        ]
    )
    profile = value_counts.groupBy(*PROFILE_KEY).agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(~has_content).alias("blank_rows"),
        count_rows_where(has_content & (F.trim(value) != value)).alias("padded_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        F.when(
            column_name.isin(*parsers), count_rows_where(has_content & parse_failed)
        ).alias("unreadable_rows"),
    )
    with configured(spark, _small_task_settings(spark, source_bytes(spark, source))):
        return materialize(profile)


def _small_task_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return Spark settings that limit the partition size both before and after the shuffle."""
    # The shuffled value counts are about twice the size of the input files.
    num_partitions = max(
        2 * input_bytes // BYTES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_TASK),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
