"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import arrays
from tierflow.operators.graphs import connected_components
from tierflow.operators.joins import lookup_join

T = TypeVar("T")


def sanitize_text(column: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    Processing a batch takes several times its size in memory, and a worker retains its peak allocation.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 4 * arrays.BLOCK_SIZE_BYTES)


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column and any other columns in size-bounded blocks."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        return arrays.map_blocks(func, *columns)

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_blocks, return_type)


def document_key(id_column: str, text_column: str) -> Column:
    """Return the composite key that identifies and sorts documents: the id (nulls first), then a hash of the text."""
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    The struct is wrapped in a generator expression so that later filters and projections cannot re-evaluate it.
    """
    temp_column = unique_column_name(df, "_fields")
    df = df.select("*", F.explode_outer(F.array(struct)).alias(temp_column))
    return df.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    label: str = "quality",
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample at most ``max_examples`` labelled ids by hash and return their documents with the ``label`` column.

    Null ids and labels other than 0 and 1 are ignored; an id with both labels gets 0. The limit makes the sampled
    labels safe to broadcast, so the texts are never shuffled.
    """
    valid_labels = labels.filter(
        F.col(id_column).isNotNull() & F.col(label).cast("int").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy(id_column).agg(
        F.min(F.col(label).cast("int")).alias(label)
    )
    sampled_labels = deduplicated_labels.orderBy(
        F.xxhash64(id_column), id_column
    ).limit(max_examples)
    return documents.drop(label).join(F.broadcast(sampled_labels), id_column)


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes (node, first_id, ...)``: the minimum ``first_id`` of each connected component."""
    components = connected_components(edges).select("node", "component")
    component_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    assignments = lookup_join(components, component_ids, "component").drop("component")
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


class WorkerSingleton(Generic[T]):
    """An object, such as a tokenizer, built lazily once per Python worker from a broadcast model file."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], T], content: bytes
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"content": content})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]
