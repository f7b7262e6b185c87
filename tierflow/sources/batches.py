"""Micro-batch processing of streaming sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.sources.tables import Batch, Table

BatchHandler = Callable[[DataFrame, Batch], None]


def process_available_batches(
    stream: DataFrame, base_dir: str, name: str, handler: BatchHandler
) -> None:
    """Process all available data in ``stream`` with ``handler``, then stop.

    Offsets are checkpointed under ``base_dir``. An interrupted batch is replayed with the same rows and batch ID, so
    a handler that passes its ``Batch`` to every write stores each row exactly once. If no data is available, the
    handler receives an empty batch with ID -1, which creates missing tables and leaves existing ones unchanged.
    """
    errors: list[Exception] = []
    batch_ids: list[int] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_ids.append(batch_id)
        try:
            handler(batch_df, Batch(name, batch_id))
        except Exception as error:
            errors.append(error)
            raise

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{base_dir}/_positions/{name}"
    )
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    if not batch_ids:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in stream.schema
        ]
        handler(stream.sparkSession.range(1).select(*columns).limit(0), Batch(name, -1))


def ingest_stream(table: Table, stream: DataFrame) -> None:
    """Append the rows added to ``stream`` since the last call, evolving the table schema to include new columns."""
    process_available_batches(stream, table.path, "source", table.append)
