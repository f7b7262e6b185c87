"""Read and write token ids as bit-packed binary files for a training data loader.

Directory layout:

- ``tokens/*.bin``: one file per shard of consecutive document ids. Each file has an eight-byte header (``TOKBITS`` and
  the bit width) followed by blocks. Blocks are byte-aligned and hold the ids of whole documents, ``width`` bits each,
  least significant bit first. The width is the smallest that fits every id in the vocabulary.
- ``documents/`` (Parquet): each document's shard, block byte offset, and token offsets within the block and shard.
- ``shards/`` (Parquet, written last): each shard's file and the total token count of all preceding shards.

Each task attempt writes its own file, and only files listed in ``shards/`` are committed. A lost executor may therefore
leave an orphaned file, but a partially written file is never referenced.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm import arrays
from tierflow.llm.frames import limit_arrow_batch_size, sanitize_text
from tierflow.llm.tokenizing import ID_TYPE, broadcast_encoder, vocabulary_size
from tierflow.operators.joins import lookup_join

_MAGIC = b"TOKBITS"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ``ids`` into ``width`` bits each, zero-padded to a multiple of eight ids (``width`` bytes per group)."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"The id {ids.max()} does not fit into {width} bits")
    id_groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(id_groups), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = id_groups[:, lane].astype(np.uint64) << np.uint64(shift)
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.tobytes()


def unpack_bits(packed: bytes, width: int) -> np.ndarray:
    """Unpack the output of :func:`pack_bits` into token ids, including padding."""
    id_groups = np.empty((len(packed) // width, 8), ID_TYPE)
    padded = packed + bytes(width + 8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        lane_view = np.ndarray(len(id_groups), "<u8", padded, first_byte, (width,))
        id_groups[:, lane] = lane_view >> np.uint64(shift) & np.uint64(2**width - 1)
    return id_groups.ravel()


def read_ids(path: str, block_offset: int, start: int, count: int) -> np.ndarray:
    """Read ``count`` ids from index ``start`` of the block at ``block_offset``.

    Only the file header and the required byte range are read.
    """
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as file:
        header = file.read(len(_MAGIC) + 1)
        if header[:-1] != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        width, n_skipped = header[-1], start % 8
        n_bytes = (n_skipped + count + 7) // 8 * width
        packed = file.read_at(n_bytes, block_offset + start // 8 * width)
    if len(packed) < n_bytes:
        raise ValueError(f"{path} ends before the ids that its index lists")
    return unpack_bits(packed, width)[n_skipped : n_skipped + count]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new ``folder`` in ascending document id order.

    Writes one shard per shuffle partition, and each task holds one block in memory at a time. ``folder`` must be
    accessible to Spark and to PyArrow on every executor. Null or empty text is stored as just ``end_id``. Null ids sort
    first, rows with duplicate ids are all stored, ordered by text hash, and other columns are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)
    encoder = broadcast_encoder(documents, tokenizer_path)
    width = max(vocabulary_size(tokenizer_path) - 1, end_id, 1).bit_length()
    folder = _absolute_path(folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block]
            for batch in batches
            for block in arrays.iter_text_blocks(batch["text"])
        )
        if (first_block := next(blocks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        n_written = 0
        file_name = f"tokens/shard-{shard_id:06d}-{uuid.uuid4().hex}.bin"
        filesystem, resolved_path = _resolve_filesystem(f"{folder}/{file_name}")
        filesystem.create_dir(posixpath.dirname(resolved_path))
        with filesystem.open_output_stream(resolved_path) as file:
            file.write(_MAGIC + bytes([width]))
            for block in chain([first_block], blocks):
                ids, offsets = encoder.get().encode(block["text"], end_id)
                block_location = {
                    "shard": shard_id,
                    "file": file_name,
                    "block_offset": file.tell(),
                }
                file.write(pack_bits(ids, width))
                doc_columns = {
                    "in_block": offsets[:-1],
                    "in_shard": n_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                block_columns = {
                    column: pa.repeat(value, len(block))
                    for column, value in block_location.items()
                }
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], **block_columns, **doc_columns}
                )
                n_written += len(ids)

    texts_df = documents.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text).alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    schema = "shard long, file string, block_offset long, in_block long, in_shard long, n_tokens long"
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(
        write_shard, f"doc_id {texts_df.dtypes[0][1]}, {schema}"
    ).write.parquet(f"{folder}/documents")

    index_df = documents.sparkSession.read.parquet(f"{folder}/documents")
    shards_df = index_df.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    # The unpartitioned window is safe because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df.withColumn("start", start).write.parquet(f"{folder}/shards")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's global token offset ``start``, ``n_tokens``, and file location for :func:`read_ids`."""
    shards_df = spark.read.parquet(f"{folder}/shards").select("shard", "start")
    joined_df = lookup_join(
        spark.read.parquet(f"{folder}/documents"), shards_df, "shard", "inner"
    )
    start = (F.col("start") + F.col("in_shard")).alias("start")
    return joined_df.select(
        "doc_id", start, "n_tokens", "file", "block_offset", "in_block"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    n_shards = spark.read.parquet(f"{folder}/shards").count()
    # Repartition explicitly: the index is far smaller than the data it references, so Spark would overload each task.
    return _with_stored_ids(
        token_index(spark, folder).repartitionByRange(max(n_shards, 1), "start"), folder
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read documents like :func:`read_token_files`, clipped to the global token range ``[start, stop)``."""
    lower = F.greatest("start", F.lit(start))
    upper = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    clipped = {
        "start": lower,
        "n_tokens": upper - lower,
        "in_block": F.col("in_block") + lower - F.col("start"),
    }
    return _with_stored_ids(
        token_index(spark, folder).filter(lower < upper).withColumns(clipped), folder
    )


def _with_stored_ids(index_df: DataFrame, folder: str) -> DataFrame:
    folder = _absolute_path(folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            for start, end in pairwise(
                arrays.run_offsets(file_ids, batch["block_offset"].to_numpy())
            ):
                rows = batch[start:end]
                (first_row,), offsets = rows[:1].to_pylist(), arrays.lengths_to_offsets(
                    rows["n_tokens"].to_numpy()
                )
                ids = read_ids(
                    f"{folder}/{first_row['file']}",
                    first_row["block_offset"],
                    first_row["in_block"],
                    int(offsets[-1]),
                )
                yield rows.select(output_cols).append_column(
                    "ids", arrays.to_binary_array(ids, offsets).cast(pa.binary())
                )

    output_cols = ["doc_id", "start", "n_tokens"]
    return index_df.sortWithinPartitions("start").mapInArrow(
        read_blocks, index_df.select(output_cols).schema.add("ids", "binary")
    )


def _absolute_path(folder: str) -> str:
    return folder if urlparse(folder).scheme else os.path.abspath(folder)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if urlparse(path).scheme in ("", "file"):
        return LocalFileSystem(), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return FileSystem.from_uri(path)
