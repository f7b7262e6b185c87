"""Vectorised helpers for processing Arrow batches within a task.

Ragged arrays are stored as one flat array plus ``offsets``: sequence ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in blocks of this size.
BLOCK_SIZE_BYTES = 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into consecutive slices totalling at most ``max_weight``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. The array must not contain nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine the named columns into a struct array."""
    return pa.record_batch(columns).to_struct_array()


def iter_text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``BLOCK_SIZE_BYTES`` each, without splitting any text."""
    return split_by_weight(np.diff(flatten_bytes(texts)[1]), BLOCK_SIZE_BYTES)


def map_blocks(
    func: Callable[..., pa.Array], texts: pa.Array, *other_columns: pa.Array
) -> pa.Array:
    """Apply ``func`` block by block to ``texts`` and ``other_columns``, and concatenate the results."""
    blocks = list(iter_text_blocks(texts)) or [slice(0, 0)]
    return pa.concat_arrays(
        [
            func(*(column[block] for column in (texts, *other_columns)))
            for block in blocks
        ]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *key_columns: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key_columns`` to about ``rows`` rows per batch, keeping groups intact."""
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_starts = run_offsets(*(batch[name].to_numpy() for name in key_columns))[
            :-1
        ]
        for group_slice in split_by_weight(np.diff(group_starts), rows):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending_group = batch[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and exclusive end byte positions, and the offsets that group the words by text."""
    in_word = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    return (
        starts,
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map each counter value to a pseudorandom 64-bit integer using SplitMix64."""
    values = (values.astype(np.uint64) + np.uint64(1)) * _GOLDEN_RATIO
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    word_ids = segment_ids(chunk_offsets)
    positions = starts[word_ids] + 8 * concat_ranges(0, n_chunks)
    remaining_bytes = (ends[word_ids] - positions).astype(np.uint64)
    chunks = windows[positions] << np.uint64(8) * (
        np.uint64(8) - np.minimum(remaining_bytes, np.uint64(8))
    )
    return splitmix64(
        np.add.reduceat(
            splitmix64(chunks + remaining_bytes * _GOLDEN_RATIO), chunk_offsets[:-1]
        )
    )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star centred on its smallest node, leaving fewer edges than nodes."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    is_leaf = nodes[parent] != nodes
    return nodes[is_leaf], nodes[parent[is_leaf]]
