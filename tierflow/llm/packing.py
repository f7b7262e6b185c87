"""Pack documents into training sequences with best-fit decreasing, splitting only those that exceed the capacity.

Best-fit decreasing depends only on lengths (Ding et al., "Fewer truncations improve language modeling", 2024). It
therefore runs on the length histogram, which has at most ``capacity`` rows regardless of corpus size, and each piece's
placement is derived from its rank. The result is equivalent to packing the whole corpus in one sequential pass: no
space is wasted at partition boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm import arrays
from tierflow.llm.frames import with_struct_fields
from tierflow.llm.tokenizing import ID_TYPE, id_count
from tierflow.session import materialize

CAPACITY = 2048

# Pieces of the same length are salted into this many groups, which are numbered independently.
_NUM_SALTS = 1024


class CapacitySegmentTree:
    """A segment tree that indexes open sequences by their remaining capacity, from 0 to ``capacity``."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._sequences: defaultdict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        """Register ``sequences`` as each having ``free_space`` remaining."""
        if free_space and sequences:
            self._sequences[free_space].append(sequences)
            self._update(free_space)

    def pop_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, sequences)`` for ``length`` in O(log capacity), or None if nothing fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._sequences[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


class Placement(NamedTuple):
    """An assignment of the next ``count`` pieces to consecutive sequences, ``per_sequence`` each, from ``offset``."""

    count: int
    length: int
    first_sequence: int
    per_sequence: int
    offset: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign ``counts[length]`` pieces of each length to their best-fit sequences, longest first.

    A sequence that receives a piece remains the best fit until no more of that length fit, followed by sequences that
    had the same free space. One tree lookup therefore covers a run of pieces, and the cost does not grow with counts.
    """
    tree = CapacitySegmentTree(capacity)
    n_sequences = 0
    for length, n_pending in sorted(counts.items(), reverse=True):
        while n_pending:
            if best_fit := tree.pop_tightest(length):
                free_space, sequences = best_fit
            else:
                free_space = capacity
                sequences = range(
                    n_sequences, n_sequences + max(n_pending // (capacity // length), 1)
                )
                n_sequences = sequences.stop
            per_sequence = min(free_space // length, n_pending)
            used = sequences[: n_pending // per_sequence]
            yield Placement(
                per_sequence * len(used),
                length,
                used.start,
                per_sequence,
                capacity - free_space,
            )
            n_pending -= per_sequence * len(used)
            tree.add(free_space, sequences[len(used) :])
            tree.add(free_space - per_sequence * length, used)


def split_into_pieces(
    tokenized: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id"
) -> DataFrame:
    """Split binary ``ids`` into one row per piece: the document id, ``piece``, ``start``, ``length`` and ``ids``.

    A document of up to ``capacity`` tokens is one piece. A longer one is split into pieces of ``capacity``, with the
    remainder in the first piece. Rows with null or empty ``ids`` are dropped; rows that share a document id are split
    independently.
    """

    def split_ids(ids: Column) -> Column:
        n_tokens = id_count(ids)
        last_index = F.floor((n_tokens - 1) / capacity)

        def build_piece(index: Column) -> Column:
            stop = n_tokens - (last_index - index) * capacity
            start = F.greatest(stop - capacity, F.lit(0))
            piece_ids = F.substring(
                ids, start * ID_TYPE.itemsize + 1, (stop - start) * ID_TYPE.itemsize
            )
            fields = {
                "piece": index.cast("int"),
                "start": start,
                "length": stop - start,
                "ids": piece_ids,
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        return F.when(
            n_tokens > 0, F.transform(F.sequence(F.lit(0), last_index), build_piece)
        )

    # Bind the ids to a lambda variable so they are read once per row rather than once per piece.
    return tokenized.select(
        id_column, F.inline(F.transform(F.array("ids"), split_ids)[0])
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered by row hash, so the result
    does not depend on partitioning. Every row is assigned, including duplicates, and existing ``sequence_id`` and
    ``offset`` columns are replaced. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    nested = pieces.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    pieces = materialize(nested.withColumn("draw", F.xxhash64("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = np.array(list(best_fit_decreasing(counts, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def assign_sequence(lengths: pa.Array, indices: pa.Array) -> pa.Array:
        count, length, first_sequence, per_sequence, offset = plan.T
        first_rank = arrays.lengths_to_offsets(count)
        rank = (
            first_rank[np.searchsorted(-length, -lengths.to_numpy())]
            + indices.to_numpy()
        )
        step = np.searchsorted(first_rank, rank, "right") - 1
        sequence, slot = np.divmod(rank - first_rank[step], per_sequence[step])
        return arrays.to_struct_array(
            sequence_id=first_sequence[step] + sequence,
            offset=offset[step] + slot * length[step],
        )

    return with_struct_fields(
        _index_by_length(pieces), assign_sequence("length", "number")
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id`` and collect the piece ``lengths`` needed for attention masks."""
    sorted_parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    grouped = packed_pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def _index_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``, the zero-based index of each piece among those of the same length."""
    salted = pieces.withColumn("salt", F.pmod("draw", F.lit(_NUM_SALTS)))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col(
        "count"
    )
    group_offsets = (
        salted.groupBy("length", "salt").count().withColumn("before", offset)
    )
    index_in_group = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("draw", "row"))
        - 1
    )
    return salted.join(group_offsets, ["length", "salt"]).withColumn(
        "number", F.col("before") + index_in_group
    )
