"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Training on multiple segmentations of the same words makes a model more robust (Kudo, "Subword regularization", 2018).
Segmentations are generated by forward filtering and backward sampling: the forward pass sums over all paths to each
lattice node, and the backward pass samples pieces from the end of each pre-token in proportion to their path weight.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm import arrays
from tierflow.llm.frames import (
    WorkerSingleton,
    sanitize_text,
    text_udf,
    with_struct_fields,
)
from tierflow.llm.piece_lattice import PieceLattice, PieceVocabulary


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    alpha: float = 0.2,
    seed: int = 0,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``: a segmentation of the full text, sampled in proportion to ``probability ** alpha``.

    An ``alpha`` of 0 samples uniformly; a large value selects the most likely segmentation. Sampling depends only on
    ``seed``, the row's ``key`` and its text, so it is deterministic across task retries, repartitioning and duplicate
    rows. Null is a valid key. Use a new seed for each epoch. Null text returns null and empty text returns an empty
    array. Out-of-vocabulary characters and the literal whitespace marker use byte fallback. All rows are preserved,
    and an existing ``piece_ids`` column is overwritten.
    """
    vocabulary = WorkerSingleton(
        documents.sparkSession, PieceVocabulary, Path(model_path).read_bytes()
    )

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return _sample_segmentations(
            PieceLattice(vocabulary.get(), texts),
            seeds.to_numpy().view(np.uint64),
            alpha,
        )

    encode_udf = text_udf(encode_batch, "array<int>")
    ids = F.when(
        F.isnotnull(text_col),
        encode_udf(sanitize_text(text_col), F.xxhash64(F.lit(seed), key)),
    )
    return with_struct_fields(documents, F.struct(ids.alias("piece_ids")))


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``: the text decoded from ``ids_col``. This is the lossless inverse of :func:`encode_pieces`.

    Null input returns null. Null elements, control ids and out-of-range ids are skipped, and invalid UTF-8 bytes become
    replacement characters. All rows are preserved, and an existing ``decoded`` column is overwritten.
    """
    vocabulary = WorkerSingleton(
        df.sparkSession, PieceVocabulary, Path(model_path).read_bytes()
    )

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = arrays.split_by_weight(lengths, arrays.BLOCK_SIZE_BYTES // 2)
        decoded_chunks = [
            _decode_ids(vocabulary.get(), id_lists[chunk], lengths[chunk])
            for chunk in chunks
        ]
        return pa.chunked_array(decoded_chunks, pa.binary()).combine_chunks()

    decoded = F.make_valid_utf8(
        decode_udf(F.col(ids_col).cast("array<int>")).cast("string")
    )
    return with_struct_fields(
        df, F.struct(F.when(F.isnotnull(ids_col), decoded).alias("decoded"))
    )


def _sample_segmentations(
    lattice: PieceLattice, seeds: np.ndarray, alpha: float
) -> pa.ListArray:
    """Backward-sample all pre-tokens at once. Random values are hashes of the seed, pre-token index and step."""
    forward_scores = lattice.forward(alpha * lattice.score)
    edge_probs = np.exp(
        forward_scores[lattice.origin]
        + alpha * lattice.score
        - forward_scores[lattice.target]
    )
    # Edges are tried from longest to shortest, so the shortest absorbs any rounding error.
    edge_probs[lattice.first_edge[1:-1]] = np.inf

    n_pretokens = np.diff(lattice.offsets)
    pretoken_seeds = arrays.splitmix64(
        np.repeat(seeds, n_pretokens)
        + arrays.concat_ranges(0, n_pretokens).view(np.uint64)
    )
    pretoken = np.arange(len(pretoken_seeds))
    node = lattice.terminals
    n_pieces = np.zeros(len(pretoken_seeds), np.int64)
    steps = []
    while len(pretoken):
        rand = (
            arrays.splitmix64(pretoken_seeds[pretoken] + np.uint64(len(steps)))
            >> np.uint64(11)
        ).view(np.int64) * 2.0**-53
        edge = lattice.first_edge[node + 1] - 1
        rand -= edge_probs[edge]
        pending = np.flatnonzero(rand >= 0)
        while len(pending):
            edge[pending] -= 1
            rand[pending] -= edge_probs[edge[pending]]
            pending = pending[rand[pending] >= 0]
        steps.append((pretoken, edge))
        n_pieces[pretoken] = len(steps)
        node = lattice.origin[edge]
        pretoken = pretoken[node > 0]
        node = node[node > 0]

    piece_offsets = arrays.lengths_to_offsets(n_pieces)
    sampled_pieces = np.empty(piece_offsets[-1], np.int64)
    for offset_from_end, (pretoken, edge) in enumerate(steps, 1):
        sampled_pieces[piece_offsets[pretoken + 1] - offset_from_end] = (
            lattice.spelling[edge]
        )
    ids = lattice.spellings.take(sampled_pieces)
    return pa.ListArray.from_arrays(
        ids.offsets.take(piece_offsets[lattice.offsets]), ids.values
    )


def _decode_ids(
    vocabulary: PieceVocabulary, id_lists: pa.Array, lengths: np.ndarray
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_valid = (ids >= 0) & (ids < len(vocabulary.surfaces))
    data, piece_offsets = arrays.flatten_bytes(vocabulary.surfaces.take(ids[is_valid]))
    texts = arrays.to_binary_array(
        data,
        piece_offsets[
            arrays.lengths_to_offsets(is_valid)[arrays.lengths_to_offsets(lengths)]
        ],
    )
    without_prefix = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), "")
    return pc.if_else(
        pc.starts_with(texts, vocabulary.prefix), without_prefix, texts
    ).cast(pa.binary())
