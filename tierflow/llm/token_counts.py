"""Corpus token counts under a unigram model, computed without materializing the tokens.

Dynamic programming over a trie of distinct pre-tokens processes each shared prefix once. Each terminal node then holds
the counts for its pre-token, and a text's counts are the sums over its pre-tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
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

_COUNT_TYPES = {
    "n_tokens": "long",
    "expected_tokens": "double",
    "log_likelihood": "double",
}


def count_tokens(
    documents: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add token metrics for the full text using the SentencePiece vocabulary at ``model_path``, without a shuffle.

    - ``n_tokens``: the token count of the most probable (Viterbi) segmentation; ties use the smallest count.
    - ``expected_tokens``: the probability-weighted mean token count over all segmentations.
    - ``log_likelihood``: the log of the total probability of all segmentations. Per token, it measures vocabulary fit.

    Out-of-vocabulary characters fall back to one token per byte. All three metrics are 0 for null or empty text. Every
    row is kept and counted independently. Existing columns with these names are overwritten.
    """
    vocabulary = WorkerSingleton(
        documents.sparkSession, PieceVocabulary, Path(model_path).read_bytes()
    )

    def count_block(texts: pa.Array) -> pa.Array:
        lattice = PieceLattice(vocabulary.get(), texts)
        text_idx = arrays.segment_ids(lattice.offsets)
        sums = (
            np.bincount(text_idx, metric[lattice.terminals], len(texts))
            for metric in _node_counts(lattice)
        )
        return arrays.to_struct_array(
            **{
                name: total.astype(dtype)
                for (name, dtype), total in zip(_COUNT_TYPES.items(), sums)
            }
        )

    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _COUNT_TYPES.items())
    count_udf = text_udf(count_block, f"struct<{fields}>")
    return with_struct_fields(documents, count_udf(sanitize_text(text)))


def aggregate_token_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_documents`` and the summed :func:`count_tokens` metrics per group. Nulls form their own group."""
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_TYPES]
    return counts_df.groupBy(*group_cols).agg(F.count("*").alias("n_documents"), *sums)


def _node_counts(lattice: PieceLattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Viterbi token count, expected token count and log-likelihood of every prefix."""
    log_likelihood = lattice.forward(lattice.score)
    edge_probs = np.exp(
        log_likelihood[lattice.origin] + lattice.score - log_likelihood[lattice.target]
    )
    n_ids = np.diff(lattice.spellings.offsets.to_numpy())[lattice.spelling]
    # Use fixed-point scores: integer sums are order-independent, so equally probable segmentations tie exactly.
    fixed_point_scores = np.round(lattice.score * 2**24).astype(np.int64)

    best_scores = np.zeros(lattice.n_nodes, np.int64)
    min_counts = np.zeros(lattice.n_nodes)
    expected_counts = np.zeros(lattice.n_nodes)
    for nodes, edges, starts in lattice.levels():
        origin = lattice.origin[edges]
        scores = best_scores[origin] + fixed_point_scores[edges]
        best_scores[nodes] = np.maximum.reduceat(scores, starts)
        counts = np.where(
            scores == best_scores[lattice.target[edges]],
            min_counts[origin] + n_ids[edges],
            np.inf,
        )
        min_counts[nodes] = np.minimum.reduceat(counts, starts)
        expected_counts[nodes] = np.add.reduceat(
            edge_probs[edges] * (expected_counts[origin] + n_ids[edges]), starts
        )
    return min_counts, expected_counts, log_likelihood
