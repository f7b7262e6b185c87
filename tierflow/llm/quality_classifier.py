"""Text quality scoring with a factorisation machine (Rendle, "Factorization machines", 2010).

Each text is represented as a sparse vector of hashed words, hashed metadata values and structural statistics. Every
feature has a weight and a vector of latent factors, and pairwise interactions are dot products of those vectors. The
sum over all pairs is half of ``(sum of v x)^2 - sum of (v x)^2``, so scoring is linear in the text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import arrays
from tierflow.llm.frames import sanitize_text, text_udf, with_struct_fields
from tierflow.operators.latest import top_n_per_key

HASH_BITS = 16

# The statistics are ratios, so they are comparable across text lengths: the fraction of bytes in each byte class, of
# words that recur within each window size, and of bytes that start a word.
_BYTE_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b"#*$%&|<>",
    b".,;:",
    b"!?",
    b"\n",
)
_RECURRENCE_WINDOWS = (1, 8, 64)
_N_STATISTICS = len(_BYTE_CLASSES) + len(_RECURRENCE_WINDOWS) + 1
_FEATURES_SCHEMA = (
    "struct<slots: array<int>, values: array<float>, statistics: array<float>>"
)


class SparseRows(NamedTuple):
    """Sparse feature matrix in CSR format. Rows are never empty because each includes all statistics."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. Column ``i`` of ``parameters`` is the weight of feature ``i`` followed by its latent factors."""

    bias: np.ndarray
    parameters: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def rows(self, features: pa.StructArray) -> SparseRows:
        """Combine hashed features and statistics. Statistics are standardised, then tanh-scaled to limit outliers."""
        statistics = (
            features.field("statistics").flatten().to_numpy().reshape(-1, _N_STATISTICS)
        )
        n_hashed = pc.list_value_length(features.field("slots")).to_numpy()
        row_ends = np.repeat(np.cumsum(n_hashed), _N_STATISTICS)
        stat_indices = np.tile(2**HASH_BITS + np.arange(_N_STATISTICS), len(features))
        scaled_stats = np.tanh((statistics - self.centre) / (3 * self.spread))
        return SparseRows(
            np.insert(
                features.field("slots").flatten().to_numpy(), row_ends, stat_indices
            ),
            np.insert(
                features.field("values").flatten().to_numpy(),
                row_ends,
                scaled_stats.ravel(),
            ),
            arrays.lengths_to_offsets(n_hashed + _N_STATISTICS),
        )

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's probability of label 1, the per-feature ``v x`` terms and their per-row sums."""
        terms = self.parameters.take(rows.slots, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        sum_of_squares = np.add.reduceat(
            np.square(terms[1:]).sum(axis=0), rows.offsets[:-1]
        )
        log_odds = self.bias + sums[0] + (sum(np.square(sums[1:])) - sum_of_squares) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, terms[1:], sums[1:]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad on the L2-regularised logistic loss, with ``rank`` latent factors per feature."""

    rank: int = 4
    steps: int = 400
    batch_size: int = 64
    learning_rate: float = 2.0
    weight_penalty: float = 1e-5
    factor_penalty: float = 2e-2
    seed: int = 0

    def fit(self, features: pa.StructArray, labels: np.ndarray) -> FactorisationMachine:
        """Fit a model to the examples. With an empty training set, the model always predicts 0.5."""
        parameters = np.zeros((1 + self.rank, 2**HASH_BITS + _N_STATISTICS), np.float32)
        if not len(labels):
            return FactorisationMachine(
                np.zeros(1), parameters, np.zeros(_N_STATISTICS), np.ones(_N_STATISTICS)
            )
        rng = np.random.default_rng(self.seed)
        parameters[1:] = rng.normal(0, 0.02, parameters[1:].shape)
        statistics = (
            features.field("statistics")
            .flatten()
            .to_numpy()
            .reshape(-1, _N_STATISTICS)
            .astype(float)
        )
        bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        model = FactorisationMachine(
            bias, parameters, statistics.mean(axis=0), statistics.std(axis=0) + 0.01
        )

        penalties = np.array(
            [[self.weight_penalty]] + [[self.factor_penalty]] * self.rank
        )
        squared_gradients = np.full_like(parameters, 1e-2)
        for _ in range(self.steps):
            batch = rng.integers(len(labels), size=self.batch_size)
            indices, gradient, bias_gradient = _compute_gradient(
                model, model.rows(features.take(batch)), labels[batch]
            )
            gradient += penalties * parameters[:, indices]
            squared_gradients[:, indices] += np.square(gradient)
            parameters[:, indices] -= (
                self.learning_rate * gradient / np.sqrt(squared_gradients[:, indices])
            )
            bias -= self.learning_rate * bias_gradient
        return model


def fit_quality_classifier(
    examples: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = 10_000,
    config: TrainingConfig = TrainingConfig(),
    label_col: str = "quality",
    text_col: str = "text",
) -> FactorisationMachine:
    """Fit a model to at most ``max_examples`` rows, sampled by content hash.

    Features are extracted from the full texts on the executors, and only those of the sampled rows are collected. Rows
    with a null label and duplicate rows are dropped. With an empty training set, the model always predicts 0.5.
    ``examples`` is scanned twice, so it should be materialized or cheap to recompute.
    """
    columns = (
        sanitize_text(text_col).alias("text"),
        _hash_metadata(metadata).alias("tags"),
        F.col(label_col).cast("double").alias("label"),
    )
    labelled_df = (
        examples.select(*columns)
        .dropna()
        .withColumn("draw", F.xxhash64("text", "tags", "label"))
    )
    hash_cutoff = (
        labelled_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    features_df = labelled_df.filter(F.col("draw") <= F.lit(hash_cutoff)).select(
        "draw",
        "label",
        text_udf(_extract_features, _FEATURES_SCHEMA)("text", "tags").alias("features"),
    )
    sample = top_n_per_key(features_df, ["draw"], ["label"]).toArrow().sort_by("draw")
    return config.fit(sample["features"].combine_chunks(), sample["label"].to_numpy())


def score_quality(
    documents: DataFrame,
    model: FactorisationMachine,
    metadata: Sequence[Column | str] = (),
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    ``metadata`` must match the columns used in training; null metadata is treated as its own category. Null text is
    scored as empty text. Each row is scored independently on its full text, without a shuffle. Existing columns with
    either name are overwritten.
    """

    def score_batch(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            model.forward(model.rows(_extract_features(texts, tags)))[0], pa.float64()
        )

    score_udf = text_udf(score_batch, "double")
    scored_df = with_struct_fields(
        documents,
        F.struct(
            score_udf(sanitize_text(text_col), _hash_metadata(metadata)).alias("score")
        ),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def save_classifier(
    spark: SparkSession, model: FactorisationMachine, path: str
) -> None:
    """Write ``model`` as a single-row Parquet table at ``path``, which must not already exist."""
    spark.createDataFrame(
        pa.table({name: [value.ravel()] for name, value in vars(model).items()})
    ).write.parquet(path)


def load_classifier(spark: SparkSession, path: str) -> FactorisationMachine:
    """Load a model written by :func:`save_classifier`."""
    table = spark.read.parquet(path).toArrow()
    fields = {name: table[name][0].values.to_numpy() for name in table.column_names}
    return FactorisationMachine(
        **fields
        | {"parameters": fields["parameters"].reshape(-1, 2**HASH_BITS + _N_STATISTICS)}
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    return F.array(
        *[F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata)]
    ).cast("array<long>")


def _extract_features(texts: pa.Array, tags: pa.Array) -> pa.StructArray:
    """Extract hashed words, hashed tags and statistics per text. Word values are L2-normalised; tag values are 1."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, ends, word_offsets = arrays.word_bounds(data, offsets)
    n_texts = len(texts)
    n_words = np.diff(word_offsets)
    text_indices = arrays.segment_ids(word_offsets)
    total_words = len(starts)
    inv_n_words = 1 / np.maximum(n_words, 1)

    word_buckets = arrays.hash_words(data, starts, ends).view(np.int64) % 2**HASH_BITS
    word_keys, positions = np.divmod(
        np.sort(
            (text_indices << HASH_BITS | word_buckets) * total_words
            + np.arange(total_words)
        ),
        max(total_words, 1),
    )
    run_offsets = arrays.run_offsets(word_keys)
    keys = word_keys[run_offsets[:-1]]
    values = np.sqrt(np.diff(run_offsets) * inv_n_words[keys >> HASH_BITS])
    repeat_distances = np.where(
        np.diff(word_keys, prepend=-1) == 0, np.diff(positions, prepend=0), np.inf
    )
    tag_buckets = tags.flatten().to_numpy() % 2**HASH_BITS
    tag_keys = np.sort(
        np.repeat(np.arange(n_texts), pc.list_value_length(tags).to_numpy())
        << HASH_BITS
        | tag_buckets
    )

    def count_bytes(byte_class: bytes) -> np.ndarray:
        table = bytes(byte in byte_class for byte in range(256))
        return np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(data.tobytes().translate(table), bool)),
                offsets,
            )
        )

    byte_ratios = [
        count / np.maximum(np.diff(offsets), 1)
        for count in (*map(count_bytes, _BYTE_CLASSES), n_words)
    ]
    repeat_ratios = [
        np.bincount(text_indices, repeat_distances <= window, n_texts) * inv_n_words
        for window in _RECURRENCE_WINDOWS
    ]
    statistics = np.sqrt(np.column_stack(byte_ratios + repeat_ratios))

    insert_positions = np.searchsorted(keys, tag_keys)
    keys = np.insert(keys, insert_positions, tag_keys)
    values = np.insert(values, insert_positions, 1)
    key_offsets = np.searchsorted(keys >> HASH_BITS, np.arange(n_texts + 1))
    return arrays.to_struct_array(
        slots=pa.ListArray.from_arrays(
            key_offsets, (keys % 2**HASH_BITS).astype(np.int32)
        ),
        values=pa.ListArray.from_arrays(key_offsets, values.astype(np.float32)),
        statistics=pa.ListArray.from_arrays(
            np.arange(n_texts + 1) * _N_STATISTICS, statistics.astype("f4").ravel()
        ),
    )


def _compute_gradient(
    model: FactorisationMachine, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the active feature indices and the mean logistic loss gradients for their parameters and the bias."""
    probs, terms, sums = model.forward(rows)
    errors = (probs - labels) / len(labels)
    row_indices = arrays.segment_ids(rows.offsets)
    weight_grads = errors[row_indices] * rows.values
    feature_indices = np.flatnonzero(np.bincount(rows.slots))
    grads = weight_grads, *(
        weight_grads * (total[row_indices] - term) for total, term in zip(sums, terms)
    )
    return (
        feature_indices,
        np.stack([np.bincount(rows.slots, grad)[feature_indices] for grad in grads]),
        errors.sum(),
    )
