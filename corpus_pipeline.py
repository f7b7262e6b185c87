"""Corpus pipeline from raw documents to packed training sequences: two quality filters, two dedup passes, packing.

Each stage takes the Spark session, the previous stage's output and the source data directory. Both filters are trained
on the labelled documents in that directory, because most negative examples are filtered out before the second stage.

Every stage except the last preserves its input columns, regardless of their names. Null and empty texts are dropped in
the first stage and duplicate rows in the third. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.packing import pack_pieces
from tierflow.llm.quality_classifier import score_quality
from tierflow.llm.quality_rules import apply_quality_rules
from tierflow.llm.queries import (
    build_document_pieces,
    train_classifier,
    train_rules,
    read_table,
    length_bucket,
)
from tierflow.llm.simhash import drop_near_duplicates
from tierflow.llm.suffix_dedup import remove_repeated_passages
from tierflow.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the fixed and the learned quality rules."""
    return (
        apply_quality_rules(_wrap_documents(docs), train_rules(spark, sf_dir))
        .filter("kept")
        .select("row.*")
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a classifier score of at least 0.3."""
    scored_df = score_quality(
        _wrap_documents(docs), train_classifier(spark, sf_dir), [length_bucket()]
    )
    return scored_df.filter("predicted = 1").select("row.*")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, update ``n_chars`` and drop documents this leaves blank."""
    is_unchanged = F.col("n_removed_words") == 0
    deduped_df = remove_repeated_passages(_wrap_documents(docs)).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its sequence ID, offset and token IDs, for ``packing.assemble_sequences``."""
    packed_df = pack_pieces(build_document_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
