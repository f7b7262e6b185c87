"""Jobs that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``pages`` and ``embeddings``. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.decision_list import DecisionList
from tierflow.llm.embedding_dedup import cluster_embeddings
from tierflow.llm.frames import sample_labelled_documents, sanitize_text
from tierflow.llm.packing import split_into_pieces, pack_pieces
from tierflow.llm.piece_sampling import decode_pieces, encode_pieces
from tierflow.llm.quality_classifier import (
    FactorisationMachine,
    fit_quality_classifier,
    score_quality,
)
from tierflow.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tierflow.llm.simhash import cluster_near_duplicates
from tierflow.llm.suffix_dedup import remove_repeated_passages
from tierflow.llm.token_counts import count_tokens
from tierflow.llm.token_files import read_token_files, write_token_files
from tierflow.llm.tokenizing import get_tokenizer_path, with_token_ids
from tierflow.llm.url_filter import apply_url_rules, find_suspect_hosts
from tierflow.session import (
    apply_defaults,
    create_literal_df,
    materialize,
    new_checkpoint_dir,
    tune_shuffle_partitions,
)
from tierflow.sources.files import get_size_bytes

BPE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Maximum number of labelled documents used to train each model.
MAX_RULE_EXAMPLES = 20_000
MAX_CLASSIFIER_EXAMPLES = 10_000

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source``, tuning shuffle partitions to the input size unless the caller set them."""
    apply_defaults(spark)
    tune_shuffle_partitions(spark, lambda: get_size_bytes(spark, source))
    return spark.read.parquet(f"{source}/{name}.parquet")


def sampled_segmentations(spark: SparkSession, source: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and flag whether it decodes to the original text."""
    model_path = get_tokenizer_path(PIECE_VOCABULARY)
    decoded_df = decode_pieces(
        encode_pieces(read_table(spark, source, "documents"), model_path), model_path
    )
    is_lossless = F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    return decoded_df.select(
        "doc_id", "piece_ids", F.array_size("piece_ids").alias("n_tokens"), is_lossless
    )


def simhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and log-likelihood under the SentencePiece vocabulary's unigram model."""
    counts_df = count_tokens(
        read_table(spark, source, "documents"), get_tokenizer_path(PIECE_VOCABULARY)
    )
    return counts_df.select("doc_id", "n_tokens", "expected_tokens", "log_likelihood")


def binary_token_output(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write token files to ``target``, read them back and return each document's location and checksum."""
    output_dir = target or new_checkpoint_dir(spark, "tokens")
    write_token_files(
        read_table(spark, source, "documents"),
        output_dir,
        get_tokenizer_path(BPE_VOCABULARY),
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def best_fit_packing(spark: SparkSession, source: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    return pack_pieces(
        build_document_pieces(read_table(spark, source, "documents")).drop("ids")
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and the results of the fixed and learned quality rules."""
    evaluated_df = apply_quality_rules(
        read_table(spark, source, "documents"), train_rules(spark, source)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def url_filters(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's verdict from ``URL_RULES``, falling back to a blocklist of suspicious hostnames."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    records = (dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES)
    rules = create_literal_df(
        spark, records, "verdict: string, host: string, path: string"
    )
    return apply_url_rules(pages, rules, find_suspect_hosts(pages)).drop("url")


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score and whether it belongs to the 20% holdout set."""
    scored_df = score_quality(
        read_table(spark, source, "documents"),
        train_classifier(spark, source),
        [length_bucket()],
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's edges and cluster within its label, using a minimum cosine similarity of 0.93."""
    return cluster_embeddings(read_table(spark, source, "embeddings"))


def build_document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks for packing, each with its token ids and their checksum."""
    chunks = split_into_pieces(
        with_token_ids(documents, get_tokenizer_path(BPE_VOCABULARY))
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def train_rules(spark: SparkSession, source: str) -> DecisionList:
    """Train a decision list on the labelled documents in ``source``."""
    return learn_quality_rules(
        _load_training_examples(spark, source, MAX_RULE_EXAMPLES), MAX_RULE_EXAMPLES
    )


def train_classifier(spark: SparkSession, source: str) -> FactorisationMachine:
    """Train the quality classifier on the labelled documents in ``source``, with :func:`length_bucket` as metadata."""
    examples = materialize(
        _load_training_examples(spark, source, MAX_CLASSIFIER_EXAMPLES).select(
            "text", "quality"
        )
    )
    return fit_quality_classifier(examples, [length_bucket()], MAX_CLASSIFIER_EXAMPLES)


def length_bucket() -> Column:
    """Return a document's log2 length bucket. Language and source are excluded to avoid biasing scores by origin."""
    return F.floor(F.log2(F.length(sanitize_text("text")) + 1))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def _load_training_examples(
    spark: SparkSession, source: str, max_examples: int
) -> DataFrame:
    labels = read_table(spark, source, "labels").filter(~_is_held_out())
    return sample_labelled_documents(
        read_table(spark, source, "documents"), labels, max_examples
    )
