"""Test subword sampling and token counts against brute-force enumeration of all segmentations."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    get_physical_plan,
    prose,
)
from tierflow.llm.piece_lattice import PieceLattice, PieceVocabulary
from tierflow.llm.piece_sampling import decode_pieces, encode_pieces
from tierflow.llm.token_counts import count_tokens, aggregate_token_counts

SHORT_TEXTS = [
    "the then",
    "there them",
    "a   b",
    "the",
    "th",
    "é🙂\nx",
    "ǅ日本",
    " ▁ ",
    "12 .\r\n",
]


@pytest.fixture(scope="module")
def vocabulary(piece_model) -> PieceVocabulary:
    return PieceVocabulary(Path(piece_model).read_bytes())


@pytest.fixture(scope="module")
def segmentations(vocabulary):
    """Provide a function that maps every segmentation of a text to its log probability."""
    piece_to_id = {piece: id_ for id_, piece in vocabulary.pieces.items()}

    def segment(text: str) -> Iterator[tuple[tuple[int, ...], float]]:
        if not text:
            yield (), 0.0
        for length in range(1, len(text) + 1):
            if (prefix := text[:length]) in piece_to_id:
                ids, score = (piece_to_id[prefix],), vocabulary.scores[
                    piece_to_id[prefix]
                ]
            elif length == 1:
                ids, score = (
                    tuple(vocabulary.byte_ids[list(prefix.encode())]),
                    vocabulary.unknown_score,
                )
            else:
                continue
            yield from (
                (ids + suffix_ids, score + suffix_score)
                for suffix_ids, suffix_score in segment(text[length:])
            )

    return lambda text: dict(segment(" " + text))


def test_encode_decode_round_trip_is_lossless(spark, piece_model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 400_000), "ab" * 5_000, " " * 100]
    df = documents(spark, [*enumerate(texts), (None, "no id")])
    df = df.withColumns({"piece_ids": F.lit(1), "decoded": F.lit(2)})
    actual = collect_by_id(decode_pieces(encode_pieces(df, piece_model), piece_model))
    assert [row["decoded"] for row in actual.values()] == [
        row["text"] for row in actual.values()
    ]
    assert len(actual) == len(texts) + 1 and (
        actual[0]["piece_ids"],
        actual[1]["piece_ids"],
    ) == (None, [])

    processor = SentencePieceProcessor(model_file=piece_model)
    assert all(
        processor.decode(row["piece_ids"]) == row["text"]
        for row in actual.values()
        if row["text"]
    )


@pytest.mark.parametrize("alpha", [0.0, 0.2, 1.0])
def test_segmentations_are_sampled_in_proportion_to_weight(
    spark, piece_model, segmentations, alpha
):
    n_samples, text = 20_000, "the an"
    sampled_df = encode_pieces(
        spark.range(n_samples).withColumn("text", F.lit(text)),
        piece_model,
        alpha,
        key="id",
    )
    observed = Counter(map(tuple, values(sampled_df, "piece_ids")))
    weights = {
        ids: math.exp(alpha * score) for ids, score in segmentations(text).items()
    }
    assert set(observed) <= set(weights)
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) <= 5 * math.sqrt(expected) + 2


def test_sampling_depends_on_seed_key_and_text_but_not_other_rows(spark, piece_model):
    text = prose(2, 80)
    baseline_ids = collect_by_id(
        encode_pieces(documents(spark, [(7, text)]), piece_model)
    )[7]["piece_ids"]
    batch_df = documents(
        spark, [(6, prose(3, 500)), (7, text), (7, text), (8, text)]
    ).coalesce(1)
    batch_results = values(encode_pieces(batch_df, piece_model), "doc_id", "piece_ids")
    assert [ids == baseline_ids for _, ids in batch_results] == [
        False,
        True,
        True,
        False,
    ]
    assert (
        collect_by_id(encode_pieces(batch_df, piece_model, seed=1))[7]["piece_ids"]
        != baseline_ids
    )


def test_decoding_skips_special_and_invalid_ids(spark, piece_model, vocabulary):
    word_id, lead_byte_id = SentencePieceProcessor(model_file=piece_model).piece_to_id(
        ["▁the", "<0xC3>"]
    )
    df = make_df(
        spark,
        [([1, word_id, None, -5, 99_999, word_id, lead_byte_id, 2],)],
        {"piece_ids": pa.list_(pa.int32())},
    )
    assert values(decode_pieces(df, piece_model), "decoded") == ["the the�"]


def test_token_counts_match_brute_force(spark, piece_model, segmentations):
    df = (
        documents(spark, enumerate(SHORT_TEXTS))
        .coalesce(1)
        .withColumn("n_tokens", F.lit("clash"))
    )
    for row in collect_by_id(count_tokens(df, piece_model)).values():
        scores = segmentations(row["text"])
        total, best_score = sum(map(math.exp, scores.values())), max(scores.values())
        assert row["n_tokens"] == min(
            len(ids) for ids, score in scores.items() if score > best_score - 1e-9
        )
        assert row["log_likelihood"] == pytest.approx(math.log(total))
        assert row["expected_tokens"] == pytest.approx(
            sum(len(ids) * math.exp(s) for ids, s in scores.items()) / total
        )


def test_common_prefixes_share_lattice_nodes(vocabulary):
    lattice = PieceLattice(vocabulary, pa.array(["the then there", "them the"]))
    assert lattice.n_nodes == 1 + len(" the") + len("n") + len("re") + len("m")


def test_aggregated_counts_handle_long_texts_nulls_and_duplicates(spark, piece_model):
    df = documents(
        spark,
        [
            (1, None),
            (1, ""),
            (None, "the"),
            (None, "the"),
            (2, " ".join(["the"] * 600_000)),
        ],
    )
    totals_df = aggregate_token_counts(count_tokens(df, piece_model), ["doc_id"])
    assert values(totals_df, "doc_id", "n_documents", "n_tokens") == [
        (None, 2, 2),
        (1, 2, 0),
        (2, 1, 600_000),
    ]


def test_handles_empty_input_and_evaluates_udf_once_without_shuffle(spark, piece_model):
    empty_df = documents(spark, [])
    assert (
        decode_pieces(encode_pieces(empty_df, piece_model), piece_model).collect() == []
    )
    assert values(aggregate_token_counts(count_tokens(empty_df, piece_model))) == [
        (0, 0, 0, 0)
    ]
    plan = get_physical_plan(
        count_tokens(
            spark.range(9).selectExpr("string(id) AS text"), piece_model
        ).filter("n_tokens > 1")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
