"""Test repeated passage removal against a brute-force n-gram reference."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import values
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose, words_of
from tierflow.llm.suffix_dedup import remove_repeated_passages


def reference_repeated_words(
    texts: list[str | None], size: int, within_documents: bool
) -> list[set[int]]:
    seen, repeated_positions = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        repeated_positions.append(set())
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                repeated_positions[-1].update(range(i, i + size))
            if within_documents:
                seen.add(ngram)
        seen.update(ngrams)
    return repeated_positions


def assert_dedup_matches_reference(
    spark, texts, size, within_documents=False, slice_size=256
):
    df = documents(spark, enumerate(texts))
    actual = collect_by_id(
        remove_repeated_passages(
            df, size, within_documents=within_documents, slice_size=slice_size
        )
    )
    expected = reference_repeated_words(texts, size, within_documents)
    assert any(expected)
    for doc_id, (text, removed) in enumerate(zip(texts, expected)):
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words_of(text))), removed.__contains__
            )
            if is_removed
        ]
        assert actual[doc_id]["removed_spans"] == [
            {"start": span[0], "stop": span[-1] + 1} for span in spans
        ]
        assert actual[doc_id]["n_removed_words"] == len(removed)
        assert words_of(actual[doc_id]["text"]) == [
            word for i, word in enumerate(words_of(text)) if i not in removed
        ]
        assert removed or actual[doc_id]["text"] == text


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("size", "within_documents", "slice_size"),
    [(14, False, 10_000), (14, True, 40), (1, False, 3)],
)
def test_matches_reference_on_two_word_vocabulary_with_many_near_matches(
    spark, size, within_documents, slice_size
):
    rng = random.Random(size)
    texts = [" ".join(rng.choices(["a", "b"], k=rng.randint(0, 90))) for _ in range(80)]
    assert_dedup_matches_reference(
        spark, [*texts, "a " * 60, "a\n" * 70], size, within_documents, slice_size
    )


def test_removes_repeats_of_at_least_fifty_words_regardless_of_frequency_or_offset(
    spark,
):
    passage = words_of(prose(0, 120))
    boundary_texts = [
        f"{prose(n, 30)} only{n} {' '.join(passage[n - 45 : 2 * n - 45])} end{n}"
        for n in range(47, 53)
    ]
    boilerplate_texts = [
        f"{prose(n, n % 70)}\n" + "\t ".join(passage) + f"\n{prose(-n, n % 9)}"
        for n in range(100, 250)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 120),
        *boundary_texts,
        *boilerplate_texts,
        prose(0, 120),
        f"{prose(1, 350_000)} {prose(0, 60)}",
    ]
    assert_dedup_matches_reference(spark, texts, 50, slice_size=20)


def test_removes_whitespace_after_passage_and_preserves_other_whitespace(spark):
    df = documents(spark, [(1, "x y z"), (2, " é\tx  y\nz \n b\n"), (3, "c x y z\n")])
    assert values(remove_repeated_passages(df, 3), "doc_id", "text") == [
        (1, "x y z"),
        (2, " é\tb\n"),
        (3, "c "),
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    df = documents(
        spark,
        [
            (2, "p q r s"),
            (2, "p q r s"),
            (3, "q r s t"),
            (3, "u v w"),
            (None, "u v w x"),
        ],
    )
    extra_cols = {
        "_key": F.lit("a"),
        "_ranges": F.lit("b"),
        "removed_spans": F.lit("replaced"),
    }
    deduped_df = remove_repeated_passages(df.withColumns(extra_cols), 3)
    expected = [(None, "u v w x"), (2, "p q r s"), (2, "p q r s"), (3, ""), (3, "t")]
    assert values(deduped_df, "doc_id", "text", "_key", "_ranges") == [
        (*row, "a", "b") for row in expected
    ]
    assert deduped_df.columns == ["doc_id", "text", *extra_cols, "n_removed_words"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
