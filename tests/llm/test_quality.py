"""Test quality statistics against a Python reference, and quality rules and the classifier on held-out documents."""

from __future__ import annotations

import random
import unicodedata
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    junk,
    get_physical_plan,
    prose,
    words_of,
)
from tierflow.llm import quality_classifier, queries
from tierflow.llm.decision_list import DecisionList, learn_decision_list
from tierflow.llm.frames import sample_labelled_documents
from tierflow.llm.quality_classifier import (
    FactorisationMachine,
    SparseRows,
    fit_quality_classifier,
    score_quality,
)
from tierflow.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)

HELD_OUT_DOCS = [
    (n, (prose if n % 2 else junk)(n, 40 + n % 200)) for n in range(1000, 1200)
]


def reference_statistics(text: str | None) -> dict[str, int]:
    words = words_of(text := text or "")
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(8)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_stutters": sum(
            previous == current for previous, current in zip(words, words[1:])
        ),
        "n_upper_case": sum(
            unicodedata.category(character) == "Lu" for character in text
        ),
        "n_lines": len(lines),
    }


@pytest.fixture(scope="module")
def classifier(spark, labelled) -> FactorisationMachine:
    return queries.train_classifier(spark, labelled)


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        "x " * 8,
        "x " * 9,
        prose(1, 60_000) + " " + prose(1, 300),
    ]
    df = documents(spark, enumerate(texts)).withColumns(
        {"n_words": F.lit("clash"), "_fields": F.lit("kept")}
    )
    actual = collect_by_id(with_statistics(df))
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id].items()
            >= (reference_statistics(text) | {"_fields": "kept"}).items()
        )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    colliding_words = [
        word for n in range(10_000) if zlib.crc32((word := f"w{n}").encode()) % 128 == 0
    ][:40]
    df = documents(
        spark,
        enumerate(
            [" ".join(colliding_words), " ".join(colliding_words + colliding_words[:8])]
        ),
    )
    assert values(with_statistics(df), "n_words", "n_repeat_words") == [
        (40, 0),
        (48, 16),
    ]


def test_base_rule_word_count_and_repetition_thresholds_are_inclusive(spark):
    def make_text(n_repeated: int, n_words: int) -> str:
        return " ".join(
            f"w{n}" for n in [*range(n_words - n_repeated), *range(n_repeated)]
        )

    rows = [
        (1, make_text(0, 19)),
        (2, make_text(0, 20)),
        (3, make_text(15, 100)),
        (4, make_text(15, 99)),
        (None, None),
        (None, None),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows).withColumn("kept", F.lit("clash")), DecisionList()
    )
    assert [
        doc_id
        for doc_id, failed, kept in values(result_df, "doc_id", "base_failed", "kept")
        if kept
    ] == [2, 3]
    assert values(result_df.filter("base_failed"), "doc_id") == [None, None, 1, 4]


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    labels = (features[:, 0] > 0.6) & (features[:, 1] <= 0.5) | (features[:, 2] > 0.9)
    model = learn_decision_list(
        list("abcd"), features[:3000], labels[:3000] ^ (rng.random(3000) < 0.02)
    )

    held_out = dict(zip("abcd", features[3000:].T))
    matched = np.any(
        [
            np.all([c.holds(held_out[c.statistic]) for c in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert (matched == labels[3000:]).mean() > 0.99
    assert [
        sorted(condition.statistic for condition in rule) for rule in model.rules
    ] == [["a", "b"], ["c"]]


def test_learned_rules_reject_held_out_junk_with_reason_and_no_udf_or_shuffle(
    spark, labelled
):
    rules = queries.train_rules(spark, labelled)
    for row in collect_by_id(
        apply_quality_rules(documents(spark, HELD_OUT_DOCS), rules)
    ).values():
        assert row["kept"] == (row["doc_id"] % 2 == 1)
        assert row["kept"] or row["rejected_by"] in rules.describe()
    plan = get_physical_plan(
        apply_quality_rules(
            spark.read.parquet(f"{labelled}/documents.parquet"), rules
        ).filter("kept")
    )
    assert not [
        operator for operator in ("Python", "Arrow", "Exchange") if operator in plan
    ]
    assert plan.count("makeValid") == 1, "The text should be measured once."


def test_insufficient_training_data_rejects_nothing(spark):
    empty_df = documents(spark, []).withColumn("quality", F.lit(1))
    assert learn_quality_rules(empty_df) == DecisionList()
    assert (
        learn_quality_rules(
            documents(spark, HELD_OUT_DOCS).withColumn("quality", F.lit(0))
        )
        == DecisionList()
    )
    model = fit_quality_classifier(empty_df)
    assert values(
        score_quality(documents(spark, [(1, "any")]), model), "score", "predicted"
    ) == [(0.5, 1)]
    assert (
        score_quality(empty_df, model).collect()
        == apply_quality_rules(empty_df, DecisionList()).collect()
        == []
    )


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    label_rows = [
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 7),
        *[(n, 1) for n in range(10, 40)],
    ]
    labels_df = make_df(
        spark, label_rows, {"doc_id": pa.int64(), "quality": pa.int32()}
    )
    docs_df = documents(spark, [(n, "text") for n in (None, *range(40))]).withColumn(
        "quality", F.lit("clash")
    )
    assert sample_labelled_documents(docs_df, labels_df, 5).count() == 5
    assert values(
        sample_labelled_documents(docs_df, labels_df, 99).filter("doc_id < 10"),
        "doc_id",
        "quality",
    ) == [(1, 0)]


def test_linear_time_forward_pass_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(
        np.array([0.3]), rng.normal(0, 0.5, (4, 9)), np.zeros(0), np.zeros(0)
    )
    rows = SparseRows(
        np.array([0, 3, 4, 8, 2, 1, 3]), rng.normal(size=7), np.array([0, 4, 5, 7])
    )
    weights = model.parameters[0]
    factors = model.parameters[1:].T
    for probability, indices in zip(
        model.forward(rows)[0], np.split(np.arange(7), [4, 5])
    ):
        features = list(zip(rows.slots[indices], rows.values[indices]))
        interactions = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        assert probability == pytest.approx(
            1
            / (
                1
                + np.exp(-0.3 - sum(weights[i] * x for i, x in features) - interactions)
            )
        )


def test_classifier_learns_nonlinear_word_metadata_interaction(spark):
    rows = [
        (f"{['red', 'blue'][n % 2]} note {n}", n // 2 % 2, int(n % 2 == n // 2 % 2))
        for n in range(400)
    ]
    schema = {"text": pa.string(), "shelf": pa.int64(), "quality": pa.int64()}
    model = fit_quality_classifier(make_df(spark, rows[:300], schema), ["shelf"])
    scored_df = score_quality(
        make_df(spark, rows[300:], schema), model, ["shelf"], threshold=0.5
    )
    assert scored_df.filter("predicted <> quality").count() == 0


def test_classifier_predicts_held_out_labels_before_and_after_reload(
    spark, classifier, target
):
    quality_classifier.save_classifier(spark, classifier, target)
    reloaded = quality_classifier.load_classifier(spark, target)
    scored = [
        collect_by_id(
            score_quality(documents(spark, HELD_OUT_DOCS), m, [queries.length_bucket()])
        )
        for m in (classifier, reloaded)
    ]
    assert scored[0] == scored[1]
    assert all(row["predicted"] == doc_id % 2 for doc_id, row in scored[0].items())


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(spark, classifier):
    long_prose = prose(5, 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_prose),
        (None, long_prose),
        (99, f"{long_prose} {junk(6, 300_000)}"),
    ]
    df = documents(spark, rows).withColumn("score", F.lit("clash"))
    scored_df = score_quality(df, classifier, [queries.length_bucket()])
    prose_score, duplicate_score, null_score, empty_score, *_, junk_suffix_score = (
        scores
    ) = [score for _, score in values(scored_df, "doc_id", "score")]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert (
        prose_score == duplicate_score
        and null_score == empty_score
        and junk_suffix_score < 0.3 < prose_score
    )


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    spark.read.parquet(f"{labelled}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{labelled}/labels.parquet")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    actual, expected = (
        values(queries.quality_classifier(spark, source))
        for source in (str(tmp_path), labelled)
    )
    assert actual == expected
