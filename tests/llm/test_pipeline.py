"""Test the pipeline stages on synthetic cases and the jobs on the sample tables."""

from __future__ import annotations

import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import values
from tests.llm.corpus import collect_by_id, documents, junk, prose
from tierflow.llm import hamming, piece_lattice, quality_classifier, queries, tokenizing
from tierflow.session import materialize


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, labelled, bpe):
    passage = prose(900, 60)
    long_text = prose(901, 3000)
    texts = {
        None: prose(902, 100),
        1: f"{prose(903, 200)} {passage}",
        2: f"{prose(904, 200)} mark {passage}\n{prose(905, 30)}",
        3: long_text,
        4: f"{long_text} postscript",
        5: passage,
        6: None,
        7: "too short",
        8: junk(906, 200),
    }
    colliding_cols = {
        name: F.lit(name)
        for name in ("row", "kept", "score", "n_words", "removed_spans", "_key", "ids")
    }
    docs = documents(spark, [*texts.items(), (1, texts[1])]).withColumns(
        {"n_chars": F.length("text"), **colliding_cols}
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, labelled))
        doc_ids_by_stage[name] = values(docs, "doc_id")
        assert docs.dtypes == input_dtypes and set(values(docs, *colliding_cols)) == {
            tuple(colliding_cols)
        }

    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 1, 2, 3, 4, 5],
        "quality_classifier": [None, 1, 1, 2, 3, 4, 5],
        "simhash_near_dedup": [None, 1, 2, 3, 5],
        "suffix_array_dedup": [None, 1, 2, 3],
    }
    actual = collect_by_id(docs)
    deduped_text = f"{prose(904, 200)} mark {prose(905, 30)}"
    assert (actual[1]["text"], actual[2]["text"], actual[2]["n_chars"]) == (
        texts[1],
        deduped_text,
        len(deduped_text),
    )

    tokenizer = Tokenizer.from_file(bpe)
    token_ids = {
        doc_id: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for doc_id, row in actual.items()
    }
    pieces = values(
        packing_stage(spark, docs, labelled), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in pieces) == sum(
        map(len, token_ids.values())
    )
    assert all(
        zlib.crc32(token_ids[doc_id][start : start + length]) == crc
        for doc_id, start, length, crc in pieces
    )


def test_classifier_stage_alone_rejects_low_quality_documents(spark, labelled):
    docs = documents(
        spark, [(n, (prose if n < 3 else junk)(500 + n, 150)) for n in range(6)]
    )
    assert values(
        corpus_pipeline.quality_classifier(spark, docs, labelled), "doc_id"
    ) == [0, 1, 2]


def test_empty_tables_pass_through_all_stages(spark, sample, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}").empty_table(), tmp_path / name
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert packed_df.collect() == []


@pytest.mark.parametrize(
    ("job", "is_right"),
    [
        (queries.quality_rules, "base_failed OR kept = (quality = 1)"),
        (queries.quality_classifier, "predicted = quality"),
    ],
)
def test_filters_meet_accuracy_threshold_on_holdout_set(spark, sample, job, is_right):
    holdout_df = spark.read.parquet(f"{sample}/labels.parquet").filter(
        "crc32(string(doc_id)) % 5 = 0"
    )
    assert (
        job(spark, sample)
        .join(holdout_df, "doc_id")
        .selectExpr(f"avg(int({is_right}))")
        .first()[0]
        >= 0.95
    )


def test_executor_code_unpickles_without_tierflow_installed(tmp_path):
    executor_classes = [
        tokenizing.Encoder,
        piece_lattice.PieceLattice,
        hamming.BitPartition,
        quality_classifier.FactorisationMachine,
    ]
    script = "import pickle, sys; sys.modules['tierflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_classes),
        cwd=Path(tmp_path),
        check=True,
    )
