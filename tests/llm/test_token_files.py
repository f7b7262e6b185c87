"""Test token ids and token files against the result of tokenizing each full text directly."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tierflow.llm import token_files
from tierflow.llm.tokenizing import Encoder, get_tokenizer_path, with_token_ids

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\u0085   　᠎",
    "  ",
    "the",
    "'s",
    "'",
    "à",
    "9",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(bpe) -> Encoder:
    return Encoder(Path(bpe).read_bytes())


@pytest.fixture(scope="module")
def ids_of(bpe):
    tokenizer = Tokenizer.from_file(bpe)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def listed(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=0)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
    ] == list(map(ids_of, texts))


def test_normalising_tokenizer_encodes_full_texts(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    df = documents(spark, enumerate(EDGE_CASE_TEXTS)).withColumn("ids", F.lit("clash"))
    for text, ids in values(with_token_ids(df, path, end_id=49407), "text", "ids"):
        assert listed(ids) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            49407,
        ]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_fixed_width_and_lsb_first(width):
    ids = np.append(
        np.random.default_rng(width).integers(2**width, size=20), 2**width - 1
    ).astype("<u4")
    packed = token_files.pack_bits(ids, width)
    assert packed == sum(int(id_) << width * i for i, id_ in enumerate(ids)).to_bytes(
        3 * width, "little"
    )
    assert token_files.unpack_bits(packed, width).tolist() == [*ids, 0, 0, 0]


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        token_files.pack_bits(np.array([8], "<u4"), 3)


@pytest.mark.usefixtures("many_partitions")
def test_token_files_round_trip_in_doc_id_order_and_support_range_reads(
    spark, bpe, ids_of, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 350_000), *[prose(n, n) for n in range(40)]]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *[(7 * n, text) for n, text in enumerate(texts)],
    ]
    output_dir = f"file://{tmp_path}/token files"
    token_files.write_token_files(
        documents(spark, rows[::-1]).withColumn("shard", F.lit("clash")),
        output_dir,
        bpe,
    )

    expected = [ids_of(text) for _, text in rows]
    offsets = accumulate(map(len, expected), initial=0)
    actual = values(
        token_files.read_token_files(spark, output_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    assert [(*metadata, listed(ids)) for *metadata, ids in actual] == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(offsets, rows, expected)
    ]

    all_ids = sum(expected, [])
    files = list(tmp_path.glob("token files/tokens/*.bin"))
    assert (
        len(files) == 8
        and 0 < sum(file.stat().st_size for file in files) - 2 * len(all_ids) < 300
    )
    for start, stop in ((3, 1003), (len(all_ids) - 501, len(all_ids) + 9)):
        chunks = values(
            token_files.read_token_range(spark, output_dir, start, stop), "start", "ids"
        )
        assert listed(b"".join(ids for _, ids in chunks)) == all_ids[start:stop]


def test_large_id_increases_bit_width_and_truncated_file_raises(
    spark, bpe, ids_of, target
):
    token_files.write_token_files(
        documents(spark, [(1, prose(1, 50))]), target, bpe, end_id=70_000
    )
    (file,) = Path(target).glob("tokens/*.bin")
    expected = [*ids_of(prose(1, 50))[:-1], 70_000]
    assert file.read_bytes()[7] == 17
    assert (
        token_files.read_ids(str(file), 8, 11, len(expected) - 11).tolist()
        == expected[11:]
    )

    # Simulate an orphan file from a failed task attempt, then a truncated file.
    (file.parent / "shard-000000-lost.bin").write_bytes(b"TOK")
    assert [
        listed(ids)
        for ids in values(token_files.read_token_files(spark, target), "ids")
    ] == [expected]
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(ValueError, match="ends before"):
        token_files.read_ids(str(file), 8, 0, len(expected))


def test_empty_input_writes_empty_token_store(spark, bpe, target):
    token_files.write_token_files(documents(spark, []), target, bpe)
    assert token_files.read_token_files(spark, target).collect() == []
