"""Encode texts as token ids using the ``tokenizers`` library.

Ids are stored as one binary value per text, four little-endian bytes per id. Spark can compute the length of such a
value, and slice, concatenate or checksum it, without processing individual ids.
"""

from __future__ import annotations

import json
import os
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm import arrays
from tierflow.llm.frames import (
    WorkerSingleton,
    sanitize_text,
    text_udf,
    with_struct_fields,
)

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 300_000
_TEXTS_PER_CALL = 256
_JOINED_BYTES = 1024
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(tokenizer_path: str) -> int:
    """Return the highest token id in the tokenizer file plus one."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def id_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def with_token_ids(
    documents: DataFrame, tokenizer_path: str, end_id: int = 0, text: str = "text"
) -> DataFrame:
    """Add ``ids``: the full text encoded without adding special tokens, followed by ``end_id``.

    Null or empty text yields just ``end_id``. All rows are kept, and an existing ``ids`` column is overwritten.
    """
    encoder = broadcast_encoder(documents, tokenizer_path)

    def encode_block(texts: pa.Array) -> pa.Array:
        return arrays.to_binary_array(*encoder.get().encode(texts, end_id)).cast(
            pa.binary()
        )

    return with_struct_fields(
        documents,
        F.struct(text_udf(encode_block, "binary")(sanitize_text(text)).alias("ids")),
    )


def broadcast_encoder(
    documents: DataFrame, tokenizer_path: str
) -> WorkerSingleton[Encoder]:
    """Broadcast the tokenizer file as a per-worker encoder for the tasks that process ``documents``."""
    return WorkerSingleton(
        documents.sparkSession, Encoder, Path(tokenizer_path).read_bytes()
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Plain byte-level BPE never merges across a boundary from non-whitespace to whitespace. Texts are split at those
    boundaries, and cached ids are reused for repeated words. All other tokenizer types encode the full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Each task has one core, and extra threads would each hold their own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the per-text offsets."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._ask(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        batches = (
            strings[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(strings), _TEXTS_PER_CALL)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), ID_TYPE
        ), arrays.lengths_to_offsets(np.fromiter(map(len, ids), np.int64))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(texts)
        spaces = np.flatnonzero(arrays.is_space(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_follows_non_space(data, spaces)]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()

        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, unique_words))
        new_encodings = self._encode_words(
            [word for word, ids in zip(unique_words, encodings) if ids is None]
        )
        self._known.update(
            islice(new_encodings.items(), _WORD_CACHE_SIZE - len(self._known))
        )
        encodings = [
            ids or new_encodings[word] for word, ids in zip(unique_words, encodings)
        ]

        ids, word_offsets = arrays.flatten_bytes(
            pa.array(encodings, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its token ids.

        Words with leading but no trailing whitespace are concatenated, encoded together, and split by byte length.
        """
        word_array = pa.array(words, pa.large_binary())
        data, offsets = arrays.flatten_bytes(word_array)
        is_joinable = arrays.is_space(data[offsets[:-1]]) & _follows_non_space(
            data, offsets[1:]
        )
        joinable = word_array.filter(is_joinable)
        standalone = word_array.filter(~is_joinable)

        data, offsets = arrays.flatten_bytes(joinable)
        chunk_starts = [
            chunk.start
            for chunk in arrays.split_by_weight(np.diff(offsets), _JOINED_BYTES)
        ]
        ids, _ = self._ask(
            arrays.to_binary_array(data, offsets[[*chunk_starts, len(joinable)]])
        )
        split_ids = arrays.to_binary_array(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

        words_and_ids = pa.concat_arrays([joinable, standalone]), pa.concat_arrays(
            [split_ids, arrays.to_binary_array(*self._ask(standalone))]
        )
        return dict(
            zip(*(array.to_numpy(zero_copy_only=False) for array in words_and_ids))
        )


def _follows_non_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace."""
    last_byte = data.take(positions - 1, mode="clip")
    second_last_byte = data.take(positions - 2, mode="clip")
    return ~arrays.is_space(last_byte) & ~np.isin(
        second_last_byte.astype(np.int32) << 8 | last_byte,
        _UNICODE_SPACE_SUFFIXES,
        kind="table",
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    added_tokens_safe = all(
        all("!" <= character <= "~" for character in token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    has_all_bytes = sum(len(token) == 1 for token in model["vocab"]) == 256
    return bool(
        is_plain_split
        and is_plain_bpe
        and added_tokens_safe
        and has_all_bytes
        and not config["normalizer"]
    )
