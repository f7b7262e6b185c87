"""A lattice of all segmentations of texts under a SentencePiece vocabulary.

Each text is first pre-tokenized by splitting wherever no piece can span two adjacent bytes, such as before each word.
Its lattice is exactly the concatenation of its pre-token lattices. The distinct pre-tokens in a block of texts are
stored in a trie, so a shared prefix is a single node whose incoming edges and forward score are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tierflow.llm import arrays

SPACE_MARK = "▁"

_CODE_POINTS = 0x110000


class PieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, represented as a unigram language model.

    Unigram models provide their own log probabilities. BPE models only provide merge ranks, which follow frequency,
    so their pieces are scored by applying Zipf's law to those ranks. Texts are not normalised.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "The model needs byte fallback, or some texts could not be spelled"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            id_
            for id_ in range(processor.get_piece_size())
            if not any(check(id_) for check in special_checks)
        ]
        self.pieces = {
            id_: processor.id_to_piece(id_).replace(SPACE_MARK, " ") for id_ in ids
        }
        self.prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""

        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        self.unknown_score = scores.min() - 10
        self.scores = np.full(processor.get_piece_size(), self.unknown_score)
        self.scores[ids] = scores

        surfaces = {id_: piece.encode() for id_, piece in self.pieces.items()}
        self.joined_bytes = np.zeros((256, 256), bool)
        self.joined_bytes[:, 0x80:0xC0] = True
        for pair in {
            pair for surface in surfaces.values() for pair in pairwise(surface)
        }:
            self.joined_bytes[pair] = True
        surfaces |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(id_, b"") for id_ in range(len(self.scores))],
            pa.large_binary(),
        )

        transitions: dict[int, int] = {}
        final_states = []
        for piece in self.pieces.values():
            state = 0
            for character in reversed(piece):
                state = transitions.setdefault(
                    state * _CODE_POINTS + ord(character), len(transitions) + 1
                )
            final_states.append(state)
        self._steps = pd.Index(list(transitions))
        self.piece_of_state = np.full(len(transitions) + 1, -1)
        self.piece_of_state[final_states] = ids

    def step_back(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Prepend a character to each suffix state (0 is the empty suffix); return 0 if no piece has that suffix."""
        return self._steps.get_indexer(states * _CODE_POINTS + characters) + 1


class PieceLattice:
    """A trie of the pre-tokens in a batch of texts, with an edge for every piece that connects two of its nodes.

    Nodes are numbered by depth from the root, 0. Edges ``first_edge[n]:first_edge[n + 1]`` end at node ``n``, shortest
    first. Each has an ``origin`` node, a ``score`` and a ``spelling``: the index of its token id list in ``spellings``.
    ``terminals`` holds the terminal node of every pre-token in order, and ``offsets`` delimits those of each text.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array):
        pretokens, self.offsets = _pretokenize(vocabulary, texts)
        order = pc.sort_indices(pretokens.dictionary)
        character, parent, self._levels, terminal = _build_trie(
            pretokens.dictionary.take(order).cast(pa.large_string())
        )
        self.terminals = terminal[np.argsort(order.to_numpy())][
            pretokens.indices.to_numpy()
        ]
        self.n_nodes = len(parent)

        node = np.arange(1, self.n_nodes)
        state = vocabulary.step_back(np.zeros_like(node), character[node])
        origin = parent[node]
        char_piece = vocabulary.piece_of_state[state]
        unknown_chars, unknown_indices = np.unique(
            character[node][char_piece < 0], return_inverse=True
        )
        char_piece[char_piece < 0] = len(vocabulary.scores) + unknown_indices
        edges = [(node, origin, char_piece)]
        while (is_active := (state > 0) & (origin > 0)).any():
            node, origin = node[is_active], origin[is_active]
            state = vocabulary.step_back(state[is_active], character[origin])
            origin = parent[origin]
            piece = vocabulary.piece_of_state[state]
            edges.append((node[piece >= 0], origin[piece >= 0], piece[piece >= 0]))

        target, origin, piece_indices = map(np.concatenate, zip(*edges))
        order = np.argsort(target, kind="stable")
        self.target = target[order]
        self.origin = origin[order]
        self.spelling = piece_indices[order]
        self.first_edge = arrays.lengths_to_offsets(
            np.bincount(target, minlength=self.n_nodes)
        )
        self.score = np.append(
            vocabulary.scores, np.full(len(unknown_chars), vocabulary.unknown_score)
        )[self.spelling]
        self.spellings = _build_piece_id_lists(vocabulary, unknown_chars)

    def levels(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each depth's node slice, its incoming edge slice, and each node's start offset within those edges."""
        for start, stop in pairwise(self._levels[1:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            yield slice(start, stop), edges, self.first_edge[start:stop] - edges.start

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """Return each node's forward score, the log-sum-exp over all paths from the root, given edge log weights."""
        log_alpha = np.zeros(self.n_nodes)
        for nodes, edges, starts in self.levels():
            log_alpha[nodes] = np.logaddexp.reduceat(
                log_alpha[self.origin[edges]] + scores[edges], starts
            )
        return log_alpha


def _pretokenize(
    vocabulary: PieceVocabulary, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    if vocabulary.prefix:
        nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][nonempty], ord(" "))
        offsets = offsets + arrays.lengths_to_offsets(nonempty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined_bytes.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(
        data, boundaries
    ).dictionary_encode(), np.searchsorted(boundaries, offsets)


def _build_trie(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie of sorted, distinct words. Return node characters, parents, level offsets and terminal nodes."""
    text = arrays.flatten_bytes(words)[0].tobytes().decode()
    characters = np.frombuffer(text.encode("utf-32-le"), "<i4")
    lengths = pc.utf8_length(words).to_numpy()
    starts = arrays.lengths_to_offsets(lengths)
    depth = arrays.concat_ranges(0, lengths)

    # Characters in a common prefix with the previous word reuse that word's nodes.
    canonical = np.arange(len(characters))
    word, level = np.arange(1, len(words)), 0
    while len(word := word[lengths[word - 1] > level]):
        word = word[
            characters[starts[word] + level] == characters[starts[word - 1] + level]
        ]
        run_start = np.maximum.accumulate(
            np.where(np.diff(word, prepend=-1) > 1, word - 1, 0)
        )
        canonical[starts[word] + level] = starts[run_start] + level
        level += 1

    node_positions = np.flatnonzero(canonical == np.arange(len(characters)))
    node_positions = node_positions[
        np.argsort(
            depth[node_positions].astype(np.min_scalar_type(depth.max(initial=0))),
            kind="stable",
        )
    ]
    node_ids = np.zeros(len(characters), np.int64)
    node_ids[node_positions] = np.arange(1, len(node_positions) + 1)
    node_ids = node_ids[canonical]
    parent = np.where(depth[node_positions] > 0, node_ids[node_positions - 1], 0)
    level_offsets = arrays.lengths_to_offsets(
        np.append(1, np.bincount(depth[node_positions]))
    )
    return (
        np.append(0, characters[node_positions]),
        np.append(0, parent),
        level_offsets,
        node_ids[starts[1:] - 1],
    )


def _build_piece_id_lists(
    vocabulary: PieceVocabulary, unknown_chars: np.ndarray
) -> pa.ListArray:
    """Return a single-id list for each piece, followed by the byte fallback ids for each of ``unknown_chars``."""
    encoded = [chr(character).encode() for character in unknown_chars.tolist()]
    ids = np.arange(len(vocabulary.scores), dtype=np.int32)
    lengths = np.append(np.ones_like(ids), np.fromiter(map(len, encoded), np.int32))
    fallback_ids = vocabulary.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lengths), np.append(ids, fallback_ids)
    )
