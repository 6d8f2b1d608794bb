"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model compiles to three components: a normaliser, a lexicon that maps a piece's bytes to its id, and a high-cost
fallback arc for each byte. Composing them with a text gives a lattice of all its segmentations. The encoding is the
lattice's shortest path in the tropical semiring, i.e. the path with the minimum sum of weights.

A unigram model weights each piece by its negative log probability. A BPE model's scores are merge priorities, which
are not additive, so its lattice is also composed with the acceptor from `merge_order`. In both cases the ids match
those of the SentencePiece library, which is used only to read the model file.
"""

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripflow.llm.arrays import (
    TERMINATOR,
    binary_array,
    to_byte_buffer,
    flatten_lists,
    list_array,
    to_terminated_bytes,
)
from tripflow.llm.byte_trie import FEW_WALKS, ROOT, ByteTrie, add_path
from tripflow.llm.character_map import CharacterMap
from tripflow.llm.frames import column, to_valid_utf8, with_computed_columns
from tripflow.llm.merge_order import MergeOrder
from tripflow.llm.vocabularies import WORD_START_MARKER, resolve_model_path, read_model

_UNKNOWN_PENALTY = 10.0  # SentencePiece's cost for an unknown character, added to the weight of its rarest piece
_NO_PIECE = -1
_LONG_PART_BYTES = 64


def encode(
    docs: DataFrame,
    model: str | None = None,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return the `keep` columns (all by default) plus `token_ids`, without a shuffle.

    Null or empty text produces no ids, and duplicate rows are preserved. No BOS or EOS ids are added, and text that
    resembles those tokens is encoded as ordinary text. Ties between shortest paths go to the longer last piece.
    `with_decoded` adds a `decoded` column with the round-tripped text, computed in the same pass.
    """
    transducer = _load(resolve_model_path(model))

    def encode_batch(texts):
        ids = transducer.encode(texts)
        return [ids, transducer.decode(ids)] if with_decoded else [ids]

    schema = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return with_computed_columns(
        docs, to_valid_utf8(text_column), encode_batch, schema, keep
    )


def decode(
    rows: DataFrame,
    model: str | None = None,
    ids_column: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each row's token ids and return the `keep` columns (all by default) plus `decoded`.

    The result is the normalised form of the original text, so U+2581 decodes to a space. A null list decodes to an
    empty string, control ids are skipped, null and unknown ids decode to the model's `unk_surface`, and each invalid
    UTF-8 byte is replaced with U+FFFD.
    """
    transducer = _load(resolve_model_path(model))
    token_ids = column(ids_column).cast("array<long>")
    return with_computed_columns(
        rows, token_ids, lambda ids: [transducer.decode(ids)], "decoded string", keep
    )


class Transducer:
    """A compiled SentencePiece model.

    The normaliser's mapping from space to U+2581 is built into the lexicon, which matches spaces directly.
    """

    def __init__(self, model):
        _validate_model_supported(model)
        pieces = list(model.pieces)
        scores = np.array([piece.score for piece in model.pieces])
        ids = {
            piece.piece.replace(WORD_START_MARKER, " "): i
            for i, piece in enumerate(pieces)
            if piece.type == piece.NORMAL
        }
        byte_ids = {
            int(piece.piece[1:-1], 16): i
            for i, piece in enumerate(pieces)
            if piece.type == piece.BYTE
        }
        self._unknown = next(
            i for i, piece in enumerate(pieces) if piece.type == piece.UNKNOWN
        )
        normaliser = model.normalizer_spec
        self._characters = (
            CharacterMap(normaliser.precompiled_charsmap)
            if normaliser.precompiled_charsmap
            else None
        )
        self._space_rules = _space_rules(normaliser)
        self._adds_space = normaliser.add_dummy_prefix
        self._drops_space = self._adds_space or normaliser.remove_extra_whitespaces

        surfaces = [b""] * len(pieces)
        surfaces[self._unknown] = model.trainer_spec.unk_surface.encode()
        for piece, token_id in ids.items():
            surfaces[token_id] = piece.encode()
        for byte, token_id in byte_ids.items():
            surfaces[token_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._starts_word = np.array(
            [piece.piece.startswith(WORD_START_MARKER) for piece in pieces]
        )

        self._fallback = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            self._neighbours = MergeOrder(ids, scores)
            ids, self._weights, self._fallback_weights = (
                self._neighbours.reachable,
                np.zeros(len(pieces)),
                np.ones(256),
            )
        else:
            self._neighbours, self._weights = None, -scores
            is_lead_byte = np.arange(256) & 0xC0 != 0x80
            self._fallback_weights = is_lead_byte * (
                self._weights[list(ids.values())].max() + _UNKNOWN_PENALTY
            )

        children: list[dict[int, int]] = [{}]
        final_states = {
            add_path(children, ROOT, piece.encode()): token_id
            for piece, token_id in ids.items()
        }
        self._lexicon = ByteTrie(children)
        self._output = np.full(len(children), _NO_PIECE, np.int32)
        self._output[list(final_states)] = list(final_states.values())
        self._spanned = np.zeros(1 << 16, bool)
        self._spanned[
            [
                a << 8 | b
                for arcs in children
                for a, state in arcs.items()
                for b in children[state]
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Every path passes through the boundary between two bytes that no piece spans. Texts are split at those
        boundaries, and each distinct part is encoded only once.
        """
        data, offsets = to_byte_buffer(self._normalised(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = binary_array(data, boundaries).dictionary_encode()
        ids, part_offsets = flatten_lists(
            self._shortest_paths(parts.dictionary).take(parts.indices)
        )
        return list_array(ids, part_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. The inverse transducer has a single state, so each id maps directly to bytes."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._lengths)), ids, self._unknown)
        data, byte_offsets = to_byte_buffer(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        stops = byte_offsets[offsets[1:]]
        if self._drops_space:
            non_empty = np.flatnonzero(starts < stops)
            starts[non_empty] += self._starts_word[
                ids[np.searchsorted(byte_offsets, starts[non_empty], "right") - 1]
            ]
        boundaries = np.append(np.column_stack([starts, stops]), len(data))
        texts = binary_array(data, boundaries).take(2 * np.arange(len(id_lists)))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
            )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        normalised = self._characters.rewrite(texts) if self._characters else texts
        if self._adds_space:
            normalised = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_join_element_wise("", normalised, " "),
            )
        for pattern, replacement in self._space_rules:
            normalised = pc.replace_substring_regex(normalised, pattern, replacement)
        return normalised

    def _shortest_paths(self, parts: pa.Array) -> pa.ListArray:
        """Return the token ids on each part's shortest path.

        Composition and arc relaxation run in one vectorized pass that advances all parts by one byte per iteration.
        Node i precedes byte i. It stores its distance and the last piece of its best path, which is all that later
        arcs depend on. `origin`, `cursor` and `state` track the active lexicon traversals. The few longest parts would
        prolong the pass after the others have finished, so they are processed individually.
        """
        data, starts, ends = to_terminated_bytes(parts)
        distance = np.zeros(len(data))
        last_piece = np.full(len(data), self._unknown, np.int32)
        sizes = ends - starts
        is_long = sizes > np.sort(sizes)[:-FEW_WALKS].max(initial=_LONG_PART_BYTES)
        nodes = starts[~is_long]
        origin = starts[:0]
        cursor = starts[:0]
        state = np.empty(0, np.int32)
        while len(nodes):
            origin = np.concatenate([origin, nodes])
            cursor = np.concatenate([cursor, nodes])
            state = self._lexicon.step(
                np.concatenate([state, np.full(len(nodes), ROOT, np.int32)]),
                data.take(cursor),
            )
            active = np.flatnonzero(state != ROOT)
            origin = origin.take(active)
            cursor = cursor.take(active) + 1
            state = state.take(active)

            byte = data.take(nodes)
            cost = distance.take(nodes)
            nodes = nodes + 1
            distance[nodes], last_piece[nodes] = cost + self._fallback_weights.take(
                byte
            ), self._fallback.take(byte)

            piece = self._output.take(state)
            arcs = np.flatnonzero(piece != _NO_PIECE)
            piece = piece.take(arcs)
            source = origin.take(arcs)
            target = cursor.take(arcs)
            total = distance.take(source) + self._weights.take(piece)
            if self._neighbours:
                total += self._neighbours.weights(last_piece.take(source), piece)
            np.minimum.at(distance, target, total)
            best = np.flatnonzero(total == distance.take(target))[::-1]
            last_piece[target.take(best)] = piece.take(best)
            nodes = nodes[data.take(nodes) != TERMINATOR]

        on_path = np.zeros(len(data), bool)
        nodes = ends[~is_long]
        start_nodes = starts[~is_long]
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._lengths.take(last_piece.take(nodes))
            nodes, start_nodes = (
                nodes[nodes > start_nodes],
                start_nodes[nodes > start_nodes],
            )
        for start, end in zip(starts[is_long], ends[is_long]):
            distance[start + 1 : end + 1] = np.inf
            self._solve_alone(
                *(
                    memoryview(values[start : end + 1])
                    for values in (data, distance, last_piece, on_path)
                )
            )
        path = np.flatnonzero(on_path)
        return list_array(
            last_piece.take(path), np.append(np.searchsorted(path, starts), len(path))
        )

    def _solve_alone(
        self,
        data: memoryview,
        distance: memoryview,
        last_piece: memoryview,
        on_path: memoryview,
    ) -> None:
        """Relax a single part's arcs node by node, then backtrack to mark its shortest path in `on_path`."""
        tables = (
            self._output,
            self._weights,
            self._fallback,
            self._fallback_weights,
            self._lengths,
        )
        output, weights, fallback, fallback_weights, lengths = map(memoryview, tables)
        step = self._lexicon.single_step()
        pair_weight = self._neighbours and self._neighbours.single_weight()
        for node, byte in enumerate(data[:-1]):
            cost, state, cursor = distance[node], ROOT, node
            while state := step(state, data[cursor]):
                cursor += 1
                if (piece := output[state]) != _NO_PIECE and (
                    total := cost + weights[piece]
                ) < distance[cursor]:
                    if not (pair_weight and pair_weight(last_piece[node], piece)):
                        distance[cursor], last_piece[cursor] = total, piece
            if cost + fallback_weights[byte] < distance[node + 1]:
                distance[node + 1], last_piece[node + 1] = (
                    cost + fallback_weights[byte],
                    fallback[byte],
                )
        node = len(data) - 1
        while node:
            on_path[node] = True
            node -= lengths[last_piece[node]]


def _space_rules(normaliser) -> list[tuple[str, str]]:
    """Return (pattern, replacement) rules that normalise whitespace. Apply them after adding any dummy prefix."""
    trim_pattern = (
        f"[ {WORD_START_MARKER}]+$"
        if normaliser.add_dummy_prefix
        else f"^ +|[ {WORD_START_MARKER}]+$"
    )
    extra_whitespace_rules = (
        [(trim_pattern, ""), (" {2,}", " ")]
        if normaliser.remove_extra_whitespaces
        else []
    )
    return [*extra_whitespace_rules, (WORD_START_MARKER, " ")]


def _validate_model_supported(model) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    unsupported = {
        "a type other than unigram or BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "no byte fallback": not trainer.byte_fallback,
        "rules that rewrite decoded text": model.denormalizer_spec.precompiled_charsmap,
        "white space as a suffix or unescaped": trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces,
        "user-defined or unused pieces": any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"Cannot compile a model with {' and '.join(found)}")


@lru_cache(maxsize=4)
def _load(path: str) -> Transducer:
    return Transducer(read_model(path))
