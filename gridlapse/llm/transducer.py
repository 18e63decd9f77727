"""A SentencePiece model compiled to a cascade of weighted finite-state transducers.

    text -> normaliser -> pieces and byte fallback -> weights -> ids

In a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks,
which are not additive along a path. However, a segmentation matches the BPE output if and only if
BPE leaves every pair of adjacent pieces unchanged (Berglund and van der Merwe, 2023). BPE weights
are therefore an automaton whose state is the previous piece and whose invalid transitions have
infinite weight. For both model types, the shortest path in the tropical semiring matches
SentencePiece's own encoding.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlapse.llm.arrays import (
    get_bytes_and_offsets,
    from_bytes,
    get_list_offsets,
    make_list_array,
)
from gridlapse.llm.lattice import END_BYTE, PieceTrie, to_terminated_bytes
from gridlapse.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from gridlapse.llm.words import add_affixes

_UNKNOWN_PENALTY = 10.0
_TRANSITION_CACHE_SIZE = 1_048_573


class Transducer:
    """Encodes and decodes arrays of texts with a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        ids = {kind: {} for kind in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            ids[piece.kind][piece.text] = piece_id
        normal_ids = {
            text.encode(): piece_id for text, piece_id in ids[PieceType.NORMAL].items()
        }
        (self._unknown,) = ids[PieceType.UNKNOWN].values()
        self._byte_fallback = model.byte_fallback
        self._normalizer = _Normalizer(model)

        surfaces = dict.fromkeys(range(len(model.pieces)), b"")
        surfaces |= {piece_id: text for text, piece_id in normal_ids.items()}
        surfaces[self._unknown] = model.unknown_surface.encode()
        fallback = np.full(256, self._unknown)
        for text, piece_id in ids[PieceType.BYTE].items():
            byte = int(text.strip("<>"), 16)
            fallback[byte], surfaces[piece_id] = piece_id, bytes([byte])
        self._surfaces = pa.array(surfaces.values(), pa.binary())
        self._trie = PieceTrie(normal_ids, fallback)
        self._weight = (
            _MergeWeights(model) if model.merges_pairs else _UnigramWeights(model)
        )

        self._can_join = np.zeros((256, 256), bool)
        self._can_join[:, 0x80:0xC0] = True
        for pair in {pair for piece in normal_ids for pair in pairwise(piece)}:
            self._can_join[pair] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        No piece can span a byte pair that is absent from the vocabulary. Texts are split at these
        pairs into roughly word-sized segments, and each distinct one is composed and searched once.
        """
        segments, offsets = self._parts(self._normalizer(texts))
        paths = [make_list_array(np.empty(0, np.int32), np.zeros(1))]
        for _, lattice in self._trie.compose(segments.dictionary):
            paths.append(
                make_list_array(*lattice.shortest_paths(self._weight, self._unknown))
            )
        encoded = pa.concat_arrays(paths).take(segments.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[offsets]
        if not self._byte_fallback:
            keep_mask = np.append(
                (ids != self._unknown) | (np.roll(ids, 1) != self._unknown), True
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = np.cumsum(keep_mask)[offsets] - 1
        return make_list_array(ids, offsets)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-range ids map to the unknown piece."""
        ids = encoded.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        joined = from_bytes(data, offsets[get_list_offsets(encoded)])
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return self._normalizer.without_prefix(texts)

    def _parts(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._can_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return from_bytes(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )


class _Normalizer:
    """Deterministic first stage: applies the model's character map, then its whitespace rules."""

    def __init__(self, model: PieceModel) -> None:
        size = int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(model.character_map[4 : 4 + size], "<u4").astype(
            np.int64
        )
        self._outputs = model.character_map[4 + size :]
        self._prefix = " " if model.add_dummy_prefix else ""
        self._squeeze = model.remove_extra_spaces

    def __call__(self, texts: pa.Array) -> pa.Array:
        mapped = self._map_characters(texts) if len(self._units) else texts
        if self._squeeze:
            mapped = pc.replace_substring_regex(pc.ascii_ltrim(mapped, " "), "  +", " ")
        prefixed = add_affixes(
            self._prefix, pc.replace_substring(mapped, SPACE_MARK, " "), ""
        )
        if self._squeeze:
            return pc.ascii_rtrim(prefixed, " ")
        return pc.if_else(pc.equal(texts, ""), "", prefixed)

    def without_prefix(self, texts: pa.Array) -> pa.Array:
        """Strip the leading space added during encoding from decoded texts."""
        if not (self._prefix or self._squeeze):
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts
        )

    def _map_characters(self, texts: pa.Array) -> pa.Array:
        """Apply the rules in the model's double-array trie using leftmost-longest matching."""

        def get_offset(units: np.ndarray) -> np.ndarray:
            return units >> 10 << ((units & 0x200) >> 6)

        data = to_terminated_bytes(texts)[0]
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        states, length, longest_matches = (
            np.full(len(starts), get_offset(self._units[0])),
            0,
            {},
        )
        while len(starts):
            next_bytes = data[length:][starts]
            active = (
                (self._units[states ^ next_bytes] & 0x800000FF == next_bytes)
                & (next_bytes != 0)
                & (next_bytes != END_BYTE)
            )
            starts, states, length = (
                starts[active],
                (states ^ next_bytes)[active],
                length + 1,
            )
            accepts = self._units[states] & 0x100 > 0
            states ^= get_offset(self._units[states])
            output_offsets = (self._units[states[accepts]] & 0x7FFFFFFF).tolist()
            longest_matches.update(
                zip(
                    starts[accepts].tolist(),
                    ((length, offset) for offset in output_offsets),
                )
            )

        source = data.tobytes()
        mapped = bytearray()
        cursor = 0
        for start, (length, offset) in sorted(longest_matches.items()):
            if start >= cursor:
                mapped += (
                    source[cursor:start]
                    + self._outputs[offset : self._outputs.index(0, offset)]
                )
                cursor = start + length
        return pa.array(
            bytes(mapped + source[cursor:]).split(bytes([END_BYTE]))[:-1], pa.string()
        )


class _UnigramWeights:
    """Weights each piece by its negated score. Fallback pieces cost more than any normal piece."""

    def __init__(self, model: PieceModel) -> None:
        costs = np.array([-piece.score for piece in model.pieces])
        is_normal = np.array([piece.kind == PieceType.NORMAL for piece in model.pieces])
        self._costs = np.where(
            is_normal, costs, costs[is_normal].max() + _UNKNOWN_PENALTY
        )

    def __call__(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._costs[pieces]


class _MergeWeights:
    """BPE transition weights: 1 if a piece can follow the previous one, otherwise infinity.

    The automaton has a transition for every pair of pieces, so it is expanded lazily and cached.
    To support this, each piece's merge sequence is precomputed: the cost of every merge, and the
    first and last symbols before that merge.
    """

    def __init__(self, model: PieceModel) -> None:
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        costs = {text: -model.pieces[piece_id].score for text, piece_id in ids.items()}
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        self._size = len(model.pieces)
        shape = self._size, max(map(len, ids))
        self._cost = np.full(shape, np.inf, np.float32)
        self._first = np.broadcast_to(np.arange(self._size)[:, None], shape).astype(
            np.int32
        )
        self._last = self._first.copy()
        self._buildable = np.ones(self._size, bool)
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text) - 1):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                merge_costs = [
                    costs.get(left + right, np.inf) for left, right in pairwise(symbols)
                ]
                self._cost[piece_id, step] = cost = min(merge_costs)
                if cost == np.inf:
                    self._buildable[piece_id] = False
                    break
                pos = merge_costs.index(cost)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

        merges = sorted(
            (ids[text[:split]] * self._size + ids[text[split:]], cost)
            for text, cost in costs.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self._pairs, self._pair_cost = map(
            np.array, zip(*merges, (self._size**2, np.inf))
        )
        self._cache: np.ndarray | None = None

    def __call__(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._cache is None:
            self._cache = np.full(_TRANSITION_CACHE_SIZE, -1)
        transitions = previous * self._size + pieces
        slots = (
            transitions - transitions // _TRANSITION_CACHE_SIZE * _TRANSITION_CACHE_SIZE
        )
        entries = self._cache[slots]
        misses = np.flatnonzero(entries >> 1 != transitions)
        if len(misses):
            allowed = self._stay_apart(previous[misses], pieces[misses])
            self._cache[slots[misses]] = entries[misses] = (
                transitions[misses] << 1 | allowed
            )
        return np.array([np.inf, 1.0])[entries & 1]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no merge across their boundary comes first."""
        allowed = self._buildable[right]
        pending = np.arange(len(left))
        i, j = np.zeros_like(left), np.zeros_like(right)
        while len(pending):
            boundary_pair = (
                self._last[left, i].astype(np.int64) * self._size
                + self._first[right, j]
            )
            pos = np.searchsorted(self._pairs, boundary_pair)
            boundary_cost = np.where(
                self._pairs[pos] == boundary_pair, self._pair_cost[pos], np.inf
            )
            left_cost = self._cost[left, i]
            right_cost = self._cost[right, j]
            merged = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            allowed[pending[merged]] = False
            active = ~merged & (np.minimum(left_cost, right_cost) < np.inf)
            i = (i + (left_cost <= right_cost))[active]
            j = (j + (left_cost > right_cost))[active]
            pending = pending[active]
            left = left[active]
            right = right[active]
        return allowed
