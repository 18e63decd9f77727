"""Subword segmentation lattices, represented as weighted acyclic automata.

The vocabulary is compiled to a trie: a transducer that reads bytes and emits a piece on returning
to its root. Composing it with a string gives the lattice of that string's segmentations. The
shortest path in the tropical semiring is the best segmentation, and the total weight in the log
semiring is the sum over all segmentations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridlapse.llm.arrays import get_bytes_and_offsets, iter_chunks, mark_run_starts

# This byte never occurs in UTF-8, so it is safe to use as a string terminator.
END_BYTE = 0xFF

_BLOCK_BYTES = 1 << 17
_MAX_PIECE_BYTES = 0xFF


class Arcs(NamedTuple):
    """Arcs that each consume `length` bytes from a start position and emit a piece."""

    starts: np.ndarray
    length: int
    pieces: np.ndarray


def to_terminated_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the strings, each terminated by `END_BYTE`, and their offsets."""
    data, offsets = get_bytes_and_offsets(strings)
    return np.insert(data, offsets[1:], END_BYTE), offsets + np.arange(len(offsets))


class PieceTrie:
    """A vocabulary stored as a double-array trie. `fallback` maps each byte to the piece id used
    to encode that byte in out-of-vocabulary characters."""

    def __init__(
        self, pieces: Mapping[bytes, int], fallback: np.ndarray | None = None
    ) -> None:
        children = defaultdict(set)
        for piece in pieces:
            if len(piece) > _MAX_PIECE_BYTES:
                raise ValueError(f"a piece may have at most {_MAX_PIECE_BYTES} bytes")
            for i in range(0 if END_BYTE in piece else len(piece)):
                children[piece[:i]].add(piece[i])

        slots, bases, next_free = {b"": 0}, {}, 256
        for prefix in sorted(children):
            bases[prefix] = next_free - min(children[prefix])
            slots.update(
                {prefix + bytes([b]): bases[prefix] + b for b in children[prefix]}
            )
            next_free = bases[prefix] + max(children[prefix]) + 1

        self._base = np.zeros(next_free + 256, np.int64)
        self._parent = np.full(next_free + 256, -1, np.int32)
        self._piece = np.full(next_free + 256, -1, np.int32)
        self._fallback = fallback
        for prefix, slot in slots.items():
            self._base[slot] = bases.get(prefix, 0)
            if prefix:
                self._parent[slot], self._piece[slot] = slots[prefix[:-1]], pieces.get(
                    prefix, -1
                )

    def compose(self, strings: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Split `strings` into blocks that fit the CPU cache and yield each slice and lattice."""
        for block in iter_chunks(get_bytes_and_offsets(strings)[1], _BLOCK_BYTES):
            data, offsets = to_terminated_bytes(strings[block])
            arcs = list(self._piece_arcs(data))
            if self._fallback is not None:
                arcs.insert(0, self._fallback_arcs(data, arcs))
            yield block, Lattice(arcs, offsets)

    def _piece_arcs(self, data: np.ndarray) -> Iterator[Arcs]:
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            next_states = self._base[states] + data[length:][starts]
            active = np.flatnonzero(self._parent[next_states] == states)
            starts = starts[active]
            states = next_states[active]
            length = length + 1
            pieces = self._piece[states]
            accepting = np.flatnonzero(pieces >= 0)
            yield Arcs(starts[accepting], length, pieces[accepting])

    def _fallback_arcs(self, data: np.ndarray, arcs: list[Arcs]) -> Arcs:
        char_index = np.cumsum(data & 0xC0 != 0x80)
        in_vocabulary = np.zeros(len(data) + 1, bool)
        for starts, length, _ in arcs[:4]:
            start_chars = char_index[starts]
            in_vocabulary[
                start_chars[char_index[length:][starts] == start_chars + 1]
            ] = True
        starts = np.flatnonzero(~in_vocabulary[char_index] & (data != END_BYTE))
        return Arcs(starts, 1, self._fallback[data[starts]])


class Lattice:
    """A segmentation lattice for a batch of strings, built from arcs sorted by length.

    Positions that no arc spans split the input into independent segments, which all start at node
    0. Nodes are numbered in order of distance from it. Each vectorised step advances every segment
    by one byte, so the longest segment determines the number of steps.
    """

    def __init__(self, arcs: list[Arcs], offsets: np.ndarray) -> None:
        positions = np.arange(offsets[-1] + 1)
        max_end = positions.copy()
        is_arc_end = np.zeros(len(positions), bool)
        for starts, length, _ in arcs:
            max_end[starts] = starts + length
            is_arc_end[length:][starts] = True
        is_spanned = np.append(
            False, np.maximum.accumulate(max_end[:-1]) > positions[1:]
        )

        ends = np.flatnonzero(is_arc_end)
        depth = ends - np.maximum.accumulate(positions * ~is_spanned)[ends - 1]
        node_keys = np.append(0, np.sort(depth << 32 | ends))
        self._position = node_keys & 0xFFFFFFFF
        self._levels = np.append(
            np.flatnonzero(mark_run_starts(node_keys >> 32))[1:], len(node_keys)
        )
        node_ids = np.zeros(len(positions), np.int64)
        node_ids[self._position] = np.arange(len(node_keys))
        self._finals = node_ids[ends[~is_spanned[ends]]]
        self._offsets = offsets

        packed = [
            node_ids[n:][starts] << 32 | n << 24 | pieces for starts, n, pieces in arcs
        ]
        packed = np.sort(np.concatenate(packed))
        self._target = packed >> 32
        self._piece = packed & 0xFFFFFF
        self._source = (node_ids * is_spanned)[
            self._position[self._target] - (packed >> 24 & 0xFF)
        ]
        group_starts = np.flatnonzero(mark_run_starts(self._target))
        self._first_arc = np.concatenate([[0], group_starts, [len(packed)]])

    def shortest_paths(
        self,
        weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        initial_piece: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces on each string's minimum-weight path, and per-string offsets into them.

        `weight_fn(previous, piece)` receives the last piece on the best path to the arc's source.
        Ties between arcs into a node go to the longest arc.
        """
        distance = np.zeros(len(self._position))
        last_piece = np.full(len(self._position), initial_piece)
        backpointers = np.zeros(len(self._position), np.int64)
        for nodes, arcs, group_starts in self._steps():
            sources = self._source[arcs]
            path_costs = distance[sources] + weight_fn(
                last_piece[sources], self._piece[arcs]
            )
            distance[nodes] = np.minimum.reduceat(path_costs, group_starts)
            best_arcs = arcs.start + np.flatnonzero(
                path_costs == distance[self._target[arcs]]
            )
            targets = self._target[best_arcs]
            last_piece[targets], backpointers[targets] = (
                self._piece[best_arcs],
                self._source[best_arcs],
            )

        emitted = np.full(self._offsets[-1] + 1, -1, np.int32)
        nodes = self._finals
        while len(nodes):
            emitted[self._position[nodes]] = last_piece[nodes]
            nodes = backpointers[nodes]
            nodes = nodes[nodes > 0]
        ends = np.flatnonzero(emitted >= 0)
        return emitted[ends], np.searchsorted(ends, self._offsets)

    def log_totals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp over all paths, for each row of piece weights and each string."""
        string_ids = self._final_strings()
        n_strings = len(self._offsets) - 1
        totals = (self._forward(weights)[self._finals] for weights in log_weights)
        return np.array([np.bincount(string_ids, total, n_strings) for total in totals])

    def expected_counts(
        self, log_weights: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return posterior expected piece counts, weighting each string by its `occurrences`."""
        forward = self._forward(log_weights)
        arc_flow = np.exp(
            forward[self._source] + log_weights[self._piece] - forward[self._target]
        )
        node_flow = np.zeros(len(self._position))
        node_flow[self._finals] = occurrences[self._final_strings()]
        for _, arcs, _ in self._steps(backwards=True):
            arc_flow[arcs] *= node_flow[self._target[arcs]]
            np.add.at(node_flow, self._source[arcs], arc_flow[arcs])
        return np.bincount(self._piece, arc_flow, len(log_weights))

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(len(self._position))
        arc_weights = log_weights[self._piece]
        for nodes, arcs, group_starts in self._steps():
            path_scores = forward[self._source[arcs]] + arc_weights[arcs]
            forward[nodes] = np.logaddexp.reduceat(path_scores, group_starts)
        return forward

    def _final_strings(self) -> np.ndarray:
        return np.searchsorted(self._offsets, self._position[self._finals]) - 1

    def _steps(
        self, backwards: bool = False
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each level's nodes, their incoming arcs and the offset of each node's first arc."""
        for low, high in map(
            sorted, pairwise(self._levels[:: -1 if backwards else 1].tolist())
        ):
            offsets = self._first_arc[low : high + 1]
            yield slice(low, high), slice(offsets[0], offsets[-1]), offsets[
                :-1
            ] - offsets[0]
