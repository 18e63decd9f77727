"""Exact top-k dot products over an inverted index, pruned by block-max WAND (Ding and Suel, 2011).

WAND scores a document only if its upper bound reaches the current k-th best score. This
implementation vectorizes that check over a batch of queries instead of using one cursor per term:

- Short posting lists (rare, high-weight terms) are scanned in full, so their bounds are exact.
- Long posting lists are not scanned. Each contributes the maximum weight of the document's block.
- Only pivots (documents whose upper bound reaches the threshold) are looked up in the long lists.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridlapse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Round scores so that identical documents tie regardless of floating-point summation order.
SCORE_DECIMALS = 6

_BLOCK_SIZE = 4
_STRIP_SIZE = 16
_LONG_LIST_FRACTION = 1 / 10
_MAX_LONG_LISTS = 1024
_LOOKUP_CELLS = 1 << 22
_QUERY_BATCH_SIZE = 64
_FLOAT32_SAFETY_FACTOR = 1.001


class SparseRows(NamedTuple):
    """A CSR matrix of positive weights. Row `r` spans entries `offsets[r]:offsets[r + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=n_columns))
        return SparseRows(
            offsets, offsets_to_segment_ids(self.offsets)[order], self.weights[order]
        )

    def rows(self, row_indices: slice | np.ndarray) -> SparseRows:
        starts = self.offsets[:-1][row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        entries = concat_ranges(starts, lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.weights[entries]
        )

    def only_columns(self, column_mask: np.ndarray) -> SparseRows:
        entry_mask = column_mask[self.columns]
        columns = lengths_to_offsets(column_mask)[self.columns[entry_mask]]
        return SparseRows(
            lengths_to_offsets(entry_mask)[self.offsets],
            columns,
            self.weights[entry_mask],
        )


class Hits(NamedTuple):
    """Query indices, document ids and scores, sorted by query and then by descending score."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def where(self, indexer: np.ndarray) -> Hits:
        return Hits(*(column[indexer] for column in self))

    def first(self, k: int) -> Hits:
        rank = np.arange(len(self.queries)) - np.searchsorted(
            self.queries, self.queries
        )
        return self.where(rank < k)


class BlockMaxIndex:
    """A block-max inverted index. `postings` has one row per term; its columns index into `ids`."""

    def __init__(self, postings: SparseRows, ids: np.ndarray) -> None:
        n_blocks = len(ids) // _BLOCK_SIZE + 1
        self._width = n_blocks * _BLOCK_SIZE
        # Group documents of similar length to keep block maxima low. Block positions are strided.
        length_order = np.argsort(
            np.bincount(postings.columns, minlength=len(ids)), kind="stable"
        )
        block, block_offset = np.divmod(np.argsort(length_order), _BLOCK_SIZE)
        doc_positions = block_offset * n_blocks + block
        self._ids = np.zeros(self._width, np.int64)
        self._ids[doc_positions] = ids
        postings = postings._replace(columns=doc_positions[postings.columns])

        lengths = np.diff(postings.offsets)
        frequent_terms = np.flatnonzero(lengths >= _LONG_LIST_FRACTION * self._width)
        frequent_terms = frequent_terms[np.argsort(-lengths[frequent_terms])][
            : min(_MAX_LONG_LISTS, _LOOKUP_CELLS // self._width)
        ]
        self._long_list = np.full(len(lengths), -1, np.int16)
        self._long_list[frequent_terms] = np.arange(len(frequent_terms))
        self._lookup = np.zeros((self._width, len(frequent_terms)))
        offsets, positions, weights = postings.rows(frequent_terms)
        self._lookup[positions, offsets_to_segment_ids(offsets)] = weights
        blocks = self._lookup.reshape(_BLOCK_SIZE, n_blocks, len(frequent_terms))
        self._block_maxima = blocks.max(axis=0).T.astype(np.float32, order="C")

        # Split short posting lists into fixed-width, zero-padded strips for fast copying.
        self._n_strips = np.where(self._long_list < 0, -(-lengths // _STRIP_SIZE), 0)
        self._first_strip = lengths_to_offsets(self._n_strips)
        rare_terms = np.flatnonzero(self._n_strips)
        flat_indices = concat_ranges(
            self._first_strip[rare_terms] * _STRIP_SIZE, lengths[rare_terms]
        )
        shape = self._first_strip[-1], _STRIP_SIZE
        self._strip_places = np.zeros(shape, np.min_scalar_type(self._width))
        self._strip_weights = np.zeros(shape)
        _, positions, weights = postings.rows(rare_terms)
        (
            self._strip_places.ravel()[flat_indices],
            self._strip_weights.ravel()[flat_indices],
        ) = (positions, weights)

    def search(
        self, queries: SparseRows, k: int, min_scores: np.ndarray | None = None
    ) -> Hits:
        """Return the top `k` documents for each query, breaking ties by ascending id.

        A hit must score above 0 and at least its query's entry in `min_scores`, which is the
        k-th best score found outside this index.
        """
        n_queries = len(queries.offsets) - 1
        min_scores = np.zeros(n_queries) if min_scores is None else min_scores
        results = []
        batch_size = min(_QUERY_BATCH_SIZE, _LOOKUP_CELLS // self._width + 1)
        for batch in np.split(
            self._alike_together(queries), range(batch_size, n_queries, batch_size)
        ):
            hits = self._search_batch(queries.rows(batch), k, min_scores[batch])
            results.append(hits._replace(queries=batch[hits.queries]))
        hits = Hits(*map(np.concatenate, zip(*results)))
        return hits.where(np.argsort(hits.queries, kind="stable"))

    def _alike_together(self, queries: SparseRows) -> np.ndarray:
        """Argsort queries by most frequent term, then length, so batches share lists and pivots."""
        list_ids = np.append(self._long_list[queries.columns], -1).astype(np.uint16)
        longest_list_ids = np.minimum.reduceat(list_ids, queries.offsets[:-1])
        return np.lexsort((np.diff(queries.offsets), longest_list_ids))

    def _search_batch(
        self, queries: SparseRows, k: int, min_scores: np.ndarray
    ) -> Hits:
        partial_scores, long_weights = self._walk(queries)
        pivots = self._pivots(partial_scores, long_weights, k, min_scores)
        scores = (
            partial_scores[:, pivots] + long_weights @ self._lookup[pivots].T
        ).round(SCORE_DECIMALS)
        if len(pivots) > k and not min_scores.all():
            min_scores = np.maximum(min_scores, np.partition(scores, -k)[:, -k])
        query_idx, pivot_idx = np.nonzero(
            scores >= np.maximum(min_scores, 10.0**-SCORE_DECIMALS)[:, None]
        )
        hits = Hits(
            query_idx, self._ids[pivots[pivot_idx]], scores[query_idx, pivot_idx]
        )
        return hits.where(np.lexsort((hits.ids, -hits.scores, hits.queries))).first(k)

    def _walk(self, queries: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return partial query-document scores from short lists, and query weights for long lists."""
        query_idx = offsets_to_segment_ids(queries.offsets)
        n_queries = len(queries.offsets) - 1
        n_strips = self._n_strips[queries.columns]
        strips = concat_ranges(self._first_strip[queries.columns], n_strips)
        query_weights = np.repeat(queries.weights, n_strips)
        is_weighted = (queries.weights != 1).any()
        partial_scores = np.empty((n_queries, self._width))
        strip_offsets = lengths_to_offsets(n_strips)[queries.offsets].tolist()
        for row, (start, stop) in enumerate(pairwise(strip_offsets)):
            positions = self._strip_places.take(strips[start:stop], axis=0)
            products = self._strip_weights.take(strips[start:stop], axis=0)
            if is_weighted:
                products *= query_weights[start:stop, None]
            partial_scores[row] = np.bincount(
                positions.ravel(), products.ravel(), self._width
            )

        list_ids = self._long_list[queries.columns]
        long_weights = np.zeros((n_queries, self._lookup.shape[1]))
        long_weights[query_idx[list_ids >= 0], list_ids[list_ids >= 0]] = (
            queries.weights[list_ids >= 0]
        )
        return partial_scores, long_weights

    def _pivots(
        self,
        partial_scores: np.ndarray,
        long_weights: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ) -> np.ndarray:
        """Return the positions of documents whose upper bound reaches any query's threshold."""
        block_bounds = long_weights.astype(np.float32) @ self._block_maxima
        block_bounds = block_bounds[:, None, :] * _FLOAT32_SAFETY_FACTOR
        scores_by_block = partial_scores.reshape(
            -1, _BLOCK_SIZE, self._width // _BLOCK_SIZE
        )
        thresholds = min_scores
        if self._width > k and not min_scores.all():
            # Seed the threshold with the exact scores of the k documents with the highest bounds.
            upper_bounds = (scores_by_block + block_bounds).reshape(
                partial_scores.shape
            )
            seeds = np.argpartition(upper_bounds, -k)[:, -k:].T
            rows = np.arange(len(partial_scores))
            scores = [
                partial_scores[rows, pos] + np.vecdot(long_weights, self._lookup[pos])
                for pos in seeds
            ]
            thresholds = np.maximum(min_scores, np.min(scores, axis=0))
        cutoffs = np.maximum(
            thresholds - 10.0**-SCORE_DECIMALS, 10.0**-SCORE_DECIMALS / 4
        )
        return np.flatnonzero(
            (scores_by_block >= cutoffs[:, None, None] - block_bounds).any(axis=0)
        )
