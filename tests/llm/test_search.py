import math
from collections import Counter

import numpy as np
import pytest
import regex

from gridlapse.llm.block_max import BlockMaxIndex, SparseRows
from gridlapse.llm.search import Bm25Params, build_index, search
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
)


def _to_sparse(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    return SparseRows(
        np.searchsorted(rows, range(len(dense) + 1)), columns, dense[rows, columns]
    )


def _zipf_matrix(rng, n_rows: int, n_terms: int = 300) -> np.ndarray:
    term_mask = rng.random((n_rows, n_terms)) < 2 / np.arange(2, n_terms + 2)
    return (
        term_mask
        * rng.integers(1, 4, term_mask.shape)
        * np.log(np.arange(2, n_terms + 2))
    )


def _brute_force(rows, queries, k, bm25):
    def tokenize(text):
        simple_lower = "".join(character.lower()[0] for character in text or "")
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", simple_lower)

    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)

    def score_document(query_terms, tf):
        length_norm = bm25.k1 * (1 - bm25.b + bm25.b * tf.total() / avg_doc_length)
        matched_terms = query_terms & tf.keys()
        term_scores = (
            idf[t] * tf[t] * (bm25.k1 + 1) / (tf[t] + length_norm)
            for t in matched_terms
        )
        return round(math.fsum(term_scores), 6)

    for query_id, text in queries:
        query_terms = set(tokenize(text))
        ranked = sorted(
            (-score_document(query_terms, tf), doc_id) for doc_id, tf in term_freqs
        )[:k]
        yield from (
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1) if s < 0
        )


@pytest.mark.parametrize(("n_documents", "k"), [(0, 3), (2, 5), (3000, 1), (3000, 10)])
def test_pruning_returns_exact_top_k(n_documents, k):
    rng = np.random.default_rng(k)
    vectors = _zipf_matrix(rng, n_documents)[rng.integers(0, n_documents, n_documents)]
    queries = _zipf_matrix(rng, 400)
    doc_ids = rng.permutation(n_documents)
    index = BlockMaxIndex(_to_sparse(vectors.T), doc_ids)
    scores = (queries @ vectors.T).round(6)
    for min_scores in (
        np.zeros(400),
        rng.choice([0, 60, 150], 400),
        scores.max(axis=1, initial=1),
    ):
        expected = [
            (query_idx, doc_ids[doc_idx], doc_scores[doc_idx])
            for query_idx, doc_scores in enumerate(scores)
            for doc_idx in np.lexsort((doc_ids, -doc_scores))[:k]
            if doc_scores[doc_idx] >= min_scores[query_idx] and doc_scores[doc_idx] > 0
        ]
        assert list(zip(*index.search(_to_sparse(queries), k, min_scores))) == expected


def test_pruning_skips_scoring_most_documents():
    rng = np.random.default_rng(1)
    index = BlockMaxIndex(_to_sparse(_zipf_matrix(rng, 3000).T), np.arange(3000))
    traversals = (index._walk(_to_sparse(_zipf_matrix(rng, 1))) for _ in range(50))
    scored_counts = [
        len(index._pivots(*traversal, 10, np.zeros(1))) for traversal in traversals
    ]
    assert 10 <= np.median(scored_counts) < 300


@pytest.mark.parametrize(
    ("size", "bm25"), [(1 << 24, Bm25Params()), (12_000, Bm25Params(0.9, 0.4))]
)
def test_search_matches_brute_force_across_shard_sizes(spark, size, bm25):
    rows = [
        (i, generate_text(i % 250, 5 + i % 250 % 60)) for i in range(400)
    ] + edge_case_documents()
    queries = [*rows[:400:10], *edge_case_documents(), (7, "unheard words")]
    index = build_index(make_documents_df(spark, rows), shard_bytes=size)
    hits_df = search(
        index,
        make_documents_df(spark, queries, "query_id"),
        5,
        bm25,
        block_bytes=size * 20,
    )
    assert collect_row_counts(hits_df) == Counter(_brute_force(rows, queries, 5, bm25))


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a"), (2, None)])],
)
def test_search_returns_no_rows_for_empty_or_null_input(spark, rows, queries):
    hits_df = search(
        build_index(make_documents_df(spark, rows)),
        make_documents_df(spark, queries, "query_id"),
    )
    assert (
        hits_df.columns == ["query_id", "rank", "doc_id", "score"] and hits_df.isEmpty()
    )
