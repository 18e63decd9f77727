"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own partition into shards of bounded size, so postings are never shuffled.
Queries are packed into blocks the same way and weighted by corpus-wide IDF. Blocks are cross-joined
with shards, each pair is searched with block-max WAND, and Spark merges the results.

Shards are searched in tiers of increasing size. Each tier uses the k-th best scores from earlier
tiers as thresholds, so it prunes more, and all its shards together return only a few hits per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gridlapse.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mark_run_starts,
)
from gridlapse.llm.block_max import BlockMaxIndex, SparseRows
from gridlapse.llm.columns import total
from gridlapse.llm.tasks import map_slices
from gridlapse.llm.words import hash_strings, split_lowercase_words
from gridlapse.operators.frames import top_k
from gridlapse.runtime import materialize_as_parquet

SHARD_BYTES = 16 << 20

_SLICES_PER_SHARD = 8
_FIRST_TIER_SHARDS = 2
_TIER_GROWTH_FACTOR = 4
_ROW_BYTES = 64
_SHARD_SCHEMA = (
    "ids array<bigint>, lengths array<bigint>, terms array<bigint>, frequencies array<int>, "
    "rows binary, counts binary"
)
_HITS_SCHEMA = (
    "block bigint, query bigint, query_id bigint, doc_id bigint, score double"
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (`k1`) and length normalization (`b`)."""

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index shards, one per row, and corpus-wide statistics.

    Shards are pseudo-randomly partitioned by `tier`. Each tier has about a quarter as many shards
    as the tier below it.
    """

    shards: DataFrame
    n_shards: int
    n_documents: int
    mean_length: float


def build_index(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> SearchIndex:
    """Index the full `text` of every row with a non-null `doc_id`, writing to shared storage.

    Terms are lowercased runs of letters and digits, identified by a 64-bit hash. Null or empty text
    counts as a document with no terms. Duplicate rows are indexed as separate documents.
    """
    texts = documents.select(col("doc_id").alias("id"), "text").where(
        col("id").isNotNull()
    )
    uniform_hash = (pmod(xxhash64("ids"), 2**53) + 1) / 2**53
    tier = floor(-log(float(_TIER_GROWTH_FACTOR), uniform_hash))
    shards = _build_inverted_shards(texts, shard_bytes).withColumn("tier", tier)
    shards = materialize_as_parquet(shards, "search-shards", partition_by=["tier"])
    aggregates = count("*"), F.sum(size("lengths")), F.sum(total(col("lengths")))
    n_shards, n_documents, n_words = shards.select(*aggregates).first()
    return SearchIndex(
        shards, n_shards, n_documents or 0, n_words / n_documents if n_words else 1
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `query_id`, `rank`, `doc_id` and `score` for the top `k` documents per query row.

    A query is the set of terms in its full `text`, weighted by ln(1 + (N - df + 0.5) / (df +
    0.5)). Scores are rounded to six decimals, and ties are broken by ascending `doc_id`. Only
    documents that score above 0 are returned, so a null or empty query, or an empty index, produces
    no rows. Duplicate queries each get their own results, a null `query_id` is passed through, and
    other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    blocks = _build_query_blocks(index, queries, block_bytes)
    search_partition = partial(
        _search_shards, k=k, bm25=bm25, mean_length=index.mean_length
    )
    top_hits = queries.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int")
    top_tier = int(
        math.log(max(index.n_shards / _FIRST_TIER_SHARDS, 1), _TIER_GROWTH_FACTOR)
    )
    for tier in range(top_tier, -1, -1):
        thresholds = top_hits.where(col("rank") == k).groupBy("block")
        thresholds = thresholds.agg(
            collect_list(struct("query", "score")).alias("floors")
        )
        blocks_with_thresholds = materialize_as_parquet(
            blocks.join(thresholds, "block", "left"), "search-wave"
        )
        shards = index.shards.where(least("tier", lit(top_tier)) == tier)
        # Each task reads one partition of each table from storage, avoiding a shuffle or broadcast.
        hits = shards.join(
            blocks_with_thresholds.hint("shuffle_replicate_nl")
        ).mapInArrow(search_partition, _HITS_SCHEMA)
        candidates = hits.union(top_hits.drop("rank"))
        top_hits = materialize_as_parquet(
            top_k(candidates, k, [desc("score"), "doc_id"], ["block", "query"]), "hits"
        )
        blocks = blocks_with_thresholds.drop("floors")
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _build_query_blocks(
    index: SearchIndex, queries: DataFrame, block_bytes: int
) -> DataFrame:
    """Build an inverted index per query `block`, with the corpus-wide `idf` of each term."""
    texts = materialize_as_parquet(
        queries.select(col("query_id").alias("id"), "text"), "queries"
    )
    total_bytes = texts.select(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    query_shards = _build_inverted_shards(
        texts.repartition(total_bytes // block_bytes + 1), block_bytes
    )
    prefixed_cols = [col(name).alias(f"query_{name}") for name in query_shards.columns]
    block_id = monotonically_increasing_id().alias("block")
    blocks = materialize_as_parquet(
        query_shards.select(block_id, *prefixed_cols), "query-blocks"
    )

    doc_frequencies = (
        index.shards.select(inline(arrays_zip("terms", "frequencies")))
        .groupBy(col("terms").alias("term"))
        .agg(F.sum("frequencies").alias("df"))
    )
    doc_freq = coalesce("df", lit(0))
    term_idf = struct(
        "term",
        log1p((index.n_documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"),
    )
    idf_by_block = (
        blocks.select("block", explode("query_terms").alias("term"))
        .join(doc_frequencies, "term", "left")
        .groupBy("block")
        .agg(sort_array(collect_list(term_idf))["idf"].alias("idf"))
    )
    return blocks.drop("query_lengths", "query_counts").join(idf_by_block, "block")


def _build_inverted_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Index consecutive (`id`, `text`) rows into shards of about `shard_bytes`, one row per shard."""

    def index_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in slices:
            buffer.append(batch)
            buffered_bytes += batch["text"].nbytes + _ROW_BYTES * len(batch)
            if buffered_bytes >= shard_bytes:
                yield _build_shard(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _build_shard(buffer)

    typed_texts = texts.withColumn("id", col("id").cast("bigint"))
    return map_slices(
        typed_texts, index_partition, _SHARD_SCHEMA, shard_bytes // _SLICES_PER_SHARD
    )


def _build_shard(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Build a shard of sorted `terms`, document `frequencies`, and each posting's row and count."""
    parts, row_offset = [], 0
    for batch in slices:
        words = split_lowercase_words(batch["text"])
        word_ids, vocabulary = words.encoded()
        posting_keys, counts = np.unique(
            offsets_to_segment_ids(words.offsets) << 32 | word_ids, return_counts=True
        )
        terms = hash_strings(vocabulary).view(np.int64)[posting_keys & 0xFFFFFFFF, 0]
        rows = (posting_keys >> 32) + row_offset
        parts.append(
            (terms, rows.astype("<i4"), counts.astype("<i4"), np.diff(words.offsets))
        )
        row_offset += len(batch)
    terms, rows, counts, lengths = map(np.concatenate, zip(*parts))
    order = np.argsort(terms)
    term_starts = np.flatnonzero(mark_run_starts(terms[order]))
    list_values = {
        "ids": pa.concat_arrays([batch["id"] for batch in slices]),
        "lengths": lengths,
        "terms": terms[order[term_starts]],
        "frequencies": np.diff(term_starts, append=len(order)).astype(np.int32),
    }
    list_cols = {
        name: make_list_array(values, np.array([0, len(values)]))
        for name, values in list_values.items()
    }
    binary_cols = {"rows": [rows[order].tobytes()], "counts": [counts[order].tobytes()]}
    return pa.record_batch(list_cols | binary_cols)


def _search_shards(
    pairs: Iterator[pa.RecordBatch], k: int, bm25: Bm25Params, mean_length: float
) -> Iterator[pa.RecordBatch]:
    """Yield the search hits for each (shard, query block) pair."""
    for batch in pairs:
        for pair in batch.to_struct_array():
            query_ids = pair["query_ids"].values
            thresholds = np.zeros(len(query_ids))
            if pair["floors"].is_valid:
                query_indices, scores = pair["floors"].values.flatten()
                thresholds[query_indices.to_numpy()] = scores.to_numpy()
            shard_term_indices, block_term_indices = _find_common_terms(pair)
            shard = _build_shard_index(
                pair,
                shard_term_indices,
                _read_int32_array(pair, "idf")[block_term_indices],
                bm25,
                mean_length,
            )
            hits = shard.search(
                _build_query_vectors(pair, block_term_indices), k, thresholds
            )
            block_ids = pa.repeat(pair["block"], len(hits.queries))
            yield pa.record_batch(
                [
                    block_ids,
                    hits.queries,
                    query_ids.take(hits.queries),
                    hits.ids,
                    hits.scores,
                ],
                names=["block", "query", "query_id", "doc_id", "score"],
            )


def _read_int32_array(pair: pa.StructScalar, name: str) -> np.ndarray:
    if pa.types.is_list(pair[name].type):
        return pair[name].values.to_numpy()
    return np.frombuffer(pair[name].as_buffer(), "<i4")


def _find_common_terms(pair: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common terms in the shard and in the query block."""
    shard_terms = _read_int32_array(pair, "terms")
    query_terms = _read_int32_array(pair, "query_terms")
    positions = np.searchsorted(shard_terms, query_terms)
    matched_indices = np.flatnonzero(
        np.searchsorted(shard_terms, query_terms, "right") > positions
    )
    return positions[matched_indices], matched_indices


def _build_shard_index(
    pair: pa.StructScalar,
    term_indices: np.ndarray,
    idf: np.ndarray,
    bm25: Bm25Params,
    mean_length: float,
) -> BlockMaxIndex:
    """Build a block-max index over the posting lists at `term_indices`, with BM25 impact scores."""
    posting_lists = lengths_to_offsets(
        _read_int32_array(pair, "frequencies")
    ), _read_int32_array(pair, "rows")
    offsets, rows, counts = SparseRows(
        *posting_lists, _read_int32_array(pair, "counts")
    ).rows(term_indices)
    length_norms = bm25.k1 * (
        1 - bm25.b + bm25.b * _read_int32_array(pair, "lengths") / mean_length
    )
    impacts = (
        np.repeat(idf * (bm25.k1 + 1), np.diff(offsets))
        * counts
        / (counts + length_norms[rows])
    )
    return BlockMaxIndex(
        SparseRows(offsets, rows, impacts), _read_int32_array(pair, "ids")
    )


def _build_query_vectors(pair: pa.StructScalar, term_indices: np.ndarray) -> SparseRows:
    """Build a sparse binary query-term matrix over the terms at `term_indices`."""
    frequencies = _read_int32_array(pair, "query_frequencies")
    posting_indices = concat_ranges(
        lengths_to_offsets(frequencies)[term_indices], frequencies[term_indices]
    )
    query_indices = _read_int32_array(pair, "query_rows")[posting_indices].astype(
        np.int64
    )
    columns = (
        np.sort(
            query_indices << 32
            | offsets_to_segment_ids(lengths_to_offsets(frequencies[term_indices]))
        )
        & 0xFFFFFFFF
    )
    offsets = lengths_to_offsets(
        np.bincount(query_indices, minlength=len(pair["query_ids"]))
    )
    return SparseRows(offsets, columns, np.ones(len(columns), np.int8))
