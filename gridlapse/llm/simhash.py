"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into d + m blocks, two fingerprints within Hamming distance d match on at least m blocks.
Each distinct fingerprint is therefore bucketed by every combination of m blocks, and is compared
only within those buckets. Exact duplicates share a fingerprint and are processed once. Oversized
buckets are split recursively on their unmasked bits, which bounds bucket size without losing matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    min_by,
    struct,
    to_json,
    transform,
)

from gridlapse.llm.arrays import (
    iter_chunks,
    get_list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from gridlapse.llm.columns import document_key, indices, total
from gridlapse.llm.tables import filter_by_key
from gridlapse.llm.tasks import apply_text_udf, prepare_executors
from gridlapse.llm.words import split_on_whitespace
from gridlapse.operators.components import connected_components
from gridlapse.operators.frames import broadcast_if_small, union_all
from gridlapse.runtime import materialize_as_parquet

_SEED = 42
_SLICE_BYTES = 1 << 20
_MEMBER_BATCH_SIZE = 1 << 15
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: `shingle_words` is the shingle size, `max_distance` the Hamming threshold.

    The other two settings only affect performance. Raising `shared_blocks` gives longer bucket keys
    and more buckets per fingerprint: 32 bits and 20 buckets by default, or 40 bits and 56 buckets
    at five, which suits tens of billions of documents. Buckets larger than `bucket_size` are split.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shared_blocks: int = 3
    bucket_size: int = 1024


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its group's smallest id).

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. Text is never
    truncated, and a text shorter than the shingle size forms a single shingle. Null and blank texts
    have fingerprint 0 and are matched like any other. Matches are grouped transitively.

    Duplicate rows are preserved. A row with a null id gets its group's smallest id, if any, as its
    `component_id`. Other columns are ignored, and empty input produces an empty result.
    """
    grouped_df = _assign_representatives(documents, settings)
    return grouped_df.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content.
    """
    key_counts_df = (
        _assign_representatives(documents, settings)
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
    )
    duplicate_keys_df = materialize_as_parquet(
        key_counts_df.where(~col("leads") | (col("count") > 1)), "surplus"
    )
    row_struct = struct(*[documents[i] for i in range(len(documents.columns))])
    deduplicated_df = (
        filter_by_key(documents, duplicate_keys_df.where("leads"), keep=True)
        .groupBy(document_key())
        .agg(min_by(row_struct, to_json(row_struct)).alias("row"))
        .select("row.*")
    )
    return filter_by_key(documents, duplicate_keys_df, keep=False).union(
        deduplicated_df
    )


def link_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each near-duplicate component of distinct `fingerprint`s."""
    prepare_executors(fingerprints_df.sparkSession)
    bucket_cols = ["mask", "bits"]
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    # A bucket above this size has enough unmasked bits to be split into max_distance + 1 blocks.
    is_oversized = col("count") > max(settings.bucket_size, 2**settings.max_distance)

    pending_df = fingerprints_df
    masks = _build_initial_masks(settings)
    bucket_dfs = []
    while True:
        entries_df = pending_df.select("fingerprint", explode(masks).alias("mask"))
        entries_df = (entries_df.distinct() if bucket_dfs else entries_df).withColumn(
            "bits", masked_bits
        )
        sizes_df = entries_df.groupBy(*bucket_cols).count().where(col("count") > 1)
        candidates_df = materialize_as_parquet(
            entries_df.join(
                materialize_as_parquet(sizes_df, "bucket-sizes"), bucket_cols
            ),
            "buckets",
        )
        members = collect_list("fingerprint").alias("members")
        bucket_dfs.append(
            candidates_df.where(~is_oversized)
            .groupBy(*bucket_cols)
            .agg(members)
            .select("members")
        )
        pending_df = candidates_df.where(is_oversized)
        masks = _refine_mask(col("mask"), settings.max_distance + 1)
        if pending_df.isEmpty():
            verify_candidates = partial(
                _iter_verified_edges, max_distance=settings.max_distance
            )
            return union_all(bucket_dfs).mapInArrow(
                verify_candidates, "a bigint, b bigint"
            )


def _assign_representatives(documents: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's smallest key as `leader`."""
    fingerprint = apply_text_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, shingle_words=settings.shingle_words),
        "bigint",
        _SLICE_BYTES,
    )
    fingerprints_df = documents.select(
        document_key().alias("key"), fingerprint.alias("fingerprint")
    )
    fingerprints_df = materialize_as_parquet(fingerprints_df, "fingerprints")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"), count("*").alias("n")
    )
    distinct_df = materialize_as_parquet(distinct_df, "distinct-fingerprints")

    components_df = connected_components(link_fingerprints(distinct_df, settings))
    duplicates_df = (
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .where((col("n") > 1) | col("component").isNotNull())
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    duplicates_df = materialize_as_parquet(duplicates_df, "components")
    # Both sides of these joins come from a plain shuffle, so Spark can split skewed partitions.
    representatives_df = materialize_as_parquet(
        duplicates_df.groupBy("component").agg(F.min("first").alias("leader")),
        "leaders",
    )
    assignments_df = duplicates_df.join(
        broadcast_if_small(representatives_df), "component"
    ).select("fingerprint", "leader")
    return fingerprints_df.join(assignments_df, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "key")
    )


def _build_initial_masks(settings: SimHashConfig) -> Column:
    """Build a bitmask for every combination of `shared_blocks` blocks."""
    n_blocks = settings.max_distance + settings.shared_blocks
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, settings.shared_blocks)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _refine_mask(mask: Column, n_blocks: int) -> Column:
    """Split the unset bits of `mask` into `n_blocks` blocks and return one extended mask per block."""
    unset_bits = F.filter(indices(lit(64)), lambda bit: getbit(mask, bit) == 0)
    one = lit(1).cast("bigint")
    bit_values = transform(unset_bits, lambda bit: call_function("shiftleft", one, bit))
    return transform(
        indices(lit(n_blocks)),
        lambda block: mask
        + total(F.filter(bit_values, lambda _, i: i % n_blocks == block)),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_on_whitespace(pc.ascii_lower(texts))
    lengths = words.ends - words.starts + 1
    byte_offsets = lengths_to_offsets(lengths)
    normalized = words.data[concat_ranges(words.starts, lengths)]
    normalized[byte_offsets[1:] - 1] = ord(" ")

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_idx = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.offsets[text_idx + 1]
    )
    data = normalized.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        byte_offsets[shingle_starts].tolist(), (byte_offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array([digest(data[start:end], _SEED) for start, end in spans], "<u8")

    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _iter_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and yield one edge per matched member, not per pair."""
    for batch in batches:
        for chunk in iter_chunks(
            get_list_offsets(batch["members"]), _MEMBER_BATCH_SIZE
        ):
            buckets = batch["members"][chunk]
            members = buckets.flatten().to_numpy()
            offsets = get_list_offsets(buckets)
            fingerprints, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(fingerprints))
            left_idx = np.arange(len(members))
            bucket_ends = offsets[offsets_to_segment_ids(offsets) + 1]
            for shift in range(1, np.diff(offsets).max()):
                left_idx = left_idx[left_idx + shift < bucket_ends[left_idx]]
                diff_bits = (members[left_idx] ^ members[left_idx + shift]).view(
                    np.uint64
                )
                match_idx = left_idx[np.bitwise_count(diff_bits) <= max_distance]
                _union_sets(roots, node_ids[match_idx], node_ids[match_idx + shift])
            is_non_root = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each (`a`, `b`) pair in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
