"""Detect benchmark contamination with MinHash containment search, using only Spark SQL functions.

The Jaccard similarity of a short item and a long document is close to zero even when the document
quotes all of it, so the search is asymmetric. Each item's sketch is its k smallest shingle hashes,
and the fraction of these found in a document estimates containment.

Items are partitioned by size, in powers of two. Each partition's sketch length exceeds the number
of shingles a match may be missing, which prevents false negatives. Each partition also has a hash
ceiling, its largest sketch value. A document probes only the partitions it is large enough to
match, using only hashes up to their ceilings. Candidates are then verified on the exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gridlapse.llm.columns import document_key, indices, let
from gridlapse.llm.tables import filter_by_key
from gridlapse.operators.frames import broadcast_if_small
from gridlapse.runtime import materialize_as_parquet

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Sketch hashes beyond the allowed misses. Two stops one common phrase from producing a candidate.
_EXTRA_SKETCH_HASHES = 2


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the maximum `containment` and the matched `items` per row.

    A document matches an item if it contains at least `threshold` of the item's distinct shingles
    of `shingle_words` words, ignoring case and punctuation. Shorter items must appear in full.
    `items` lists each matched `item_id` with its containment. Clean documents get an empty array
    and a containment of 0.

    Texts are never truncated. Documents and items with null text or no words never match. Null ids
    are preserved. Duplicate documents each get a row, and duplicate items count once. Other columns
    are ignored. If the benchmark is empty, every document is clean.
    """
    matched_items = sort_array(collect_set(struct("item_id", "containment")))
    matches_df = (
        _find_matches(documents_df, benchmark_df, shingle_words, threshold)
        .groupBy("key")
        .agg(F.max("containment").alias("containment"), matched_items.alias("items"))
    )
    return (
        documents_df.select("doc_id", document_key().alias("key"))
        .join(matches_df, "key", "left")
        .select(
            "doc_id",
            col("items").isNotNull().alias("contaminated"),
            coalesce("containment", lit(0.0)).alias("containment"),
            coalesce("items", array()).alias("items"),
        )
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, keeping all columns."""
    keys_df = (
        _find_matches(documents_df, benchmark_df, shingle_words, threshold)
        .select("key")
        .distinct()
    )
    return filter_by_key(
        documents_df, materialize_as_parquet(keys_df, "contaminated"), keep=False
    )


def _find_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Return the document `key`, `item_id` and exact `containment` of pairs meeting `threshold`."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be in (0, 1]"
        )
    texts_df = documents_df.select("doc_id", "text")
    items_df = materialize_as_parquet(
        _sketch_items(benchmark_df, shingle_words, threshold), "benchmark-sketches"
    )
    partitions = (
        items_df.groupBy("width", "size_bound")
        .agg(
            F.min("needed").alias("needed"), F.max(array_max("sketch")).alias("ceiling")
        )
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]
    candidates_df = materialize_as_parquet(
        _find_candidate_pairs(texts_df, items_df, partitions, widths),
        "benchmark-candidates",
    )
    return _verify_candidates(
        filter_by_key(texts_df, candidates_df, keep=True),
        candidates_df,
        items_df,
        widths,
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0)


def _build_shingles(words: Column, width: Column | int) -> Column:
    starts = indices(F.size(words) - width + 1)
    return array_distinct(
        transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start + 1, width))
        )
    )


def _hash_shingles(words: Column, width: int) -> Column:
    """Hash each shingle as an array of words."""
    starts = indices(F.size(words) - width + 1)
    return transform(starts, lambda start: xxhash64(F.slice(words, start + 1, width)))


def _sketch_items(
    benchmark_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each distinct item with its `shingles`, size partition and bottom-k `sketch`.

    A match must contain `needed` shingles, and therefore at least `needed_hits` sketch hashes.
    """

    def compute_min_overlap(size: Column) -> Column:
        return greatest(ceil(F.round(size * threshold, 9)), lit(1))

    size = F.size("shingles")
    size_bound = col("size_bound")
    hashes = transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    sketch_size = (
        size_bound - compute_min_overlap(size_bound) + _EXTRA_SKETCH_HASHES
    ).cast("int")
    return (
        benchmark_df.select("item_id", _tokenize_text().alias("words"))
        .where(F.size("words") > 0)
        .distinct()
        .withColumn("item", struct("item_id", xxhash64("words").alias("digest")))
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
        .select(
            "item",
            "width",
            _build_shingles(col("words"), col("width")).alias("shingles"),
        )
        .withColumn("size_bound", F.pow(lit(2), ceil(log2(size))).cast("bigint"))
        .withColumns({"size": size, "needed": compute_min_overlap(size)})
        .withColumn(
            "sketch", F.slice(sort_array(array_distinct(hashes)), 1, sketch_size)
        )
        .withColumn("needed_hits", F.size("sketch") - (col("size") - col("needed")))
    )


def _find_candidate_pairs(
    texts_df: DataFrame, items_df: DataFrame, partitions: list[Row], widths: list[int]
) -> DataFrame:
    """Return the document `key` and `item` pairs that share enough min-hashes to possibly match."""

    def get_probe_hashes(words: Column, width: int) -> Column:
        n_shingles = F.size(words) - width + 1
        ceilings = [
            when(n_shingles >= partition.needed, lit(partition.ceiling))
            for partition in partitions
            if partition.width == width
        ]
        return let(
            array_max(array(*ceilings).cast("array<bigint>")),
            lambda ceiling: F.filter(
                _hash_shingles(words, width), lambda value: value <= ceiling
            ),
        )

    sketch = let(
        _tokenize_text(),
        lambda words: concat(*[get_probe_hashes(words, width) for width in widths]),
    )
    postings_df = items_df.select(
        "item", "needed_hits", explode("sketch").alias("hash")
    )
    return (
        texts_df.select(document_key().alias("key"), "text")
        .select("key", explode(array_distinct(sketch)).alias("hash"))
        .join(broadcast_if_small(postings_df), "hash")
        .groupBy("key", "item", "needed_hits")
        .count()
        .where(col("count") >= col("needed_hits"))
        .select("key", "item")
    )


def _verify_candidates(
    candidate_texts_df: DataFrame,
    candidates_df: DataFrame,
    items_df: DataFrame,
    widths: list[int],
) -> DataFrame:
    """Count the shared shingles of each candidate pair and keep the pairs that meet the threshold.

    Shingles are exploded before the join, so a long document is not copied per candidate item.
    Shingles that appear in no item are filtered out first.
    """
    shingles = let(
        _tokenize_text(),
        lambda words: concat(*[_build_shingles(words, width) for width in widths]),
    )
    shingle_hash = xxhash64("shingle")
    item_hashes_df = items_df.select(explode("shingles").alias("shingle")).select(
        shingle_hash.alias("wanted")
    )
    doc_shingles_df = (
        candidate_texts_df.select(document_key().alias("key"), "text")
        .select("key", explode(shingles).alias("shingle"))
        .join(broadcast_if_small(item_hashes_df), shingle_hash == col("wanted"), "semi")
    )
    return (
        candidates_df.join(items_df, "item")
        .select("key", "item", "size", "needed", explode("shingles").alias("shingle"))
        .join(doc_shingles_df, ["key", "shingle"], "semi")
        .groupBy("key", "item", "size", "needed")
        .count()
        .where(col("count") >= col("needed"))
        .select(
            "key", "item.item_id", (col("count") / col("size")).alias("containment")
        )
    )
