"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover modulo v is a set of residues whose differences include every residue. For any
two positions, some shift below v therefore maps both into the cover. Two identical windows of w
words thus share an anchor of w - v + 1 words that starts at a cover position in both documents, so
only anchors at cover positions are hashed.

The texts are shuffled once into shards of bounded size, then processed in three passes:

1. Exchange anchor hashes between shards to find those that occur in multiple documents.
2. Extend shared anchors to their enclosing windows and find those that also occur in a smaller id.
3. Remove the duplicate windows.

Occurrences are never joined pairwise. Each shard emits each distinct hash once, batched by bucket,
so even a passage found in a third of all documents costs only one record per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from gridlapse.llm import arrays
from gridlapse.llm.tasks import plain_texts, prepare_executors
from gridlapse.llm.words import hash_strings, split_on_whitespace

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_MESSAGE_SCHEMA = "bucket bigint, shard bigint, records binary"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word:bigint, n_words:bigint>>"
)
_WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("start", "<i4")]
)
# The window at `start` is removed if the one at `follows` is, or always if `start == follows`.
_MATCH_DTYPE = np.dtype([("start", "<i4"), ("follows", "<i4")])


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 13, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_words`, `n_removed` and `removed` word spans.

    Text is split on ASCII whitespace. A word is removed if it is part of a window of `window_words`
    words that also occurs in a document with a smaller id. Windows are taken from the original
    input and compared by 128-bit hash. Whitespace around a removed span is preserved.

    Text is never truncated. A null text stays null and has zero words. Rows with the same id,
    including duplicate rows, are all returned and are not deduplicated against each other. Rows
    with a null id are excluded from matching. Other columns are ignored, and empty input produces
    an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    prepare_executors(documents.sparkSession)
    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    total_bytes = texts_df.select(
        F.sum(coalesce(octet_length("text"), lit(0)) + 64)
    ).first()[0]
    n_shards = (total_bytes or 0) // shard_bytes + 1

    def emit_anchors(rows: pa.Table) -> pa.Table:
        return _Shard(rows, window_words, n_shards).anchor_messages()

    def emit_windows(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Shard(rows, window_words, n_shards).window_messages(responses)

    def remove_duplicate_windows(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Shard(rows, window_words, n_shards).remains(responses)

    shards = (
        texts_df.mapInArrow(
            _count_duplicate_rows, "doc_id bigint, text string, repeats bigint"
        )
        .withColumn("shard", pmod(xxhash64("doc_id", "text"), n_shards))
        .repartition("shard")
        .groupBy("shard")
    )
    messages_df = shards.applyInArrow(emit_anchors, _MESSAGE_SCHEMA)
    shared_anchors_df = messages_df.groupBy("bucket").applyInArrow(
        _shared_anchors, _MESSAGE_SCHEMA
    )
    messages_df = shards.cogroup(shared_anchors_df.groupBy("shard")).applyInArrow(
        emit_windows, _MESSAGE_SCHEMA
    )
    matches_df = messages_df.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, _MESSAGE_SCHEMA
    )
    return shards.cogroup(matches_df.groupBy("shard")).applyInArrow(
        remove_duplicate_windows, _RESULT_SCHEMA
    )


def _count_duplicate_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate identical rows per batch to limit skew, since they all hash to the same shard."""
    for batch in batches:
        groups = pa.table(batch).group_by(["doc_id", "text"], use_threads=False)
        row_counts = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "repeats"}
        )
        yield from row_counts.select(["doc_id", "text", "repeats"]).to_batches()


def _pack_messages(
    records: np.ndarray, buckets: np.ndarray, shards: np.ndarray
) -> pa.Table:
    """Serialize consecutive records with the same bucket and shard into a single message."""
    run_starts = np.flatnonzero(arrays.mark_run_starts(buckets, shards))
    byte_offsets = np.append(run_starts, len(records)) * records.itemsize
    payloads = arrays.from_bytes(records.view(np.uint8), byte_offsets)
    return pa.table(
        {
            "bucket": buckets[run_starts],
            "shard": shards[run_starts],
            "records": payloads,
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of records, buckets and shards."""
    data, byte_offsets = arrays.get_bytes_and_offsets(
        messages["records"].combine_chunks()
    )
    message_idx = arrays.offsets_to_segment_ids(byte_offsets // dtype.itemsize)
    return data.view(dtype), *(
        messages[name].to_numpy()[message_idx] for name in ("bucket", "shard")
    )


def _shared_anchors(messages: pa.Table) -> pa.Table:
    """Return the anchors in a bucket that occur in more than one shard."""
    anchors, buckets, shards = _unpack_messages(messages, np.dtype("<u4"))
    _, group_ids, shard_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    is_shared = shard_counts[group_ids] > 1
    return _pack_messages(anchors[is_shared], buckets[is_shared], shards[is_shared])


def _find_duplicate_windows(messages: pa.Table) -> pa.Table:
    """Return match records for the windows in a bucket that also occur under a smaller `doc_id`.

    Negative buckets already contain match records and are passed through unchanged.
    """
    if messages["bucket"][0].as_py() < 0:
        return messages
    windows, buckets, shards = _unpack_messages(messages, _WINDOW_DTYPE)
    is_duplicate = (
        windows["doc_id"] > windows["doc_id"][_find_first_occurrences(windows)]
    )
    starts = windows["start"][is_duplicate]
    return _pack_messages(
        _make_match_records(starts, starts), buckets[is_duplicate], shards[is_duplicate]
    )


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    """Return the index of each window's first occurrence, ordered by `doc_id` and then by index."""
    order = np.lexsort((windows["doc_id"], windows["low"], windows["high"]))
    is_run_start = arrays.mark_run_starts(windows["high"][order], windows["low"][order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    return first_idx


def _make_match_records(starts: np.ndarray, reference_starts: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays([starts, reference_starts], dtype=_MATCH_DTYPE))


def _build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class _Shard:
    """A shard of tokenized documents, sorted so that word positions are stable across passes."""

    def __init__(self, rows: pa.Table, window_words: int, n_buckets: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.words = split_on_whitespace(plain_texts(self.rows["text"]))
        self.size = len(self.words.starts)
        self.row_of = arrays.offsets_to_segment_ids(self.words.offsets)
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.n_buckets = np.uint64(n_buckets)
        self.window_words = window_words
        self.period = max(
            period for period in DIFFERENCE_COVERS if 2 * period - 1 <= window_words
        )

    def anchor_messages(self) -> pa.Table:
        """Build messages for this shard's distinct anchors.

        The bucket plus 32 hash bits is enough, since extending to full windows drops false positives.
        """
        keys = np.sort(self._anchors()[1])
        keys = keys[arrays.mark_run_starts(keys)]
        return self._messages(keys.astype("<u4"), keys >> 32)

    def window_messages(self, responses: pa.Table) -> pa.Table:
        """Build messages for distinct windows around shared anchors, plus matches for local duplicates."""
        anchors = self._shared_anchors(responses)
        is_candidate = _build_coverage_mask(
            self.size, np.maximum(anchors - self.period + 1, 0), anchors + 1
        )
        starts = self._starts(self.window_words)
        starts = starts[is_candidate[starts]]
        hashes = [
            self._hashes(starts, self.window_words, hash_half) for hash_half in (0, 1)
        ]
        columns = [*hashes, self.doc_ids[self.row_of[starts]], starts]
        windows = np.asarray(np.rec.fromarrays(columns, dtype=_WINDOW_DTYPE))

        first_occurrences = windows[_find_first_occurrences(windows)]
        is_duplicate = first_occurrences["start"] != starts
        reference_starts = np.where(
            first_occurrences["doc_id"] < windows["doc_id"],
            starts,
            first_occurrences["start"],
        )
        local_matches = _make_match_records(
            starts[is_duplicate], reference_starts[is_duplicate]
        )

        buckets = self._buckets(hashes[0][~is_duplicate])
        order = np.argsort(buckets, kind="stable")
        lookup_messages = self._messages(windows[~is_duplicate][order], buckets[order])
        match_messages = self._messages(
            local_matches, np.full(len(local_matches), -1 - self.number)
        )
        return pa.concat_tables([lookup_messages, match_messages])

    def remains(self, responses: pa.Table) -> pa.Table:
        """Remove the windows flagged by the match records in `responses` and return the result rows."""
        matches = _unpack_messages(responses, _MATCH_DTYPE)[0]
        should_remove = np.zeros(self.size, bool)
        should_remove[matches["start"][matches["start"] == matches["follows"]]] = True
        starts = matches["start"][should_remove[matches["follows"]]]
        removed_idx = np.flatnonzero(
            _build_coverage_mask(self.size, starts, starts + self.window_words)
        )

        words = self.words
        row_idx = self.row_of[removed_idx]
        run_starts = np.flatnonzero(
            arrays.mark_run_starts(row_idx, removed_idx - np.arange(len(removed_idx)))
        )
        span_starts = removed_idx[run_starts]
        span_lengths = np.diff(run_starts, append=len(removed_idx))
        spans = arrays.make_struct_array(
            first_word=span_starts - words.offsets[row_idx[run_starts]],
            n_words=span_lengths,
        )
        span_offsets = np.searchsorted(span_starts, words.offsets)

        span_bytes = (
            words.ends[span_starts + span_lengths - 1] - words.starts[span_starts]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[arrays.concat_ranges(words.starts[span_starts], span_bytes)] = False
        keep_mask[words.text_offsets[1:] - 1] = False
        offset_shifts = arrays.lengths_to_offsets(span_bytes)[span_offsets] + np.arange(
            len(span_offsets)
        )
        texts = arrays.from_bytes(
            words.data[keep_mask], words.text_offsets - offset_shifts, pa.string()
        )

        result = {
            "doc_id": self.rows["doc_id"],
            "text": pc.if_else(self.rows["text"].is_valid(), texts, None),
            "n_words": np.diff(words.offsets),
            "n_removed": np.bincount(row_idx, minlength=len(self.rows)),
            "removed": arrays.make_list_array(spans, span_offsets),
        }
        repeat_offsets = arrays.lengths_to_offsets(self.rows["repeats"].to_numpy())
        return pa.table(result).take(arrays.offsets_to_segment_ids(repeat_offsets))

    @cached_property
    def _word_hashes(self) -> list[np.ndarray]:
        word_ids, vocabulary = self.words.encoded()
        return [hash_half[word_ids] for hash_half in hash_strings(vocabulary).T]

    def _hashes(self, starts: np.ndarray, width: int, hash_half: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = (
                hashes * arrays.MULTIPLIER
                + self._word_hashes[hash_half][offset:][starts]
            )
        return hashes

    def _starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows within documents with a non-null id."""
        n_windows = np.maximum(np.diff(self.words.offsets) - width + 1, 0)
        has_doc_id = self.rows["doc_id"].is_valid().to_numpy()
        return arrays.concat_ranges(self.words.offsets[:-1], n_windows * has_doc_id)

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the cover positions and their anchor keys, each packing a bucket and 32 hash bits."""
        width = self.window_words - self.period + 1
        starts = self._starts(width)
        residues = (starts - self.words.offsets[self.row_of[starts]]) % self.period
        starts = starts[np.isin(residues, DIFFERENCE_COVERS[self.period])]
        hashes = self._hashes(starts, width, 0)
        return starts, self._buckets(hashes) << 32 | hashes.astype(np.uint32)

    def _shared_anchors(self, responses: pa.Table) -> np.ndarray:
        """Return the positions of anchors that also occur in another shard or another local row."""
        starts, keys = self._anchors()
        unique_keys, group_ids = np.unique(keys, return_inverse=True)
        representative_rows = np.empty(len(unique_keys), np.int64)
        representative_rows[group_ids] = self.row_of[starts]
        is_shared = np.zeros(len(unique_keys), bool)
        is_shared[group_ids[self.row_of[starts] != representative_rows[group_ids]]] = (
            True
        )
        anchors, buckets, _ = _unpack_messages(responses, np.dtype("<u4"))
        is_shared[np.searchsorted(unique_keys, buckets << 32 | anchors)] = True
        return starts[is_shared[group_ids]]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.n_buckets >> 32).astype(np.int64)

    def _messages(self, records: np.ndarray, buckets: np.ndarray) -> pa.Table:
        return _pack_messages(records, buckets, np.full(len(records), self.number))
