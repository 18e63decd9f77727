"""Cluster near-duplicates in a sample of texts using MinHash over word bigrams (Broder, 1997).

Two texts are near-duplicates if their bigram sets have a Jaccard similarity of about 0.5 or more.
This tolerates changing 5% of the words in each text, which moves SimHash fingerprints far apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridlapse.llm.arrays import MULTIPLIER, get_bytes_and_offsets, from_bytes
from gridlapse.llm.simhash import _union_sets
from gridlapse.llm.words import hash_strings, split_lowercase_words

_NUM_HASHES = 128
_NUM_BANDS = 32
_MIN_SIMILARITY = 0.5
# The multipliers are odd, so each one permutes the 32-bit hash space.
_HASH_MULTIPLIERS = (np.cumprod(np.full(_NUM_HASHES, MULTIPLIER)) >> 32 | 1).astype(
    np.uint32
)


def sketch_texts(texts: pa.Array) -> pa.Array:
    """Compute a fixed-size binary sketch of each full text. Texts without words share a sketch."""
    words = split_lowercase_words(texts)
    word_ids, distinct_words = words.encoded()
    has_words = np.diff(words.offsets) > 0
    starts = words.offsets[:-1][has_words]
    left_hashes, right_hashes = hash_strings(distinct_words)[word_ids].T
    previous_hashes = np.roll(left_hashes, 1)
    previous_hashes[starts] = 0
    bigram_hashes = ((previous_hashes ^ right_hashes) * MULTIPLIER >> 32).astype(
        np.uint32
    )

    signatures = np.zeros((len(texts), _NUM_HASHES), np.uint32)
    for i, multiplier in enumerate(_HASH_MULTIPLIERS):
        signatures[has_words, i] = np.minimum.reduceat(
            bigram_hashes * multiplier, starts
        )
    return from_bytes(
        signatures.ravel(),
        np.arange(len(texts) + 1) * _NUM_HASHES * signatures.itemsize,
    )


def cluster_near_duplicates(sketches: pa.Array) -> np.ndarray:
    """Label each sketch with the lowest index in its connected component of near-duplicates.

    Sorting by each LSH band in turn makes near-duplicates adjacent, and only adjacent sketches are
    compared. The cost of a cluster therefore scales with its size rather than its number of pairs.
    """
    signatures = (
        get_bytes_and_offsets(sketches)[0].view(np.uint32).reshape(-1, _NUM_HASHES)
    )
    cluster_ids = np.arange(len(signatures))
    for band in np.split(signatures.T, _NUM_BANDS):
        order = np.lexsort(band)
        sorted_sigs = signatures[order]
        is_similar = (sorted_sigs[:-1] == sorted_sigs[1:]).mean(
            axis=1
        ) >= _MIN_SIMILARITY
        _union_sets(cluster_ids, order[:-1][is_similar], order[1:][is_similar])
    return cluster_ids
