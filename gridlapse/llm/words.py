"""Vectorised word tokenisation for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridlapse.llm.arrays import (
    get_bytes_and_offsets,
    from_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

_NON_ASCII = np.arange(256) >= 0x80
_NOT_WHITESPACE = ~np.isin(np.arange(256), list(string.whitespace.encode()))
_LETTERS = _NON_ASCII | np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ALPHANUMERIC = _LETTERS | np.isin(np.arange(256), list(string.digits.encode()))


class Words(NamedTuple):
    """Word spans for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and the words of text `t` start at index `offsets[t]`.
    `data` holds the bytes of each text followed by a space; text `t` starts at `text_offsets[t]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def cut_to(self, max_bytes: int) -> Words:
        """Split words longer than `max_bytes` into chunks of at most that size."""
        if (self.ends - self.starts <= max_bytes).all():
            return self
        chunk_offsets = lengths_to_offsets(-((self.starts - self.ends) // max_bytes))
        word_idx = offsets_to_segment_ids(chunk_offsets)
        starts = (
            self.starts[word_idx]
            + (np.arange(len(word_idx)) - chunk_offsets[word_idx]) * max_bytes
        )
        ends = np.minimum(starts + max_bytes, self.ends[word_idx])
        return self._replace(
            starts=starts, ends=ends, offsets=chunk_offsets[self.offsets]
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the distinct words.

        Most words repeat, so processing each distinct word once is several times cheaper.
        """
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = from_bytes(self.data, bounds, pa.string())
        encoded = words_and_gaps.take(
            np.arange(0, len(bounds) - 1, 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising the words."""
    return _split(texts, _NOT_WHITESPACE)


def split_lowercase_words(texts: pa.Array, digits: bool = True) -> Words:
    """Split texts into lowercase runs of Unicode letters, including digits if `digits` is true."""
    word_classes = r"\p{L}\p{M}\p{N}" if digits else r"\p{L}\p{M}"
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"[^\x00-\x7F{word_classes}]", " "
    )
    return _split(cleaned, _ALPHANUMERIC if digits else _LETTERS)


def add_affixes(prefix: str, strings: pa.Array, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each string."""
    return pc.binary_join_element_wise(prefix, strings, suffix, "")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each string as a row of two uint64 values."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_128_digest, values), "S16")
        .view(np.uint64)
        .reshape(-1, 2)
    )


def _split(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    data, text_offsets = get_bytes_and_offsets(add_affixes("", texts, " "))
    bounds = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
    starts, ends = bounds[0::2], bounds[1::2]
    return Words(
        data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )
