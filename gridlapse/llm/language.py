"""Language identification using unigram models that marginalise over all segmentations.

Each language assigns its own probabilities to the pieces of a fixed, public, byte-level
vocabulary. The likelihood of a word is the sum over all its segmentations, computed with the
forward algorithm. The probabilities are fitted by expectation-maximisation (EM) on the corpus's
word counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridlapse.llm.arrays import segment_sums, make_struct_array
from gridlapse.llm.columns import with_struct_fields
from gridlapse.llm.lattice import PieceTrie
from gridlapse.llm.piece_model import read_ranks
from gridlapse.llm.tasks import SLICE_BYTES, map_slices, apply_text_udf
from gridlapse.llm.words import add_affixes, split_lowercase_words
from gridlapse.runtime import materialize_as_parquet

UNDETERMINED = "und"

_SCORING_SLICE_BYTES = 64 << 20
# Longer words are split and scored separately to bound the number of forward-pass steps.
_MAX_WORD_BYTES = 1024
# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Piece log probabilities, with one row per entry in the sorted `languages` tuple."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    documents_df: DataFrame, vocabulary_path: str, iterations: int = 2
) -> LanguageModel:
    """Fit a model to the `text` and `lang` of all rows, using a `.tiktoken` vocabulary.

    Texts are read once; the EM iterations run on distinct words. Rows with a null `lang` or no
    words are ignored, and duplicate rows count each time.
    """
    ranks = read_ranks(vocabulary_path)
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("the vocabulary must hold every single byte")
    labelled_df = documents_df.select("lang", "text").where(col("lang").isNotNull())
    counts_df = map_slices(
        labelled_df, _count_words, "lang string, word binary, n bigint"
    )
    counts_df = materialize_as_parquet(
        counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts"
    )

    languages = tuple(
        sorted(row.lang for row in counts_df.select("lang").distinct().collect())
    )
    shape = len(languages), max(ranks.values()) + 1
    model = LanguageModel(
        PieceTrie(ranks), languages, np.full(shape, -np.log(shape[1]))
    )
    for _ in range(iterations):
        model = _run_em_step(model, counts_df)
    return model


def identify_language(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of `text`, and its posterior probability `score`.

    Priors are uniform, and ties go to the first language in sort order. The posterior includes a
    uniform background model, so text unlike any known language scores near 0. Null texts and texts
    without letters get `und` with score 0, as do all texts if the model has no languages.

    Rows are scored independently and without truncation, so duplicates are preserved and other
    columns may be null. Existing output columns are overwritten. Empty input gives empty output.
    """
    spark = documents_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        spark,
        lambda texts: _predict(broadcast_model.value, texts),
        "struct<lang_pred:string, score:double>",
        min(SLICE_BYTES, _SCORING_SLICE_BYTES // (len(model.languages) + 1)),
    )
    return with_struct_fields(documents_df, prediction)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return word ids, distinct words (space-prefixed to match the vocabulary) and text offsets."""
    words = split_lowercase_words(texts, digits=False).cut_to(_MAX_WORD_BYTES)
    word_ids, distinct_words = words.encoded()
    return (
        word_ids,
        add_affixes(" ", distinct_words, "").cast(pa.binary()),
        words.offsets,
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        word_ids, distinct_words, _ = _dictionary_encode_words(batch["text"])
        labels = pa.repeat(language, len(distinct_words))
        yield pa.record_batch(
            {"lang": labels, "word": distinct_words, "n": np.bincount(word_ids)}
        )


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting at most one row per language and piece to the driver."""
    broadcast_model = word_counts_df.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_model = broadcast_model.value
        counts_by_lang = defaultdict(float)
        for language, batch in _split_by_language(batches):
            lang_index = current_model.languages.index(language)
            word_counts = batch["n"].to_numpy()
            for block, lattice in current_model.trie.compose(batch["word"]):
                counts_by_lang[lang_index] += lattice.expected_counts(
                    current_model.log_probabilities[lang_index], word_counts[block]
                )
        for lang_index, counts in counts_by_lang.items():
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "at": np.full(len(piece_ids), lang_index),
                    "piece": piece_ids,
                    "n": counts[piece_ids],
                }
            )

    expected_counts_df = word_counts_df.mapInArrow(
        run_e_step, "at bigint, piece bigint, n double"
    )
    totals = (
        expected_counts_df.groupBy("at", "piece").agg(F.sum("n").alias("n")).toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(model.log_probabilities.shape)
    counts[totals["at"].to_numpy(), totals["piece"].to_numpy()] = totals["n"].to_numpy()
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / counts.shape[1]
    return LanguageModel(
        model.trie, model.languages, np.log(smoothed).astype(np.float32)
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    if not model.languages:
        return make_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    n_pieces = model.log_probabilities.shape[1]
    class_log_probs = [*model.log_probabilities, np.full(n_pieces, -np.log(n_pieces))]
    word_ids, distinct_words, offsets = _dictionary_encode_words(texts)
    word_scores = np.zeros((len(class_log_probs), len(distinct_words)))
    for block, lattice in model.trie.compose(distinct_words):
        word_scores[:, block] = lattice.log_totals(class_log_probs)

    log_likelihood = np.array(
        [segment_sums(scores[word_ids], offsets) for scores in word_scores]
    )
    posterior = np.exp(
        log_likelihood[:-1].max(axis=0) - np.logaddexp.reduce(log_likelihood)
    )
    predictions = pa.array(model.languages).take(log_likelihood[:-1].argmax(axis=0))
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    return make_struct_array(
        lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
        score=pc.if_else(has_letter, posterior, 0.0),
    )
