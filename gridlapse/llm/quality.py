"""A fastText-style quality classifier on averaged subword embeddings (Joulin et al., 2017).

The features of a text are its words, word bigrams, per-word character n-grams and one end-of-text
token, all hashed into a fixed-size embedding table. The mean embedding feeds a softmax layer.
Training uses data-parallel stochastic gradient descent (SGD): each task trains on one shard of the
examples, and Spark averages the parameters after every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from gridlapse.llm import arrays
from gridlapse.llm.columns import with_struct_fields
from gridlapse.llm.tables import sample_labelled_examples
from gridlapse.llm.tasks import (
    apply_text_udf,
    plain_texts,
    prepare_executors,
    iter_text_slices,
)
from gridlapse.llm.words import hash_strings, add_affixes, split_on_whitespace
from gridlapse.runtime import materialize_as_parquet

_NUM_CLASSES = 2
_END_MARK = 0
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training schedule.

    Training uses at most `max_examples` labelled documents, partitioned into shards of about
    `shard_bytes`. `stints` is the number of training rounds. Each round is a Spark job in which
    every shard runs full epochs until it has taken at least `steps` SGD steps.
    """

    max_examples: int = 20_000
    hash_bits: int = 18
    dimensions: int = 8
    longest_ngram: int = 4
    stints: int = 3
    steps: int = 5_000
    learning_rate: float = 0.5
    shard_bytes: int = 6 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model parameters in one matrix: an embedding per hash bucket, then softmax weights per class."""

    training: TrainingConfig
    parameters: np.ndarray

    @property
    def embeddings(self) -> np.ndarray:
        return self.parameters[:-_NUM_CLASSES]

    @property
    def output(self) -> np.ndarray:
        return self.parameters[-_NUM_CLASSES:]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a text classifier on the 0/1 column `label_col` of `labels`.

    Texts are joined to their labels by `sample_labelled_examples`. The result depends on the rows
    and the seed, not on row order or partitioning. With no training examples, the model scores
    every text 0.5.
    """
    prepare_executors(documents.sparkSession)
    examples = sample_labelled_examples(
        documents, labels, label_col, config.max_examples
    )
    examples = materialize_as_parquet(examples.drop("doc_id"), "examples")
    n_examples, total_bytes = examples.select(
        F.count("*"), F.sum(octet_length("text"))
    ).first()
    n_shards = (total_bytes or 0) // config.shard_bytes + 1
    sharded_examples = examples.withColumn("shard", pmod(xxhash64("text"), n_shards))

    parameters = np.zeros(
        (2**config.hash_bits + _NUM_CLASSES, config.dimensions), np.float32
    )
    model = QualityModel(config, parameters)
    model.output[:] = np.random.default_rng(config.seed).normal(size=model.output.shape)
    model.output[:] /= np.sqrt(config.dimensions)
    for round_index in range(config.stints):
        model = _train_round(model, sharded_examples, round_index, n_examples)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that `text` has label 1, and `predicted`, 1 if `score` >= 0.5.

    Rows are scored in full and independently, so duplicates are preserved and other columns may be
    null. Null or empty text is scored on the end-of-text token alone. Existing `score` and
    `predicted` columns are overwritten, and empty input produces empty output.
    """
    spark = documents.sparkSession
    config = model.training
    # The output layer is linear, so it can be applied to each embedding before averaging.
    broadcast_margins = spark.sparkContext.broadcast(
        model.embeddings @ (model.output[1] - model.output[0])
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, config)
        margins = broadcast_margins.value
        word_margins = arrays.segment_sums(
            margins[features.subwords], features.subword_offsets
        )
        token_margins = word_margins[features.words] + margins[features.pairs]
        feature_counts = np.diff(features.subword_offsets)[features.words] + 1
        total, count = (
            arrays.segment_sums(values, features.offsets)
            for values in (token_margins, feature_counts)
        )
        scores = np.exp(-np.logaddexp(0, -(total + margins[_END_MARK]) / (count + 1)))
        return arrays.make_struct_array(
            score=scores, predicted=(scores >= 0.5).astype(np.int32)
        )

    return_type = "struct<score:double, predicted:int>"
    return with_struct_fields(
        documents, apply_text_udf(spark, score_batch, return_type, _SLICE_BYTES)
    )


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Each token has a vocabulary index and the bucket of the
    bigram ending at it. Each vocabulary word has buckets for itself and its character n-grams.
    """

    words: np.ndarray
    pairs: np.ndarray
    offsets: np.ndarray
    subwords: np.ndarray
    subword_offsets: np.ndarray


def _extract_features(texts: pa.Array, config: TrainingConfig) -> _Features:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes * arrays.MULTIPLIER >> 64 - config.hash_bits).astype(np.int32)

    words = split_on_whitespace(texts)
    word_ids, vocabulary = words.encoded()
    word_hashes = hash_strings(vocabulary)
    prev_hashes = np.append(np.uint64(0), word_hashes[word_ids, 1])
    prev_hashes[words.offsets] = 0
    bigram_hashes = prev_hashes[:-1] ^ word_hashes[word_ids, 0] * arrays.MULTIPLIER
    # All repeated-word bigrams share one feature, so repetition is detected for unseen words too.
    bigram_hashes[prev_hashes[:-1] == word_hashes[word_ids, 1]] = 1

    padded_words = add_affixes(" ", vocabulary, " ")
    text = arrays.get_bytes_and_offsets(padded_words)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_offsets = arrays.lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
    remaining_chars = np.repeat(char_offsets[1:], np.diff(char_offsets)) - np.arange(
        len(code_points)
    )
    subword_buckets = np.full((len(code_points), config.longest_ngram), -1, np.int32)
    subword_buckets[char_offsets[:-1], 0] = to_buckets(word_hashes[:, 0])
    ngram_hashes = code_points
    for shift in range(1, config.longest_ngram):
        ngram_hashes = ngram_hashes * arrays.MULTIPLIER + np.roll(code_points, -shift)
        subword_buckets[:, shift] = np.where(
            remaining_chars > shift, to_buckets(ngram_hashes), -1
        )
    valid_indices = np.flatnonzero(subword_buckets >= 0)
    offsets = np.searchsorted(valid_indices, char_offsets * config.longest_ngram)
    return _Features(
        word_ids,
        to_buckets(bigram_hashes),
        words.offsets,
        subword_buckets.ravel()[valid_indices],
        offsets,
    )


def _iter_feature_bags(
    texts: pa.Array, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        features = _extract_features(texts[text_slice], config)
        subword_counts = np.diff(features.subword_offsets)
        for start, stop in zip(features.offsets, features.offsets[1:]):
            word_ids = features.words[start:stop]
            subword_indices = arrays.concat_ranges(
                features.subword_offsets[word_ids], subword_counts[word_ids]
            )
            parts = (
                features.subwords[subword_indices],
                features.pairs[start:stop],
                [_END_MARK],
            )
            bag = np.concatenate(parts, dtype=np.int32)
            buckets, counts = np.unique(bag, return_counts=True)
            yield buckets, (counts / len(bag)).astype(np.float32)


def _train_round(
    model: QualityModel, sharded_examples: DataFrame, round_index: int, n_examples: int
) -> QualityModel:
    """Run SGD on each shard starting from `model`, then apply the weighted mean of the updates."""
    broadcast_model = sharded_examples.sparkSession.sparkContext.broadcast(model)
    dim_cols = [f"axis_{dim}" for dim in range(model.training.dimensions)]

    def compute_shard_update(examples: pa.Table) -> pa.Table:
        delta = (
            _run_shard_sgd(broadcast_model.value, examples, round_index)
            - broadcast_model.value.parameters
        )
        updated_rows = np.flatnonzero(delta.any(axis=1))
        weighted_delta = delta[updated_rows].T * np.float32(len(examples) / n_examples)
        return pa.table({"row": updated_rows, **dict(zip(dim_cols, weighted_delta))})

    schema = ", ".join(["row bigint", *(f"{name} float" for name in dim_cols)])
    shard_updates = sharded_examples.groupBy("shard").applyInArrow(
        compute_shard_update, schema
    )
    mean_update = (
        shard_updates.groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in dim_cols])
        .toArrow()
    )
    broadcast_model.unpersist()
    parameters = model.parameters.copy()
    parameters[mean_update["row"].to_numpy()] += np.column_stack(
        [mean_update[name].to_numpy() for name in dim_cols]
    )
    return QualityModel(model.training, parameters)


def _run_shard_sgd(
    initial_model: QualityModel, examples: pa.Table, round_index: int
) -> np.ndarray:
    """Return the parameters after one round of SGD on one shard.

    The learning rate decays linearly across all rounds.
    """
    config = initial_model.training
    model = QualityModel(config, initial_model.parameters.copy())
    embeddings = model.embeddings
    output_weights = model.output
    examples = examples.sort_by([("text", "ascending"), ("label", "ascending")])
    bags = list(_iter_feature_bags(plain_texts(examples["text"]), config))
    labels = examples["label"].to_numpy()
    rng = np.random.default_rng(
        [config.seed, round_index, examples["shard"][0].as_py()]
    )
    epochs = [rng.permutation(len(bags)) for _ in range(-(-config.steps // len(bags)))]
    order = np.concatenate(epochs)

    for step, example_index in enumerate(order):
        learning_rate = config.learning_rate * (
            1 - (round_index + step / len(order)) / config.stints
        )
        buckets, weights = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = output_weights @ hidden
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[example_index]] -= 1
        # Normalize the update so that the mean embedding's step size is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), learning_rate * error @ output_weights
        )
        output_weights -= (
            learning_rate / (1 + hidden @ hidden) * np.outer(error, hidden)
        )
    return model.parameters
