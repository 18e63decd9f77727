"""k-nearest-neighbour toxicity classification using exact TF-IDF cosine similarity.

Toxicity depends on a few words, so neighbours over the full vocabulary would mostly match on topic.
The vectors are therefore restricted by supervised feature selection (Yang and Pedersen, 1997).
Terms are words and word stems, so unseen inflections of a slur still match. An extra term, the
empty stem, counts every word, which distinguishes one match in a long text from sustained abuse.
Examples that contain a selected term are stored in a block-max inverted index, and the nearest
neighbours vote with inverse-distance weights.

Votes are calibrated to probabilities with Platt scaling (Platt, 1999), fitted by cross-validation:
each fold is scored using only the terms and examples of the other folds.

Near-duplicates count as one observation; otherwise every word of a frequently copied text would
appear significant. Each near-duplicate cluster is assigned to one fold, and its members with the
same label count as one example in feature selection and calibration. Each can still be a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gridlapse.llm import arrays
from gridlapse.llm.block_max import SCORE_DECIMALS, BlockMaxIndex, Hits, SparseRows
from gridlapse.llm.columns import with_struct_fields
from gridlapse.llm.near_copies import cluster_near_duplicates, sketch_texts
from gridlapse.llm.tables import sample_labelled_examples
from gridlapse.llm.tasks import map_slices, apply_text_udf
from gridlapse.llm.words import add_affixes, split_lowercase_words
from gridlapse.runtime import materialize_as_parquet

STEM_LENGTHS = (3, 4, 5, 6)
# The empty stem, which is the first term of every vocabulary.
ANY_WORD = "*"

_NUM_FOLDS = 5
_SLICE_BYTES = 2 << 20
_EXAMPLE_ORDER = [("lot", "ascending"), ("doc_id", "ascending")]
# Critical value of the likelihood-ratio test at p = 0.001.
_MIN_TEST_STATISTIC = 10.83
# A borderline term is redundant in an example where another has this many times its test statistic.
_DOMINANCE_RATIO = 3
# Added to each distance, so that one identical example cannot outvote all others.
_MIN_DISTANCE = 0.02
_RESULT_SCHEMA = (
    "struct<score:double, predicted:int, terms:array<string>, "
    "neighbours:array<struct<example_id:bigint, label:int, similarity:double>>>"
)


@dataclass(frozen=True)
class KnnConfig:
    """Settings for a vote by the `k` nearest of at most `max_examples` labelled documents.

    A selected term must be at least `min_lift` times as common in toxic examples as in others. The
    number of terms is not capped: only the labelled sample bounds the size of the model that is
    collected and broadcast.
    """

    k: int = 15
    max_examples: int = 30_000
    min_lift: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: vocabulary, IDF weights, indexed examples and calibration coefficients."""

    k: int
    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    intercept: float
    slope: float


class _TrainingSample(NamedTuple):
    """Training examples in a deterministic order.

    `shares` are sample weights, which sum to 1 over near-duplicates with the same label.
    """

    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    shares: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: KnnConfig = KnnConfig(),
) -> ToxicityModel:
    """Train a k-NN model on the binary column `label_col` of `labels`.

    Texts are matched to labels by `sample_labelled_examples`, and IDF is computed over all
    `documents`. If no term is significant, as with too few examples or only one class, every text
    scores roughly the base rate of toxic examples. With no examples, the score is 0.5.
    """
    examples = sample_labelled_examples(
        documents, labels, label_col, config.max_examples
    )
    with_folds = examples.withColumns(
        {"fold": pmod(xxhash64("text"), _NUM_FOLDS), "lot": xxhash64("text", "label")}
    )
    examples = materialize_as_parquet(
        with_folds.sortWithinPartitions("fold"), "examples"
    )
    ids, targets, folds, sample_weights = sample = _collect_sample(examples)
    term_stats, n_tested = _select_terms(examples, sample, config)
    terms = pa.array([ANY_WORD, *sorted(set().union(*term_stats) - {ANY_WORD})])
    idf = _compute_idf(documents, terms)
    counts = _collect_term_counts(examples, terms)

    def build_index_excluding(
        fold: int,
    ) -> tuple[np.ndarray, SparseRows, BlockMaxIndex]:
        test_stats = np.array(
            [term_stats[fold].get(term, 0.0) for term in terms.to_pylist()]
        )
        selected = _mark_dominant_terms(
            test_stats, counts.rows((targets == 1) & (folds != fold))
        )
        # Always keep terms that remain significant after Bonferroni correction.
        selected |= test_stats >= _MIN_TEST_STATISTIC + 2 * np.log(
            max(n_tested[fold], 1)
        )
        selected[0] = True
        vectors = _build_tfidf_vectors(counts.only_columns(selected), idf[selected])
        row_indices, train_vectors = _filter_by_toxic_terms(vectors, folds != fold)
        return (
            selected,
            vectors,
            BlockMaxIndex(train_vectors.transposed(selected.sum()), row_indices),
        )

    votes = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        _, vectors, index = build_index_excluding(fold)
        votes += _compute_weighted_votes(
            _find_nearest_neighbours(index, vectors, config.k, folds == fold),
            targets,
            len(targets),
        )
    selected, _, index = build_index_excluding(_NUM_FOLDS)
    coefs = _fit_logistic(votes, targets, sample_weights)
    return ToxicityModel(
        config.k, terms.filter(selected), idf[selected], index, ids, targets, *coefs
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, `predicted` (1 if `score` >= 0.5), and the supporting `terms` and `neighbours`.

    Neighbours are listed nearest first, each with its `example_id`, `label` and `similarity`. Ties
    are broken by a hash of the example text. A text with no selected term, such as a null or empty
    one, has no neighbours, and its score reflects how such training examples were labelled.

    Each row is scored in full and independently, so duplicate rows are preserved and other columns
    may be null. Existing columns with these four names are replaced. Empty input gives empty output.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        spark, lambda texts: _predict(broadcast_model.value, texts), _RESULT_SCHEMA
    )
    return with_struct_fields(documents, prediction)


def _predict(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    vectors = _build_tfidf_vectors(_count_terms(texts, model.vocabulary)[0], model.idf)
    hits = _find_nearest_neighbours(model.index, vectors, model.k)
    scores = _sigmoid(
        model.intercept
        + model.slope * _compute_weighted_votes(hits, model.labels, len(texts))
    )
    neighbours = arrays.make_struct_array(
        example_id=model.example_ids[hits.ids],
        label=model.labels[hits.ids],
        similarity=hits.scores,
    )
    hit_offsets = np.searchsorted(hits.queries, np.arange(len(texts) + 1))
    toxic_terms = vectors.only_columns(np.arange(len(model.vocabulary)) > 0)
    return arrays.make_struct_array(
        score=scores,
        predicted=(scores >= 0.5).astype(np.int32),
        terms=arrays.make_list_array(
            model.vocabulary[1:].take(toxic_terms.columns), toxic_terms.offsets
        ),
        neighbours=arrays.make_list_array(neighbours, hit_offsets),
    )


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return per-text term counts and the vocabulary, which defaults to all terms in `texts`."""
    words = split_lowercase_words(texts)
    word_ids, unique_words = words.encoded()
    forms = [unique_words]
    lengths = pc.utf8_length(unique_words)
    for length in STEM_LENGTHS:
        stems = add_affixes("", pc.utf8_slice_codeunits(unique_words, 0, length), "*")
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    all_forms = pa.concat_arrays(forms)
    if vocabulary is None:
        vocabulary = pa.concat_arrays(
            [pa.array([ANY_WORD]), all_forms.unique().drop_null()]
        )
    term_ids = (
        pc.index_in(all_forms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
    )

    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[word_ids])
    matches = term_ids[:, word_ids[positions]]
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    n_words = np.diff(words.offsets)
    nonempty_rows = np.flatnonzero(n_words)
    occurrences = np.append(nonempty_rows << 32, (rows << 32 | matches)[matches >= 0])
    pairs, counts = np.unique(occurrences, return_counts=True)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    counts[offsets[nonempty_rows]] = n_words[nonempty_rows]
    return SparseRows(offsets, pairs & 0xFFFFFFFF, counts), vocabulary


def _build_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised vectors with weights (1 + ln tf) * idf."""
    weights = (1 + np.log(counts.weights)) * idf[counts.columns]
    norms = np.sqrt(arrays.segment_sums(weights**2, counts.offsets))
    return counts._replace(
        weights=weights / norms[arrays.offsets_to_segment_ids(counts.offsets)]
    )


def _collect_sample(examples: DataFrame) -> _TrainingSample:
    """Collect the sample, assigning each near-duplicate cluster to its first member's fold."""
    sketch = apply_text_udf(examples.sparkSession, sketch_texts, "binary", _SLICE_BYTES)
    table = (
        examples.withColumn("sketch", sketch)
        .drop("text")
        .toArrow()
        .sort_by(_EXAMPLE_ORDER)
    )
    ids, labels, folds = (
        table[name].to_numpy() for name in ("doc_id", "label", "fold")
    )
    representatives = cluster_near_duplicates(table["sketch"].combine_chunks())
    group_keys = representatives * 2 + labels
    return _TrainingSample(
        ids, labels, folds[representatives], 1 / np.bincount(group_keys)[group_keys]
    )


def _select_terms(
    examples: DataFrame, sample: _TrainingSample, config: KnnConfig
) -> tuple[list[dict[str, float]], list[int]]:
    """Return the test statistics of terms associated with label 1, and the number of terms tested.

    Both lists have one entry per held-out fold, followed by one for the full sample.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_order = np.argsort(sample.ids)
        fold_label_keys = (sample.folds * 2 + sample.labels) << 32
        for batch in batches:
            counts, terms = _count_terms(batch["text"])
            sample_rows = id_order[
                np.searchsorted(sample.ids, batch["doc_id"].to_numpy(), sorter=id_order)
            ]
            entry_rows = sample_rows[arrays.offsets_to_segment_ids(counts.offsets)]
            keys, key_indices = np.unique(
                fold_label_keys[entry_rows] | counts.columns, return_inverse=True
            )
            doc_freqs = np.bincount(key_indices, sample.shares[entry_rows]).astype(
                np.float64
            )
            columns = [
                terms.take(keys & 0xFFFFFFFF),
                keys >> 33,
                keys >> 32 & 1,
                doc_freqs,
            ]
            yield pa.record_batch(columns, names=["term", "fold", "label", "n"])

    def build_contingency_table(held_out_fold: int) -> Column:
        fields = [lit(held_out_fold).alias("without")]
        for label, name in enumerate(["clean", "toxic"]):
            is_included = (col("fold") != held_out_fold) & (col("label") == label)
            doc_freq = F.sum(when(is_included, col("n")).otherwise(0))
            class_total = sample.shares[
                (sample.folds != held_out_fold) & (sample.labels == label)
            ].sum()
            # Round so that the result does not depend on floating-point summation order.
            fields += [F.round(doc_freq, SCORE_DECIMALS).alias(name)]
            fields += [
                lit(round(float(class_total), SCORE_DECIMALS)).alias(f"all_{name}")
            ]
        return struct(*fields)

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcomes = successes, trials - successes
        return sum(
            when(n > 0, n * log(try_divide(n, trials))).otherwise(0) for n in outcomes
        )

    toxic, clean, all_toxic, all_clean = map(
        col, ["toxic", "clean", "all_toxic", "all_clean"]
    )
    alt_log_likelihood = log_likelihood(toxic, all_toxic) + log_likelihood(
        clean, all_clean
    )
    test_stat = 2 * (
        alt_log_likelihood - log_likelihood(toxic + clean, all_toxic + all_clean)
    )
    # Raise the threshold with the sample size, since more terms could pass by chance.
    threshold = greatest(lit(_MIN_TEST_STATISTIC), 2 * log(all_toxic + all_clean))
    has_min_lift = toxic * all_clean >= config.min_lift * clean * all_toxic
    counts_schema = "term string, fold bigint, label bigint, n double"
    # Non-significant terms only need counting, so collapse them into one null row per fold.
    test_results = (
        map_slices(
            examples.select("doc_id", "text"),
            count_documents,
            counts_schema,
            _SLICE_BYTES,
        )
        .groupBy("term")
        .agg(
            array(*map(build_contingency_table, range(_NUM_FOLDS + 1))).alias("tables")
        )
        .select("term", inline("tables"))
        .where(toxic > 0)
        .withColumn(
            "evidence", when(has_min_lift & (test_stat >= threshold), test_stat)
        )
        .withColumn("term", when(col("evidence").isNotNull(), col("term")))
        .groupBy("without", "term", "evidence")
        .count()
    )
    term_stats = [{} for _ in range(_NUM_FOLDS + 1)]
    n_tested = [0] * (_NUM_FOLDS + 1)
    for row in test_results.collect():
        n_tested[row.without] += row["count"]
        if row.term is not None:
            term_stats[row.without][row.term] = row.evidence
    return term_stats, n_tested


def _mark_dominant_terms(
    test_stats: np.ndarray, toxic_counts: SparseRows
) -> np.ndarray:
    """Return a mask of the terms that are among the strongest in at least one toxic example.

    The other terms always co-occur with a much stronger one, as false positives do.
    """
    entry_rows = arrays.offsets_to_segment_ids(toxic_counts.offsets)
    entry_stats = test_stats[toxic_counts.columns]
    row_max = np.zeros(len(toxic_counts.offsets))
    np.maximum.at(row_max, entry_rows, entry_stats)
    dominant_terms = toxic_counts.columns[
        entry_stats * _DOMINANCE_RATIO > row_max[entry_rows]
    ]
    return np.bincount(dominant_terms, minlength=len(test_stats)) > 0


def _collect_term_counts(examples: DataFrame, terms: pa.Array) -> SparseRows:
    """Collect each example's counts of `terms`, in training sample order."""

    def count_batch(texts: pa.Array) -> pa.Array:
        offsets, columns, counts = _count_terms(texts, terms)[0]
        return arrays.make_list_array(
            arrays.make_struct_array(term=columns, n=counts), offsets
        )

    counts = apply_text_udf(
        examples.sparkSession, count_batch, "array<struct<term:bigint, n:bigint>>"
    )
    table = (
        examples.withColumn("counts", counts)
        .drop("text")
        .toArrow()
        .sort_by(_EXAMPLE_ORDER)
    )
    count_lists = table["counts"].combine_chunks()
    entries = (field.to_numpy() for field in count_lists.flatten().flatten())
    return SparseRows(arrays.get_list_offsets(count_lists), *entries)


def _compute_idf(documents: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term. An extra final counter holds the total row count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            np.add.at(doc_freqs, _count_terms(batch["text"], vocabulary)[0].columns, 1)
            doc_freqs[-1] += len(batch)
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": seen, "n": doc_freqs[seen]})

    partial_counts = map_slices(
        documents.select("text"), count_documents, "term bigint, n bigint"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term_id, n in partial_counts.groupBy("term").agg(F.sum("n")).collect():
        doc_freqs[term_id] = n
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _filter_by_toxic_terms(
    vectors: SparseRows, row_mask: np.ndarray | bool
) -> tuple[np.ndarray, SparseRows]:
    row_indices = np.flatnonzero((np.diff(vectors.offsets) > 1) & row_mask)
    return row_indices, vectors.rows(row_indices)


def _find_nearest_neighbours(
    index: BlockMaxIndex,
    vectors: SparseRows,
    k: int,
    row_mask: np.ndarray | bool = True,
) -> Hits:
    row_indices, queries = _filter_by_toxic_terms(vectors, row_mask)
    hits = index.search(queries, k)
    return hits._replace(queries=row_indices[hits.queries])


def _compute_weighted_votes(hits: Hits, labels: np.ndarray, n_texts: int) -> np.ndarray:
    """Return each text's fraction of toxic votes, weighted by inverse cosine distance.

    One extra non-toxic vote discounts distant neighbours.
    """
    weights = 1 / (1 - hits.scores + _MIN_DISTANCE)
    toxic_votes = np.bincount(hits.queries, weights * labels[hits.ids], n_texts)
    return toxic_votes / (1 + np.bincount(hits.queries, weights, n_texts))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, smoothing the labels to keep both finite."""
    n_toxic = weights[labels == 1].sum()
    n_clean = weights[labels == 0].sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(design @ coefs)
        hessian = design.T * (
            weights * predicted * (1 - predicted)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (predicted - targets)))
        coefs -= step / max(1, np.abs(step).max() / 2)
    return float(coefs[0]), float(coefs[1])
