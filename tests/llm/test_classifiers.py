"""Quality and toxicity on held-out texts. The junk and the insults are made up for the tests."""

import math
import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from gridlapse.llm.quality import TrainingConfig, score_quality, train_quality_model
from gridlapse.llm.tables import sample_labelled_examples
from gridlapse.llm.toxicity import (
    ANY_WORD,
    STEM_LENGTHS,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.samples import make_documents_df, generate_text
from tests.sample_tables import create_df

FAST_TRAINING = TrainingConfig(hash_bits=14, stints=2, steps=600, shard_bytes=40_000)
TRAIN_SIZE = 400
INSULTS = ("grobnik", "snerd", "blatherwump", "zorch")


def _make_labels_df(spark, rows):
    return create_df(spark, rows, doc_id="bigint", mark="int")


def _make_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 40).split()
    repeated_words = [word for word in words[:10] for _ in range(4)]
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(repeated_words)][
        seed % 3
    ]


def _make_toxic_text(seed: int) -> str:
    """Insert one to three insults into a 100-word text. Held-out texts use unseen suffixes."""
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    suffixes = ("", "s", "er") if seed < TRAIN_SIZE else ("ish", "est")
    for _ in range(rng.randint(1, 3)):
        words.insert(rng.randrange(100), rng.choice(INSULTS) + rng.choice(suffixes))
    return " ".join(words)


def _rare_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(n_words)]


def _train_with_extra_toxic_examples(spark, texts, toxic_texts):
    toxic_rows = list(enumerate(toxic_texts, start=len(texts)))
    documents = make_documents_df(spark, [*enumerate(texts), *toxic_rows])
    label_rows = [(i, int(i % 5 == 0)) for i in range(TRAIN_SIZE)] + [
        (i, 1) for i, _ in toxic_rows
    ]
    return documents, train_toxicity_model(
        documents, _make_labels_df(spark, label_rows), "mark"
    )


@pytest.fixture(scope="module")
def abusive(spark):
    texts = [
        generate_text(i, 100) if i % 5 else _make_toxic_text(i) for i in range(600)
    ]
    documents = make_documents_df(spark, enumerate(texts))
    labels = _make_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(TRAIN_SIZE)])
    model = train_toxicity_model(documents, labels, "mark")
    return texts, model, score_toxicity(documents, model).collect()


def test_sampling_deduplicates_drops_ambiguous_labels_and_respects_limit(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, "d"),
        (5, "e"),
        (6, "f"),
        (None, "g"),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 0),
        (None, 1),
        (9, 1),
    ]
    examples = sample_labelled_examples(
        make_documents_df(spark, rows), _make_labels_df(spark, label_rows), "mark", 10
    )
    actual = examples.select("doc_id", "text", "label").collect()
    assert sorted(actual) == [(1, "a", 1), (6, "f", 0)]
    documents = make_documents_df(spark, [(i, str(i)) for i in range(50)])
    labels = _make_labels_df(spark, [(i, 1) for i in range(50)])
    assert sample_labelled_examples(documents, labels, "mark", 7).count() == 7


def test_quality_model_trains_across_shards_regardless_of_partitioning(spark):
    documents = make_documents_df(
        spark,
        [
            (i, generate_text(i, 40) if i % 4 else _make_low_quality_text(i))
            for i in range(600)
        ],
    )
    labels = _make_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(TRAIN_SIZE)])
    model = train_quality_model(documents, labels, "mark", FAST_TRAINING)
    held_out = (
        score_quality(documents, model).where(f"doc_id >= {TRAIN_SIZE}").collect()
    )
    assert np.mean([row.predicted == (row.doc_id % 4 > 0) for row in held_out]) >= 0.98

    retrained_model = train_quality_model(
        documents.repartition(3), labels, "mark", FAST_TRAINING
    )
    np.testing.assert_allclose(retrained_model.parameters, model.parameters, atol=1e-5)
    single_row = score_quality(documents.where(f"doc_id = {TRAIN_SIZE}"), model).first()
    assert single_row.score == pytest.approx(held_out[0].score)


def test_toxicity_detects_unseen_inflections_with_calibrated_scores(abusive):
    *_, scored = abusive
    held_out = scored[TRAIN_SIZE:]
    assert [row.predicted for row in held_out] == [
        int(row.doc_id % 5 == 0) for row in held_out
    ]
    assert np.mean([row.score for row in held_out]) == pytest.approx(0.2, abs=0.02)


def test_nearest_neighbours_match_brute_force(abusive):
    texts, model, scored = abusive
    vocabulary = set(model.vocabulary.to_pylist())

    def count_terms(text):
        stems = [
            f"{word[:n]}*"
            for word in text.split()
            for n in STEM_LENGTHS
            if len(word) >= n
        ]
        stems += [ANY_WORD] * len(text.split())
        return Counter(term for term in text.split() + stems if term in vocabulary)

    term_counts = [count_terms(text) for text in texts]
    informative_terms = [set(count) - {ANY_WORD} for count in term_counts]
    doc_freq = Counter(term for count in term_counts for term in count)
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + n)) for term, n in doc_freq.items()
    }
    vectors = np.array(
        [[c[t] and (1 + math.log(c[t])) * idf[t] for t in idf] for c in term_counts]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row, similarities in zip(
        scored, (vectors @ vectors[:TRAIN_SIZE].T).round(6), strict=True
    ):
        ranked = model.example_ids[
            np.argsort(-similarities[model.example_ids], kind="stable")
        ]
        nearest = [
            i for i in ranked if informative_terms[i] and informative_terms[row.doc_id]
        ][: model.k]
        assert row.neighbours == [
            (i, int(i % 5 == 0), similarities[i]) for i in nearest
        ]
        assert set(row.terms) == informative_terms[row.doc_id]


def test_toxicity_distinguishes_single_insult_in_long_text_from_repeated_insults(spark):
    def make_text(i):
        if i % 10 == 0:
            return generate_text(i, 40) + " snerd" * 5
        return (
            generate_text(i, 400) + " snerd" if i % 10 == 1 else generate_text(i, 100)
        )

    documents = make_documents_df(spark, [(i, make_text(i)) for i in range(600)])
    labels = _make_labels_df(spark, [(i, int(i % 10 == 0)) for i in range(TRAIN_SIZE)])
    scored = score_toxicity(documents, train_toxicity_model(documents, labels, "mark"))
    flagged = scored.where(f"doc_id >= {TRAIN_SIZE} and predicted = 1").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(TRAIN_SIZE, 600, 10))


@pytest.mark.parametrize("changed", [1, 300])
def test_near_duplicates_of_long_toxic_text_count_once(spark, abusive, changed):
    # The long text and its near-duplicates are synthetic.
    texts = abusive[0]
    base_words = _rare_words(0, 6000)
    near_duplicates = []
    for seed in range(1, 301):
        positions = random.Random(seed).sample(range(len(base_words)), changed)
        edits = dict(zip(positions, _rare_words(seed, changed)))
        near_duplicates.append(
            " ".join(edits.get(i, word) for i, word in enumerate(base_words))
            + " snerd" * 9
        )
    documents, model = _train_with_extra_toxic_examples(spark, texts, near_duplicates)
    scored = (
        score_toxicity(documents, model)
        .select("doc_id", "score", "predicted")
        .collect()
    )
    held_out = scored[TRAIN_SIZE : len(texts)]
    assert [row.predicted for row in held_out] == [
        int(row.doc_id % 5 == 0) for row in held_out
    ]
    assert np.mean([row.score for row in held_out]) == pytest.approx(0.2, abs=0.02)
    assert all(row.predicted for row in scored[len(texts) :])
    assert set(base_words).isdisjoint(model.vocabulary.to_pylist())
    assert len(model.example_ids) == TRAIN_SIZE + len(near_duplicates)


def test_vocabulary_retains_all_informative_terms(spark, abusive):
    # Each synthetic insult appears in 20 of the added texts, shuffled to avoid near-duplicates.
    insults = _rare_words(0, 4000)
    toxic_texts = [
        " ".join(random.Random(i).sample(insults[i % 4 :: 4], 1000)) for i in range(80)
    ]
    _, model = _train_with_extra_toxic_examples(spark, abusive[0], toxic_texts)
    assert set(insults) <= set(model.vocabulary.to_pylist())
    scored = score_toxicity(make_documents_df(spark, enumerate(insults)), model)
    assert scored.where(f"size(neighbours) = {model.k}").count() == len(insults)


@pytest.mark.parametrize("marks", [[], [0] * 8, [1] * 8], ids=["none", "zeros", "ones"])
def test_insufficient_labels_fall_back_to_prior(spark, marks):
    documents = make_documents_df(spark, [(i, generate_text(i, 20)) for i in range(10)])
    labels = _make_labels_df(spark, enumerate(marks))
    quality_model = train_quality_model(
        documents, labels, "mark", replace(FAST_TRAINING, stints=1)
    )
    toxicity_model = train_toxicity_model(documents, labels, "mark")
    for scored in (
        score_quality(documents, quality_model),
        score_toxicity(documents, toxicity_model),
    ):
        scores = [row.score for row in scored.collect()]
        assert scores == pytest.approx(
            [np.mean(marks or 0.5)] * 10, abs=0.11 if marks else 1e-9
        )
