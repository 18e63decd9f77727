"""Test lattice sums against brute force, and language identification on three synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from gridlapse.llm.language import identify_language, train_language_model
from gridlapse.llm.lattice import PieceTrie
from gridlapse.llm.settings import MULTILINGUAL_VOCABULARY, get_tokenizer_path
from tests.llm.samples import SYLLABLES, make_documents_df, generate_text
from tests.sample_tables import create_df

PIECES = {
    piece: i for i, piece in enumerate([b"a", b"b", b"c", b"ab", b"ba", b"aa", b"abab"])
}
STRINGS = [b"abab", b"", b"c", b"aaaaaaa", b"bacababaab", b"cc"]
WEIGHTS = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), size=2))

LANGUAGES = {"aa": SYLLABLES[:8], "bb": SYLLABLES[4:], "cc": ("жи", "ра", "мо", "ты")}


def _enumerate_segmentations(text: bytes) -> list[list[int]]:
    prefixes = [piece for piece in PIECES if text.startswith(piece)]
    return [
        [PIECES[p], *rest]
        for p in prefixes
        for rest in _enumerate_segmentations(text[len(p) :])
    ] or [[]]


def _train(spark, rows):
    labelled = create_df(spark, rows, text="string", lang="string").coalesce(2)
    return train_language_model(labelled, get_tokenizer_path(MULTILINGUAL_VOCABULARY))


def _identify(spark, texts, model):
    predictions = identify_language(make_documents_df(spark, enumerate(texts)), model)
    return [row[2:] for row in predictions.collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for i in range(20)
    ]
    return _train(spark, [*rows, (None, "aa"), ("123", "digits"), ("unlabelled", None)])


def test_forward_algorithm_sums_all_segmentations():
    ((_, lattice),) = PieceTrie(PIECES).compose(pa.array(STRINGS))
    expected = [
        [
            np.logaddexp.reduce(
                [row[path].sum() for path in _enumerate_segmentations(s)]
            )
            for s in STRINGS
        ]
        for row in WEIGHTS
    ]
    np.testing.assert_allclose(lattice.log_totals(WEIGHTS), expected)


def test_expected_counts_weight_segmentations_by_posterior():
    ((_, lattice),) = PieceTrie(PIECES).compose(pa.array(STRINGS))
    occurrences = np.arange(1, len(STRINGS) + 1)
    expected = np.zeros(len(PIECES))
    for text, n in zip(STRINGS, occurrences):
        paths = _enumerate_segmentations(text)
        path_probs = np.exp([WEIGHTS[0][path].sum() for path in paths])
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(expected, path, n * posterior)
    np.testing.assert_allclose(
        lattice.expected_counts(WEIGHTS[0], occurrences), expected
    )


def test_identifies_language_of_short_held_out_texts(spark, model):
    assert model.languages == tuple(LANGUAGES)
    np.testing.assert_allclose(
        np.exp(model.log_probabilities).sum(axis=1), 1, rtol=1e-4
    )
    texts = [
        generate_text(100 + i, 8, syllables).upper()
        for syllables in LANGUAGES.values()
        for i in range(50)
    ]
    predictions = _identify(spark, texts, model)
    assert [lang for lang, _ in predictions] == [
        lang for lang in LANGUAGES for _ in range(50)
    ]
    assert min(score for _, score in predictions) > 0.9


def test_texts_without_letters_are_undetermined_and_unseen_languages_score_low(
    spark, model
):
    *non_alphabetic, unseen_language = _identify(
        spark, [None, "", "12 !! 🙂", "́", "漢字かな文字"], model
    )
    assert non_alphabetic == [("und", 0.0)] * 4
    assert unseen_language[0] in LANGUAGES and unseen_language[1] < 0.01


def test_text_without_spaces_is_not_truncated(spark, model):
    mixed_text = generate_text(1, 2000, LANGUAGES["aa"]) + generate_text(
        2, 100_000, LANGUAGES["cc"]
    )
    assert _identify(spark, [mixed_text.replace(" ", "")], model)[0][0] == "cc"


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = _train(
        spark, [(generate_text(1, 50), "zz"), (generate_text(1, 50), "yy")]
    )
    assert _identify(spark, [generate_text(1, 20)], tied_model) == [
        ("yy", pytest.approx(0.5))
    ]


def test_language_is_undetermined_without_training_examples(spark):
    assert _identify(spark, ["some text"], _train(spark, [])) == [("und", 0.0)]
