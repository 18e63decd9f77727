"""Grouping near copies in a sample. The texts and their alterations are made up for the tests."""

import pyarrow as pa
import pytest

from gridlapse.llm.near_copies import cluster_near_duplicates, sketch_texts
from tests.llm.samples import generate_text


def _group_near_duplicates(texts):
    return cluster_near_duplicates(sketch_texts(pa.array(texts, pa.string()))).tolist()


def test_groups_near_duplicates_but_not_texts_sharing_only_words_or_a_line():
    text = generate_text(0, 2000)
    shared_line = generate_text(1, 30)
    edited = " ".join(
        word if i % 20 else "other" for i, word in enumerate(text.split())
    )
    near_duplicates = [
        text,
        text.upper(),
        edited,
        f"{generate_text(2, 300)} {text}",
        text[: len(text) * 4 // 5],
    ]
    distinct_texts = [generate_text(3, 20_000), generate_text(4, 20_000)]
    distinct_texts += [f"{shared_line} {generate_text(i, 100)}" for i in range(5, 99)]
    assert _group_near_duplicates(near_duplicates + distinct_texts) == [0] * 5 + list(
        range(5, 5 + len(distinct_texts))
    )


@pytest.mark.parametrize(
    ("texts", "groups"),
    [
        ([], []),
        (["", "?!"], [0, 0]),
        (["one", "", "two", "One!", " "], [0, 1, 2, 0, 1]),
    ],
)
def test_groups_texts_shorter_than_a_bigram(texts, groups):
    assert _group_near_duplicates(texts) == groups
