import random
from collections import Counter
from itertools import groupby

import pytest

from gridlapse.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
)


def _make_overlapping_documents() -> list[tuple]:
    """Build documents mixing random words with excerpts of one source at varied lengths and offsets."""
    rng = random.Random(2)
    source_words = generate_text(9, 2500).split()
    rows = []
    for doc_id in rng.sample(range(500), 200):
        parts = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(source_words))
            excerpt = source_words[
                start : start + rng.choice([5, 11, 12, 13, 14, 19, 26, 60])
            ]
            parts += [
                generate_text(rng.random(), rng.randrange(8)),
                *excerpt,
            ] * rng.choice([1, 1, 2])
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(parts)))
    return [*rows, (600, "ha " * 12), (5000, "ha " * 13)]


def _brute_force(rows, width):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for _, ngram in enumerate_ngrams(words):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, words in tokenized_rows:
        starts = [
            pos
            for pos, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {pos + offset for pos in starts for offset in range(width)}
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, remaining_words, len(words), len(removed_positions), tuple(
            (span[0], len(span)) for span in spans
        )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("width", "shard_bytes"),
    [(13, 1 << 22), (13, 9000), (1, 90_000), (5, 90_000), (50, 90_000)],
)
def test_deduplication_matches_brute_force_across_shard_sizes(
    spark, width, shard_bytes
):
    rows = _make_overlapping_documents() + edge_case_documents()
    row_counts = collect_row_counts(
        remove_repeated_passages(make_documents_df(spark, rows), width, shard_bytes)
    )
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split()), *stats)
        for doc_id, text, *stats in row_counts.elements()
    ]
    assert Counter(tokenized_rows) == Counter(_brute_force(rows, width))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\ta  b\nc\ny "), (3, None), (4, "a b c")]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window_words=3)
    texts = dict(result_df.select("doc_id", "text").collect())
    assert texts == {1: "a b c", 2: " x\n\t\ny ", 3: None, 4: ""}


def test_texts_are_shuffled_once(spark, capsys):
    result_df = remove_repeated_passages(
        make_documents_df(spark, _make_overlapping_documents())
    )
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2
