import random
from collections import Counter

import pytest
import regex

from gridlapse.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from gridlapse.operators import frames
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
)

ITEMS = [
    *(
        (n, generate_text(100 + n, n))
        for n in (3, 5, 6, 9, 14, 20, 21, 36, 37, 70, 150)
    ),
    *[(1, generate_text(1, 40))] * 2,
    (None, generate_text(3, 30)),
    (2, None),
    (4, " ?! "),
]


def _make_contaminated_documents() -> list[tuple]:
    """Build documents from progressively edited benchmark items, on both sides of the threshold."""
    rng, texts = random.Random(5), []
    for _, item in ITEMS[:11]:
        for n_edits in range(6):
            words = item.upper().split()
            for position in rng.sample(range(len(words)), min(n_edits, len(words))):
                words[position] = "other"
            texts.append(f"{generate_text(len(texts) + 500, 300)}\n{', '.join(words)}.")
        texts += [" ".join(item.split()[start:]) for start in range(8)]
    return list(enumerate(texts))


def _brute_force(rows, width, threshold):
    def get_shingles(words, size):
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    items = [
        (i, regex.findall(WORD_PATTERN, (text or "").lower())) for i, text in set(ITEMS)
    ]
    items = sorted((item for item in items if item[1]), key=lambda item: item[0] or 0)
    for doc_id, text in rows:
        words = regex.findall(WORD_PATTERN, (text or "").lower())
        doc_shingles = get_shingles(words, width) | get_shingles(words, 3)
        item_shingles = [
            (i, get_shingles(item, min(width, len(item)))) for i, item in items
        ]
        containments = [
            (i, len(shingles & doc_shingles) / len(shingles))
            for i, shingles in item_shingles
        ]
        matches = tuple(pair for pair in containments if pair[1] >= threshold)
        yield doc_id, bool(matches), max(
            (containment for _, containment in matches), default=0.0
        ), matches


@pytest.mark.parametrize(
    ("width", "threshold", "limit"), [(5, 0.8, 500_000), (3, 0.5, 0)]
)
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, width, threshold, limit
):
    monkeypatch.setattr(frames, "BROADCAST_ROW_LIMIT", limit)
    rows = _make_contaminated_documents() + edge_case_documents()
    benchmark = make_documents_df(spark, ITEMS, "item_id")
    expected = Counter(_brute_force(rows, width, threshold))
    assert any(row[2] == threshold for row in expected)
    actual = find_contamination(
        make_documents_df(spark, rows), benchmark, width, threshold
    )
    assert collect_row_counts(actual) == expected


def test_drop_contaminated_keeps_clean_text_with_same_id(spark):
    clean_rows = [
        (1, "clean"),
        (None, "clean"),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    documents = make_documents_df(
        spark, [*clean_rows, (1, ITEMS[4][1]), (None, ITEMS[5][1])]
    )
    assert collect_row_counts(
        drop_contaminated(documents, make_documents_df(spark, ITEMS, "item_id"))
    ) == Counter(clean_rows)


def test_empty_benchmark_reports_no_contamination(spark):
    benchmark = make_documents_df(spark, [], "item_id")
    actual = find_contamination(
        make_documents_df(spark, [(1, generate_text(1, 9))]), benchmark
    )
    assert actual.collect() == [(1, False, 0.0, [])]
