"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.sample_tables import create_df

SYLLABLES = ("ka", "lo", "mi", "ten", "ur", "sa", "vo", "ré", "pu", "dan", "ix", "ñe")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 345 ... !!",
    "  leading and trailing spaces \n\n",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ Kelvin 漢字かな 🙂🙂 é nul\x00byte �",
    "a" * 5000,
    "ha " * 3000,
)


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random words of one to three syllables. Short words repeat far more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty and very long texts, duplicates, a reused ID and null IDs."""
    shared_text = generate_text(1, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (2000, generate_text(2, 60_000)),
        *[(2001, shared_text)] * 3,
        (2001, generate_text(3, 30)),
        (-5, shared_text.upper()),
        (2**62, shared_text),
        *[(None, shared_text), (None, None)] * 2,
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], id_col: str = "doc_id"
) -> DataFrame:
    return create_df(spark, rows, **{id_col: "bigint"}, text="string").coalesce(2)


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, converting lists and structs to tuples."""

    def to_hashable(value: object) -> object:
        value = list(value.values()) if isinstance(value, dict) else value
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(map(to_hashable, table.to_pylist()))
