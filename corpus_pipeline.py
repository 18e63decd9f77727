"""Corpus preprocessing: language ID, deduplication, decontamination, pseudonymization, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns. See each stage's operator for how it handles
nulls, empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from gridlapse.llm import settings
from gridlapse.llm.decontamination import drop_contaminated
from gridlapse.llm.language import identify_language, train_language_model
from gridlapse.llm.pii import pseudonymize
from gridlapse.llm.simhash import SimHashConfig, drop_near_duplicates
from gridlapse.llm.tables import read_table
from gridlapse.llm.tokenization import Tokenizer
from gridlapse.runtime import materialize_as_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a language score below `MIN_LANGUAGE_SCORE`.

    The model is trained on documents with a `lang` label. If there are no labeled documents,
    every document that contains a letter is kept.
    """
    vocabulary_path = settings.get_tokenizer_path(settings.MULTILINGUAL_VOCABULARY)
    model = train_language_model(docs, vocabulary_path)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_select_text_and_row_struct(docs), model)
    return scored_df.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each connected component."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of a `benchmark` item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, shingle_words=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. Text length is preserved, so `n_chars` stays valid."""
    pseudonymized_df = pseudonymize(
        _select_text_and_row_struct(docs), settings.get_pseudonym_key(spark)
    )
    row = col("row").withField("text", col("text"))
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece `token_ids`, the token count, and a flag for a lossless round trip."""
    return Tokenizer(spark, settings.get_tokenizer_path(settings.PIECE_MODEL)).encode(
        docs
    )


def _select_text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", replace_personal_data),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
