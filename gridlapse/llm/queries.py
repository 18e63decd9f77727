"""Queries that apply each text operator to a full corpus stored as a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from gridlapse.llm import settings
from gridlapse.llm.decontamination import find_contamination
from gridlapse.llm.language import identify_language, train_language_model
from gridlapse.llm.license_templates import FAMILY_NAMES, NOTICES
from gridlapse.llm.licenses import scan_licenses
from gridlapse.llm.pii import pseudonymize
from gridlapse.llm.quality import score_quality, train_quality_model
from gridlapse.llm.search import build_index, search
from gridlapse.llm.simhash import near_duplicate_groups
from gridlapse.llm.substrings import remove_repeated_passages
from gridlapse.llm.tables import in_fold, read_table
from gridlapse.llm.tokenization import Tokenizer
from gridlapse.llm.toxicity import score_toxicity, train_toxicity_model


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document, so that restricted texts can be filtered out.

    `n_base`, `first_word`, `last_word` and `base_labels` describe exact matches of the four license
    family names. `labels` also includes versions and notices, and `score` is the highest match
    score.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("licenses")
    family_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scan_licenses(_read_texts(spark, data_dir), FAMILY_NAMES + NOTICES).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with at least 80% of a benchmark item's 5-word shingles, and list the items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements."""
    pseudonymized = pseudonymize(
        _read_texts(spark, data_dir), settings.get_pseudonym_key(spark)
    )
    return pseudonymized.select("doc_id", "text", size("pii").alias("n_pii"), "pii")


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    tokenizer = Tokenizer(spark, settings.get_tokenizer_path(settings.PIECE_MODEL))
    return tokenizer.encode(_read_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's prose quality. One third of the ids are held out of training."""
    documents = _read_texts(spark, data_dir)
    held_out = in_fold(3, 1)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance 3.
    """
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the ids are held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    vocabulary_path = settings.get_tokenizer_path(settings.MULTILINGUAL_VOCABULARY)
    model = train_language_model(documents.where(~held_out), vocabulary_path)
    predictions = identify_language(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows that also occur in an earlier document.

    `kept_sha256` is the digest of the remaining words, joined by single spaces.
    """
    text = coalesce("text", lit(""))
    normalized_text = trim(regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain each document's toxicity. One fifth of the ids are held out of training."""
    documents = _read_texts(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "terms",
        "neighbours",
    )


def bm25_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document whose id is divisible by 20.

    The query is the document's full text, so the top hit is usually the document itself.
    """
    documents = _read_texts(spark, data_dir)
    queries = documents.where(col("doc_id") % 20 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search(build_index(documents), queries, k=10)
