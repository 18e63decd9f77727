"""Test every operator on empty tables and on edge-case rows with conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod

from gridlapse.llm import settings
from gridlapse.llm.decontamination import find_contamination
from gridlapse.llm.language import identify_language, train_language_model
from gridlapse.llm.licenses import scan_licenses
from gridlapse.llm.pii import pseudonymize
from gridlapse.llm.quality import TrainingConfig, score_quality, train_quality_model
from gridlapse.llm.search import build_index, search
from gridlapse.llm.simhash import near_duplicate_groups
from gridlapse.llm.substrings import remove_repeated_passages
from gridlapse.llm.tokenization import Tokenizer
from gridlapse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.samples import make_documents_df, edge_case_documents, generate_text

CONFLICTING_COLUMN_NAMES = (
    "key row count words hash item item_id fingerprint shard id label term n col _ a.b "
    "n_words LICENSES pii score predicted lang_pred token_ids"
).split()


def _make_labels_df(table):
    return table.select("doc_id", pmod("doc_id", 2).alias("mark"))


def _run_language_identification(table):
    vocabulary_path = settings.get_tokenizer_path(settings.MULTILINGUAL_VOCABULARY)
    labelled = table.withColumn("lang", pmod("doc_id", 2).cast("string"))
    return identify_language(
        table, train_language_model(labelled, vocabulary_path, iterations=1)
    )


def _run_quality_scoring(table):
    config = TrainingConfig(hash_bits=10, stints=1, steps=50)
    return score_quality(
        table, train_quality_model(table, _make_labels_df(table), "mark", config)
    )


def _run_toxicity_scoring(table):
    return score_toxicity(
        table, train_toxicity_model(table, _make_labels_df(table), "mark")
    )


def _run_tokenization(table):
    model_path = settings.get_tokenizer_path(settings.PIECE_MODEL)
    return Tokenizer(table.sparkSession, model_path).encode(table)


def _run_pseudonymization(table):
    return pseudonymize(table, "made up for the tests")


def _run_contamination_check(table):
    return find_contamination(
        table,
        make_documents_df(table.sparkSession, [(1, generate_text(1, 9))], "item_id"),
    )


def _run_search(table):
    return search(build_index(table), table.withColumn("query_id", col("doc_id")), k=1)


COLUMN_ADDING_OPERATORS = [
    scan_licenses,
    _run_pseudonymization,
    _run_language_identification,
    _run_quality_scoring,
    _run_toxicity_scoring,
    _run_tokenization,
]
FIXED_SCHEMA_OPERATORS = [
    _run_contamination_check,
    near_duplicate_groups,
    remove_repeated_passages,
]


@pytest.fixture(scope="module")
def crowded(spark):
    conflicting_columns = [lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return make_documents_df(spark, edge_case_documents()).select(
        "*", *conflicting_columns
    )


@pytest.mark.parametrize("operator", COLUMN_ADDING_OPERATORS + FIXED_SCHEMA_OPERATORS)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("operator", COLUMN_ADDING_OPERATORS + FIXED_SCHEMA_OPERATORS)
def test_returns_one_result_per_edge_case_row_despite_column_conflicts(
    crowded, operator
):
    result = operator(crowded).toArrow()
    names = [name.lower() for name in result.column_names]
    assert len(set(names)) == len(names)
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        i for i, _ in edge_case_documents()
    )
    assert {name for name in result.column_names if result[name].null_count} <= {
        "doc_id",
        "text",
    }
    if operator in COLUMN_ADDING_OPERATORS:
        assert {name.lower() for name in CONFLICTING_COLUMN_NAMES} <= set(names)
        assert set(result["a.b"].to_pylist() + result["row"].to_pylist()) == {"mine"}
    if operator in (
        _run_language_identification,
        _run_quality_scoring,
        _run_toxicity_scoring,
    ):
        assert all(0 <= score <= 1 for score in result["score"].to_pylist())


def test_search_ignores_conflicting_column_names(crowded):
    assert (2000, 1, 2000) in [hit[:3] for hit in _run_search(crowded).collect()]


@pytest.mark.parametrize(
    "operator", [scan_licenses, _run_pseudonymization, _run_contamination_check]
)
def test_sql_operators_avoid_python_udfs_and_cartesian_products(
    spark, capsys, operator
):
    operator(make_documents_df(spark, [(1, generate_text(1, 20))])).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian"))
