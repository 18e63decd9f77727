"""Tests for the built-in queries and the pipeline, using the generated corpus and synthetic rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gridlapse.llm import queries, queries_sql
from gridlapse.llm.tables import SCHEMAS, read_table
from gridlapse.runtime import materialize_as_parquet
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, collect_row_counts
from tests.sample_tables import create_arrow_table


def _write_corpus(data_dir, **rows) -> str:
    for table, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(table, ())),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def _score_held_out(spark, query, data_dir, table):
    scored_df = query(spark, data_dir).where("held_out")
    return scored_df.join(
        read_table(spark, data_dir, table).drop("text"), "doc_id"
    ).toPandas()


@pytest.mark.parametrize("name", ["bm25_top_k", "substring_dedup"])
def test_query_matches_sql(spark, generated_dir, name):
    expected = run_sql(generated_dir, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, generated_dir), expected)


def test_contamination_matches_sql(spark, generated_dir):
    expected = collect_row_counts(
        run_sql(generated_dir, queries_sql.BENCHMARK_CONTAMINATION)
    )
    assert (
        collect_row_counts(queries.benchmark_contamination(spark, generated_dir))
        == expected
    )


def test_license_families_match_sql_and_are_subset_of_labels(spark, generated_dir):
    actual = queries.license_scan(spark, generated_dir).toArrow()
    expected = run_sql(generated_dir, queries_sql.LICENSE_FAMILY_PLACES)
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert bool(row["labels"]) == (0 < row["score"] <= 1)


def test_exact_duplicates_share_hex_fingerprint_and_group(spark, generated_dir):
    groups_df = queries.simhash_groups(spark, generated_dir)
    pdf = groups_df.join(
        read_table(spark, generated_dir, "documents"), "doc_id"
    ).toPandas()
    assert pdf.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (pdf.groupby("text").component_id.nunique() == 1).all()
    assert (
        pdf.groupby("component_id").doc_id.transform("min") == pdf.component_id
    ).all()


def test_language_accuracy_on_held_out_data(spark, generated_dir):
    pdf = _score_held_out(
        spark, queries.language_predictions, generated_dir, "documents"
    )
    assert len(pdf) > 250 and (pdf.lang_pred == pdf.lang).mean() >= 0.98


def test_quality_per_class_recall_on_held_out_data(spark, generated_dir):
    pdf = _score_held_out(spark, queries.quality_scores, generated_dir, "labels")
    assert (pdf.predicted == pdf.quality).groupby(pdf.quality).mean().min() >= 0.9


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark):
    large_corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pdf = _score_held_out(spark, queries.toxicity_scores, large_corpus_dir, "labels")
    positive_rates = pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    long_text = generate_text(1, 3000)
    benchmark_text = generate_text(2, 30)
    # The email address is fictitious.
    texts = {
        **{i: generate_text(100 + i, 60) for i in range(20)},
        20: long_text,
        21: f"{long_text} ka",
        22: f"{generate_text(3, 200)} {benchmark_text}",
        23: f"{generate_text(4, 60)} ann@example.com",
        24: "漢字かな文字",
        **dict(enumerate(EDGE_CASE_TEXTS[:3], start=25)),
        None: generate_text(5, 60),
    }
    rows = [
        (i, text, None if i == 24 else "xx", None, None) for i, text in texts.items()
    ]
    data_dir = _write_corpus(
        tmp_path, documents=rows + rows[:1], benchmark=[(1, benchmark_text)]
    )
    extra_columns = {
        name: lit("mine") for name in ("score", "row", "key", "pii", "n_tokens")
    }
    docs_df, remaining_ids = read_table(spark, data_dir, "documents").withColumns(
        extra_columns
    ), set(texts)
    input_columns = docs_df.columns
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir), name)
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_ids_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_ids_by_stage == [{24, 25, 26, 27}, {21}, {22}, set(), set()]
    assert docs_df.count() == len(rows_by_id)
    assert [i for i, row in rows_by_id.items() if row.text != texts[i]] == [23]
    assert all(row.lossless and row.n_tokens > 0 for row in rows_by_id.values())
    assert {(row.score, row.row, row.key, row.pii) for row in rows_by_id.values()} == {
        ("mine",) * 4
    }


def test_language_filter_without_labels_keeps_texts_with_letters(spark, tmp_path):
    rows = [(i, text, None, None, None) for i, text in enumerate(["a", "1", None])]
    data_dir = _write_corpus(tmp_path, documents=rows)
    docs_df = read_table(spark, data_dir, "documents")
    assert (
        corpus_pipeline.keep_known_languages(spark, docs_df, data_dir).collect()
        == rows[:1]
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, _write_corpus(tmp_path))
    assert "token_ids" in tokens_df.columns and tokens_df.isEmpty()
