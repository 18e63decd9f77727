"""Test the models for holdout accuracy, data leakage and handling of degenerate training data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, expr, lit, when

from gridlapse.models import seasonal_clusters as clustering
from gridlapse.models.evaluation import classification_metrics, regression_metrics
from gridlapse.models.forecasts import next_day_outage, peak_size
from gridlapse.models.outage_risk import OutageRiskModel
from gridlapse.models.seasonal_clusters import seasonal_clusters
from gridlapse.models.signals import (
    CONTROL_FEATURE_GROUP,
    same_day_features,
    build_feature_array,
)
from gridlapse.queries import models
from gridlapse.queries.outages_sql import COUNTY_DAYS
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def features(generated):
    return generated.model_features


@pytest.fixture(scope="module")
def days(generated_dir):
    return _index_by_county_day(run_sql(generated_dir, COUNTY_DAYS).to_pandas())


@pytest.fixture(scope="module")
def risk(features):
    return OutageRiskModel(features)


def _index_by_county_day(table):
    table = table if isinstance(table, pd.DataFrame) else table.toArrow().to_pandas()
    return table.set_index(["fips_code", "date"]).sort_index()


def _compute_auc(labels, scores):
    negative_scores = np.sort(scores[labels == 0])
    positive_ranks = [
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    ]
    return np.mean(positive_ranks) / len(negative_scores)


def _override_features(features, condition, **overrides):
    return features.withColumns(
        {c: when(condition, v).otherwise(col(c)) for c, v in overrides.items()}
    )


def test_risk_model_separates_holdout_classes_without_target_leakage(
    features, days, risk
):
    scored = _index_by_county_day(risk.held_out_scores())
    holdout = days[(days.year >= 2022) & (days.total_customers >= 1000)]
    assert (scored.label == (holdout.outage_pct > 0.05)).all()
    assert (
        scored.risk.between(0, 1).all()
        and (scored.predicted == (scored.risk >= 0.5)).all()
    )
    assert _compute_auc(scored.label, scored.risk) >= 0.75
    assert scored.predicted[scored.label == 1].mean() > 0.5

    perturbed_df = _override_features(
        features, col("year") >= 2022, outage_pct=1.0, max_customers_out=9999
    )
    rescored = _index_by_county_day(OutageRiskModel(perturbed_df).held_out_scores())
    np.testing.assert_allclose(rescored.risk, scored.risk, atol=1e-7)


def test_peak_size_beats_mean_baseline_without_target_leakage(features, days):
    predictions_df = peak_size(features)
    scored = _index_by_county_day(predictions_df)
    outage_days = days[(days.outage_flag == 1) & (days.total_customers > 0)]
    log_peak = np.log(outage_days.max_customers_out)
    np.testing.assert_allclose(scored.log_peak, log_peak[outage_days.year >= 2022])
    rmse = np.sqrt(np.mean((scored.log_peak - scored.predicted_log_peak) ** 2))
    baseline_rmse = np.sqrt(
        np.mean((scored.log_peak - log_peak[outage_days.year < 2022].mean()) ** 2)
    )
    assert rmse <= 0.9 * baseline_rmse
    metrics = regression_metrics(
        predictions_df, "log_peak", "predicted_log_peak"
    ).collect()
    assert metrics[0] == ("rmse", pytest.approx(rmse), len(scored))

    rescored = _index_by_county_day(
        peak_size(
            _override_features(features, col("year") >= 2022, max_customers_out=9999)
        )
    )
    np.testing.assert_allclose(
        rescored.predicted_log_peak, scored.predicted_log_peak, atol=1e-7
    )


def test_next_day_forecast_beats_base_rate_without_lookahead(features, days):
    scored = _index_by_county_day(next_day_outage(features))
    assert (scored.outage_flag == days.outage_flag[days.year >= 2022]).all()
    base_rate = days.outage_flag[days.year < 2022].mean()
    brier = np.mean((scored.outage_flag - scored.probability) ** 2)
    assert brier < np.mean((scored.outage_flag - base_rate) ** 2)
    assert _compute_auc(scored.outage_flag, scored.probability) >= 0.6

    cutoff = date(2022, 7, 1)
    storm_overrides = dict(
        outage_flag=1, max_customers_out=999, outage_hours=9, prcp=80, any_storm=1
    )
    rescored = _index_by_county_day(
        next_day_outage(
            _override_features(features, col("date") >= cutoff, **storm_overrides)
        )
    )
    on_or_before_cutoff = scored.index.get_level_values("date") <= cutoff
    abs_diff = (rescored.probability - scored.probability).abs()
    assert (
        abs_diff[on_or_before_cutoff].max()
        < 1e-7
        < abs_diff[~on_or_before_cutoff].median()
    )


def test_classification_metrics_match_numpy_reference(risk):
    predictions_df = risk.held_out_scores()
    scored = _index_by_county_day(predictions_df)
    metrics_df = classification_metrics(predictions_df, "label", "risk").select(
        "metric", "value"
    )
    expected = {
        "base_rate": scored.label.mean(),
        "brier": np.mean((scored.label - scored.risk) ** 2),
        "roc_auc": _compute_auc(scored.label, scored.risk),
    }
    assert dict(metrics_df.collect()) == pytest.approx(expected)


def test_importance_ranks_known_predictor_first(features):
    synthetic_df = features.withColumn("outage_pct", col("hail").cast("double"))
    ranked = OutageRiskModel(synthetic_df).signal_importance().toPandas()
    top_feature = ranked[(ranked.fips_code == "all") & (ranked["rank"] == 1)].squeeze()
    assert (
        top_feature.signal == "hail_report" and top_feature.effect_when_significant > 0
    )
    assert ranked.fips_code.nunique() > 10
    np.testing.assert_allclose(ranked.groupby("fips_code").share_pct.sum(), 100)


def test_importance_matches_numpy_reference_and_excludes_controls(
    spark, generated_dir, risk
):
    train = risk.examples.training.drop("features").toArrow().to_pandas()
    feature_by_term = [feature.name for feature in risk.signals for _ in feature.terms]
    contributions = pd.DataFrame(
        np.stack(train.terms) * risk.classifier.model.coefficients.toArray()
    )
    contributions = (
        contributions.T.groupby(feature_by_term)
        .sum()
        .T[[s.name for s in risk.signals if s.group != CONTROL_FEATURE_GROUP]]
    )
    effects = (
        contributions - np.average(contributions, axis=0, weights=train.days)
    ).abs()
    weights = train.days / train.groupby("label").days.transform("sum")

    ranked = models.outage_signal_importance(spark, generated_dir).toPandas()
    assert set(ranked.fips_code) == {"all", *train.fips_code}
    assert not {"customers", "feed_coverage"} & set(ranked.signal)
    for fips_code, actual in ranked.sort_values("rank").groupby("fips_code"):
        county_mask = (train.fips_code == fips_code) | (fips_code == "all")
        expected = np.average(
            effects[county_mask][actual.signal], axis=0, weights=weights[county_mask]
        )
        np.testing.assert_allclose(actual.importance, expected, atol=1e-6)
        assert (
            actual.importance.is_monotonic_decreasing
            and len(actual) == effects.shape[1]
        )


def test_scorecard_reports_correct_metrics_per_model(
    spark, generated_dir, features, risk
):
    scorecard = models.model_scorecard(spark, generated_dir).collect()
    scorecard = {
        (row.model, row.metric): (row.value, row.held_out_rows) for row in scorecard
    }
    risk_preds, next_day_preds, peak_preds = map(
        _index_by_county_day,
        (risk.held_out_scores(), next_day_outage(features), peak_size(features)),
    )
    rmse = np.sqrt(np.mean((peak_preds.log_peak - peak_preds.predicted_log_peak) ** 2))
    expected = [
        (
            "significant_outage",
            "roc_auc",
            _compute_auc(risk_preds.label, risk_preds.risk),
            risk_preds,
        ),
        (
            "next_day_outage",
            "roc_auc",
            _compute_auc(next_day_preds.outage_flag, next_day_preds.probability),
            next_day_preds,
        ),
        ("peak_size", "rmse", rmse, peak_preds),
    ]
    for model, metric, value, preds in expected:
        assert scorecard[model, metric] == (pytest.approx(value, abs=1e-5), len(preds))


def test_weather_features_are_monotonic_and_treat_infinity_as_missing(odd):
    input_df = odd.model_features.limit(1).withColumn(
        "tmax", explode(lit([40, 500, 1e99, np.inf]))
    )
    heat_values = [
        terms[0]
        for (terms,) in input_df.select(
            build_feature_array(same_day_features())
        ).collect()
    ]
    assert heat_values == pytest.approx([np.log(6), np.log(466), np.log(1e99), 0])


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_always_predicts_that_class(odd, label):
    is_training = col("year") < 2022
    single_class_df = _override_features(
        odd.model_features, is_training, outage_pct=label, outage_flag=label
    )
    assert OutageRiskModel(single_class_df).held_out_scores().select(
        "risk"
    ).distinct().collect() == [(label,)]
    assert next_day_outage(single_class_df).select(
        "probability"
    ).distinct().collect() == [(label,)]


def test_predicted_log_peak_is_zero_without_training_rows(odd):
    predictions_df = peak_size(odd.model_features.where("year >= 2022"))
    assert predictions_df.select("predicted_log_peak").distinct().collect() == [(0.0,)]


def test_predictions_stay_finite_with_invalid_weather_values(odd):
    invalid_values = {"prcp": np.inf, "tmax": 1e300, "awnd": np.nan}
    corrupted_df = _override_features(
        odd.model_features, col("month") > 6, **invalid_values
    )
    assert np.isfinite(
        _index_by_county_day(peak_size(corrupted_df)).predicted_log_peak
    ).all()
    assert (
        _index_by_county_day(OutageRiskModel(corrupted_df).held_out_scores())
        .risk.between(0, 1)
        .all()
    )


def test_queries_score_every_holdout_day_on_edge_case_data(spark, odd_dir):
    holdout = _index_by_county_day(run_sql(odd_dir, COUNTY_DAYS).to_pandas()).query(
        "year >= 2022"
    )
    expected_by_query = {
        models.significant_outage_classifier: holdout.query("total_customers >= 1000"),
        models.outage_peak_regression: holdout.query(
            "outage_flag == 1 and total_customers > 0"
        ),
        models.next_day_outage_forecast: holdout,
    }
    for query, expected in expected_by_query.items():
        scored = _index_by_county_day(query(spark, odd_dir))
        assert (
            len(scored)
            and scored.index.equals(expected.index)
            and scored.notna().all(axis=None)
        )


def test_scorecard_lists_every_model_on_empty_input(spark, empty_dir):
    scorecard = models.model_scorecard(spark, empty_dir).collect()
    assert len(scorecard) == 9 and {row[2:] for row in scorecard} == {(None, 0)}


def test_seasonal_clusters_converge_and_are_deterministic(
    spark, generated, generated_dir, days
):
    actual = models.county_seasonal_clusters(spark, generated_dir).toPandas()
    actual = actual.set_index("fips_code").sort_index()
    profiles = (days.outage_pct > 0.05).groupby(
        ["fips_code", days.month]
    ).mean().unstack() * 100
    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (actual.peak_month == profiles.idxmax(axis=1)).all()
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-9)

    rerun = (
        seasonal_clusters(generated.county_days.repartition(3))
        .orderBy("fips_code")
        .toPandas()
    )
    assert list(rerun.cluster) == list(actual.cluster)


def test_clustering_raises_when_not_converged(generated, monkeypatch):
    for name in ("_MAX_STEPS", "_ATTEMPTS", "_STARTS"):
        monkeypatch.setattr(clustering, name, 1)
    with pytest.raises(RuntimeError, match="converged"):
        seasonal_clusters(generated.county_days)


def test_cluster_count_is_capped_by_distinct_profiles(odd):
    outlier_indicator = expr("double(fips_code = '48001' AND month = 5)")
    clusters_df = seasonal_clusters(
        odd.county_days.withColumn("outage_pct", outlier_indicator)
    )
    assert sorted(clusters_df.drop("fips_code").distinct().collect()) == [
        (1, 0, 0.0),
        (5, 1, 0.0),
    ]
