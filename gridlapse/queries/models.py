"""Queries for the predictive models and seasonal county clustering.

The predictive models hold out the last two study years for evaluation and train on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.models import forecasts
from gridlapse.models.evaluation import build_scorecard
from gridlapse.models.outage_risk import OutageRiskModel
from gridlapse.models.seasonal_clusters import seasonal_clusters
from gridlapse.plans.datasets import Datasets


def _load_features(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return Datasets.from_tables(spark, data_dir, study).model_features


def significant_outage_classifier(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict significant outage risk from daily weather, storm and seasonal features."""
    return OutageRiskModel(
        _load_features(spark, data_dir, study), study
    ).held_out_scores()


def outage_signal_importance(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute feature importance for the outage risk model, overall and per county."""
    return OutageRiskModel(
        _load_features(spark, data_dir, study), study
    ).signal_importance()


def outage_peak_regression(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict peak customers out on outage days from county size, season, weather and storms."""
    return forecasts.peak_size(_load_features(spark, data_dir, study), study)


def next_day_outage_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast the next-day outage probability for each county."""
    return forecasts.next_day_outage(_load_features(spark, data_dir, study), study)


def model_scorecard(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report holdout metrics for the three predictive models, for monitoring across retraining."""
    return build_scorecard(_load_features(spark, data_dir, study), study)


def county_seasonal_clusters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group counties into four clusters by their seasonal pattern of significant outages."""
    county_days = Datasets.from_tables(spark, data_dir, study).county_days
    return seasonal_clusters(county_days, share=study.significant_share)
