"""Forecasts of peak outage size and next-day outage probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.models.signals import (
    lagged_features,
    same_day_features,
    baseline_features,
)
from gridlapse.models.training import Classifier, fit_predict_ridge, split_examples
from gridlapse.operators.history import with_trends
from gridlapse.operators.panel import has_outage


def peak_size(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return each held-out outage day's log peak and its prediction from county size and weather."""
    outage_days = features.where(has_outage() & (col("total_customers") > 0))
    feature_specs = [*baseline_features(), *same_day_features()]
    examples = split_examples(
        outage_days, log("max_customers_out"), feature_specs, study
    )
    return fit_predict_ridge(examples).select(
        "fips_code",
        "date",
        col("label").alias("log_peak"),
        col("prediction").alias("predicted_log_peak"),
    )


def next_day_outage(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Predict each held-out county-day's outage `probability` from data known the evening before."""
    feature_specs = [*baseline_features(), *lagged_features()]
    label = col("outage_flag")
    examples = split_examples(with_trends(features), label, feature_specs, study)
    predictions = Classifier.fit(examples.training, balanced=False).score(
        examples.held_out
    )
    return predictions.select(
        "fips_code",
        "date",
        col("label").alias("outage_flag"),
        col("score").alias("probability"),
    )
