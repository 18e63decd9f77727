"""Exact evaluation metrics on held-out data, computed without collecting scores to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, try_divide, var_pop

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.models.forecasts import next_day_outage, peak_size
from gridlapse.models.outage_risk import OutageRiskModel
from gridlapse.operators.distributions import with_cumulative_weight
from gridlapse.operators.frames import aggregate_as_rows, union_all
from gridlapse.runtime import map_concurrently, materialize


def _aggregate_metrics(
    df: DataFrame, row_count: Column, **metrics: Column
) -> DataFrame:
    count = coalesce(row_count, lit(0))
    return aggregate_as_rows(
        df,
        [
            {"metric": lit(name), "value": v, "held_out_rows": count}
            for name, v in metrics.items()
        ],
    )


def classification_metrics(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute the `base_rate`, `brier` score and `roc_auc` of probabilities for a binary label.

    ROC AUC is computed from the rank sum of the positives, using the average rank for ties.
    """
    counts = predictions.groupBy(col(score_col).alias("value")).agg(
        F.count("*").alias("weight"), F.sum(label_col).cast("double").alias("positives")
    )
    score = col("value")
    weight = col("weight")
    positives = col("positives")
    row_count = F.sum(weight)
    positive_count = F.sum(positives)
    rank_sum = F.sum(positives * (col("rows_through") - (weight - 1) / 2))
    concordant_pairs = rank_sum - positive_count * (positive_count + 1) / 2
    return _aggregate_metrics(
        with_cumulative_weight(materialize(counts)),
        row_count,
        base_rate=positive_count / row_count,
        brier=F.sum(positives * (1 - score) ** 2 + (weight - positives) * score**2)
        / row_count,
        roc_auc=try_divide(
            concordant_pairs, positive_count * (row_count - positive_count)
        ),
    )


def regression_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the `rmse`, `mean_error` and `r2` of predictions."""
    error = col(prediction_col) - col(label_col)
    mse = avg(error * error)
    return _aggregate_metrics(
        predictions,
        F.count("*"),
        rmse=sqrt(mse),
        mean_error=avg(error),
        r2=1 - try_divide(mse, var_pop(label_col)),
    )


def build_scorecard(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Fit the three predictive models and list each `metric` and `value` by `model`."""
    evaluations = {
        "significant_outage": lambda: classification_metrics(
            OutageRiskModel(features, study).held_out_scores(), "label", "risk"
        ),
        "next_day_outage": lambda: classification_metrics(
            next_day_outage(features, study), "outage_flag", "probability"
        ),
        "peak_size": lambda: regression_metrics(
            peak_size(features, study), "log_peak", "predicted_log_peak"
        ),
    }

    def evaluate(name: str) -> DataFrame:
        return evaluations[name]().select(lit(name).alias("model"), "*")

    return union_all(map_concurrently(features.sparkSession, evaluate, evaluations))
