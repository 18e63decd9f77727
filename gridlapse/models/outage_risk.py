"""Significant-outage risk model based on same-day weather and storms, with feature importance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from gridlapse.config import DEFAULT_STUDY, SIZABLE_CUSTOMERS, Study
from gridlapse.functions.codes import lookup
from gridlapse.functions.numbers import flag, percent
from gridlapse.models.signals import (
    CONTROL_FEATURE_GROUP,
    FeatureSpec,
    same_day_features,
    baseline_features,
)
from gridlapse.models.training import Classifier, split_examples
from gridlapse.operators.panel import is_significant

ALL_COUNTIES = "all"


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(value * weight), F.sum(weight))


class OutageRiskModel:
    """A class-balanced logistic regression model, fitted on construction.

    Very small counties are excluded, because a single fault can exceed their significance threshold.
    """

    def __init__(self, features: DataFrame, study: Study = DEFAULT_STUDY):
        self.signals = [*baseline_features(), *same_day_features()]
        eligible_days = features.where(col("total_customers") >= SIZABLE_CUSTOMERS)
        label = flag(is_significant(study.significant_share))
        self.examples = split_examples(eligible_days, label, self.signals, study)
        self.classifier = Classifier.fit(self.examples.training, balanced=True)

    def held_out_scores(self) -> DataFrame:
        """Return the `label`, `risk` and `predicted` label for each held-out county-day."""
        risk = col("score")
        return self.classifier.score(self.examples.held_out).select(
            "fips_code",
            "date",
            "label",
            risk.alias("risk"),
            flag(risk >= 0.5).alias("predicted"),
        )

    def _log_odds_by_signal(self) -> Iterator[tuple[FeatureSpec, Column]]:
        """Yield each non-control feature with its contribution to an example's log-odds."""
        model, position = self.classifier.model, count()
        for spec in self.signals:
            indices = [next(position) for _ in spec.terms]
            coefs = {i: float(model.coefficients[i]) if model else 0.0 for i in indices}
            if spec.group != CONTROL_FEATURE_GROUP:
                yield spec, sum(col("terms")[i] * coef for i, coef in coefs.items())

    def signal_importance(self) -> DataFrame:
        """Compute feature importance over the training days, per county and for `all`.

        A feature's effect on a day is its log-odds contribution minus its mean contribution, which
        for a linear model is its exact Shapley value. `importance` is the mean absolute effect,
        with days weighted as in training, and `share_pct` and `rank` compare it within the county.
        `effect_when_significant` is the mean signed effect on significant days, if there are any.
        County size and feed coverage are control variables and are not ranked.
        """
        training = self.examples.training
        contributions = list(self._log_odds_by_signal())
        days = col("days")
        weight = col("weight")
        effect = col("effect")
        means = training.agg(
            *[_weighted_mean(log_odds, days) for _, log_odds in contributions]
        ).first()
        effects = [
            struct(
                lit(spec.group).alias("signal_group"),
                lit(spec.name).alias("signal"),
                (log_odds - mean).alias("effect"),
            )
            for (spec, log_odds), mean in zip(contributions, means, strict=True)
        ]
        label_weight = lookup(col("label"), self.classifier.label_weights).cast(
            "double"
        )
        county_window = Window.partitionBy("fips_code")
        return (
            training.select("fips_code", "label", "days", inline(array(*effects)))
            .withColumn("weight", days * label_weight)
            .withColumn("fips_code", explode(array("fips_code", lit(ALL_COUNTIES))))
            .groupBy("fips_code", "signal_group", "signal")
            .agg(
                _weighted_mean(F.abs(effect), weight).alias("importance"),
                _weighted_mean(effect, days * col("label")).alias(
                    "effect_when_significant"
                ),
            )
            .withColumn(
                "share_pct",
                percent("importance", F.sum("importance").over(county_window)),
            )
            .withColumn(
                "rank",
                row_number().over(county_window.orderBy(desc("importance"), "signal")),
            )
        )
