"""Train models on the earlier years of a study and score the later years."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from gridlapse.config import Study
from gridlapse.functions.codes import lookup
from gridlapse.models.signals import FeatureSpec, build_feature_array
from gridlapse.runtime import materialize

_REG_PARAM = 0.003
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class TrainTestSplit:
    """A time-based split of rows with `fips_code`, `label`, `terms` and `features`.

    Held-out rows include `date`. Identical training rows are collapsed and weighted by `days`. Most
    days have no weather or storm data, so this makes each training pass several times smaller.
    """

    training: DataFrame
    held_out: DataFrame


def split_examples(
    county_days: DataFrame,
    label: Column,
    feature_specs: Sequence[FeatureSpec],
    study: Study,
) -> TrainTestSplit:
    """Build labelled training and held-out examples from county-days."""
    key_columns = ["fips_code", "label", "terms"]
    features = array_to_vector("terms").alias("features")
    labelled = county_days.withColumns(
        {"label": label, "terms": build_feature_array(feature_specs)}
    )
    is_held_out = col("year") >= study.first_held_out_year
    training = (
        labelled.where(~is_held_out).groupBy(*key_columns).agg(count("*").alias("days"))
    )
    return TrainTestSplit(
        materialize(training.select(*key_columns, "days", features)),
        labelled.where(is_held_out).select(*key_columns, "date", features),
    )


@dataclass(frozen=True)
class Classifier:
    """Binary logistic regression. `model` is None if training had fewer than two classes."""

    label_weights: dict[int, float]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, training: DataFrame, balanced: bool) -> Classifier:
        """Fit the classifier, giving both classes the same total weight if `balanced` is set."""
        counts = dict(training.groupBy("label").sum("days").collect())
        total = sum(counts.values())
        weights = {
            label: total / (2 * n) if balanced else 1.0 for label, n in counts.items()
        }
        if len(weights) < 2:
            return cls(weights, None)
        weighted = training.withColumn(
            "weight", col("days") * lookup(col("label"), weights)
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=_REG_PARAM, tol=_TOLERANCE
        )
        return cls(weights, estimator.fit(weighted))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add `score`: the probability of label 1, or the sole training label if no model exists."""
        if self.model is None:
            return examples.withColumn("score", lit(float(1 in self.label_weights)))
        return self.model.transform(examples).withColumn(
            "score", vector_to_array("probability")[1]
        )


def fit_predict_ridge(split: TrainTestSplit) -> DataFrame:
    """Return held-out rows with a ridge regression `prediction`, or 0 if training is empty."""
    if split.training.isEmpty():
        return split.held_out.withColumn("prediction", lit(0.0))
    model = LinearRegression(weightCol="days", regParam=_REG_PARAM).fit(split.training)
    return model.transform(split.held_out)
