import numpy as np
import pytest
from pyspark.sql.functions import col

from gridlapse.operators.distributions import box_plot, describe, histogram
from tests.sample_tables import create_df


def _create_grouped_values_df(spark, **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_df(spark, rows, group="string", x="double")


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.standard_cauchy(2001) * 1e6,
        "tiny": rng.normal(0, 1e-12, 500),
        "one_band": 1e9 + rng.random(500),
        "hot_value": [*[2.0] * 700, *rng.integers(-3, 9, 1400).astype(float)],
        "single": [5.0],
    }
    quantiles = {"low": 0.0, "p10": 0.1, "median": 0.5, "p999": 0.999, "high": 1.0}
    df = _create_grouped_values_df(spark, **groups, missing=[None])
    rows = describe(df, col("x"), ["group"], quantiles).collect()
    assert {row.group for row in rows} == set(groups)
    for row in rows:
        values = groups[row.group]
        expected = [
            len(values),
            np.mean(values),
            *np.quantile(values, list(quantiles.values())),
        ]
        actual = [row[name] for name in ("count", "mean", *quantiles)]
        assert actual == pytest.approx(expected, rel=1e-11, abs=0)


def test_whiskers_never_fall_inside_the_box(spark):
    box_stats = box_plot(
        _create_grouped_values_df(spark, a=[1.0, 2.0, 3.0, 10.0]), col("x"), ["group"]
    ).collect()
    assert box_stats == [("a", 4, 1.75, 2.5, 4.75, 1.0, 4.75, 1)]


@pytest.mark.parametrize(
    "values", [[1.0, 2.0, 3.0, 10.0], [4.0, 4.0], [-6.0, -3.0, 0.0, 3.0]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 3)
    bins = sorted(
        histogram(_create_grouped_values_df(spark, a=values), col("x"), 3).collect()
    )
    np.testing.assert_allclose(bins, list(zip(range(3), edges, edges[1:], counts)))
