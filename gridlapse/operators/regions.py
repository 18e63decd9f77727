"""Cluster regional outage events and impute missing weather using neighbouring counties."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_from_unix_date,
    explode,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    year,
)

from gridlapse.functions.numbers import snap_to_zero
from gridlapse.functions.times import in_years, month_number
from gridlapse.operators.components import connected_components
from gridlapse.operators.spatial import neighbor_pairs
from gridlapse.operators.stations import clean_centroids
from gridlapse.runtime import get_parallelism, materialize

NEIGHBOR_DEGREES = 1.0
FILLED_ELEMENTS = ("tmax", "tmin", "prcp")


def county_neighbors(
    centroids: DataFrame, counties: DataFrame, max_degrees: float = NEIGHBOR_DEGREES
) -> DataFrame:
    """Return (`fips_code`, `neighbor`) pairs of `counties` with centroids within `max_degrees`."""
    points = clean_centroids(centroids).join(counties, "fips_code", "left_semi")
    return neighbor_pairs(points, "fips_code", max_degrees)


def outage_clusters(streaks: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Cluster significant days by neighbouring county and adjacent date, one row per regional event.

    Days within a streak are already connected, so each streak is one node. Neighbouring streaks
    share an edge if and only if one starts during the other or on the day after it ends.
    """
    nodes = materialize(streaks.withColumn("node", struct("start_date", "fips_code")))
    streak_starts = nodes.join(neighbors, "fips_code").select(
        col("node").alias("a"), "neighbor", col("start_date").alias("date")
    )
    candidate_dates = nodes.select(
        col("node").alias("b"),
        col("fips_code").alias("neighbor"),
        explode(sequence("start_date", date_add("end_date", 1))).alias("date"),
    )
    components = connected_components(
        streak_starts.join(candidate_dates, ["neighbor", "date"])
    )
    return (
        nodes.join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("cluster"))
        .agg(
            F.min("start_date").alias("start_date"),
            F.min("node")["fips_code"].alias("first_fips"),
            F.max("end_date").alias("end_date"),
            count_distinct("fips_code").alias("counties"),
            F.sum("days").alias("county_days"),
            F.max("peak_customers_out").alias("peak_customers_out"),
        )
        .drop("cluster")
    )


def fill_from_neighbors(
    weather: DataFrame,
    neighbors: DataFrame,
    years: range,
    elements: Sequence[str] = FILLED_ELEMENTS,
) -> DataFrame:
    """Iteratively impute missing daily values from neighbours until no more can be filled.

    In each round, a county without a value gets the mean of its neighbours' values from earlier
    rounds. `fill_round` records the round, with 0 for observations. Days are independent, so all
    rounds for a month run in one task: a single shuffle, with at most 31 rows per county per group.
    """
    elements = list(elements)

    # Nested so that it is pickled by value and executors need only numpy and pandas.
    def impute_month(observed: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        codes = pd.Index(sorted({*observed["fips_code"], *edges["fips_code"]}))
        day_index, days = pd.factorize(observed["day"])
        values = np.full((len(codes), len(days), len(elements)), np.nan)
        values[codes.get_indexer(observed["fips_code"]), day_index] = observed[elements]
        fill_rounds = np.where(np.isnan(values), -1, 0)
        observed_range = np.fmin.reduce(values), np.fmax.reduce(values)

        edges = edges.sort_values(["fips_code", "neighbor"])
        sources = codes.get_indexer(edges["neighbor"])
        targets, edge_offsets = np.unique(
            codes.get_indexer(edges["fips_code"]), return_index=True
        )

        def sum_over_neighbors(terms: np.ndarray) -> np.ndarray:
            sums = np.zeros(terms.shape)
            sums[targets] = np.add.reduceat(terms[sources], edge_offsets)
            return sums

        for fill_round in range(1, len(codes)):
            has_value = fill_rounds >= 0
            neighbor_counts = sum_over_neighbors(has_value.astype(float))
            fill_mask = ~has_value & (neighbor_counts > 0)
            if not fill_mask.any():
                break
            values[fill_mask] = (
                sum_over_neighbors(np.where(has_value, values, 0))[fill_mask]
                / neighbor_counts[fill_mask]
            )
            fill_rounds[fill_mask] = fill_round

        # Floating-point error can push a mean of equal values just outside the observed range.
        values = values.clip(*observed_range)
        filled = {
            "fips_code": codes.repeat(len(days)),
            "day": np.tile(days, len(codes)),
        }
        for element_index, name in enumerate(elements):
            filled[name] = values[:, :, element_index].ravel()
            filled[f"{name}_wave"] = fill_rounds[:, :, element_index].ravel()
        return pd.DataFrame(filled)

    num_partitions = get_parallelism(weather.sparkSession)
    months = sequence(lit(years[0] * 12), lit(years[-1] * 12 + 11))
    observed = weather.where(in_years(year("date"), years)).select(
        month_number("date").alias("month"),
        "fips_code",
        unix_date("date").alias("day"),
        *elements,
    )
    edges = neighbors.withColumn("month", explode(months))
    element_schema = ", ".join(f"{name} double, {name}_wave int" for name in elements)
    element_structs = [
        struct(
            lit(name).alias("element"),
            snap_to_zero(col(name)).alias("value"),
            col(f"{name}_wave").alias("fill_round"),
        )
        for name in elements
    ]
    return (
        observed.repartition(num_partitions, "month")
        .groupBy("month")
        .cogroup(edges.repartition(num_partitions, "month").groupBy("month"))
        .applyInPandas(impute_month, f"fips_code string, day int, {element_schema}")
        .select(
            "fips_code",
            date_from_unix_date("day").alias("date"),
            inline(array(*element_structs)),
        )
        .where(col("fill_round") >= 0)
    )
