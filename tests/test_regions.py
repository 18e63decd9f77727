"""Test regional clustering and neighbor imputation against pure-Python reference implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import permutations
from statistics import fmean

from gridlapse.operators.components import connected_components
from gridlapse.queries.outages import regional_outage_clusters
from gridlapse.queries.outages_sql import COUNTED_READINGS, COUNTY_DAYS
from gridlapse.queries.weather import weather_neighbor_fill
from gridlapse.queries.weather_sql import WEATHER_BY_ELEMENT
from tests.comparing import assert_same_rows, sql_rows
from tests.sample_tables import create_arrow_table, create_df


def _get_neighbors(data_dir):
    fips_codes = {
        row[0]
        for row in sql_rows(data_dir, f"SELECT fips_code FROM ({COUNTED_READINGS})")
    }
    centroids = sql_rows(
        data_dir, "SELECT * FROM county_centroids WHERE isfinite(lat + lng)"
    )
    coords_by_fips = {row[0].zfill(5): row[2:] for row in centroids}
    neighbors = defaultdict(list)
    for a, b in permutations(fips_codes & set(coords_by_fips), 2):
        if math.dist(coords_by_fips[a], coords_by_fips[b]) <= 1:
            neighbors[a].append(b)
    return neighbors


def test_connected_components_handles_large_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(10_000), 900)
    chain = nodes[:600]
    star = nodes[600:898]
    pair = nodes[898:]
    edges = [*zip(chain, chain[1:]), *[(leaf, star[0]) for leaf in star], pair, pair]
    nodes_by_component = defaultdict(set)
    for node, component_id in connected_components(
        create_df(spark, edges, a="int", b="int")
    ).collect():
        nodes_by_component[component_id].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


def test_regional_clusters_match_flood_fill_reference(spark, data_dir):
    neighbors = _get_neighbors(data_dir)
    significant_days_sql = f"""
        SELECT date, fips_code, max_customers_out FROM ({COUNTY_DAYS}) WHERE outage_pct > 0.05"""
    peaks = {
        (day, fips): peak
        for day, fips, peak in sql_rows(data_dir, significant_days_sql)
    }
    unvisited, expected = set(peaks), []
    while unvisited:
        cluster = [unvisited.pop()]
        for day, fips in cluster:
            adjacent = {
                (day + timedelta(d), c)
                for d in (-1, 0, 1)
                for c in (fips, *neighbors[fips])
            }
            cluster += adjacent & unvisited
            unvisited -= adjacent
        county_count, peak = len({fips for _, fips in cluster}), max(
            map(peaks.get, cluster)
        )
        expected.append(
            (*min(cluster), max(cluster)[0], county_count, len(cluster), peak)
        )
    assert sorted(regional_outage_clusters(spark, data_dir).collect()) == sorted(
        expected
    )


def test_neighbor_fill_matches_breadth_first_averaging_reference(spark, data_dir):
    neighbors = _get_neighbors(data_dir)
    observations_sql = f"""
        SELECT date, element, fips_code, value
        FROM ({WEATHER_BY_ELEMENT}) SEMI JOIN ({COUNTY_DAYS}) USING (fips_code, date)
        WHERE value IS NOT NULL AND element IN ('tmax', 'tmin', 'prcp')"""
    values_by_day_element = defaultdict(dict)
    for day, element, fips, value in sql_rows(data_dir, observations_sql):
        values_by_day_element[day, element][fips] = value

    expected = []
    for key, new_values in values_by_day_element.items():
        known_values, hops = {}, 0
        while new_values:
            expected += [
                (fips, *key, value, hops) for fips, value in new_values.items()
            ]
            known_values, hops = known_values | new_values, hops + 1
            frontier = {
                neighbor for fips in new_values for neighbor in neighbors[fips]
            } - set(known_values)
            new_values = {
                c: fmean(known_values[n] for n in neighbors[c] if n in known_values)
                for c in frontier
            }

    filled_df = weather_neighbor_fill(spark, data_dir)
    assert_same_rows(filled_df, create_arrow_table(dict(filled_df.dtypes), expected))
