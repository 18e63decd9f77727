"""Test batch jobs on small inputs with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from gridlapse import Datasets, State, StoredTable, Study
from gridlapse.operators.stations import merge_mappings
from gridlapse.plans import builds
from gridlapse.queries import outages
from gridlapse.reports.output_audits import centroid_distances, mapping_disagreements
from tests.sample_tables import (
    make_catalog_line,
    create_df,
    make_weather_observation,
    make_outage_reading,
    make_square_ring,
    make_storm_event,
    write_tables,
    zone,
)

ONE_YEAR_STUDY = Study(years=range(2014, 2015))

STATIONS = {
    "station_catalog": [
        (1, make_catalog_line("A", 30, -99.75)),
        (2, make_catalog_line("B", 30, -99.25)),
        (3, make_catalog_line("C", 31, -100)),
        (4, make_catalog_line("D", 30, -99.5)),
        (5, make_catalog_line("IDLE", 30, -99.75)),
    ],
    "county_polygons": [
        ("48001", "Alpha County", [make_square_ring(x, 29.9, 0.2)])
        for x in (-99.8, -99.3)
    ],
    "county_centroids": [
        ("48001", "Alpha", 30.0, -100.0),
        ("48003", "Beta", 30.0, -99.0),
        ("40001", "Gamma", 31.0, -100.0),
    ],
    "weather_obs": [
        make_weather_observation(2, "A", "TMAX", 900),
        make_weather_observation(1, "A", "TMAX", 100),
        make_weather_observation(3, "B", "TMAX", 200),
        make_weather_observation(4, "B", "PRCP", 50, flag="X"),
        make_weather_observation(5, "C", "SNOW", 30),
        make_weather_observation(6, "D", "TAVG", 150),
        make_weather_observation(7, "Z", "TMAX", 400),
        make_weather_observation(8, "A", "TMAX", 400, day="20140231"),
    ],
}


@pytest.fixture
def given(spark, tmp_path):
    def create_datasets(study=ONE_YEAR_STUDY, **rows_by_table):
        return Datasets.from_tables(
            spark, write_tables(tmp_path, **rows_by_table), study
        )

    return create_datasets


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_outage_panel(given, output):
    datasets = given(
        outage_readings=[
            make_outage_reading("2014-01-06 00:00", 11),
            make_outage_reading("2014-01-06 00:15", 3.7),
            make_outage_reading("2014-01-06 23:45", "junk"),
            make_outage_reading("2014-01-07 00:00", None),
            make_outage_reading("2014-01-06 12:00", 9, "48003", "Beta"),
        ],
        county_customers=[("48001", 50)],
    )
    result = builds.build_outage_panel(datasets, output)
    county_days = {
        (row.fips_code, row.day_of_year): row for row in result.table.collect()
    }

    def get_metrics(fips, day_of_year):
        row = county_days[fips, day_of_year]
        return *row[3:8], row.total_customers_adj, row.outage_pct, row.day_of_week

    assert len(county_days) == 2 * 365
    # 50 customers * 0.89 = 44.5, which becomes 44 with half-even rounding.
    assert get_metrics("48001", 6) == (11, 14, 3, 0.75, 1, 44, 0.25, 0)
    assert get_metrics("48001", 7) == (0, 0, 1, 0.25, 0, 44, 0.0, 1)
    assert get_metrics("48001", 8) == (0, 0, 0, 0.0, 0, 44, 0.0, 2)
    assert get_metrics("48003", 6) == (9, 9, 1, 0.25, 1, None, 0.0, 0)
    assert result.reports["summary"][0][:5] == (
        730,
        2,
        date(2014, 1, 1),
        date(2014, 12, 31),
        2,
    )
    assert [row.day_of_year for row in result.reports["first_rows"]] == list(
        range(1, 16)
    )


def test_duplicate_coverage_year_fails_job(spark, given, output):
    datasets = given(
        outage_readings=[make_outage_reading("2014-01-06 00:00", 11)],
        coverage_history=[("1/1/18", "TX", 0.5, 0.6), ("2018", "TX", 0.5, 0.6)],
    )
    with pytest.raises(PySparkException, match="Texas has 2 coverage rows for 2018"):
        builds.build_outage_panel(datasets, output)
    for query in (outages.multi_state_outage_panel, outages.coverage_scaled_outages):
        with pytest.raises(
            PySparkException, match="Texas has 2 coverage rows for 2018"
        ):
            query(spark, datasets.inputs.path)
    assert not StoredTable(spark, f"{output}/{builds.OUTAGE_PANEL}").exists()


def test_station_jobs(spark, given, output):
    datasets = given(**STATIONS)
    assert builds.build_active_stations(datasets, output).reports["summary"] == [(4,)]

    boundary_result = builds.build_boundary_map(datasets, output)
    assert boundary_result.reports["summary"] == [(2, 2)]
    assert [row.station_id for row in boundary_result.reports["first_unresolved"]] == [
        "C",
        "D",
    ]

    station_map_result = builds.build_station_map(datasets, output)
    assert sorted(
        station_map_result.table.select("station_id", "fips_code", "source").collect()
    ) == [
        ("A", "48001", "fcc"),
        ("B", "48001", "fcc"),
        ("C", "48001", "centroid"),
        ("D", "48001", "centroid"),
    ]
    assert station_map_result.reports == {
        "agreement": [(2, 1, 50.0)],
        "provenance": [(4, 2, 2, 1)],
    }
    centroid_map_df = StoredTable(spark, f"{output}/station_centroid_map").read()
    assert centroid_distances(centroid_map_df).first() == (
        4,
        0.375,
        1.0,
        41.625,
        111.0,
        1,
    )


def test_maps_only_stations_inside_county_when_centroids_are_missing(given):
    datasets = given(**STATIONS | {"county_centroids": []})
    assert datasets.centroid_map.isEmpty()
    assert sorted(row.station_id for row in datasets.station_map.collect()) == [
        "A",
        "B",
    ]


def test_primary_mapping_overrides_fallback_even_with_null_fips(spark, given):
    fallback_df = given(**STATIONS).centroid_map
    primary_df = create_df(
        spark, [("A", 30.0, -99.75, None, None)], **dict(fallback_df.dtypes[:5])
    )
    merged = {
        row.station_id: row for row in merge_mappings(primary_df, fallback_df).collect()
    }
    assert (merged["A"].fips_code, merged["A"].source, len(merged)) == (None, "fcc", 4)
    assert mapping_disagreements(primary_df, fallback_df).collect() == [
        ("A", None, "48001", 0.25)
    ]


def test_county_weather(given, output):
    result = builds.build_weather(given(**STATIONS), output)
    expected = ("48001", date(2014, 1, 6), 3, 15.0, None, None, 30.0, None, None)
    assert result.table.collect() == [expected]
    assert result.reports["set_aside"] == [(1,)]


def test_weather_elements_are_configurable(given):
    weather_df = given(Study(elements=("TAVG",)), **STATIONS).weather
    assert weather_df.select("station_count", "tavg").collect() == [(1, 15.0)]


def test_county_storms(given, output):
    zone_event_fields = {"cz_type": "Z", "cz_fips": "7", "event_type": "Ice Storm"}
    datasets = given(
        storm_events=[
            make_storm_event(1, "06-JAN-14 10:00:00", damage_property="2.50K"),
            make_storm_event(
                2,
                "06-JAN-14 11:00:00",
                **zone_event_fields,
                damage_property="1.5M",
                damage_crops="500",
            ),
            make_storm_event(
                3,
                "07-JAN-14 09:00:00",
                cz_fips="3",
                event_type="Drought",
                damage_property="5k",
            ),
            make_storm_event(
                4,
                "06-JAN-14 12:00:00",
                cz_type="Z",
                cz_fips="999",
                damage_property="1B",
            ),
            make_storm_event(5, "06-JAN-14 12:00:00", cz_type="M"),
            make_storm_event(6, "31-FEB-14 12:00:00", event_type="Tornado"),
        ],
        zone_crosswalk=[zone("007", "48001"), zone("007", "48003")],
    )
    result = builds.build_storms(datasets, output)
    metric_columns = (
        "hail",
        "winter_storm",
        "other",
        "total_events",
        "total_damage",
        "any_storm",
    )
    assert sorted(
        result.table.select("fips_code", "date", *metric_columns).collect()
    ) == [
        ("48001", date(2014, 1, 6), 1, 1, 0, 2, 1503000.0, 1),
        ("48003", date(2014, 1, 6), 0, 1, 0, 1, 1500500.0, 1),
        ("48003", date(2014, 1, 7), 0, 0, 1, 1, 0.0, 0),
    ]
    assert result.reports["fanout"] == [(3, 2, 2, 1, 1)]


def test_study_state_is_configurable(given):
    kansas_fields = {"state": "KANSAS", "cz_type": "Z"}
    datasets = given(
        Study(State("Kansas", "KS", "20"), range(2014, 2015)),
        outage_readings=[
            (
                "20001",
                "Allen",
                "Kansas",
                *make_outage_reading("2014-01-06 00:00", 5)[3:],
            )
        ],
        county_customers=[("20001", 100)],
        storm_events=[
            make_storm_event(1, "06-JAN-14 10:00:00"),
            make_storm_event(2, "06-JAN-14 10:00:00", **kansas_fields),
        ],
        zone_crosswalk=[zone("1", "48001"), zone("1", "20001", "KS")],
    )
    storm_days_df = datasets.features.where("any_storm = 1").select(
        "fips_code", "growth_factor", "outage_pct"
    )
    assert storm_days_df.collect() == [("20001", 1.0, 0.05)]
