"""Small input tables for the tests. All rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import csv
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridlapse import schemas
from gridlapse.config import ELEMENTS
from gridlapse.sources import file_names

_POINT = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.INPUTS["county_polygons"]["rings"]: pa.list_(pa.list_(_POINT)),
}


def create_arrow_table(
    column_types: schemas.ColumnTypes, rows: Iterable[Sequence]
) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(column_types, rows), schemas.to_ddl(column_types)
    )


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_df(spark, rows, **schemas.INPUTS[table])


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schemas.INPUTS[table], rows), path)


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    for table in schemas.INPUTS:
        write_table(data_dir / f"{table}.parquet", table, rows.get(table, ()))
    return str(data_dir)


def write_csv(path: Path, rows: Iterable[Iterable], delimiter: str = ",") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as out:
        csv.writer(out, delimiter=delimiter, lineterminator="\n").writerows(rows)


def write_raw_folder(data_dir: Path, **rows: Sequence[Sequence]) -> str:
    """Write the input tables in their raw upstream formats and return the directory."""
    path_templates = {
        "outage_readings": "outages/" + file_names.OUTAGE_FILES[0],
        "weather_obs": "weather/" + file_names.WEATHER_FILE,
        "storm_events": "storms/{year}",
    }
    for table, template in path_templates.items():
        is_weather = table == "weather_obs"
        header = [] if is_weather else [schemas.raw_file_schema(table)]
        for source in {row[-1] for row in rows[table]}:
            records = [row[is_weather:-1] for row in rows[table] if row[-1] == source]
            write_csv(data_dir / template.format(year=source), [*header, *records])
    lookup_paths = {
        "county_customers": f"outages/{file_names.CUSTOMERS_FILE}",
        "coverage_history": f"outages/{file_names.COVERAGE_FILE}",
        "county_centroids": file_names.CENTROIDS_FILE,
    }
    for table, relative_path in lookup_paths.items():
        write_csv(
            data_dir / relative_path, [schemas.raw_file_schema(table), *rows[table]]
        )
    write_csv(
        data_dir / "storms" / file_names.CROSSWALK_FILE, rows["zone_crosswalk"], "|"
    )
    catalog = "".join(f"{line}\n" for _, line in sorted(rows["station_catalog"]))
    (data_dir / "weather" / file_names.CATALOG_FILE).write_text(
        catalog, encoding="utf-8"
    )
    write_table(
        data_dir / "county_polygons.parquet", "county_polygons", rows["county_polygons"]
    )
    return str(data_dir)


def make_outage_reading(
    iso_time: str,
    customers_out: object,
    fips_code: str = "48001",
    county: str = "Alpha",
) -> tuple:
    timestamp = datetime.fromisoformat(iso_time)
    return (
        fips_code,
        county,
        "Texas",
        None if customers_out is None else str(customers_out),
        timestamp,
        timestamp.year,
    )


def make_weather_observation(
    seq: int,
    station: str,
    element: str,
    value: float,
    day: str = "20140106",
    flag: str = "",
) -> tuple:
    return seq, station, day, element, value, None, flag, None, None, 2014


def make_catalog_line(station: str, lat: object, lon: object, state: str = "TX") -> str:
    return f"{station:<11} {lat:>8} {lon:>9}  100.0 {state:<2} SOMEWHERE"


def make_storm_filename(year: int, revision: int = 1) -> str:
    return f"StormEvents_details-ftp_v1.0_d{year}_c{year + revision}0101.csv"


def make_storm_event(
    event_id: int, begin_time: str | None, **overrides: object
) -> tuple:
    defaults = dict.fromkeys(schemas.INPUTS["storm_events"]) | {
        "event_id": event_id,
        "state": "TEXAS",
        "state_fips": "48",
        "cz_type": "C",
        "cz_fips": "1",
        "begin_date_time": begin_time,
        "event_type": "Hail",
        "source_file": make_storm_filename(2014),
    }
    return tuple((defaults | overrides).values())


def zone(
    zone_number: str | None, fips_code: str | None, state: str | None = "TX"
) -> tuple:
    return (
        state,
        zone_number,
        "QXX",
        ' Llano, "Añejo"| ',
        None,
        "O'Alpha",
        fips_code,
        "C",
        "nw",
        30.0,
        -99.0,
    )


def make_square_ring(
    west: float, south: float, side: float = 1.0
) -> list[tuple[float, float]]:
    east, north = west + side, south + side
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


_EDGE_CASE_NUMBERS = (
    [
        None,
        "",
        "NA",
        "NaN",
        "Infinity",
        "7d",
        "1f",
        "0x10",
        "1,204",
        "1_000",
        "٣",
        "\t5",
        "5\n",
    ]
    + [
        " 9 ",
        "-3",
        "+4",
        "3.7",
        "-3.7",
        ".5",
        "5.",
        ".",
        "1.1e1",
        "2E+1",
        "1e",
        "1e400",
        "1e19",
    ]
    + ["9223372036854775808", "000000000000000000000007", 'no "reply",\nasked again']
)

# Burst start times covering study boundaries, a year rollover, a leap day and both DST transitions.
_EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2013-12-31 22:00",
        "2016-02-28 23:00",
        "2016-03-01 05:00",
        "2018-12-31 21:30",
        "2021-03-14 01:00",
        "2021-11-07 00:30",
        "2022-07-04 12:00",
        "2023-12-31 23:00",
    )
]


def _make_edge_case_readings(rng: random.Random) -> list[tuple]:
    counties = [
        *[("48001", name, "Texas") for name in ("Alpha", "ALPHA ", None)],
        ("48003", ' Peña, "La"\\', "Texas"),
        ("48005", "Alpha", "Texas"),
        ("48007", "", "Texas"),
        ("48009", "NA", "Texas"),
        ("480011", "Too\nlong", "Texas"),
        ("801", "Short", "Texas"),
        (None, "Alpha", "Texas"),
        *[
            ("48001", "Alpha", state)
            for state in ("TEXAS", " texas ", "Oklahoma", None)
        ],
        *[(fips_code, "Alpha", "Arkansas") for fips_code in ("5001", "05001")],
    ]
    rows = []
    for start in [*_EDGE_CASE_TIMESTAMPS, datetime(1969, 12, 31, 23)]:
        for county in rng.sample(counties, 11):
            for _ in range(rng.randint(1, 24)):
                jitter = rng.choice([0, 0, 0, 1, 420_000_000, 899_999_999])
                timestamp = start + timedelta(
                    minutes=15 * rng.randrange(16), microseconds=jitter
                )
                is_edge_case = rng.random() < 0.3
                customers_out = (
                    rng.choice(_EDGE_CASE_NUMBERS)
                    if is_edge_case
                    else str(rng.randrange(9) * 20)
                )
                file_year = max(start.year + rng.choice([0, 0, 0, 1]), 2014)
                rows += [(*county, customers_out, timestamp, file_year)] * rng.choice(
                    [1, 1, 2]
                )
    rows += [("48001", "Alpha", "Texas", "5", None, 2015)] * 2
    rows.append(make_outage_reading("2020-02-15 06:00", 10**12))
    return rows + [make_outage_reading("2021-03-14 02:30", 7)] * (len(rows) // 2)


def _make_edge_case_catalog() -> list[tuple]:
    lines = [
        make_catalog_line("INSIDE", 30.125, -99.875),
        make_catalog_line("INSIDE", 30.125, -99.875),
        make_catalog_line("SECOND", "+30.9", "-99.1"),
        make_catalog_line("HOLE", 30.5, -99.5),
        make_catalog_line("BORDER", 30.5, "-99."),
        make_catalog_line("CORNER", 30, -100),
        make_catalog_line("NORTH", 31, -99.5),
        make_catalog_line("OVERLAP", 30.2, -98.1),
        make_catalog_line("GAP", 35.5, -120),
        make_catalog_line("FAR", -89, 179),
        make_catalog_line("NOWHERE", 99999999, -99999999),
        make_catalog_line("MOVED", 30.1, -99.1),
        make_catalog_line("MOVED", 31.5, -99.5, "OK"),
        make_catalog_line("MOVED", "n/a", -98.5),
        make_catalog_line("LOWER", 30.1, -99.1, "tx"),
        make_catalog_line("EXPONENT", "3e1", -99.1),
        make_catalog_line("ÑANDÚ", 30.7, -98.6) + " remark" * 50,
        make_catalog_line("SILENT", 30.1, -99.1),
        make_catalog_line("", 30.1, -99.1),
        "CUT          30.1",
        "",
    ]
    return list(enumerate(lines, start=1))


def _make_edge_case_observations(rng: random.Random) -> list[tuple]:
    catalog_stations = sorted(
        {line[:11].strip() for _, line in _make_edge_case_catalog()} - {"SILENT"}
    )
    stations = [*catalog_stations, "INSIDE ", "inside", "UNLISTED", None]
    valid_days = [f"{timestamp:%Y%m%d}" for timestamp in _EDGE_CASE_TIMESTAMPS]
    days = [
        *valid_days * 3,
        "20190231",
        "201605",
        "2017-06-04",
        " 20140106",
        "00000101",
        "",
        None,
    ]
    elements = [*ELEMENTS * 3, "tmax", "PRCP ", "TAVG", None]
    observations = [
        (
            rng.choice(stations),
            rng.choice(days),
            rng.choice(elements),
            rng.choice(
                [None, math.nan, -1.0, 0.0, 50.0, *[float(rng.randint(-99, 400))] * 5]
            ),
            rng.choice([None, None, None, None, "", " ", "X"]),
        )
        for _ in range(1500)
    ]
    for offset in range(120):
        day = f"{datetime(2021, 2, 20) + timedelta(offset):%Y%m%d}"
        for station, wind_speed in (("INSIDE", rng.random() * 90), ("OVERLAP", 30.0)):
            observations.append((station, day, "PRCP", rng.random() * 300, None))
            observations.append((station, day, "AWND", wind_speed, None))
    file_years = [2013, 2014, 2021, 2022, 2023, 2024]
    rows = [
        (
            seq,
            station,
            day,
            element,
            value,
            None,
            flag,
            "7",
            None,
            rng.choice(file_years),
        )
        for seq, (station, day, element, value, flag) in enumerate(observations)
    ]
    # Extreme high and low temperatures across a year boundary, with a one-day gap.
    for offset in (0, 1, 2, 3, 5, 6):
        day = f"{datetime(2019, 12, 30) + timedelta(offset):%Y%m%d}"
        for element, value in (("TMAX", 450.0), ("TMIN", -200.0)):
            rows.append(
                make_weather_observation(len(rows), "INSIDE", element, value, day)
            )
    return rows


def _make_edge_case_storms(rng: random.Random) -> list[tuple]:
    damage_amounts = [
        *_EDGE_CASE_NUMBERS,
        "2.50K",
        " 1.5M ",
        "1B",
        "5k",
        "K",
        "2 K",
        "1KK",
        "1e305B",
        "-.5e1K",
    ]
    invalid_times = [
        None,
        "unknown",
        "31-FEB-21 02:00:00",
        "04-JUN-21 24:00:00",
        "04-JUN-21 10:00:60",
    ]
    invalid_times += [
        "04-JAN-21",
        " 04-JAN-21 10:00:00",
        "04-XYZ-21 10:00:00",
        "04-JAN-2021 10:00:00",
    ]
    edge_case_times = ["1-jan-69 1:2:3", "29-Feb-68 23:59:59", "14-MAR-21 02:30:00"]
    rows = []
    for event_id in range(300):
        start = rng.choice(_EDGE_CASE_TIMESTAMPS) + timedelta(
            hours=rng.choice([-24, -6, -5.5, 0, 1, 2.2, 6, 7])
        )
        begin_time = rng.choice(
            [
                *[f"{start:%d-%b-%y %H:%M:%S}".upper()] * 25,
                *invalid_times,
                *edge_case_times,
            ]
        )
        for revision in rng.sample([1, 2, 3], rng.randint(1, 3)):
            filename = make_storm_filename(
                start.year + rng.choice([0, 0, 0, 1]), revision
            )
            invalid_filenames = [f"{filename}.bak", filename.replace("_d2", "_draft2")]
            row = make_storm_event(
                event_id,
                begin_time,
                state=rng.choice(["TEXAS"] * 9 + ["Texas", "TEXAS ", None]),
                state_fips=rng.choice(["48"] * 9 + ["5", None]),
                cz_type=rng.choice([*"CCCCZZZZMc", None]),
                cz_fips=rng.choice(
                    ["1", "001", "3", "7", "07", "9", "1234", " 1", None]
                ),
                event_type=rng.choice(
                    ["Hail", "hail", "Sleet", "Flood", "Heat", "Drought", None]
                ),
                magnitude=rng.choice([None, math.nan, 1.75, 60.0]),
                damage_property=rng.choice(damage_amounts),
                damage_crops=rng.choice(damage_amounts),
                injuries_direct=rng.choice(_EDGE_CASE_NUMBERS),
                deaths_direct=rng.choice(["0", "1", None]),
                event_narrative=rng.choice(
                    [None, ' A "wall", see B\\7.\r\nÑ\\', "long " * 5000]
                ),
                source_file=rng.choice([filename] * 12 + invalid_filenames),
            )
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows for every input table with nulls, duplicates, malformed values, ties and boundary cases."""
    rng = random.Random(7)
    ring_with_null_lon = make_square_ring(-97, 35)
    ring_with_null_lon[-1] = (None, 35.0)
    return {
        "outage_readings": _make_edge_case_readings(rng),
        "county_customers": [
            ("48001", 1250),
            ("48003", 50),
            ("48005", 0),
            ("48007", None),
            ("48009", 2000),
            ("5001", 100),
            ("05001", 3000),
            ("801", 400),
            ("All counties", 9),
        ],
        "coverage_history": [
            ("1/1/16", "TX", None, 0.7),
            ("2018-06-30", "TX", 0.8, None),
            ("2019", "TX", 0.8, 0.9),
            ("12/31/2021", "TX", 0.85, 0.9),
            ("2022", "TX", math.nan, 0.9),
            ("2018", "AR", 0.5, 0.6),
            ("2/30/20", "TX", 0.1, 0.2),
            (" 2020", "TX", 0.1, 0.2),
            ("2020", "tx", 0.1, 0.2),
        ],
        "station_catalog": _make_edge_case_catalog(),
        "weather_obs": _make_edge_case_observations(rng),
        "county_centroids": [
            ("48001", "Alpha", 30.5, -100.0),
            ("48003", "Beta", 30.5, -99.0),
            ("48005", "Gamma", 30.5, -98.0),
            ("48009", "Delta", 31.0, -98.5),
            ("48007", "Lost", None, -99.5),
            ("48011", "Void", math.nan, math.inf),
            ("40001", "Abroad", 30.5, -99.5),
            ("801", "Short", 30.5, -97.25),
        ],
        "county_polygons": [
            (
                "48001",
                "Alpha County",
                [
                    make_square_ring(-100, 30),
                    None,
                    make_square_ring(-99.75, 30.25, 0.5),
                ],
            ),
            *[("48003", "Beta County", [make_square_ring(-99, 30)])] * 2,
            ("48005", "Gamma County", [make_square_ring(-98.25, 30)]),
            ("5001", "Abroad County", [make_square_ring(-100, 31)]),
            ("48013", "Gap County", [ring_with_null_lon, [None], []]),
            ("48015", "Empty County", []),
        ],
        "storm_events": _make_edge_case_storms(rng),
        "zone_crosswalk": [
            *(
                zone("7", "48001"),
                zone("007", "48001"),
                zone("7", "48003"),
                zone("3", "5001"),
            ),
            *(
                zone("9", None),
                zone(None, "48005"),
                zone("1", "40001", "OK"),
                zone("1", "1", None),
            ),
        ],
        "file_manifest": [
            *[
                ("MCC.csv", size, f"https://example.invalid/{size}")
                for size in (10, 11)
            ],
            ("dqi.csv", 5, "https://example.invalid/q"),
            ("eaglei_outages_2014.csv", 3 << 20, "https://example.invalid/y"),
        ],
        "landed_files": [("MCC.csv", 10), ("DQI.csv", 5), ("notes.tmp", 1)],
    }
