"""Command-line interface for all jobs, with options for study scope and input/output paths."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridlapse import schemas
from gridlapse.config import DEFAULT_STUDY, TEXAS_AND_NEIGHBORS, State, Study
from gridlapse.plans import builds, incremental
from gridlapse.plans.datasets import Datasets
from gridlapse.plans.ingest import ingest
from gridlapse.plans.publish import publish
from gridlapse.plans.rebuild import rebuild
from gridlapse.plans.report_pack import write_report_pack
from gridlapse.plans.restate import RestatedWeather
from gridlapse.queries import (
    analysis,
    audits,
    hazards,
    models,
    outages,
    stations,
    storms,
    weather,
)
from gridlapse.runtime import session_builder
from gridlapse.sources import raw
from gridlapse.sources.export import read_export
from gridlapse.sources.inputs import RawFolder, TableFolder
from gridlapse.sources.store import StoredTable
from gridlapse.streaming import daily
from gridlapse.streaming.episodes import live_episodes
from gridlapse.streaming.runner import read_parquet_stream
from gridlapse.streaming.storm_matches import live_storm_matches

QUERIES = {
    name: function
    for module in (
        outages,
        stations,
        weather,
        storms,
        analysis,
        hazards,
        audits,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_TABLE_BUILDERS = {
    "panel": builds.build_outage_panel,
    "active-stations": builds.build_active_stations,
    "boundary-map": builds.build_boundary_map,
    "station-map": builds.build_station_map,
    "weather": builds.build_weather,
    "storms": builds.build_storms,
    "features": builds.build_features,
}
_MERGE_TARGETS = ("outages", "weather", "storm-events", "station-map")
_STREAM_TARGETS = (
    "outages",
    "alerts",
    "episodes",
    "weather",
    "storms",
    "storm-matches",
)
_MAX_DISPLAY_ROWS = 60


def _state(text: str) -> State:
    states_by_postal = {state.postal: state for state in TEXAS_AND_NEIGHBORS}
    if text in states_by_postal:
        return states_by_postal[text]
    if text.count(":") != 2:
        raise ArgumentTypeError(
            f"expected one of {list(states_by_postal)} or NAME:POSTAL:FIPS"
        )
    return State(*text.split(":"))


def _years(text: str) -> range:
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise ArgumentTypeError("the first year lies after the last")
    return years


def _growth(text: str) -> dict[str, dict[int, float]]:
    return {
        state: {int(year): float(factor) for year, factor in factors_by_year.items()}
        for state, factors_by_year in json.loads(text).items()
    }


def _study_from_args(args: Namespace) -> Study:
    return Study(
        args.state,
        args.years,
        tuple(args.elements),
        args.growth,
        args.significant_share,
    )


def _read_station_map(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read a station map from a stored table or a CSV with a header, if `path` is given."""
    if path is None:
        return None
    table = StoredTable(spark, path)
    return table.read() if table.exists() else raw.read_station_mapping(spark, path)


def _load_datasets(spark: SparkSession, args: Namespace) -> Datasets:
    inputs = TableFolder(spark, args.input)
    if args.raw:
        inputs = RawFolder(spark, args.input, *args.subfolders, args.multiline)
    station_maps = (
        _read_station_map(spark, vars(args).get(name))
        for name in ("primary_map", "station_map")
    )
    return Datasets(inputs, _study_from_args(args), *station_maps)


def _partitioning_from_args(args: Namespace) -> incremental.Filing:
    return incremental.Filing(args.table_days, args.log_days)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """List the source files that are current, pending or missing upstream."""
    manifest = raw.read_manifest(spark, args.manifest)
    landed_files = raw.list_landed_files(spark, args.landing)
    _show(
        builds.check_source_files(manifest, landed_files, args.years).table.orderBy(
            "name"
        )
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Convert raw files to Parquet inputs and report record counts for each yearly file."""
    ingest(_load_datasets(spark, args), args.output)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build and write one processed table."""
    _TABLE_BUILDERS[args.table](_load_datasets(spark, args), args.output)


def _multi_state(spark: SparkSession, args: Namespace) -> None:
    """Build and write the outage panel for multiple states."""
    builds.build_multi_state_panel(
        _load_datasets(spark, args), args.states, args.output
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build all four processed tables, resuming any interrupted run."""
    _show(rebuild(_load_datasets(spark, args), args.output, args.stop_after))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the four processed tables as plain Parquet to OUTPUT/<table>."""
    _show(
        publish(_load_datasets(spark, args), args.output).orderBy(
            "table_name", "period"
        )
    )


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Write county weather using a station map, or restate it using a corrected map."""
    datasets = _load_datasets(spark, args)
    RestatedWeather(datasets, args.output).apply(datasets.weather_map)


def _report_pack(spark: SparkSession, args: Namespace) -> None:
    """Write the standard reports for a panel and show the summary metrics."""
    if args.csv:
        exported_df = read_export(
            spark, args.panel, schemas.to_ddl(schemas.OUTAGE_PANEL)
        )
        panel_df = builds.write_table(exported_df, args.output, builds.OUTAGE_PANEL)
    else:
        panel_df = StoredTable(spark, args.panel).read()
    _show(write_report_pack(panel_df, args.output, _study_from_args(args)))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run predefined reports, audits or models on Parquet inputs and write the results."""
    for name in args.names:
        query = QUERIES[name]
        kwargs = (
            {"study": _study_from_args(args)}
            if "study" in inspect.signature(query).parameters
            else {}
        )
        _show(builds.write_table(query(spark, args.input, **kwargs), args.output, name))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the yearly files for --years into a stored table, skipping files already merged."""
    datasets = _load_datasets(spark, args)
    path = args.output
    study = datasets.study
    match args.table:
        case "outages":
            job = incremental.DailyOutages(spark, path, study)
            incremental.merge_by_year(
                job.merge, datasets.source("outage_readings"), study.years
            )
        case "weather":
            job = incremental.CountyWeather(
                spark, path, datasets.weather_map, study, _partitioning_from_args(args)
            )
            incremental.merge_by_year(
                job.merge, datasets.source("weather_obs"), study.years
            )
        case "station-map":
            job = incremental.StationMap(datasets, path)
            incremental.merge_by_year(
                job.merge, datasets.source("weather_obs"), study.years
            )
        case "storm-events":
            incremental.CurrentStormEvents(spark, path, study).merge(
                datasets.source("storm_events")
            )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table from Parquet files arriving in INBOX/<input table>."""
    datasets = _load_datasets(spark, args)
    sink_args = args.output, datasets.study, _partitioning_from_args(args)
    readings = "outage_readings"
    observations = "weather_obs"
    events = "storm_events"

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(
            spark, f"{args.inbox}/{table}", table, args.files_per_batch
        )

    match args.table:
        case "outages":
            job = daily.live_outage_days(read_stream(readings), *sink_args)
        case "alerts":
            job = daily.live_alerts(
                read_stream(readings), datasets.source("county_customers"), *sink_args
            )
        case "episodes":
            job = live_episodes(read_stream(readings), *sink_args)
        case "weather":
            job = daily.live_weather(
                read_stream(observations), datasets.weather_map, *sink_args
            )
        case "storms":
            job = daily.live_storm_days(
                read_stream(events), datasets.source("zone_crosswalk"), *sink_args
            )
        case "storm-matches":
            crosswalk_df = datasets.source("zone_crosswalk")
            job = live_storm_matches(
                read_stream(events), read_stream(readings), crosswalk_df, *sink_args
            )
    if args.every:
        job.start(args.state_partitions, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.state_partitions)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a stored table to OUTPUT as sorted CSV part files."""
    builds.export_csv(StoredTable(spark, args.table).read(), args.output)


def _folders(spark: SparkSession, args: Namespace) -> None:
    """Print the active or superseded folders of a stored table."""
    table = StoredTable(spark, args.table)
    print(
        *(table.superseded_folders() if args.superseded else table.folders()), sep="\n"
    )


def _folder_options(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="the folder of inputs")
    parser.add_argument("--output", required=True, help="where the result is stored")


def _year_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--years", type=_years, default=DEFAULT_STUDY.years, metavar="FIRST-LAST"
    )


def _study_options(parser: ArgumentParser) -> None:
    _year_options(parser)
    add, defaults = parser.add_argument, DEFAULT_STUDY
    add(
        "--state",
        type=_state,
        default=defaults.state,
        help="such as TX, or Kansas:KS:20",
    )
    add(
        "--elements",
        nargs="+",
        default=defaults.elements,
        help="weather elements to keep",
    )
    add(
        "--growth",
        type=_growth,
        default=defaults.growth_factors,
        help='{"Texas": {"2014": 0.89}}',
    )
    add(
        "--significant-share",
        type=float,
        default=defaults.significant_share,
        metavar="FRACTION",
    )


def _add_raw_input_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--subfolders",
        nargs=3,
        default=("outages", "weather", "storms"),
        metavar="NAME",
    )
    add(
        "--multiline",
        action="store_true",
        help="outage and weather fields may hold line breaks",
    )


def _job_options(parser: ArgumentParser) -> None:
    _folder_options(parser)
    _study_options(parser)
    _add_raw_input_options(parser)
    parser.add_argument(
        "--raw", action="store_true", help="the input is raw files, not Parquet"
    )
    parser.add_argument(
        "--primary-map", help="a CSV of geocoded stations, in place of polygons"
    )


def _stored_map_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--station-map", help="a stored or CSV station map to place the weather by"
    )


def _add_partitioning_options(
    parser: ArgumentParser, defaults: incremental.Filing
) -> None:
    add = parser.add_argument
    add(
        "--table-days",
        type=int,
        default=defaults.table_days,
        help="days per period of the table",
    )
    add(
        "--log-days",
        type=int,
        default=defaults.log_days,
        help="days per period of its log",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("gridlapse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *option_sets: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    sync_parser = add_command("sync", _sync, _year_options)
    sync_parser.add_argument(
        "--manifest", required=True, help="the publisher's file list, a JSON array"
    )
    sync_parser.add_argument(
        "--landing", required=True, help="the folder that files are fetched into"
    )

    add_command("ingest", _ingest, _job_options).set_defaults(raw=True)

    build_parser = add_command("build", _build, _job_options, _stored_map_option)
    build_parser.add_argument("table", choices=_TABLE_BUILDERS)

    multi_state_parser = add_command("multi-state", _multi_state, _job_options)
    multi_state_parser.add_argument("states", nargs="+", type=_state)

    rebuild_parser = add_command("rebuild", _rebuild, _job_options)
    rebuild_parser.add_argument("--stop-after", metavar="TABLE")

    add_command("publish", _publish, _job_options)
    add_command("restate-weather", _restate, _job_options, _stored_map_option)

    report_parser = add_command("report-pack", _report_pack, _study_options)
    report_parser.add_argument("--panel", required=True, help="a stored panel")
    report_parser.add_argument(
        "--csv", action="store_true", help="the panel is a CSV file or folder"
    )
    report_parser.add_argument("--output", required=True)

    query_parser = add_command("query", _query, _folder_options, _study_options)
    query_parser.add_argument(
        "names", nargs="+", choices=QUERIES, metavar="NAME", help="%(choices)s"
    )

    merge_parser = add_command("merge", _merge, _job_options, _stored_map_option)
    merge_parser.add_argument("table", choices=_MERGE_TARGETS)
    _add_partitioning_options(merge_parser, incremental.YEARLY)

    stream_parser = add_command("stream", _stream, _job_options, _stored_map_option)
    stream_parser.add_argument("table", choices=_STREAM_TARGETS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument(
        "--every", help='keep running, such as "15 minutes"; else just catch up'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--state-partitions", type=int, help="default: the shuffle partitions"
    )
    _add_partitioning_options(stream_parser, incremental.WEEKLY)

    export_parser = add_command("export", _export)
    export_parser.add_argument("--table", required=True)
    export_parser.add_argument("--output", required=True)

    folders_parser = add_command("folders", _folders)
    folders_parser.add_argument("--table", required=True)
    folders_parser.add_argument("--superseded", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the session configured by `spark-submit`, or in a local session."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridlapse").setLevel(logging.INFO)
    args.run(session_builder().getOrCreate(), args)
