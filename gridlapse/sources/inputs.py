"""A common interface for reading inputs from either Parquet tables or raw files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from gridlapse import schemas
from gridlapse.sources import file_names, raw


class Inputs(Protocol):
    """A source of the tables declared in `schemas.INPUTS`."""

    spark: SparkSession
    path: str

    def read(
        self, table_name: str, years: range, where: Column | bool = True
    ) -> DataFrame:
        """Read a table filtered by `where`, covering at least the yearly files for `years`."""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<folder>/<table_name>.parquet` (a file or a directory) with its declared schema."""
    schema = schemas.INPUTS[table_name]
    df = spark.read.schema(schemas.to_ddl(schema)).parquet(
        f"{folder}/{table_name}.parquet"
    )
    return df if df.columns == list(schema) else df.select(*schema)


@dataclass(frozen=True)
class TableFolder:
    """A directory with one Parquet table per input."""

    spark: SparkSession
    path: str

    def read(
        self, table_name: str, years: range, where: Column | bool = True
    ) -> DataFrame:
        return read_table(self.spark, self.path, table_name).where(lit(where))


@dataclass(frozen=True)
class RawFolder:
    """A directory of raw files, with one subdirectory per publisher.

    The centroids file and the `county_polygons` Parquet table are at the root. Set `multiline` if
    outage or weather fields may contain line breaks; this makes those files non-splittable.
    """

    spark: SparkSession
    path: str
    outages: str = "outages"
    weather: str = "weather"
    storms: str = "storms"
    multiline: bool = False

    def read(
        self, table_name: str, years: range, where: Column | bool = True
    ) -> DataFrame:
        if table_name != "weather_obs":
            return self._read_whole(table_name, years).where(lit(where))
        folder = f"{self.path}/{self.weather}"
        return raw.read_weather_obs(self.spark, folder, years, self.multiline, where)

    def records(self, table_name: str, years: range) -> DataFrame:
        """Read a table's yearly files with a `file_name` column, plus `time_text` for outages."""
        if table_name == "outage_readings":
            folder = f"{self.path}/{self.outages}"
            return raw.read_outage_records(self.spark, folder, years, self.multiline)
        weather_file = format_string(
            file_names.WEATHER_FILE.format(year="%d"), "file_year"
        )
        file_name = weather_file if table_name == "weather_obs" else col("source_file")
        return self.read(table_name, years).withColumn("file_name", file_name)

    def _read_whole(self, table_name: str, years: range) -> DataFrame:
        spark = self.spark
        outages_dir, weather_dir, storms_dir = (
            f"{self.path}/{name}" for name in (self.outages, self.weather, self.storms)
        )
        match table_name:
            case "outage_readings":
                return raw.read_outage_readings(
                    spark, outages_dir, years, self.multiline
                )
            case "county_customers":
                return raw.read_lookup(
                    spark, f"{outages_dir}/{file_names.CUSTOMERS_FILE}", table_name
                )
            case "coverage_history":
                return raw.read_lookup(
                    spark, f"{outages_dir}/{file_names.COVERAGE_FILE}", table_name
                )
            case "station_catalog":
                return raw.read_station_catalog(
                    spark, f"{weather_dir}/{file_names.CATALOG_FILE}"
                )
            case "storm_events":
                return raw.read_storm_events(spark, storms_dir, years)
            case "zone_crosswalk":
                return raw.read_zone_crosswalk(
                    spark, f"{storms_dir}/{file_names.CROSSWALK_FILE}"
                )
            case "county_centroids":
                return raw.read_lookup(
                    spark, f"{self.path}/{file_names.CENTROIDS_FILE}", table_name
                )
            case _:
                return read_table(spark, self.path, table_name)
