"""File names and naming patterns used by the data publishers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

# Yearly outage files, in order of preference. Some years were published under the misspelt name.
OUTAGE_FILES = ("eaglei_outages_{year}.csv", "eaglei_otuages_{year}.csv")
CUSTOMERS_FILE = "MCC.csv"
COVERAGE_FILE = "coverage_history.csv"
QUALITY_INDEX_FILE = "DQI.csv"
WEATHER_FILE = "{year}.csv"
CATALOG_FILE = "ghcnd-stations.txt"
CENTROIDS_FILE = "us_county_latlng.csv"
CROSSWALK_FILE = "zone_county_mapping.dbx"

# Storm detail file names contain the data year followed by the revision date.
_STORM_FILE_PREFIX = "StormEvents_details-ftp_v1.0_d"
STORM_FILE_PATTERN = re.escape(_STORM_FILE_PREFIX) + r"([0-9]{4})_c(?s:.*)\.csv"


def storm_file_year(file_name: Column) -> Column:
    """Extract the data year from a storm file name, or null if it does not match the pattern."""
    year = substring(file_name, len(_STORM_FILE_PREFIX) + 1, 4).try_cast("int")
    return when(file_name.rlike(rf"\A{STORM_FILE_PATTERN}\z"), year)


def expected_outage_files(years: range) -> list[str]:
    """List the files to download from the outage publisher for `years`."""
    yearly_files = [OUTAGE_FILES[0].format(year=year) for year in years]
    return [*yearly_files, CUSTOMERS_FILE, COVERAGE_FILE, QUALITY_INDEX_FILE]
