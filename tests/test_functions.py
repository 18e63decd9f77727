from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from itertools import product

import pytest
from pyspark.sql.functions import col

from gridlapse.functions import codes, numbers, times
from gridlapse.sources.file_names import storm_file_year
from tests.sample_tables import create_df

# The malformed strings in this file are synthetic test data.


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, setting):
    setting("spark.sql.ansi.enabled", request.param)

    def assert_evaluates_to(expression, cases, input_type="string"):
        input_df = create_df(spark, [(value,) for value in cases], x=input_type)
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_evaluates_to


def test_pad_code_pads_without_truncating(check):
    cases = {
        "5001": "05001",
        "48001": "48001",
        "480011": "480011",
        " 1": "000 1",
        None: None,
    }
    check(codes.pad_code("x"), cases)


def test_parse_count_truncates_without_precision_loss(check):
    valid = {
        " 9 ": 9,
        "+4": 4,
        "-3.7": -3,
        ".5": 0,
        "5.": 5,
        "1.1e1": 11,
        "0." + "9" * 20: 0,
    }
    boundary = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        f"{2**53 + 1}.9": 2**53 + 1,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "7d",
        "1,204",
        "\t5",
        "5\n",
        "٣",
        "1e19",
        "1e400",
        str(2**63),
    ]
    check(numbers.parse_count(col("x")), valid | boundary | dict.fromkeys(invalid))


def test_parse_count_matches_python_decimal_on_short_strings(check):
    def parse_with_decimal(text):
        try:
            return int(Decimal(text))
        except InvalidOperation:
            return None

    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in product("01.e+- ", repeat=length)
    ]
    check(
        numbers.parse_count(col("x")),
        {text: parse_with_decimal(text) for text in inputs},
    )


def test_parse_dollars(check):
    valid = {"2.50K": 2500.0, " 1.5M ": 1.5e6, "1B": 1e9, "750": 750.0, "-1e1K": -1e4}
    invalid = [None, "", "K", "5k", "$20K", "1,500", "1KK", "2 K", "1e305B", "Infinity"]
    dollars = numbers.finite_or_zero(numbers.parse_dollars(col("x")))
    check(dollars, valid | dict.fromkeys(invalid, 0.0))


def test_round_half_even_uses_double_precision(check):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01}
    check(numbers.round_half_even(col("x"), 2), cases, "double")


def test_parse_storm_time(check):
    valid = {
        "15-FEB-21 06:00:00": datetime(2021, 2, 15, 6),
        "14-mar-21 2:30:5": datetime(2021, 3, 14, 2, 30, 5),
        "1-Jan-69 00:00:00": datetime(1969, 1, 1),
        "29-FEB-68 23:59:59": datetime(2068, 2, 29, 23, 59, 59),
    }
    out_of_range = [
        "31-FEB-21 6:00:00",
        "04-JUN-21 24:00:00",
        "04-JUN-21 23:59:60",
        "0-JUN-21 1:1:1",
    ]
    malformed = [
        None,
        "04-JAN-21",
        " 15-FEB-21 06:00:00",
        "15-XYZ-21 06:00:00",
        "15-FEB-2021 06:00:00",
    ]
    check(
        times.parse_storm_time(col("x")),
        valid | dict.fromkeys(out_of_range + malformed),
    )


def test_parse_compact_date(check):
    invalid = [None, "20190231", "201605", "2017-06-04", "20140106 ", "00000101"]
    valid = {"20200229": date(2020, 2, 29)}
    check(times.parse_compact_date(col("x")), valid | dict.fromkeys(invalid))


def test_parse_year(check):
    valid = {"2018": 2018, "2019-06-30": 2019, "1/1/99": 2099, "12/31/1999": 1999}
    invalid = ["2/30/20", "2018-13-01", "2018-1-1", " 2018", "18", "1/1/018"]
    check(times.parse_year(col("x")), valid | dict.fromkeys(invalid))


def test_storm_file_year(check):
    name = "StormEvents_details-ftp_v1.0_d2021_c20220426.csv"
    invalid = [
        f"old_{name}",
        f"{name}.gz",
        name.replace(".0", "_0"),
        name.replace("2021", "raft"),
    ]
    check(storm_file_year(col("x")), {name: 2021} | dict.fromkeys(invalid))


def test_slots_round_down_before_epoch_and_in_dst_gap(check):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): datetime(1969, 12, 31, 23, 45),
        datetime(2021, 3, 14, 2, 44): datetime(2021, 3, 14, 2, 30),
    }
    check(times.slot_start(times.slot_number("x")), cases, "timestamp_ntz")
    check(
        times.from_micros(times.to_micros("x")),
        {ts: ts for ts in cases},
        "timestamp_ntz",
    )
