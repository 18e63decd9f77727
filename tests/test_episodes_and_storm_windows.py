"""Compare the block-based time series operators with brute-force implementations."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from gridlapse.operators.episodes import find_episodes, compute_slot_levels
from gridlapse.operators.storm_windows import outage_matches, outage_response
from tests.sample_tables import create_df

START = datetime(2020, 12, 30)
POLL_INTERVAL = timedelta(minutes=15)
HOUR = timedelta(hours=1)
TIMESTAMP_TYPE = "timestamp_ntz"


def _create_readings_df(spark, rows):
    return create_df(
        spark,
        rows,
        fips_code="string",
        run_start_time=TIMESTAMP_TYPE,
        customers_out="bigint",
    )


@pytest.mark.parametrize("block_slots", [1, 5, 3072])
def test_episodes_match_brute_force_across_block_sizes(spark, block_slots):
    rng = random.Random(1)
    readings = [
        (rng.choice("ab"), rng.randrange(300), rng.randint(-1, 4)) for _ in range(1500)
    ]
    expected = []
    for fips_code in "ab":
        county_readings = [
            reading[1:] for reading in readings if reading[0] == fips_code
        ]
        levels = [
            max((n for s, n in county_readings if s == slot), default=0)
            for slot in range(300)
        ]
        for is_outage, run in groupby(range(300), lambda slot: levels[slot] > 0):
            if is_outage:
                slots = list(run)
                peak_slot = max(slots, key=levels.__getitem__)
                span = (
                    START + slots[0] * POLL_INTERVAL,
                    START + (slots[-1] + 1) * POLL_INTERVAL,
                    len(slots) / 4,
                )
                customer_hours = sum(levels[slot] for slot in slots) / 4
                expected.append(
                    (
                        fips_code,
                        *span,
                        levels[peak_slot],
                        START + peak_slot * POLL_INTERVAL,
                        customer_hours,
                    )
                )

    rows = [
        (fips_code, START + (slot + rng.choice([0, 0.99])) * POLL_INTERVAL, n)
        for fips_code, slot, n in readings
    ]
    episodes_df = find_episodes(
        compute_slot_levels(_create_readings_df(spark, rows)), block_slots
    )
    assert sorted(episodes_df.collect()) == expected


@pytest.mark.parametrize("before, after", [(6, 24), (2, 3)])
def test_storm_windows_match_brute_force(spark, before, after):
    rng = random.Random(2)
    jitter_offsets = [timedelta(microseconds=n) for n in (-1, 0, 0, 1)]

    def generate_timestamp():
        return START + rng.randrange(200) * HOUR + rng.choice(jitter_offsets)

    readings = [
        (rng.choice("ab"), generate_timestamp(), rng.randint(-1, 5)) for _ in range(200)
    ]
    storms = [(i, rng.choice("abc"), generate_timestamp()) for i in range(300)]

    def get_outages_in_window(fips_code, start, end):
        return sorted(
            (t, n)
            for c, t, n in readings
            if c == fips_code and start <= t < end and n > 0
        )

    expected_responses, expected_matches = [], []
    for storm in storms:
        _, fips_code, begin_time = storm
        outages_before = get_outages_in_window(
            fips_code, begin_time - before * HOUR, begin_time
        )
        outages_after = get_outages_in_window(
            fips_code, begin_time, begin_time + after * HOUR
        )
        peak_time, peak = max(
            outages_after, key=lambda reading: reading[1], default=(None, 0)
        )
        expected_responses.append(
            (*storm, max((n for _, n in outages_before), default=0), peak, peak_time)
        )
        if outages_after:
            expected_matches.append((*storm, outages_after[0][0], peak))

    storms_df = create_df(
        spark,
        storms * 2,
        event_id="bigint",
        fips_code="string",
        begin_time=TIMESTAMP_TYPE,
    )
    readings_df = _create_readings_df(spark, readings * 2)
    assert (
        sorted(outage_response(storms_df, readings_df, before, after).collect())
        == expected_responses
    )
    assert (
        sorted(outage_matches(storms_df, readings_df, after).collect())
        == expected_matches
    )
