"""Pairwise outage co-occurrence and correlation between counties.

A self-join on slot would produce one row per county pair per slot. Instead, each time block is
pivoted to a slot-by-county matrix whose Gram matrix gives the partial sums for all pairs at once.
Block size is bounded by the number of slots and counties, regardless of the number of readings.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt, struct, try_divide, when, year

from gridlapse.config import POLL_HOURS, POLLS_PER_DAY
from gridlapse.functions.numbers import snap_to_zero
from gridlapse.functions.times import in_years, slot_start
from gridlapse.runtime import materialize

_BLOCK_SLOTS = 32 * POLLS_PER_DAY
_PAIR_SUMS_SCHEMA = (
    "fips_a string, fips_b string, slots bigint, products double, "
    "total double, lowest double, highest double"
)


def compute_county_correlations(
    levels: DataFrame, years: range, block_slots: int = _BLOCK_SLOTS
) -> DataFrame:
    """Compute `shared_hours`, `overlap` and `correlation` for county pairs with concurrent outages.

    Each county's series is its `compute_slot_levels` output, zero-filled over all slots in `years`.
    `overlap` is the Jaccard index of the two counties' outage slots.
    """
    n_slots = (
        date(years[-1], 12, 31) - date(years[0] - 1, 12, 31)
    ).days * POLLS_PER_DAY

    def compute_pair_sums(block: pa.Table) -> pa.Table:
        """Compute partial sums for co-occurring pairs. Self-pairs hold per-county statistics."""
        codes = block["fips_code"].combine_chunks().dictionary_encode()
        series = np.zeros((block_slots, len(codes.dictionary)))
        series[block["slot"].to_numpy() % block_slots, codes.indices] = block[
            "level"
        ].to_numpy()
        outage_mask = np.sign(series)
        cooccurrence = outage_mask.T @ outage_mask
        fips_codes = codes.dictionary.to_numpy(zero_copy_only=False)
        a, b = np.nonzero(cooccurrence * (fips_codes[:, None] <= fips_codes))
        county_stats = (
            series.sum(0),
            series.min(0, where=series > 0, initial=np.inf),
            series.max(0),
        )
        sums = [
            cooccurrence[a, b].astype(np.int64),
            (series.T @ series)[a, b],
            *(stat[a] for stat in county_stats),
        ]
        columns = [column.split()[0] for column in _PAIR_SUMS_SCHEMA.split(", ")]
        return pa.table(
            [codes.dictionary.take(a), codes.dictionary.take(b), *sums], names=columns
        )

    pairs = materialize(
        levels.where(in_years(year(slot_start(col("slot"))), years))
        .withColumn("block", floor(col("slot") / block_slots))
        .groupBy("block")
        .applyInArrow(compute_pair_sums, _PAIR_SUMS_SCHEMA)
        .groupBy("fips_a", "fips_b")
        .agg(
            *[F.sum(name).alias(name) for name in ("slots", "products", "total")],
            (F.min("lowest") < F.max("highest")).alias("varies"),
        )
    )
    slots = col("slots")
    products = col("products")
    total = col("total")
    centered_norm = when(
        col("varies") | (slots < n_slots), sqrt(products - total * total / n_slots)
    )
    is_self_pair = col("fips_a") == col("fips_b")
    counties = pairs.where(is_self_pair).select(
        "fips_a", struct(slots, total, centered_norm.alias("spread"))
    )
    covariation = products - col("a.total") * col("b.total") / n_slots
    correlation = try_divide(covariation, col("a.spread") * col("b.spread"))
    return (
        pairs.where(~is_self_pair)
        .join(counties.toDF("fips_a", "a"), "fips_a")
        .join(counties.toDF("fips_b", "b"), "fips_b")
        .select(
            "fips_a",
            "fips_b",
            (slots * POLL_HOURS).alias("shared_hours"),
            (slots / (col("a.slots") + col("b.slots") - slots)).alias("overlap"),
            snap_to_zero(correlation).alias("correlation"),
        )
    )
