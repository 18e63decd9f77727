"""DataFrame helpers shared by the operators and reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

BROADCAST_ROW_LIMIT = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def for_each_key(df: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Return the rows of `df` for each listed `key` value, with a null row for unmatched keys."""
    keys_df = df.sparkSession.tvf.explode(lit(list(values))).toDF(key)
    return keys_df.join(df, key, "left")


def aggregate_as_rows(df: DataFrame, rows: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Aggregate `df` in a single pass, returning one row per mapping of named aggregates."""
    structs = [
        struct(*[value.alias(name) for name, value in row.items()]) for row in rows
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether `df` is within the broadcast row limit. Assumes a few small columns."""
    return df.count() <= BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small, to avoid a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows in `order`, per group if `by` is given, with a 1-based `rank`.

    Each task keeps only its local top `k` rows per group before the shuffle.
    """
    candidates = df if by else df.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def sample_rows(df: DataFrame, key: Sequence[str], size: int, seed: int) -> DataFrame:
    """Return a uniform sample of `size` rows, determined only by `seed` and the unique `key`."""
    return df.orderBy(xxhash64(lit(seed), *key), *key).limit(size)
