"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at each reference, even once per element inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array of integers from 0 to `count` - 1; empty if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids; sorts by id, nulls last."""
    return F.struct(
        col("doc_id").isNull().alias("unnumbered"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` to `df` as columns, replacing any with the same names.

    The struct is evaluated once per row, regardless of downstream projections or filters.
    """
    field_names = df.select(struct).schema[0].dataType.names
    temp_column = get_unused_column_name(df)
    struct_df = df.withColumn(temp_column, explode(array(struct)))
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns), default=0))
