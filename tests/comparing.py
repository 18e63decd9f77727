"""Helpers for comparing results regardless of row order, with a tolerance on doubles only."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return list(zip(*[column.to_pylist() for column in run_sql(data_dir, sql).columns]))


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_columns = {
        f.name: table[f.name] for f in table.schema if f.type != pa.float64()
    }
    double_columns = [name for name in table.column_names if name not in exact_columns]
    sort_keys = pa.table(
        exact_columns
        | {name: table[name].cast(pa.float32(), safe=False) for name in double_columns}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            actual_col, expected_col = (
                side.to_numpy(zero_copy_only=False)
                for side in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"
