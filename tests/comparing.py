"""Helpers for comparing Spark results with DuckDB results or literal expected rows."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        matches = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(left.type):
            matches &= np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-12, equal_nan=True
            )
        else:
            matches &= pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)[:2]
        assert matches.all(), (
            name,
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Like ``assert_same_rows``, with expected rows given as tuples in ``actual``'s column order."""
    table = actual.toArrow()
    records = [dict(zip(table.schema.names, row, strict=True)) for row in expected]
    assert_same_rows(table, pa.Table.from_pylist(records, table.schema))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the float columns at reduced precision."""
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_keys = [
        pc.add(column, math.pi).cast(pa.float32())
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + rounded_keys)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.schema.names])
    )
