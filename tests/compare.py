"""Helpers for order-insensitive result comparison and running reference queries in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from dockhop.queries.sql import build_statement
from dockhop.sources.tables import SCHEMAS


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables from ``data_dir`` loaded.

    Tables are loaded rather than scanned in place because DuckDB prunes filters using Parquet
    statistics, which exclude NaN.
    """
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.from_arrow(pq.read_table(path)).create(name)
    return connection


def run_reference_query(name: str, data_dir) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_statement(name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_nested(actual_column.type):
            assert actual_column.to_pylist() == expected_column.to_pylist(), name
            continue
        assert actual_column.type == expected_column.type, name
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_column.equals(expected_column), name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free DataFrame and return the number of rows output by its file scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
