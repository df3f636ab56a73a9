"""Helpers for comparing Spark results with reference SQL and expected tables."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the warehouse directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the warehouse directory and return an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _is_approximate(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return (values.flatten() if pa.types.is_list(values.type) else values).to_numpy(
        zero_copy_only=False
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        (f for f in actual.schema if not pa.types.is_list(f.type)),
        key=lambda f: _is_approximate(f.type),
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if _is_approximate(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                _numbers(actual_col),
                _numbers(expected_col),
                rtol=1e-12,
                atol=tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def to_pandas_by_member(df: DataFrame) -> pd.DataFrame:
    """Convert a small DataFrame to pandas, indexed and sorted by member_id."""
    return df.toArrow().to_pandas().set_index("member_id").sort_index()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on `df`, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def broadcast_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns broadcast in the physical plan."""
    inputs = re.findall(r"BroadcastExchange\nInput (.*)", physical_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))
