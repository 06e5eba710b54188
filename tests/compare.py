"""Helpers for order-insensitive result comparison, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.queries.sql import build_statement


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(source)).create_view(table_path.stem)
    return connection


def fetch_sql_rows(
    data_dir: str | Path, name: str, select: str = "SELECT * FROM t"
) -> list[tuple]:
    """Run ``select`` with the SQL statement ``name`` as the CTE ``t`` and return the rows."""
    query = f"WITH t AS ({build_statement(name)}) {select}"
    return collect_rows(connect_duckdb(data_dir).sql(query).to_arrow_table())


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if isinstance(value, Mapping):
        return tuple(map(_lists_to_tuples, value.values()))
    return (
        tuple(map(_lists_to_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _column_to_list(column: pa.ChunkedArray) -> list:
    is_timestamp = pa.types.is_timestamp(column.type)
    return (
        column.to_numpy().astype("datetime64[us]").tolist()
        if is_timestamp
        else column.to_pylist()
    )


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC and lists to tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*map(_column_to_list, result.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        # The arbitrary offset keeps short decimals, which are common, away from a rounding boundary.
        return non_floats, [
            round(value + 1.234e-8, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(_lists_to_tuples, result), key=sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows(actual: Any, expected: Any) -> None:
    """Assert that two results contain the same rows, ignoring order."""
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(
            left, right
        ), f"found {left!r} where {right!r} was expected"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the columns, types and rows of the SQL statement ``name``."""
    expected = connect_duckdb(data_dir).sql(build_statement(name)).to_arrow_table()
    assert expected.num_rows > 0, "an empty result proves nothing"
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(actual, expected)
