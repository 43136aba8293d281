"""Helpers for comparing Spark results with DuckDB results on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from careledger.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows as tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _row_sort_key(row: tuple) -> tuple:
    return repr([v for v in row if not isinstance(v, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result, including row order if ``ordered``."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_row_sort_key)
        expected_rows = sorted(expected_rows, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{data_dir}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{data_dir}: {len(actual_rows)} rows != {len(expected_rows)} rows"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
