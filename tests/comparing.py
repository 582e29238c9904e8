"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb

from policyrisk.queries.sql import load_statement

TABLES = ("policy_transactions", "transaction_feed", "extract_records", "score_log")
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "VARCHAR[]": "array<string>"}


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its Spark-style dtypes and rows."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            # Use a table rather than a view: Parquet statistics omit NaN and would mislead DuckDB.
            connection.sql(f"CREATE TABLE {table} AS FROM read_parquet('{files}')")
    result = connection.sql(sql)
    types = [SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types]
    return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_rows(data_dir, query_name):
    """Run the named SQL query and return its rows as dictionaries."""
    dtypes, rows = run_sql(data_dir, load_statement(query_name))
    return [dict(zip((column for column, _ in dtypes), row)) for row in rows]


def assert_matches_sql(df, data_dir, query_name):
    """Assert that the DataFrame matches the named query's columns, types and rows, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(data_dir, load_statement(query_name))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{tuple(actual_row)} != {tuple(expected_row)}"


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
