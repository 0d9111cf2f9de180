"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from carelake import definitions
from carelake.sources.data_folder import SCHEMAS, table_path

_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyConnection:
    """Execute a SQL statement in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.execute(sql)


def assert_matches_reference_sql(
    result: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Assert that `result` has the same schema and rows as the named reference SQL query."""
    reference = run_sql(data_dir, definitions.render_sql(name))
    expected_dtypes = [
        (column, _DUCKDB_TO_SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower()))
        for column, duckdb_type, *_ in reference.description
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result, reference.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    def normalize(value: object) -> tuple:
        if isinstance(value, float):
            value = math.inf if math.isnan(value) else float(f"{value:.8g}")
        return (value is None, value)

    return tuple(map(normalize, row))
