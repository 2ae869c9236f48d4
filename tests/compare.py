"""Comparing query results with expected rows and with DuckDB, in any row order."""

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.registry import Query
from tillroll.sql_files import equivalent_sql


def collect_rows(frame: DataFrame) -> list[tuple]:
    """The rows of a small frame as plain tuples."""
    return [tuple(row) for row in frame.collect()]


def collect_values(frame: DataFrame, value: Column | str) -> list:
    """One value for each row of a small frame, in row order."""
    return [found for (found,) in frame.select(value).collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """The same rows, as often each, allowing floats the error of another order of summing."""
    found = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    wanted = sorted(expected, key=_sort_key)
    for found_row, wanted_row in zip(found, wanted):
        assert _same(found_row, wanted_row), f"found {found_row}, expected {wanted_row}"
    assert len(found) == len(wanted), f"found {len(found)} rows, expected {len(wanted)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-process database with a view for every table of a data folder."""
    database = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        database.read_parquet(str(files)).create_view(table.stem)
    return database


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """The rows of ``sql`` over the tables of a data folder."""
    with connect_duckdb(data_dir) as database:
        return database.sql(sql).fetchall()


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str | Path) -> None:
    """The frame has the column names, types and rows of ``sql`` over the data folder."""
    with connect_duckdb(data_dir) as database:
        expected = database.sql(sql).to_arrow_table()
    schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert frame.schema.simpleString() == schema, f"expected {schema}"
    assert_rows_equal(frame, zip(*[column.to_pylist() for column in expected.columns]))


def assert_all_match_sql(
    spark: SparkSession, queries: Iterable[Query], data_dir: str
) -> None:
    """Each query matches the SQL beside it. Several run at once, and all failures are reported."""

    def failure_of(query: Query) -> Exception | None:
        try:
            assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)
        except Exception as error:
            error.add_note(f"in query {query.__name__}")
            return error
        return None

    with ThreadPoolExecutor(max_workers=6) as pool:
        failures = [error for error in pool.map(failure_of, queries) if error]
    if failures:
        raise ExceptionGroup("queries differ from their SQL", failures)


def _same(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_same, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted


def _sort_key(row: Sequence) -> tuple:
    """Exact values first, so that tiny float differences cannot pair up different rows."""
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    floats = [f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row]
    return exact, floats
