"""Helpers for comparing results regardless of row order and running the queries' SQL in DuckDB."""

import math
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.queries import sql
from tallyhouse.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or ["*"])).collect()), key=_sort_key
    )


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> list[dict]:
    relation = _get_connection(data_dir).sql(query)
    return [
        dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
    ]


def run_named_query(data_dir: str, name: str) -> list[dict]:
    """Run the library's SQL statement with the given name and return its rows."""
    return run_sql(data_dir, sql.build_statement(name))


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal as multisets, with the same columns in the same order and a small float tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


@cache
def _get_connection(data_dir: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0,)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return list(ours) == list(theirs) and all(
            _values_match(ours[key], theirs[key]) for key in ours
        )
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-12)
    return ours == theirs and type(ours) is type(theirs)
