"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**values: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [to_column(value).alias(name) for name, value in values.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, keeping the column name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in names]


def min_columns(names: Iterable[str]) -> list[Column]:
    """Return a min aggregate for each column, which picks a non-null value independently of row order."""
    return [expr(f"min(`{name}`) AS `{name}`") for name in names]


def row_count() -> Column:
    return expr("count(*) AS row_count")


def is_in_codes(column: str, codes: Iterable[int]) -> Column:
    """Return a predicate that checks whether an integer column is in `codes`."""
    in_list = ", ".join(f"{code:d}" for code in codes)
    return expr(f"{column} IN ({in_list})" if in_list else "false")


def decode(column: str, mapping: Mapping[int | str, int | str]) -> Column:
    """Map a column's values through a small static lookup table. Unmapped values become null."""
    return try_element_at(
        create_map(*(lit(literal) for pair in mapping.items() for literal in pair)),
        column,
    )


def bounding_box() -> list[Column]:
    """Return aggregates for the bounding box of a group's `longitude` and `latitude`."""
    return alias_columns(
        west=F.min("longitude"),
        south=F.min("latitude"),
        east=F.max("longitude"),
        north=F.max("latitude"),
    )
