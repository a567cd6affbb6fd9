"""Aggregates that collect lists in a deterministic order, regardless of input row order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    isnull,
    negative,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, alias_columns


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct using the keyword argument names as field names."""
    return struct(*alias_columns(**fields))


def asc_nulls_last_key(key: ColumnOrName) -> Column:
    """Return an ascending, nulls-last sort key for `collect_sorted_list`."""
    return make_struct(missing=isnull(key), value=key)


def desc_nulls_last_key(key: ColumnOrName) -> Column:
    """Return a descending, nulls-last sort key for `collect_sorted_list`. `key` must be numeric."""
    return asc_nulls_last_key(negative(key))


def collect_sorted_list(
    item: ColumnOrName, *sort_keys: ColumnOrName, where: Column | None = None
) -> Column:
    """Collect a group's items into a list sorted ascending by `sort_keys`, breaking ties by item.

    The whole list is stored in one row, so only use this on groups of bounded size, such as a contest's choices.
    """
    entry = make_struct(
        **{f"key{index}": key for index, key in enumerate(sort_keys)}, item=item
    )
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "item"
    ]


def or_empty(name: str) -> Column:
    """Replace nulls in an array column, such as those from an outer join, with empty arrays."""
    return coalesce(name, array()).alias(name)
