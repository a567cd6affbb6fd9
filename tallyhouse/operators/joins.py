"""Join helpers for large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.runtime import materialise

BROADCAST_LIMIT_BYTES = 64 << 20


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialise a lookup table and add a broadcast hint if its measured size is within the limit.

    Larger tables use a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    materialised = materialise(lookup)
    return (
        broadcast(materialised)
        if fits_broadcast(materialised, limit_bytes)
        else materialised
    )


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the DataFrame's size, serialised as JSON, is within the limit."""
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= limit_bytes
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. Keep only the left side's key columns."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed detail rows to an aggregate with few rows per key.

    AQE cannot split a skewed partition when the aggregation runs in the same stage as the join. The
    rebalance hint adds a stage boundary and exposes the aggregate's actual size for join strategy selection.
    """
    summary = summary.hint("rebalance")
    return (
        null_safe_join(rows, summary, keys, how)
        if nulls_match
        else rows.join(summary, list(keys), how)
    )
