"""Top-N selection and row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from tallyhouse.functions.columns import ColumnOrName, row_count
from tallyhouse.runtime import materialise


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int = 1,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `list_order`.

    Spark applies the limit to each input partition before the shuffle, so skewed groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("list_order", row_number).filter(col("list_order") <= count)


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `list_order` (the 1-based row number within the group) and `group_size` to every row.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the group's row count in the preceding partitions.
    """
    # Null struct fields compare as equal, so a struct join key preserves groups with null keys.
    partitioned = materialise(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"group_key": struct(*group_by), "range_id": spark_partition_id()}
        )
    )
    range_key = ["group_key", "range_id"]
    group_window = Window.partitionBy("group_key")
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(row_count())
        .select(
            *range_key,
            (
                F.sum("row_count").over(group_window.orderBy("range_id"))
                - col("row_count")
            ).alias("earlier"),
            F.sum("row_count").over(group_window).alias("group_size"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*range_key).orderBy(*order_by)
    )
    return partitioned.join(offsets, range_key).select(
        *df.columns,
        (col("earlier") + local_row_number).alias("list_order"),
        "group_size",
    )
