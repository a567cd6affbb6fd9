"""General DataFrame helpers for unions, grouping sets, labels and repartitioning."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tallyhouse.arrow import to_record_batch, arrow_schema
from tallyhouse.functions.columns import ColumnOrName, min_columns, alias_columns
from tallyhouse.keys import PERIOD_KEY, AreaKey, Period

# A task can aggregate, sort and rank this many rows in a few hundred MB of memory.
ROWS_PER_TASK = 300_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as configuration rows, through Arrow so that it needs no Python worker."""
    batch = to_record_batch([tuple(row) for row in rows], arrow_schema(schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, prepending a column named `label` that holds each DataFrame's key in `dfs`."""
    return union_by_name(
        df.select(lit(key).alias(label), "*") for key, df in dfs.items()
    )


def find_differing_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames with the same columns."""
    signed_df = union_by_name(
        [df.withColumn("_sign", lit(1)), other.withColumn("_sign", lit(-1))]
    )
    return (
        signed_df.groupBy(*df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
        .drop("_sign")
    )


def expand_grouping_sets(
    rows: DataFrame, levels: Mapping[str, AreaKey], area_columns: AreaKey
) -> DataFrame:
    """Repeat each row once per `level`, with the `area_columns` outside that level set to null.

    Grouping the result is equivalent to a GROUPING SETS query: all levels share one scan and one shuffle.
    """
    masked_columns = {
        name: when(
            col("level").isin([level for level in levels if name in levels[level]]),
            col(name),
        )
        for name in area_columns
        if not all(name in area for area in levels.values())
    }
    return rows.select(explode(lit(list(levels))).alias("level"), "*").withColumns(
        masked_columns
    )


def min_labels_by_key(
    rows: DataFrame, keys: Sequence[str], **labels: ColumnOrName
) -> DataFrame:
    """Return one row per key with the minimum non-null value of each label. Intended for labels with many duplicates.

    Taking the minimum of a string forces a sort aggregate, so duplicates are first removed with a hash aggregate.
    The repartition stops the optimiser from eliminating that step as redundant.
    """
    distinct_labels_df = rows.select(*keys, *alias_columns(**labels)).distinct()
    return (
        distinct_labels_df.repartition(*keys).groupBy(*keys).agg(*min_columns(labels))
    )


def collect_periods(rows: DataFrame) -> list[Period]:
    """Collect the few distinct election periods in `rows`. Filtering another table on them enables partition pruning."""
    return sorted(
        Period(*row) for row in rows.select(*PERIOD_KEY).dropna().distinct().collect()
    )


def estimate_task_count(row_count: int) -> int:
    return -(-row_count // ROWS_PER_TASK)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int = 0
) -> DataFrame:
    """Hash-partition by `keys`, using `tasks` partitions if that exceeds the default parallelism.

    Adaptive query execution sizes partitions by compressed bytes. Vote rows compress so well that it
    would otherwise assign millions of them to one task.
    """
    if tasks > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(tasks, *keys)
    return rows.repartition(*keys)


def clustered_if_large(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Apply `repartition_by_keys` before a high-cardinality aggregation if `tasks` exceeds the default parallelism.

    Without it, such an aggregation holds a whole input split in memory before its shuffle, and a coalesced partition after it.
    """
    return (
        repartition_by_keys(rows, keys, tasks)
        if tasks > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer input files than cores, so that expensive per-row work uses every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= num_cores else df.repartition(num_cores)
