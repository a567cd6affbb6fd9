"""Shared helpers for streaming jobs that read a file source and commit to the store once per micro-batch.

After a crash Spark replays the last batch, which may already have been committed. Every merge must
therefore be idempotent, using the store itself to detect input that it has already processed.

Stored tables are partitioned by period and by a hash bucket of their key. A batch reads and rewrites
only the partitions in which it has rows, so a store should have many more buckets than a batch has keys.
"""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import sum_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.runtime import materialise
from tallyhouse.storage.folders import resolve_folder_uri
from tallyhouse.storage.store import BUCKET_COLUMN, Draft, Store, get_partition_columns

DEFAULT_BUCKETS = 16

_BUCKETS_FILE = "buckets.txt"


@dataclass(frozen=True)
class Inbox:
    """A landing folder for Parquet files. Each file must be fully written before it appears there.

    With a `poll_interval` such as "1 minute", a job runs until it is stopped. Without one, it processes
    the available files and terminates.
    """

    folder: str
    files_per_batch: int = 1000
    poll_interval: str | None = None


def get_bucket_count(store: Store) -> int:
    return (
        int(store.root.read(_BUCKETS_FILE))
        if store.root.has(_BUCKETS_FILE)
        else DEFAULT_BUCKETS
    )


def set_bucket_count(store: Store, num_buckets: int) -> None:
    """Set the number of hash buckets. It determines the table layout, so it cannot change after the first commit."""
    if num_buckets < 1:
        raise ValueError("A store needs at least one bucket")
    if store.version and num_buckets != get_bucket_count(store):
        raise ValueError(
            f"{store.root.uri} already has {get_bucket_count(store)} buckets"
        )
    store.root.write(_BUCKETS_FILE, [str(num_buckets).encode()])


def start_merge_stream(
    spark: SparkSession,
    inbox: Inbox,
    schema: str,
    store_root: str | os.PathLike,
    merge_fn: Callable[[DataFrame, Draft], None],
) -> StreamingQuery:
    """Start a stream that merges the inbox into a dedicated store, which also holds the stream's checkpoint."""
    root_uri = resolve_folder_uri(spark, store_root)

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Draft(batch_df.sparkSession, root_uri) as draft:
            merge_fn(batch_df, draft)
            draft.commit()

    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", inbox.files_per_batch)
        .parquet(inbox.folder)
    )
    trigger = (
        {"processingTime": inbox.poll_interval}
        if inbox.poll_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{root_uri}/stream"
    )
    return writer.trigger(**trigger).start()


def filter_new_rows(df: DataFrame, draft: Draft, table: str, key: str) -> DataFrame:
    """Return the rows whose `key` is not yet in `table`. The table must be bucketed by `key`."""
    return (
        df.join(
            read_matching_partitions(draft, table, df.select(key), [key]),
            key,
            "left_anti",
        )
        if table in draft
        else df
    )


def read_matching_partitions(
    draft: Draft, table: str, df: DataFrame, bucket_by: Sequence[str]
) -> DataFrame:
    """Read only the partitions of `table` that the rows of `df` map to."""
    return draft.table(
        table, _get_partition_paths(_add_bucket_column(df, bucket_by, draft))
    )


def upsert(
    draft: Draft,
    table: str,
    updates_df: DataFrame,
    bucket_by: Sequence[str],
    combine_fn: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
) -> None:
    """Upsert `updates_df`, using `combine_fn` to reduce the new and stored rows of its partitions to one per key.

    `bucket_by` must be a subset of the key; if it is empty, the table has one bucket. `updates_df` is evaluated twice.
    """
    affected_partitions = _get_partition_paths(
        _add_bucket_column(updates_df, bucket_by, draft)
    )
    existing_dfs = [draft.table(table, affected_partitions)] if table in draft else []
    merged_df = _add_bucket_column(
        combine_fn(union_by_name([updates_df, *existing_dfs])), bucket_by, draft
    )
    draft.replace_partitions(
        table,
        merged_df.hint("rebalance", *get_partition_columns(merged_df)),
        affected_partitions,
    )


def add_to_totals(
    draft: Draft,
    table: str,
    deltas_df: DataFrame,
    keys: Sequence[str],
    bucket_by: Sequence[str],
    finalize_fn: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> None:
    """Add `deltas_df` to the stored totals with matching keys."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *sum_columns(name for name in deltas_df.columns if name not in keys)
        )

    upsert(
        draft,
        table,
        materialise(sum_by_key(deltas_df)),
        bucket_by,
        lambda df: finalize_fn(sum_by_key(df)),
    )


def _add_bucket_column(
    df: DataFrame, bucket_by: Sequence[str], store: Store
) -> DataFrame:
    return df.withColumn(
        BUCKET_COLUMN,
        pmod(F.hash(*bucket_by), lit(get_bucket_count(store))) if bucket_by else lit(0),
    )


def _get_partition_paths(df: DataFrame) -> list[str]:
    """Collect the distinct Hive-style partition paths of `df`. There is at most one per period and bucket."""
    segment_exprs = (
        f"'/{column}=' || coalesce(string({column}), '__HIVE_DEFAULT_PARTITION__')"
        for column in get_partition_columns(df)
    )
    return [
        partition
        for (partition,) in df.selectExpr(" || ".join(segment_exprs))
        .distinct()
        .collect()
    ]
