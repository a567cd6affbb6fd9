"""Streaming exact deduplication over Parquet files, using only DataFrame operations.

The RocksDB state store keeps one entry per digest on disk, with no expiry: the id of the first
document with that digest and the locator (file and row) of its text. A later document with the same
digest is a hit. Both texts are then fetched by locator and compared in full, so a hash collision
cannot merge different texts. The results of each micro-batch are appended to a ledger.
"""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    expr,
    first,
    isnotnull,
    lit,
    pmod,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.functions.lists import make_struct
from tallyhouse.llm.frames import text_or_empty, with_salted_aggregates
from tallyhouse.operators.joins import join_summary
from tallyhouse.runtime import materialise, get_shuffle_partitions, using_settings

# Sizes of the file and row filters used to fetch texts. They limit how much data is collected and
# broadcast, and do not affect the results.
FILE_BUCKETS = 1 << 16
BITMAP_WORDS = 1 << 20

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_LEDGER_SCHEMA = (
    f"doc_id bigint, locator {_LOCATOR_TYPE}, digest binary, first_id bigint, first_locator {_LOCATOR_TYPE}, "
    "colliding_text binary"
)
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def deduplicate_new_files(
    spark: SparkSession,
    source: str,
    folder: str,
    files_per_batch: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Incrementally process the new files in `source` and return the full ledger.

    `source` is a Parquet file or directory with `doc_id` and `text`; other columns are not read, and
    null text is treated as empty. Source files must stay in place because locators reference them.
    `folder` stores the checkpoint and the ledger: reuse it to resume after a failure or to process new files.
    All new files form one micro-batch unless `files_per_batch` is set. Each batch rereads the earlier
    files that contain the first occurrences of its hits. Up to about ten million hits, it shuffles
    little more than the texts being compared; beyond that, a growing share of those files' other texts.

    The ledger has one row per source row, including duplicates: `doc_id`, `locator`, `digest`, and `first_id`
    and `first_locator` from the state. `colliding_text` is null unless the text differs from the first occurrence.
    """
    # Write an empty dataset so the ledger is readable before any files arrive.
    spark.range(0).write.mode("ignore").parquet(f"{folder}/ledger/start")
    reader = spark.readStream.schema(_SOURCE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only if its path is a glob pattern.
    parent, _, name = _escape_glob(source.rstrip("/")).rpartition("/")
    source_glob = f"{parent}/{{{name}}}"
    new_rows = reader.parquet(source_glob).select(
        "doc_id", _locator(), digest(text_or_empty()).alias("digest")
    )
    state = (
        new_rows.withColumn("batch_time", current_timestamp())
        .groupBy("digest")
        .agg(F.min(struct("batch_time", "locator", "doc_id")).alias("first"))
    )
    with using_settings(spark, _STATE_STORE_CONF):
        query = (
            new_rows.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(
                partial(_record_batch, source=source_glob, ledger=f"{folder}/ledger")
            )
            .start()
        )
    query.awaitTermination()
    # Deduplicate on read: a batch retried after a failure may have written the same rows twice.
    return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{folder}/ledger/*").distinct()


def select_canonical_documents(
    ledger: DataFrame, keep: Callable[[str], Column] = F.max
) -> DataFrame:
    """Mark the canonical row in each group of identical texts: the largest id by default, the smallest with `F.min`.

    Adds `keep_id`, `group_size` (row count) and `kept`. Exactly one row per group is kept, even with
    duplicate ids. A row with a null id is kept only if every id in its group is null.
    """
    candidate = make_struct(doc_id="doc_id", locator="locator")
    grouped = with_salted_aggregates(
        ledger,
        ["first_locator", "colliding_text"],
        "locator",
        group_size=(count("*"), F.sum),
        identified=(keep(when(isnotnull("doc_id"), candidate)), keep),
        anyone=(keep(candidate), keep),
    )
    canonical = coalesce("identified", "anyone")
    return grouped.select(
        *ledger.columns,
        canonical["doc_id"].alias("keep_id"),
        "group_size",
        (col("locator") == canonical["locator"]).alias("kept"),
    )


def _record_batch(batch: DataFrame, batch_id: int, source: str, ledger: str) -> None:
    """Append a micro-batch to the ledger. `batch` contains the new rows and the state entries for their digests."""
    batch = materialise(batch)
    state_entries = batch.filter("first IS NOT NULL").selectExpr(
        "digest", "first.doc_id AS first_id", "first.locator AS first_locator"
    )
    new_rows = materialise(
        join_summary(
            batch.filter("first IS NULL").drop("first"), state_entries, ["digest"]
        )
    )
    is_hit = col("locator") != col("first_locator")
    checked_hits = _detect_hash_collisions(new_rows.filter(is_hit), source)
    ledger_rows = checked_hits.unionByName(
        new_rows.filter(~is_hit), allowMissingColumns=True
    )
    ledger_rows.write.mode("append").parquet(f"{ledger}/{batch_id}")


def _detect_hash_collisions(hits: DataFrame, source: str) -> DataFrame:
    """Add `colliding_text` to hits whose text differs from the first occurrence.

    Hits are salted to avoid skew, and the first occurrence is replicated to each salt bucket.
    """
    hits = hits.withColumn(
        "part",
        pmod(xxhash64("locator"), lit(get_shuffle_partitions(hits.sparkSession))),
    )
    first_occurrences = (
        hits.select("first_locator", "part")
        .distinct()
        .withColumn("locator", col("first_locator"))
    )
    fetched = _with_content(
        hits.unionByName(first_occurrences, allowMissingColumns=True), source
    )

    is_hit = col("locator") != col("first_locator")
    bucket_window = Window.partitionBy("first_locator", "part").orderBy(is_hit)
    first_content = first("content").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    checked = fetched.withColumn(
        "colliding_text", when(col("content") != first_content, col("content"))
    )
    return checked.filter(is_hit).drop("part", "content")


def _with_content(wanted: DataFrame, source: str) -> DataFrame:
    """Add a binary `content` column with the source text at each `locator`."""
    source_rows = _scan_by_locator(wanted, source)
    missing_row_error = raise_error(
        concat(lit("A source file changed after it was read: "), "locator.file")
    )
    return wanted.join(source_rows, "locator", "left").withColumn(
        "content", coalesce("content", missing_row_error)
    )


def _scan_by_locator(wanted: DataFrame, source: str) -> DataFrame:
    """Read `locator` and `content` for the rows of `source` listed in `wanted`, plus a few false positives.

    Files are pruned by the hash bucket of their path, so Spark skips files in other buckets. Rows are
    filtered with a bitmap in which each run of 64 rows in a file hashes to one 64-bit word.
    """
    bucket_sql = f"pmod(xxhash64(locator.file), {FILE_BUCKETS})"
    buckets = [
        str(bucket_id)
        for (bucket_id,) in wanted.selectExpr(bucket_sql).distinct().collect()
    ]
    source_rows = (
        wanted.sparkSession.read.schema(_SOURCE_SCHEMA)
        .parquet(source)
        .select(_locator(), text_or_empty().cast("binary").alias("content"))
        .filter(f"{bucket_sql} IN ({', '.join(buckets)})" if buckets else "false")
    )
    word_idx = expr(f"pmod(xxhash64(locator.file, locator.row DIV 64), {BITMAP_WORDS})")
    row_bit = expr("shiftleft(1L, int(locator.row % 64))")
    bitmap = wanted.groupBy(word_idx.alias("word")).agg(bit_or(row_bit).alias("bits"))
    return source_rows.join(
        broadcast(bitmap),
        (word_idx == col("word")) & (row_bit.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )


def _locator() -> Column:
    return make_struct(file="_metadata.file_path", row="_metadata.row_index").alias(
        "locator"
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{},\\]", r"\\\g<0>", path)
