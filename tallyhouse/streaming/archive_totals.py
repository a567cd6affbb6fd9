"""State-level vote totals per candidate, updated incrementally as tally archives arrive."""

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.functions.columns import row_count
from tallyhouse.functions.votes import counted_votes
from tallyhouse.keys import STATE_KEY, contest_area_key
from tallyhouse.runtime import materialise, run_concurrently
from tallyhouse.sources import conform
from tallyhouse.sources.downloads import filter_by_source
from tallyhouse.sources.layouts import CANDIDATE_VOTES
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.store import Draft
from tallyhouse.streaming.batches import (
    Inbox,
    add_to_totals,
    start_merge_stream,
    filter_new_rows,
    upsert,
)

TOTALS = "state_totals"
INGESTED = "ingested_archives"
FAULTS = "archive_faults"

_CANDIDATE_KEY = [*contest_area_key(STATE_KEY), "sq_candidato"]


def start_archive_totals(
    spark: SparkSession,
    inbox: Inbox,
    store_root: str | os.PathLike,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start a stream that aggregates newly downloaded archives into the TOTALS table.

    Archives are deduplicated by URL, within and across batches. Rejected input is recorded in FAULTS.
    """
    return start_merge_stream(
        spark,
        inbox,
        SCHEMAS["source_files"],
        store_root,
        partial(merge_archives, config=config),
    )


def merge_archives(
    downloads: DataFrame, draft: Draft, config: ElectionConfig = DEFAULT_CONFIG
) -> None:
    new_archives = filter_new_rows(
        filter_by_source(downloads, CANDIDATE_VOTES.source), draft, INGESTED, "url"
    ).dropDuplicates(["url"])
    records = materialise(
        conform.read_records(new_archives, CANDIDATE_VOTES).select(
            *(
                "url",
                "archive_year",
                "member",
                "fault",
                "fault_columns",
                *_CANDIDATE_KEY,
            ),
            counted_votes().alias("votes"),
            conform.is_loadable_record(CANDIDATE_VOTES, config).alias("kept"),
        )
    )
    totals_by_archive = (
        records.filter("kept")
        .groupBy(*_CANDIDATE_KEY, "url")
        .agg(F.sum("votes").alias("votes"), row_count(), lit(1).alias("archives"))
        .join(
            conform.get_corrupt_archive_markers(records).select("url"),
            "url",
            "left_anti",
        )
    )
    run_concurrently(
        draft.spark,
        [
            lambda: add_to_totals(
                draft, TOTALS, totals_by_archive.drop("url"), _CANDIDATE_KEY, STATE_KEY
            ),
            lambda: upsert(draft, INGESTED, new_archives.select("url"), ["url"]),
            lambda: upsert(
                draft, FAULTS, conform.faults(records, CANDIDATE_VOTES), ["url"]
            ),
        ],
    )
