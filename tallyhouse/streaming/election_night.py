"""Streaming vote tally and count progress, computed from incoming ballot-box reports.

A report can arrive days late and still supersede the stored one, so no watermark is used. Instead,
a state table holds the selected report for each section, and totals are adjusted by the delta
whenever that report is replaced.
"""

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lit, window
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.keys import OFFICE_COLUMN, PERIOD_KEY
from tallyhouse.operators.ballots import (
    REPORT_SECTION_KEY,
    one_report_per_section,
    receipt_sort_order,
    explode_report_entries,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.runtime import materialise, run_concurrently
from tallyhouse.sources.ballot_reports import (
    decode_reports,
    filter_readable,
    filter_unreadable,
)
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.store import Draft
from tallyhouse.streaming.batches import (
    Inbox,
    add_to_totals,
    start_merge_stream,
    read_matching_partitions,
    upsert,
)

TALLY = "ballot_tally"
PROGRESS = "count_progress"
REPORTS = "section_reports"
UNREADABLE = "unreadable_reports"
PROGRESS_WINDOW_DURATION = "10 minutes"

# Bucket by zone, since a zone's reports arrive together.
_ZONE_KEY = ["cd_municipio", "nr_zona"]


def start_ballot_tally(
    spark: SparkSession, inbox: Inbox, store_root: str | os.PathLike
) -> StreamingQuery:
    """Maintain TALLY: votes per municipality, office, kind and number, from each section's latest report."""
    return start_merge_stream(
        spark, inbox, SCHEMAS["ballot_reports"], store_root, merge_into_tally
    )


def start_count_progress(
    spark: SparkSession, inbox: Inbox, store_root: str | os.PathLike
) -> StreamingQuery:
    """Maintain PROGRESS: per-window and cumulative section and voter counts, from each section's first report."""
    return start_merge_stream(
        spark, inbox, SCHEMAS["ballot_reports"], store_root, merge_into_progress
    )


def merge_into_tally(reports: DataFrame, draft: Draft) -> None:
    decoded_df = materialise(decode_reports(reports))
    _upsert_reports(
        filter_readable(decoded_df),
        filter_unreadable(decoded_df),
        draft,
        _update_tally,
        latest=True,
    )


def merge_into_progress(reports: DataFrame, draft: Draft) -> None:
    decoded_df = materialise(decode_reports(reports))
    incoming_df = filter_readable(decoded_df).selectExpr(
        "report_id",
        *REPORT_SECTION_KEY,
        "received_at",
        "coalesce(array_max(results.turnout), 0) AS voters",
    )
    _upsert_reports(
        incoming_df,
        filter_unreadable(decoded_df),
        draft,
        _update_progress,
        latest=False,
    )


def _upsert_reports(
    incoming_df: DataFrame,
    unreadable_df: DataFrame,
    draft: Draft,
    update_totals: Callable[[DataFrame, Draft], None],
    latest: bool,
) -> None:
    changes = materialise(_changes(incoming_df, draft, latest))
    accepted_df = changes.filter("sign = 1").select(*incoming_df.columns)
    run_concurrently(
        draft.spark,
        [
            lambda: update_totals(changes, draft),
            lambda: upsert(
                draft,
                REPORTS,
                accepted_df,
                _ZONE_KEY,
                partial(one_report_per_section, latest=latest),
            ),
            lambda: upsert(draft, UNREADABLE, unreadable_df, ["report_id"]),
        ],
    )


def _changes(incoming_df: DataFrame, draft: Draft, latest: bool) -> DataFrame:
    """Return a changelog of newly accepted reports (`sign` 1) and retractions of those they replace (`sign` -1)."""
    deduplicated_df = one_report_per_section(incoming_df, latest).withColumn(
        "sign", lit(1)
    )
    if REPORTS not in draft:
        return deduplicated_df
    section_keys = broadcast_if_small(
        incoming_df.select(*REPORT_SECTION_KEY).distinct()
    )
    stored_df = read_matching_partitions(draft, REPORTS, incoming_df, _ZONE_KEY)
    existing_df = stored_df.join(
        section_keys, REPORT_SECTION_KEY, "left_semi"
    ).withColumn("sign", lit(-1))
    # Break ties in favour of the stored report, so that a redelivered report is a no-op.
    section_window = Window.partitionBy(*REPORT_SECTION_KEY).orderBy(
        *receipt_sort_order(latest), "sign"
    )
    resolved_df = union_by_name([deduplicated_df, existing_df]).withColumn(
        "winner", first("sign").over(section_window)
    )
    return resolved_df.filter("winner = 1").drop("winner")


def _update_tally(changes: DataFrame, draft: Draft) -> None:
    keys = [*PERIOD_KEY, "cd_municipio", OFFICE_COLUMN, "kind", "nr_votavel"]
    votes_by_report = (
        explode_report_entries(changes)
        .groupBy(*keys, "report_id", "sign")
        .agg(F.sum("votes").alias("votes"))
    )
    deltas_df = votes_by_report.selectExpr(
        *keys, "sign * votes AS votes", "sign AS sections"
    )
    add_to_totals(
        draft,
        TALLY,
        deltas_df,
        keys,
        ["cd_municipio"],
        lambda totals: totals.filter("sections > 0"),
    )


def _update_progress(changes: DataFrame, draft: Draft) -> None:
    deltas_df = changes.select(
        *PERIOD_KEY,
        window("received_at", PROGRESS_WINDOW_DURATION)["start"].alias("window_start"),
        expr("sign AS sections"),
        expr("sign * voters AS voters"),
    )
    add_to_totals(
        draft,
        PROGRESS,
        deltas_df,
        [*PERIOD_KEY, "window_start"],
        [],
        _with_running_totals,
    )


def _with_running_totals(steps: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy(*PERIOD_KEY).orderBy("window_start")
    return steps.filter("sections > 0").withColumns(
        {
            f"{name}_so_far": F.sum(name).over(cumulative_window)
            for name in ("sections", "voters")
        }
    )
