"""Run the jobs from a shell or a scheduler. The exit status is 0 only if the job or audit succeeded."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import queries
from tallyhouse.audits.quality_gate import run_period_gates, run_quality_gate
from tallyhouse.audits.release_diff import compare_with_published, count_changes
from tallyhouse.audits.release_privacy import audit_release_folder
from tallyhouse.audits.table_privacy import audit_store
from tallyhouse.config import DEFAULT_CONFIG, ROUNDS, ElectionConfig
from tallyhouse.keys import Period
from tallyhouse.plans.election import (
    NotPublishedError,
    RunReport,
    refresh_election,
    run_election,
)
from tallyhouse.plans.sync import sync_downloads
from tallyhouse.runtime import session_builder
from tallyhouse.sources.raw_files import DownloadFolder
from tallyhouse.sources.readiness import check_readiness
from tallyhouse.sources.tables import ParquetFolder, Tables
from tallyhouse.storage.folders import resolve_folder_uri
from tallyhouse.storage.store import Store
from tallyhouse.streaming.archive_totals import start_archive_totals
from tallyhouse.streaming.batches import Inbox, set_bucket_count
from tallyhouse.streaming.election_night import start_ballot_tally, start_count_progress
from tallyhouse.warehouse import Warehouse

STREAMS = {
    "archive-totals": start_archive_totals,
    "ballot-tally": start_ballot_tally,
    "count-progress": start_count_progress,
}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "year" in options and options.year not in options.config.years:
        parser.error(f"--year must be one of {options.config.years}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return 0 if options.command(session_builder().getOrCreate(), options) else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="take one election from its archives to a published release"
    )
    run_parser.set_defaults(command=partial(_run_publish, job=run_election))

    refresh_parser = subparsers.add_parser(
        "refresh",
        help="like run, but redo only what changed and judge the period alone",
    )
    refresh_parser.add_argument(
        "--force", action="store_true", help="unpack and rebuild everything"
    )
    refresh_parser.set_defaults(command=_run_refresh)

    ready_parser = subparsers.add_parser(
        "ready", help="check that every year of the calendar has its required sources"
    )
    ready_parser.set_defaults(command=_run_readiness_check)

    sync_parser = subparsers.add_parser(
        "sync",
        help="bring a store's staged tables in step with new and changed archives",
    )
    sync_parser.add_argument(
        "--force", action="store_true", help="unpack unchanged archives too"
    )
    sync_parser.set_defaults(command=_run_sync)

    gate_parser = subparsers.add_parser(
        "gate", help="decide whether one stored election may be published"
    )
    gate_parser.set_defaults(command=_gate)

    audit_parser = subparsers.add_parser(
        "audit", help="apply the quality gate and the privacy audits to a store"
    )
    audit_parser.set_defaults(command=_run_audit)

    diff_parser = subparsers.add_parser(
        "diff",
        help="show what a proposed release would change against the published one",
    )
    diff_parser.add_argument(
        "--proposed", required=True, help="folder of the proposed release"
    )
    diff_parser.add_argument("--save", help="a new folder for all changes, as Parquet")
    diff_parser.set_defaults(command=_run_diff)

    query_parser = subparsers.add_parser(
        "query", help="show or save a ready-made query"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(queries.by_name()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder with the input tables")
    source_group.add_argument("--store", help="a store that earlier runs have loaded")
    query_parser.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    query_parser.set_defaults(command=_run_query)

    for subparser in (run_parser, refresh_parser):
        subparser.add_argument(
            "--generated-at", help="the manifest's time; by default, now"
        )
    for subparser in (run_parser, refresh_parser, gate_parser):
        subparser.add_argument("--year", type=int, required=True)
        subparser.add_argument("--round", type=int, choices=ROUNDS, required=True)
    for subparser in (run_parser, refresh_parser, ready_parser, sync_parser):
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--data", help="folder with the tables source_files and name_overrides"
        )
        input_group.add_argument(
            "--downloads", help="folder with the downloaded files themselves"
        )
    for subparser in (
        run_parser,
        refresh_parser,
        sync_parser,
        gate_parser,
        audit_parser,
        diff_parser,
    ):
        subparser.add_argument("--store", required=True)
    for subparser in (
        run_parser,
        refresh_parser,
        ready_parser,
        sync_parser,
        gate_parser,
        audit_parser,
        query_parser,
    ):
        subparser.add_argument(
            "--config",
            type=ElectionConfig.from_file,
            default=DEFAULT_CONFIG,
            help="calendar as JSON",
        )

    stream_parser = subparsers.add_parser(
        "stream", help="keep stored totals current from arriving files"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument("--store", required=True)
    stream_parser.add_argument(
        "--poll", help='keep running at this interval, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        help="for a new store: about ten times the zones of a batch",
    )
    stream_parser.set_defaults(command=_stream)
    return parser


def _open_input_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    return (
        ParquetFolder(spark, options.data)
        if options.data
        else DownloadFolder(spark, options.downloads)
    )


def _run_publish(
    spark: SparkSession, options: argparse.Namespace, job: Callable[..., RunReport]
) -> bool:
    input_tables = _open_input_tables(spark, options)
    try:
        report = job(
            input_tables,
            options.store,
            options.year,
            options.round,
            options.generated_at,
            options.config,
        )
    except NotPublishedError as error:
        print(error)
        if error.report.evidence is not None:
            _show_rows(error.report.evidence)
        return False
    if report.warnings:
        _show_rows(report.quality.as_table(spark).filter("violations > 0"))
    print(f"Published {Store(spark, options.store).release.uri}")
    return True


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    return _run_publish(spark, options, partial(refresh_election, force=options.force))


def _run_readiness_check(spark: SparkSession, options: argparse.Namespace) -> bool:
    year_statuses = check_readiness(
        _open_input_tables(spark, options).table("source_files"), options.config
    )
    for status in year_statuses:
        print(status.year, "lacks" if status.failing else "is ready", *status.failing)
        if status.absent_optional:
            print(status.year, "has none of the optional", *status.absent_optional)
    return not any(status.failing for status in year_statuses)


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> bool:
    downloads_df = _open_input_tables(spark, options).table("source_files")
    for table, counts in sync_downloads(
        downloads_df, options.store, options.force, options.config
    ).items():
        print(f"{table}: {counts.read} archives read, {counts.reused} reused")
    return True


def _gate(spark: SparkSession, options: argparse.Namespace) -> bool:
    period = Period(options.year, options.round)
    report = run_period_gates(
        Warehouse(Store(spark, options.store), options.config), [period]
    )[period]
    _show_rows(report.as_table(spark))
    return report.passed


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    store = Store(spark, options.store)
    if store.release is None:
        print(f"{options.store} holds no published election")
        return False
    quality_report = run_quality_gate(Warehouse(store, options.config))
    table_audit = audit_store(store)
    release_audit = audit_release_folder(spark, store.release.uri)
    for df in (
        quality_report.as_table(spark),
        table_audit.findings,
        release_audit.findings,
    ):
        _show_rows(df)
    return quality_report.passed and table_audit.passed and release_audit.passed


def _run_diff(spark: SparkSession, options: argparse.Namespace) -> bool:
    changes_df = compare_with_published(
        Store(spark, options.store), resolve_folder_uri(spark, options.proposed)
    )
    if options.save:
        changes_df.write.parquet(options.save)
    _show_rows(count_changes(changes_df, changes_df))
    _show_rows(changes_df.drop("release_id", "previous_id").orderBy("path", "location"))
    return True


def _run_query(spark: SparkSession, options: argparse.Namespace) -> bool:
    tables = (
        ParquetFolder(spark, options.data)
        if options.data
        else Store(spark, options.store)
    )
    result_df = queries.by_name()[options.name](
        spark, Warehouse(tables, options.config)
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _show_rows(result_df)
    return True


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    if options.buckets is not None:
        set_bucket_count(Store(spark, options.store), options.buckets)
    STREAMS[options.job](
        spark, Inbox(options.inbox, poll_interval=options.poll), options.store
    ).awaitTermination()
    return True


def _show_rows(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=100)
