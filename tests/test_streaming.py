"""Streaming jobs produce the same tables regardless of arrival order, batch size or restarts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.storage.store import Draft, Store
from tallyhouse.streaming import batches, election_night
from tallyhouse.streaming.batches import Inbox
from tests.support import made_up, plain
from tests.support.compare import read_input_rows, collect_rows, collect_sorted_tuples
from tests.support.made_up import POLLS_CLOSE_TIME, report, encode_report


class StreamHarness:
    """Writes each list of rows to the inbox as one file (one micro-batch) and runs a job until it catches up."""

    def __init__(self, spark, folder, table, start):
        self.spark = spark
        self.table = table
        self.start = start
        self.inbox = folder / "inbox"
        self.root = folder / "store"
        self.inbox.mkdir()

    def put(self, rows) -> None:
        """Write rows to the inbox atomically, so the stream never reads a partial file."""
        temp_path = self.inbox / ".incomplete"
        pq.write_table(made_up.table(self.spark, self.table, rows).toArrow(), temp_path)
        temp_path.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def deliver(self, *row_batches) -> Store:
        for rows in row_batches:
            self.put(rows)
        self.start(
            self.spark, Inbox(str(self.inbox), files_per_batch=1), self.root
        ).awaitTermination()
        return Store(self.spark, self.root)

    def deliver_shuffled(self, rows) -> Store:
        """Deliver all rows in random order, with a restart midway and some duplicate deliveries."""
        rows = random.Random(3).sample(rows, len(rows))
        self.deliver(rows[0::3], rows[1::3])
        return self.deliver(rows[2::3] + rows[::2])


def read_progress(store):
    return sorted(
        tuple(row.values())
        for row in collect_rows(store.table(election_night.PROGRESS))
    )


def test_tally_uses_latest_report_per_section(spark, data_dir, tmp_path):
    rows = read_input_rows(data_dir, "ballot_reports")
    reports = plain.decode_reports(rows)
    votes, report_ids = Counter(), defaultdict(set)
    for latest_report in plain.deduplicate_reports(reports, latest=True):
        for office in latest_report["offices"]:
            for entry in office["entries"]:
                key = (
                    *plain.get_section_key(latest_report)[:3],
                    office["cd_cargo"],
                    entry["kind"],
                    entry["nr_votavel"],
                )
                votes[key] += entry["votes"]
                report_ids[key].add(latest_report["report_id"])
    store = StreamHarness(
        spark, tmp_path, "ballot_reports", election_night.start_ballot_tally
    ).deliver_shuffled(rows)
    assert Counter(collect_sorted_tuples(store.table(election_night.TALLY))) == Counter(
        (*key, votes[key], len(report_ids[key])) for key in votes
    )
    assert store.table(election_night.UNREADABLE).count() == len(rows) - len(reports)
    assert collect_sorted_tuples(
        store.table(election_night.REPORTS), "report_id"
    ) == sorted(
        (latest_report["report_id"],)
        for latest_report in plain.deduplicate_reports(reports, latest=True)
    )


def test_progress_uses_first_report_per_section(spark, data_dir, tmp_path):
    rows = read_input_rows(data_dir, "ballot_reports")
    turnouts = defaultdict(list)
    for first_report in plain.deduplicate_reports(
        plain.decode_reports(rows), latest=False
    ):
        received_at = first_report["received_at"]
        window_start = received_at.replace(
            minute=received_at.minute // 10 * 10, second=0, microsecond=0
        )
        turnouts[first_report["ano"], first_report["turno"], window_start].append(
            max(office["turnout"] for office in first_report["offices"])
        )
    expected = []
    for _, keys in groupby(sorted(turnouts), lambda key: key[:2]):
        keys = list(keys)
        for key, cumulative in zip(
            keys, accumulate(turnouts[key] for key in keys), strict=True
        ):
            expected.append(
                (
                    *key,
                    len(turnouts[key]),
                    sum(turnouts[key]),
                    len(cumulative),
                    sum(cumulative),
                )
            )
    assert (
        read_progress(
            StreamHarness(
                spark, tmp_path, "ballot_reports", election_night.start_count_progress
            ).deliver_shuffled(rows)
        )
        == expected
    )


def test_amended_report_fully_replaces_previous_report(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "ballot_reports", election_night.start_ballot_tally
    )
    assert (
        harness.deliver([report(9, 0, b"junk")]).table(election_night.TALLY).isEmpty()
    )
    initial_reports = [
        report(5, 10, encode_report(1, 9, {1: [(1, 5, 10), (2, 4)]})),
        report(6, 10, encode_report(2, 3, {1: [(1, 1, 10), (1, 2, 10)]})),
    ]
    assert collect_sorted_tuples(
        harness.deliver(initial_reports).table(election_night.TALLY),
        "nr_votavel",
        "votes",
        "sections",
    ) == [
        (None, 4, 1),
        (10, 8, 2),
    ]
    amended = report(1, 20, encode_report(1, 9, {1: [(1, 9, 20)]}))
    outdated = report(7, 5, encode_report(2, 1, {1: [(3, 1)]}))
    store = harness.deliver([amended], [outdated, report(8, 99, b"junk")])
    assert collect_sorted_tuples(
        store.table(election_night.TALLY), "nr_votavel", "votes", "sections"
    ) == [(10, 3, 1), (20, 9, 1)]
    assert collect_sorted_tuples(
        store.table(election_night.REPORTS), "nr_secao", "report_id"
    ) == [(1, 1), (2, 6)]


def test_batch_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    def make_report(report_id, municipality):
        return report(
            report_id,
            report_id,
            encode_report(1, 9, {1: [(1, report_id, 10)]}, municipality),
        )

    def get_partition_dirs(store):
        return {
            folder
            for table in (election_night.REPORTS, election_night.TALLY)
            for folder in store.folders(table)
        }

    harness = StreamHarness(
        spark, tmp_path, "ballot_reports", election_night.start_ballot_tally
    )
    unaffected_dirs = get_partition_dirs(
        harness.deliver([make_report(1, municipality=1)])
    )
    # Corrupt the first municipality's files so that any later read of them fails.
    for folder in unaffected_dirs:
        for file in Path(folder.removeprefix("file://")).glob("*.parquet"):
            file.write_bytes(b"deliberately damaged")
    store = harness.deliver(
        [make_report(2, municipality=4)], [make_report(3, municipality=4)]
    )
    assert (
        unaffected_dirs < get_partition_dirs(store)
        and len(get_partition_dirs(store)) == 4
    )


def test_upserting_one_percent_of_zones_rewrites_few_buckets(spark, tmp_path):
    batches.set_bucket_count(Store(spark, tmp_path), 100)
    zones_df = spark.range(1000).toDF("zone")
    bucket_dirs = []
    for batch_df in (zones_df, zones_df.filter("zone % 100 = 0")):
        with Draft(spark, tmp_path) as draft:
            batches.upsert(draft, "zones", batch_df, ["zone"])
            draft.commit()
        bucket_dirs.append(set(draft.folders("zones")))
    assert (
        len(bucket_dirs[0]) == 100
        and len(bucket_dirs[1] - bucket_dirs[0]) <= 10
        and draft.table("zones").count() == 1000
    )
    with pytest.raises(ValueError, match="already has 100"):
        batches.set_bucket_count(Store(spark, tmp_path), 16)


def test_late_arriving_report_moves_section_to_earlier_window(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "ballot_reports", election_night.start_count_progress
    )
    harness.deliver(
        [
            report(1, 3000, encode_report(1, 50, {})),
            report(2, 10, encode_report(2, 7, {})),
        ]
    )
    store = harness.deliver([report(3, 9, encode_report(1, 40, {}))])
    assert read_progress(store) == [
        (2022, 1, POLLS_CLOSE_TIME, 1, 40, 1, 40),
        (2022, 1, POLLS_CLOSE_TIME + timedelta(minutes=10), 1, 7, 2, 47),
    ]


def test_polling_job_is_readable_between_batches_and_resumes_from_cli(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "ballot_reports", election_night.start_ballot_tally
    )

    def write_report(section):
        harness.put([report(section, 0, encode_report(section, 1, {1: [(1, 1, 10)]}))])

    def read_tally():
        return collect_sorted_tuples(
            Store(spark, harness.root).table(election_night.TALLY), "votes"
        )

    query = election_night.start_ballot_tally(
        spark, Inbox(str(harness.inbox), poll_interval="1 second"), harness.root
    )
    try:
        for section in (1, 2):
            write_report(section)
            query.processAllAvailable()
            assert read_tally() == [(section,)]
    finally:
        query.stop()
    write_report(3)
    assert (
        cli.main(
            [
                "stream",
                "ballot-tally",
                "--inbox",
                str(harness.inbox),
                "--store",
                str(harness.root),
            ]
        )
        == 0
    )
    assert read_tally() == [(3,)]
