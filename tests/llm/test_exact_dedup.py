import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tallyhouse.llm import exact_dedup, queries, sql
from tallyhouse.llm.exact_dedup import select_canonical_documents, deduplicate_new_files
from tests.support.compare import assert_same_rows, collect_sorted_tuples

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "in [box], 1"
    source_dir.mkdir()
    return source_dir


@pytest.fixture
def run(spark, source, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    return lambda **options: deduplicate_new_files(
        spark, str(source), str(tmp_path / "job"), **options
    )


def deliver(source, name, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "digest": ids, "locator": ids}),
        source / f"{name}.parquet",
    )


def test_report_matches_sql(spark, data_dir, stated):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir), stated(sql.EXACT_DUPLICATES)
    )


def test_edge_case_rows(source, run):
    long_text = "x" * 3_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (None, "A"),
        (None, "b"),
        (5, long_text),
        (6, long_text + "y"),
    ]
    deliver(source, "rows", rows)
    assert collect_sorted_tuples(
        select_canonical_documents(run()), *DEDUP_RESULT_COLUMNS
    ) == [
        (None, None, 1, True),
        (None, 4, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]


def test_state_survives_restart_and_digest_collisions_do_not_merge_documents(
    source, run, tmp_path
):
    def length_digest(text):
        return length(text).cast("string").cast("binary")

    deliver(source, "z-early", [(5, "abc"), (6, "xyz")])
    run(digest=length_digest)
    deliver(source, "a-late", [(9, "abc"), (1, "xyz"), (2, "new")])
    ledger_df = run(digest=length_digest)

    assert collect_sorted_tuples(ledger_df, "first_id") == [(5,)] * 5
    assert collect_sorted_tuples(
        select_canonical_documents(ledger_df), "doc_id", "keep_id"
    ) == [(1, 6), (2, 2), (5, 9), (6, 6), (9, 9)]
    assert collect_sorted_tuples(
        select_canonical_documents(ledger_df, F.min).filter("kept"), "doc_id"
    ) == [(1,), (2,), (5,)]
    assert list((tmp_path / "job/state").rglob("*.changelog"))


def test_batch_retry_after_write_is_idempotent(source, run, monkeypatch):
    deliver(source, "one", [(1, "a"), (2, "a")])
    deliver(source, "two", [(3, "a")])
    original_record_batch = exact_dedup._record_batch

    def record_and_fail(*args, **kwargs):
        original_record_batch(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(exact_dedup, "_record_batch", record_and_fail)
        run(files_per_batch=1)
    result_df = select_canonical_documents(run(files_per_batch=1))
    assert collect_sorted_tuples(result_df, *DEDUP_RESULT_COLUMNS) == [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
    ]


def test_scan_by_locator_returns_only_requested_rows(spark, source):
    deliver(source, "one", [(i, f"text {i}") for i in range(200)])
    deliver(source, "two", [(i, f"text {i}") for i in range(200, 400)])
    pattern = exact_dedup._escape_glob(str(source))
    doc_ids = [0, 63, 64, 199, 263]
    locators_df = (
        spark.read.parquet(pattern)
        .filter(col("doc_id").isin(doc_ids))
        .select(exact_dedup._locator())
    )
    result_df = exact_dedup._scan_by_locator(locators_df, pattern).selectExpr(
        "string(content)"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (f"text {doc_id}",) for doc_id in doc_ids
    )


def test_saturated_bitmap_filters_do_not_change_results(source, run, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILE_BUCKETS", 1)
    monkeypatch.setattr(exact_dedup, "BITMAP_WORDS", 1)
    deliver(source, "one", [(i, str(i % 150)) for i in range(200)])
    deliver(source, "two", [(i, str(i)) for i in range(200, 300)])
    expected = [(i, i + 150 if i < 50 else i) for i in range(300)]
    assert (
        collect_sorted_tuples(select_canonical_documents(run()), "doc_id", "keep_id")
        == expected
    )


def test_processed_file_is_reread_only_on_digest_match_and_raises_if_changed(
    source, run
):
    deliver(source, "copied", [(1, "a")])
    deliver(source, "other", [(2, "b")])
    run()
    # Deliberately corrupt this file so that any attempt to read it fails.
    (source / "other.parquet").write_bytes(b"no longer Parquet")
    deliver(source, "late", [(3, "a")])
    assert collect_sorted_tuples(run(), "doc_id", "first_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]

    deliver(source, "copied", [])
    deliver(source, "later", [(4, "a")])
    with pytest.raises(StreamingQueryException, match="A source file changed"):
        run()


def test_empty_source_directory_and_empty_file(source, run):
    assert select_canonical_documents(run()).collect() == []
    deliver(source, "nothing", [])
    assert select_canonical_documents(run()).collect() == []
