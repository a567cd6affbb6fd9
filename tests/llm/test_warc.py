import gzip
import re

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallyhouse.llm import queries, sql, warc
from tallyhouse.llm.warc import ByteRange, coalesce_ranges, read_pages, write_archives
from tallyhouse.operators.frames import create_literal_df
from tests.support.compare import assert_same_rows, collect_sorted_tuples

DUPLICATE_PAYLOAD = "é" * 50
# Synthetic test data: a payload and a URL that mimic WARC headers.
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
HEADER_INJECTION_URL = "http://example.org/a b\r\nWARC-Type: revisit"
PAGES = [
    (1, "http://example.org/1", DUPLICATE_PAYLOAD),
    (1, "http://example.org/1", DUPLICATE_PAYLOAD),
    (2, HEADER_INJECTION_URL, DUPLICATE_PAYLOAD),
    (None, None, DUPLICATE_PAYLOAD),
    (3, "http://example.org/3", "x" * 99),
    (4, "http://example.org/4", "x" * 99),
    (5, "http://example.org/5", None),
    (6, "", RECORD_LIKE_PAYLOAD),
    (7, "http://example.org/7", "long " * 3_000_000),
]


def make_pages_df(spark, rows):
    df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns(
        {name: lit("extra") for name in ("payload", "first", "offset", "record_id")}
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    return archive_dir, write_archives(
        make_pages_df(spark, PAGES), str(archive_dir), archive_bytes=1000
    )


def test_report_matches_sql(spark, data_dir, stated):
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir), stated(sql.WARC_ROUND_TRIP)
    )


def test_round_trip_preserves_every_page(archive):
    archive_dir, index_df = archive
    pages = read_pages(index_df, str(archive_dir)).collect()
    assert sorted(
        ((page.page_id, page.url, page.payload.decode()) for page in pages), key=str
    ) == sorted(((page_id, url, html or "") for page_id, url, html in PAGES), key=str)
    assert {
        (page.page_id, page.refers_to)
        for page in pages
        if page.record_type == "revisit"
    } == {(2, 1), (None, 1)}
    assert {page.refers_to for page in pages if page.record_type == "response"} == {
        None
    }


def test_revisit_resolves_payload_when_response_is_filtered_out(archive):
    archive_dir, index_df = archive
    selected_df = read_pages(index_df.filter("page_id = 2"), str(archive_dir))
    assert collect_sorted_tuples(selected_df, "url", "refers_to", "payload") == [
        (HEADER_INJECTION_URL, 1, DUPLICATE_PAYLOAD.encode())
    ]


def test_index_covers_files_with_contiguous_well_formed_records(archive):
    archive_dir, index_df = archive
    end_offsets = {}
    for entry in index_df.orderBy("file", "offset").collect():
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        record = gzip.decompress(
            (archive_dir / entry.file).read_bytes()[
                entry.offset : end_offsets[entry.file]
            ]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        )
        assert (
            body[int(re.search(rb"\nContent-Length: (\d+)", header)[1]) :]
            == b"\r\n\r\n"
        )
        assert (DUPLICATE_PAYLOAD.encode() in body) == (entry.page_id == 1)
    assert len(end_offsets) > 1 and all(
        (archive_dir / file).stat().st_size == end for file, end in end_offsets.items()
    )


def test_rejects_index_with_mismatched_record_id(archive):
    archive_dir, index_df = archive
    with pytest.raises(PythonException, match="does not point"):
        read_pages(
            index_df.filter("page_id = 3").withColumn("record_id", lit("other")),
            str(archive_dir),
        ).collect()


def test_index_excludes_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_partition = warc._write_partition

    def fail_on_first_attempt(*args, **kwargs):
        yield from write_partition(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    monkeypatch.setattr(warc, "_write_partition", fail_on_first_attempt)
    index_df = write_archives(make_pages_df(spark, PAGES[4:7]), str(tmp_path))
    assert collect_sorted_tuples(read_pages(index_df, str(tmp_path)), "page_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert (
        len(list(tmp_path.glob("archives/*")))
        == 2 * index_df.select("file").distinct().count()
    )


def test_coalesces_nearby_byte_ranges():
    ranges = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 15, 5),
        ("a", 26, 10),
        ("a", 36, 40),
        ("b", 76, 1),
    ]
    groups = coalesce_ranges(map(ByteRange._make, ranges), max_gap=5, max_read=40)
    assert list(groups) == [ranges[:3], ranges[3:4], ranges[4:5], ranges[5:]]


def test_empty_table(spark, tmp_path):
    assert (
        read_pages(
            write_archives(make_pages_df(spark, []), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
