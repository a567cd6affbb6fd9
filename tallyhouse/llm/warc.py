"""Write web archives (WARC 1.1) together with an index, and read records by index lookup.

Each record is a separate gzip member, so it can be read from its byte range alone. The index is a
Parquet table of each record's file, offset, length, URL and payload digest. A reader filters the
index, sorts the selected ranges, and coalesces nearby ranges into a single read.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from tallyhouse.arrow import to_record_batch, arrow_schema, iter_rows
from tallyhouse.functions.lists import asc_nulls_last_key, make_struct
from tallyhouse.llm.frames import with_salted_aggregates
from tallyhouse.operators.joins import join_summary
from tallyhouse.runtime import get_shuffle_partitions
from tallyhouse.storage.folders import Folder, resolve_folder_uri

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
# Reading through a gap up to this size is cheaper than issuing a separate read.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 8 << 20

_RECORDS_PER_ARCHIVE = 100_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INDEX_SCHEMA = (
    "page_id bigint, url string, payload_digest string, record_id string, record_type string, "
    "file string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, record_type string, refers_to_record string, payload binary"
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload_digest: str
    record_id: str
    payload: bytes
    original_id: str | None
    original_url: str | None


class ByteRange(NamedTuple):
    file: str
    offset: int
    length: int


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for every row of `pages` (`page_id`, `url`, `html`) into a new folder, and return the index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least `min_revisit_bytes`
    are deduplicated: the first page by ID and then URL (nulls last) becomes the response record, and the
    others become revisit records without a payload. Duplicate rows produce duplicate records. A null URL is
    written as `about:blank`, while the index stores every URL unchanged. Other columns are ignored.

    Each task attempt writes its own files, and the index references only files from successful attempts.
    """
    spark = pages.sparkSession
    uri = resolve_folder_uri(pages.sparkSession, folder)
    hashed_df = (
        pages.select(
            "page_id",
            "url",
            coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        )
        .withColumn("payload_digest", sha2("payload", 256))
        .withColumn("record_id", _record_id())
    )
    sort_key = make_struct(
        id_order=asc_nulls_last_key("page_id"),
        url_order=asc_nulls_last_key("url"),
        record_id="record_id",
    )
    with_first_df = with_salted_aggregates(
        hashed_df, ["payload_digest"], "record_id", first=(F.min(sort_key), F.min)
    )
    is_revisit = (F.length("payload") >= min_revisit_bytes) & (
        col("record_id") != col("first.record_id")
    )
    records_df = with_first_df.withColumns(
        {
            "original_id": when(is_revisit, col("first.record_id")),
            "original_url": col("first.url_order.value"),
        }
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_partition,
        uri=uri,
        date=date,
        archive_bytes=archive_bytes,
        schema=arrow_schema(_INDEX_SCHEMA),
    )
    records_df.select(*_Page._fields).mapInArrow(write_fn, _INDEX_SCHEMA).write.parquet(
        f"{uri}/index"
    )
    return read_index(spark, uri)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        f"{resolve_folder_uri(spark, folder)}/index"
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the pages for the given index rows, returning `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit record gets the payload of the response it references, even if that response is not in
    `index_df`, and the response's page ID as `refers_to`.
    """
    responses_df = read_records(
        index_df.filter(col("record_type") == RESPONSE), folder, "url"
    )
    revisits_df = read_records(
        index_df.filter(col("record_type") == REVISIT), folder, "url"
    ).select(
        struct("page_id", "url", "record_type").alias("revisit"),
        col("refers_to_record").alias("record_id"),
    )
    response_ranges_df = (
        read_index(index_df.sparkSession, folder)
        .filter(col("record_type") == RESPONSE)
        .groupBy("record_id")
        .agg(F.min(struct(*ByteRange._fields)).alias("place"))
        .select("record_id", "place.*")
    )
    resolved_df = read_records(
        join_summary(revisits_df, response_ranges_df, ["record_id"]), folder, "revisit"
    )
    revisit_pages_df = resolved_df.select(
        "revisit.*", col("page_id").alias("refers_to"), "payload"
    )
    return revisit_pages_df.unionByName(
        responses_df.drop("refers_to_record"), allowMissingColumns=True
    )


def read_records(entries: DataFrame, folder: str, *carried: str) -> DataFrame:
    """Read the record at each index entry's byte range, passing through the `carried` columns.

    Returns the `carried` columns followed by the record's `page_id`, `record_type`, `refers_to_record`
    and stored `payload`. Fails if a record is corrupt or does not match the entry's `record_id`.
    """
    spark = entries.sparkSession
    ranges_df = entries.select(*ByteRange._fields, "record_id", *carried)
    # Partitioning on the pass-through columns too avoids skew when many entries reference one record. The explicit
    # partition count stops AQE from coalescing the small index rows into a few tasks that each read a lot of data.
    partitioned_df = ranges_df.repartitionByRange(
        get_shuffle_partitions(spark), "file", "offset", *carried
    )
    read_fn = partial(
        _read_partition,
        uri=resolve_folder_uri(spark, folder),
        carried=carried,
        schema=arrow_schema(_RECORD_SCHEMA),
    )
    output_schema = ", ".join(
        filter(None, [entries.select(*carried).schema.toDDL(), _RECORD_SCHEMA])
    )
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_fn, output_schema
    )


def coalesce_ranges(
    ranges: Iterable[ByteRange],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[ByteRange]]:
    """Group sorted byte ranges so that each group can be fetched with a single read."""
    group: list[ByteRange] = []
    for byte_range in ranges:
        if group and (
            byte_range.file != group[0].file
            or byte_range.offset - group[-1].offset - group[-1].length > max_gap
            or byte_range.offset + byte_range.length - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _record_id() -> Column:
    """Build a deterministic, name-based UUID, so that a revisit can reference its response before either is written."""
    hex_digest = md5(to_json(struct("page_id", "url", "payload_digest")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    date: str,
    archive_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    pages = map(_Page._make, iter_rows(batches))

    def iter_gzip_members(
        first_page: _Page, file: str, index_rows: list[tuple]
    ) -> Iterator[bytes]:
        offset = 0
        for page in chain([first_page], pages):
            member = gzip.compress(_format_record(page, date), compresslevel=3, mtime=0)
            record_type = REVISIT if page.original_id else RESPONSE
            index_rows.append(
                (
                    page.page_id,
                    page.url,
                    page.payload_digest,
                    page.record_id,
                    record_type,
                    file,
                    offset,
                    len(member),
                )
            )
            yield member
            offset += len(member)
            if offset >= archive_bytes or len(index_rows) >= _RECORDS_PER_ARCHIVE:
                return

    for page in pages:
        file, index_rows = f"archives/{uuid.uuid4().hex}.warc.gz", []
        folder.write(file, iter_gzip_members(page, file, index_rows))
        yield to_record_batch(index_rows, schema)


def _format_record(page: _Page, date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % len(page.payload)
    headers = {
        "WARC-Type": REVISIT if page.original_id else RESPONSE,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{page.payload_digest}",
        "Page-ID": page.page_id,
    }
    if page.original_id:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page.original_id,
            "WARC-Refers-To-Target-URI": _escape_target_uri(page.original_url),
            "WARC-Refers-To-Date": date,
        }
    else:
        block += page.payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode the URL, including spaces and control characters, to prevent header injection."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _read_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    carried: tuple[str, ...],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    for batch in batches:
        members = _fetch_ranges(
            folder,
            map(ByteRange, *(batch[name].to_pylist() for name in ByteRange._fields)),
        )
        records, buffered_bytes, row_offset = [], 0, 0
        for member, record_id in zip(
            members, batch["record_id"].to_pylist(), strict=True
        ):
            content = gzip.decompress(member)
            records.append(_parse_record(content, record_id))
            buffered_bytes += len(content)
            if buffered_bytes >= MAX_READ_BYTES or row_offset + len(records) == len(
                batch
            ):
                columns = (
                    batch.select(carried).slice(row_offset, len(records)).columns
                    + to_record_batch(records, schema).columns
                )
                yield pa.record_batch(columns, [*carried, *schema.names])
                records, buffered_bytes, row_offset = [], 0, row_offset + len(records)


def _fetch_ranges(folder: Folder, ranges: Iterable[ByteRange]) -> Iterator[bytes]:
    for group in coalesce_ranges(ranges):
        start = group[0].offset
        with folder.open(group[0].file) as archive:
            content = archive.read_at(
                group[-1].offset + group[-1].length - start, start
            )
        for _, offset, length in group:
            yield content[offset - start : offset - start + length]


def _parse_record(content: bytes, record_id: str) -> tuple:
    header_bytes, _, body = content.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    if headers.get("WARC-Record-ID") != record_id:
        raise ValueError(f"The index does not point at the record {record_id}")
    payload = body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
    return page_id, headers["WARC-Type"], headers.get("WARC-Refers-To"), payload
