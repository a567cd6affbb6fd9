"""Read downloaded ZIP archives on the executors, from in-memory bytes or by URI."""

import lzma
import posixpath
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from urllib.parse import quote
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.arrow import to_record_batch, arrow_schema, iter_rows
from tallyhouse.operators.frames import spread
from tallyhouse.runtime import materialise, get_shuffle_partitions
from tallyhouse.sources.downloads import filter_by_source, select_file_inputs
from tallyhouse.sources.layouts import CSV_SOURCES
from tallyhouse.storage.folders import RunOwnedFolder, resolve_folder_uri, open_content

CHUNK_BYTES = 1 << 20
# An archive opened by URI is split across this many tasks, each extracting one shard of its members.
TASKS_PER_ARCHIVE = 32

# Exceptions the standard library raises for truncated, corrupt, encrypted or non-ZIP input.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
    OverflowError,
)

_MEMBERS_SCHEMA = (
    "url string, member string, fonte string, ano int, size_bytes bigint, selected boolean, "
    "sha256 string, extracted_to string"
)


class CorruptArchiveError(Exception):
    """Raised when an archive cannot be listed, or a member fails decompression or checksum validation."""


def is_selected(source: str, year: int | None, member: str) -> bool:
    """Return whether a member has rows for the source and year. `_BRASIL` is skipped as it duplicates the others."""
    stem = f"{source}_{year}"
    matches_source = member == f"{stem}.csv" or (
        member.startswith(f"{stem}_") and member.endswith(".csv")
    )
    return year is not None and matches_source and not member.endswith("_BRASIL.csv")


def split_archives_into_tasks(downloads: DataFrame, *columns: str) -> DataFrame:
    """Return one row per extraction task, with `columns`, `share`, `shares`, `content` and `uri`.

    `share` is the shard index and `shares` is the shard count. An archive passed as bytes gets a single
    shard, since each shard would need its own copy of the content.
    """
    if "uri" not in downloads.columns:
        return select_file_inputs(downloads, *columns, "0 AS share", "1 AS shares")
    shard_exprs = (
        f"explode(sequence(0, {TASKS_PER_ARCHIVE - 1})) AS share",
        f"{TASKS_PER_ARCHIVE} AS shares",
    )
    num_partitions = get_shuffle_partitions(downloads.sparkSession)
    return select_file_inputs(downloads, *columns, *shard_exprs).repartition(
        num_partitions, "uri", "share"
    )


@contextmanager
def open_archive(content: bytes | None, uri: str | None) -> Iterator[ZipFile]:
    """Open a ZIP archive. Only the central directory is read, so a corrupt member is not detected until extraction."""
    with open_content(content, uri) as file:
        try:
            archive = ZipFile(file)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            raise CorruptArchiveError from error
        yield archive


def iter_member_chunks(
    archive: ZipFile, member: ZipInfo, size: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield a member's decompressed bytes in chunks to keep memory usage bounded."""
    try:
        with archive.open(member) as stream:
            yield from iter(partial(stream.read, size), b"")
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise CorruptArchiveError from error


def extract_archives(downloads: DataFrame, folder: str) -> DataFrame:
    """Extract the selected members of all CSV archives into `folder` and return one row per member.

    Archives never share a subdirectory, so identical member names don't collide. `extracted_to` is relative
    to `folder`; both it and `sha256` are null for unselected members. A corrupt archive produces no rows,
    though other tasks may have extracted its valid members. The files are raw and may contain PII,
    so `folder` should be scratch storage.
    """
    archives = filter_by_source(downloads, *CSV_SOURCES)
    tasks = split_archives_into_tasks(
        archives if "uri" in archives.columns else spread(archives),
        "url",
        "fonte",
        "ano",
    )
    extract = partial(
        _extract_partition,
        folder=resolve_folder_uri(downloads.sparkSession, folder),
        schema=arrow_schema(_MEMBERS_SCHEMA),
    )
    members = materialise(tasks.mapInArrow(extract, _MEMBERS_SCHEMA))
    return members.join(
        members.filter("member IS NULL").select("url"), "url", "left_anti"
    )


def _extract_partition(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Extract each shard's selected members. An output row with a null `member` marks the archive as corrupt."""
    for url, source, year, shard_index, num_shards, *content_and_uri in iter_rows(
        batches
    ):
        output_dir = RunOwnedFolder(folder, "archive-")
        rows = []
        try:
            with open_archive(*content_and_uri) as archive:
                for index, member in islice(
                    enumerate(archive.infolist()), shard_index, None, num_shards
                ):
                    path = digest = None
                    if selected := is_selected(source, year, member.filename):
                        name = f"{index}-{quote(posixpath.basename(member.filename))}"
                        path, digest = (
                            f"{output_dir.name}/{name}",
                            output_dir.write(name, iter_member_chunks(archive, member))[
                                1
                            ],
                        )
                    rows.append(
                        (
                            url,
                            member.filename,
                            source,
                            year,
                            member.file_size,
                            selected,
                            digest,
                            path,
                        )
                    )
        except CorruptArchiveError:
            output_dir.remove()
            rows = [{"url": url}]
        yield to_record_batch(rows, schema)
