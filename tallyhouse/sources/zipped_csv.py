"""Read zipped Latin-1 CSV members as string columns, using each member's own header.

Spark's CSV reader cannot open ZIP files, binds columns by position across all files, and cannot split
a file with multiline values. Instead, one stage decompresses members and splits them into blocks of
complete records, a shuffle distributes the blocks, and a second stage parses them with Arrow. Even a
single huge member is therefore parsed in parallel, and no task holds all of it decompressed.

Each member is decompressed only once, so its checksum is verified after its blocks have been emitted. On
failure, a `RECALLED` row is emitted, and downstream consumers must drop all rows from that archive.
"""

import csv
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame

from tallyhouse.arrow import to_record_batch, arrow_schema, iter_rows, rebatch
from tallyhouse.sources.archives import (
    CHUNK_BYTES,
    CorruptArchiveError,
    split_archives_into_tasks,
    is_selected,
    iter_member_chunks,
    open_archive,
)
from tallyhouse.sources.downloads import filter_by_source
from tallyhouse.sources.layouts import Layout

ENCODING, DELIMITER = "latin-1", ";"
PADDING_CHARS = " \N{NO-BREAK SPACE}"
# Null sentinels in the result files. The first set applies to all columns, the second to code columns only.
NULL_MARKERS = ("", "#NULO#", "#NULO", "#NE#", "#NE")
CODE_NULL_MARKERS = ("-1", "-3")

# Lineage and error columns for each row. `fault_columns` is a comma-separated list.
PROVENANCE_SCHEMA = (
    "url string, archive_year int, member string, fault string, fault_columns string"
)
RECALLED = "recalled"
_BLOCK_SCHEMA = "url string, year int, member string, fault string, block int, header array<string>, records binary"
_ROWS_PER_BATCH = 10_000

# Match records the way the CSV parser does: a quote opens a value only at the start of a field. The two
# common field formats (quoted and numeric) are tried first, which is much faster.
_FIELD_PATTERN = rb'(?:"[^"]*+")*+(?!")[^;\r\n]*+'
_RECORDS_PATTERN = re.compile(
    rb'(?:(?:"[^"]*+";|[0-9]++;|%b;)*+%b(?:\r?\n|\r(?=[^\n])))*+'
    % (_FIELD_PATTERN, _FIELD_PATTERN)
)


def read_text_rows(
    downloads: DataFrame, layout: Layout, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a source's records as `PROVENANCE_SCHEMA` plus the declared columns, as trimmed strings or null.

    Invalid input yields a row with a `fault` and no values: `absent`, `unreadable` or `no_member` for
    an archive, `missing_column` for a member, or `ragged_row` for a record whose field count differs
    from the header's. An archive found to be corrupt after emitting rows is marked `RECALLED`.
    """
    archives = split_archives_into_tasks(
        filter_by_source(downloads, layout.source), "url", "ano"
    )
    split_into_blocks = partial(
        _split_archives_into_blocks,
        source=layout.source,
        size=block_bytes,
        schema=arrow_schema(_BLOCK_SCHEMA),
    )
    blocks = archives.mapInArrow(split_into_blocks, _BLOCK_SCHEMA).repartition(
        "url", "member", "block"
    )
    text_schema = ", ".join(
        [PROVENANCE_SCHEMA, *(f"{name} string" for name in layout.columns)]
    )
    return blocks.mapInArrow(
        partial(_read_blocks, layout=layout, schema=arrow_schema(text_schema)),
        text_schema,
    )


def iter_record_blocks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Regroup CSV byte chunks into blocks that end on record boundaries."""
    buffer, remainder_size = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        # Rescan only once the buffer has doubled, so that a very long record is still scanned in linear time.
        if len(buffer) >= 2 * remainder_size:
            if end := _RECORDS_PATTERN.match(buffer).end():
                yield bytes(buffer[:end])
                del buffer[:end]
            remainder_size = len(buffer)
    if buffer:
        yield bytes(buffer)


def resolve_headers(layout: Layout, header: list[str]) -> dict[str, int]:
    """Map each field to the column index of its highest-priority matching header, omitting unmatched fields."""
    matched_headers = {
        field.name: next((h for h in field.headers if h in header), None)
        for field in layout.fields
    }
    return {
        name: header.index(header_name)
        for name, header_name in matched_headers.items()
        if header_name
    }


def _split_header(first_block: bytes) -> tuple[list[str], bytes]:
    text = io.StringIO(first_block.decode(ENCODING), newline="")
    try:
        return (
            next(csv.reader(text, delimiter=DELIMITER), []),
            first_block[text.tell() :],
        )
    except csv.Error:
        return [], b""


def _split_archives_into_blocks(
    batches: Iterator[pa.RecordBatch], source: str, size: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for url, year, task_index, num_tasks, content, uri in iter_rows(batches):
        members, fault = [], "no_member"
        try:
            with open_archive(content, uri) as archive:
                members = [
                    member
                    for member in archive.infolist()
                    if is_selected(source, year, member.filename)
                ]
                for member in members[task_index::num_tasks]:
                    blocks = iter_record_blocks(
                        iter_member_chunks(archive, member, size)
                    )
                    header, first_records = _split_header(next(blocks, b""))
                    for block_index, records in enumerate(
                        chain([first_records], blocks)
                    ):
                        yield to_record_batch(
                            [
                                (
                                    url,
                                    year,
                                    member.filename,
                                    None,
                                    block_index,
                                    header,
                                    records,
                                )
                            ],
                            schema,
                        )
        except CorruptArchiveError:
            fault = "absent" if content is None and uri is None else "unreadable"
            if members:
                yield to_record_batch(
                    [(url, year, "", RECALLED, 0, None, None)], schema
                )
        if not members and task_index == 0:
            yield to_record_batch([(url, year, "", fault, 0, None, None)], schema)


def _read_blocks(
    blocks: Iterator[pa.RecordBatch], layout: Layout, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for table in rebatch(_parse_blocks(blocks, layout, schema), _ROWS_PER_BATCH):
        for field in layout.fields:
            trimmed = pc.utf8_trim(table[field.name], PADDING_CHARS)
            is_null_marker = pc.is_in(
                trimmed,
                pa.array(
                    NULL_MARKERS + CODE_NULL_MARKERS if field.code else NULL_MARKERS
                ),
            )
            cleaned = pc.if_else(is_null_marker, pa.scalar(None, pa.string()), trimmed)
            table = table.set_column(
                schema.get_field_index(field.name), field.name, cleaned
            )
        yield from table.to_batches()


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], layout: Layout, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for url, year, member, fault, block_index, header, records in iter_rows(batches):
        provenance = {"url": url, "archive_year": year, "member": member}
        positions = resolve_headers(layout, header or [])
        missing_columns = [
            field.name
            for field in layout.fields
            if field.required and field.name not in positions
        ]
        if fault:
            yield _build_text_batch(schema, 1, **provenance, fault=fault)
        elif missing_columns and block_index == 0:
            yield _build_text_batch(
                schema,
                1,
                **provenance,
                fault="missing_column",
                fault_columns=",".join(missing_columns),
            )
        elif records and not missing_columns:
            table, ragged_count = _parse_records(records, len(header), positions)
            for batch in table.to_batches():
                yield _build_text_batch(
                    schema,
                    len(batch),
                    **provenance,
                    **dict(zip(positions, batch, strict=True)),
                )
            if ragged_count:
                yield _build_text_batch(
                    schema, ragged_count, **provenance, fault="ragged_row"
                )


def _parse_records(
    records: bytes, num_columns: int, positions: dict[str, int]
) -> tuple[pa.Table, int]:
    """Return the string columns at `positions` for records with `num_columns` fields, and the ragged row count."""
    ragged_widths: list[int] = []

    def skip_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_widths.append(row.actual_columns)
        return "skip"

    utf8_bytes = records.decode(ENCODING).encode()
    selected_columns = [str(position) for position in positions.values()]
    table = arrow_csv.read_csv(
        pa.BufferReader(utf8_bytes),
        arrow_csv.ReadOptions(
            column_names=[str(position) for position in range(num_columns)],
            block_size=len(utf8_bytes) + 1,
            use_threads=False,
        ),
        arrow_csv.ParseOptions(
            delimiter=DELIMITER,
            newlines_in_values=True,
            invalid_row_handler=skip_invalid_row,
        ),
        arrow_csv.ConvertOptions(
            include_columns=selected_columns,
            column_types=dict.fromkeys(selected_columns, pa.string()),
            check_utf8=False,
        ),
    )
    return table, len(ragged_widths)


def _build_text_batch(
    schema: pa.Schema, size: int, /, **column_values: pa.Array | str | int | None
) -> pa.RecordBatch:
    """Build a batch of `size` rows from the given arrays and constants, filling all other columns with nulls."""

    def build_column(field: pa.Field) -> pa.Array:
        value = column_values.get(field.name)
        return (
            value
            if isinstance(value, pa.Array)
            else pa.repeat(pa.scalar(value, field.type), size)
        )

    return pa.record_batch([build_column(field) for field in schema], schema=schema)
