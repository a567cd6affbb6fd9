"""Validate downloaded files and check that each year has the inputs a run requires."""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from tallyhouse.arrow import to_record_batch, arrow_schema, iter_rows
from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.archives import (
    CorruptArchiveError,
    is_selected,
    iter_member_chunks,
    open_archive,
)
from tallyhouse.sources.downloads import (
    GAZETTEER_SOURCE,
    GEOGRAPHY_SOURCES,
    MESH_SOURCE,
    PHOTO_SOURCE,
    compute_fingerprints,
    filter_by_source,
    select_file_inputs,
)
from tallyhouse.sources.gazetteer import find_gazetteer_faults
from tallyhouse.sources.layouts import CSV_SOURCES, REQUIRED_CSV_SOURCES
from tallyhouse.sources.meshes import find_mesh_faults
from tallyhouse.sources.photos import is_photo

SOURCES = (*CSV_SOURCES, PHOTO_SOURCE, *GEOGRAPHY_SOURCES)

_FAULT_SCHEMA = "url string, fault string"


class SourceState(NamedTuple):
    """File counts for one source and year. `status` is `absent`, `unusable`, `partial` or `complete`."""

    source: str
    required: bool
    files: int
    usable: int
    status: str

    @property
    def suffices(self) -> bool:
        """Whether enough files are usable: at least one for geography sources, and all of them otherwise."""
        return (
            self.usable > 0
            if self.source in GEOGRAPHY_SOURCES
            else self.status == "complete"
        )


class YearReadiness(NamedTuple):
    year: int
    sources: list[SourceState]

    @property
    def failing(self) -> list[str]:
        return [
            state.source
            for state in self.sources
            if state.required and not state.suffices
        ]

    @property
    def absent_optional(self) -> list[str]:
        return [
            state.source
            for state in self.sources
            if not state.required and state.status == "absent"
        ]


def check_readiness(
    downloads: DataFrame,
    config: ElectionConfig = DEFAULT_CONFIG,
    unusable: DataFrame | None = None,
) -> list[YearReadiness]:
    """Return the state of every source for each configured year, including sources with no files.

    No files are opened if `unusable` is provided.
    """
    unusable = find_unusable_files(downloads) if unusable is None else unusable
    year = when(~col("fonte").isin(*GEOGRAPHY_SOURCES), col("ano"))
    files = (
        filter_by_source(downloads, *SOURCES)
        .select("url", "fonte", "ano")
        .join(unusable, "url", "left")
    )
    counts_df = files.groupBy("fonte", year).agg(
        count("*"), expr("count_if(fault IS NULL)"), expr("count_if(fault = 'absent')")
    )
    counts_by_key = {
        (source, year): counts for source, year, *counts in counts_df.collect()
    }

    def get_source_state(source: str, year: int) -> SourceState:
        total, usable, absent = counts_by_key.get(
            (source, None if source in GEOGRAPHY_SOURCES else year), (0, 0, 0)
        )
        if usable:
            status = "complete" if usable == total else "partial"
        else:
            status = "absent" if absent == total else "unusable"
        return SourceState(
            source,
            source in (*REQUIRED_CSV_SOURCES, *GEOGRAPHY_SOURCES),
            total,
            usable,
            status,
        )

    return [
        YearReadiness(year, [get_source_state(source, year) for source in SOURCES])
        for year in sorted(config.years)
    ]


def find_unusable_files(
    downloads: DataFrame, geography: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the `url` and `fault` of every unusable file. The contents of CSV members are not validated.

    Sources with parsed parts in `geography` are validated from those parts, without reopening their files.
    """
    parsed_gazetteer, parsed_meshes = map(
        (geography or {}).get, (GAZETTEER_SOURCE, MESH_SOURCE)
    )
    archives = select_file_inputs(
        filter_by_source(downloads, *CSV_SOURCES, PHOTO_SOURCE), "url", "fonte", "ano"
    )
    archive_faults = archives.mapInArrow(
        partial(_validate_archives, schema=arrow_schema(_FAULT_SCHEMA)), _FAULT_SCHEMA
    )
    return union_by_name(
        [
            archive_faults,
            find_gazetteer_faults(downloads, parsed_gazetteer),
            find_mesh_faults(downloads, parsed_meshes),
        ]
    )


def get_usable_fingerprints(downloads: DataFrame) -> DataFrame:
    return compute_fingerprints(filter_by_source(downloads, *SOURCES)).join(
        find_unusable_files(downloads), "url", "left_anti"
    )


def _validate_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for url, *archive_args in iter_rows(batches):
        if fault := _check_archive(*archive_args):
            yield to_record_batch([(url, fault)], schema)


def _check_archive(
    source: str, year: int | None, content: bytes | None, uri: str | None
) -> str | None:
    if content is None and uri is None:
        return "absent"
    member_filter = (
        is_photo if source == PHOTO_SOURCE else partial(is_selected, source, year)
    )
    try:
        with open_archive(content, uri) as archive:
            members = [
                member
                for member in archive.infolist()
                if member_filter(member.filename)
            ]
            for member in members:
                sum(map(len, iter_member_chunks(archive, member)))
    except CorruptArchiveError:
        return "unreadable"
    return None if members or source == PHOTO_SOURCE else "no_member"
