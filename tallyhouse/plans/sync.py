"""Incremental ingestion: extract only new or changed archives.

A store can persist the state of the archives it has ingested: a register, their faults, and their typed
records tagged with the source archive. The staged tables share the records' data files, so this state
needs no second copy. A new archive only adds folders, while a changed one rewrites its group's folders.
"""

import os
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from hashlib import sha256
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct, when

from tallyhouse.config import DEFAULT_CONFIG, ROUNDS, ElectionConfig
from tallyhouse.functions.columns import is_in_codes
from tallyhouse.keys import Period
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans.intake import (
    NON_CSV_SOURCES,
    ArchiveIngestion,
    mark_used,
    get_record_tables,
)
from tallyhouse.runtime import materialise, run_concurrently
from tallyhouse.sources.downloads import (
    GEOGRAPHY_SOURCES,
    compute_fingerprints,
    is_present,
    lineage,
    filter_by_source,
)
from tallyhouse.sources.layouts import REQUIRED_CSV_SOURCES, STAGED, Layout
from tallyhouse.sources.readiness import (
    YearReadiness,
    check_readiness,
    find_unusable_files,
)
from tallyhouse.storage.store import Draft, get_period_partition_paths

REGISTER = "archives.register"
FAULTS = "archives.faults"
# Target size of a group of archives that share folders. It bounds the data rewritten when one archive changes.
GROUP_BYTES = 8 << 30

_FINGERPRINT_COLUMNS = ("fonte", "ano", "sha256", "size_bytes", "rules")


class ArchiveCounts(NamedTuple):
    read: int = 0
    reused: int = 0


class _SourceChanges(NamedTuple):
    """`years` covers all added, changed or removed archives; `outdated_years` only replaced or removed ones."""

    read: int = 0
    reused: int = 0
    bytes_to_read: int = 0
    years: Sequence[int | None] = ()
    outdated_years: Sequence[int] = ()


class IncrementalIngestion(ArchiveIngestion):
    """An ingestion that resumes from the store's saved state and reads only new or changed files.

    A file is reused if its URL, size and hash match REGISTER and it was read with the same layouts and offices,
    unless `force` is set. Files no longer in `downloads` are dropped from the state. If `years` is given, only
    those years' archives and the geography are checked, and the rest of the state is left unchanged. Nothing is
    committed until `remember` is called.
    """

    def __init__(
        self,
        downloads: DataFrame,
        store_root: str | os.PathLike,
        config: ElectionConfig = DEFAULT_CONFIG,
        whole_election: bool = False,
        years: Sequence[int] | None = None,
        force: bool = False,
        group_bytes: int = GROUP_BYTES,
        summarised: Sequence[Period] | None = None,
    ):
        year_filter = (
            lit(True)
            if years is None
            else is_in_codes("ano", years) | col("fonte").isin(*GEOGRAPHY_SOURCES)
        )
        super().__init__(
            downloads.filter(year_filter),
            STAGED,
            config,
            whole_election,
            store_root,
            summarised,
        )
        self._in_scope = year_filter & col("fonte").isin(*self.sources)
        self._force = force
        self._group_bytes = group_bytes
        self._changes: dict[str, _SourceChanges] = dict.fromkeys(
            self.sources, _SourceChanges()
        )
        self.has_news = False

    @property
    def archives(self) -> dict[str, ArchiveCounts]:
        """The number of CSV archives read and reused for each table."""
        return {
            layout.table: ArchiveCounts(*self._changes[layout.source][:2])
            for layout in self.layouts
        }

    def changed_periods(self, layout: Layout) -> list[Period]:
        return _periods_for_years(self._changes[layout.source].years)

    def remember(self) -> None:
        """Commit the ingestion's `landing` draft if any file was read or dropped."""
        if self.has_news:
            self.landing.prune([self.landing])
            self.landing.commit()

    def readiness(self) -> list[YearReadiness]:
        return check_readiness(
            self.downloads,
            self.config,
            self.faults.filter("member = ''").select("url", "fault"),
        )

    @cached_property
    def faults(self) -> DataFrame:
        """The faults of the input files, whether found in this run or a previous one."""
        absent_df = filter_by_source(self.downloads, *self.sources).filter(
            ~is_present(self.downloads)
        )
        stored_faults_df = self.landing.table(FAULTS).join(
            self._register(), "url", "left_semi"
        )
        return materialise(
            union_by_name(
                [
                    stored_faults_df,
                    _to_fault_rows(absent_df.withColumn("fault", lit("absent"))),
                ]
            )
        )

    @cached_property
    def _files(self) -> DataFrame:
        return mark_used(self._register(), self.faults.filter("member = ''"))

    def _register(self) -> DataFrame:
        return self.landing.table(REGISTER).filter(self._in_scope)

    def _parse(self) -> None:
        diff_df = materialise(self._compare())
        self._changes |= _collect_changes_by_source(diff_df)
        self.has_news = REGISTER not in self.landing or any(
            changes.years for changes in self._changes.values()
        )
        if not self.has_news:
            return
        outdated_urls_df = diff_df.filter("action IN ('read', 'drop')").select("url")
        if outdated_layouts := [
            layout
            for layout in self.layouts
            if self._changes[layout.source].outdated_years
        ]:
            years = {
                year
                for changes in self._changes.values()
                for year in changes.outdated_years
            }
            self._forget(
                outdated_urls_df,
                outdated_layouts,
                get_period_partition_paths(_periods_for_years(years)),
            )
        fault_dfs = self._read(diff_df.filter("action = 'read'").select("url"))
        if FAULTS in self.landing:
            fault_dfs.append(
                self.landing.table(FAULTS).join(outdated_urls_df, "url", "left_anti")
            )
        entries_df = diff_df.filter("action != 'drop'").selectExpr(
            "url", "if(action = 'read', offered, known) AS entry"
        )
        self.landing.replace_all(
            {
                FAULTS: union_by_name(fault_dfs).hint("rebalance"),
                REGISTER: entries_df.select("url", "entry.*"),
            }
        )

    def _compare(self) -> DataFrame:
        """Compare each URL's incoming (`offered`) and stored (`known`) entry to set `action`: read, reuse, drop or keep."""
        rules_hash = sha256(
            repr((self.layouts, sorted(self.config.offices))).encode()
        ).hexdigest()
        files_df = compute_fingerprints(filter_by_source(self.downloads, *self.sources))
        files_df = files_df.withColumns(
            {"rules": lit(rules_hash), "read_at": current_timestamp()}
        )
        register_df = (
            self.landing.table(REGISTER)
            if REGISTER in self.landing
            else files_df.limit(0)
        )
        entry = struct(*_FINGERPRINT_COLUMNS, "read_at")
        is_unchanged = " AND ".join(
            f"offered.{name} <=> known.{name}" for name in _FINGERPRINT_COLUMNS
        )
        action = f"""CASE WHEN offered IS NULL THEN if(in_scope, 'drop', 'keep')
                          WHEN {is_unchanged} AND NOT {self._force} THEN 'reuse' ELSE 'read' END"""
        return (
            files_df.select("url", entry.alias("offered"))
            .join(
                register_df.select(
                    "url", entry.alias("known"), self._in_scope.alias("in_scope")
                ),
                "url",
                "full",
            )
            .withColumn("action", expr(action))
        )

    def _read(self, urls_df: DataFrame) -> list[DataFrame]:
        """Load the CSV archives in `urls_df` into `landing`, validate the other files, and return all their faults."""
        changed_df = self.downloads.join(
            broadcast_if_small(urls_df), "url", "left_semi"
        )
        groups, fault_dfs = {}, []
        for layout in self.layouts:
            changes = self._changes[layout.source]
            if changes.read or get_record_tables(layout)[0] not in self.landing:
                num_groups = max(
                    min(ceil(changes.bytes_to_read / self._group_bytes), changes.read),
                    1,
                )
                groups[layout] = [
                    changed_df.filter(f"pmod(xxhash64(url), {num_groups}) = {group}")
                    for group in range(num_groups)
                ]
        geography_sources = [
            source
            for source in GEOGRAPHY_SOURCES
            if self.whole_election and self._changes[source].read
        ]
        self._land_with_geography(groups, geography_sources)
        if groups:
            fault_dfs.append(self._faults_of(list(groups)))
        if self.whole_election and any(
            self._changes[source].read for source in NON_CSV_SOURCES
        ):
            non_csv_df = filter_by_source(changed_df, *NON_CSV_SOURCES)
            unusable_df = find_unusable_files(non_csv_df, self.geography)
            fault_dfs.append(
                _to_fault_rows(
                    unusable_df.join(non_csv_df.select("url", "fonte", "ano"), "url")
                )
            )
        return fault_dfs


def sync_downloads(
    downloads: DataFrame,
    store_root: str | os.PathLike,
    force: bool = False,
    config: ElectionConfig = DEFAULT_CONFIG,
    group_bytes: int = GROUP_BYTES,
) -> dict[str, ArchiveCounts]:
    """Sync the store's staged tables to exactly match the current CSV archives, in a single commit.

    Only new and changed archives are extracted, unless `force` is set. Skipped input is recorded in FAULTS,
    and the files in use in `lineage`. Returns the number of archives read and reused for each table.
    """
    with IncrementalIngestion(
        downloads, store_root, config, force=force, group_bytes=group_bytes
    ) as ingestion:
        if ingestion.has_news:
            draft = ingestion.landing
            staging_jobs = [
                partial(
                    ingestion.stage, draft, layout, ingestion.changed_periods(layout)
                )
                for layout in STAGED
            ]
            run_concurrently(draft.spark, staging_jobs)
            draft.replace("lineage", _get_stored_lineage(draft))
            ingestion.remember()
    return ingestion.archives


def _get_stored_lineage(draft: Draft) -> DataFrame:
    used_files_df = draft.table(REGISTER).join(
        draft.table(FAULTS).filter("member = ''"), "url", "left_anti"
    )
    return lineage(used_files_df, draft.periods(*(layout.table for layout in STAGED)))


def _collect_changes_by_source(diff_df: DataFrame) -> dict[str, _SourceChanges]:
    entries_df = diff_df.selectExpr(
        "action", "posexplode(array(offered, known)) AS (is_known, entry)"
    )
    changes_df = (
        entries_df.filter("entry IS NOT NULL AND action != 'keep'")
        .selectExpr(
            "entry.*",
            "CASE WHEN is_known = 0 THEN action WHEN action != 'reuse' THEN 'drop' END AS action",
        )
        .groupBy("fonte")
        .agg(
            expr("count_if(action = 'read')"),
            expr("count_if(action = 'reuse')"),
            expr("sum(if(action = 'read', size_bytes, 0))"),
            expr("collect_set(if(action != 'reuse', struct(ano), NULL)).ano"),
            expr("collect_set(if(action = 'drop', ano, NULL))"),
        )
    )
    return {
        source: _SourceChanges(*changes) for source, *changes in changes_df.collect()
    }


def _to_fault_rows(files_df: DataFrame) -> DataFrame:
    """Convert file-level faults to the FAULTS schema. Severity is `error` only for required CSV archives."""
    severity = when(col("fonte").isin(*REQUIRED_CSV_SOURCES), "error").otherwise(
        "warning"
    )
    return files_df.withColumn("severity", severity).selectExpr(
        "url",
        "'' AS member",
        "fault",
        "'' AS column_name",
        "ano",
        "0L AS bad_rows",
        "severity",
    )


def _periods_for_years(years: Iterable[int | None]) -> list[Period]:
    return [
        Period(year, round_number)
        for year in years
        if year is not None
        for round_number in ROUNDS
    ]
