"""Parse CSV archives once to determine which elections can be loaded and write their rows to a landing area."""

import os
from collections.abc import Mapping, Sequence
from enum import StrEnum
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    input_file_name,
    isnull,
    lit,
    regexp_extract,
    when,
)

from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.votes import in_periods
from tallyhouse.keys import PERIOD_KEY, Period
from tallyhouse.operators.frames import (
    create_literal_df,
    collect_periods,
    union_by_name,
    union_with_label,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.runtime import (
    materialise,
    run_concurrently,
    new_scratch_path,
    using_settings,
)
from tallyhouse.sources import conform
from tallyhouse.sources.archives import CHUNK_BYTES
from tallyhouse.sources.downloads import (
    GAZETTEER_SOURCE,
    GEOGRAPHY_SOURCES,
    MESH_SOURCE,
    PHOTO_SOURCE,
    compute_fingerprints,
    lineage,
    filter_by_source,
)
from tallyhouse.sources.gazetteer import gazetteer_parts
from tallyhouse.sources.layouts import CANDIDATE_VOTES, STAGED, Layout
from tallyhouse.sources.meshes import mesh_parts
from tallyhouse.sources.photos import list_photos, photo_allowlist
from tallyhouse.sources.readiness import find_unusable_files
from tallyhouse.storage.store import (
    Draft,
    Store,
    get_period_partition_paths,
    get_schema_ddl,
)

NON_CSV_SOURCES = (PHOTO_SOURCE, *GEOGRAPHY_SOURCES)

# Each task writes few partitions (period and lane), so keeping a writer open for each avoids a sort before the write.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 32}
# Limit Arrow batch size: each row holds a whole archive or CSV chunk, and a Python worker keeps several copies of a batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * CHUNK_BYTES}
_SKIPPED, _STATES, _NATIONAL = _LANES = range(3)
_GEOGRAPHY_PARTS = {GAZETTEER_SOURCE: gazetteer_parts, MESH_SOURCE: mesh_parts}


class LoadStatus(StrEnum):
    LOADED = "loaded"
    FAILED = "load_failed"
    NO_DATA = "no_data"


def get_record_tables(layout: Layout) -> list[str]:
    """Return a layout's landing table names: one for state files, plus one for national files if it has a fallback."""
    return [
        f"{layout.table}.records",
        *([f"{layout.table}.national"] if layout.national_fallback else []),
    ]


class LoadInspection:
    """A dry run of a CSV archive load. Records are parsed and counted, but not written.

    With `whole_election`, the reports also cover the photos and geography that a full run loads.
    """

    def __init__(
        self,
        downloads: DataFrame,
        layouts: Sequence[Layout] = STAGED,
        config: ElectionConfig = DEFAULT_CONFIG,
        whole_election: bool = False,
    ):
        self.spark = downloads.sparkSession
        self.downloads = downloads
        self.layouts = layouts
        self.config = config
        self.whole_election = whole_election
        self.sources = [
            *(layout.source for layout in layouts),
            *(NON_CSV_SOURCES if whole_election else ()),
        ]
        self.geography: dict[str, DataFrame] = {}

    @cached_property
    def faults(self) -> DataFrame:
        """All skipped archives, archive members and rows, with the reason for each."""
        return materialise(self._faults_of(self.layouts))

    def status(self, period: Period) -> LoadStatus:
        """Return the period's load status. It is loadable if it has candidate votes and its year has no faulty archive."""
        if period.year in self._failed_years:
            return LoadStatus.FAILED
        return (
            LoadStatus.LOADED
            if period in self._periods_with_votes
            else LoadStatus.NO_DATA
        )

    @cached_property
    def lineage(self) -> DataFrame:
        """The URL, hash and size of each file used by a loadable period. Unusable files are excluded."""
        loadable_periods = [
            period
            for period in self.config.periods
            if self.status(period) is LoadStatus.LOADED
        ]
        return lineage(self._files.filter("used"), loadable_periods)

    @cached_property
    def _files(self) -> DataFrame:
        """The fingerprints of all available files, with a `used` flag for those that have usable content."""
        unusable_dfs = [self.faults.filter("member = ''")]
        if self.whole_election:
            unusable_dfs.append(
                find_unusable_files(
                    filter_by_source(self.downloads, *NON_CSV_SOURCES), self.geography
                )
            )
        return mark_used(
            compute_fingerprints(filter_by_source(self.downloads, *self.sources)),
            union_by_name(unusable_dfs),
        )

    @cached_property
    def _counts(self) -> DataFrame:
        with using_settings(self.spark, _SMALL_BATCH_CONF):
            return _count_records(
                {
                    layout.table: self._records(self.downloads, layout)
                    for layout in self.layouts
                }
            )

    @cached_property
    def _failed_years(self) -> set[int]:
        return {
            year
            for (year,) in self.faults.filter("severity = 'error'")
            .select("ano")
            .distinct()
            .collect()
        }

    @cached_property
    def _periods_with_votes(self) -> list[Period]:
        return collect_periods(
            self._counts.filter(col("table_name") == CANDIDATE_VOTES.table)
        )

    def _faults_of(self, layouts: Sequence[Layout]) -> DataFrame:
        counts_df = self._counts
        return union_by_name(
            conform.faults(counts_df.filter(col("table_name") == layout.table), layout)
            for layout in layouts
        )

    def _records(self, archives: DataFrame, layout: Layout) -> DataFrame:
        """Parse the archives, setting the period columns to null for records that are not loadable."""
        is_loadable = conform.is_loadable_record(layout, self.config)
        return conform.read_records(archives, layout).withColumns(
            {key: when(is_loadable, col(key)) for key in PERIOD_KEY}
        )


class ArchiveIngestion(LoadInspection):
    """Parse CSV archives once into typed landing directories that tables at `store_root` can register without copying.

    Use as a context manager: it parses on entry and removes unreferenced directories on exit.
    `faults`, `lineage` and `summary` remain readable after exit if they were accessed inside the block.
    `geography` holds the parts of each geography source parsed along with the archives.
    If `summarised` is given, `summary` reads and reports on only those periods.
    """

    def __init__(
        self,
        downloads: DataFrame,
        layouts: Sequence[Layout] = STAGED,
        config: ElectionConfig = DEFAULT_CONFIG,
        whole_election: bool = False,
        store_root: str | os.PathLike | None = None,
        summarised: Sequence[Period] | None = None,
    ):
        super().__init__(downloads, layouts, config, whole_election)
        self.landing = Draft(
            self.spark, store_root or new_scratch_path(self.spark, "intake")
        )
        self._summarised = summarised
        self._takers: set[Draft] = set()

    def __enter__(self) -> Self:
        try:
            self._parse()
        except BaseException:
            self.landing.discard()
            raise
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.landing.prune(self._takers - {self.landing})

    def kept(
        self, layout: Layout, periods: Sequence[Period] | None = None
    ) -> DataFrame:
        """Return the valid, in-scope records with their `url` and `member`, before the national fallback is applied."""
        records_df = union_by_name(map(self.landing.table, get_record_tables(layout)))
        return records_df if periods is None else records_df.filter(in_periods(periods))

    def rows(
        self, layout: Layout, periods: Sequence[Period] | None = None
    ) -> DataFrame:
        return conform.to_staged_rows(self.kept(layout, periods), layout)

    def stage(self, draft: Draft, layout: Layout, periods: Sequence[Period]) -> None:
        """Replace the table's partitions for `periods` with the parsed rows. Only national fallback rows are rewritten."""
        if draft.root.uri != self.landing.root.uri:
            raise ValueError(
                f"These archives were parsed for {self.landing.root.uri}, not for {draft.root.uri}"
            )
        self._takers.add(draft)
        state_table, *national_tables = get_record_tables(layout)
        partitions = get_period_partition_paths(periods)
        draft.adopt(
            layout.table,
            layout.schema,
            self.landing.listed(state_table, partitions),
            partitions,
        )
        if any(self.landing.listed(table, partitions) for table in national_tables):
            fallback_df = conform.get_fallback_records(self.kept(layout, periods))
            draft.append(layout.table, fallback_df.select(*layout.columns))

    def is_staged(self, store: Store, layout: Layout, period: Period) -> bool:
        """Return whether the store's table references all of the period's parsed directories."""
        parsed_dirs = self.landing.listed(
            get_record_tables(layout)[0], get_period_partition_paths([period])
        )
        return set(parsed_dirs) <= set(store.listed(layout.table))

    def fallback_use(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Return the periods and municipalities whose presidential rows came from the national file, per table."""
        fallback_layouts = [
            layout for layout in self.layouts if layout.national_fallback
        ]
        return union_with_label(
            "table_name",
            {
                layout.table: conform.fallback_use(self.kept(layout, periods))
                for layout in fallback_layouts
            },
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The load `status`, load metrics and source availability for each period and table.

        Metrics are zero for an unsuccessful load. `archives` counts the year's usable archives. If there
        are none, `source` is `absent` when no file exists and `unusable` otherwise.
        """
        keys = [*PERIOD_KEY, "table_name"]
        metric_columns = ["row_count", "fallback_municipalities", "missing_photos"]
        source_by_table = {layout.table: layout.source for layout in self.layouts}
        get_staged_rows = partial(self.rows, periods=self._summarised)
        dfs_by_table = {
            layout.table: get_staged_rows(layout).selectExpr(
                *PERIOD_KEY, "1 AS row_count"
            )
            for layout in self.layouts
        }
        if self.whole_election:
            source_by_table["photos"] = PHOTO_SOURCE
            dfs_by_table["photos"] = photo_allowlist(
                list_photos(self.downloads), get_staged_rows(CANDIDATE_VOTES)
            ).selectExpr(
                *PERIOD_KEY,
                "int(status = 'stored') AS row_count",
                "int(status = 'missing') AS missing_photos",
            )
        fallback_usage_df = self.fallback_use(self._summarised)
        fallback_counts_df = fallback_usage_df.selectExpr(
            *keys, "1 AS fallback_municipalities", "0 AS missing_photos"
        )
        metrics_df = (
            union_by_name(
                [union_with_label("table_name", dfs_by_table), fallback_counts_df]
            )
            .groupBy(*keys)
            .agg(*sum_columns(metric_columns))
        )

        periods = self.config.periods if self._summarised is None else self._summarised
        statuses = {period: self.status(period).value for period in periods}
        status_rows = [
            (*period, *table_source, status)
            for period, status in statuses.items()
            for table_source in source_by_table.items()
        ]
        archive_counts_df = self._files.groupBy("ano", "fonte").agg(
            count_if("used").alias("archives")
        )
        source_status_expr = "CASE WHEN archives > 0 THEN 'present' WHEN archives = 0 THEN 'unusable' ELSE 'absent' END AS source"
        return materialise(
            create_literal_df(
                self.spark,
                status_rows,
                "ano int, turno int, table_name string, fonte string, status string",
            )
            .join(
                metrics_df.withColumn("status", lit(LoadStatus.LOADED.value)),
                [*keys, "status"],
                "left",
            )
            .join(archive_counts_df, ["ano", "fonte"], "left")
            .selectExpr(
                *keys, "status", *metric_columns, "archives", source_status_expr
            )
            .fillna(0)
        )

    @cached_property
    def _periods_with_votes(self) -> list[Period]:
        return self.landing.periods(*get_record_tables(CANDIDATE_VOTES))

    def _parse(self) -> None:
        archive_groups = {layout: [self.downloads] for layout in self.layouts}
        self._land_with_geography(
            archive_groups, GEOGRAPHY_SOURCES if self.whole_election else ()
        )

    def _land_with_geography(
        self,
        archive_groups: Mapping[Layout, Sequence[DataFrame]],
        sources: Sequence[str],
    ) -> None:
        """Ingest the archives and split the geography sources concurrently.

        Each JSON file is split by a single task, so this is done once, while the archives use the other cores.
        """

        def split_geography(source: str) -> None:
            self.geography[source] = _GEOGRAPHY_PARTS[source](self.downloads)

        ingest_jobs = [partial(self._land, archive_groups)] if archive_groups else []
        run_concurrently(
            self.spark,
            [*(partial(split_geography, source) for source in sources), *ingest_jobs],
        )

    def _land(self, archive_groups: Mapping[Layout, Sequence[DataFrame]]) -> None:
        """Append each archive group's loadable records to the landing tables, in separate directories per group."""

        def ingest_layout(layout: Layout) -> tuple[str, DataFrame]:
            return layout.table, union_by_name(
                self._land_group(group, layout) for group in archive_groups[layout]
            )

        with using_settings(self.spark, UNSORTED_WRITE_CONF | _SMALL_BATCH_CONF):
            rejected_records = run_concurrently(
                self.spark,
                [partial(ingest_layout, layout) for layout in archive_groups],
            )
        self._counts = _count_records(dict(rejected_records))
        corrupt_archives_df = conform.get_corrupt_archive_markers(self._counts)
        if affected_tables := {
            table
            for (table,) in corrupt_archives_df.select("table_name")
            .distinct()
            .collect()
        }:
            self._forget(
                corrupt_archives_df,
                [
                    layout
                    for layout in archive_groups
                    if layout.table in affected_tables
                ],
            )

    def _land_group(self, archives: DataFrame, layout: Layout) -> DataFrame:
        """Write one archive group to the landing tables and return the records rejected with a fault."""
        records_df = self._records(archives, layout)
        lane = (
            when(isnull("ano"), _SKIPPED)
            .when(conform.is_fallback(layout), _NATIONAL)
            .otherwise(_STATES)
        )
        skipped_dirs, *loadable_dirs_by_lane = self.landing.write_lanes(
            layout.table, records_df, lane, len(_LANES)
        )
        for table, directories in zip(
            get_record_tables(layout), loadable_dirs_by_lane, strict=False
        ):
            self.landing.adopt(
                table, f"url string, member string, {layout.schema}", directories
            )
        return self.landing.read(
            layout.table, get_schema_ddl(records_df), skipped_dirs
        ).filter("fault IS NOT NULL")

    def _forget(
        self,
        archives: DataFrame,
        layouts: Sequence[Layout],
        partitions: Sequence[str] = ("",),
    ) -> None:
        """Delete the archives' records from `partitions`, rewriting only the directories that contain them."""
        urls_df = broadcast_if_small(archives.select("url").distinct())

        def delete_records(table: str) -> None:
            partition_dir = regexp_extract(
                input_file_name(), r"(write=\w+/ano=[^/]+/turno=[^/]+)/[^/]+\z", 1
            )
            url_dirs_df = (
                self.landing.table(table, partitions)
                .select("url", partition_dir)
                .distinct()
            )
            for dir_row in (
                url_dirs_df.join(urls_df, "url", "left_semi")
                .drop("url")
                .distinct()
                .collect()
            ):
                remaining_df = self.landing.table(table, dir_row).join(
                    urls_df, "url", "left_anti"
                )
                self.landing.replace_partitions(table, remaining_df, dir_row)

        tables = [
            table
            for layout in layouts
            for table in get_record_tables(layout)
            if table in self.landing
        ]
        run_concurrently(
            self.spark, [partial(delete_records, table) for table in tables]
        )


def mark_used(files_df: DataFrame, unusable_df: DataFrame) -> DataFrame:
    flagged_df = files_df.join(
        unusable_df.selectExpr("url", "false AS used").distinct(), "url", "left"
    )
    return materialise(flagged_df.fillna({"used": True}))


def _count_records(records_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's records by archive member, fault and period."""
    keys = ["url", "archive_year", "member", "fault", "fault_columns", *PERIOD_KEY]
    keys_df = union_with_label(
        "table_name",
        {table: df.select(*keys) for table, df in records_by_table.items()},
    )
    return materialise(keys_df.groupBy(*keys_df.columns).agg(row_count()))
