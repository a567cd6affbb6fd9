"""Load downloaded files into staged tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.functions.columns import is_in_codes
from tallyhouse.functions.votes import in_periods
from tallyhouse.keys import Period
from tallyhouse.plans.intake import (
    UNSORTED_WRITE_CONF,
    ArchiveIngestion,
    LoadStatus,
    get_record_tables,
)
from tallyhouse.runtime import materialise, run_concurrently, using_settings
from tallyhouse.sources.gazetteer import (
    find_gazetteer_faults,
    gazetteer_parts,
    read_gazetteer,
)
from tallyhouse.sources.layouts import STAGED, Layout
from tallyhouse.sources.meshes import find_mesh_faults, mesh_parts, read_meshes
from tallyhouse.sources.photos import read_allowed_photos, list_photos, photo_allowlist
from tallyhouse.sources.tables import Tables
from tallyhouse.storage.store import Draft


def import_staged(draft: Draft, tables: Tables) -> None:
    """Copy missing staged tables into the store, partitioned by period and limited to their declared columns."""
    missing_layouts = [layout for layout in STAGED if layout.table not in draft]
    with using_settings(draft.spark, UNSORTED_WRITE_CONF):
        draft.replace_all(
            {
                layout.table: tables.table(layout.table).select(*layout.columns)
                for layout in missing_layouts
            }
        )


def load_table(
    draft: Draft,
    downloads: DataFrame,
    layout: Layout,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> None:
    """Rebuild one staged table from all its archives, skipping invalid archives, members and rows.

    Skipped input is recorded in `<table>_faults`, and national fallback usage in `<table>_fallback`.
    """
    with ArchiveIngestion(
        downloads, [layout], config, store_root=draft.root.uri
    ) as ingestion:
        draft.drop([layout.table])
        writes = [
            lambda: ingestion.stage(
                draft, layout, ingestion.landing.periods(*get_record_tables(layout))
            ),
            lambda: draft.replace(f"{layout.table}_faults", ingestion.faults),
        ]
        if layout.national_fallback:
            writes.append(
                lambda: draft.replace(
                    f"{layout.table}_fallback", ingestion.fallback_use()
                )
            )
        run_concurrently(draft.spark, writes)


def replace_periods(
    draft: Draft,
    ingestion: ArchiveIngestion,
    periods: Sequence[Period],
    layouts: Sequence[Layout] = STAGED,
) -> dict[Period, LoadStatus]:
    """Overwrite each loadable period's partition in the staged tables of `layouts`, leaving other periods unchanged.

    A loaded period's existing rows are deleted even from tables that receive no new rows. Its source
    files are recorded in `lineage`, and its row counts in `load_summary`. Stored marts are unchanged
    until they are refreshed.
    """
    for layout in layouts:
        draft.require_schema(layout.table, layout.schema)
    statuses = {period: ingestion.status(period) for period in periods}
    if loadable_periods := [
        period for period, status in statuses.items() if status is LoadStatus.LOADED
    ]:
        reports = {"lineage": ingestion.lineage, "load_summary": ingestion.summary}
        writes = [
            partial(draft.replace_periods, name, df, loadable_periods)
            for name, df in reports.items()
        ]
        run_concurrently(
            draft.spark,
            [
                *writes,
                *(
                    partial(ingestion.stage, draft, layout, loadable_periods)
                    for layout in layouts
                ),
            ],
        )
    return statuses


def load_gazetteer(
    draft: Draft, downloads: DataFrame, parts: DataFrame | None = None
) -> None:
    """Overwrite the gazetteer table. Unreadable files are listed in `gazetteer_faults`."""
    parts = gazetteer_parts(downloads) if parts is None else parts
    gazetteer_df = read_gazetteer(downloads, parts)
    faults_df = find_gazetteer_faults(downloads, parts)
    draft.replace_all({"gazetteer": gazetteer_df, "gazetteer_faults": faults_df})


def load_meshes(
    draft: Draft, downloads: DataFrame, parts: DataFrame | None = None
) -> None:
    """Overwrite the boundary meshes table. Invalid files are listed in `mesh_faults`."""
    parts = mesh_parts(downloads) if parts is None else parts
    draft.replace_all(
        {
            "meshes": read_meshes(downloads, parts=parts),
            "mesh_faults": find_mesh_faults(downloads, parts),
        }
    )


def load_photos(
    draft: Draft,
    downloads: DataFrame,
    candidate_votes: DataFrame,
    periods: Sequence[Period] | None = None,
) -> DataFrame:
    """Store the presidential candidates' photos for `periods` (all by default) and return the allowlist."""
    if periods is not None:
        candidate_votes = candidate_votes.filter(in_periods(periods))
        downloads = downloads.filter(
            is_in_codes("ano", {period.year for period in periods})
        )
    allowlist_df = materialise(photo_allowlist(list_photos(downloads), candidate_votes))
    if periods is None:
        draft.replace("photos", read_allowed_photos(downloads, allowlist_df))
    else:
        draft.replace_periods(
            "photos", read_allowed_photos(downloads, allowlist_df), periods
        )
    return allowlist_df
