"""Write a release, audit the written files, and publish it only if all checks pass."""

import logging
import os
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, substring_index, when

from tallyhouse.audits.release_privacy import audit_release_folder
from tallyhouse.audits.table_privacy import PrivacyReport
from tallyhouse.documents import (
    history,
    manifest,
    map_layer,
    mesh,
    municipality,
    national,
    photo,
    sections,
    state,
    state_detail,
)
from tallyhouse.documents.shapes import Documents
from tallyhouse.keys import PERIOD_KEY
from tallyhouse.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_label,
)
from tallyhouse.operators.releases import removed_periods
from tallyhouse.runtime import materialise, run_concurrently, using_settings
from tallyhouse.sources.manifests import listed_files, manifest_file, read_manifests
from tallyhouse.storage.file_sink import copy_files, write_files
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.store import Draft
from tallyhouse.warehouse import PeriodWarehouse, Warehouse

log = logging.getLogger(__name__)

_PERIOD_PATH_PATTERN = "[0-9]+/[^/]+/"
# By default, shuffle files from completed jobs stay on disk until the driver's next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


class FileKind(NamedTuple):
    """The builder for one kind of release file, and a regex matching its path prefix."""

    build: Callable[[Warehouse], Documents]
    paths: str


# All file kinds in a release, ordered by build time with the slowest first.
FILE_KINDS = {
    "doc_map_layer": FileKind(map_layer.build, f"{_PERIOD_PATH_PATTERN}mapa/"),
    "doc_state_detail": FileKind(
        state_detail.build, f"{_PERIOD_PATH_PATTERN}municipios/"
    ),
    "doc_municipality": FileKind(
        partial(municipality.build, store_rows=False), f"{_PERIOD_PATH_PATTERN}foco/"
    ),
    "doc_sections": FileKind(
        partial(sections.build, store_rows=False), f"{_PERIOD_PATH_PATTERN}secoes/"
    ),
    "doc_national": FileKind(national.build, f"{_PERIOD_PATH_PATTERN}brasil"),
    "doc_history": FileKind(history.build, "historico/"),
    "doc_state": FileKind(state.build, f"{_PERIOD_PATH_PATTERN}uf/"),
    "mesh": FileKind(mesh.build, "geo/"),
    "photo": FileKind(photo.build, "fotos/"),
}


class RebuildScope(NamedTuple):
    """The files that may have changed since the previous release: those in `stale` periods or of `whole_kinds`."""

    stale: PeriodWarehouse
    whole_kinds: Collection[str]


class ReleaseCheck(NamedTuple):
    """A custom check on a written release. `passes` receives the release folder and a DataFrame of its files."""

    rule: str
    passes: Callable[[Folder, DataFrame], bool]


class Release(NamedTuple):
    """A written release. `files` lists each path's kind, size and hash, and whether it was copied (`carried`)."""

    files: DataFrame
    privacy: PrivacyReport
    removed_periods: list[str]
    failed_checks: list[str]

    @property
    def failed_rules(self) -> list[str]:
        return sorted(
            [
                *self.failed_checks,
                *(["removed_periods"] if self.removed_periods else []),
            ]
        )

    @property
    def publishable(self) -> bool:
        return self.privacy.passed and not self.failed_rules


def publish_release(
    warehouse: Warehouse,
    store_root: str | os.PathLike,
    generated_at: str,
    checks: Sequence[ReleaseCheck] = (),
) -> Release:
    """Write a release and commit it as the store's current release if it is publishable; otherwise discard it."""
    shared_sums_warehouse = Warehouse(
        warehouse.tables, warehouse.config, share_sums=True
    )
    with Draft(warehouse.spark, store_root) as draft:
        release = write_release(shared_sums_warehouse, draft, generated_at, checks)
        if release.publishable:
            draft.commit()
    return release


def write_release(
    warehouse: Warehouse,
    draft: Draft,
    generated_at: str,
    checks: Sequence[ReleaseCheck] = (),
    scope: RebuildScope | None = None,
) -> Release:
    """Write all files to a new release folder in `draft`, with the manifest last, then audit the written files.

    The same data and `generated_at` always produce byte-identical output. If `scope` is given, only the files
    in scope are rendered and the rest are copied from the previous release. If a copy does not match its
    manifest hash, all files of that kind are re-rendered.
    """
    spark = warehouse.spark
    previous_release = draft.release
    folder = draft.new_release()

    def render(kind: str, source: Warehouse = warehouse) -> DataFrame:
        documents = FILE_KINDS[kind].build(source)
        return union_with_label(
            "kind", {kind: write_files(documents.pieces, folder, documents.tasks)}
        )

    jobs = [
        partial(render, kind)
        for kind in FILE_KINDS
        if not scope or kind in scope.whole_kinds
    ]
    if scope and scope.stale.periods:
        period_kinds = [
            kind
            for kind in FILE_KINDS
            if FILE_KINDS[kind].paths.startswith(_PERIOD_PATH_PATTERN)
        ]
        jobs += [
            partial(render, kind, scope.stale)
            for kind in period_kinds
            if kind not in scope.whole_kinds
        ]
    with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
        *written_dfs, copied_df, metadata_df, missing_periods = run_concurrently(
            spark,
            [
                *jobs,
                lambda: (
                    _copy_unchanged_files(previous_release, folder, scope)
                    if scope
                    else None
                ),
                lambda: materialise(manifest.describe_data(warehouse, generated_at)),
                lambda: (
                    _find_removed_periods(previous_release, warehouse)
                    if previous_release
                    else []
                ),
            ],
        )
    if scope:
        written_dfs.append(copied_df)
        if corrupt_kinds := [
            kind
            for (kind,) in copied_df.filter("NOT carried")
            .select("kind")
            .distinct()
            .collect()
        ]:
            log.warning(
                "%s has missing or altered files, so %s are rendered again",
                previous_release.uri,
                corrupt_kinds,
            )
            written_dfs = [
                union_by_name(written_dfs).filter(~col("kind").isin(corrupt_kinds)),
                *map(render, corrupt_kinds),
            ]

    manifest_df = write_files(
        union_by_name(
            [metadata_df, manifest.describe_files(union_by_name(written_dfs))]
        ),
        folder,
    )
    files_df = union_by_name(
        [
            *written_dfs,
            manifest_df.selectExpr("*", "'manifest' AS kind", "false AS carried"),
        ]
    )
    files_df = files_df.select(
        "path", "kind", "size_bytes", "sha256", "carried"
    ).fillna(False)
    failed_checks = [
        check.rule for check in checks if not check.passes(folder, files_df)
    ]
    return Release(
        files_df,
        audit_release_folder(spark, folder.uri, files_df),
        missing_periods,
        failed_checks,
    )


def read_release_contents(spark: SparkSession, release: Folder | None) -> DataFrame:
    """Return the `path`, `kind` and `sha256` of each file in a release's manifest, or no rows if `release` is None."""
    if release is None:
        return create_literal_df(spark, [], "path string, kind string, sha256 string")
    kind = coalesce(
        *(
            when(col("path").rlike(rf"\A{FILE_KINDS[name].paths}"), name)
            for name in FILE_KINDS
        )
    )
    return listed_files(read_manifests(manifest_file(spark, release))).select(
        "path", kind.alias("kind"), "sha256"
    )


def _copy_unchanged_files(
    previous_release: Folder, folder: Folder, scope: RebuildScope
) -> DataFrame:
    """Copy the files outside `scope`. A copy is marked `carried` only if its hash matches the manifest."""
    stale_folders = [str(period) for period in scope.stale.periods]
    is_stale = col("kind").isin(list(scope.whole_kinds)) | substring_index(
        "path", "/", 2
    ).isin(stale_folders)
    unchanged_df = (
        read_release_contents(scope.stale.spark, previous_release)
        .filter(~is_stale)
        .withColumnRenamed("sha256", "listed")
    )
    return unchanged_df.join(
        copy_files(unchanged_df, previous_release, folder), "path"
    ).withColumn("carried", expr("sha256 <=> listed"))


def _find_removed_periods(previous_release: Folder, warehouse: Warehouse) -> list[str]:
    new_periods_df = warehouse.results_state(labels=()).select(*PERIOD_KEY).distinct()
    return removed_periods(
        manifest_file(warehouse.spark, previous_release), new_periods_df
    ).first()["removed"]
