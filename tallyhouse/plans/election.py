"""End-to-end pipeline for one election, from downloaded archives to a published release.

The job follows the write-audit-publish pattern: all output is written to a draft of the store and
audited there. A single atomic commit then makes the new staged rows, marts and release visible, so
a failed or interrupted run changes none of them and is safe to retry.

`run_election` performs a full rebuild. `refresh_election` produces the same tables and documents
incrementally, rebuilding only what the changed files affect.
"""

import logging
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ifnull, lit

from tallyhouse.audits.quality_gate import (
    CHECKS,
    Check,
    QualityReport,
    run_period_gates,
    run_quality_gate,
)
from tallyhouse.audits.table_privacy import audit_store
from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.functions.columns import is_in_codes
from tallyhouse.keys import Period
from tallyhouse.operators.frames import find_differing_rows
from tallyhouse.plans import load
from tallyhouse.plans.intake import ArchiveIngestion, LoadStatus
from tallyhouse.plans.marts import SECTION_MARTS, refresh_marts, refresh_period_marts
from tallyhouse.plans.publish import RebuildScope, Release, ReleaseCheck, write_release
from tallyhouse.plans.rework import (
    FULL_REFRESH,
    OVERRIDES_SOURCE,
    YEAR_WIDE_SOURCES,
    RefreshPlan,
    plan_refresh,
    write_consistency_marker,
    invalidate_other_rounds,
)
from tallyhouse.plans.sync import ArchiveCounts, IncrementalIngestion
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.downloads import (
    GAZETTEER_SOURCE,
    GEOGRAPHY_SOURCES,
    MESH_SOURCE,
)
from tallyhouse.sources.layouts import CANDIDATE_VOTES, STAGED
from tallyhouse.sources.tables import Tables
from tallyhouse.storage.store import Draft, Store
from tallyhouse.warehouse import MARTS, PeriodWarehouse, Warehouse

log = logging.getLogger(__name__)


class RunOutcome(StrEnum):
    LOAD_FAILED = LoadStatus.FAILED.value
    NO_DATA = LoadStatus.NO_DATA.value
    REJECTED = "rejected"
    LEAK = "leak"
    PUBLISHED = "published"


@dataclass(frozen=True)
class RunReport:
    """The result of a run. On failure, `evidence` holds the source faults, rule violations or masked privacy findings.

    `release` is the published release, if the run wrote one. Only an incremental refresh sets
    `archives` (read and reused counts) and `lacking` (required sources missing for the year).
    """

    period: Period
    outcome: RunOutcome
    failed_rules: list[str] = field(default_factory=list)
    quality: QualityReport | None = None
    evidence: DataFrame | None = None
    release: Release | None = None
    archives: ArchiveCounts | None = None
    lacking: Sequence[str] = ()

    @property
    def warnings(self) -> list[str]:
        """The violated rules that don't block publication."""
        return self.quality.warnings if self.quality else []


class NotPublishedError(RuntimeError):
    def __init__(self, report: RunReport):
        reasons = [report.outcome, *report.failed_rules, *report.lacking]
        super().__init__(f"{report.period} was not published: {' '.join(reasons)}")
        self.report = report


def run_election(
    inputs: Tables,
    store_root: str | os.PathLike,
    year: int,
    round_number: int,
    generated_at: str | None = None,
    config: ElectionConfig = DEFAULT_CONFIG,
    checks: Sequence[Check | ReleaseCheck] = (),
) -> RunReport:
    """Publish one election from the `source_files` and `name_overrides` of `inputs`, or raise `NotPublishedError`.

    `checks` are custom rules for the tables or the written release. Like built-in rules, they can block publication.
    """
    (report,) = run_elections(
        inputs, store_root, [Period(year, round_number)], generated_at, config, checks
    )
    return _require_published(report)


def run_elections(
    inputs: Tables,
    store_root: str | os.PathLike,
    periods: Sequence[Period],
    generated_at: str | None = None,
    config: ElectionConfig = DEFAULT_CONFIG,
    checks: Sequence[Check | ReleaseCheck] = (),
) -> Iterator[RunReport]:
    """Run the periods sequentially, parsing their archives only once. A failed period does not stop later ones."""
    for period in periods:
        config.require(period)
    generated_at = generated_at or _utc_now_iso()
    is_required = is_in_codes("ano", {period.year for period in periods}) | col(
        "fonte"
    ).isin(*GEOGRAPHY_SOURCES)
    downloads = inputs.table("source_files").filter(is_required)
    with ArchiveIngestion(
        downloads, STAGED, config, whole_election=True, store_root=store_root
    ) as ingestion:
        for period in periods:
            with Draft(inputs.spark, store_root) as draft:
                run = _ElectionRun(
                    period,
                    ingestion,
                    inputs.table(OVERRIDES_SOURCE),
                    draft,
                    generated_at,
                    checks,
                    own_gate=False,
                )
                report = run.refusal() or run.publish(FULL_REFRESH)
            yield _log_report(report)


def refresh_election(
    inputs: Tables,
    store_root: str | os.PathLike,
    year: int,
    round_number: int,
    generated_at: str | None = None,
    config: ElectionConfig = DEFAULT_CONFIG,
    checks: Sequence[Check | ReleaseCheck] = (),
    force: bool = False,
) -> RunReport:
    """Incrementally refresh one election from its downloads, or raise `NotPublishedError`. Unlike `run_election`:

    - Only new and changed archives are extracted. They are recorded in the store even if the run fails.
    - The year must have all its required sources, and completeness and reconciliation checks cover only this period.
    - Only the marts and documents of affected periods are rebuilt, and the other files are reused
      by hash. If nothing has changed, the current release is kept.

    `force` extracts and rebuilds everything.
    """
    period = Period(year, round_number)
    config.require(period)
    downloads = inputs.table("source_files")
    with IncrementalIngestion(
        downloads,
        store_root,
        config,
        whole_election=True,
        years=[year],
        force=force,
        summarised=[period],
    ) as ingestion:
        ingestion.remember()
        missing_sources = next(
            readiness.failing
            for readiness in ingestion.readiness()
            if readiness.year == year
        )
        with Draft(inputs.spark, store_root) as draft:
            run = _ElectionRun(
                period,
                ingestion,
                inputs.table(OVERRIDES_SOURCE),
                draft,
                generated_at or _utc_now_iso(),
                checks,
                own_gate=True,
            )
            report = run.refusal(missing_sources) or run.publish(
                FULL_REFRESH
                if force
                else plan_refresh(draft, ingestion, run.name_overrides, period)
            )
    archive_counts = ArchiveCounts(
        *map(sum, zip(*ingestion.archives.values(), strict=True))
    )
    return _require_published(_log_report(replace(report, archives=archive_counts)))


@dataclass(frozen=True)
class _ElectionRun:
    period: Period
    intake: ArchiveIngestion
    name_overrides: DataFrame
    draft: Draft
    generated_at: str
    checks: Sequence[Check | ReleaseCheck]
    own_gate: bool

    def refusal(self, missing_sources: Sequence[str] = ()) -> RunReport | None:
        """Return a failure report if the period cannot be loaded, otherwise None."""
        status = (
            LoadStatus.FAILED if missing_sources else self.intake.status(self.period)
        )
        if status is LoadStatus.LOADED:
            return None
        faults_df = self.intake.faults.filter(
            ifnull("ano", lit(self.period.year)) == self.period.year
        )
        return RunReport(
            self.period, RunOutcome(status), evidence=faults_df, lacking=missing_sources
        )

    def publish(self, plan: RefreshPlan) -> RunReport:
        """Load, build and audit the sources and periods in `plan`, and commit if all checks pass."""
        period = self.period
        draft = self.draft
        config = self.intake.config
        release_checks = [
            check for check in self.checks if isinstance(check, ReleaseCheck)
        ]
        if not (plan.sources or release_checks):
            return self._verdict(self._gate(Warehouse(draft, config)))

        self._stage(plan.sources)
        plan = invalidate_other_rounds(plan, draft, period)
        stale_warehouse = (
            None
            if plan.periods is None
            else PeriodWarehouse(draft, config, plan.periods)
        )
        # Defer marts the quality gate doesn't read until it passes. Custom checks may read any mart, so they disable this.
        deferred_marts = (
            ()
            if any(isinstance(check, Check) for check in self.checks)
            else SECTION_MARTS
        )
        warehouse = self._build_marts(
            stale_warehouse, [name for name in MARTS if name not in deferred_marts]
        )
        quality = self._gate(warehouse)
        if not quality.passed:
            return self._verdict(quality)
        if deferred_marts:
            warehouse = self._build_marts(stale_warehouse, deferred_marts)
        privacy = audit_store(draft, plan.periods)
        if not privacy.passed:
            return RunReport(
                period, RunOutcome.LEAK, quality=quality, evidence=privacy.findings
            )

        rebuild_scope = self._redo(plan, stale_warehouse) if stale_warehouse else None
        release = write_release(
            warehouse, draft, self.generated_at, release_checks, rebuild_scope
        )
        if release.failed_rules:
            return RunReport(period, RunOutcome.REJECTED, release.failed_rules, quality)
        if not release.privacy.passed:
            return RunReport(
                period,
                RunOutcome.LEAK,
                quality=quality,
                evidence=release.privacy.findings,
            )
        write_consistency_marker(draft, period, config)
        draft.commit()
        return RunReport(period, RunOutcome.PUBLISHED, quality=quality, release=release)

    def _stage(self, sources: frozenset[str]) -> None:
        draft = self.draft
        ingestion = self.intake
        downloads = self.intake.downloads
        periods = [self.period]
        layouts = [layout for layout in STAGED if layout.source in sources]
        gazetteer_parts_df, mesh_parts_df = map(
            ingestion.geography.get, (GAZETTEER_SOURCE, MESH_SOURCE)
        )
        steps = [
            (
                ingestion.sources,
                lambda: load.replace_periods(draft, ingestion, periods, layouts),
            ),
            (
                YEAR_WIDE_SOURCES,
                lambda: load.load_photos(
                    draft, downloads, ingestion.rows(CANDIDATE_VOTES), periods
                ),
            ),
            (
                [GAZETTEER_SOURCE],
                lambda: load.load_gazetteer(draft, downloads, gazetteer_parts_df),
            ),
            ([MESH_SOURCE], lambda: load.load_meshes(draft, downloads, mesh_parts_df)),
            (
                [OVERRIDES_SOURCE],
                lambda: draft.replace(OVERRIDES_SOURCE, self.name_overrides),
            ),
        ]
        run_concurrently(
            draft.spark,
            [
                step
                for step_sources, step in steps
                if sources.intersection(step_sources)
            ],
        )

    def _build_marts(
        self, stale_warehouse: PeriodWarehouse | None, names: Sequence[str]
    ) -> Warehouse:
        """Rebuild the named marts for the stale periods, or for all if None. Return a warehouse over the whole draft."""
        draft, config = self.draft, self.intake.config
        if stale_warehouse is None:
            return refresh_marts(draft, config=config, names=names)
        refresh_period_marts(draft, stale_warehouse, names)
        return Warehouse(draft, config)

    def _redo(
        self, plan: RefreshPlan, stale_warehouse: PeriodWarehouse
    ) -> RebuildScope:
        """Determine which release files must be rebuilt."""
        draft = self.draft
        crosswalks = (
            store.table("municipality_crosswalk")
            for store in (Store(draft.spark, draft.root.uri), draft)
        )
        # These file kinds depend on data outside their own period, so a change to that data invalidates the whole kind.
        cross_period_dependencies = [
            (plan.periods, ["doc_history"]),
            (
                not find_differing_rows(*crosswalks).isEmpty(),
                ["doc_map_layer", "doc_state_detail"],
            ),
            (plan.sources.intersection(GEOGRAPHY_SOURCES), ["mesh"]),
            (plan.sources & YEAR_WIDE_SOURCES, ["photo"]),
        ]
        full_rebuild_kinds = {
            kind
            for changed, kinds in cross_period_dependencies
            if changed
            for kind in kinds
        }
        return RebuildScope(stale_warehouse, full_rebuild_kinds)

    def _gate(self, warehouse: Warehouse) -> QualityReport:
        quality_checks = [
            *CHECKS,
            *(check for check in self.checks if isinstance(check, Check)),
        ]
        if self.own_gate:
            return run_period_gates(warehouse, [self.period], quality_checks)[
                self.period
            ]
        return run_quality_gate(warehouse, quality_checks)

    def _verdict(self, quality: QualityReport) -> RunReport:
        if quality.passed:
            return RunReport(self.period, RunOutcome.PUBLISHED, quality=quality)
        violations_df = quality.as_table(self.draft.spark).filter("violations > 0")
        return RunReport(
            self.period,
            RunOutcome.REJECTED,
            quality.failed_rules,
            quality,
            violations_df,
        )


def _log_report(report: RunReport) -> RunReport:
    """Log the report and return it. Violation examples are omitted, since they may contain personal data."""
    log.info(
        "%s: %s",
        report.period,
        " ".join([report.outcome, *report.failed_rules, *report.lacking]),
    )
    if report.archives:
        log.info("%s: %d archives read, %d reused", report.period, *report.archives)
    for rule, severity, violations, _ in (
        report.quality.results if report.quality else ()
    ):
        level = logging.WARNING if violations else logging.DEBUG
        log.log(
            level,
            "%s: %s rule %s has %d violations",
            report.period,
            severity,
            rule,
            violations,
        )
    return report


def _require_published(report: RunReport) -> RunReport:
    if report.outcome is not RunOutcome.PUBLISHED:
        raise NotPublishedError(report)
    return report


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")
