"""Plan the minimal incremental refresh of a store.

A published run writes a consistency marker: a digest of the election config, the library version, and the
folders of all tables and of the release. While the digest matches, marts and documents are known to be
consistent with the staged tables, so comparing a period's lineage with its source files shows what is stale.
Any other change to the store invalidates the marker, and the next run does a full refresh.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse import __version__
from tallyhouse.config import ElectionConfig
from tallyhouse.functions.votes import in_periods
from tallyhouse.keys import PERIOD_KEY, Period
from tallyhouse.operators.choices import build_ballot_roster
from tallyhouse.operators.frames import (
    find_differing_rows,
    create_literal_df,
    union_with_label,
)
from tallyhouse.plans.intake import ArchiveIngestion
from tallyhouse.sources.downloads import GEOGRAPHY_SOURCES, PHOTO_SOURCE
from tallyhouse.sources.layouts import CANDIDATE_VOTES
from tallyhouse.sources.readiness import SOURCES
from tallyhouse.storage.store import Draft, Store

CONSISTENCY_MARKER = "runs.seal"
OVERRIDES_SOURCE = "name_overrides"
# Party acronyms and photos are shared by both rounds of an election year.
YEAR_WIDE_SOURCES = frozenset([CANDIDATE_VOTES.source, PHOTO_SOURCE])


class RefreshPlan(NamedTuple):
    """The `sources` to reload, and the `periods` whose marts and documents are stale (None means all periods)."""

    sources: frozenset[str]
    periods: list[Period] | None


FULL_REFRESH = RefreshPlan(frozenset([*SOURCES, OVERRIDES_SOURCE]), None)


def plan_refresh(
    store: Store, ingestion: ArchiveIngestion, name_overrides: DataFrame, period: Period
) -> RefreshPlan:
    """Plan the refresh needed to load `period` from `ingestion`. See `invalidate_other_rounds` for other rounds."""
    if CONSISTENCY_MARKER not in store:
        return FULL_REFRESH
    *last_period, digest = store.table(CONSISTENCY_MARKER).first()
    if digest != _compute_state_digest(store, ingestion.config):
        return FULL_REFRESH

    # The stored geography comes from the most recently loaded period.
    is_geography = col("fonte").isin(*GEOGRAPHY_SOURCES)
    is_target_period = in_periods([period])
    stored_lineage_df = store.table("lineage").filter(
        when(is_geography, in_periods([last_period])).otherwise(is_target_period)
    )
    changed_files_df = find_differing_rows(
        stored_lineage_df.drop(*PERIOD_KEY),
        ingestion.lineage.filter(is_target_period).drop(*PERIOD_KEY),
    )
    changed_overrides_df = find_differing_rows(
        store.table(OVERRIDES_SOURCE), name_overrides
    ).select(lit(OVERRIDES_SOURCE))
    sources = frozenset(
        source
        for (source,) in changed_files_df.select("fonte")
        .union(changed_overrides_df)
        .distinct()
        .collect()
    )
    sources |= {
        layout.source
        for layout in ingestion.layouts
        if not ingestion.is_staged(store, layout, period)
    }
    if period not in store.periods("lineage"):
        sources |= set(SOURCES) - set(GEOGRAPHY_SOURCES)

    return RefreshPlan(
        sources, [period] if sources - {*GEOGRAPHY_SOURCES, OVERRIDES_SOURCE} else []
    )


def invalidate_other_rounds(
    plan: RefreshPlan, draft: Draft, period: Period
) -> RefreshPlan:
    """Mark the year's other rounds as stale if their shared inputs changed. Call after staging `period` in `draft`."""
    if plan.periods is None or not plan.sources & YEAR_WIDE_SOURCES:
        return plan
    committed = Store(draft.spark, draft.root.uri)
    other_rounds = [
        other
        for other in committed.periods(*committed.names)
        if other.year == period.year and other != period
    ]
    if (
        other_rounds
        and not find_differing_rows(
            *(_get_year_wide_inputs(store, period.year) for store in (committed, draft))
        ).isEmpty()
    ):
        return plan._replace(periods=sorted([period, *other_rounds]))
    return plan


def write_consistency_marker(
    draft: Draft, period: Period, config: ElectionConfig
) -> None:
    """Record that the draft's marts and release are consistent with its tables, and that `period` was loaded last."""
    row = *period, _compute_state_digest(draft, config)
    draft.replace(
        CONSISTENCY_MARKER,
        create_literal_df(draft.spark, [row], "year int, round int, digest string"),
    )


def _get_year_wide_inputs(store: Store, year: int) -> DataFrame:
    """Return all inputs shared by a year's rounds: party acronyms, and the ballot numbers that have a photo."""
    votes_df, photos_df = (
        store.table(name).filter(col("ano") == year)
        for name in (CANDIDATE_VOTES.table, "photos")
    )
    acronyms_df = (
        build_ballot_roster(votes_df)
        .filter("nr_partido IS NOT NULL")
        .select("nr_partido", "party")
    )
    return union_with_label(
        "subject",
        {"acronym": acronyms_df, "photo": photos_df.select("nr_candidato").distinct()},
    )


def _compute_state_digest(store: Store, config: ElectionConfig) -> str:
    release_name = store.release and store.release.uri.rpartition("/")[2]
    state = (
        __version__,
        config,
        release_name,
        [(name, store.listed(name)) for name in store.names],
    )
    return hashlib.sha256(repr(state).encode()).hexdigest()
