"""Rebuild the stored data marts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.functions.columns import row_count
from tallyhouse.keys import PERIOD_KEY
from tallyhouse.operators.frames import union_with_label
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.tables import Tables
from tallyhouse.storage.store import Draft, Store, get_period_partition_paths
from tallyhouse.warehouse import MARTS, PeriodWarehouse, Warehouse

# Marts that are not partitioned by period.
_PERIOD_INDEPENDENT_MARTS = ("municipality_crosswalk", "offices")
# Marts aggregated from section-level data. They are the most expensive, and no other mart or built-in check reads them.
SECTION_MARTS = (
    "choices_section",
    "choices_place",
    "choices_zone",
    "choices_municipality",
    "party_history",
    "turnout_section",
    "turnout_history",
)


def refresh_marts(
    draft: Draft,
    staged_tables: Tables | None = None,
    config: ElectionConfig = DEFAULT_CONFIG,
    names: Sequence[str] = MARTS,
) -> Warehouse:
    """Rebuild the named marts in `draft` from `staged_tables`, which defaults to the draft's own tables.

    Readers see the previous marts until the draft is committed. Returns the warehouse that built
    them, so downstream steps can reuse its aggregates.
    """
    warehouse = Warehouse(staged_tables or draft, config, share_sums=True)
    _rebuild_marts(draft, warehouse, names)
    return warehouse


def refresh_period_marts(
    draft: Draft, stale_warehouse: PeriodWarehouse, names: Sequence[str] = MARTS
) -> None:
    """Rebuild the draft's marts for the periods of `stale_warehouse`. Other partitions are kept without being read."""
    partitioned_marts = (
        [name for name in names if name not in _PERIOD_INDEPENDENT_MARTS]
        if stale_warehouse.periods
        else []
    )
    stale_partitions = tuple(get_period_partition_paths(stale_warehouse.periods))
    retained_dirs = {
        name: [
            path for path in draft.listed(name) if not path.endswith(stale_partitions)
        ]
        for name in partitioned_marts
    }
    _rebuild_marts(
        draft,
        stale_warehouse,
        [
            *partitioned_marts,
            *(name for name in names if name in _PERIOD_INDEPENDENT_MARTS),
        ],
    )
    for name, directories in retained_dirs.items():
        draft.adopt(name, draft.schema(name), directories)


def _rebuild_marts(draft: Draft, warehouse: Warehouse, names: Sequence[str]) -> None:
    def build_mart(name: str) -> None:
        draft.replace(name, getattr(warehouse, name)())

    draft.drop(names)
    run_concurrently(draft.spark, [partial(build_mart, name) for name in names])


def compute_mart_totals(store: Store) -> DataFrame:
    """Return the row count and total votes (or turnout) per mart and period. Marts without periods use year 0, round 0."""

    def select_amounts(mart_df: DataFrame) -> DataFrame:
        period_exprs = (
            PERIOD_KEY if "turno" in mart_df.columns else ("0 AS ano", "0 AS turno")
        )
        amount_expr = next(
            (name for name in ("votes", "turnout") if name in mart_df.columns), "0L"
        )
        return mart_df.selectExpr(*period_exprs, f"{amount_expr} AS amount")

    amounts_df = union_with_label(
        "mart", {name: select_amounts(store.table(name)) for name in MARTS}
    )
    return amounts_df.groupBy("mart", *PERIOD_KEY).agg(
        row_count(), zeroifnull(F.sum("amount")).alias("total")
    )
