"""Extract one municipality's section-level data from the national tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit, when

from tallyhouse.functions.columns import row_count
from tallyhouse.functions.text import fold_case_and_accents
from tallyhouse.functions.votes import in_periods
from tallyhouse.keys import PERIOD_KEY, Period
from tallyhouse.operators.frames import union_with_label
from tallyhouse.runtime import materialise
from tallyhouse.sources.tables import Tables
from tallyhouse.storage.store import Draft, Store

log = logging.getLogger(__name__)

SLICED_TABLES = ("section_votes", "section_totals", "polling_places")
RESOLUTION_TABLE = "focus_resolution"


def resolve_municipality(zone_totals: DataFrame, state: str, name: str) -> DataFrame:
    """Look up the state's municipality codes matching `name` in each period, ignoring case and accents.

    A unique match sets `cd_municipio`; otherwise `error` is `not_found` or `ambiguous`.
    """
    in_state = col("sg_uf") == state
    names_df = zone_totals.select(
        *PERIOD_KEY,
        *(
            when(in_state, col(key)).alias(key)
            for key in ("cd_municipio", "nm_municipio")
        ),
    ).distinct()
    matched_code = when(
        fold_case_and_accents("nm_municipio") == fold_case_and_accents(lit(name)),
        col("cd_municipio"),
    )
    matches_df = names_df.groupBy(*PERIOD_KEY).agg(
        count_distinct(matched_code).cast("int").alias("matches"),
        F.min(matched_code).alias("code"),
    )
    return matches_df.select(
        *PERIOD_KEY,
        "matches",
        lit(state).alias("sg_uf"),
        expr("if(matches = 1, code, NULL) AS cd_municipio"),
        expr(
            "CASE WHEN matches = 0 THEN 'not_found' WHEN matches > 1 THEN 'ambiguous' END AS error"
        ),
    )


def extract_municipality(
    draft: Draft, national_tables: Tables, state: str, name: str
) -> None:
    """Write the municipality's unmodified rows from the three section-level tables, plus the name lookup result."""
    resolved_df = materialise(
        resolve_municipality(national_tables.table("zone_totals"), state, name)
    )
    # There is only one row per period, so build a literal filter: it is pushed down to the scans and avoids a join.
    municipality_filter = lit(False)
    for row in resolved_df.collect():
        period = Period(row["ano"], row["turno"])
        if row["error"]:
            log.error("%s/%s in %s: %s", state, name, period, row["error"])
        else:
            municipality_filter |= in_periods([period]) & (
                col("cd_municipio") == row["cd_municipio"]
            )
    filtered_dfs = {
        table: national_tables.table(table).filter(
            (col("sg_uf") == state) & municipality_filter
        )
        for table in SLICED_TABLES
    }
    draft.replace_all(filtered_dfs | {RESOLUTION_TABLE: resolved_df})


def summarise_extract(store: Store) -> DataFrame:
    """Count the rows and distinct sections in each extracted table, per period."""
    keys = [*PERIOD_KEY, "table_name"]
    combined_df = union_with_label(
        "table_name",
        {
            name: store.table(name).select(*PERIOD_KEY, "nr_zona", "nr_secao")
            for name in SLICED_TABLES
        },
    )
    counts_df = combined_df.groupBy(*keys).agg(
        row_count(), count_distinct("nr_zona", "nr_secao").alias("sections")
    )
    return (
        store.table(RESOLUTION_TABLE)
        .select(
            *PERIOD_KEY,
            explode(lit(list(SLICED_TABLES))).alias("table_name"),
            "matches",
            "cd_municipio",
        )
        .join(counts_df, keys, "left")
        .fillna(0, ["row_count", "sections"])
    )
