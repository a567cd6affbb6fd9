"""Reconcile each municipality's official tally with the sums of its sections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.votes import PARTICIPATION_COLUMNS
from tallyhouse.keys import MUNICIPALITY_KEY, contest_area_key
from tallyhouse.operators.choices import CANDIDATE, classify
from tallyhouse.operators.frames import union_by_name
from tallyhouse.warehouse import Warehouse

_COUNT_COLUMNS = ["eligible", "turnout", "abstentions"]


def find_tally_differences(warehouse: Warehouse) -> DataFrame:
    """Find candidate votes and participation counts that differ between the official tally and the section sums.

    A missing side is treated as 0. The four tables are unioned and aggregated in one shuffle instead of joined.
    """
    keys = contest_area_key(MUNICIPALITY_KEY)

    def read_configured_contests(table: str) -> DataFrame:
        return warehouse[table].filter(warehouse.config.covers())

    def unpivot_participation(table: str, value_column: str) -> DataFrame:
        counts_df = read_configured_contests(table).select(
            *keys,
            *(col(PARTICIPATION_COLUMNS[name]).alias(name) for name in _COUNT_COLUMNS)
        )
        return counts_df.unpivot(keys, _COUNT_COLUMNS, "measure", value_column)

    section_candidate_votes_df = classify(
        read_configured_contests("section_votes"), warehouse.roster()
    ).filter(col("vote_class") == CANDIDATE)
    vote_key_exprs = [*keys, "'votes' AS measure"]
    source_dfs = [
        section_candidate_votes_df.selectExpr(
            *vote_key_exprs, "nr_votavel AS number", "qt_votos AS from_sections"
        ),
        read_configured_contests("candidate_votes").selectExpr(
            *vote_key_exprs, "nr_candidato AS number", "qt_votos_nominais AS official"
        ),
        unpivot_participation("section_totals", "from_sections"),
        unpivot_participation("zone_totals", "official"),
    ]
    totals_df = (
        union_by_name(source_dfs)
        .groupBy(*keys, "measure", "number")
        .agg(*sum_columns(["from_sections", "official"]))
    )
    difference = zeroifnull("from_sections") - zeroifnull("official")
    return totals_df.withColumn("difference", difference).filter("difference != 0")
