"""Participation metrics: eligible voters, turnout, abstentions, and blank and void votes.

Rates are ratios of sums. Abstentions are always read from the source rather than derived, because
turnout and abstentions in the official files do not sum exactly to the electorate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyhouse.config import DEFAULT_CONFIG, FIRST_ROUND, ElectionConfig
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.votes import (
    PARTICIPATION_COLUMNS,
    is_presidential,
    office_name,
    participation_sums,
    valid_votes,
)
from tallyhouse.keys import (
    MUNICIPALITY_KEY,
    NATION_KEY,
    OFFICE_COLUMN,
    SECTION_KEY,
    STATE_KEY,
    ZONE_KEY,
    contest_area_key,
    period_area_key,
)
from tallyhouse.operators.frames import expand_grouping_sets
from tallyhouse.operators.ranking import top_n_per_group

LEVELS = {
    "zone": ZONE_KEY,
    "municipality": MUNICIPALITY_KEY,
    "state": STATE_KEY,
    "nation": NATION_KEY,
}


def turnout_levels(
    zone_totals: DataFrame,
    levels: Sequence[str] = tuple(LEVELS),
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute counts and rates per contest at each of `levels`, using one scan and one shuffle.

    Blank and void rates are percentages of votes cast, which is twice the turnout in a two-seat Senate
    race. The national level includes only presidential contests and omits those with no eligible voters.
    """
    totals = (
        expand_grouping_sets(
            zone_totals.filter(config.covers()),
            {level: LEVELS[level] for level in levels},
            ZONE_KEY,
        )
        .filter((col("level") != "nation") | is_presidential())
        .groupBy("level", *contest_area_key(ZONE_KEY))
        .agg(*participation_sums(), F.sum(valid_votes()).alias("valid_votes"))
    )
    votes_cast = col("turnout") * config.votes_per_voter()
    return totals.filter("level != 'nation' OR eligible != 0").select(
        "level",
        *contest_area_key(ZONE_KEY),
        *("eligible", "turnout", "abstentions", "valid_votes", "blank", "void"),
        *_attendance_rates(),
        percent("blank", votes_cast).alias("blank_rate"),
        percent("void", votes_cast).alias("void_rate"),
    )


def compute_section_turnout(
    section_totals: DataFrame, config: ElectionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the counts and turnout rate for each section_totals row, without aggregating or shuffling."""
    counts = section_totals.filter(config.covers()).select(
        *contest_area_key((*SECTION_KEY, "nr_local_votacao")),
        office_name().alias("office_name"),
        *(
            expr(f"bigint({source}) AS `{name}`")
            for name, source in PARTICIPATION_COLUMNS.items()
        ),
    )
    return counts.withColumn("turnout_rate", percent("turnout", "eligible"))


def turnout_history(
    section_totals: DataFrame, config: ElectionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate section totals into participation per municipality and contest.

    `headline` flags the row with the lowest office code in each period, which represents the whole election.
    """
    totals = (
        section_totals.filter(config.covers())
        .groupBy(*contest_area_key(MUNICIPALITY_KEY))
        .agg(*participation_sums())
    )
    min_office_code = F.min(OFFICE_COLUMN).over(
        Window.partitionBy(*period_area_key(MUNICIPALITY_KEY))
    )
    return totals.select(
        "*",
        *_attendance_rates(),
        (col(OFFICE_COLUMN) == min_office_code).alias("headline"),
    )


def get_largest_electorates(state_turnout: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` states with the most eligible voters in each year's first presidential round."""
    first_rounds = state_turnout.filter(
        is_presidential() & (col("turno") == FIRST_ROUND)
    )
    return top_n_per_group(
        first_rounds, ["ano"], [desc("eligible"), "sg_uf"], count
    ).select(
        "ano",
        "list_order",
        "sg_uf",
        "eligible",
        "turnout",
        "turnout_rate",
        "blank_rate",
        "void_rate",
    )


def _attendance_rates() -> list[Column]:
    return [
        percent("turnout", "eligible").alias("turnout_rate"),
        percent("abstentions", "eligible").alias("abstention_rate"),
    ]
