"""Historical voting results and turnout by municipality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tallyhouse.config import FIRST_ROUND, GOVERNOR
from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.numbers import percent, round_two_decimals
from tallyhouse.functions.votes import is_majoritarian, is_presidential
from tallyhouse.keys import MUNICIPALITY_KEY, OFFICE_COLUMN, contest_area_key
from tallyhouse.operators.choices import is_valid_choice
from tallyhouse.operators.ranking import top_n_per_group


def compute_party_shares(municipal_sums: DataFrame) -> DataFrame:
    """Compute total votes (candidate plus list) and vote share per municipal contest and party acronym.

    Votes with no known party form a separate group. A renamed party is treated as a different party.
    """
    keys = contest_area_key(MUNICIPALITY_KEY)
    party_totals = (
        municipal_sums.filter(is_valid_choice())
        .groupBy(*keys, "party")
        .agg(*sum_columns(["votes"]))
    )
    return party_totals.withColumn(
        "share", percent("votes", F.sum("votes").over(Window.partitionBy(*keys)))
    )


def with_turnout_rate(shares: DataFrame, turnout_history: DataFrame) -> DataFrame:
    """Add each contest's turnout rate, which is null if its sections have no totals."""
    keys = contest_area_key(MUNICIPALITY_KEY)
    return shares.join(turnout_history.select(*keys, "turnout_rate"), keys, "left")


def compute_party_swing(history: DataFrame) -> DataFrame:
    """Compute the change in each party's share between a majoritarian race's two latest first rounds.

    The years are selected per race, not per party, so a party that missed either election has no swing.
    Shares are rounded before subtracting so that the swing matches the displayed values.
    """
    race_key = [*MUNICIPALITY_KEY, OFFICE_COLUMN]
    recent_shares = (
        history.filter(is_majoritarian() & (col("turno") == FIRST_ROUND))
        .withColumn(
            "recency",
            dense_rank().over(Window.partitionBy(*race_key).orderBy(desc("ano"))),
        )
        .filter("recency <= 2 AND party IS NOT NULL AND share IS NOT NULL")
    )
    share_pairs = recent_shares.groupBy(*race_key, "party").agg(
        F.min("ano").alias("from_year"),
        F.max("ano").alias("to_year"),
        round_two_decimals(min_by("share", "ano")).alias("share_before"),
        round_two_decimals(max_by("share", "ano")).alias("share_after"),
        max_by("votes", "ano").alias("latest_votes"),
    )
    rank_window = Window.partitionBy(*race_key).orderBy(
        desc("share_after"), desc("latest_votes"), "party"
    )
    return (
        share_pairs.filter("from_year < to_year")
        .withColumn("swing", round_two_decimals(expr("share_after - share_before")))
        .withColumn("list_order", row_number().over(rank_window))
        .drop("latest_votes")
    )


def summarise_history(history: DataFrame, turnout_history: DataFrame) -> DataFrame:
    """Return one row per municipality with its latest leading presidential party, the party that led all
    its first-round governor races, and its turnout range. The last two require at least two elections.
    """
    is_governor_race = expr(f"{OFFICE_COLUMN} = {GOVERNOR} AND turno = {FIRST_ROUND}")
    leaders = top_n_per_group(
        history,
        contest_area_key(MUNICIPALITY_KEY),
        [desc("votes"), asc_nulls_last("party")],
    )
    governor_party = when(is_governor_race, col("party"))
    is_always_same_party = (
        (count_if(is_governor_race) >= 2)
        & (count(governor_party) == count_if(is_governor_race))
        & (F.min(governor_party) == F.max(governor_party))
    )
    party_summary = leaders.groupBy(*MUNICIPALITY_KEY).agg(
        F.max(when(is_presidential(), struct("ano", "turno", "party", "share"))).alias(
            "latest"
        ),
        when(is_always_same_party, F.min(governor_party)).alias("governor_party"),
    )
    turnout_range = (
        turnout_history.filter("headline")
        .groupBy(*MUNICIPALITY_KEY)
        .agg(
            expr(
                "if(count(turnout_rate) >= 2, min(turnout_rate), NULL) AS lowest_turnout"
            ),
            expr(
                "if(count(turnout_rate) >= 2, max(turnout_rate), NULL) AS highest_turnout"
            ),
        )
    )
    return party_summary.join(turnout_range, list(MUNICIPALITY_KEY), "full").selectExpr(
        *MUNICIPALITY_KEY,
        *(
            "latest.ano",
            "latest.turno",
            "latest.party AS president_party",
            "latest.share AS president_share",
        ),
        *("governor_party", "lowest_turnout", "highest_turnout"),
    )
