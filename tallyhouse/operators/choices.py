"""Results aggregated from polling sections for every choice on the ballot.

A *choice* is anything that can receive a vote: a candidate, a party list, or the blank, void and annulled
numbers. Shares in this module are percentages of the area's own candidate and party-list votes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, expr, isnull, rank, when

from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.functions.columns import decode, min_columns, sum_columns
from tallyhouse.functions.lists import (
    desc_nulls_last_key,
    or_empty,
    collect_sorted_list,
    make_struct,
)
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.votes import (
    ANNULLED_NUMBER,
    BLANK_NUMBER,
    VOID_NUMBER,
    is_majoritarian,
    is_proportional,
    participation_sums,
)
from tallyhouse.keys import (
    MUNICIPALITY_KEY,
    OFFICE_COLUMN,
    PERIOD_KEY,
    SECTION_KEY,
    STATE_KEY,
    ZONE_KEY,
    AreaKey,
    contest_area_key,
    period_area_key,
)
from tallyhouse.operators.frames import min_labels_by_key, union_with_label
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ranking import top_n_per_group

# Vote class values as they appear in published documents.
CANDIDATE = "candidato"
PARTY_LIST = "legenda"
BLANK = "branco"
VOID = "nulo"
ANNULLED = "anulado"
RESERVED_NAMES = {
    BLANK_NUMBER: "Brancos",
    VOID_NUMBER: "Nulos",
    ANNULLED_NUMBER: "Anulados",
}

_CANDIDATE_KEY = [*PERIOD_KEY, "sq_candidato"]
_LABEL_COLUMNS = ("nm_votavel", "party", "ballot_name")


def is_valid_choice() -> Column:
    return col("vote_class").isin(CANDIDATE, PARTY_LIST)


def build_ballot_roster(candidate_votes: DataFrame) -> DataFrame:
    """Build a lookup table with one row per period and tallied candidate, and one per year and party number.

    Each row has a single `party` acronym, so that spelling variants cannot cause join fan-out and inflate votes.
    """
    distinct_labels_df = candidate_votes.select(
        *_CANDIDATE_KEY, "nr_partido", "sg_partido", "nm_urna_candidato"
    ).distinct()
    return distinct_labels_df.groupingSets(
        [_CANDIDATE_KEY, ["ano", "nr_partido"]], *_CANDIDATE_KEY, "nr_partido"
    ).agg(
        F.min("sg_partido").alias("party"),
        F.min("nm_urna_candidato").alias("ballot_name"),
    )


def classify(votes: DataFrame, roster: DataFrame) -> DataFrame:
    """Add `vote_class`, `party` and `ballot_name` to section votes, preserving the row count.

    A candidate missing from the official tally was disqualified, so their votes are classified as void.
    """
    candidates_df = roster.filter("sq_candidato IS NOT NULL").selectExpr(
        *_CANDIDATE_KEY, "true AS tallied", "party AS candidate_party", "ballot_name"
    )
    party_lists_df = roster.filter("nr_partido IS NOT NULL").selectExpr(
        "ano", "nr_partido AS nr_votavel", "party AS list_party"
    )
    vote_class_sql = f"""CASE WHEN nr_votavel = {BLANK_NUMBER} THEN '{BLANK}'
                          WHEN nr_votavel = {VOID_NUMBER} THEN '{VOID}'
                          WHEN nr_votavel = {ANNULLED_NUMBER} THEN '{ANNULLED}'
                          WHEN sq_candidato IS NULL THEN '{PARTY_LIST}'
                          WHEN tallied THEN '{CANDIDATE}'
                          ELSE '{VOID}' END AS vote_class"""
    party_sql = f"CASE vote_class WHEN '{CANDIDATE}' THEN candidate_party WHEN '{PARTY_LIST}' THEN list_party END"
    return (
        votes.join(candidates_df, _CANDIDATE_KEY, "left")
        .join(party_lists_df, ["ano", "nr_votavel"], "left")
        .selectExpr(
            *votes.columns, vote_class_sql, f"{party_sql} AS party", "ballot_name"
        )
    )


def clear_redundant_names(votes: DataFrame, roster: DataFrame) -> DataFrame:
    """Set `nm_votavel` to an empty string wherever `classify` will add a `ballot_name`, preserving the row count.

    A null would be just as compact, but Spark needs more memory to aggregate rows with a null grouping key.
    """
    ballot_names_df = roster.filter("sq_candidato IS NOT NULL").select(
        *_CANDIDATE_KEY, "ballot_name"
    )
    return (
        votes.join(ballot_names_df, _CANDIDATE_KEY, "left")
        .withColumn(
            "nm_votavel", when(isnull("ballot_name"), col("nm_votavel")).otherwise("")
        )
        .select(*votes.columns)
    )


def sum_votes(votes: DataFrame, area: AreaKey, named: bool = False) -> DataFrame:
    """Sum `votes` per contest and choice, from section rows or from pre-aggregated totals for smaller areas."""
    choice_key = ["nr_votavel", "sq_candidato", *(["nm_votavel"] if named else [])]
    return votes.groupBy(*contest_area_key(area), *choice_key).agg(
        *sum_columns(["votes"])
    )


def sum_and_classify_votes(
    section_votes: DataFrame, roster: DataFrame, area: AreaKey, named: bool = False
) -> DataFrame:
    """Sum `votes` per contest and choice before classifying, so that far fewer rows are joined."""
    return classify(
        sum_votes(section_votes.withColumnRenamed("qt_votos", "votes"), area, named),
        roster,
    )


def compute_choice_results(
    classified_votes: DataFrame, area: AreaKey, named: bool = True
) -> DataFrame:
    """Sum classified `votes` per contest, vote class and ballot number, adding share and position for candidates and lists.

    All rows of a contest go to one task, so pass pre-aggregated totals for areas larger than a section.
    Input already partitioned by area is not shuffled again. With `named`, the output also includes
    `nm_votavel`, `party` and `ballot_name`.
    """
    keys = contest_area_key(area)
    totals_df = classified_votes.groupBy(*keys, "vote_class", "nr_votavel").agg(
        *min_columns(_LABEL_COLUMNS if named else []), *sum_columns(["votes"])
    )
    # Sort valid choices first, so that one window pass computes both their rank and their total.
    is_valid = is_valid_choice()
    rank_window = Window.partitionBy(*keys).orderBy(desc("valid"), desc("votes"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_total = F.sum(when(is_valid, col("votes"))).over(total_window)
    return totals_df.withColumn("valid", is_valid).select(
        *totals_df.columns,
        when(is_valid, percent("votes", valid_total)).alias("share"),
        when(is_valid, rank().over(rank_window)).alias("position"),
    )


def is_on_leaderboard(max_deputy_rank: int = 10) -> Column:
    """Match the choices shown on an area's page: all except deputy candidates and lists outside the top `max_deputy_rank`."""
    return is_majoritarian() | ~is_valid_choice() | (col("position") <= max_deputy_rank)


def get_zone_leaders(
    zone_choices: DataFrame, municipal_choices: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each zone's leading candidate per majoritarian office, and each municipality's `top_n` candidates
    for its main office (the lowest office code it voted for). Ties go to the lower ballot number.
    """
    is_candidate = col("vote_class") == CANDIDATE
    order_by = [desc("votes"), asc("nr_votavel")]
    main_office = F.min(OFFICE_COLUMN).over(
        Window.partitionBy(*period_area_key(MUNICIPALITY_KEY))
    )
    main_race_df = municipal_choices.withColumn(
        "is_main", col(OFFICE_COLUMN) == main_office
    ).filter("is_main")
    leaders_by_level = {
        "zone": top_n_per_group(
            zone_choices.filter(is_candidate & is_majoritarian()),
            contest_area_key(ZONE_KEY),
            order_by,
        ),
        "municipality": top_n_per_group(
            main_race_df.filter(is_candidate),
            period_area_key(MUNICIPALITY_KEY),
            order_by,
            top_n,
        ),
    }
    return union_with_label("level", leaders_by_level).select(
        "level",
        *contest_area_key(ZONE_KEY),
        "list_order",
        "nr_votavel",
        "votes",
        "share",
    )


def get_municipality_deputies(
    municipal_choices: DataFrame, candidate_votes: DataFrame, zone_totals: DataFrame
) -> DataFrame:
    """Return each municipality's deputy candidates with their official state-level status.

    `municipal_choices` must include the name columns.
    """
    join_key = [*contest_area_key(STATE_KEY), "nr_votavel"]
    candidates_df = candidate_votes.filter(is_proportional()).withColumnRenamed(
        "nr_candidato", "nr_votavel"
    )
    tallied_contests_df = zone_totals.select(*contest_area_key(STATE_KEY)).distinct()
    statuses_df = min_labels_by_key(
        candidates_df, join_key, status="ds_sit_tot_turno"
    ).join(tallied_contests_df, contest_area_key(STATE_KEY))
    deputies_df = municipal_choices.filter(
        is_proportional() & (col("vote_class") == CANDIDATE)
    )
    return join_summary(deputies_df, statuses_df, join_key, "left").select(
        *contest_area_key(MUNICIPALITY_KEY),
        "nr_votavel",
        coalesce("ballot_name", "nm_votavel", _fallback_choice_name()).alias("name"),
        *("votes", "share", "position", "status"),
    )


def choice_names(named_totals: DataFrame) -> DataFrame:
    """Return one `name` per municipal contest and ballot number, preferring the official ballot name."""
    name = F.min(coalesce("ballot_name", "nm_votavel")).alias("name")
    return named_totals.groupBy(*contest_area_key(MUNICIPALITY_KEY), "nr_votavel").agg(
        name
    )


def build_section_lookup(
    section_votes: DataFrame,
    section_totals: DataFrame,
    names: DataFrame,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build one row per section and office, with its electorate, turnout and `choices` sorted by votes descending.

    `names` is the output of `choice_names`.
    """
    keys = contest_area_key(SECTION_KEY)
    vote_totals_df = (
        section_votes.filter(config.covers())
        .groupBy(*keys, "nr_votavel")
        .agg(F.sum("qt_votos").alias("votes"))
    )
    name = coalesce(
        decode("nr_votavel", RESERVED_NAMES), "name", _fallback_choice_name()
    )
    choice = make_struct(number="nr_votavel", name=name, votes="votes")
    choices_df = (
        join_summary(
            vote_totals_df,
            names,
            [*contest_area_key(MUNICIPALITY_KEY), "nr_votavel"],
            "left",
        )
        .repartition(*keys)
        .groupBy(*keys)
        .agg(collect_sorted_list(choice, desc_nulls_last_key("votes")).alias("choices"))
    )
    participation_df = (
        section_totals.filter(config.covers()).groupBy(*keys).agg(*participation_sums())
    )
    return participation_df.join(choices_df, keys, "full").select(
        *keys, "eligible", "turnout", or_empty("choices")
    )


def _fallback_choice_name() -> Column:
    return expr("'Nº ' || nr_votavel")
