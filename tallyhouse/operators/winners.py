"""Compute the leaders and winners of each contest for the election map.

Majoritarian offices are ranked by candidate. Proportional offices are ranked by party, and the
leading party may differ from the leading candidate's party.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    desc,
    expr,
    lit,
    rank,
    sort_array,
    struct,
    when,
)

from tallyhouse.config import DEFAULT_CONFIG, ElectionConfig
from tallyhouse.functions.columns import min_columns, alias_columns, sum_columns
from tallyhouse.functions.numbers import (
    ABSTENTION_BANDS,
    SHARE_BANDS,
    band_lower_bound,
    percent,
)
from tallyhouse.functions.votes import (
    PARTICIPATION_COLUMNS,
    counted_votes,
    is_majoritarian,
    is_presidential,
    is_proportional,
    office_layer,
    valid_votes,
)
from tallyhouse.keys import (
    MUNICIPALITY_KEY,
    OFFICE_COLUMN,
    PERIOD_KEY,
    STATE_KEY,
    WHOLE_COUNTRY,
    contest_area_key,
)
from tallyhouse.operators.frames import expand_grouping_sets, union_with_label

LEVELS = {"municipality": MUNICIPALITY_KEY, "state": STATE_KEY}

_MUNICIPAL_CONTEST_KEY = contest_area_key(MUNICIPALITY_KEY)
_ATTENDANCE_COLUMNS = ("eligible", "turnout", "abstentions")
_TOTAL_COLUMNS = ("valid_votes", *_ATTENDANCE_COLUMNS)


def find_leaders(
    candidate_votes: DataFrame,
    party_votes: DataFrame,
    zone_totals: DataFrame,
    levels: Sequence[str] = tuple(LEVELS),
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the top candidate or party and the rates for each contest with totals. Ties produce multiple rows.

    Each table is scanned once. The inputs are unioned, so a window can attach each contest's totals without a join.
    """
    municipal_df = _aggregate_by_municipality(
        candidate_votes, party_votes, zone_totals, config
    )
    aggregated_df = (
        expand_grouping_sets(
            municipal_df, {level: LEVELS[level] for level in levels}, MUNICIPALITY_KEY
        )
        .filter("level = 'state' OR cd_municipio IS NOT NULL")
        .groupBy("level", *_MUNICIPAL_CONTEST_KEY, "part", "choice")
        .agg(*min_columns(["number"]), *sum_columns(["votes", *_TOTAL_COLUMNS]))
    )
    is_totals = col("part") == "totals"
    rank_window = Window.partitionBy("level", *_MUNICIPAL_CONTEST_KEY).orderBy(
        "is_totals", desc("votes")
    )
    contest_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = aggregated_df.withColumn("is_totals", is_totals).withColumns(
        {
            "position": rank().over(rank_window),
            "totals": F.max(when(is_totals, struct(*_TOTAL_COLUMNS))).over(
                contest_window
            ),
        }
    )
    return ranked_df.filter(
        "position = 1 AND NOT is_totals AND totals IS NOT NULL"
    ).select(
        *(
            "level",
            *_MUNICIPAL_CONTEST_KEY,
            expr("if(part = 'candidate', choice, NULL) AS sq_candidato"),
            "number",
            "votes",
        ),
        percent("votes", "totals.valid_votes").alias("share"),
        percent("totals.turnout", "totals.eligible").alias("turnout_rate"),
        percent("totals.abstentions", "totals.eligible").alias("abstention_rate"),
    )


def resolve_winners(leaders_df: DataFrame) -> DataFrame:
    """Reduce the output of `find_leaders` to one row per contest. A `tie` has no winner but keeps the tied share."""
    winners_df = leaders_df.groupBy("level", *_MUNICIPAL_CONTEST_KEY).agg(
        expr("if(count(*) = 1, max(number), NULL) AS winner_number"),
        expr("count(*) > 1 AS tie"),
        expr("max(share) AS share"),
        expr("max(abstention_rate) AS abstention_rate"),
    )
    return winners_df.select(
        *("level", *_MUNICIPAL_CONTEST_KEY),
        office_layer().alias("layer"),
        *("winner_number", "tie", "share", "abstention_rate"),
        band_lower_bound("share", SHARE_BANDS).alias("share_band"),
        band_lower_bound("abstention_rate", ABSTENTION_BANDS).alias("abstention_band"),
    )


def areas_won(municipal_winners: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count the mapped municipalities won by each winner: nationally for president, otherwise per state."""
    mapped_df = crosswalk.filter("cd_ibge IS NOT NULL")
    scope = when(is_presidential(), WHOLE_COUNTRY).otherwise(col("sg_uf"))
    group_keys = [*PERIOD_KEY, "layer", "scope"]
    counts_df = (
        municipal_winners.filter("NOT tie")
        .join(mapped_df, list(MUNICIPALITY_KEY), "left_semi")
        .withColumn("scope", scope)
        .groupBy(*group_keys, "winner_number")
        .agg(count_distinct(*MUNICIPALITY_KEY).alias("municipalities"))
    )
    return counts_df.withColumn(
        "position",
        rank().over(Window.partitionBy(*group_keys).orderBy(desc("municipalities"))),
    )


def get_contested_layers(state_results: DataFrame) -> DataFrame:
    """Return one row per period and layer with results. A run-off includes only the layers contested in that round."""
    return state_results.groupBy(
        *PERIOD_KEY, office_layer().alias("layer"), is_proportional().alias("by_party")
    ).agg(
        sort_array(collect_set(OFFICE_COLUMN)).alias("offices"),
        sort_array(collect_set("sg_uf")).alias("states"),
    )


def _aggregate_by_municipality(
    candidate_votes: DataFrame,
    party_votes: DataFrame,
    zone_totals: DataFrame,
    config: ElectionConfig,
) -> DataFrame:
    """Aggregate each municipal contest to one row per candidate or party, plus a totals row.

    Party rows are dropped if the contest has no totals or no municipality code.
    """
    attendance_columns = {
        name: PARTICIPATION_COLUMNS[name] for name in _ATTENDANCE_COLUMNS
    }
    dfs_by_part = {
        "candidate": candidate_votes.filter(is_majoritarian()).select(
            *_MUNICIPAL_CONTEST_KEY,
            *alias_columns(
                choice="sq_candidato",
                number="nr_candidato",
                nominal=counted_votes(),
                listed=lit(0),
            ),
        ),
        "party": party_votes.filter(is_proportional()).select(
            *_MUNICIPAL_CONTEST_KEY,
            *alias_columns(choice="nr_partido", number="nr_partido"),
            *alias_columns(
                nominal="qt_votos_nominais_validos", listed="qt_votos_legenda_validos"
            ),
        ),
        "totals": zone_totals.select(
            *_MUNICIPAL_CONTEST_KEY,
            *alias_columns(valid_votes=valid_votes(), **attendance_columns),
        ),
    }
    return (
        union_with_label("part", dfs_by_part)
        .filter(config.covers())
        .dropna(subset=contest_area_key(STATE_KEY))
        .groupBy(*_MUNICIPAL_CONTEST_KEY, "part", "choice")
        .agg(
            *min_columns(["number"]),
            expr("sum(nominal) + sum(listed) AS votes"),
            *sum_columns(_TOTAL_COLUMNS),
        )
        .withColumn(
            "totalled",
            bool_or(col("part") == "totals").over(
                Window.partitionBy(*_MUNICIPAL_CONTEST_KEY)
            ),
        )
        .filter("part != 'party' OR (totalled AND cd_municipio IS NOT NULL)")
    )
