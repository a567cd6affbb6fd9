"""Official candidate and party results, aggregated from zone-level vote counts.

Shares are percentages of the contest's valid votes in zone_totals. Valid votes include list votes,
so candidate shares in a proportional contest sum to less than 100.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lead,
    lit,
    row_number,
    when,
)

from tallyhouse.config import DEFAULT_CONFIG, PRESIDENT, ElectionConfig
from tallyhouse.functions.columns import min_columns, sum_columns
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.votes import (
    counted_votes,
    is_presidential,
    is_proportional,
    rank_by_votes,
    valid_votes,
)
from tallyhouse.keys import (
    NATION_KEY,
    OFFICE_COLUMN,
    PERIOD_KEY,
    STATE_KEY,
    ZONE_KEY,
    AreaKey,
    contest_area_key,
)
from tallyhouse.operators.frames import (
    repartition_by_keys,
    clustered_if_large,
    union_with_label,
)

LOCAL_LABELS = ("nm_urna_candidato", "nr_partido", "sg_partido", "sg_federacao")
FULL_LABELS = ("nm_candidato", *LOCAL_LABELS, "ds_sit_tot_turno")
PARTY_LABELS = ("sg_partido", "sg_federacao")

# Status values as they appear in the official files.
ELECTED, IN_RUN_OFF = "ELEITO", "2º TURNO"


def sum_valid_votes_by_contest(
    zone_totals: DataFrame,
    area: AreaKey,
    config: ElectionConfig = DEFAULT_CONFIG,
    num_partitions: int = 0,
) -> DataFrame:
    totals = clustered_if_large(
        zone_totals.filter(config.covers()), contest_area_key(area), num_partitions
    )
    return totals.groupBy(*contest_area_key(area)).agg(
        F.sum(valid_votes()).alias("valid_votes")
    )


def compute_candidate_results(
    candidate_votes: DataFrame,
    zone_totals: DataFrame,
    area: AreaKey,
    labels: Sequence[str] = LOCAL_LABELS,
    config: ElectionConfig = DEFAULT_CONFIG,
    num_partitions: int = 0,
) -> DataFrame:
    """Compute each candidate's votes, share and position in every contest of `area` that has zone totals."""
    votes = candidate_votes.filter(config.covers()).withColumn("votes", counted_votes())
    candidate_totals = _aggregate_by_choice(
        votes,
        area,
        "sq_candidato",
        ["nr_candidato", *labels],
        ["votes"],
        num_partitions,
    )
    return _with_share_and_position(
        candidate_totals,
        sum_valid_votes_by_contest(zone_totals, area, config, num_partitions),
        area,
        num_partitions,
    )


def compute_national_results(
    state_results: DataFrame,
    zone_totals: DataFrame,
    config: ElectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Aggregate state results into national presidential results per period, including votes from abroad."""
    labels = [
        "nr_candidato",
        *(name for name in FULL_LABELS if name in state_results.columns),
    ]
    candidate_totals = (
        state_results.filter(is_presidential())
        .groupBy(*contest_area_key(NATION_KEY), "sq_candidato")
        .agg(*min_columns(labels), *sum_columns(["votes"]))
    )
    valid_totals = sum_valid_votes_by_contest(
        zone_totals.filter(is_presidential()), NATION_KEY, config
    )
    return _with_share_and_position(candidate_totals, valid_totals, NATION_KEY).drop(
        OFFICE_COLUMN
    )


def party_results(
    party_votes: DataFrame,
    zone_totals: DataFrame,
    area: AreaKey,
    labels: Sequence[str] = PARTY_LABELS,
    config: ElectionConfig = DEFAULT_CONFIG,
    num_partitions: int = 0,
) -> DataFrame:
    """Compute each party's votes (candidate plus list), share and position. Null party numbers form one group."""
    column_mapping = {
        "qt_votos_nominais_validos": "nominal_votes",
        "qt_votos_legenda_validos": "list_votes",
    }
    votes = party_votes.filter(config.covers()).withColumnsRenamed(column_mapping)
    subtotals = _aggregate_by_choice(
        votes, area, "nr_partido", labels, list(column_mapping.values()), num_partitions
    )
    party_totals = subtotals.withColumn("votes", expr("nominal_votes + list_votes"))
    return _with_share_and_position(
        party_totals,
        sum_valid_votes_by_contest(zone_totals, area, config, num_partitions),
        area,
        num_partitions,
    )


def get_top_candidates(
    national_results: DataFrame,
    municipal_results: DataFrame,
    zone_results: DataFrame,
    deputy_limit: int = 10,
    president_limit: int = 3,
) -> DataFrame:
    """Return the top deputy candidates per municipality and zone, and the top presidential candidates
    nationwide. All candidates tied at the cutoff are included."""
    is_top_deputy = is_proportional() & (col("position") <= deputy_limit)
    results_by_level = {
        "zone": zone_results.filter(is_top_deputy),
        "municipality": municipal_results.filter(is_top_deputy),
        "nation": national_results.filter(
            col("position") <= president_limit
        ).withColumn(OFFICE_COLUMN, lit(PRESIDENT)),
    }
    return union_with_label("level", results_by_level).select(
        "level",
        *contest_area_key(ZONE_KEY),
        "sq_candidato",
        "nr_candidato",
        "votes",
        "share",
        "position",
    )


def build_deputy_lists(state_results: DataFrame, min_shown: int = 30) -> DataFrame:
    """Rank each state's deputy candidates, flagging the top `min_shown` and all elected candidates as
    `shown`. The `elected` flag comes from the official status and is never inferred from votes.
    """
    race_window = Window.partitionBy(*contest_area_key(STATE_KEY))
    rank_window = race_window.orderBy(*_candidate_sort_order())
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = state_results.filter(is_proportional()).select(
        *contest_area_key(STATE_KEY),
        "sq_candidato",
        "nr_candidato",
        "votes",
        row_number().over(rank_window).alias("list_order"),
        coalesce(col("ds_sit_tot_turno").startswith(ELECTED), lit(False)).alias(
            "elected"
        ),
    )
    return ranked.withColumn(
        "shown", col("elected") | (col("list_order") <= min_shown)
    ).withColumns(
        {
            "candidate_count": count("*").over(unbounded_window),
            "elected_count": count_if("elected").over(unbounded_window),
            "shown_count": count_if("shown").over(unbounded_window),
        }
    )


def determine_contest_outcome(national_results: DataFrame) -> DataFrame:
    """Classify each presidential round as `elected`, `runoff` or `leading` from the official statuses."""
    rank_window = Window.partitionBy(*PERIOD_KEY).orderBy(*_candidate_sort_order())
    status = col("ds_sit_tot_turno")
    next_status = lead("ds_sit_tot_turno").over(rank_window)
    outcome = (
        when(status == ELECTED, "elected")
        .when((status == IN_RUN_OFF) & (next_status == IN_RUN_OFF), "runoff")
        .otherwise("leading")
    )
    ranked = national_results.select(
        *PERIOD_KEY,
        outcome.alias("outcome"),
        col("nr_candidato").alias("leader_number"),
        col("share").alias("leader_share"),
        lead("nr_candidato").over(rank_window).alias("runner_up_number"),
        lead("share").over(rank_window).alias("runner_up_share"),
        row_number().over(rank_window).alias("list_order"),
    )
    return ranked.filter("list_order = 1").drop("list_order")


def _candidate_sort_order() -> list[Column]:
    return [desc("votes"), asc("nr_candidato"), asc("sq_candidato")]


def _aggregate_by_choice(
    df: DataFrame,
    area: AreaKey,
    choice_column: str,
    labels: Sequence[str],
    count_columns: Sequence[str],
    num_partitions: int = 0,
) -> DataFrame:
    """Sum `count_columns` per contest and choice, keeping the minimum value of each label.

    Taking the minimum of a string would force Spark to sort every input row. Instead, labels are first used
    as grouping keys in a hash aggregate, then reduced using the partitioning that ranking already requires.
    """
    df = clustered_if_large(df, contest_area_key(area), num_partitions)
    partial_sums = df.groupBy(*contest_area_key(area), choice_column, *labels).agg(
        *sum_columns(count_columns)
    )
    partitioned = repartition_by_keys(
        partial_sums, contest_area_key(area), num_partitions
    )
    return partitioned.groupBy(*contest_area_key(area), choice_column).agg(
        *min_columns(labels), *sum_columns(count_columns)
    )


def _with_share_and_position(
    choice_totals: DataFrame,
    valid_totals: DataFrame,
    area: AreaKey,
    num_partitions: int = 0,
) -> DataFrame:
    """Add valid votes, share and position. Window partitions hold one row per choice, regardless of area size."""
    # Spark estimates size from the compressed source files, so without the hint it would broadcast millions of rows.
    valid_totals = repartition_by_keys(
        valid_totals, contest_area_key(area), num_partitions
    ).hint("shuffle_hash")
    return choice_totals.join(valid_totals, contest_area_key(area)).withColumns(
        {
            "share": percent("votes", "valid_votes"),
            "position": rank_by_votes(contest_area_key(area)),
        }
    )
