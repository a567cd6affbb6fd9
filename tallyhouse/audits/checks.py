"""Data-quality checks. Each returns the violating rows, with a `rule` column naming the violated rule."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_set,
    concat_ws,
    create_map,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.config import FIRST_ROUND, PRESIDENT
from tallyhouse.functions.columns import (
    min_columns,
    alias_columns,
    row_count,
    sum_columns,
)
from tallyhouse.functions.votes import is_majoritarian, valid_votes
from tallyhouse.keys import (
    MUNICIPALITY_KEY,
    OFFICE_COLUMN,
    PERIOD_KEY,
    SECTION_KEY,
    STATE_KEY,
    WHOLE_COUNTRY,
    ZONE_KEY,
    contest_area_key,
    period_area_key,
)
from tallyhouse.operators.frames import (
    clustered_if_large,
    union_by_name,
    union_with_label,
)
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join, join_summary
from tallyhouse.runtime import materialise
from tallyhouse.sources.layouts import SECTION_VOTES, STAGED, Layout
from tallyhouse.warehouse import Warehouse

SHARE_TOLERANCE = 1e-6


class VoteCounts(NamedTuple):
    """Views of section_votes with the additive measures `qt_votos`, `row_count` and `negative_rows`.

    `by_contest` covers every section and contest. `by_choice` is also keyed by ballot number, and may omit
    keys that occur only once.
    """

    by_contest: DataFrame
    by_choice: DataFrame


VoteCounter = Callable[[Warehouse], VoteCounts]


def unsummed_votes(warehouse: Warehouse) -> VoteCounts:
    """Return unaggregated vote rows, so that a standalone check reads and aggregates only what it needs."""
    votes_df = warehouse["section_votes"].selectExpr(
        *SECTION_VOTES.key,
        "qt_votos",
        "1L AS row_count",
        "if(qt_votos < 0, 1L, 0L) AS negative_rows",
    )
    return VoteCounts(votes_df, votes_df)


def shared_vote_counts(warehouse: Warehouse) -> VoteCounts:
    """Compute both aggregates with one scan and one shuffle, cached per warehouse for reuse across checks.

    Keys are nearly unique, so map-side aggregation would only hold a whole input split in memory.
    """

    def aggregate_votes() -> DataFrame:
        key_columns = SECTION_VOTES.key
        votes_df = unsummed_votes(warehouse).by_choice
        aggregated_df = (
            warehouse.by_area(votes_df, SECTION_KEY)
            .withColumn("is_contest", explode(lit([True, False])))
            .withColumn("nr_votavel", expr("if(is_contest, NULL, nr_votavel)"))
            .groupBy(*key_columns, "is_contest")
            .agg(*sum_columns(votes_df.columns[len(key_columns) :]))
        )
        return materialise(aggregated_df.filter("is_contest OR row_count > 1"))

    counts_df = warehouse.once("vote_counts", aggregate_votes)
    return VoteCounts(
        counts_df.filter("is_contest"), counts_df.filter("NOT is_contest")
    )


def section_balance(
    warehouse: Warehouse, count_votes: VoteCounter = unsummed_votes
) -> DataFrame:
    """Find sections whose votes differ from turnout times votes per voter, across all years and offices.

    Each totals row is compared individually. A missing side is treated as 0.
    """
    keys = contest_area_key(SECTION_KEY)
    expected_votes = (zeroifnull("turnout") * warehouse.config.votes_per_voter()).alias(
        "expected"
    )
    totals_df = (
        warehouse["section_totals"]
        .selectExpr(*keys, "bigint(qt_comparecimento) AS turnout")
        .select("*", expected_votes)
    )
    # Find the unbalanced sections (normally few) in one shuffle, then join only those back to their totals rows.
    unbalanced_df = broadcast_if_small(
        union_by_name(
            [count_votes(warehouse).by_contest.select(*keys, "qt_votos"), totals_df]
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                votes=F.sum("qt_votos"),
                lowest=F.min("expected"),
                highest=F.max("expected"),
            )
        )
        .filter("zeroifnull(votes) != zeroifnull(lowest) OR lowest != highest")
    )
    mismatched_df = null_safe_join(totals_df, unbalanced_df, keys).filter(
        "zeroifnull(votes) != expected"
    )
    missing_totals_df = unbalanced_df.filter("lowest IS NULL").withColumn(
        "expected", lit(0)
    )
    violations_df = union_by_name([mismatched_df, missing_totals_df]).select(
        *keys, "votes", "turnout", "expected"
    )
    return union_with_label("rule", {"section_balance": violations_df})


def zone_balance(warehouse: Warehouse) -> DataFrame:
    """Find zone totals whose valid, blank, void and annulled votes don't sum to turnout times votes per voter."""
    non_valid_votes = expr(
        "bigint(qt_votos_brancos) + qt_votos_nulos + coalesce(qt_votos_anulados, 0)"
        " + coalesce(qt_votos_anulados_subjudice, 0) + coalesce(qt_votos_anulados_apu_sep, 0)"
    )
    comparison_df = (
        warehouse["zone_totals"]
        .filter(warehouse.config.covers())
        .select(
            *contest_area_key(ZONE_KEY),
            "st_voto_em_transito",
            (valid_votes() + non_valid_votes).alias("counted"),
            (
                expr("bigint(qt_comparecimento)") * warehouse.config.votes_per_voter()
            ).alias("expected"),
        )
    )
    return union_with_label(
        "rule", {"zone_balance": comparison_df.filter("NOT counted <=> expected")}
    )


def unique_keys(
    warehouse: Warehouse, count_votes: VoteCounter = unsummed_votes
) -> DataFrame:
    """Find duplicate natural keys in each staged table. Nulls compare as equal."""

    def find_duplicate_keys(layout: Layout) -> DataFrame:
        key_casts_sql = ", ".join(f"string({name})" for name in layout.key)
        if layout is SECTION_VOTES:
            df = count_votes(warehouse).by_choice
        else:
            df = warehouse[layout.table].withColumn("row_count", lit(1))
        clustered_df = clustered_if_large(df, layout.key, warehouse.tasks(layout.table))
        counts_df = clustered_df.groupBy(*layout.key).agg(*sum_columns(["row_count"]))
        return counts_df.filter("row_count > 1").selectExpr(
            f"array({key_casts_sql}) AS key_values", "row_count"
        )

    return union_with_label(
        "rule",
        {f"unique_{layout.table}": find_duplicate_keys(layout) for layout in STAGED},
    )


def value_domains(
    warehouse: Warehouse, count_votes: VoteCounter = unsummed_votes
) -> DataFrame:
    """Count unconfigured offices and negative values, scanning each table that has count columns once."""

    def find_violations(layout: Layout) -> DataFrame:
        if layout is SECTION_VOTES:
            df, violation_counts = count_votes(warehouse).by_contest, {
                "qt_votos": col("negative_rows")
            }
        else:
            df = warehouse[layout.table].withColumn("row_count", lit(1))
            violation_counts = {
                name: expr(f"int({name} < 0)") for name in layout.count_columns
            }
        if OFFICE_COLUMN in layout.columns:
            violation_counts[OFFICE_COLUMN] = when(
                ~warehouse.config.covers_office(), col("row_count")
            )
        counts_by_column = create_map(
            *(
                part
                for name, count in violation_counts.items()
                for part in (lit(name), count)
            )
        )
        context_columns = [
            name for name in (*PERIOD_KEY, OFFICE_COLUMN) if name in layout.columns
        ]
        invalid_df = df.filter(
            reduce(or_, (count > 0 for count in violation_counts.values()))
        )
        return invalid_df.select(
            explode(counts_by_column).alias("column_name", "row_count"),
            *context_columns,
        )

    violations_df = union_with_label(
        "table_name",
        {
            layout.table: find_violations(layout)
            for layout in STAGED
            if layout.count_columns
        },
    )
    labelled_df = violations_df.filter("row_count > 0").selectExpr(
        f"if(column_name = '{OFFICE_COLUMN}', 'office_domain', 'non_negative') AS rule",
        *("table_name", "column_name", *PERIOD_KEY),
        f"if(column_name = '{OFFICE_COLUMN}', {OFFICE_COLUMN}, NULL) AS {OFFICE_COLUMN}",
        "row_count",
    )
    return labelled_df.groupBy(*labelled_df.columns[:-1]).agg(
        *sum_columns(["row_count"])
    )


def section_candidates(warehouse: Warehouse) -> DataFrame:
    """Find candidates who have section votes but are missing from the period's tally.

    Those also missing from the year's candidate register are additionally reported as `candidate_unknown`.
    """
    candidate_key = [*PERIOD_KEY, "sq_candidato"]
    choice_key = [*PERIOD_KEY, OFFICE_COLUMN, "nr_votavel", "sq_candidato"]
    registered_df = (
        warehouse["candidates"]
        .selectExpr("ano", "sq_candidato", "true AS registered")
        .distinct()
    )
    untallied_df = (
        warehouse["section_votes"]
        .filter("sq_candidato IS NOT NULL")
        .groupBy(*choice_key, "nm_votavel")
        .agg(F.sum("qt_votos").alias("votes"))
        .join(
            warehouse["candidate_votes"].select(*candidate_key).distinct(),
            candidate_key,
            "left_anti",
        )
        .groupBy(*choice_key)
        .agg(*min_columns(["nm_votavel"]), *sum_columns(["votes"]))
    )
    rules_sql = "if(registered, array('candidate_untallied'), array('candidate_untallied', 'candidate_unknown'))"
    return untallied_df.join(registered_df, ["ano", "sq_candidato"], "left").selectExpr(
        f"explode({rules_sql}) AS rule", *choice_key, "nm_votavel", "votes"
    )


def completeness(
    warehouse: Warehouse, count_votes: VoteCounter = unsummed_votes
) -> DataFrame:
    """Find states missing from a first round, and municipalities with no section rows for an office of their state."""
    violations_by_rule = {
        "state_missing": _find_missing_states(warehouse),
        "sections_missing": _find_missing_sections(
            warehouse, count_votes(warehouse).by_contest
        ),
    }
    return union_with_label("rule", violations_by_rule).select(
        "rule", *contest_area_key(MUNICIPALITY_KEY), "table_name"
    )


def shares_total(warehouse: Warehouse) -> DataFrame:
    """Find state and national majoritarian contests whose candidates' vote shares don't sum to 100."""
    national_df = warehouse.results_national(labels=()).withColumns(
        {"sg_uf": lit(WHOLE_COUNTRY), OFFICE_COLUMN: lit(PRESIDENT)}
    )
    shares_df = union_by_name(
        [warehouse.results_state(labels=()).filter(is_majoritarian()), national_df]
    )
    totals_df = shares_df.groupBy(*contest_area_key(STATE_KEY)).agg(
        F.sum("share").alias("share_total")
    )
    return union_with_label(
        "rule",
        {
            "shares_total": totals_df.filter(
                F.abs(col("share_total") - 100) > SHARE_TOLERANCE
            )
        },
    )


def crosswalk(warehouse: Warehouse) -> DataFrame:
    """Find municipalities that can't be mapped: no IBGE code, a shared code, multiple codes, or no polygon."""
    crosswalk_df = warehouse.computed("municipality_crosswalk").withColumn(
        "row_count", lit(1).cast("long")
    )
    matched_df = crosswalk_df.filter("cd_ibge IS NOT NULL")
    match_counts_df = union_by_name(
        [
            matched_df.groupBy("cd_ibge").agg(row_count()),
            crosswalk_df.groupBy(*MUNICIPALITY_KEY).agg(row_count()),
        ]
    )
    violations_by_rule = {
        "unmatched": crosswalk_df.filter("cd_ibge IS NULL"),
        "no_polygon": matched_df.filter("NOT no_polygon").join(
            warehouse.mesh_geometries(), "cd_ibge", "left_anti"
        ),
        "duplicate_match": match_counts_df.filter("row_count > 1"),
    }
    return union_with_label("rule", violations_by_rule).select(
        "rule", *MUNICIPALITY_KEY, "cd_ibge", "row_count"
    )


def level_sums(warehouse: Warehouse) -> DataFrame:
    """Find votes and turnout counts that don't roll up from zone to municipality, or from municipality to state."""
    results_by_level = {
        "zone": warehouse.results_zone(labels=()),
        "municipality": warehouse.results_municipality(labels=()),
        "state": warehouse.results_state(labels=()),
    }
    contest_key = contest_area_key(MUNICIPALITY_KEY)
    votes_df = union_with_label("level", results_by_level).unpivot(
        ["level", *contest_key, "sq_candidato"], "votes", "measure", "value"
    )
    count_columns = ["eligible", "turnout", "abstentions"]
    turnout_df = warehouse.turnout_at(*results_by_level).unpivot(
        ["level", *contest_key], count_columns, "measure", "value"
    )
    # Municipality rows are compared twice: as the parent of their zones and as a child of their state.
    parent_levels_sql = """CASE level WHEN 'zone' THEN array('municipality')
                                WHEN 'municipality' THEN array('municipality', 'state')
                                ELSE array('state') END"""
    keys = ["rule", *contest_key, "sq_candidato", "measure"]
    num_tasks = warehouse.tasks("candidate_votes") + len(
        count_columns
    ) * warehouse.tasks("zone_totals")
    return (
        union_with_label("subject", {"votes": votes_df, "turnout": turnout_df})
        .withColumn("parent_level", explode(expr(parent_levels_sql)))
        .withColumn(
            "cd_municipio", expr("if(parent_level = 'state', NULL, cd_municipio)")
        )
        .withColumn("rule", concat_ws("_", "subject", "parent_level"))
        .transform(clustered_if_large, keys, num_tasks)
        .groupBy(*keys)
        .agg(
            expr("sum(if(level != parent_level, value, NULL)) AS child"),
            expr("sum(if(level = parent_level, value, NULL)) AS parent"),
        )
        .filter("NOT child <=> parent")
        .withColumn("difference", expr("child - parent"))
    )


def party_total(warehouse: Warehouse) -> DataFrame:
    """Find contests whose party votes in a municipality don't sum to the valid votes."""
    totals_df = (
        warehouse.municipal_parties()
        .groupBy(*contest_area_key(MUNICIPALITY_KEY))
        .agg(*sum_columns(["votes"]), *min_columns(["valid_votes"]))
    )
    return union_with_label(
        "rule", {"party_total": totals_df.filter("votes != valid_votes")}
    )


def _find_missing_states(warehouse: Warehouse) -> DataFrame:
    """Find expected states missing from a first round. Second rounds are skipped, since not every state holds one."""
    if warehouse.config.expected_states:
        expected_states = lit(list(warehouse.config.expected_states))
    else:
        expected_states = warehouse["gazetteer"].agg(collect_set("sg_uf")).scalar()
    tables = {
        name: warehouse[name].select(*period_area_key(STATE_KEY))
        for name in ("candidate_votes", "zone_totals")
    }
    present_df = (
        union_with_label("table_name", tables)
        .filter(col("turno") == FIRST_ROUND)
        .distinct()
        .groupBy(*PERIOD_KEY)
        .agg(
            *(
                expr(f"collect_set(if(table_name = '{name}', sg_uf, NULL)) AS {name}")
                for name in tables
            )
        )
    )
    missing_df = present_df.withColumn(
        "missing", array_except(expected_states, array_intersect(*tables))
    )
    return missing_df.select(*PERIOD_KEY, explode("missing").alias("sg_uf"))


def _find_missing_sections(
    warehouse: Warehouse, section_votes_df: DataFrame
) -> DataFrame:
    zone_totals_df = warehouse["zone_totals"]
    tables = {
        "section_votes": section_votes_df,
        "section_totals": warehouse["section_totals"],
    }
    state_offices_df = (
        zone_totals_df.filter(warehouse.config.covers_office())
        .select(*contest_area_key(STATE_KEY))
        .distinct()
    )
    municipalities_df = zone_totals_df.select(
        *period_area_key(MUNICIPALITY_KEY)
    ).distinct()
    expected_df = join_summary(
        municipalities_df, state_offices_df, period_area_key(STATE_KEY)
    ).withColumn("table_name", explode(lit(list(tables))))
    contests_by_table = {
        name: df.select(*contest_area_key(MUNICIPALITY_KEY))
        for name, df in tables.items()
    }
    present_df = union_with_label("table_name", contests_by_table).distinct()
    return expected_df.join(present_df, present_df.columns, "left_anti")
