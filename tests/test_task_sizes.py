"""Large inputs are split into more partitions, shuffle only narrow rows, and still produce the same results."""

import json
import re

import pytest
from tallyhouse.audits import checks
from tallyhouse.keys import MUNICIPALITY_KEY, POLLING_PLACE_KEY, ZONE_KEY
from tallyhouse.operators import choices, frames
from tallyhouse.plans.load import import_staged
from tallyhouse.plans.publish import FILE_KINDS
from tallyhouse.queries import quality
from tallyhouse.queries.sections import place_leaderboard
from tallyhouse.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    run_named_query,
    collect_sorted_tuples,
)
from tests.support.made_up import (
    counts,
    table,
    make_candidate_votes_row,
    make_section_votes_row,
    write_tables,
)

ZONES = [
    {"cd_municipio": municipality, "nr_zona": zone}
    for municipality in range(1, 61)
    for zone in range(1, 6)
]
BALLOT_NUMBERS = (11, 22, 33)


@pytest.fixture(scope="module")
def election(spark, tmp_path_factory) -> str:
    """Write a synthetic election with two sections per zone, no totals for the first zone and one duplicate vote row."""
    sections = [zone | {"nr_secao": number} for zone in ZONES for number in (1, 2)]
    votes = [
        make_section_votes_row(
            n, n + section["nr_zona"], nm_votavel=f"NOME {n}", **section
        )
        for section in sections
        for n in BALLOT_NUMBERS
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("data") / "election",
        section_votes=[*votes, votes[0]],
        section_totals=[
            counts(100, 66 + 3 * section["nr_zona"], **section) for section in sections
        ],
        candidate_votes=[
            make_candidate_votes_row(n, 2 * (n + zone["nr_zona"]), **zone)
            for zone in ZONES
            for n in BALLOT_NUMBERS
        ],
        zone_totals=[
            counts(
                200,
                170,
                qt_votos_validos=170,
                nm_municipio=f"VILA {zone['cd_municipio']}",
                **zone,
            )
            for zone in ZONES[1:]
        ],
        gazetteer=[
            {"cd_ibge": 500 + municipality, "nm_municipio": f"Vila {municipality}"}
            for municipality in range(1, 60)
        ],
    )


@pytest.fixture
def tiny_tasks(monkeypatch, settings, spark) -> int:
    """Simulate a large input and return a baseline partition count that every vote table exceeds."""
    baseline_partitions = max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(
        frames,
        "ROWS_PER_TASK",
        len(ZONES) * len(BALLOT_NUMBERS) // (baseline_partitions + 1),
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    return baseline_partitions


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffles(plan: str) -> list[tuple[set[str], int]]:
    """Return the input columns and partition count of each hash shuffle in the plan."""
    matches = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(.*, (\d+)\)",
        plan,
    )
    assert matches
    return [
        (set(re.findall(r"(\w+)#", columns)), int(partitions))
        for columns, partitions in matches
    ]


@pytest.mark.parametrize("kind", ["doc_municipality", "doc_sections"])
def test_release_does_not_materialize_or_shuffle_largest_arrays(
    spark, election, tiny_tasks, plan_of, kind
):
    warehouse = Warehouse(Warehouse.of(spark, election).tables, share_sums=True)
    fragments_df = FILE_KINDS[kind].build(warehouse).pieces
    plan = plan_of(fragments_df)
    wide_columns = {"votaveis", "cargos", "votos", "vote_class", "party", "ballot_name"}
    assert not any(columns & wide_columns for columns, _ in get_shuffles(plan))
    assert not re.search(
        r"Scan ExistingRDD.*\nOutput.*\b(votaveis|cargos|votos|votes)#", plan
    )
    assert any("place-sums" in file for file in fragments_df.inputFiles())


@pytest.mark.parametrize(
    "area",
    [MUNICIPALITY_KEY, ZONE_KEY, POLLING_PLACE_KEY],
    ids=["municipality", "zone", "place"],
)
def test_names_overridden_by_ballot_name_are_not_aggregated_or_shuffled(
    spark, election, area
):
    sums_df = Warehouse.of(spark, election).choice_sums(area, named=True, one_name=True)
    assert collect_sorted_tuples(
        sums_df.select("nm_votavel", "ballot_name").distinct()
    ) == [("", f"PESSOA {n}") for n in BALLOT_NUMBERS]


def test_level_sums_scale_partitions_for_zone_and_municipality_aggregates(
    spark, election, tiny_tasks, plan_of
):
    violations_df = quality.check_level_sums(spark, election)
    partition_counts = [
        partitions
        for columns, partitions in get_shuffles(plan_of(violations_df))
        if {"sq_candidato", "votes"} <= columns
    ]
    assert sum(partitions > tiny_tasks for partitions in partition_counts) == 2
    expected = [
        ("votes_municipality", 1, 9000 + n, -2 * (n + 1)) for n in BALLOT_NUMBERS
    ]
    assert (
        collect_sorted_tuples(
            violations_df, "rule", "cd_municipio", "sq_candidato", "difference"
        )
        == expected
    )


def test_tallies_are_not_broadcast_even_when_files_are_small(spark, election, plan_of):
    assert "Broadcast" not in plan_of(quality.check_level_sums(spark, election))


def test_place_results_join_attributes_without_extra_shuffle(
    spark, election, tiny_tasks, plan_of
):
    results_df = Warehouse.of(spark, election).choices_place()
    (partitions,) = [
        partitions
        for columns, partitions in get_shuffles(plan_of(results_df))
        if "nr_votavel" in columns
    ]
    assert partitions > tiny_tasks
    assert_same_rows(results_df, run_named_query(election, "choices_place"))


def test_leaderboard_ranking_scales_partitions_with_single_shuffle(
    spark, election, tiny_tasks, plan_of
):
    leaderboard_df = place_leaderboard(spark, election)
    ((_, partitions),) = get_shuffles(plan_of(leaderboard_df))
    assert partitions > tiny_tasks
    assert_same_rows(leaderboard_df, run_named_query(election, "place_leaderboard"))


def test_quality_gate_scales_partitions_for_section_vote_aggregates(
    spark, election, tiny_tasks
):
    by_contest_df, duplicates_df = checks.shared_vote_counts(
        Warehouse.of(spark, election)
    )
    assert by_contest_df.rdd.getNumPartitions() > tiny_tasks
    assert collect_sorted_tuples(
        by_contest_df.groupBy("row_count").count(), "row_count", "count"
    ) == [(3, 599), (4, 1)]
    assert collect_sorted_tuples(
        duplicates_df, "cd_municipio", "nr_votavel", "qt_votos", "row_count"
    ) == [(1, 11, 24, 2)]


def test_period_gate_counts_violations_with_scaled_partitions(
    spark, election, tiny_tasks
):
    warehouse = Warehouse.of(spark, election)
    violations = dict(
        collect_sorted_tuples(
            quality.period_gate(spark, warehouse), "rule", "violations"
        )
    )
    assert (
        checks.shared_vote_counts(warehouse).by_contest.rdd.getNumPartitions()
        > tiny_tasks
    )
    assert [
        violations[rule]
        for rule in ("section_balance", "unique_section_votes", "votes_municipality")
    ] == [1, 1, 3]
