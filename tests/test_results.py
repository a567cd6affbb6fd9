"""Test results, winners and history on elections small enough to verify by hand."""

import pytest

from tallyhouse.config import ElectionConfig
from tallyhouse.keys import MUNICIPALITY_KEY, POLLING_PLACE_KEY
from tallyhouse.operators import choices, clusters, history, places, results, transfers
from tallyhouse.warehouse import Warehouse
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.made_up import (
    FakeTables,
    counts,
    table,
    make_candidate_votes_row,
    make_section_votes_row,
    make_warehouse,
)


def test_ties_share_rank_and_null_vote_counts_rank_last(spark):
    candidate_votes = [
        make_candidate_votes_row(10, 20),
        make_candidate_votes_row(10, 20),
        make_candidate_votes_row(20, 99, qt_votos_nominais_validos=40),
        make_candidate_votes_row(30, 0),
        make_candidate_votes_row(40, None),
    ]
    zone_totals = [
        {"qt_votos_validos": 50},
        {"qt_votos_nominais": 45, "qt_votos_legenda": 5},
    ]
    warehouse = make_warehouse(
        spark,
        candidate_votes=[*candidate_votes, make_candidate_votes_row(10, 7, sg_uf="BB")],
        zone_totals=zone_totals,
    )
    assert collect_sorted_tuples(
        warehouse.results_state(), "nr_candidato", "votes", "share", "position"
    ) == [
        (10, 40, 40.0, 1),
        (20, 40, 40.0, 1),
        (30, 0, 0.0, 3),
        (40, None, None, 4),
    ]
    assert collect_sorted_tuples(
        warehouse.area_winners(), "level", "winner_number", "tie", "share"
    ) == [
        ("municipality", None, True, 40.0),
        ("state", None, True, 40.0),
    ]


def test_national_results_include_overseas_votes_and_all_valid_votes(spark):
    zone_totals = [
        {"sg_uf": state, "qt_votos_validos": 2_000_000_000}
        for state in ("AA", "ZZ", "CC")
    ]
    candidate_votes = [
        make_candidate_votes_row(10, 1_500_000_000, sg_uf=state)
        for state in ("AA", "ZZ", "BB")
    ]
    national_df = make_warehouse(
        spark, candidate_votes=candidate_votes, zone_totals=zone_totals
    ).results_national()
    assert collect_sorted_tuples(national_df, "votes", "valid_votes", "share") == [
        (3_000_000_000, 6_000_000_000, 50.0)
    ]


def test_blank_rate_uses_configured_senate_seats(spark):
    zone_totals = [
        counts(200, 100, 90, blank=20, ano=year, cd_cargo=5)
        for year in (2018, 2022, 2030)
    ]
    tables = FakeTables(spark, zone_totals=zone_totals)
    custom_config = ElectionConfig(years=(2022, 2030), two_seat_senate_years=(2030,))
    assert collect_sorted_tuples(
        Warehouse(tables).turnout_at("state"), "ano", "abstention_rate", "blank_rate"
    ) == [
        (2018, 45.0, 10.0),
        (2022, 45.0, 20.0),
    ]
    assert collect_sorted_tuples(
        Warehouse(tables, custom_config).turnout_at("state"), "ano", "blank_rate"
    ) == [(2022, 20.0), (2030, 10.0)]


def test_national_turnout_row_is_omitted_without_voters(spark):
    turnout_df = make_warehouse(spark, zone_totals=[counts(0, 0)]).turnout_levels()
    assert collect_sorted_tuples(turnout_df, "level", "turnout_rate") == [
        ("municipality", None),
        ("state", None),
        ("zone", None),
    ]


def test_leading_party_can_differ_from_leading_candidate_party(spark):
    party_votes = [
        {
            "cd_cargo": 6,
            "nr_partido": party,
            "qt_votos_nominais_validos": nominal_votes,
            "qt_votos_legenda_validos": list_votes,
        }
        for party, nominal_votes, list_votes in ((10, 40, 0), (20, 30, 5), (20, 20, 5))
    ]
    warehouse = make_warehouse(
        spark,
        candidate_votes=[make_candidate_votes_row(1001, 40, cd_cargo=6)],
        party_votes=party_votes,
        zone_totals=[{"cd_cargo": 6, "qt_votos_validos": 100}],
    )
    assert collect_sorted_tuples(
        warehouse.state_winners(), "sq_candidato", "number", "share"
    ) == [(None, 20, 60.0)]


def test_elected_deputies_are_shown_beyond_top_n(spark):
    statuses = ["SUPLENTE", "NÃO ELEITO", None, "ELEITO POR QP"]
    candidate_votes = [
        make_candidate_votes_row(
            1000 + index, 9 - index, cd_cargo=7, ds_sit_tot_turno=status
        )
        for index, status in enumerate(statuses)
    ]
    deputy_lists_df = results.build_deputy_lists(
        make_warehouse(
            spark, candidate_votes=candidate_votes, zone_totals=[{"cd_cargo": 7}]
        ).results_state(),
        1,
    )
    assert collect_sorted_tuples(
        deputy_lists_df, "list_order", "shown", "shown_count"
    ) == [
        (1, True, 2),
        (2, False, 2),
        (3, False, 2),
        (4, True, 2),
    ]


@pytest.mark.parametrize(
    ("statuses", "outcome"),
    [
        (["ELEITO", None], "elected"),
        (["2º TURNO", "2º TURNO"], "runoff"),
        (["2º TURNO"], "leading"),
        ([None, "ELEITO"], "leading"),
    ],
)
def test_contest_outcome_is_derived_from_official_statuses(spark, statuses, outcome):
    candidate_votes = [
        make_candidate_votes_row(10 + index, 90 - 80 * index, ds_sit_tot_turno=status)
        for index, status in enumerate(statuses)
    ]
    national_df = make_warehouse(
        spark, candidate_votes=candidate_votes, zone_totals=[{"qt_votos_validos": 100}]
    ).results_national()
    assert collect_sorted_tuples(
        results.determine_contest_outcome(national_df), "outcome", "leader_number"
    ) == [(outcome, 10)]


def test_ineligible_candidate_votes_are_void_and_party_spellings_do_not_duplicate_rows(
    spark,
):
    candidate_votes = [
        make_candidate_votes_row(1001, 1, sg_partido="pa"),
        make_candidate_votes_row(1001, 1, sg_partido="PA"),
    ]
    section_votes = [
        make_section_votes_row(1001, 30),
        make_section_votes_row(10, 10, sq_candidato=None),
        make_section_votes_row(2001, 99),
        make_section_votes_row(95, 50),
        make_section_votes_row(97, None),
    ]
    choices_df = make_warehouse(
        spark, candidate_votes=candidate_votes, section_votes=section_votes
    ).choices(MUNICIPALITY_KEY, named=True)
    assert collect_sorted_tuples(
        choices_df, "nr_votavel", "vote_class", "party", "votes", "share", "position"
    ) == [
        (10, "legenda", "PA", 10, 25.0, 2),
        (95, "branco", None, 50, None, None),
        (97, "anulado", None, None, None, None),
        (1001, "candidato", "PA", 30, 75.0, 1),
        (2001, "nulo", None, 99, None, None),
    ]


def test_leaderboard_keeps_ties_at_cutoff(spark):
    section_votes = [
        make_section_votes_row(party, votes, sq_candidato=None, cd_cargo=6)
        for party, votes in ((10, 9), (20, 5), (30, 5), (40, 1), (96, 0))
    ]
    leaderboard_df = (
        make_warehouse(spark, section_votes=section_votes)
        .choices(POLLING_PLACE_KEY, named=False)
        .filter(choices.is_on_leaderboard(2))
    )
    assert collect_sorted_tuples(leaderboard_df, "nr_votavel", "share") == [
        (10, 45.0),
        (20, 25.0),
        (30, 25.0),
        (96, None),
    ]


def test_section_lookup_resolves_name_for_every_choice(spark):
    section_votes = [
        make_section_votes_row(10, 5),
        make_section_votes_row(20, 5),
        make_section_votes_row(30, None),
        make_section_votes_row(96, 7),
        make_section_votes_row(20, 1, nr_secao=2, nm_votavel="DE OUTRA SEÇÃO"),
    ]
    warehouse = make_warehouse(
        spark,
        candidate_votes=[make_candidate_votes_row(10, 5)],
        section_votes=section_votes,
        section_totals=[counts(9, 8, nr_secao=3)],
    )
    lookup_df = choices.build_section_lookup(
        warehouse["section_votes"],
        warehouse["section_totals"],
        warehouse.choice_names(),
    )
    actual = {
        row["nr_secao"]: (row["turnout"], [choice["name"] for choice in row["choices"]])
        for row in collect_rows(lookup_df)
    }
    assert actual == {
        1: (None, ["Nulos", "PESSOA 10", "DE OUTRA SEÇÃO", "Nº 30"]),
        2: (None, ["DE OUTRA SEÇÃO"]),
        3: (8, []),
    }


def test_neighbourhood_rollup_aggregates_mapped_places(spark):
    polling_places = [
        {"nr_local_votacao": 1, "nr_latitude": -10.0},
        {"nr_local_votacao": 1, "nr_longitude": -40.0},
        {"nr_local_votacao": 2, "nr_latitude": -12.0, "nr_longitude": -42.0},
        {"nr_local_votacao": 3, "nr_latitude": -14.0, "nr_longitude": -44.0},
        {"nr_local_votacao": 4, "nr_latitude": -99.0},
    ]
    place_names = {1: "ESCOLA", 2: "ÁGORA", 3: None, 4: "FORA DO MAPA"}
    warehouse = make_warehouse(
        spark,
        polling_places=polling_places,
        section_votes=[
            make_section_votes_row(95, 1, nr_local_votacao=place, nm_local_votacao=name)
            for place, name in place_names.items()
        ],
        section_totals=[
            counts(100, None, nr_local_votacao=1),
            counts(900, 5, nr_local_votacao=1, cd_cargo=3),
            counts(30, 5, nr_local_votacao=2, cd_cargo=3),
        ],
    )
    participation_df = places.compute_place_participation(
        warehouse.mapped_places(), warehouse["section_totals"]
    )
    rollup_df = places.aggregate_by_neighbourhood(
        participation_df, warehouse["section_votes"]
    )
    assert collect_sorted_tuples(
        rollup_df, "neighbourhood", "latitude", "electorate"
    ) == [("Sem bairro", -12.0, 130)]
    assert collect_sorted_tuples(rollup_df, "participation.turnout", "sections") == [
        ([0, 10], [1, 1])
    ]
    assert collect_sorted_tuples(rollup_df, "place_names") == [
        ("ÁGORA · ESCOLA · Local 3",)
    ]


def test_core_extent_excludes_outliers(spark):
    coordinates = [
        (0.0, 0.0),
        (1.0, 0.0),
        (0.0, 1.0),
        (1.0, 1.0),
        (50.0, 50.0),
        (2.0, 2.0),
    ]
    polling_places = [
        {"nr_local_votacao": place, "nr_latitude": lat, "nr_longitude": lon}
        for place, (lat, lon) in enumerate(coordinates)
    ]
    warehouse = make_warehouse(
        spark,
        polling_places=polling_places,
        section_votes=[
            make_section_votes_row(95, 1, nr_local_votacao=place) for place in range(6)
        ],
    )
    assert collect_sorted_tuples(places.compute_core_extent(warehouse.mapped_places()))[
        0
    ][4:] == (6, 5, 0.0, 0.0, 2.0, 2.0)


def test_party_swing_requires_consecutive_elections(spark):
    votes_by_year = {
        2018: {10: 5000, 30: 5000},
        2022: {10: 4562, 20: 5438},
        2026: {10: 4680, 30: 5320},
    }
    rows = [
        (year, number, votes)
        for year, year_votes in votes_by_year.items()
        for number, votes in year_votes.items()
    ]
    warehouse = make_warehouse(
        spark,
        candidate_votes=[
            make_candidate_votes_row(number, votes, ano=year)
            for year, number, votes in rows
        ],
        section_votes=[
            make_section_votes_row(number, votes, ano=year)
            for year, number, votes in rows
        ],
    )
    assert collect_sorted_tuples(
        history.compute_party_swing(warehouse.party_history())
    ) == [("AA", 1, 1, "P10", 2022, 2026, 45.62, 46.8, 1.18, 1)]


def test_history_summary_covers_all_municipalities_and_governor_party_requires_two_races(
    spark,
):
    races = [(1, 2018, 10), (1, 2022, 10), (2, 2018, 10), (2, 2022, 20), (3, 2022, 10)]
    warehouse = make_warehouse(
        spark,
        candidate_votes=[
            make_candidate_votes_row(number, 1, ano=year, cd_cargo=3)
            for _, year, number in races
        ],
        section_votes=[
            *(
                make_section_votes_row(
                    number, 1, ano=year, cd_cargo=3, cd_municipio=code
                )
                for code, year, number in races
            ),
            make_section_votes_row(
                10, 1, sq_candidato=None, cd_cargo=6, cd_municipio=4
            ),
        ],
        section_totals=[counts(10, 5, cd_municipio=5)],
    )
    summary_df = history.summarise_history(
        warehouse.party_history(), warehouse.turnout_history()
    )
    assert dict(
        collect_sorted_tuples(summary_df, "cd_municipio", "governor_party")
    ) == {1: "P10", 2: None, 3: None, 4: None, 5: None}


def test_transfer_model_recovers_exact_transfer_rates(spark):
    section_votes = [make_section_votes_row(10, 500, nr_secao=99)]
    for section, (first, second, third) in enumerate(
        [(40, 10, 8), (5, 70, 20), (30, 30, 0), (12, 9, 60), (1, 2, 4)]
    ):
        first_round = {10: first, 20: second, 40: None} | ({30: third} if third else {})
        runoff = {10: first + third // 4, 20: second + 3 * third // 4}
        for round_number, round_votes in ((1, first_round), (2, runoff)):
            section_votes += [
                make_section_votes_row(
                    number, votes, nr_secao=section, turno=round_number
                )
                for number, votes in round_votes.items()
            ]
    model_rows = collect_sorted_tuples(
        transfers.fit_runoff_transfer_model(
            table(spark, "section_votes", section_votes)
        )
    )
    assert {row[3] for row in model_rows} == {5}
    assert [row[4] for row in model_rows] == pytest.approx(
        [1, 0, 0.25, 0, 0, 1, 0.75, 0], abs=1e-9
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    votes_by_year = {
        2018: [(1, 1), (5, 5), (0, 0)],
        2022: [(1, 3)] * 40 + [(2, 6), (3, 1), (3001, 1000)],
    }
    candidate_votes = [
        make_candidate_votes_row(number, count, ano=year, cd_municipio=code)
        for year, municipalities in votes_by_year.items()
        for code, vote_counts in enumerate(municipalities)
        for number, count in zip((10, 20), vote_counts, strict=True)
    ]
    clusters_df = clusters.cluster_municipalities(
        table(spark, "candidate_votes", candidate_votes)
    )
    assert collect_sorted_tuples(
        clusters_df.groupBy("ano", "cluster").count(), "ano", "count"
    ) == [
        (2018, 2),
        (2022, 1),
        (2022, 1),
        (2022, 41),
    ]
    assert max(collect_sorted_tuples(clusters_df, "distance")) == pytest.approx((0,))
