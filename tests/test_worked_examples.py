"""Test the built-in queries on small, hand-checkable tables covering ties, nulls and cutoff boundaries."""

import json

from tallyhouse.queries import documents, geography, quality, results, sections
from tests.support.compare import collect_sorted_tuples
from tests.support.made_up import (
    counts,
    make_strip_mesh,
    make_candidate_votes_row,
    make_section_votes_row,
    make_warehouse,
)


def make_polling_place_row(place_number, neighbourhood, latitude=-19.0):
    return {
        "nr_local_votacao": place_number,
        "nm_bairro": neighbourhood,
        "nr_latitude": latitude,
        "nr_longitude": -48.0,
    }


def make_party_votes_row(party_number, votes, municipality, **overrides):
    columns = (
        "nr_partido",
        "qt_votos_nominais_validos",
        "qt_votos_legenda_validos",
        "cd_municipio",
        "cd_cargo",
    )
    return (
        dict(zip(columns, (party_number, votes, 0, municipality, 6), strict=True))
        | overrides
    )


def test_top_candidates_include_all_ties_at_cutoff(spark):
    deputies = [
        make_candidate_votes_row(1000 + index, votes, cd_cargo=6)
        for index, votes in enumerate([*range(20, 11, -1), 0, 0, None])
    ]
    presidents = [
        make_candidate_votes_row(10, 5),
        make_candidate_votes_row(20, 3),
        make_candidate_votes_row(30, 1),
        make_candidate_votes_row(40, 1),
        make_candidate_votes_row(50, 0),
    ]
    totals = [{"cd_cargo": office, "qt_votos_validos": 200} for office in (1, 3, 6)]
    warehouse = make_warehouse(
        spark,
        candidate_votes=[
            *deputies,
            *presidents,
            make_candidate_votes_row(60, 9, cd_cargo=3),
        ],
        zone_totals=totals,
    )
    actual = collect_sorted_tuples(
        results.top_candidates(spark, warehouse),
        "level",
        "nr_zona",
        "nr_candidato",
        "position",
        "share",
    )
    expected_deputies = [
        (1000 + index, index + 1, (20 - index) / 2) for index in range(9)
    ] + [(1009, 10, 0.0), (1010, 10, 0.0)]
    assert actual == [
        *(("municipality", None, *row) for row in expected_deputies),
        *(
            ("nation", None, *row)
            for row in [(10, 1, 2.5), (20, 2, 1.5), (30, 3, 0.5), (40, 3, 0.5)]
        ),
        *(("zone", 1, *row) for row in expected_deputies),
    ]


def test_zone_leaders_break_ties_by_ballot_number_and_use_lowest_office_code(spark):
    vote_counts = [(20, 4), (10, 4), (30, 2), (40, None), (70, 99)]
    section_rows = [
        make_section_votes_row(number, votes, cd_cargo=3)
        for number, votes in vote_counts
    ]
    section_rows += [
        make_section_votes_row(50, 1, cd_cargo=5, cd_municipio=2),
        make_section_votes_row(95, 1, cd_municipio=2),
        make_section_votes_row(60, 1, cd_cargo=6),
    ]
    warehouse = make_warehouse(
        spark,
        section_votes=section_rows,
        candidate_votes=[
            make_candidate_votes_row(number, 0) for number in range(10, 70, 10)
        ],
    )
    leaders_df = sections.zone_leaders(spark, warehouse)
    assert collect_sorted_tuples(
        leaders_df, "level", "cd_municipio", "list_order", "nr_votavel", "share"
    ) == [
        ("municipality", 1, 1, 10, 40.0),
        ("municipality", 1, 2, 20, 40.0),
        ("municipality", 1, 3, 30, 20.0),
        ("zone", 1, 1, 10, 40.0),
        ("zone", 2, 1, 50, 100.0),
    ]


def test_deputies_use_name_fallbacks_and_are_ranked_with_party_lists(spark):
    candidate_rows = [
        make_candidate_votes_row(1001, 0, cd_cargo=6, ds_sit_tot_turno="SUPLENTE"),
        make_candidate_votes_row(1001, 0, cd_cargo=6, ds_sit_tot_turno="ELEITO"),
        make_candidate_votes_row(1002, 0, cd_cargo=6, nm_urna_candidato=None),
        make_candidate_votes_row(
            1003, 0, cd_cargo=7, nm_urna_candidato=None, ds_sit_tot_turno="ELEITO"
        ),
    ]
    section_rows = [
        make_section_votes_row(10, 5, cd_cargo=6, sq_candidato=None),
        make_section_votes_row(1001, 3, cd_cargo=6, nm_votavel="OUTRO"),
        make_section_votes_row(1002, 2, cd_cargo=6, nm_votavel="DA URNA"),
        make_section_votes_row(1003, 1, cd_cargo=7),
    ]
    warehouse = make_warehouse(
        spark,
        candidate_votes=candidate_rows,
        section_votes=section_rows,
        zone_totals=[{"cd_cargo": 6}],
    )
    deputies_df = sections.municipality_deputies(spark, warehouse)
    assert collect_sorted_tuples(
        deputies_df, "nr_votavel", "name", "share", "position", "status"
    ) == [
        (1001, "PESSOA 1001", 30.0, 2, "ELEITO"),
        (1002, "DA URNA", 20.0, 3, None),
        (1003, "Nº 1003", 100.0, 1, None),
    ]


def test_local_top_candidates_and_wins_count_only_candidates_at_geocoded_places(spark):
    votes_by_place = {
        1: [(20, 4), (10, 4), (30, 1), (40, 1), (95, 50)],
        2: [(20, 10)],
        3: [(20, None)],
        4: [(30, 99)],
    }
    warehouse = make_warehouse(
        spark,
        section_votes=[
            make_section_votes_row(*choice, nr_local_votacao=place)
            for place in votes_by_place
            for choice in votes_by_place[place]
        ],
        candidate_votes=[
            make_candidate_votes_row(number, 0) for number in (10, 20, 30, 40)
        ],
        polling_places=[
            make_polling_place_row(1, "CENTRO"),
            make_polling_place_row(2, "CENTRO"),
            make_polling_place_row(3, None),
            make_polling_place_row(4, "CENTRO", latitude=None),
        ],
    )
    top_candidates_df = sections.local_podium(spark, warehouse)
    assert collect_sorted_tuples(
        top_candidates_df,
        "nr_local_votacao",
        "neighbourhood",
        "list_order",
        "nr_votavel",
        "share",
    ) == [
        *(
            (None, "CENTRO", *row)
            for row in [(1, 20, 70.0), (2, 10, 20.0), (3, 30, 5.0)]
        ),
        (None, "Sem bairro", 1, 20, 0.0),
        *((1, "CENTRO", *row) for row in [(1, 10, 40.0), (2, 20, 40.0), (3, 30, 10.0)]),
        (2, "CENTRO", 1, 20, 100.0),
        (3, "Sem bairro", 1, 20, 0.0),
    ]
    assert collect_sorted_tuples(
        sections.local_areas_won(spark, warehouse), "level", "nr_votavel", "areas_won"
    ) == [
        ("neighbourhood", 20, 2),
        ("place", 10, 1),
        ("place", 20, 2),
    ]


def test_rate_bands_include_lower_bound_and_ignore_second_senate_vote(spark):
    contest = {"ano": 2018, "cd_cargo": 5}
    totals = [
        counts(200, 100, 30, 8, None, **contest),
        counts(0, 0, nr_secao=2, nr_local_votacao=7, **contest),
    ]
    warehouse = make_warehouse(
        spark,
        section_totals=[*totals, counts(9, 9, ano=2018, cd_cargo=6)],
        section_votes=[make_section_votes_row(10, 1, **contest)],
        polling_places=[make_polling_place_row(100, None) | {"ano": 2018}],
    )
    bands_df = sections.local_rate_bands(spark, warehouse)
    expected_values = (8.0, "15–20%", "≥ 8%", "< 2%")
    assert collect_sorted_tuples(
        bands_df,
        "level",
        "neighbourhood",
        "blank_rate",
        "abstention_band",
        "blank_band",
        "void_band",
    ) == [
        ("municipality", None, *expected_values),
        ("neighbourhood", "Sem bairro", *expected_values),
        ("place", None, *expected_values),
        ("section", None, None, None, None, None),
        ("section", None, *expected_values),
    ]


def test_areas_won_exclude_ties_and_unmatched_municipalities(spark):
    leaders_by_municipality = {
        ("AA", 1): [10],
        ("BB", 2): [10],
        ("BB", 3): [20],
        ("BB", 4): [10, 20],
        ("BB", 5): [20],
    }
    contests = [
        (
            {
                "sg_uf": state,
                "cd_municipio": code,
                "nm_municipio": f"M{code}",
                "cd_cargo": office,
            },
            leaders,
        )
        for (state, code), leaders in leaders_by_municipality.items()
        for office in (1, 3)
    ]
    warehouse = make_warehouse(
        spark,
        candidate_votes=[
            make_candidate_votes_row(number, 5, **contest)
            for contest, leaders in contests
            for number in leaders
        ],
        zone_totals=[contest for contest, _ in contests],
        gazetteer=[
            {"cd_ibge": code, "sg_uf": state, "nm_municipio": f"M{code}"}
            for state, code in leaders_by_municipality
            if code < 5
        ],
    )
    areas_won_df = results.areas_won(spark, warehouse)
    assert collect_sorted_tuples(
        areas_won_df, "layer", "scope", "winner_number", "municipalities", "position"
    ) == [
        ("governador", "AA", 10, 1, 1),
        ("governador", "BB", 10, 1, 1),
        ("governador", "BB", 20, 1, 1),
        ("presidente", "BR", 10, 2, 1),
        ("presidente", "BR", 20, 1, 2),
    ]


def test_municipality_without_totals_counts_toward_state_candidate_votes_but_not_party_votes(
    spark,
):
    warehouse = make_warehouse(
        spark,
        candidate_votes=[
            make_candidate_votes_row(10, 5),
            make_candidate_votes_row(20, 9, cd_municipio=2),
        ],
        party_votes=[make_party_votes_row(10, 5, 1), make_party_votes_row(20, 9, 2)],
        zone_totals=[{"cd_cargo": 1}, {"cd_cargo": 6}, {"cd_cargo": 3}],
    )
    assert collect_sorted_tuples(
        results.area_winners(spark, warehouse), "level", "cd_cargo", "winner_number"
    ) == [
        ("municipality", 1, 10),
        ("municipality", 6, 10),
        ("state", 1, 20),
        ("state", 6, 10),
    ]


def test_winning_party_with_null_number_uses_acronym_from_same_contest(spark):
    party_rows = [
        make_party_votes_row(None, 5, 1, sg_partido="PZ"),
        make_party_votes_row(None, 5, 2, sg_uf="BB", sg_partido="PA"),
    ]
    party_rows += [
        make_party_votes_row(None, 5, 3, sg_uf="CC"),
        make_party_votes_row(10, 1, 3, sg_uf="CC", sg_partido="P10"),
    ]
    totals = [
        {key: row.get(key, "AA") for key in ("sg_uf", "cd_municipio", "cd_cargo")}
        for row in party_rows
    ]
    map_layer_df = documents.doc_map_layer(
        spark, make_warehouse(spark, party_votes=party_rows, zone_totals=totals)
    )
    assert collect_sorted_tuples(map_layer_df, "area", "winner_key") == [
        ("AA", "PZ"),
        ("BB", "PA"),
        ("CC", ""),
    ]


def test_shared_zones_are_scoped_to_state_and_layer(spark):
    contest_keys = [
        ("AA", 1, 7),
        ("AA", 1, 7),
        ("AA", 2, 8),
        ("AA", 3, 1),
        ("BB", 4, 7),
        ("ZZ", 5, 1),
        ("AA", 6, 25),
    ]
    totals = [
        {"sg_uf": state, "cd_municipio": code, "cd_cargo": office}
        for state, code, office in contest_keys
    ]
    zones_df = geography.shared_zones(spark, make_warehouse(spark, zone_totals=totals))
    assert collect_sorted_tuples(zones_df, "cd_municipio", "other_municipalities") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_largest_electorates_break_ties_by_state(spark):
    electorates = [
        ("ZZ", 30),
        ("ZZ", 30),
        ("FF", 50),
        ("EE", 40),
        ("DD", 20),
        ("CC", 20),
        ("BB", 20),
        ("AA", None),
    ]
    totals = [
        counts(eligible, 10, blank=1, sg_uf=state) for state, eligible in electorates
    ]
    totals += [counts(999, 1, turno=2), counts(999, 1, cd_cargo=3)]
    largest_df = results.largest_electorates(
        spark, make_warehouse(spark, zone_totals=totals)
    )
    expected_ranking = enumerate(
        [("ZZ", 60), ("FF", 50), ("EE", 40), ("BB", 20), ("CC", 20)], 1
    )
    assert collect_sorted_tuples(
        largest_df, "list_order", "sg_uf", "eligible", "blank_rate"
    ) == [(order, *electorate, 10.0) for order, electorate in expected_ranking]


def test_section_turnout_does_not_aggregate_or_deduplicate_rows(spark):
    totals = [counts(8, 2), counts(8, 2), counts(5, None)]
    totals += [counts(0, -1, cd_cargo=8, ds_cargo="X"), counts(1, 1, ano=2020)]
    turnout_df = sections.turnout_section(
        spark, make_warehouse(spark, section_totals=totals)
    )
    assert collect_sorted_tuples(
        turnout_df, "office_name", "turnout", "turnout_rate"
    ) == [
        ("Deputado Distrital", -1, None),
        ("Presidente", None, None),
        *[("Presidente", 2, 25.0)] * 2,
    ]


def test_municipality_directory_sorts_by_normalized_name_and_includes_areas_without_polygon(
    spark,
):
    names = {1: "Zabelê", 2: "SÃO JOÃO", 3: "Águas", 4: "são joão", 5: "Fora da Malha"}
    warehouse = make_warehouse(
        spark,
        gazetteer=[
            {"cd_ibge": code, "nm_municipio": name} for code, name in names.items()
        ],
        source_files=[make_strip_mesh([4, 3, 2, 1])],
        zone_totals=[{"nm_municipio": "NOVA"}],
        name_overrides=[
            {"cd_ibge": 6, "nm_tse": "NOVA"},
            {"cd_ibge": 6, "sem_poligono": True},
        ],
    )
    assert collect_sorted_tuples(
        geography.municipality_directory(spark, warehouse),
        "list_order",
        "name",
        "has_polygon",
        "matches",
    ) == [
        (1, "Águas", True, False),
        (2, "NOVA", False, False),
        (3, "SÃO JOÃO", True, True),
        (4, "são joão", True, True),
        (5, "Zabelê", True, False),
    ]


def test_coverage_counts_shared_zone_twice_and_skips_null_place_numbers(spark):
    warehouse = make_warehouse(
        spark,
        candidate_votes=[
            make_candidate_votes_row(10, 1),
            make_candidate_votes_row(10, 1),
            make_candidate_votes_row(10, 1, cd_municipio=2),
            make_candidate_votes_row(10, 1, ano=2020),
        ],
        section_votes=[
            make_section_votes_row(10, 1, nr_secao=index, nr_local_votacao=place)
            for index, place in enumerate([1, 1, 2, 3, None])
        ],
        polling_places=[
            make_polling_place_row(1, None, latitude=None),
            make_polling_place_row(1, None),
            make_polling_place_row(2, None, latitude=None),
        ],
    )
    assert collect_sorted_tuples(quality.coverage_profile(spark, warehouse)) == [
        (2020, 1, 1, 1, 0, 0, 0),
        (2022, 1, 2, 2, 5, 3, 2),
    ]


def test_duplicate_party_rows_are_detected_across_coalitions_and_with_null_keys(spark):
    rows = [
        (10, 1, "N"),
        (10, 2, "N"),
        (10, 2, "N"),
        (10, 1, "S"),
        (None, 1, None),
        (None, 2, None),
        (20, 1, "N"),
    ]
    party_rows = [
        dict(
            zip(("nr_partido", "sq_coligacao", "st_voto_em_transito"), row, strict=True)
        )
        for row in rows
    ]
    duplicates_df = quality.duplicate_party_rows(
        spark, make_warehouse(spark, party_votes=party_rows)
    )
    assert collect_sorted_tuples(
        duplicates_df, "nr_partido", "sq_coligacao", "row_count"
    ) == [
        *[(None, 1, 2), (None, 2, 2)],
        *[(10, 1, 3), (10, 2, 3), (10, 2, 3)],
    ]


def test_contested_layers_require_both_votes_and_totals(spark):
    contests = [{"cd_cargo": 7}, {"cd_cargo": 8, "sg_uf": "DF"}, {"turno": 2}]
    candidate_rows = [
        make_candidate_votes_row(10, 1, **contest)
        for contest in [*contests, {"cd_cargo": 3}]
    ]
    assert collect_sorted_tuples(
        results.contested_layers(
            spark,
            make_warehouse(spark, candidate_votes=candidate_rows, zone_totals=contests),
        )
    ) == [
        (2022, 1, "deputado-estadual", True, [7, 8], ["AA", "DF"]),
        (2022, 2, "presidente", False, [1], ["AA"]),
    ]


def test_state_document_orders_ties_by_ballot_number_and_preserves_nulls(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark,
        candidate_votes=[
            make_candidate_votes_row(30, None),
            make_candidate_votes_row(20, 1),
            make_candidate_votes_row(10, 1, ds_sit_tot_turno="2º TURNO"),
        ],
        zone_totals=[counts(8, 4, 4, 1, 0, qt_votos_validos=3)],
    )
    documents.doc_state(spark, warehouse, str(tmp_path))
    ranking = [
        {
            "numero": number,
            "nome": f"PESSOA {number}",
            "partido": f"P{number}",
            "federacao": None,
        }
        | dict(zip(("votos", "pct", "situacao", "posicao"), result, strict=True))
        for number, *result in [
            (10, 1, 33.33, "2º TURNO", 1),
            (20, 1, 33.33, None, 1),
            (30, None, None, None, 3),
        ]
    ]
    office = {"codigo": 1, "nome": "Presidente"}
    turnout = {
        "aptos": 8,
        "comparecimento": 4,
        "abstencoes": 4,
        "brancos": 1,
        "nulos": 0,
    }
    rates = {
        "pct_comparecimento": 50.0,
        "pct_abstencao": 50.0,
        "pct_brancos": 25.0,
        "pct_nulos": 0.0,
    }
    assert json.loads((tmp_path / "2022/1/uf/AA.json").read_bytes()) == {
        **{"ano": 2022, "turno": 1, "uf": "AA"},
        "cargos": [office | {"votos_validos": 3, "candidatos": ranking}],
        "comparecimento": [office | turnout | rates],
    }
