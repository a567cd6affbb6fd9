"""Test name matching, boundaries and regions on a synthetic strip of square municipalities."""

from tallyhouse.operators import crosswalk
from tests.support.compare import collect_sorted_tuples
from tests.support.made_up import (
    make_strip_mesh,
    table,
    make_candidate_votes_row,
    make_warehouse,
)


def make_gazetteer_rows(**names_by_state):
    return [
        {"cd_ibge": code, "nm_municipio": name, "sg_uf": state}
        for state, names in names_by_state.items()
        for code, name in names.items()
    ]


def test_crosswalk_uses_latest_name_and_prefers_overrides(spark):
    names = [
        (1, 2018, "NOME ANTIGO"),
        (1, 2022, "PAU D ARCO"),
        (1, 2026, None),
        (2, 2022, "Ipê"),
        (3, 2022, "GÊMEA"),
        (4, 2022, None),
    ]
    warehouse = make_warehouse(
        spark,
        zone_totals=[
            {"cd_municipio": code, "ano": year, "nm_municipio": name}
            for code, year, name in names
        ]
        + [{"sg_uf": "ZZ"}],
        gazetteer=make_gazetteer_rows(
            AA={11: "Pau-d'Arco", 12: "Ipê", 13: "Gêmea", 14: "Gemea"},
            BB={15: "Pau d'Arco"},
        ),
        name_overrides=[
            {"cd_ibge": 99, "nm_tse": "IPE"},
            {"cd_ibge": 99, "nm_tse": "ipe"},
            {"cd_ibge": 99, "sem_poligono": True},
        ],
    )
    assert collect_sorted_tuples(
        warehouse.municipality_crosswalk().drop("sg_uf", "nm_municipio")
    ) == [
        (1, 11, "Pau-d'Arco", False, False),
        (2, 99, None, True, True),
        (3, 13, "Gêmea", False, False),
        (3, 14, "Gemea", False, False),
        (4, None, None, False, False),
    ]


def test_suggests_top_three_matches_within_state(spark):
    warehouse = make_warehouse(
        spark,
        zone_totals=[
            {"cd_municipio": code, "nm_municipio": name}
            for code, name in enumerate(["BRASOPOLIS", "QQQ", "--", None])
        ],
        gazetteer=make_gazetteer_rows(
            AA={9: "Brazópolis", 5: "Brazópolis", 7: "Brazopoles", 3: "Xrazopoles"},
            BB={1: "Brasopoli"},
        ),
    )
    suggestions_df = crosswalk.suggest_crosswalk_matches(
        warehouse.municipality_crosswalk(), warehouse["gazetteer"]
    )
    assert collect_sorted_tuples(
        suggestions_df, "cd_municipio", "list_order", "cd_ibge", "similarity"
    ) == [
        *[(0, 1, 5, 0.9), (0, 2, 9, 0.9), (0, 3, 7, 0.8)],
        *[(code, 0, None, None) for code in (1, 2, 3)],
    ]
