"""Test releases and end-to-end election runs."""

import json
from pathlib import Path

import pytest
from tallyhouse.plans import focus
from tallyhouse.plans.load import import_staged
from tallyhouse.queries import results
from tallyhouse.storage.store import Draft, Store
from tests.support.compare import collect_sorted_tuples
from tests.support.made_up import (
    FakeTables,
    make_strip_mesh,
    table,
    make_section_votes_row,
)

NOON_TIMESTAMP = "2022-10-03T12:00:00+00:00"


def read_published_files(spark, root) -> dict[str, bytes]:
    release_dir = Path(Store(spark, root).release.uri.removeprefix("file://"))
    return {
        str(path.relative_to(release_dir)): path.read_bytes()
        for path in release_dir.rglob("*")
        if path.is_file()
    }


def parse_strict_json(content: bytes) -> dict:
    def reject_duplicate_keys(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    return json.loads(content.decode(), object_pairs_hook=reject_duplicate_keys)


def list_files_recursively(root):
    return {path for path in root.rglob("*") if path.is_file()}


def test_extract_municipality_requires_exactly_one_matching_code(spark, tmp_path):
    names = [
        (2018, 1, "SÃO JOSÉ"),
        (2022, 1, "Sao Jose"),
        (2022, 2, "SÃO JOSÉ"),
        (2026, 1, "SÃO-JOSÉ"),
    ]
    tables = FakeTables(
        spark,
        zone_totals=[
            {"ano": year, "cd_municipio": code, "nm_municipio": name}
            for year, code, name in names
        ],
        section_votes=[
            make_section_votes_row(10, 1, ano=year, cd_municipio=code)
            for year in (2018, 2018, 2022)
            for code in (1, 2)
        ],
    )
    with Draft(spark, tmp_path) as draft:
        focus.extract_municipality(draft, tables, "AA", "são josé")
        assert collect_sorted_tuples(
            draft.table(focus.RESOLUTION_TABLE), "ano", "matches", "error"
        ) == [
            (2018, 1, None),
            (2022, 2, "ambiguous"),
            (2026, 0, "not_found"),
        ]
        assert (
            collect_sorted_tuples(draft.table("section_votes"), "ano", "cd_municipio")
            == [(2018, 1)] * 2
        )
