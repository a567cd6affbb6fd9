"""Test source readers on small edge-case and malformed files. All data is synthetic and any corruption is deliberate."""

import csv
import io
import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tallyhouse.operators import ballots
from tallyhouse.sources import gazetteer, meshes, photos
from tallyhouse.sources.archives import is_selected
from tallyhouse.sources.ballot_reports import (
    decode_reports,
    filter_readable,
    filter_unreadable,
)
from tallyhouse.sources.ber import BerBatch
from tallyhouse.sources.downloads import compute_download_status
from tallyhouse.sources.published_results import flatten_results, read_result_documents
from tallyhouse.sources.zipped_csv import iter_record_blocks
from tests.support import made_up, plain
from tests.support.compare import collect_sorted_tuples
from tests.support.made_up import (
    encode_ber,
    make_download_row,
    report,
    encode_report,
    make_zip,
)


def downloads(spark, *rows):
    return made_up.table(spark, "source_files", rows)


@pytest.mark.parametrize(
    ("member", "expected"),
    [
        ("votes_2022.csv", True),
        ("votes_2022_BR.csv", True),
        ("votes_2022_BRASIL.csv", False),
        ("votes_2022_AA.CSV", False),
        ("votes_20222.csv", False),
        ("old/votes_2022.csv", False),
    ],
)
def test_archive_member_selection(member, expected):
    assert is_selected("votes", 2022, member) is expected


@given(
    st.lists(st.lists(st.text('a;"\r\n'), min_size=2, max_size=2)), st.integers(1, 12)
)
def test_blocks_split_on_record_boundaries(records, chunk_size):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(records)
    data = buffer.getvalue().encode()
    blocks = iter_record_blocks(
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    assert [
        row
        for block in blocks
        for row in csv.reader(io.StringIO(block.decode(), newline=""), delimiter=";")
    ] == records


@given(st.text('a;"\r\n', max_size=60), st.integers(1, 12))
def test_block_parsing_matches_full_parse_with_arbitrary_quoting(text, chunk_size):
    def parse(content):
        return list(
            csv.reader(io.StringIO(content.decode(), newline=""), delimiter=";")
        )

    data = text.encode()
    blocks = iter_record_blocks(
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    assert [row for block in blocks for row in parse(block)] == parse(data)


def test_download_status(spark):
    digest = plain.sha256(b"abc")
    cases = {
        "intact": (b"abc", 3, digest),
        "changed same size": (b"abd", 3, digest),
        "changed no size": (b"abc", None, digest),
        "new": (b"", None, None),
        "missing": (None, 3, digest),
    }
    file_rows = [
        make_download_row("x", content, name=name, tamanho=size, sha256=recorded_digest)
        for name, (content, size, recorded_digest) in cases.items()
    ]
    assert all(
        status in url
        for url, status in collect_sorted_tuples(
            compute_download_status(downloads(spark, *file_rows)), "url", "status"
        )
    )


def test_gazetteer_parses_entries_and_reports_unreadable_files(spark):
    entries = [
        {"municipio-id": 1, "municipio-nome": " Açu ", "UF-sigla": "AA", "other": 0},
        {"municipio-id": "02"},
        None,
    ]
    contents = {
        "a": json.dumps(entries, indent=1).encode(),
        "b": b'{"municipio-id": 3}',
        "c": b'[{"municipio-id": 4}',
        "d": None,
    }
    files_df = downloads(
        spark,
        *(
            make_download_row("municipios", content, None, name)
            for name, content in contents.items()
        ),
    )
    assert collect_sorted_tuples(gazetteer.read_gazetteer(files_df)) == [
        (None, None, None),
        (1, " Açu ", "AA"),
        (2, None, None),
    ]
    assert collect_sorted_tuples(
        gazetteer.find_gazetteer_faults(files_df), "fault"
    ) == [("absent",), ("unreadable",), ("unreadable",)]


def test_invalid_meshes_are_reported_and_excluded(spark):
    valid_mesh = made_up.make_strip_mesh([7])
    topology = json.loads(valid_mesh["content"])
    overrides_by_fault = {
        "not_a_topology": {"type": "FeatureCollection"},
        "not_one_object": {
            "objects": {"a": topology["objects"]["strip"], "b": {"geometries": []}}
        },
        "no_geometry": {"objects": {"a": {"geometries": []}}},
        "missing_code": {
            "objects": {"a": {"geometries": [{"type": "Polygon", "arcs": [[0]]}]}}
        },
    }
    contents = {
        name: json.dumps(topology | overrides).encode()
        for name, overrides in overrides_by_fault.items()
    }
    contents |= {"absent": None, "unreadable": valid_mesh["content"][:-1]}
    files_df = downloads(
        spark,
        valid_mesh,
        *(
            make_download_row("malha", content, None, name)
            for name, content in contents.items()
        ),
    )
    assert {
        url.rsplit("/")[-1]: fault
        for url, fault in collect_sorted_tuples(meshes.find_mesh_faults(files_df))
    } == {name: name for name in contents}
    assert collect_sorted_tuples(
        meshes.mesh_geometries(meshes.read_meshes(files_df))
    ) == [(valid_mesh["url"], 0, 7, "Polygon", [[[0, 2, -2, -4]]])]


def test_keeps_only_first_photo_per_presidential_candidate(spark):
    first_archive = make_zip(
        {
            "z/FBR9010_DIV.JPEG": b"first",
            "FBR9010_div.jpg": b"second",
            "F9030_div.jpg": b"-",
            "F9020_div.png": b"-",
        }
    )
    files_df = downloads(
        spark,
        make_download_row("fotos", make_zip({"FBR9010_div.jpg": b"third"}), name="b"),
        make_download_row("fotos", first_archive),
    )
    candidate_votes_df = made_up.table(
        spark,
        "candidate_votes",
        [
            made_up.make_candidate_votes_row(10, 1),
            made_up.make_candidate_votes_row(20, 1),
            made_up.make_candidate_votes_row(30, 1, cd_cargo=3),
        ],
    )
    allowlist_df = photos.photo_allowlist(
        photos.list_photos(files_df), candidate_votes_df
    )
    assert collect_sorted_tuples(allowlist_df, "sq_candidato", "status") == [
        (9010, "stored"),
        (9020, "missing"),
        (9030, "refused"),
    ]
    assert collect_sorted_tuples(
        photos.read_allowed_photos(files_df, allowlist_df)
    ) == [(2022, 1, 9010, 10, b"first")]


@given(
    st.lists(
        st.lists(st.integers(-(2**63) + 1, 2**63 - 1), max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_ber_integer_lists_round_trip(lists):
    batch = BerBatch.of(
        pa.array(
            [
                encode_ber(0x10, [encode_ber(0x02, value) for value in values])
                for values in lists
            ]
        )
    )
    items, offsets = batch.members(batch.child(batch.files, 0))
    assert (
        pa.LargeListArray.from_arrays(offsets, batch.integers(items)).to_pylist()
        == lists
    )
    assert not batch.damaged.any()


def test_truncated_files_are_flagged_without_affecting_other_files():
    valid_report = encode_report(
        5, 250, {1: [(1, 250, number) for number in range(10, 30)]}
    )
    batch = BerBatch.of(
        pa.array(
            [
                content
                for end in range(1, len(valid_report))
                for content in (valid_report[:end], valid_report)
            ]
        )
    )
    assert batch.damaged.tolist() == [True, False] * (len(valid_report) - 1)


def test_valid_reports_round_trip_and_corrupt_reports_are_quarantined(spark):
    entries = [(1, 70_000, 1000 + number) for number in range(30)] + [(2, -3), (9, 0)]
    valid_report = encode_report(5, 250, {6: entries, 3: []})
    corrupt_reports = [
        b"",
        b"junk",
        valid_report[:-1],
        valid_report + b"\x30",
        encode_ber(0x10, [encode_ber(0x81, 1)]),
        encode_report(5, 1, {2**40: []}),
        b"\x30\x80\0\0",
    ]
    decoded_df = decode_reports(
        made_up.table(
            spark,
            "ballot_reports",
            [
                report(i, 0, content)
                for i, content in enumerate([valid_report, *corrupt_reports])
            ],
        )
    )
    votes = collect_sorted_tuples(
        ballots.flatten_report_votes(filter_readable(decoded_df)),
        "entry",
        "vote_kind",
        "votes",
        "nr_votavel",
    )
    assert votes == [
        (index, "nominal", 70_000, 1000 + index) for index in range(30)
    ] + [
        (30, "branco", -3, None),
        (31, "9", 0, None),
    ]
    assert collect_sorted_tuples(filter_unreadable(decoded_df), "report_id") == list(
        zip(range(1, 8))
    )
    assert collect_sorted_tuples(
        ballots.find_unbalanced_offices(filter_readable(decoded_df)),
        "office_index",
        "votes",
    ) == [(0, 2_099_997), (1, 0)]


def test_reads_only_documents_matching_manifest_checksums(spark):
    candidate = {"numero": 10, "nome": "ANA", "partido": "P10", "votos": 7, "pct": 70.0}
    documents = {
        "2022/1/brasil.json": {
            "presidente": {"candidatos": [candidate, {"numero": 20}]}
        },
        "2022/1/uf/AA.json": {
            "cargos": [
                {"codigo": 8, "candidatos": [candidate]},
                {"codigo": 25, "candidatos": None},
            ]
        },
        "2022/1/municipios/AA/senador.json": {
            "votaveis": {"101": {"nome": "BIA", "partido": "P10"}},
            "municipios": {
                "501": {"total": {"votos": [["101", 3, 37.5], ["202", 5, None]]}}
            },
        },
        **dict.fromkeys(
            ["2022/1/uf/ALTERED.json", "2022/1/uf/UNLISTED.json", "2018/1/brasil.json"],
            {},
        ),
    }
    contents = {
        path: json.dumps(document).encode() for path, document in documents.items()
    }
    contents["2022/1/uf/CUT.json"] = b'{"cargos": ['
    checksums = {
        path: plain.sha256(content)
        for path, content in contents.items()
        if "UNLISTED" not in path
    }
    checksums |= {"2022/1/uf/ALTERED.json": "0", "2022/1/uf/GONE.json": "0"}
    file_rows = []
    for release_id, schema_version in ((1, 2), (2, 1)):
        manifest = {
            "schema_versao": schema_version,
            "periodos": [{"ano": 2022, "turnos": [1]}],
            "arquivos": checksums,
        }
        release_contents = contents | {"manifest.json": json.dumps(manifest).encode()}
        file_rows += [
            {"release_id": release_id, "path": path, "content": content}
            for path, content in release_contents.items()
        ]

    documents_df = read_result_documents(
        made_up.table(spark, "release_files", file_rows)
    )
    assert collect_sorted_tuples(
        documents_df.filter("fault IS NOT NULL"), "sg_uf", "fault"
    ) == [
        (None, "unlisted"),
        ("ALTERED", "altered"),
        ("CUT", "unparsable"),
        ("GONE", "missing"),
        ("UNLISTED", "unlisted"),
    ]
    assert collect_sorted_tuples(flatten_results(documents_df)) == [
        (
            1,
            "municipality",
            2022,
            1,
            "senador",
            "AA",
            501,
            0,
            "101",
            "BIA",
            "P10",
            3,
            37.5,
        ),
        (
            1,
            "municipality",
            2022,
            1,
            "senador",
            "AA",
            501,
            1,
            "202",
            None,
            None,
            5,
            None,
        ),
        (
            1,
            "nation",
            2022,
            1,
            "presidente",
            None,
            None,
            0,
            "10",
            "ANA",
            "P10",
            7,
            70.0,
        ),
        (
            1,
            "nation",
            2022,
            1,
            "presidente",
            None,
            None,
            1,
            "20",
            None,
            None,
            None,
            None,
        ),
        (
            1,
            "state",
            2022,
            1,
            "deputado-estadual",
            "AA",
            None,
            0,
            "10",
            "ANA",
            "P10",
            7,
            70.0,
        ),
    ]
