"""Builders for small test inputs. All names, numbers and files here are synthetic."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.warehouse import Warehouse

# Synthetic PII: two tax IDs with valid check digits, and an email address in a reserved domain.
TAX_ID = "12345678909"
TAX_ID_WITH_LEADING_ZERO = "01234567890"
EMAIL = "ana.teste@example.org"

POLLS_CLOSE_TIME = datetime(2022, 10, 2, 20, tzinfo=UTC)

_DEFAULTS = {
    "ano": 2022,
    "turno": 1,
    "sg_uf": "AA",
    "cd_municipio": 1,
    "nr_zona": 1,
    "nr_secao": 1,
    "nr_local_votacao": 100,
    "cd_cargo": 1,
    "sem_poligono": False,
    "release_id": 1,
}


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build an input table. Omitted columns use `_DEFAULTS` where defined and are null otherwise."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    rows = list(rows)
    assert all(row.keys() <= set(columns) for row in rows)
    return create_literal_df(
        spark,
        [tuple(map((_DEFAULTS | row).get, columns)) for row in rows],
        SCHEMAS[name],
    )


class FakeTables:
    """In-memory input tables built from lists of rows. Omitted tables are empty."""

    def __init__(self, spark: SparkSession, **rows_by_table: list[dict]):
        self.spark = spark
        self.rows = rows_by_table

    def __contains__(self, name: str) -> bool:
        return name in SCHEMAS

    def table(self, name: str) -> DataFrame:
        return table(self.spark, name, self.rows.get(name, []))


def make_warehouse(spark: SparkSession, **rows_by_table: list[dict]) -> Warehouse:
    return Warehouse(FakeTables(spark, **rows_by_table))


def write_tables(spark: SparkSession, folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables as Parquet to a new directory and return its path. Omitted tables are empty."""
    folder.mkdir()
    for name in SCHEMAS:
        pq.write_table(
            table(spark, name, rows_by_table.get(name, [])).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_candidate_votes_row(number: int, votes: int | None, **others) -> dict:
    """Build a candidate_votes row for the candidate with the given ballot number."""
    party = int(str(number)[:2])
    return {
        "sq_candidato": 9000 + number,
        "nr_candidato": number,
        "nm_urna_candidato": f"PESSOA {number}",
        "nr_partido": party,
        "sg_partido": f"P{party}",
        "qt_votos_nominais": votes,
    } | others


def make_section_votes_row(number: int, votes: int | None, **others) -> dict:
    """Build a section_votes row. Ballot numbers 95 to 97 get a null candidate ID."""
    return {
        "nr_votavel": number,
        "qt_votos": votes,
        "sq_candidato": None if 95 <= number <= 97 else 9000 + number,
    } | others


def counts(eligible, turnout, abstentions=0, blank=0, void=0, **others) -> dict:
    """Build a zone_totals or section_totals row."""
    columns = (
        "qt_aptos",
        "qt_comparecimento",
        "qt_abstencoes",
        "qt_votos_brancos",
        "qt_votos_nulos",
    )
    return (
        dict(zip(columns, (eligible, turnout, abstentions, blank, void), strict=True))
        | others
    )


def make_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(
                zipfile.ZipInfo(name),
                content.encode("latin-1") if isinstance(content, str) else content,
            )
    return buffer.getvalue()


def make_download_row(
    source: str,
    content: bytes | None,
    year: int | None = 2022,
    name: str = "a",
    **others,
) -> dict:
    return {
        "url": f"https://files.example/{source}/{year}/{name}",
        "fonte": source,
        "ano": year,
        "content": content,
    } | others


def make_strip_mesh(codes: list[int], name: str = "strip.json") -> dict:
    """Build a TopoJSON download of adjacent 10x10 squares. Arc i is square i's left side; tops and bottoms follow."""
    count = len(codes)
    sides = [[[10 * i, 0], [0, 10]] for i in range(count + 1)]
    tops = [[[10 * i, 10], [10, 0]] for i in range(count)]
    bottoms = [[[10 * i, 0], [4, 0], [6, 0]] for i in range(count)]
    squares = [
        {
            "type": "Polygon",
            "arcs": [[i, count + 1 + i, ~(i + 1), ~(2 * count + 1 + i)]],
            "properties": {"codarea": str(code)},
        }
        for i, code in enumerate(codes)
    ]
    topology = {
        "type": "Topology",
        "transform": {"scale": [0.5, 0.25], "translate": [-50, -20]},
        "arcs": sides + tops + bottoms,
        "objects": {"strip": {"type": "GeometryCollection", "geometries": squares}},
    }
    return make_download_row("malha", json.dumps(topology).encode(), None, name)


def write_downloads(folder: Path, files: list[dict]) -> None:
    """Write download table rows as individual files in a download directory."""
    for file in files:
        name = file["url"].rsplit("/", 1)[-1].removesuffix(".json")
        (folder / file["fonte"]).mkdir(parents=True, exist_ok=True)
        suffix = f"_{file['ano']}.zip" if file["ano"] else ".json"
        (folder / file["fonte"] / f"{name}{suffix}").write_bytes(file["content"])


def encode_ber(tag: int, value: int | bytes | list[bytes]) -> bytes:
    """Encode one BER element. A list value produces a constructed (nested) element."""
    if isinstance(value, list):
        tag, value = tag | 0x20, b"".join(value)
    elif isinstance(value, int):
        value = value.to_bytes(value.bit_length() // 8 + 1, signed=True)
    length = (
        bytes([len(value)]) if len(value) < 128 else b"\x82" + len(value).to_bytes(2)
    )
    return bytes([tag]) + length + value


def encode_report(
    section: int, turnout: int, offices: dict[int, list[tuple]], municipality: int = 1
) -> bytes:
    """Encode a ballot-box report whose entries are (kind, quantity) or (kind, quantity, ballot number)."""

    def encode_fields(*values) -> list[bytes]:
        return [
            encode_ber(0x80 + position, value) for position, value in enumerate(values)
        ]

    def encode_entry(kind: int, quantity: int, number: int | None = None) -> bytes:
        choice = (
            []
            if number is None
            else [encode_ber(0x83, encode_fields(int(str(number)[:2]), number))]
        )
        return encode_ber(
            0x10, [encode_ber(0x81, kind), encode_ber(0x82, quantity), *choice]
        )

    encoded_offices = [
        encode_ber(
            0x10, encode_fields(code, 1, [encode_entry(*entry) for entry in entries])
        )
        for code, entries in offices.items()
    ]
    election = encode_ber(
        0x10,
        encode_fields(
            544,
            300,
            0,
            0,
            [encode_ber(0x10, encode_fields(1, turnout, encoded_offices))],
        ),
    )
    section_id_fields = encode_fields(encode_fields(municipality, 1), 100, section)
    report = encode_ber(
        0x10, encode_fields([], 0, [], section_id_fields, 0, 0, 0, 0, [election])
    )
    return encode_ber(0x10, encode_fields([], 0, 0, 0, report))


def report(report_id: int, minutes_after_close: int, content: bytes) -> dict:
    return {
        "report_id": report_id,
        "received_at": POLLS_CLOSE_TIME + timedelta(minutes=minutes_after_close),
        "content": content,
    }
