"""Single-threaded reference implementations of the file-reading jobs, using only the standard library."""

import csv
import hashlib
import io
import json
import re
import zipfile
from collections.abc import Iterator
from contextlib import suppress
from fnmatch import fnmatchcase
from itertools import pairwise, zip_longest

MALFORMED = object()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def members(file: dict) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(file["content"] or b"")) as archive:
            return {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None


def is_json_array(content: bytes | None) -> bool:
    with suppress(ValueError):
        return isinstance(json.loads((content or b"").decode()), list)
    return False


def is_selected_member(file: dict, name: str) -> bool:
    stem = f"{file['fonte']}_{file['ano']}"
    return (
        name == f"{stem}.csv" or fnmatchcase(name, f"{stem}_*.csv")
    ) and not fnmatchcase(name, "*_BRASIL.csv")


def get_first_photos(files: list[dict]) -> dict[tuple[int, int], tuple[str, bytes]]:
    """Return the member name and content of the first photo for each (year, candidate ID)."""
    photos = {}
    for file in sorted(
        (file for file in files if file["fonte"] == "fotos"),
        key=lambda file: file["url"],
    ):
        for name, content in (members(file) or {}).items():
            if match := re.search(r"(\d+)_div\.jpe?g$", name.lower()):
                photos.setdefault((file["ano"], int(match[1])), (name, content))
    return photos


def decode_reports(rows: list[dict]) -> list[dict]:
    """Decode reports, skipping malformed ones. Each gets its section fields and a list of `offices` with `entries`."""
    reports = []
    for row in rows:
        try:
            reports.append(row | _decode_report(row["content"]))
        except (EOFError, LookupError, ValueError):
            continue
    return reports


def get_section_key(report: dict) -> tuple:
    return tuple(
        report[key] for key in ("ano", "turno", "cd_municipio", "nr_zona", "nr_secao")
    )


def deduplicate_reports(reports: list[dict], latest: bool) -> list[dict]:
    sorted_reports = sorted(
        reports,
        key=lambda report: (report["received_at"], report["report_id"]),
        reverse=not latest,
    )
    return list({get_section_key(report): report for report in sorted_reports}.values())


def _split(data: bytes) -> list[tuple[int, bytes]]:
    stream, elements = io.BytesIO(data), []

    def read_exact(size: int) -> bytes:
        if len(chunk := stream.read(size)) < size:
            raise EOFError
        return chunk

    while stream.tell() < len(data):
        tag, length = read_exact(2)
        elements.append(
            (
                tag % 32,
                read_exact(
                    length if length < 128 else int.from_bytes(read_exact(length - 128))
                ),
            )
        )
    return elements


def _decode_children(data: bytes) -> list[bytes]:
    return [body for _, body in _split(data)]


def _decode_int(data: bytes) -> int:
    return int.from_bytes(data, signed=True)


def _decode_report(content: bytes) -> dict:
    report = _decode_children(
        _decode_children(_decode_children(_decode_children(content)[0])[4])[0]
    )
    section_id_fields = dict(_split(report[3]))
    offices = [
        {
            "election_id": _decode_int(election[0]),
            "eligible": _decode_int(election[1]),
            "turnout": _decode_int(result[1]),
            "cd_cargo": _decode_int(office[0]),
            "entries": [
                _decode_entry(dict(_split(entry)))
                for entry in _decode_children(office[2])
            ],
        }
        for election in map(_decode_children, _decode_children(report[8]))
        for result in map(_decode_children, _decode_children(election[4]))
        for office in map(_decode_children, _decode_children(result[2]))
    ]
    section = map(
        _decode_int,
        [
            *_decode_children(section_id_fields[0]),
            section_id_fields[1],
            section_id_fields[2],
        ],
    )
    return dict(
        zip(
            ("cd_municipio", "nr_zona", "nr_local_votacao", "nr_secao"),
            section,
            strict=True,
        ),
        offices=offices,
    )


def _decode_entry(fields: dict[int, bytes]) -> dict:
    party, number = (
        map(_decode_int, _decode_children(fields[3])) if 3 in fields else (None, None)
    )
    return {
        "kind": _decode_int(fields[1]),
        "nr_partido": party,
        "nr_votavel": number,
        "votes": _decode_int(fields[2]),
    }


def is_tax_id(digits: str) -> bool:
    remainders = [
        sum(
            int(digit) * weight
            for digit, weight in zip(digits, range(n + 1, 1, -1), strict=False)
        )
        % 11
        for n in (9, 10)
    ]
    return len(set(digits)) > 1 and digits[9:] == "".join(
        str(0 if remainder < 2 else 11 - remainder) for remainder in remainders
    )


def is_pii_field_name(name: str) -> bool:
    return any(
        keyword in name.lower()
        for keyword in ("cpf", "email", "e_mail", "nascimento", "titulo_eleitoral")
    )


def find_masked_pii(field_name: str, value: object) -> Iterator[tuple[str, str]]:
    """Yield a (kind, masked example) pair for each PII match in the field's value."""
    if (
        type(value) is int
        and 10**9 <= value < 10**11
        and field_name[:3].lower() not in ("sq_", "nr_", "cd_")
    ):
        value = f"{value:011d}"
    if isinstance(value, str) and not re.fullmatch("[0-9a-f]{64}", value):
        for parts in re.findall(
            r"(?a)(?<!\d)(\d{3})\.?(\d{3})\.?(\d{3})-?(\d\d)(?!\d)", value
        ):
            if is_tax_id("".join(parts)):
                yield "tax_id", f"{parts[0]}.***.***-{parts[3]}"
        for user, domain in re.findall(
            r"([A-Za-z0-9._%+-]+)@([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})",
            value,
        ):
            yield "email", f"{user[0]}***@{domain}"


def get_release_findings(files: list[dict]) -> set[tuple]:
    findings, referenced_images = set(), set()
    for file in (file for file in files if file["path"].endswith(".json")):
        file_key = file["release_id"], file["path"]
        national_match = re.fullmatch(r"(\d+)/\d+/brasil\.json", file["path"])
        try:
            stack = [("$", "", json.loads(file["content"].decode()))]
        except ValueError:
            findings.add((*file_key, "", "unreadable", ""))
            continue
        while stack:
            location, key, value = stack.pop()
            findings |= {
                (*file_key, location, *pii_match)
                for pii_match in find_masked_pii(key, value)
            }
            if isinstance(value, list):
                stack += [
                    (f"{location}[{index}]", key, item)
                    for index, item in enumerate(value)
                ]
            elif isinstance(value, dict):
                stack += [
                    (f"{location}.{name}", name, item) for name, item in value.items()
                ]
                findings |= {
                    (*file_key, f"{location}.{name}", "name", "")
                    for name in value
                    if is_pii_field_name(name)
                }
            elif national_match and re.fullmatch(
                r"\$\.presidente\.candidatos\[\d+]\.foto", location
            ):
                if re.fullmatch(rf"fotos/{national_match[1]}/\d+\.jpg", str(value)):
                    referenced_images.add((file["release_id"], value))
    images = {
        (f["release_id"], f["path"])
        for f in files
        if re.search(r"\.(jpe?g|png|webp|gif)$", f["path"].lower())
    }
    return findings | {
        (*image, "", "image", "") for image in images - referenced_images
    }


def get_release_results(files: list[dict]) -> list[dict]:
    layers = {1: "presidente", 3: "governador", 5: "senador", 6: "deputado-federal"}
    layers |= dict.fromkeys([7, 8], "deputado-estadual")
    columns = "release_id level ano turno layer sg_uf cd_ibge item chave nome partido votos pct".split()

    def parse_json(file: dict) -> dict:
        try:
            return json.loads(file["content"].decode())
        except ValueError:
            return {}

    def extract_ranking(race: dict | None) -> list[tuple]:
        return [
            (str(entry["numero"]), *map(entry.get, ("nome", "partido", "votos", "pct")))
            for entry in (race or {}).get("candidatos") or ()
        ]

    def iter_rankings(path_parts: list[str], document: dict) -> Iterator[tuple]:
        match path_parts:
            case ["brasil"]:
                yield "nation", "presidente", None, None, extract_ranking(
                    document.get("presidente")
                )
            case ["uf", state]:
                for race in document.get("cargos") or ():
                    yield "state", layers.get(
                        race["codigo"]
                    ), state, None, extract_ranking(race)
            case ["municipios", state, layer]:
                labels = document.get("votaveis") or {}
                for code, area in (document.get("municipios") or {}).items():
                    entries = [
                        (
                            key,
                            *map(labels.get(key, {}).get, ("nome", "partido")),
                            votes,
                            share,
                        )
                        for key, votes, share in area["total"]["votos"] or ()
                    ]
                    yield "municipality", layer, state, int(code), entries

    manifests = {
        file["release_id"]: parse_json(file)
        for file in files
        if file["path"] == "manifest.json"
    }
    rows = []
    for file in files:
        manifest = manifests.get(file["release_id"], {})
        path_match = re.fullmatch(r"(\d+)/(\d+)/(.*)\.json", file["path"])
        checksums = manifest["arquivos"] if manifest.get("schema_versao") == 2 else {}
        if path_match and checksums.get(file["path"]) == sha256(file["content"]):
            period = int(path_match[1]), int(path_match[2])
            if any(
                year["ano"] == period[0] and period[1] in year["turnos"]
                for year in manifest["periodos"]
            ):
                for level, *area, entries in iter_rankings(
                    path_match[3].split("/"), parse_json(file)
                ):
                    ranking_key = file["release_id"], level, *period, *area
                    rows += [
                        (*ranking_key, position, *entry)
                        for position, entry in enumerate(entries)
                    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def get_release_changes(files: list[dict]) -> list[dict]:
    missing = object()
    pii_locations = {finding[:3] for finding in get_release_findings(files)}
    columns = "release_id previous_id path location change old_number new_number old_text new_text".split()

    def iter_diffs(location: str, old: object, new: object) -> Iterator[tuple]:
        if isinstance(old, dict) and isinstance(new, dict):
            for key in old | new:
                yield from iter_diffs(
                    f"{location}.{key}", old.get(key, missing), new.get(key, missing)
                )
        elif isinstance(old, list) and isinstance(new, list):
            for index, items in enumerate(zip_longest(old, new, fillvalue=missing)):
                yield from iter_diffs(f"{location}[{index}]", *items)
        elif (type(old), old) != (type(new), new):
            yield location, (
                "added"
                if old is missing
                else "removed" if new is missing else "changed"
            ), old, new

    contents = {(file["release_id"], file["path"]): file["content"] for file in files}
    rows = []
    for release_ids in pairwise(
        [None, *sorted({file["release_id"] for file in files})]
    ):
        for path in {
            path for release_id, path in contents if release_id in release_ids
        }:
            versions = [
                contents.get((release_id, path), missing) for release_id in release_ids
            ]
            diffs = list(iter_diffs("", *versions))
            if path.endswith(".json") and missing not in versions:
                with suppress(ValueError):
                    diffs += iter_diffs(
                        "$",
                        *(
                            json.loads(version.decode(), parse_int=float)
                            for version in versions
                        ),
                    )
            for location, change, *values in diffs:
                redacted_values = [
                    None if (i, path, location) in pii_locations else v
                    for i, v in zip(release_ids, values, strict=True)
                ]
                numbers = [
                    value if type(value) is float else None for value in redacted_values
                ]
                texts = [
                    json.dumps(v) if type(v) is bool else v if type(v) is str else None
                    for v in redacted_values
                ]
                rows.append(
                    (*reversed(release_ids), path, location, change, *numbers, *texts)
                )
    return [dict(zip(columns, row, strict=True)) for row in rows]
