"""Decode ballot box reports (ASN.1 BER files) into nested rows on the executors.

The following fields are read, where `#n` is a child position and `[n]` is a context tag::

    file      #4 the report's bytes
    report    #3 identity, #8 elections
    identity  [0] ([0] municipality, [1] zone), [1] place, [2] section
    election  #0 id, #1 eligible, #4 results
    result    #1 turnout, #2 offices
    office    #0 code, #2 entries
    entry     [1] kind, [2] quantity, optional [3] (#0 party, #1 ballot number)
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.arrow import rebatch
from tallyhouse.operators.frames import spread
from tallyhouse.sources.ber import BerBatch

_ENTRY_TYPE = (
    "struct<entry: int, kind: int, votes: bigint, nr_partido: int, nr_votavel: int>"
)
_OFFICE_TYPE = (
    f"struct<office_index: int, cd_cargo: int, entries: array<{_ENTRY_TYPE}>>"
)
_RESULT_TYPE = f"struct<election_id: bigint, eligible: bigint, turnout: bigint, offices: array<{_OFFICE_TYPE}>>"
_DECODED_SCHEMA = (
    "cd_municipio bigint, nr_zona bigint, nr_local_votacao bigint, nr_secao bigint, "
    f"results array<{_RESULT_TYPE}>"
)
_RECEIPT_SCHEMA = "report_id bigint, ano int, turno int, received_at timestamp"

_REPORTS_PER_BATCH = 1000


def decode_reports(reports: DataFrame) -> DataFrame:
    """Decode each report into its receipt metadata, section identifiers and nested `results`.

    The section identifiers and `results` are null for unreadable reports. `office_index` and `entry` are
    zero-based indices of the offices and entries within a report, in file order.
    """
    files = spread(
        reports.select("report_id", "ano", "turno", "received_at", "content")
    )
    return files.mapInArrow(_decode_batches, f"{_RECEIPT_SCHEMA}, {_DECODED_SCHEMA}")


def filter_readable(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("nr_secao IS NOT NULL")


def filter_unreadable(decoded_df: DataFrame) -> DataFrame:
    """Return the receipt metadata of reports that are truncated, malformed or have an unexpected layout."""
    return decoded_df.filter("nr_secao IS NULL").select(
        "report_id", "ano", "turno", "received_at"
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _REPORTS_PER_BATCH):
        reports = _decode_contents(batch["content"].combine_chunks())
        receipts = batch.drop_columns("content")
        column_names = [*receipts.column_names, *(field.name for field in reports.type)]
        yield from pa.table(
            [*receipts.columns, *reports.flatten()], column_names
        ).to_batches()


def _decode_contents(contents: pa.Array) -> pa.StructArray:
    """Decode a batch of files into report structs, with null for each unreadable file."""
    envelope = BerBatch.of(contents)
    ber = envelope.embedded(envelope.child(envelope.child(envelope.files, 0), 4))
    reports = ber.child(ber.files, 0)
    identities = ber.child(reports, 3)
    zones = ber.tagged(identities, 0)
    fields = {
        "cd_municipio": ber.integers(ber.tagged(zones, 0)),
        "nr_zona": ber.integers(ber.tagged(zones, 1)),
        "nr_local_votacao": ber.integers(ber.tagged(identities, 1)),
        "nr_secao": ber.integers(ber.tagged(identities, 2)),
        "results": _decode_results(ber, reports),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()),
        list(fields),
        mask=pa.array(envelope.damaged | ber.damaged),
    )


def _decode_results(ber: BerBatch, reports: np.ndarray) -> pa.ListArray:
    """Flatten each report's results across elections, adding the election ID and eligible voter count to each."""
    elections, election_offsets = ber.members(ber.child(reports, 8))
    results, result_offsets = ber.members(ber.child(elections, 4))
    election_indices = np.repeat(np.arange(len(elections)), np.diff(result_offsets))
    return _build_list_array(
        result_offsets[election_offsets],
        election_id=ber.integers(ber.child(elections, 0)).take(election_indices),
        eligible=ber.integers(ber.child(elections, 1)).take(election_indices),
        turnout=ber.integers(ber.child(results, 1)),
        offices=_decode_offices(ber, results),
    )


def _decode_offices(ber: BerBatch, results: np.ndarray) -> pa.ListArray:
    offices, offsets = ber.members(ber.child(results, 2))
    return _build_list_array(
        offsets,
        office_index=ber.ordinals(offices),
        cd_cargo=ber.integers(ber.child(offices, 0), np.int32),
        entries=_decode_entries(ber, offices),
    )


def _decode_entries(ber: BerBatch, offices: np.ndarray) -> pa.ListArray:
    entries, offsets = ber.members(ber.child(offices, 2))
    choices = ber.tagged(entries, 3, optional=True)
    return _build_list_array(
        offsets,
        entry=ber.ordinals(entries),
        kind=ber.integers(ber.tagged(entries, 1), np.int32),
        votes=ber.integers(ber.tagged(entries, 2)),
        nr_partido=ber.integers(ber.child(choices, 0), np.int32),
        nr_votavel=ber.integers(ber.child(choices, 1), np.int32),
    )


def _build_list_array(offsets: np.ndarray, **fields: pa.Array) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
