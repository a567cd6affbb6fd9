"""Helpers for the few steps that run Python over Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(
    rows: Sequence[tuple] | Sequence[dict], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one at a time because a row can hold a whole file."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def rebatch(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into contiguous tables of `min_rows` to `2 * min_rows` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), min_rows):
            buffer.append(batch.slice(start, min_rows))
            buffered_rows += len(buffer[-1])
            if buffered_rows >= min_rows:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
