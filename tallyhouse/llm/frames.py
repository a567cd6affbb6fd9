"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, alias_columns
from tallyhouse.functions.lists import make_struct
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.runtime import get_shuffle_partitions

# Bytes of text that a task converts to arrays at a time. Its working memory is a small multiple of this.
BLOCK_BYTES = 2 << 20

TwoPhaseAggregate = tuple[Column, Callable[[str], Column]]


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent to `translate` there and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key() -> Column:
    """Build a document join key that handles null or duplicate ids. Structs with null fields still match in joins."""
    return make_struct(doc_id="doc_id", text_key=xxhash64(text_or_empty())).alias(
        "document"
    )


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row."""
    struct_name = _temp_column_name()
    return _flatten_struct(documents.withColumn(struct_name, struct_col), struct_name)


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per `document`. Unmatched documents get nulls."""
    join_key = _temp_column_name()
    struct_name = _temp_column_name()
    packed = results.select(
        col("document").alias(join_key),
        struct(*results.drop("document").columns).alias(struct_name),
    )
    joined = documents.withColumn(join_key, document_key()).join(
        packed.hint("rebalance"), join_key, "left"
    )
    return _flatten_struct(joined.drop(join_key), struct_name)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on the `document` keys in `excluded`. Small key sets are broadcast to avoid shuffling text."""
    join_key = _temp_column_name()
    excluded_keys = broadcast_if_small(excluded.select(col("document").alias(join_key)))
    return (
        documents.withColumn(join_key, document_key())
        .join(excluded_keys, join_key, "left_anti")
        .drop(join_key)
    )


def with_salted_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    **aggregates: TwoPhaseAggregate,
) -> DataFrame:
    """Add group-level aggregates to each row, salting the keys so that a large group is spread across tasks.

    Each group is split into buckets by the hash of `salt_by`. Each aggregate is a pair: the partial aggregate
    for one bucket and the function that merges the partial results. Null keys are grouped like any other value.
    """
    salt = pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    group_key = _temp_column_name()
    salt_key = _temp_column_name()
    salted = df.withColumns({group_key: struct(*keys), salt_key: salt})
    partials = salted.groupBy(group_key, salt_key).agg(
        *alias_columns(
            **{name: partial_agg for name, (partial_agg, _) in aggregates.items()}
        )
    )
    group_window = Window.partitionBy(group_key)
    combined = partials.withColumns(
        {
            name: combine(name).over(group_window)
            for name, (_, combine) in aggregates.items()
        }
    )
    return salted.join(combined, [group_key, salt_key]).drop(group_key, salt_key)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable:
    """Create an Arrow UDF that applies `func` to blocks of whole texts. `func` must return one value per text."""

    def process_blocks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_blocks(arrays, block_bytes))

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each filter on its result.
    return arrow_udf(process_blocks, result_type).asNondeterministic()


def map_text_blocks(
    documents: DataFrame,
    func: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of whole texts and return the rows it produces, such as partial counts."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            func, iter_text_blocks((batch["text"] for batch in batches), block_bytes)
        )

    return documents.select("text").mapInArrow(process_blocks, schema)


def iter_text_blocks(
    arrays: Iterable[pa.Array], block_bytes: int
) -> Iterator[pa.Array]:
    """Yield blocks of consecutive values, each at most `block_bytes` in size excluding its first value."""
    for texts in arrays:
        end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
        block_starts = np.flatnonzero(np.diff(end_offsets // block_bytes, prepend=-1))
        for start, stop in pairwise([*block_starts, len(texts)]):
            yield texts[start:stop]
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    return df.withColumns(
        {
            field: col(struct_name)[field]
            for field in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)


def _temp_column_name() -> str:
    return f"column_{uuid.uuid4().hex[:12]}"
