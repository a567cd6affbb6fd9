"""Shared utilities for the text classifiers: bounded training samples and sum-pooled embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm.arrays import segment_sums
from tallyhouse.operators.joins import join_summary
from tallyhouse.runtime import materialise

EXCERPT_BYTES = 1 << 16

_NUM_EXCERPTS = 16
_SAMPLE_SORT_KEYS = [(name, "ascending") for name in ("turn", "text_key", "label")]


def text_reference_columns() -> list[Column]:
    """Return the hash and byte length of `text`, used in its place during label joins and sampling to avoid shuffling it."""
    return alias_columns(text_key=xxhash64("text"), text_bytes=octet_length("text"))


def collect_training_sample(
    labelled_df: DataFrame,
    documents: DataFrame,
    max_rows: int,
    max_bytes: int,
    excerpt_bytes: int = EXCERPT_BYTES,
    needed_whole: Column | bool = False,
) -> pa.Table:
    """Collect a stratified sample of `text` and `label`, limited to `max_rows` distinct texts and `max_bytes`.

    `labelled_df` has `label` and the `text_reference_columns` for a subset of `documents`. Labels get equal shares
    of the rows and bytes until they run out of texts, and each label's first text is kept even if it exceeds the
    byte budget. No text is excluded for its length: one longer than both `excerpt_bytes` and an even share of
    `max_bytes` is reduced to evenly spaced excerpts totalling the larger of the two. Texts flagged by
    `needed_whole` are never excerpted; instead, longer ones are sampled less often.

    Null labels and empty texts are dropped. The sample and its order depend only on the texts and labels.
    """
    is_valid = isnotnull("label") & (col("text_bytes") > 0)
    candidates_df = materialise(
        labelled_df.where(is_valid).select("text_key", "text_bytes", "label").distinct()
    )
    with_counts_df = join_summary(
        candidates_df, candidates_df.groupBy("label").count(), ["label"]
    )
    # A text's hash multiplied by its label's row count approximates its rank within the label.
    rank_sql = f"pmod(text_key, {1 << 32}) * double(count) * if(whole, greatest(text_bytes / {excerpt_bytes}, 1), 1)"
    ranked_df = with_counts_df.withColumn("whole", lit(needed_whole)).withColumn(
        "turn", expr(rank_sql)
    )
    sample_keys = _apply_byte_budget(
        ranked_df.orderBy(*dict(_SAMPLE_SORT_KEYS)).limit(max_rows).toArrow(),
        max_bytes,
        excerpt_bytes,
    )

    sample_keys_df = broadcast(documents.sparkSession.createDataFrame(sample_keys))
    texts_df = documents.select("text", *text_reference_columns()).join(
        sample_keys_df, ["text_key", "text_bytes"]
    )
    sample_df = texts_df.withColumn(
        "text",
        when(expr("taken_bytes < text_bytes"), _excerpts_expr()).otherwise(col("text")),
    )
    return (
        sample_df.dropDuplicates(["text_key", "label"])
        .toArrow()
        .sort_by(_SAMPLE_SORT_KEYS)
        .select(["text", "label"])
    )


def _apply_byte_budget(
    candidates: pa.Table, max_bytes: int, excerpt_bytes: int
) -> pa.Table:
    """Add `taken_bytes` and keep texts up to `max_bytes`, ordered by per-label running total. Each label keeps its first text."""
    candidates = candidates.sort_by(_SAMPLE_SORT_KEYS)
    pdf = candidates.to_pandas()
    max_text_bytes = max(excerpt_bytes, max_bytes // max(len(pdf), 1))
    taken_bytes = (
        pdf["text_bytes"]
        .where(pdf["whole"] | (pdf["text_bytes"] <= max_text_bytes), max_text_bytes)
        .astype(np.int64)
    )
    label_running_bytes = taken_bytes.groupby(pdf["label"]).cumsum().to_numpy()
    order = np.argsort(label_running_bytes, kind="stable")
    is_selected = label_running_bytes == taken_bytes.to_numpy()
    is_selected[order[np.cumsum(taken_bytes.to_numpy()[order]) <= max_bytes]] = True
    return candidates.append_column("taken_bytes", pa.array(taken_bytes)).filter(
        is_selected
    )


def _excerpts_expr() -> Column:
    size_sql = f"taken_bytes DIV {_NUM_EXCERPTS}"
    excerpt_sql = f"substr(binary(text), int(1 + n * (text_bytes - {size_sql}) DIV {_NUM_EXCERPTS - 1}), int({size_sql}))"
    return expr(
        f"make_valid_utf8(array_join(transform(sequence(0, {_NUM_EXCERPTS - 1}), n -> string({excerpt_sql})), ' '))"
    )


def sum_embeddings(
    table: np.ndarray, rows: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum `table[dimension, row]` over each segment of `rows`, one dimension at a time to bound memory."""
    return np.stack([segment_sums(dimension.take(rows), bounds) for dimension in table])


def apply_gradient_step(
    table: np.ndarray, rows: np.ndarray, bounds: np.ndarray, updates: np.ndarray
) -> None:
    """Apply the gradient step for `sum_embeddings` in place, subtracting each segment's update from all of its rows."""
    for dimension, update in zip(table, updates.astype(table.dtype), strict=True):
        np.subtract.at(dimension, rows, np.repeat(update, np.diff(bounds)))
