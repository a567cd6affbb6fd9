"""Exact substring deduplication across documents, using suffix arrays.

Documents are hash-partitioned into blocks, and suffixes into shards by the anchor of their first window.
Equal windows therefore land in the same shard and are adjacent in its suffix array. Blocks and shards have
a fixed size, so their number grows with the corpus. They exchange packed records in four stages:

1. Blocks send their anchor counts to the shards.
2. Shards return the anchors that occur more than once. Only their suffixes can start a duplicate.
3. Blocks send the text fragments that contain those suffixes, compressed because they overlap.
4. Shards sort the suffixes and return the windows that also occur in an earlier document.

A hot anchor would skew its shard. Its suffixes are first sorted within each block, and only one
occurrence of each distinct window is sent, to a shard chosen by the hash of the whole window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, struct

from tallyhouse.llm.anchors import (
    LONGEST_WINDOW,
    SHORTEST_WINDOW,
    Fragments,
    iter_anchored_fragments,
    hash_substrings,
)
from tallyhouse.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    sliding_uint64,
    list_array,
    bounds_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
    segment_sums,
    find_true_runs,
)
from tallyhouse.llm.frames import struct_array, text_or_empty
from tallyhouse.llm.suffix_array import equal_prefix_classes
from tallyhouse.runtime import get_shuffle_partitions

MIN_LENGTH = 50
BLOCK_BYTES = 8 << 20
HOT_ANCHOR_THRESHOLD = 2048

_SHARDS_PER_BLOCK = 2
# Batch size for hot fragments. In a run of one repeated byte every window is its own fragment,
# so the fragment text is many times larger than the run.
_THINNED_BYTES = 3 << 20
_INT64_MAX = np.iinfo(np.int64).max

_MESSAGE_SCHEMA = "block int, shard int, records binary, texts binary"
_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u2")])
_FRAGMENT_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u2"), ("doc_order", "<i8")])
# Windows that are duplicates if the window at `like` is one, or unconditionally if `like` equals `start`.
_REPEAT_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u2"), ("like", "<u4")])
_RESULT_COLUMN_TYPES = {
    "n_bytes": "bigint",
    "removed": "array<struct<start: bigint, end: bigint>>",
    "kept": "binary",
}


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every window of `min_length` UTF-8 bytes that also occurs in a document with a smaller id.

    Duplicates within a document, or between rows with the same id, are kept. Null ids sort last.
    `block_bytes` and `hot_anchor` affect only partitioning, not the result.

    Replaces `text` with `n_bytes`, `removed` (the maximal removed spans, as end-exclusive byte offsets)
    and `kept` (the remaining bytes). A span can end inside a multi-byte character, so `kept` is binary.
    """
    if not SHORTEST_WINDOW <= min_length <= LONGEST_WINDOW:
        raise ValueError(
            f"min_length must lie between {SHORTEST_WINDOW} and {LONGEST_WINDOW}"
        )
    corpus_bytes = documents.select(F.sum(octet_length("text"))).first()[0] or 0
    min_blocks = corpus_bytes // block_bytes + 1
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    job = _SubstringDedupJob(
        min_length,
        max(_SHARDS_PER_BLOCK * min_blocks, num_partitions),
        block_bytes,
        hot_anchor,
    )

    passthrough_cols = [
        documents[f"`{name}`"]
        for name in documents.drop("text", *_RESULT_COLUMN_TYPES).columns
    ]
    blocks_df = documents.select(
        pmod(F.hash("doc_id", "text"), lit(max(min_blocks, num_partitions))).alias(
            "block"
        ),
        coalesce(col("doc_id").cast("long"), lit(int(_INT64_MAX))).alias("doc_order"),
        text_or_empty().cast("binary").alias("text"),
        struct(*passthrough_cols).alias("others"),
    )
    result_schema = ", ".join(
        [
            blocks_df.select("others").schema.toDDL(),
            *map(" ".join, _RESULT_COLUMN_TYPES.items()),
        ]
    )

    def cogroup_by_block(responses_df: DataFrame) -> PandasCogroupedOps:
        return (
            blocks_df.toDF(*blocks_df.columns)
            .groupBy("block")
            .cogroup(responses_df.groupBy("block"))
        )

    def find_shard_repeats(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return job.find_repeats(key[0].as_py(), batches)

    # Spark reuses one exchange for all three reads of the blocks, so the texts are shuffled only once.
    anchors_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: job.count_anchors(block), _MESSAGE_SCHEMA
    )
    shared_df = anchors_df.groupBy("shard").applyInArrow(
        lambda counts: job.find_shared(counts), _MESSAGE_SCHEMA
    )
    fragments_df = cogroup_by_block(shared_df).applyInArrow(
        lambda block, responses: job.send_fragments(block, responses), _MESSAGE_SCHEMA
    )
    repeats_df = fragments_df.groupBy("shard").applyInArrow(
        find_shard_repeats, _MESSAGE_SCHEMA
    )
    deduped_df = cogroup_by_block(repeats_df).applyInArrow(
        lambda block, responses: job.remove(block, responses), result_schema
    )
    return deduped_df.select("others.*", *_RESULT_COLUMN_TYPES)


class _TextBlock:
    """A block's concatenated texts. The order is deterministic, so offsets are stable across stages and task retries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_order", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.others = rows["others"]
        self.text, self.bounds = to_byte_buffer(rows["text"].combine_chunks())
        self._doc_orders = rows["doc_order"].to_numpy()

    def doc_order(self, positions: np.ndarray) -> np.ndarray:
        return self._doc_orders[np.searchsorted(self.bounds, positions, "right") - 1]


@dataclass(frozen=True)
class _SubstringDedupJob:
    length: int
    shards: int
    bytes_at_once: int
    hot_anchor: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        partial_counts = [
            np.unique(chunk.key, return_counts=True) for chunk in self._fragments(block)
        ]
        keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        return _pack_messages(
            _build_anchor_records(keys, counts), block.number, self._shard_of(keys)
        )

    def find_shared(self, messages: pa.Table) -> pa.Table:
        anchors, blocks, shards = _unpack_messages(messages, _ANCHOR_DTYPE)
        tag_ids = np.unique(anchors["tag"], return_inverse=True)[1]
        totals = np.bincount(tag_ids, anchors["count"])[tag_ids]
        is_shared = totals > 1
        return _pack_messages(
            _build_anchor_records(anchors["tag"], totals)[is_shared],
            blocks[is_shared],
            shards[is_shared],
        )

    def send_fragments(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        shared_anchors, _, shards = _unpack_messages(responses, _ANCHOR_DTYPE)
        anchor_ids = pa.array(shards << 32 | shared_anchors["tag"])
        totals = np.append(shared_anchors["count"], 1)
        candidates = []
        local_repeats = [np.empty(0, _REPEAT_DTYPE)]
        for chunk in self._fragments(block):
            anchor_idx = pc.index_in(
                self._shard_of(chunk.key) << 32 | chunk.key.astype(np.uint32),
                anchor_ids,
            )
            frequency = totals[anchor_idx.fill_null(-1).to_numpy()]
            candidates.append(
                chunk.take((frequency > 1) & (frequency < self.hot_anchor))
            )
            hot_fragments = chunk.take(frequency >= self.hot_anchor)
            batch_ids = np.cumsum(self._sizes(hot_fragments.windows)) // _THINNED_BYTES
            for start, end in pairwise(
                np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
            ):
                first_occurrences, repeats = self._thin_out(
                    block, hot_fragments.take(slice(start, end))
                )
                candidates.append(first_occurrences)
                local_repeats.append(repeats)

        start, window_counts, keys = map(np.concatenate, zip(*candidates, strict=True))
        fragments = _records(
            _FRAGMENT_DTYPE, start, window_counts, block.doc_order(start)
        )
        fragment_messages = _pack_messages(
            fragments, block.number, self._shard_of(keys)
        )
        # Duplicates resolved locally pass through a shard unchanged, so they arrive with the shard responses.
        passthrough_messages = _pack_messages(
            np.concatenate(local_repeats), block.number, block.number % self.shards
        )
        return pa.concat_tables(
            [self._with_texts(fragment_messages, block.text), passthrough_messages]
        )

    def find_repeats(
        self, shard: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a shard's duplicate windows. An oversized shard is batched, dropping fully duplicated fragments between batches."""
        fragments = np.empty(0, _FRAGMENT_DTYPE)
        blocks = np.empty(0, np.int64)
        text = np.empty(0, np.uint8)
        for messages in _batch_messages_by_size(
            batches, self.bytes_at_once // self.length * _FRAGMENT_DTYPE.itemsize
        ):
            yield from messages.filter(messages["texts"].is_null()).to_batches()
            messages = messages.drop_null()
            new_fragments, new_blocks, _ = _unpack_messages(messages, _FRAGMENT_DTYPE)
            fragments = np.concatenate([fragments, new_fragments])
            blocks = np.concatenate([blocks, new_blocks])
            text = np.concatenate([text, _decompress_texts(messages["texts"])])

            window_counts = fragments["windows"].astype(np.int64)
            _, is_repeat = self._sort_windows(
                text, window_counts, fragments["doc_order"]
            )
            repeats, fragment_idx = _find_repeated_runs(
                is_repeat, fragments["start"], window_counts
            )
            yield from _pack_messages(repeats, blocks[fragment_idx], shard).to_batches()

            keep = (
                segment_sums(is_repeat, lengths_to_bounds(window_counts))
                < window_counts
            )
            fragments = fragments[keep]
            blocks = blocks[keep]
            text = text[np.repeat(keep, self._sizes(window_counts))]

    def remove(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        repeats = _unpack_messages(responses, _REPEAT_DTYPE)[0]
        repeat_starts = repeats["start"].astype(np.int64)
        window_counts = repeats["windows"].astype(np.int64)
        is_unconditional = repeats["like"] == repeat_starts
        is_confirmed = _ranges_to_mask(
            repeat_starts[is_unconditional],
            window_counts[is_unconditional],
            len(block.text),
        )[repeats["like"]]
        is_removed = _ranges_to_mask(
            repeat_starts[is_confirmed],
            self._sizes(window_counts[is_confirmed]),
            len(block.text),
        )

        starts, ends = find_true_runs(is_removed, block.bounds)
        span_bounds = np.searchsorted(starts, block.bounds)
        doc_offsets = block.bounds[bounds_to_segment_ids(span_bounds)]
        n_bytes = np.diff(block.bounds)
        spans = list_array(
            struct_array(start=starts - doc_offsets, end=ends - doc_offsets),
            span_bounds,
        )
        kept_text = binary_array(
            block.text[~is_removed],
            lengths_to_bounds(n_bytes - segment_sums(ends - starts, span_bounds)),
        )
        return pa.table(
            [block.others, n_bytes, spans, kept_text], ["others", *_RESULT_COLUMN_TYPES]
        )

    def _thin_out(
        self, block: _TextBlock, fragments: Fragments
    ) -> tuple[Fragments, np.ndarray]:
        """Deduplicate hot windows locally: return the first occurrence of each, and repeat records for the rest."""
        text = block.text[
            concat_ranges(fragments.start, self._sizes(fragments.windows))
        ]
        classes, is_repeat = self._sort_windows(
            text, fragments.windows, block.doc_order(fragments.start)
        )
        starts = concat_ranges(fragments.start, fragments.windows)
        first_idx = np.unique(classes, return_index=True)[1]
        first_starts = starts[first_idx]
        is_same_doc_repeat = ~is_repeat & (starts != first_starts[classes])
        conditional = _merge_adjacent_windows(
            starts[is_same_doc_repeat],
            first_starts[classes[is_same_doc_repeat]],
            self.length,
        )
        unconditional = _merge_adjacent_windows(
            starts[is_repeat], np.zeros_like(starts[is_repeat]), 1
        )
        unconditional["like"] = unconditional["start"]
        text_offsets = concat_ranges(
            lengths_to_bounds(self._sizes(fragments.windows))[:-1], fragments.windows
        )[first_idx]
        distinct = Fragments(
            first_starts,
            np.ones_like(first_starts),
            hash_substrings(sliding_uint64(text), text_offsets, self.length),
        )
        return distinct, np.concatenate([unconditional, conditional])

    def _sort_windows(
        self, text: np.ndarray, window_counts: np.ndarray, doc_order: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each window's equivalence class, and whether it also occurs in an earlier document.

        `text` holds the concatenated fragments. They are dictionary-encoded, so identical ones are sorted only once.
        """
        encoded = binary_array(
            text, lengths_to_bounds(self._sizes(window_counts))
        ).dictionary_encode()
        text, bounds = to_byte_buffer(encoded.dictionary)
        counts = np.diff(bounds) - self.length + 1
        classes = equal_prefix_classes(
            text, concat_ranges(bounds[:-1], counts), self.length
        )
        classes = classes[
            concat_ranges(
                lengths_to_bounds(counts)[encoded.indices.to_numpy()], window_counts
            )
        ]
        doc_order = np.repeat(doc_order, window_counts)
        min_doc_order = np.full(counts.sum(), _INT64_MAX)
        np.minimum.at(min_doc_order, classes, doc_order)
        return classes, min_doc_order[classes] < doc_order

    def _with_texts(self, messages: pa.Table, text: np.ndarray) -> pa.Table:
        packed, bounds = to_byte_buffer(messages["records"].combine_chunks())
        fragments = packed.view(_FRAGMENT_DTYPE)
        chunks = np.array_split(
            fragments, len(fragments) * self.length // (1 << 20) + 1
        )
        texts = np.concatenate(
            [
                text[concat_ranges(chunk["start"], self._sizes(chunk["windows"]))]
                for chunk in chunks
            ]
        )
        text_bounds = lengths_to_bounds(self._sizes(fragments["windows"]))[
            bounds // _FRAGMENT_DTYPE.itemsize
        ]
        return messages.drop_columns("texts").append_column(
            "texts", _compress_texts(texts, text_bounds)
        )

    def _fragments(self, block: _TextBlock) -> Iterator[Fragments]:
        yield Fragments(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
        yield from iter_anchored_fragments(block.text, block.bounds, self.length)

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)).astype(np.int64) % self.shards

    def _sizes(self, window_counts: np.ndarray) -> np.ndarray:
        return window_counts.astype(np.int64) + self.length - 1


def _records(layout: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), layout)
    for name, values in zip(layout.names, fields, strict=True):
        records[name] = values
    return records


def _build_anchor_records(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build records tagged with each key's low 32 bits. Collisions within a shard count as shared, which is harmless."""
    return _records(
        _ANCHOR_DTYPE,
        keys.astype(np.uint32),
        np.minimum(counts, np.iinfo(np.uint16).max),
    )


def _find_repeated_runs(
    is_repeat: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a record for each run of duplicate windows within a fragment, and that fragment's index."""
    bounds = lengths_to_bounds(window_counts)
    run_starts, run_ends = find_true_runs(is_repeat, bounds)
    fragment_idx = np.searchsorted(bounds, run_starts, "right") - 1
    offsets = starts[fragment_idx] + run_starts - bounds[fragment_idx]
    return (
        _records(_REPEAT_DTYPE, offsets, run_ends - run_starts, offsets),
        fragment_idx,
    )


def _merge_adjacent_windows(
    starts: np.ndarray, ref_starts: np.ndarray, max_step: int
) -> np.ndarray:
    """Merge windows with equal `ref_starts` that start at most `max_step` apart into records covering the same bytes."""
    order = np.lexsort([starts, ref_starts])
    starts = starts[order]
    ref_starts = ref_starts[order]
    # Split every 2^15 positions so that a record's window count fits its uint16 field.
    is_boundary = (
        (np.diff(ref_starts) != 0)
        | (np.diff(starts) > max_step)
        | (np.diff(starts >> 15) != 0)
    )
    run_starts, run_ends = find_true_runs(
        np.ones(len(starts), bool), np.flatnonzero(is_boundary) + 1
    )
    return _records(
        _REPEAT_DTYPE,
        starts[run_starts],
        starts[run_ends - 1] - starts[run_starts] + 1,
        ref_starts[run_starts],
    )


def _ranges_to_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.subtract.at(depth, starts + lengths, np.int32(1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def _pack_messages(
    records: np.ndarray, blocks: np.ndarray | int, shards: np.ndarray | int
) -> pa.Table:
    """Pack the records into one row per (block, shard) pair."""
    routing_keys = np.broadcast_to(np.int64(blocks) << 32 | shards, len(records))
    order = np.argsort(routing_keys)
    routing_keys = routing_keys[order]
    bounds = np.flatnonzero(np.diff(routing_keys, prepend=-1, append=-2))
    distinct_keys = routing_keys[bounds[:-1]]
    return pa.table(
        {
            "block": (distinct_keys >> 32).astype(np.int32),
            "shard": distinct_keys.astype(np.int32),
            "records": binary_array(records.take(order), bounds),
            "texts": pa.nulls(len(distinct_keys), pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.Table, layout: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all records, with the block and shard of each."""
    packed, bounds = to_byte_buffer(messages["records"].combine_chunks())
    counts = np.diff(bounds) // layout.itemsize
    blocks, shards = (
        np.repeat(messages[name].to_numpy().astype(np.int64), counts)
        for name in ("block", "shard")
    )
    return packed.view(layout), blocks, shards


def _compress_texts(texts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(texts[start:end]) for start, end in pairwise(bounds)], pa.binary()
    )


def _decompress_texts(texts: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, texts.to_pylist())),
        np.uint8,
    )


def _batch_messages_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Rebatch the messages into tables, flushing as soon as the buffered records reach `limit` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        while len(batch):
            cumulative_bytes = buffered_bytes + np.cumsum(
                pc.binary_length(batch["records"]).to_numpy()
            )
            num_rows = min(np.searchsorted(cumulative_bytes, limit) + 1, len(batch))
            buffered = [*buffered, batch[:num_rows]]
            batch = batch[num_rows:]
            buffered_bytes = cumulative_bytes[num_rows - 1]
            if buffered_bytes >= limit:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
