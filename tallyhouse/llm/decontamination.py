"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles at fixed offsets, and a document contains
the window only if it contains every shingle. Full containment needs a prefix of just one token, so
each window is indexed by its rarest shingle in the corpus. An occurrence of that shingle determines
the candidate start position. Length and position filters prune the candidates, and the rest are
verified word by word. Identical shingle contexts are verified once, regardless of how often they
occur or how many items share the window. Hits are stored as bitmasks, so even fully contaminated
documents stay compact.

Only fixed-size bitmaps are broadcast, so the benchmark can be arbitrarily large. They filter out
non-matching shingles before the shuffle; a false positive adds a row but never changes the result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    bit_count,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from tallyhouse.arrow import arrow_schema
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.lists import or_empty, collect_sorted_list
from tallyhouse.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    sliding_uint64,
    list_array,
    mix_hash,
    concat_ranges,
)
from tallyhouse.llm.frames import (
    BLOCK_BYTES,
    document_key,
    join_results,
    map_text_blocks,
    make_text_udf,
    iter_text_blocks,
    exclude_documents,
)
from tallyhouse.llm.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    TokenizedWords,
    split_words,
)
from tallyhouse.operators.joins import join_summary
from tallyhouse.runtime import materialise, materialise_as_parquet

WINDOW_WORDS = 13
HIT_PERCENT = 5
SHINGLE_WORDS = 3

_BITMAP_BITS = 1 << 26
_WORDS_AT_ONCE, _PROBES_AT_ONCE = 1 << 18, 1 << 13
# Probe join key: the shingle hash, the words an enclosing window could cover, and how many precede the shingle.
_PROBE_KEY = ["shingle", "context", "lead"]
_PROBE_SCHEMA = "n_words bigint, shingle bigint, context binary, lead bigint, positions array<bigint>"


class _ShingleFilter(NamedTuple):
    """Shingle widths to generate and an optional bitmap of allowed hashes. With no bitmap, every hash passes."""

    widths: list[int]
    bitmap: np.ndarray | None = None


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Flag the words in `documents` covered by a matching window from `benchmark` (`item_id`, `text`).

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Null and empty items
    have no windows; an item with a null id produces hits but is omitted from `item_ids`.

    Adds `n_words`, `n_hit`, `hit_masks` (see `hit_positions`), `item_ids` (sorted and distinct) and
    `contaminated`, which is true if there is a hit and hits cover at least `hit_percent` percent of the words.
    """
    probes, hits, windows = _match_windows(documents, benchmark, window_words)
    results = (
        probes.filter("shingle IS NULL")
        .select("document", "n_words")
        .distinct()
        .join(_compute_hit_coverage(hits).drop("n_words"), "document", "left")
        .join(_collect_matched_items(hits, windows), "document", "left")
        .select(
            "document",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            *map(or_empty, ("hit_masks", "item_ids")),
        )
    )
    return join_results(
        documents, results.withColumn("contaminated", _is_contaminated(hit_percent))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag as contaminated, preserving the input schema."""
    _, hits, _ = _match_windows(documents, benchmark, window_words)
    return exclude_documents(
        documents, _compute_hit_coverage(hits).filter(_is_contaminated(hit_percent))
    )


def hit_positions() -> Column:
    """Decode `hit_masks` into zero-based word positions. Each mask's `bits` cover 64 words from its `first_word`."""
    set_bits_sql = "filter(sequence(0, 63), place -> getbit(mask.bits, place) = 1)"
    return expr(
        f"flatten(transform(hit_masks, mask -> transform({set_bits_sql}, place -> mask.first_word + place)))"
    )


def _is_contaminated(hit_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= hit_percent * col("n_words"))


def _match_windows(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all probes, the verified hits and the benchmark windows.

    Each hit lists its matching `windows` and how many words they extend `before` and `after` the shingle's start.
    """
    windows = materialise(_build_benchmark_windows(benchmark, window_words))
    prefixes = materialise(
        _select_prefix_shingles(
            materialise(_explode_window_shingles(windows)), documents
        )
    )
    texts = documents.select(document_key(), "text")
    ddl = f"{texts.select('document').schema.toNullable().toDDL()}, {_PROBE_SCHEMA}"
    probe_fn = partial(
        _generate_probes,
        sieve=_build_shingle_filter(prefixes),
        window_words=window_words,
        schema=arrow_schema(ddl),
    )
    probes = materialise_as_parquet(texts.mapInArrow(probe_fn, ddl), "probes")

    start = expr("lead - offset")
    length = size("words")
    context = split(col("context").cast("string"), " ")
    # The context has a trailing space, so splitting it yields an extra empty element.
    within_bounds = (start >= 0) & (start + length < size(context))
    extent_aggs = alias_columns(
        before=F.max("offset"), after=F.max(length - col("offset"))
    )
    verified = (
        join_summary(prefixes, probes.select(*_PROBE_KEY).distinct(), ["shingle"])
        .filter(
            when(within_bounds, F.slice(context, start + 1, length) == col("words"))
        )
        .groupBy(*_PROBE_KEY)
        .agg(*extent_aggs, collect_set("window").alias("windows"))
    )
    return (
        probes,
        materialise(join_summary(probes, verified, _PROBE_KEY).drop(*_PROBE_KEY)),
        windows,
    )


def _compute_hit_coverage(hits: DataFrame) -> DataFrame:
    spans = hits.selectExpr(
        "document", "n_words", "before", "after", "explode(positions) AS position"
    ).selectExpr(
        "document",
        "n_words",
        "position - before AS low",
        "position + after - 1 AS high",
    )
    span_mask_sql = "(-1L << int(greatest(low - first_word, 0))) & (-1L >>> int(greatest(first_word + 63 - high, 0)))"
    return (
        spans.selectExpr(
            "*", "explode(sequence(low - low % 64, high, 64)) AS first_word"
        )
        .groupBy("document", "n_words", "first_word")
        .agg(bit_or(expr(span_mask_sql)).alias("bits"))
        .groupBy("document", "n_words")
        .agg(
            *alias_columns(
                n_hit=F.sum(bit_count("bits")),
                hit_masks=collect_sorted_list(struct("first_word", "bits")),
            )
        )
    )


def _collect_matched_items(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the sorted, distinct `item_ids` matched by each document.

    Windows from the same passage usually share an item list, so each distinct list is joined once per document.
    """
    matched_windows = hits.select("document", explode("windows").alias("window"))
    item_lists = (
        windows.join(matched_windows.select("window").distinct(), "window", "left_semi")
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("list", sha2(to_json("item_ids"), 256))
    )
    list_keys = (
        join_summary(matched_windows, item_lists.drop("item_ids"), ["window"])
        .select("document", "list")
        .distinct()
    )
    document_lists = join_summary(
        list_keys.hint("rebalance"), item_lists.drop("window").distinct(), ["list"]
    )
    document_items = document_lists.select(
        "document", explode("item_ids").alias("item_id")
    )
    return document_items.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct window of each `item_id`, with its `words` and their digest as the `window` key."""
    normalise_udf = make_text_udf(_normalise_texts, "binary")
    items = benchmark.select(
        "item_id",
        split(rtrim(normalise_udf("text").cast("string")), " ").alias("all_words"),
    )
    window_starts = sequence(
        lit(1), greatest(size("all_words") - window_words + 1, lit(1))
    )
    return (
        items.filter(col("all_words")[0] != "")
        .select("item_id", "all_words", explode(window_starts).alias("first_word"))
        .select(
            "item_id", F.slice("all_words", "first_word", window_words).alias("words")
        )
        .distinct()
        .withColumn("window", unhex(sha2(array_join("words", " "), 256)))
    )


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode each distinct `window` into one row per `shingle`, with `words`, `width` and `offset`."""
    shingles = make_text_udf(_hash_widest_shingles, "array<bigint>")(
        array_join("words", " ")
    )
    width = least(size("words"), lit(SHINGLE_WORDS)).alias("width")
    distinct_windows = (
        windows.select("window", "words").distinct().withColumn("shingles", shingles)
    )
    return distinct_windows.select(
        "window", "words", width, posexplode("shingles").alias("offset", "shingle")
    )


def _select_prefix_shingles(shingles: DataFrame, documents: DataFrame) -> DataFrame:
    """Select the shingle with the lowest corpus frequency from each window."""
    partial_counts = map_text_blocks(
        documents,
        partial(_count_shingles, sieve=_build_shingle_filter(shingles)),
        "shingle bigint, n bigint",
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = join_summary(shingles, frequencies, ["shingle"], "left").withColumn(
        "rank", rank().over(rarest_first)
    )
    return ranked.filter("rank = 1").select(*shingles.columns)


def _build_shingle_filter(shingles: DataFrame) -> _ShingleFilter:
    slots = shingles.select("width", pmod("shingle", lit(_BITMAP_BITS)).alias("slot"))
    cells = (
        slots.groupBy(expr("slot DIV 64").alias("cell"))
        .agg(
            expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"),
            expr("bit_or(shiftleft(1, width)) AS widths"),
        )
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    width_mask = np.bitwise_or.reduce(cells["widths"].to_numpy())
    return _ShingleFilter(
        [width for width in range(1, SHINGLE_WORDS + 1) if width_mask >> width & 1],
        bitmap,
    )


def _iter_filtered_shingles(
    words: TokenizedWords, sieve: _ShingleFilter
) -> Iterator[np.ndarray]:
    """Yield chunks of shingles that pass the filter, as arrays with four rows: start word, width, hash, text index."""
    for offset in range(0, len(words.word_bounds), _WORDS_AT_ONCE):
        bounds = words.word_bounds[offset : offset + _WORDS_AT_ONCE + SHINGLE_WORDS]
        shingles = _collect_filtered_shingles(
            TokenizedWords(
                words.spaced[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                words.text_bounds - offset,
            ),
            sieve,
        )
        shingles = shingles[:, shingles[0] < _WORDS_AT_ONCE]
        shingles[0] += offset
        yield shingles


def _collect_filtered_shingles(
    words: TokenizedWords, sieve: _ShingleFilter
) -> np.ndarray:
    starts = words.word_bounds[:-1]
    lengths = np.diff(words.word_bounds)
    uint64_view = sliding_uint64(words.spaced)
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    # Hash only each word's length and first and last 8 bytes. Collisions are safe because every match is verified.
    head = uint64_view[starts] << unused_bits
    tail = uint64_view[starts + np.maximum(lengths - 8, 0)] << unused_bits
    word_hashes = mix_hash(
        mix_hash(lengths.astype(np.uint64), head >> unused_bits), tail
    )

    matches = [np.empty((4, 0), np.int64)]
    hashes = np.zeros(len(starts) + 1, np.uint64)
    for width in range(1, max(sieve.widths, default=0) + 1):
        hashes = mix_hash(hashes[:-1], word_hashes[width - 1 :])
        if width in sieve.widths:
            signed_hashes = hashes.view(np.int64)
            first_word = np.arange(len(hashes))
            if sieve.bitmap is not None:
                slots = signed_hashes & (_BITMAP_BITS - 1)
                first_word = np.flatnonzero(
                    sieve.bitmap[slots >> 6] >> (slots & 63) & 1
                )
            text_idx = np.searchsorted(words.text_bounds, first_word, "right") - 1
            shingles = np.stack(
                [
                    first_word,
                    np.full_like(first_word, width),
                    signed_hashes[first_word],
                    text_idx,
                ]
            )
            matches.append(
                shingles[:, first_word + width <= words.text_bounds[text_idx + 1]]
            )
    shingles = np.concatenate(matches, axis=1)
    return shingles[:, np.argsort(shingles[0], kind="stable")]


def _normalise_texts(texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITE_SPACE_AND_PUNCTUATION)
    return binary_array(words.spaced, words.word_bounds[words.text_bounds])


def _hash_widest_shingles(windows: pa.Array) -> pa.Array:
    words = split_words(windows, WHITE_SPACE_AND_PUNCTUATION)
    _, width, hashes, window_idx = np.hstack(
        list(
            _iter_filtered_shingles(
                words, _ShingleFilter(list(range(1, SHINGLE_WORDS + 1)))
            )
        )
    )
    is_widest = (
        width == np.minimum(np.diff(words.text_bounds), SHINGLE_WORDS)[window_idx]
    )
    return list_array(
        pa.array(hashes[is_widest]),
        lengths_to_bounds(np.bincount(window_idx[is_widest], minlength=len(windows))),
    )


def _count_shingles(texts: pa.Array, sieve: _ShingleFilter) -> pa.RecordBatch:
    chunks = _iter_filtered_shingles(
        split_words(texts, WHITE_SPACE_AND_PUNCTUATION), sieve
    )
    counts = np.hstack(
        [np.unique(hashes, return_counts=True) for _, _, hashes, _ in chunks]
    )
    return pa.record_batch(list(counts), ["shingle", "n"])


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    sieve: _ShingleFilter,
    window_words: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield one null-shingle row per text, plus probe rows with the `positions` of each candidate prefix shingle."""
    for batch in batches:
        row_offset = 0
        for texts in iter_text_blocks([batch["text"]], BLOCK_BYTES):
            words = split_words(texts, WHITE_SPACE_AND_PUNCTUATION)
            document_columns = [
                batch["document"].slice(row_offset, len(texts)),
                pa.array(np.diff(words.text_bounds)),
            ]
            row_offset += len(texts)
            yield pa.record_batch(
                [
                    *document_columns,
                    *(pa.nulls(len(texts), dtype) for dtype in schema.types[2:]),
                ],
                schema=schema,
            )
            for shingles in _iter_filtered_shingles(words, sieve):
                for offset in range(0, shingles.shape[1], _PROBES_AT_ONCE):
                    text_idx, *probe_columns = _group_probe_positions(
                        words,
                        shingles[:, offset : offset + _PROBES_AT_ONCE],
                        window_words,
                    )
                    yield pa.record_batch(
                        [
                            *(column.take(text_idx) for column in document_columns),
                            *probe_columns,
                        ],
                        schema=schema,
                    )


def _group_probe_positions(
    words: TokenizedWords, shingles: np.ndarray, window_words: int
) -> tuple:
    """Group occurrences by text and probe key, returning text index, shingle, context, lead and positions arrays."""
    first_word, width, hashes, text_idx = shingles
    text_start = words.text_bounds[text_idx]
    text_end = words.text_bounds[text_idx + 1]
    # A shingle narrower than SHINGLE_WORDS is an entire window, so it needs no surrounding context.
    radius = np.where(width == SHINGLE_WORDS, window_words - width, 0)
    context_start = np.maximum(first_word - radius, text_start)
    context_end = np.minimum(first_word + width + radius, text_end)
    sizes = words.word_bounds[context_end] - words.word_bounds[context_start]
    contexts = binary_array(
        words.spaced[concat_ranges(words.word_bounds[context_start], sizes)],
        lengths_to_bounds(sizes),
    )

    keys = np.stack(
        [
            first_word - context_start,
            contexts.dictionary_encode().indices.to_numpy(),
            hashes,
            text_idx,
        ]
    )
    order = np.lexsort(keys)
    bounds = np.flatnonzero(np.diff(keys[:, order], prepend=-1, append=-1).any(axis=0))
    unique_idx = order[bounds[:-1]]
    positions = list_array(pa.array((first_word - text_start)[order]), bounds)
    return (
        text_idx[unique_idx],
        hashes[unique_idx],
        contexts.take(unique_idx),
        keys[0, unique_idx],
        positions,
    )
