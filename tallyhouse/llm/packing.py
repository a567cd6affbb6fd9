"""Bin-pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Pieces are hash-partitioned into shards of a fixed target size, and the search uses only their lengths. Each
shard is packed by an island-model grouping genetic algorithm, with each island evolving independently.
Between epochs, a shuffle migrates each island's elite to the next island. The least-filled sequences of all
shards are then repacked together in the same way, so that sharding doesn't waste half a sequence per shard.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.arrow import arrow_schema
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.lists import collect_sorted_list
from tallyhouse.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    list_array,
    bounds_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
)
from tallyhouse.llm.bin_evolution import Island
from tallyhouse.llm.bpe import TOKEN_ID_DTYPE, Vocabulary
from tallyhouse.llm.frames import make_text_udf, struct_array, with_struct_fields
from tallyhouse.llm.quick_encoding import FastEncoder
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.runtime import materialise_as_parquet

SEQUENCE_TOKENS = 2048
END_TOKEN_ID = 0

_ISLANDS_PER_TASK = 64
_PIECES_TYPE = (
    "array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
)
_ISLAND_SCHEMA = "shard int, island int, lengths array<int>, packings array<array<int>>, bins int, spread double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island generates up to `children` packings per epoch and retains `population`."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children: int = 40
    seed: int = 0


DEFAULT_EVOLUTION_CONFIG = EvolutionConfig()


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces if it exceeds `capacity` tokens.

    Every piece except a document's first has exactly `capacity` tokens. Replaces `text` with `piece` (zero-based
    index), `start` (token offset), `length` and `token_ids` (little-endian uint32). A null or empty text encodes
    to just `end_id`. Every row is chunked, including duplicates and rows with a null id.
    """
    encoder = FastEncoder(vocabulary)
    chunk_udf = make_text_udf(
        lambda texts: _chunk_token_ids(encoder.encode(texts), capacity, end_id),
        _PIECES_TYPE,
    )
    return with_struct_fields(documents, explode(chunk_udf("text"))).drop("text")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = DEFAULT_EVOLUTION_CONFIG,
) -> DataFrame:
    """Add `sequence_id` and `offset`, filling each sequence contiguously from 0 with at most `capacity` tokens.

    Packing uses only `length`; the other columns are shuffled once. Every row gets its own position, including
    duplicates. Rows whose length is null or outside [1, `capacity`] get nulls. Sequence ids are not
    consecutive, and both the ids and the grouping depend on how `pieces` is partitioned.
    """
    keyed = pieces.select(
        *alias_columns(
            key=monotonically_increasing_id(), length="length", row=struct("*")
        )
    )
    keyed = materialise_as_parquet(keyed, "pieces")
    sizes = keyed.filter(col("length").between(1, capacity)).selectExpr(
        "key", "int(length) AS length"
    )
    full_pieces = sizes.filter(col("length") == capacity).selectExpr(
        "key", "key AS sequence_id", "0L AS offset"
    )
    assignments = union_by_name(
        [
            full_pieces,
            _assign_sequences(sizes.filter(col("length") < capacity), capacity, config),
        ]
    )

    joined = keyed.join(assignments, "key", "left")
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return joined.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        collect_sorted_list(struct("offset", "doc_id", "token_ids")).alias("parts")
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        *alias_columns(
            token_ids=token_ids, doc_ids="parts.doc_id", offsets="parts.offset"
        ),
    )


def _chunk_token_ids(encoded: pa.Array, capacity: int, end_id: int) -> pa.Array:
    buffer, byte_bounds = to_byte_buffer(encoded)
    ids = np.insert(
        buffer.view(TOKEN_ID_DTYPE), byte_bounds[1:] // TOKEN_ID_DTYPE.itemsize, end_id
    )
    n_tokens = np.diff(byte_bounds) // TOKEN_ID_DTYPE.itemsize + 1
    n_pieces = -(-n_tokens // capacity)
    doc_index = bounds_to_segment_ids(lengths_to_bounds(n_pieces))
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = n_tokens[doc_index] - capacity * (n_pieces[doc_index] - 1 - piece_index)
    lengths = np.minimum(ends, capacity)
    token_ids = binary_array(ids, lengths_to_bounds(lengths))
    pieces = struct_array(
        piece=piece_index.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        token_ids=token_ids,
    )
    return list_array(pieces, lengths_to_bounds(n_pieces))


def _assign_sequences(
    sizes: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each `key`. A sequence's id is its smallest key."""
    count, finalised = sizes.count(), []
    while True:
        shards = max(ceil(count / config.shard_pieces), 1)
        assignments = _pack_shards(sizes, shards, capacity, config)
        if shards == 1:
            break
        assignments = materialise_as_parquet(assignments, "places")
        sizes = assignments.filter("bin = 0").select("key", "length")
        count, previous_count = sizes.count(), count
        if 2 * count > previous_count:
            break
        finalised.append(assignments.filter("bin > 0"))
    return union_by_name([*finalised, assignments]).select(
        "key", "sequence_id", "offset"
    )


def _pack_shards(
    sizes: DataFrame, shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    shard = pmod(xxhash64("key"), lit(shards)).cast("int").alias("shard")
    shard_items = sizes.groupBy(shard).agg(
        collect_sorted_list(struct("length", "key")).alias("items")
    )
    islands = shard_items.selectExpr(
        "shard",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "items.length AS lengths",
        "cast(array() AS array<array<int>>) AS packings",
    )
    for epoch in range(config.epochs):
        islands = _run_epoch(islands, epoch, shards * config.islands, capacity, config)

    best_islands = top_n_per_group(
        islands, ["shard"], ["bins", "spread", "island", isnull("lengths")]
    )
    best_packings = shard_items.join(
        best_islands.selectExpr("shard", "packings[0] AS bin"), "shard"
    )
    binned = best_packings.select("shard", inline(arrays_zip("items", "bin"))).select(
        "shard", "bin", "items.*"
    )
    bin_window = Window.partitionBy("shard", "bin").orderBy("key")
    return binned.withColumns(
        {
            "sequence_id": F.min("key").over(bin_window),
            "offset": F.sum("length").over(bin_window) - col("length"),
        }
    )


def _run_epoch(
    islands: DataFrame, epoch: int, count: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island and emit two rows: its population (best first), and its elite as a migrant to the next island."""
    schema = arrow_schema(_ISLAND_SCHEMA)

    def evolve_island(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(rows["lengths"].is_null()))
        shard = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values
        packings = [
            packing.values for packing in rows["packings"].combine_chunks().flatten()
        ]
        rng = np.random.default_rng([config.seed, shard, island_id, epoch])
        island = Island(lengths.to_numpy(), capacity, config.population, rng, packings)
        island.evolve(config.children)

        packings = [individual.packing for individual in island.population]
        population_row = (
            shard,
            island_id,
            lengths.to_numpy(),
            packings,
            *island.elite.cost,
        )
        migrant_row = (
            shard,
            (island_id + 1) % config.islands,
            None,
            packings[:1],
            *island.elite.cost,
        )
        return pa.table(
            list(zip(population_row, migrant_row, strict=True)), schema=schema
        )

    # These rows are small but expensive to process, so adaptive query execution must not coalesce their partitions.
    n_partitions = max(
        min(count, islands.sparkSession.sparkContext.defaultParallelism),
        count // _ISLANDS_PER_TASK,
    )
    return (
        islands.repartition(n_partitions, "shard", "island")
        .groupBy("shard", "island")
        .applyInArrow(evolve_island, _ISLAND_SCHEMA)
    )
