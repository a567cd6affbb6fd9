"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

All rows are added to an inverted multi-index and hash-partitioned by id into shards of bounded size, so a
frequent vector or label cannot cause skew. Each shard is queried twice with all anchors: first for their
positives, then for the score window below each positive. Both searches are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.lists import make_struct
from tallyhouse.llm.arrays import binary_array, to_byte_buffer
from tallyhouse.llm.frames import struct_array
from tallyhouse.llm.multi_index import Codebooks, MultiIndex, ScoreWindow
from tallyhouse.operators.frames import create_literal_df, union_by_name
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.runtime import materialise_as_parquet

POSITIVES = NEGATIVES = 5
LOWEST_PERCENT, HIGHEST_PERCENT = 80, 100
QUANTIZATION_SCALE = 256
NUM_CENTROIDS = 16
SAMPLE_ROWS = 4096
SHARD_COMPONENTS = 1 << 23

_TRIPLE_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_SEARCH_RESULT_COLUMNS = (
    "anchor_id",
    "positive_id",
    "positive_score",
    "vec_id",
    "score",
)
_MAX_SCORE = (1 << 63) - (1 << 20)
# Candidate dtypes for scoring, fastest first, each with the integer limit up to which it is exact.
_MAX_SCORE_BY_DTYPE = {"float32": 1 << 24, "float64": 1 << 53, "int64": _MAX_SCORE}


@dataclass(frozen=True)
class _VectorFormat:
    """The quantisation scale, padded dimension, and storage and scoring dtypes of the vectors."""

    scale: float
    dimensions: int
    stored_as: np.dtype
    scored_as: np.dtype

    def quantise(self, embeddings: pa.Array) -> np.ndarray:
        vectors = np.zeros((len(embeddings), self.dimensions), self.stored_as)
        mask = (
            np.arange(self.dimensions)
            < pc.list_value_length(embeddings).to_numpy()[:, None]
        )
        vectors[mask] = np.floor(
            self.scale * embeddings.flatten().to_numpy().astype(np.float64)
        )
        return vectors

    def unpack(self, packed: pa.Array) -> np.ndarray:
        return (
            to_byte_buffer(packed)[0]
            .view(self.stored_as)
            .reshape(-1, self.dimensions)
            .astype(self.scored_as)
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
    scale: float = QUANTIZATION_SCALE,
    centroids: int = NUM_CENTROIDS,
    sample_rows: int = SAMPLE_ROWS,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Build training triples from `vec_id`, `embedding` and `label` for the rows matching `is_anchor`.

    Each component x is quantised to floor(`scale` * x), and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives are the
    top-ranked other rows with the same label. A positive's negatives are the top-ranked rows with a different
    label that score between `lowest_percent` and `highest_percent` of its score, so a positive that scores
    below zero has none.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.
    Other columns are ignored. Rows with a null id, label or vector, or with a null or non-finite component,
    are filtered out. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id,
    keeping one with the smallest label. Empty input yields no triples. Raises `ValueError` if scores could
    overflow 64 bits.

    The codebooks have `centroids` centroids each and are fitted on at most `sample_rows` rows. Neither these
    settings nor `shard_components`, the index size per task, affect the result.
    """
    # x * 0 equals 0 only for finite x, so this rejects null, infinite and NaN components.
    is_finite = forall("embedding", lambda component: (component * 0).eqNullSafe(0))
    valid_df = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite
    ).select(
        *alias_columns(
            vec_id=col("vec_id").cast("long"),
            label="label",
            embedding="embedding",
            is_anchor=is_anchor,
        )
    )
    num_rows, space = _infer_vector_format(valid_df, scale)
    if not (num_rows and positives and negatives):
        return create_literal_df(valid_df.sparkSession, [], _TRIPLE_SCHEMA)
    sample = (
        valid_df.orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    codebooks = Codebooks.fit(space.quantise(sample), centroids)
    index = materialise_as_parquet(
        _build_index(valid_df, space, codebooks), "multi-index"
    )
    num_shards = max(
        ceil(num_rows * space.dimensions / shard_components),
        valid_df.sparkSession.sparkContext.defaultParallelism,
    )
    search = partial(
        _search_top_k, index=index, shards=num_shards, space=space, codebooks=codebooks
    )

    anchors = index.filter("is_anchor").select("vec_id", "label", "vector")
    unbounded_window = _make_score_window(
        lit(0), lit(0), lit(-_MAX_SCORE), lit(_MAX_SCORE)
    )
    positives_df = search(
        anchors.withColumn("windows", array(unbounded_window)),
        same_label=True,
        count=positives,
    )

    one_percent = col("score").cast("decimal(20, 0)") / 100
    low = F.ceil(lowest_percent * one_percent)
    high = floor(highest_percent * one_percent)
    windows_df = (
        positives_df.filter(low <= high)
        .groupBy("anchor_id")
        .agg(
            collect_list(
                _make_score_window(col("vec_id"), col("score"), low, high)
            ).alias("windows")
        )
        .withColumnRenamed("anchor_id", "vec_id")
    )
    return search(
        anchors.join(windows_df, "vec_id"), same_label=False, count=negatives
    ).selectExpr(
        *("anchor_id", "positive_id", "list_order AS rank"),
        *("vec_id AS negative_id", "positive_score", "score AS negative_score"),
    )


def _infer_vector_format(df: DataFrame, scale: float) -> tuple[int, _VectorFormat]:
    """Return the row count and a format with the smallest dtypes that hold every component and partial sum exactly."""
    magnitudes = transform(
        "embedding", lambda component: F.abs(component.cast("double") * scale) + 1
    )
    squared_norm = aggregate("magnitudes", lit(0.0), lambda acc, x: acc + x * x)
    max_exprs = (
        F.max(size("magnitudes")),
        F.max(array_max("magnitudes")),
        F.max(squared_norm),
    )
    stats_df = df.select(magnitudes.alias("magnitudes")).select(
        F.count("*"), *map(zeroifnull, max_exprs)
    )
    num_rows, dimensions, max_magnitude, max_score = stats_df.first()
    if not (
        exact_dtypes := [
            name for name, limit in _MAX_SCORE_BY_DTYPE.items() if max_score <= limit
        ]
    ):
        raise ValueError(
            f"At scale {scale}, scores reach {max_score:.3g}; choose a smaller one"
        )
    return num_rows, _VectorFormat(
        scale,
        max(dimensions, 1),
        np.min_scalar_type(-1 - ceil(max_magnitude)),
        np.dtype(exact_dtypes[0]),
    )


def _build_index(
    df: DataFrame, space: _VectorFormat, codebooks: Codebooks
) -> DataFrame:
    """Return one row per id, with its packed `vector` and its index `cell`."""

    def encode(embeddings: pa.Array) -> pa.Array:
        vectors = space.quantise(embeddings)
        packed = binary_array(
            vectors.ravel(), space.dimensions * np.arange(len(vectors) + 1)
        )
        return struct_array(vector=packed, cell=codebooks.cells(vectors))

    encoded_df = df.withColumn(
        "encoded", arrow_udf(encode, "vector binary, cell bigint")("embedding")
    )
    entry = F.min(struct("label", "encoded.vector", "encoded.cell", "is_anchor")).alias(
        "entry"
    )
    return encoded_df.groupBy("vec_id").agg(entry).select("vec_id", "entry.*")


def _make_score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "low": low,
        "high": high,
    }
    return make_struct(**{name: value.cast("long") for name, value in fields.items()})


def _search_top_k(
    anchors: DataFrame,
    same_label: bool,
    count: int,
    index: DataFrame,
    shards: int,
    space: _VectorFormat,
    codebooks: Codebooks,
) -> DataFrame:
    """Return the top `count` rows in each of the anchors' `windows`. A task holds one shard and one batch of anchors."""
    sharded_index_df = index.drop("is_anchor").withColumn(
        "shard", pmod(F.hash("vec_id"), lit(shards))
    )
    replicated_anchors_df = anchors.withColumn(
        "shard", explode(sequence(lit(0), lit(shards - 1)))
    )
    candidates_df = (
        union_by_name([sharded_index_df, replicated_anchors_df])
        .withColumn("step", 2 * col("shard") + isnull("cell").cast("int"))
        .repartitionById(shards, "shard")
        .sortWithinPartitions("step", "cell")
        .mapInArrow(
            partial(
                _search_shards,
                same_label=same_label,
                count=count,
                space=space,
                codebooks=codebooks,
            ),
            ", ".join(f"{name} bigint" for name in _SEARCH_RESULT_COLUMNS),
        )
    )
    return top_n_per_group(
        candidates_df, ["anchor_id", "positive_id"], [desc("score"), "vec_id"], count
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    same_label: bool,
    count: int,
    space: _VectorFormat,
    codebooks: Codebooks,
) -> Iterator[pa.RecordBatch]:
    """Load each shard from the rows of an even `step`, then query it with the anchors in the following step."""
    shard, shard_step = None, None
    for step, group in groupby(_split_by_step(batches), itemgetter(0)):
        if step % 2 == 0:
            shard, shard_step = (
                _Shard(
                    pa.concat_batches([batch for _, batch in group]), space, codebooks
                ),
                step,
            )
        elif shard_step == step - 1:
            yield from (
                shard.answer(anchors, same_label, count) for _, anchors in group
            )


def _split_by_step(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        steps = batch["step"].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(steps, prepend=-1, append=-1))
        ):
            yield steps[start], batch[start:end]


class _Shard:
    def __init__(
        self, batch: pa.RecordBatch, space: _VectorFormat, codebooks: Codebooks
    ):
        ids = batch["vec_id"].to_numpy()
        cells = batch["cell"].to_numpy()
        labels = batch["label"].dictionary_encode()
        self.space = space
        self.index = MultiIndex(codebooks, ids, space.unpack(batch["vector"]), cells)
        self.known_labels = labels.dictionary
        self.labels = labels.indices.to_numpy()

    def answer(
        self, anchors: pa.RecordBatch, same_label: bool, count: int
    ) -> pa.RecordBatch:
        ids = anchors["vec_id"].to_pylist()
        specs_per_anchor = anchors["windows"].to_pylist()
        labels = (
            pc.index_in(anchors["label"], self.known_labels).fill_null(-1).to_pylist()
        )
        results = [np.empty((len(_SEARCH_RESULT_COLUMNS), 0), np.int64)]
        for anchor_id, label, vector, specs in zip(
            ids,
            labels,
            self.space.unpack(anchors["vector"]),
            specs_per_anchor,
            strict=True,
        ):
            windows = [ScoreWindow(spec["low"], spec["high"], count) for spec in specs]
            self.index.search(
                vector, windows, partial(self._eligible, anchor_id, label, same_label)
            )
            results += [
                np.broadcast_arrays(
                    anchor_id,
                    spec["positive_id"],
                    spec["positive_score"],
                    window.ids,
                    window.scores,
                )
                for spec, window in zip(specs, windows, strict=True)
            ]
        return pa.record_batch(
            list(np.concatenate(results, axis=1)), _SEARCH_RESULT_COLUMNS
        )

    def _eligible(
        self, anchor_id: int, label: int, same_label: bool, positions: np.ndarray
    ) -> np.ndarray:
        return ((self.labels[positions] == label) == same_label) & (
            self.index.ids[positions] != anchor_id
        )
