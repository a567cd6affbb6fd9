"""Hamming-distance self-join of 64-bit fingerprints, using a hierarchical index in Gray code order.

Fingerprints that are close in Gray order share their leading bits. Each index node covers a contiguous
range of fingerprints and stores their common bits as a `pattern` and a `mask`. Masks gain bits with
depth, so the number of differing bits between two nodes never decreases; once it exceeds the maximum
distance, all pairs in the two subtrees are pruned.

The upper levels are DataFrames traversed with joins. Below them are pages whose size is bounded
regardless of data skew, and a task traverses the subtrees of each page pair assigned to it.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.arrow import iter_rows, rebatch
from tallyhouse.llm.arrays import binary_array
from tallyhouse.operators.components import union_edges
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.runtime import materialise

PAGE_SIZE = 1 << 14

_FAN_OUT = 16
_MAX_PAGES_IN_MEMORY = 64
_MAX_PAIRS_IN_MEMORY = 1 << 15
_GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)


class _TreeNodes(NamedTuple):
    """Array-backed binary trees over sorted fingerprints. A leaf's children are its own index and -1."""

    first: np.ndarray
    children: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have one column of distinct, non-null longs. Each page pair emits at most one edge per
    fingerprint, to its union-find root, so a dense cluster is never expanded into all its pairs.
    """
    pages = materialise(_build_pages(fingerprints, page_size))
    pairs = _find_candidate_page_pairs(pages.drop("ranks"), max_distance)
    for side in ("one", "other"):
        pairs = pairs.join(
            pages.select(col("page").alias(side), col("ranks").alias(f"{side}_ranks")),
            side,
        )
    find_edges = partial(_find_page_edges, max_distance=max_distance)
    return pairs.select("one_ranks", "other_ranks").mapInArrow(
        find_edges, "one bigint, other bigint"
    )


def _build_pages(fingerprints: DataFrame, page_size: int) -> DataFrame:
    """Build pages of sorted Gray `ranks`, with the first rank as `page` and the common bits as `mask` and `pattern`."""
    ranks = fingerprints.toDF("rank")
    for shift in _GRAY_SHIFTS:
        ranks = ranks.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    unsigned_order = [col("rank") < 0, "rank"]
    sorted_ranks = ranks.repartitionByRange(*unsigned_order).sortWithinPartitions(
        *unsigned_order
    )
    split_pages = partial(_split_into_pages, page_size=page_size)
    return sorted_ranks.mapInArrow(
        split_pages, "page bigint, mask bigint, pattern bigint, ranks binary"
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs (`one` <= `other` in Gray order) that the upper index levels cannot prune."""
    numbered = with_row_numbers(
        pages.withColumn("index", lit(0)), ["index"], [col("page") < 0, "page"]
    )
    levels = [
        materialise(
            numbered.selectExpr(
                "page AS node", "mask", "pattern", _parent("list_order - 1")
            )
        )
    ]
    page_count = levels[0].count()
    while _FAN_OUT ** len(levels) < page_count:
        by_parent = levels[-1].groupBy(col("parent").alias("node"))
        parent_nodes = by_parent.agg(
            expr("bit_and(mask) & ~(bit_or(pattern) ^ bit_and(pattern)) AS mask"),
            expr("bit_and(pattern) AS pattern"),
        )
        levels.append(materialise(parent_nodes.selectExpr("*", _parent("node"))))

    pairs = pages.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    for nodes in reversed(levels):
        pairs = pairs.toDF("one_parent", "other_parent")
        for side in ("one", "other"):
            pairs = pairs.join(
                nodes.toDF(side, f"{side}_mask", f"{side}_pattern", f"{side}_parent"),
                f"{side}_parent",
            )
        min_distance = expr(
            "bit_count((one_pattern ^ other_pattern) & one_mask & other_mask)"
        )
        in_order = expr("(one < 0, one) <= (other < 0, other)")
        pairs = pairs.filter(in_order & (min_distance <= max_distance)).select(
            "one", "other"
        )
    return pairs


def _parent(index_sql: str) -> str:
    return f"({index_sql}) DIV {_FAN_OUT} AS parent"


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch(batches, page_size * _MAX_PAGES_IN_MEMORY):
        ranks = table["rank"].to_numpy().view(np.uint64)
        bounds = np.array([0, len(ranks)])
        while (is_oversized := np.diff(bounds) > page_size).any():
            bounds = np.union1d(
                bounds,
                _split(ranks, bounds[:-1][is_oversized], bounds[1:][is_oversized]),
            )
        fingerprints, starts = _gray_ranks_to_fingerprints(ranks), bounds[:-1]
        pattern = np.bitwise_and.reduceat(fingerprints, starts)
        mask = ~(np.bitwise_or.reduceat(fingerprints, starts) ^ pattern)
        columns = [values.view(np.int64) for values in (ranks[starts], mask, pattern)]
        yield pa.record_batch(
            [*columns, binary_array(ranks, bounds)],
            ["page", "mask", "pattern", "ranks"],
        )


def _gray_ranks_to_fingerprints(ranks: np.ndarray) -> np.ndarray:
    return ranks ^ (ranks >> np.uint64(1))


def _split(ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the index where each range's highest differing bit flips, so each half has a longer common prefix."""
    low_bits_mask = (ranks[starts] ^ ranks[ends - 1]) >> np.uint64(1)
    for shift in _GRAY_SHIFTS:
        low_bits_mask |= low_bits_mask >> np.uint64(shift)
    return np.searchsorted(ranks, ranks[ends - 1] & ~low_bits_mask)


def _find_page_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for pair in iter_rows(batches):
        pages = [np.frombuffer(page, np.uint64) for page in dict.fromkeys(pair)]
        ranks = np.concatenate(pages)
        nodes = _build_subtrees(ranks, np.cumsum([0, *map(len, pages)]))
        roots = indices = np.arange(len(ranks))
        for edges in _find_near_leaf_pairs(nodes, 0, len(pages) - 1, max_distance):
            roots = union_edges(roots, edges)
        fingerprints = _gray_ranks_to_fingerprints(ranks).view(np.int64)
        is_non_root = roots != indices
        yield pa.record_batch(
            [fingerprints[roots[is_non_root]], fingerprints[is_non_root]],
            ["one", "other"],
        )


def _build_subtrees(ranks: np.ndarray, bounds: np.ndarray) -> _TreeNodes:
    """Build a binary tree over each range of `ranks`. Nodes are stored in level order, starting with the roots."""
    starts, ends = bounds[:-1], bounds[1:]
    levels, node_count = [], 0
    while len(starts):
        internal_idx = np.flatnonzero(ends - starts > 1)
        children = np.stack(
            [node_count + np.arange(len(starts)), np.full(len(starts), -1)]
        )
        children[:, internal_idx] = (
            node_count + len(starts) + np.arange(2 * len(internal_idx)).reshape(2, -1)
        )
        levels.append((starts, children, node_count + internal_idx))
        node_count += len(starts)
        split_points = _split(ranks, starts[internal_idx], ends[internal_idx])
        starts = np.concatenate([starts[internal_idx], split_points])
        ends = np.concatenate([split_points, ends[internal_idx]])

    starts_by_level, children_by_level, internal_by_level = zip(*levels, strict=True)
    first = np.concatenate(starts_by_level)
    children = np.concatenate(children_by_level, axis=1)
    pattern = _gray_ranks_to_fingerprints(ranks)[first]
    mask = ~np.zeros(node_count, np.uint64)
    for internal_idx in reversed(internal_by_level):
        left, right = children[:, internal_idx]
        mask[internal_idx] = (
            mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
        )
    return _TreeNodes(first, children, mask, pattern)


def _find_near_leaf_pairs(
    nodes: _TreeNodes, left_root: int, right_root: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of fingerprints within `max_distance` bits, traversing depth first to limit memory use."""
    is_leaf = nodes.children[1] < 0
    stack = [np.array([[left_root], [right_root]])]
    while stack:
        parents = stack.pop()
        left = np.repeat(nodes.children[:, parents[0]], 2, axis=0).ravel()
        right = np.tile(nodes.children[:, parents[1]].ravel(), 2)
        differing_bits = (
            (nodes.pattern[left] ^ nodes.pattern[right])
            & nodes.mask[left]
            & nodes.mask[right]
        )
        candidate_idx = np.flatnonzero(
            (np.bitwise_count(differing_bits) <= max_distance)
            & (left >= 0)
            & (right >= 0)
        )
        pairs = np.stack([left[candidate_idx], right[candidate_idx]])
        starts = nodes.first[pairs]
        in_order = starts[0] <= starts[1]
        both_leaves = is_leaf[pairs].all(axis=0)
        if (matches := starts[:, both_leaves & (starts[0] < starts[1])]).size:
            yield matches
        to_expand = pairs[:, in_order & ~both_leaves]
        stack += [
            to_expand[:, offset : offset + _MAX_PAIRS_IN_MEMORY]
            for offset in range(0, to_expand.shape[1], _MAX_PAIRS_IN_MEMORY)
        ]
