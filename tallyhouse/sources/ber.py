"""Vectorised parser for batches of ASN.1 BER files, using array operations instead of a per-node loop.

Assumes single-byte tags, definite lengths and signed big-endian integers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NESTED_BIT = 0x20
_CONTEXT_CLASS = 0x80
_LONG_LENGTH = 0x80
# Sentinel index for a missing node. The sentinel has no content, so any read from it is empty.
_ABSENT = -1


class BerBatch:
    """The tag-length-value nodes of a batch of files, indexed so that each node's children are contiguous.

    Methods are vectorised over arrays of node indices. `files` holds the root node of each file.
    Invalid input never raises: a file with a truncated node, or without a required node, is
    flagged in `damaged`.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.files = np.arange(len(starts))
        self._data = data
        self._damaged = np.zeros(len(starts) + 1, bool)
        # Each tree level is a matrix with one column per node and rows for file, parent, tag, start and end.
        level = np.stack(
            [
                self.files,
                np.full_like(starts, _ABSENT),
                np.full_like(starts, _NESTED_BIT),
                starts,
                ends,
            ]
        )
        levels, level_offset = [], 0
        while level.size:
            levels.append(level)
            level, level_offset = (
                self._children_of(level, level_offset),
                level_offset + level.shape[1],
            )
        sentinel = [[_ABSENT], [_ABSENT], [0], [0], [0]]
        self._file, self._parent, self._tag, self._start, self._end = np.hstack(
            [*levels, sentinel]
        )
        self._child_count = np.bincount(
            self._parent[len(starts) : -1], minlength=len(self._tag)
        )
        self._first_child = (
            len(starts) + np.cumsum(self._child_count) - self._child_count
        )

    @classmethod
    def of(cls, contents: pa.Array) -> "BerBatch":
        sizes = pc.binary_length(contents).fill_null(0).to_numpy().astype(np.int64)
        data = b"".join(contents.drop_null().to_pylist())
        return cls(
            np.frombuffer(data, np.uint8), np.cumsum(sizes) - sizes, np.cumsum(sizes)
        )

    @property
    def damaged(self) -> np.ndarray:
        return self._damaged[:-1]

    def embedded(self, nodes: np.ndarray) -> "BerBatch":
        """Parse the contents of primitive nodes as a new batch of BER files."""
        nodes = self._require(nodes, ~self._is_nested(nodes))
        return BerBatch(self._data, self._start[nodes], self._end[nodes])

    def child(self, nodes: np.ndarray, position: int) -> np.ndarray:
        nodes = self._require(nodes, self._child_count[nodes] > position)
        return np.where(nodes == _ABSENT, _ABSENT, self._first_child[nodes] + position)

    def tagged(
        self, nodes: np.ndarray, context_tag: int, optional: bool = False
    ) -> np.ndarray:
        """Return each node's first child with the given context tag."""
        matches = np.flatnonzero(
            self._tag & ~_NESTED_BIT == _CONTEXT_CLASS | context_tag
        )
        parents, first_match_indices = np.unique(
            self._parent[matches], return_index=True
        )
        child_by_parent = np.full_like(self._tag, _ABSENT)
        child_by_parent[parents] = matches[first_match_indices]
        self._require(nodes, (child_by_parent[nodes] != _ABSENT) | optional)
        return child_by_parent[nodes]

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all children of the constructed nodes in order, and the offsets where each node's children start."""
        counts = self._child_count[self._require(nodes, self._is_nested(nodes))]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        return (
            np.repeat(self._first_child[nodes] - offsets[:-1], counts)
            + np.arange(offsets[-1]),
            offsets,
        )

    def ordinals(self, nodes: np.ndarray) -> pa.Array:
        """Number `nodes` from 0 within each file. `nodes` must be in file order."""
        file_indices = self._file[nodes]
        return pa.array(
            np.arange(len(file_indices)) - np.searchsorted(file_indices, file_indices),
            pa.int32(),
        )

    def integers(
        self, nodes: np.ndarray, dtype: type[np.signedinteger] = np.int64
    ) -> pa.Array:
        """Decode primitive nodes of up to eight bytes as integers, with null for missing optional nodes."""
        nodes = self._require(
            nodes,
            ~self._is_nested(nodes) & (self._end[nodes] - self._start[nodes] <= 8),
        )
        sizes = self._end[nodes] - self._start[nodes]
        unused_bits = 64 - 8 * sizes
        values = self._unsigned(self._start[nodes], sizes) << unused_bits >> unused_bits
        self._require(nodes, values.astype(dtype) == values)
        return pa.array(values.astype(dtype), mask=nodes == _ABSENT)

    def _children_of(self, level: np.ndarray, level_offset: int) -> np.ndarray:
        """Parse the children of `level`, whose node indices start at `level_offset`.

        Each iteration reads one child of every parent that still has unread bytes.
        """
        file, _, tag, cursor, limit = level.copy()
        pending = np.flatnonzero((tag & _NESTED_BIT != 0) & (cursor < limit))
        children = [level[:, :0]]
        while len(pending):
            tag_offset = cursor[pending]
            length = self._data.take(tag_offset + 1, mode="clip").astype(np.int64)
            length_size = np.maximum(length - _LONG_LENGTH, 0)
            start = tag_offset + 2 + length_size
            size = np.where(
                length_size > 0, self._unsigned(tag_offset + 2, length_size), length
            )
            is_valid = (
                (length != _LONG_LENGTH)
                & (length_size <= 8)
                & (0 <= size)
                & (size <= limit[pending] - start)
            )
            self._damaged[file[pending[~is_valid]]] = True
            parsed = np.stack(
                [
                    file[pending],
                    level_offset + pending,
                    self._data[tag_offset],
                    start,
                    start + size,
                ]
            )
            children.append(parsed[:, is_valid])
            cursor[pending] = start + size
            pending = pending[is_valid & (cursor[pending] < limit[pending])]
        next_level = np.hstack(children)
        return next_level[:, np.argsort(next_level[1], kind="stable")]

    def _unsigned(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        values = np.zeros(len(starts), np.int64)
        for index in range(min(sizes.max(initial=0), 8)):
            values = np.where(
                index < sizes,
                values << 8 | self._data.take(starts + index, mode="clip"),
                values,
            )
        return values

    def _is_nested(self, nodes: np.ndarray) -> np.ndarray:
        return self._tag[nodes] & _NESTED_BIT != 0

    def _require(self, nodes: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
        """Replace nodes with `_ABSENT` where `is_valid` is false, and flag their files in `damaged`."""
        self._damaged[self._file[nodes[~is_valid]]] = True
        return np.where(is_valid, nodes, _ABSENT)
