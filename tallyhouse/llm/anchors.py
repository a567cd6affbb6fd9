"""Split text into fragments so that identical windows always get the same key.

A window's anchor is a substring determined only by the window's content (a mod-minimizer). It starts
with the seven-byte seed that has the smallest hash, or ends with that seed if it is in the second half.
Adjacent windows usually share an anchor, in which case they are grouped into one fragment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix_hash,
    concat_ranges,
    find_true_runs,
)

SHORTEST_WINDOW, LONGEST_WINDOW = 8, 1 << 14

_SEED_BYTES = 7
# Sized so that positions within a chunk fit in 16 bits and the chunk's arrays fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_CHUNKS_PER_BATCH = 8


class Fragments(NamedTuple):
    """Runs of consecutive windows, stored as parallel arrays of start position, window count and anchor hash."""

    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Fragments":
        return Fragments(*(values[indexer] for values in self))


def iter_anchored_fragments(
    text: np.ndarray, bounds: np.ndarray, window_size: int
) -> Iterator[Fragments]:
    """Yield fragments covering every `window_size`-byte window that crosses no boundary, about 250k windows per batch."""
    words, is_valid = sliding_uint64(text), np.ones(len(text), bool)
    tail_lengths = np.minimum(np.diff(bounds), window_size - 1)
    is_valid[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    is_valid = is_valid[: max(len(text) - window_size + 1, 0)]
    chunk_starts = range(0, len(is_valid), _WINDOWS_PER_CHUNK)
    for first_chunk in range(0, len(chunk_starts), _CHUNKS_PER_BATCH):
        batch = [
            _split_into_fragments(
                words, start, is_valid[start : start + _WINDOWS_PER_CHUNK], window_size
            )
            for start in chunk_starts[first_chunk:][:_CHUNKS_PER_BATCH]
        ]
        yield Fragments(*map(np.concatenate, zip(*batch, strict=True)))


def hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each start position. `words` is the result of `sliding_uint64` on the text."""
    state = np.uint64(length)
    for offset in [*range(0, length - 8, 8), length - 8]:
        state = mix_hash(state, words[starts + offset])
    return state


def _split_into_fragments(
    words: np.ndarray, offset: int, is_valid: np.ndarray, window_size: int
) -> Fragments:
    half = (window_size - _SEED_BYTES + 1) // 2
    seed_hashes = words[offset : offset + len(is_valid) + 2 * half - 1] * (
        GOLDEN_RATIO_64 << np.uint64(64 - 8 * _SEED_BYTES)
    )
    positions = np.arange(len(seed_hashes), dtype=np.uint16)
    rolling_min = (seed_hashes >> np.uint64(48)).astype(np.uint32) << 16 | positions
    span = 1
    while step := min(span, 2 * half - span):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step

    anchors = rolling_min.astype(np.uint16)
    anchors -= (anchors - positions[: len(anchors)] >= half) * np.uint16(half)
    starts, ends = find_true_runs(
        is_valid, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    )
    keys = hash_substrings(
        words, offset + anchors[starts].astype(np.int64), window_size - half + 1
    )
    return Fragments(offset + starts, ends - starts, keys)
