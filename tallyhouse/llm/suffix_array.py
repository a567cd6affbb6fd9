"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift smaller than `PERIOD` moves both into the cover sample. Once the
sampled suffixes are ranked, two suffixes that share their first `PERIOD` bytes can be ordered with a
single rank comparison, however long their common prefix is. Suffixes can therefore be sorted one
bucket at a time, with only the sample and one bucket in working memory.
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import sliding_uint64

# Every residue modulo PERIOD is the difference of two elements of DIFFERENCE_COVER.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
SUFFIXES_PER_BUCKET = 1 << 17

_RESIDUES = np.arange(PERIOD)
_IS_SAMPLED_AT_SHIFT = np.isin(
    (_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (_IS_SAMPLED_AT_SHIFT[:, None] & _IS_SAMPLED_AT_SHIFT).argmax(axis=2)
_SAMPLES_BEFORE = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)


def equal_prefix_classes(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a class id for each `length`-byte substring at `starts`. Equal substrings sort adjacently and share an id."""
    sorter = SuffixSorter(text)
    classes = np.zeros(len(text), np.int32)
    prev_suffix = None
    for bucket in sorter.sorted_buckets(starts):
        predecessors = np.concatenate(
            [[bucket[0] if prev_suffix is None else prev_suffix], bucket[:-1]]
        )
        classes[bucket] = classes[predecessors[0]] + np.cumsum(
            sorter.compare_prefixes(bucket, predecessors, length) != 0
        )
        prev_suffix = bucket[-1]
    return classes[starts]


class SuffixSorter:
    """Sorts arbitrary subsets of the suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self._eight_bytes = sliding_uint64(text, padding=3 * PERIOD)
        self._sample_ranks = self._rank_sample(periods=len(text) // PERIOD + 2)

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in consecutive buckets of at most `bucket_size` suffixes."""
        stack = [starts] if len(starts) else []
        while stack:
            starts = stack.pop()
            if len(starts) <= bucket_size:
                yield self._sort(starts)
                continue
            sample = self._sort(starts[:: len(starts) // 64 + 1])
            pivot = sample[len(sample) // 2]
            chunks = np.split(starts, range(bucket_size, len(starts), bucket_size))
            below_pivot = np.concatenate(
                [
                    self._compare(chunk, np.full_like(chunk, pivot)) < 0
                    for chunk in chunks
                ]
            )
            stack += [starts[~below_pivot], starts[below_pivot]]

    def compare_prefixes(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Compare suffixes pairwise by their first `length` bytes, returning -1, 0 or 1. `length` must be at least 8."""
        signs = np.zeros(len(left), np.int8)
        tied = np.arange(len(left))
        for depth in [*range(0, length - 8, 8), length - 8]:
            left_keys = self._key(left[tied] + depth)
            right_keys = self._key(right[tied] + depth)
            signs[tied] = (left_keys > right_keys).view(np.int8) - (
                left_keys < right_keys
            ).view(np.int8)
            tied = tied[left_keys == right_keys]
        return signs

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        signs = self.compare_prefixes(left, right, PERIOD)
        tied = signs == 0
        signs[tied] = self._compare_by_sample(left[tied], right[tied])
        return signs

    def _compare_by_sample(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first `PERIOD` bytes are equal, using the sample ranks."""
        shift = _COMMON_SHIFT[left & (PERIOD - 1), right & (PERIOD - 1)]
        return np.sign(
            self._sample_rank(left + shift) - self._sample_rank(right + shift)
        )

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        return self._sample_ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _SAMPLES_BEFORE[positions & (PERIOD - 1)]
        ]

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then break all remaining ties with a vectorised quicksort on sample ranks."""
        order = self._order_by_period(starts)
        while len(order.tied):
            order.refine(
                self._compare_by_sample(order.items[order.tied], order.middle_items())
                + 1
            )
        return order.items

    def _rank_sample(self, periods: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Steps are multiples of `PERIOD`, so they stay within the sample."""
        order = self._order_by_period(
            (PERIOD * np.arange(periods)[:, None] + DIFFERENCE_COVER).ravel()
        )
        order.items = (
            order.items // PERIOD * len(DIFFERENCE_COVER)
            + _SAMPLES_BEFORE[order.items % PERIOD]
        )
        num_samples = len(order.items)
        step = len(DIFFERENCE_COVER)
        ranks = np.empty(num_samples, np.int32)
        ranks[order.items] = order.rank
        while len(tied := order.tied):
            samples = order.items[tied]
            next_ranks = ranks.take(samples + step, mode="clip") + num_samples
            order.refine(
                np.where(
                    samples + step < num_samples, next_ranks, num_samples - 1 - samples
                )
            )
            ranks[order.items[tied]] = order.rank[tied]
            step *= 2
        return ranks

    def _order_by_period(self, starts: np.ndarray) -> "_PartialOrder":
        order = _PartialOrder(starts)
        order.refine(self._key(starts))
        for depth in range(8, PERIOD, 4):
            order.refine(self._key(order.items[order.tied] + depth) >> np.uint64(32))
        return order

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return self._eight_bytes[positions].byteswap(inplace=True)


class _PartialOrder:
    """Items sorted by the keys applied so far. `tied` holds the unresolved indices, and `rank` each tie group's start index."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self.rank = np.zeros(len(items), np.int64)
        self.tied = np.arange(len(items))

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by `keys`, one per tied item. After the first call, keys must fit in 32 bits."""
        keys = (self.rank[self.tied] << 32).view(np.uint64) | keys.astype(
            np.uint64, copy=False
        )
        sort_idx = np.argsort(keys)
        keys, self.items[self.tied] = keys[sort_idx], self.items[self.tied[sort_idx]]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self.rank[self.tied] = np.maximum.accumulate(self.tied * is_boundary[:-1])
        self.tied = self.tied[~(is_boundary[:-1] & is_boundary[1:])]

    def middle_items(self) -> np.ndarray:
        """Return, for each tied item, the middle item of its tie group."""
        rank = self.rank[self.tied]
        group_sizes = np.diff(np.flatnonzero(rank == self.tied), append=len(rank))
        return self.items[rank + np.repeat(group_sizes // 2, group_sizes)]
