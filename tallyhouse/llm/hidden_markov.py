"""A hidden Markov model over integer symbols, trained by Baum-Welch with counts summed across partitions.

Sequences of similar length are batched and processed one time step at a time. A long sequence that would
leave its batch nearly empty is split into segments that are processed in parallel. Each segment's transfer
matrix is computed first to get the exact forward and backward messages at the boundaries, so neither
likelihoods nor expected counts depend on the split points. This costs a matrix-matrix product per symbol,
where forward-backward needs only a vector-matrix product, so sequences are split only when it saves time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.columns import sum_columns
from tallyhouse.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
)
from tallyhouse.llm.frames import iter_text_blocks
from tallyhouse.llm.memory import release_freed_memory

SEGMENT_SYMBOLS = 1024

_SYMBOLS_AT_ONCE = 1 << 19
# Sequences are grouped by length within blocks of this many packed symbols.
_SYMBOLS_PER_GROUP = 1 << 23
_SYMBOLS_PER_SUM = 1 << 16
# The state distributions of this many symbols fit in the CPU cache, which makes transposing them fast.
_SYMBOLS_PER_CACHE_BLOCK = 1 << 9
# The fixed overhead of a time step is roughly the cost of computing transfer matrices for this many symbols.
_STEP_COST = 16
# Start with sticky states, so early passes separate groups of co-occurring symbols, such as languages.
_INITIAL_SELF_TRANSITION_PROB = 0.9
# Each state's emissions are smoothed with this many pseudo-counts per symbol, spread by the background distribution.
_SMOOTHING = 0.05


class _SegmentBatch(NamedTuple):
    """A batch of segments sorted by descending length, with `symbols` in time-major order.

    `entering` is the forward message: the state distribution at a segment's first symbol, given all earlier
    symbols. `ahead` is the backward message: it is proportional to the probability of all symbols after the
    segment, given the next state.
    """

    symbols: np.ndarray
    steps: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    entering: np.ndarray
    ahead: np.ndarray


class HiddenMarkovModel(NamedTuple):
    """Strictly positive probabilities `start[state]`, `transitions[state, next state]` and `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(
        self, symbols: np.ndarray, bounds: np.ndarray, segment_size: int | None = None
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        totals = np.zeros(len(bounds) - 1)
        for part in self._segments(symbols, bounds, segment_size):
            segment_totals = np.zeros(len(part.lengths))
            for _, _, scale in self._forward(part.symbols, part.steps, part.entering):
                segment_totals[: len(scale)] += np.log10(scale)
            totals += np.bincount(part.sequence, segment_totals, len(totals))
        return totals

    def expected_counts(
        self, symbols: np.ndarray, bounds: np.ndarray, segment_size: int | None = None
    ) -> np.ndarray:
        """Return the expected start, transition and emission counts, stacked as the rows of one matrix."""
        return sum(map(self._count, self._segments(symbols, bounds, segment_size)))

    def _count(self, part: _SegmentBatch) -> np.ndarray:
        symbols, steps = part.symbols, part.steps.tolist()
        posterior = np.empty((len(symbols), len(self.start)), self.start.dtype)
        for step, belief, _ in self._forward(symbols, part.steps, part.entering):
            posterior[step] = belief

        last_positions = part.steps[part.lengths - 1] + np.arange(len(part.lengths))
        final_alpha = posterior[last_positions]
        final_beta = part.ahead @ self.transitions.T
        final_alpha /= (final_alpha * final_beta).sum(axis=1, keepdims=True)
        posterior[last_positions] = final_alpha * final_beta
        transition_sums = (
            final_alpha[~part.is_last].T @ part.ahead[~part.is_last]
        ).astype(np.float64)
        for step_start, next_start, next_end in zip(
            steps[-3::-1], steps[-2::-1], steps[::-1], strict=False
        ):
            belief = posterior[step_start : step_start + next_end - next_start]
            posterior_ratio = posterior[next_start:next_end] / belief.dot(
                self.transitions
            )
            transition_sums += belief.T.dot(posterior_ratio)
            belief *= posterior_ratio.dot(self.transitions.T)
        start_counts = posterior[: steps[1]][part.is_first].sum(axis=0)
        return np.vstack(
            [
                start_counts,
                transition_sums * self.transitions,
                _sum_by_symbol(symbols, posterior, len(self.emissions)),
            ]
        )

    def _segments(
        self, symbols: np.ndarray, bounds: np.ndarray, size: int | None
    ) -> Iterator[_SegmentBatch]:
        """Yield the segments of non-empty sequences, in batches whose state distributions fit in memory.

        Sequences longer than `size` are split. If `size` is None, splits are chosen to minimise run time.
        """
        sizes = (
            _choose_segment_sizes(np.diff(bounds))
            if size is None
            else np.full(len(bounds) - 1, size)
        )
        counts = -(-np.diff(bounds) // sizes)
        sequence_ids = bounds_to_segment_ids(lengths_to_bounds(counts))
        segment_index = concat_ranges(np.zeros_like(counts), counts)
        starts = bounds[sequence_ids] + sizes[sequence_ids] * segment_index
        lengths = np.minimum(bounds[sequence_ids + 1] - starts, sizes[sequence_ids])
        is_first = segment_index == 0
        is_last = segment_index == counts[sequence_ids] - 1
        longest_first = np.argsort(-lengths, kind="stable")

        forward_messages = np.tile(self.start, (len(starts), 1))
        backward_messages = np.ones_like(forward_messages)
        transfers = {}
        for batch in _split_into_batches(
            longest_first[~(is_first & is_last)[longest_first]], lengths
        ):
            transfers.update(
                zip(
                    batch,
                    self._transfers(
                        *_to_time_major(symbols, starts[batch], lengths[batch])
                    ),
                    strict=True,
                )
            )
        for i in np.flatnonzero(~is_last):
            forward_messages[i + 1] = _normalise(forward_messages[i] @ transfers[i])
        for j in np.flatnonzero(~is_first)[::-1]:
            backward_messages[j - 1] = _normalise(transfers[j] @ backward_messages[j])

        for batch in _split_into_batches(longest_first, lengths):
            fields = (
                values[batch]
                for values in (
                    lengths,
                    sequence_ids,
                    is_first,
                    is_last,
                    forward_messages,
                    backward_messages,
                )
            )
            yield _SegmentBatch(
                *_to_time_major(symbols, starts[batch], lengths[batch]), *fields
            )

    def _transfers(self, symbols: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Return each segment's transfer matrix: P(segment, next state | start state), up to a constant factor."""
        num_states = len(self.start)
        products = np.tile(np.eye(num_states, dtype=self.start.dtype), (steps[1], 1, 1))
        for start, end in pairwise(steps.tolist()):
            active = products[: end - start]
            emission_probs = self.emissions.take(symbols[start:end], axis=0)
            emission_probs /= np.vecdot(active[:, 0], emission_probs)[:, None]
            np.dot(
                (active * emission_probs[:, None]).reshape(-1, num_states),
                self.transitions,
                active.reshape(-1, num_states),
            )
        return products

    def _forward(
        self, symbols: np.ndarray, steps: np.ndarray, predicted: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each time step's slice, normalised state distributions and scaling factors (the symbols' probabilities)."""
        ones = np.ones_like(self.start)
        for start, end in pairwise(steps.tolist()):
            belief = self.emissions.take(symbols[start:end], axis=0)
            belief *= predicted[: end - start]
            scale = belief.dot(ones)
            belief /= scale[:, None]
            yield slice(start, end), belief, scale
            predicted = belief.dot(self.transitions)


def symbol_dtype(count: int) -> np.dtype:
    """Return the dtype used to pack sequences over a vocabulary of `count` symbols."""
    return np.dtype("<u2" if count <= 1 << 16 else "<u4")


def fit_baum_welch(
    sequences: DataFrame, background: np.ndarray, states: int, passes: int, seed: int
) -> HiddenMarkovModel:
    """Fit a model to the packed, non-empty sequences in the `symbols` column. `background` is each symbol's probability.

    In each pass, every task sums the expected counts of its sequences and Spark aggregates the partial sums.
    Only the totals, which are the size of the model, are collected to the driver.
    """
    emissions = background[:, None] * np.random.default_rng(seed).lognormal(
        size=(len(background), states)
    )
    model = HiddenMarkovModel(
        np.full(states, 1 / states),
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states,
        emissions / emissions.sum(axis=0),
    )
    columns = [f"state_{state}" for state in range(states)]
    schema = ", ".join(["row bigint", *(f"{name} float" for name in columns)])
    for _ in range(passes):
        float32_model = HiddenMarkovModel(
            *(probs.astype(np.float32) for probs in model)
        )
        partial_counts_df = sequences.mapInArrow(
            partial(_compute_expected_counts, model=float32_model, columns=columns),
            schema,
        )
        totals = partial_counts_df.groupBy("row").agg(*sum_columns(columns)).toArrow()
        counts = np.zeros((1 + states + len(background), states))
        counts[totals["row"].to_numpy()] = np.column_stack(
            [totals[name] for name in columns]
        )
        model = _maximisation_step(counts, background)
    return model


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((1 + len(columns) + len(model.emissions), len(columns)))
    dtype = symbol_dtype(len(model.emissions))
    for block in iter_text_blocks(
        (batch["symbols"] for batch in batches), _SYMBOLS_PER_GROUP * dtype.itemsize
    ):
        packed, bounds = to_byte_buffer(block)
        counts += model.expected_counts(packed.view(dtype), bounds // dtype.itemsize)
    release_freed_memory()
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch(
        [nonzero_rows, *counts[nonzero_rows].T.astype(np.float32, order="C")],
        ["row", *columns],
    )


def _maximisation_step(counts: np.ndarray, background: np.ndarray) -> HiddenMarkovModel:
    transitions, emissions = np.split(counts, [1 + counts.shape[1]])
    transitions = transitions + 0.5
    emissions = emissions + _SMOOTHING * len(background) * background[:, None]
    transitions /= transitions.sum(axis=1, keepdims=True)
    return HiddenMarkovModel(
        transitions[0], transitions[1:], emissions / emissions.sum(axis=0)
    )


def _choose_segment_sizes(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's segment size, splitting as many of the longest sequences as minimises the estimated cost."""
    long_lengths = np.sort(lengths[lengths > SEGMENT_SYMBOLS])[::-1]
    max_unsplit_lengths = np.append(long_lengths, SEGMENT_SYMBOLS)
    # Splitting a sequence adds the cost of its transfer matrices but saves its share of a full batch's time steps.
    split_costs = np.append(
        0,
        np.cumsum(
            long_lengths - _STEP_COST * (long_lengths / _SYMBOLS_AT_ONCE) * long_lengths
        ),
    )
    threshold = max_unsplit_lengths[
        np.argmin(split_costs + _STEP_COST * max_unsplit_lengths)
    ]
    return np.where(lengths > threshold, SEGMENT_SYMBOLS, threshold)


def _sum_by_symbol(symbols: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of `weights` by symbol, returning one row for each of the `count` symbols."""
    sums = np.zeros((weights.shape[1], count))
    for offset in range(0, len(symbols), _SYMBOLS_PER_SUM):
        chunk = slice(offset, offset + _SYMBOLS_PER_SUM)
        for state, state_weights in enumerate(_transpose(weights[chunk])):
            sums[state] += np.bincount(symbols[chunk], state_weights, count)
    return sums.T


def _transpose(matrix: np.ndarray) -> np.ndarray:
    transposed = np.empty(matrix.T.shape, matrix.dtype)
    for offset in range(0, len(matrix), _SYMBOLS_PER_CACHE_BLOCK):
        transposed[:, offset : offset + _SYMBOLS_PER_CACHE_BLOCK] = matrix[
            offset : offset + _SYMBOLS_PER_CACHE_BLOCK
        ].T
    return transposed


def _split_into_batches(segments: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(lengths[segments]) // (_SYMBOLS_AT_ONCE * 5 // 4), prepend=-1)
    )
    return np.split(segments, batch_starts)[1:]


def _to_time_major(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols in time-major order and the bounds of each time step. Segments must be sorted longest first."""
    steps = lengths_to_bounds(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    step_ids = bounds_to_segment_ids(steps)
    return (
        symbols[starts[np.arange(len(step_ids)) - steps[step_ids]] + step_ids].astype(
            np.intp
        ),
        steps,
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()
