"""Vectorised tokenisation of a batch of texts into words and character n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    mix_hash,
    to_byte_buffer,
    segment_sums,
)

# Word separator bytes.
WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

_SPACE = ord(" ")
# Batch size for hashing, which needs about 100 bytes of memory per character.
_WORDS_AT_ONCE = 1 << 12


class TokenizedWords(NamedTuple):
    """The words of a batch of texts, with ASCII letters lowercased and one space after each word."""

    spaced: np.ndarray
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = binary_array(self.spaced, self.word_bounds).dictionary_encode()
        return pc.binary_slice(
            encoded.dictionary, 0, -1
        ), encoded.indices.to_numpy().astype(np.intp)


class SubwordHashes(NamedTuple):
    """Case-insensitive hashes of whole words and of their character n-grams."""

    whole: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedWords:
    """Split texts into words on the given separator bytes. A null text has no words.

    In the result, `word_bounds` are byte offsets into `spaced`, and `text_bounds` are word indices.
    """
    data, bounds = to_byte_buffer(_append_space(texts))
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    is_word_end = np.roll(in_word, 1) & ~in_word
    word_bytes = data[in_word | is_word_end]
    word_bounds = np.concatenate([[0], np.flatnonzero(word_bytes == _SPACE) + 1])
    return TokenizedWords(
        word_bytes, word_bounds, np.searchsorted(np.flatnonzero(is_word_end), bounds)
    )


def hash_subwords(words: pa.Array, sizes: Sequence[int]) -> SubwordHashes:
    """Hash each word and its character n-grams of the given sizes. N-grams include a padding space on each side of the word."""
    batch_results = [
        _hash_subword_batch(words[i : i + _WORDS_AT_ONCE], sizes)
        for i in range(0, max(len(words), 1), _WORDS_AT_ONCE)
    ]
    word_hashes, ngram_hashes, ngram_counts = map(
        np.concatenate, zip(*batch_results, strict=True)
    )
    return SubwordHashes(word_hashes, ngram_hashes, lengths_to_bounds(ngram_counts))


def _hash_subword_batch(
    words: pa.Array, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text = (
        " "
        + to_byte_buffer(_append_space(words))[0]
        .tobytes()
        .decode(errors="replace")
        .lower()
    )
    positions = np.arange(len(text) - 1)
    code_points = np.frombuffer(
        (text + "\0" * max(sizes)).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    space_positions = np.flatnonzero(code_points == _SPACE)
    remaining_chars = (
        np.repeat(space_positions[1:], np.diff(space_positions)) - positions + 1
    )

    ngram_hashes = np.empty((len(positions), len(sizes)), np.uint64)
    hash_state = 1
    for size in range(1, max(sizes) + 1):
        hash_state = mix_hash(hash_state, code_points[size - 1 :][: len(positions)])
        if size in sizes:
            ngram_hashes[:, sizes.index(size)] = hash_state
    valid_mask = remaining_chars[:, None] >= np.array(sizes)
    ngram_counts = sum(
        np.maximum(np.diff(space_positions) + 1 - max(size - 1, 1), 0) for size in sizes
    )
    word_hashes = segment_sums(
        mix_hash(
            mix_hash(1, remaining_chars.astype(np.uint64)),
            code_points[: len(positions)],
        ),
        space_positions,
    )
    return word_hashes, ngram_hashes[valid_mask], ngram_counts


def _append_space(values: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        values.cast(pa.binary()).fill_null(b""), b"", b" "
    )
