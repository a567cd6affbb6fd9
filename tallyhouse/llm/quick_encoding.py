"""Produce the same token ids as `bpe.StreamingEncoder` in less CPU time by using tiktoken for typical texts.

tiktoken is slow or fails on very long pre-tokenized pieces, so texts that may contain one fall back to the
streaming encoder.
"""

import sys
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tallyhouse.llm.arrays import binary_array, lengths_to_bounds, to_byte_buffer
from tallyhouse.llm.bpe import TOKEN_ID_DTYPE, StreamingEncoder, Vocabulary

_MAX_PIECE_LENGTH = 4096
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAYBE_WHITESPACE_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Matches a regex character class, including any nested classes.
_CHARACTER_CLASS_PATTERN = regex.compile(r"\[(?:[^][]|(?R))*]")


class FastEncoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pattern = (
            _expand_character_classes(vocabulary.piece_pattern)
            if _is_tiktoken_compatible(vocabulary)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into a binary value."""
        if self._pattern is None:
            return self._streaming.encode(texts)
        ids = []
        fallback_indices = _find_long_piece_candidates(texts)
        for index, text_bytes in enumerate(
            texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ):
            if index in fallback_indices:
                ids.append(
                    to_byte_buffer(self._streaming.encode(texts[index : index + 1]))[
                        0
                    ].view(TOKEN_ID_DTYPE)
                )
            else:
                ids.append(
                    self._compiled.encode_to_numpy(
                        text_bytes.decode(errors="replace"), allowed_special="all"
                    )
                )
        return binary_array(
            np.concatenate(ids, dtype=TOKEN_ID_DTYPE),
            lengths_to_bounds(list(map(len, ids))),
        )

    @cached_property
    def _streaming(self) -> StreamingEncoder:
        return StreamingEncoder(self._vocabulary)

    @cached_property
    def _compiled(self) -> tiktoken.Encoding:
        special_ids = self._vocabulary.special_ids
        tokens = self._vocabulary.tokens.to_pylist()
        ranks = {
            tokens[token_id]: token_id
            for token_id in (*self._vocabulary.byte_ids, *_products(self._vocabulary))
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=self._pattern,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )


def _products(vocabulary: Vocabulary) -> list[int]:
    return [merged_id for _, merged_id in vocabulary.merges.values()]


def _is_tiktoken_compatible(vocabulary: Vocabulary) -> bool:
    """Check that merged token ids increase with merge rank and that each merged token encodes to itself.

    tiktoken has no merge list, but it reproduces the vocabulary's merges when both conditions hold.
    """
    merged_ids = np.array(_products(vocabulary), np.int64)
    encoded = StreamingEncoder(vocabulary).ids_of(
        vocabulary.tokens.take(merged_ids).to_pylist()
    )
    return bool(np.all(np.diff(merged_ids) > 0)) and np.array_equal(
        to_byte_buffer(encoded)[0].view(TOKEN_ID_DTYPE), merged_ids
    )


def _expand_character_classes(pattern: str) -> str:
    """Rewrite character classes as code point ranges, so the pattern doesn't depend on a regex engine's Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )

    def expand_class(class_match: regex.Match) -> str:
        runs = regex.findall(f"{class_match[0]}+", all_chars, regex.V1)
        return (
            "["
            + "".join(rf"\x{{{ord(run[0]):x}}}-\x{{{ord(run[-1]):x}}}" for run in runs)
            + "]"
        )

    return _CHARACTER_CLASS_PATTERN.sub(expand_class, pattern)


def _find_long_piece_candidates(texts: pa.Array) -> set[int]:
    """Return the indices of texts that may contain a piece longer than `_MAX_PIECE_LENGTH` bytes.

    A space that is not followed by whitespace always starts a new piece.
    """
    data, bounds = to_byte_buffer(texts)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    starts = np.sort(
        np.concatenate(
            [bounds, space_offsets[~_MAYBE_WHITESPACE_BYTE[data[space_offsets + 1]]]]
        ),
        kind="stable",
    )
    return set(
        (
            np.searchsorted(
                bounds, starts[:-1][np.diff(starts) > _MAX_PIECE_LENGTH], "right"
            )
            - 1
        ).tolist()
    )
