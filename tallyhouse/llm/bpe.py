"""Streaming byte-level BPE encoding and decoding.

Text is processed one chunk at a time. It is pre-tokenized into special tokens and pieces (words, numbers,
punctuation, whitespace), and the bytes of each piece are merged according to the ranked merge list. A piece
can be arbitrarily long, but later input can only change the tokens within a fixed lookahead of the current
position, which is computed from the merge list. Earlier tokens are stable and are emitted, so the encoder's
memory use does not depend on the text. Stable segments are converted to token ids in fixed-size batches.
"""

import codecs
import heapq
import json
import os
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    bounds_to_segment_ids,
    to_byte_buffer,
)
from tallyhouse.llm.frames import make_text_udf, struct_array, with_struct_fields

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level pre-tokenization regex. {letters} and {numbers} are placeholders for Unicode categories L and N.
_PRETOKENIZE_TEMPLATE = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^\s{letters}{numbers}]+|\s+(?!\S)|\s+"
_MAX_CONTRACTION_LENGTH = 3
_CHUNK_SIZE = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 19
_NO_MERGE_RANK = 1 << 30

Segment = str | bytes


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. `merges` maps a pair of token ids to (merge rank, merged token id)."""

    tokens: pa.Array
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[str, int]
    lookahead: int
    piece_pattern: str

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Self:
        """Load a `tokenizers` JSON file. Defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(path.read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        to_latin1 = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        id_to_bytes = {
            token_id: (
                token.translate(to_latin1).encode("latin-1")
                if not token.strip(alphabet)
                else token.encode()
            )
            for token, token_id in (token_to_id | special_ids).items()
        }
        return cls(
            tokens=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            byte_ids=[token_to_id[char] for char in alphabet],
            merges={
                (token_to_id[left], token_to_id[right]): (
                    rank,
                    token_to_id[left + right],
                )
                for rank, (left, right) in enumerate(pairs)
            },
            special_ids=special_ids,
            lookahead=compute_lookahead(pairs),
            piece_pattern=_build_pretokenize_pattern(),
        )


def encode_texts(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text`, adding `token_ids` (packed little-endian uint32) and `n_tokens`.

    Special tokens in the text are encoded as their ids, but none are inserted. Null or empty text has no tokens.
    """
    encode_udf = make_text_udf(StreamingEncoder(vocabulary).encode, "binary")
    encoded_df = documents_df.withColumn("token_ids", encode_udf("text"))
    return encoded_df.withColumn(
        "n_tokens", expr(f"length(token_ids) DIV {TOKEN_ID_DTYPE.itemsize}")
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded_text`, keeping special tokens.

    Null `token_ids` decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = make_text_udf(
        partial(_decode_block, tokens=vocabulary.tokens), "string"
    )
    return df.withColumn("decoded_text", decode_udf("token_ids"))


def encode_and_decode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in one UDF, so each task needs one Python worker instead of two."""
    encoder = StreamingEncoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        n_tokens = np.diff(to_byte_buffer(ids)[1]) // TOKEN_ID_DTYPE.itemsize
        return struct_array(
            token_ids=ids,
            n_tokens=n_tokens,
            decoded_text=_decode_block(ids, vocabulary.tokens),
        )

    round_trip_udf = make_text_udf(
        round_trip, "token_ids binary, n_tokens bigint, decoded_text string"
    )
    return with_struct_fields(documents_df, round_trip_udf("text"))


def compute_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the maximum number of symbols before a split point whose tokenization can depend on later input.

    A change propagates left only when a merge uses the boundary token as its right operand, and then by
    the length of the left operand. Merges apply in rank order, so the bound is the longest such chain.
    """
    reach: dict[str, int] = defaultdict(int)
    consumed: set[str] = set()
    for left, right in merges:
        if left + right in consumed:
            raise ValueError(
                f"{left + right!r} is merged further before it is made, so no lookahead is known"
            )
        consumed |= {left, right}
        reach[left] = max(reach[left], reach[right] + len(left))
        reach[left + right] = max(reach[left + right], reach[left])
    return max(reach.values(), default=0)


class StreamingEncoder:
    """Incrementally splits text into stable segments and encodes them as token ids.

    A segment is a special token, a whole piece, or one token of an oversized piece. Its tokenization does
    not depend on the surrounding text. After `finish`, the encoder can be reused for the next text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merger = _BatchMerger(vocabulary)
        self._pieces = regex.compile(vocabulary.piece_pattern, regex.V1)
        self._ascii_pieces = re.compile(
            _PRETOKENIZE_TEMPLATE.format(letters="a-zA-Z", numbers="0-9"), re.ASCII
        )
        specials_longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            "|".join(map(re.escape, specials_longest_first)) or "(?!)"
        )
        self._longest_special = max(map(len, specials_longest_first), default=1)
        # Buffered input: text that may start a special token, the tail of a possibly incomplete piece,
        # and the earlier bytes of that piece whose tokens may still change.
        self._unscanned = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes that have not been emitted yet."""
        return len(self._unscanned) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str) -> list[Segment]:
        """Consume `chunk` and return the segments that later input cannot change."""
        return self._scan(chunk, final=False)

    def finish(self, chunk: str = "") -> list[Segment]:
        """Consume the last chunk of a text and flush all remaining segments."""
        return self._scan(chunk, final=True)

    def ids_of(self, segments: Sequence[Segment | None]) -> pa.Array:
        """Return the packed token ids of each segment."""
        dict_encoded = pa.array(segments, pa.binary()).dictionary_encode()
        specials = self._vocabulary.special_ids
        special_ids = binary_array(
            np.array([*specials.values()], TOKEN_ID_DTYPE), np.arange(len(specials) + 1)
        )
        matched_special_ids = special_ids.take(
            pc.index_in(dict_encoded.dictionary, pa.array([*specials], pa.binary()))
        )
        return pc.coalesce(
            matched_special_ids, self._merger.merge(dict_encoded.dictionary)
        ).take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        buffers, bounds = [], [0]
        for segments in batched(
            chain.from_iterable(self._stream(texts)), _SEGMENTS_PER_BATCH
        ):
            ids = self.ids_of(segments)
            packed, offsets = to_byte_buffer(ids)
            bounds.extend(
                sum(map(len, buffers)) + offsets[np.flatnonzero(ids.is_null())]
            )
            buffers.append(packed)
        return binary_array(np.concatenate(buffers), np.array(bounds))

    def _stream(self, texts: pa.Array) -> Iterator[list[Segment | None]]:
        """Yield the segments of each chunk, with a None sentinel after each text."""
        for text_bytes in texts.cast(pa.binary()).fill_null(b"").to_pylist():
            text = text_bytes.decode(errors="replace")
            *starts, last_start = range(0, len(text) + 1, _CHUNK_SIZE)
            yield from (
                self.feed(text[start : start + _CHUNK_SIZE]) for start in starts
            )
            yield self.finish(text[last_start:])
            yield [None]

    def _scan(self, chunk: str, final: bool) -> list[Segment]:
        text = self._unscanned + chunk
        segments = []
        pos = 0
        stable_end = len(text) if final else len(text) - self._longest_special + 1
        for special_match in self._specials.finditer(text):
            if special_match.start() >= stable_end:
                break
            segments += [
                *self._split(text[pos : special_match.start()], final=True),
                special_match[0],
            ]
            pos = special_match.end()
        stable_end = max(stable_end, pos)
        self._unscanned = text[stable_end:]
        return segments + self._split(text[pos:stable_end], final)

    def _split(self, chunk: str, final: bool) -> list[Segment]:
        text, piece_prefix = self._unsplit + chunk, ""
        pieces = (self._ascii_pieces if text.isascii() else self._pieces).findall(text)
        self._unsplit = pieces.pop() if pieces and not final else ""
        if len(self._unsplit) > _MAX_CONTRACTION_LENGTH:
            # The last two characters are enough to find where a run of one character class ends.
            piece_prefix, self._unsplit = self._unsplit[:-2], self._unsplit[-2:]
        elif self._unsplit and pieces[-1:] == ["'"]:
            self._unsplit = pieces.pop() + self._unsplit

        if (
            self._unmerged
            or max(map(len, pieces), default=0) > self._vocabulary.lookahead
        ):
            pieces = [
                segment
                for piece in pieces
                for segment in self._advance(piece, final=True)
            ]
        return (
            pieces + self._advance(piece_prefix, final=False)
            if piece_prefix
            else pieces
        )

    def _advance(self, chunk: str, final: bool) -> list[Segment]:
        """Append `chunk` to the current piece. When the buffer fills, emit the tokens that end before the lookahead."""
        data = self._unmerged + chunk.encode()
        segments = []
        pos = 0
        lookahead = self._vocabulary.lookahead
        buffer_size = 8 * (lookahead + 1)
        while len(data) - pos > buffer_size:
            tokens = self._vocabulary.tokens.take(
                _merge_buffer(data[pos : pos + buffer_size], self._vocabulary)
            )
            bounds = to_byte_buffer(tokens)[1]
            num_stable = np.searchsorted(bounds, buffer_size - lookahead, "right") - 1
            segments += tokens[:num_stable].to_pylist()
            pos += bounds[num_stable]
        self._unmerged = b"" if final else data[pos:]
        return [*segments, data[pos:]] if final else segments


class _BatchMerger:
    """Vectorized BPE over many short segments. Each step merges every segment's lowest-rank, leftmost pair."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in vocabulary.merges], np.int64
        )
        self._ranks, self._products = np.array(
            [*vocabulary.merges.values(), (_NO_MERGE_RANK, 0)]
        ).T

    def merge(self, segments: pa.Array) -> pa.Array:
        data, bounds = to_byte_buffer(segments)
        # Each token is stored at the position of its first byte. `active_positions` covers segments that can still merge.
        ids, segment_ids, active_positions = (
            self._byte_ids[data],
            bounds_to_segment_ids(bounds),
            np.arange(len(data)),
        )
        ids, segment_ids, rules = (
            np.append(ids, 0),
            np.append(segment_ids, -1),
            np.full(len(data) + 1, -1),
        )

        def update_rules(left: np.ndarray, right: np.ndarray) -> None:
            rule_indices = self._pairs.get_indexer(ids[left] << 32 | ids[right])
            rules[left] = np.where(
                segment_ids[left] == segment_ids[right], rule_indices, -1
            )

        update_rules(active_positions, active_positions + 1)
        lengths = np.diff(bounds)
        while len(lengths):
            candidates = self._ranks[rules[active_positions]] << 32 | np.arange(
                len(active_positions)
            )
            rank, best = np.divmod(
                np.minimum.reduceat(candidates, lengths_to_bounds(lengths)[:-1]),
                1 << 32,
            )
            can_merge, padded = rank != _NO_MERGE_RANK, np.append(
                active_positions, len(data)
            )
            before, left, right, after = (
                padded[best[can_merge] + offset] for offset in range(-1, 3)
            )
            ids[left], ids[right] = self._products[rules[left]], -1
            update_rules(before, left)
            update_rules(left, after)
            active_positions = active_positions[
                np.repeat(can_merge, lengths) & (ids[active_positions] >= 0)
            ]
            lengths = lengths[can_merge] - 1
        token_positions = np.flatnonzero(ids[:-1] >= 0)
        return binary_array(
            ids[token_positions].astype(TOKEN_ID_DTYPE),
            np.searchsorted(token_positions, bounds),
        )


def decode_stream(chunks: Iterable[np.ndarray], tokens: pa.Array) -> Iterator[str]:
    """Yield the decoded text of each chunk of ids. A character split across chunks is emitted with its last byte."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for ids in chunks:
        yield decoder.decode(
            to_byte_buffer(tokens.take(ids[ids < len(tokens)]))[0].tobytes()
        )
    yield decoder.decode(b"", final=True)


def _merge_buffer(data: bytes, vocabulary: Vocabulary) -> list[int]:
    """Tokenize one long buffer using a heap, which is much cheaper than one vectorized step per merge."""
    get_merge = vocabulary.merges.get
    ids = [*map(vocabulary.byte_ids.__getitem__, data), None]
    next_pos = list(range(1, len(ids) + 1))
    prev_pos = list(range(-1, len(ids)))
    heap = [
        (merge, pos)
        for pos, pair in enumerate(pairwise(ids))
        if (merge := get_merge(pair))
    ]
    heapq.heapify(heap)
    while heap:
        merge, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if get_merge((ids[pos], ids[right])) is merge:
            before, after = prev_pos[pos], next_pos[right]
            ids[pos], ids[right], next_pos[pos], prev_pos[after] = (
                merge[1],
                None,
                after,
                pos,
            )
            if merge := get_merge((ids[before], ids[pos])):
                heapq.heappush(heap, (merge, before))
            if merge := get_merge((ids[pos], ids[after])):
                heapq.heappush(heap, (merge, pos))
    return [token_id for token_id in ids if token_id is not None]


def _decode_block(packed: pa.Array, tokens: pa.Array) -> pa.Array:
    texts = []
    for id_bytes in packed.fill_null(b"").to_pylist():
        ids = np.frombuffer(id_bytes, TOKEN_ID_DTYPE)
        texts.append(
            "".join(
                decode_stream(
                    (
                        ids[start : start + _CHUNK_SIZE]
                        for start in range(0, len(ids), _CHUNK_SIZE)
                    ),
                    tokens,
                )
            )
        )
    return pa.array(texts, pa.string())


def _build_byte_alphabet() -> str:
    """Return the character that represents each byte in a tokenizer file.

    Visible Latin-1 bytes map to themselves, and the rest map to consecutive code points from U+0100.
    """
    substitutes = map(chr, range(256, 512))
    return "".join(
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    )


def _build_pretokenize_pattern() -> str:
    """Build the pre-tokenization regex, excluding letters and numbers newer than the Unicode tables in `tokenizers`."""
    non_ascii_chars = (
        np.arange(0x80, sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    char_classes = {}
    for name, unicode_class, ascii_range, sample_char in (
        ("letters", r"\p{L}", "a-zA-Z", "a"),
        ("numbers", r"\p{N}", "0-9", "0"),
    ):
        new_chars = [
            char
            for char in regex.findall(unicode_class, non_ascii_chars)
            if unicodedata.category(char) == "Cn"
        ]
        unsupported = [
            ord(char)
            for char in new_chars
            if len(pre_tokenizer.pre_tokenize_str(sample_char + char)) > 1
        ]
        runs = [
            [code_point for _, code_point in run]
            for _, run in groupby(
                enumerate(unsupported), lambda item: item[1] - item[0]
            )
        ]
        excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        char_classes[name] = (
            f"{ascii_range}[{unicode_class}--[{excluded_ranges}]]"
            if excluded_ranges
            else unicode_class
        )
    return _PRETOKENIZE_TEMPLATE.format(**char_classes)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation, dropout or affixes is supported"
        )
