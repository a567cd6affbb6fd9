"""Streaming parser for JSON files of any size and nesting depth.

Spark's parsers load a file as a single value and treat it as malformed if it exceeds their limits on depth or on
number and string length. That is not acceptable for checks that read manifests or scan for personal data.
"""

import io
import json
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import count, islice
from typing import TextIO

from tallyhouse.storage.folders import open_content

BUFFER_CHARACTERS = 1 << 20
MAX_BUFFERED_ROWS = 10_000

# An object key or an array index.
PathStep = str | int

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_SCALAR_PATTERN = re.compile(
    r'"(?:[^"\\\0-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"|true|false|null'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![.eE])"
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
# Try the fast skip path only within this depth of a traversal's start, to avoid reparsing deeply nested containers.
_MAX_SKIP_DEPTH = 8


class JsonReader:
    """A cursor over JSON text. Methods raise `ValueError` on invalid JSON.

    If a `superseded` set is given, the offsets of members overridden by a later duplicate key are added to it,
    and members already in the set are skipped.
    """

    def __init__(self, file: TextIO, superseded: set[int] | None = None):
        self._file, self._superseded = file, superseded
        self._text = ""
        self._at = 0
        self._dropped = 0
        self._held_from = None
        self._decoder = json.JSONDecoder(parse_constant=lambda _name: _require(False))

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at end of file."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def children(self) -> Iterator[PathStep]:
        """Yield the key or index of each child of the next value. The caller must read or skip each child."""
        if not (closing_bracket := _CLOSING_BRACKETS.get(self.peek())):
            self._scalar()
            return
        self._at += 1
        key_offsets: dict[str, int] = {}
        for index in count():
            if self._take(closing_bracket):
                return
            _require(index == 0 or self._take(","))
            if closing_bracket == "]":
                yield index
            elif (key := self._key(key_offsets)) is not None:
                yield key
            else:
                self.skip()

    def nodes(
        self, is_dull: Callable[[str], bool] | None = None
    ) -> Iterator[tuple[list[PathStep], str]]:
        """Traverse the next value depth-first, yielding each node's path and its opening bracket or scalar text.

        The path list is reused between yields. A container's contents may be skipped if `is_dull` returns
        True for its raw text.
        """
        stack, path = [], []
        while True:
            if (first_char := self.peek()) not in _CLOSING_BRACKETS:
                yield path, self._scalar()
            else:
                yield path, first_char
                if not (
                    is_dull
                    and len(stack) < _MAX_SKIP_DEPTH
                    and self._pass_over(is_dull)
                ):
                    stack.append(self.children())
                    path.append(0)
            while stack and (step := next(stack[-1], None)) is None:
                del stack[-1], path[-1]
            if not stack:
                return
            path[-1] = step

    def skip(self) -> None:
        deque(self.nodes(is_dull=bool), 0)

    def text(self) -> str:
        """Consume the next value and return its raw JSON text."""
        if self.peek() not in _CLOSING_BRACKETS:
            return self._scalar()
        self._held_from = start = self._dropped + self._at
        self.skip()
        self._held_from = None
        return self._text[start - self._dropped : self._at]

    def _key(self, key_offsets: dict[str, int]) -> str | None:
        _require(self.peek() == '"')
        offset = self._dropped + self._at
        key = unquote(self._scalar())
        _require(self._take(":"))
        if self._superseded is None:
            return key
        if key in key_offsets:
            self._superseded.add(key_offsets[key])
        key_offsets[key] = offset
        return None if offset in self._superseded else key

    def _scalar(self) -> str:
        while True:
            match = _SCALAR_PATTERN.match(self._text, self._at)
            if (match and match.end() < len(self._text)) or not self._read_more():
                break
        _require(match)
        self._at = match.end()
        return match[0]

    def _take(self, token: str) -> bool:
        matched = self.peek() == token
        self._at += matched
        return matched

    def _pass_over(self, is_dull: Callable[[str], bool]) -> bool:
        """Try to skip the container at the cursor using the much faster standard library parser."""
        with suppress(ValueError, RecursionError):
            _, end = self._decoder.raw_decode(self._text, self._at)
            if is_dull(self._text[self._at : end]):
                self._at = end
                return True
        return False

    def _read_more(self) -> bool:
        consumed = (
            self._at if self._held_from is None else self._held_from - self._dropped
        )
        if chunk := self._file.read(max(BUFFER_CHARACTERS, len(self._text) - consumed)):
            self._text, self._at, self._dropped = (
                self._text[consumed:] + chunk,
                self._at - consumed,
                self._dropped + consumed,
            )
        return bool(chunk)


def read_document[Row](
    content: bytes | None,
    uri: str | None,
    traverse: Callable[[JsonReader], Iterator[Row]],
    last_key_wins: bool = True,
) -> Iterable[Row] | None:
    """Return the rows `traverse` yields for a file, or None if the file is not exactly one UTF-8 JSON value.

    A file with more than `MAX_BUFFERED_ROWS` rows, or with duplicate keys to resolve, is read a second time
    instead of being buffered in memory.
    """
    superseded = set() if last_key_wins else None

    def generate_rows() -> Iterator[Row]:
        with io.TextIOWrapper(
            open_content(content, uri), encoding="utf-8", newline=""
        ) as file:
            reader = JsonReader(file, superseded)
            yield from traverse(reader)
            _require(reader.peek() == "")

    first_pass = generate_rows()
    try:
        buffered_rows = list(islice(first_pass, MAX_BUFFERED_ROWS))
        overflow_count = sum(1 for _ in first_pass)
    except ValueError:
        return None
    return generate_rows() if overflow_count or superseded else buffered_rows


def unquote(string: str) -> str:
    return json.loads(string) if "\\" in string else string[1:-1]


def format_path_step(step: PathStep) -> str:
    """Format a key or index as a segment of a JSON path such as `$.locais[0].nome`."""
    return f".{step}" if isinstance(step, str) else f"[{step}]"


def encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing lone surrogates, which JSON escapes allow but UTF-8 cannot represent."""
    return text.encode(errors="replace")


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("Not JSON")
