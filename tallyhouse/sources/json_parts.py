"""Stream JSON files into typed rows, so that no single row has to hold an entire file."""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.arrow import to_record_batch, arrow_schema, iter_rows
from tallyhouse.sources.downloads import select_file_inputs
from tallyhouse.sources.json_stream import (
    JsonReader,
    PathStep,
    encode_utf8,
    read_document,
    unquote,
)

_PATH_STEP_PATTERN = re.compile(r"\[\*]|\.[^.[]+")
_INT_PATTERN = re.compile("-?[0-9]{1,10}")
_ROOT_TYPES = {"{": "object", "[": "array"}
_ROWS_PER_BATCH = 1000

# A type descriptor for fast traversal: a dict of struct fields, a list holding the element shape, or a leaf class.
_Shape = dict | list | type


class JsonSelector(NamedTuple):
    """A JSON `path` and the `type` of its values. In `$.objects.*.geometries[*]`, `*` matches any key or index.

    Types are built from structs, arrays and three leaf types: `int` accepts only integers, `binary` returns
    the raw JSON of any value, and `string` does the same but unquotes strings. A value is null if it doesn't
    match its type, or if other selectors are nested under its path.
    """

    path: str
    type: str = "string"


class _SelectorNode(NamedTuple):
    name: str
    steps: list[str]
    shape: _Shape


def split_json(
    files: DataFrame, columns: Sequence[str], /, **parts: JsonSelector
) -> DataFrame:
    """Return one row per value selected by `parts`, plus one per file. Files are read from `content` or `uri`.

    Every row carries its file's `columns`. A value row has the selector name in `part`, its `key` or `index`,
    and the value in the column named after the selector. A file row sets only `root`: `object`, `array` or
    `scalar`, or `absent` or `unreadable` if the file can't be parsed.

    Unselected values are skipped regardless of size or depth. For duplicate keys, the last value is used.
    """
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in files.select(*columns).dtypes
    ]
    part_fields = [f"{name} {selector.type}" for name, selector in parts.items()]
    ddl = ", ".join(
        [
            *passthrough_fields,
            "root string, part string, key string, index int",
            *part_fields,
        ]
    )
    schema = arrow_schema(ddl)
    selectors = [
        _SelectorNode(
            name,
            _PATH_STEP_PATTERN.findall(selector.path),
            _arrow_to_python_type(schema.field(name).type),
        )
        for name, selector in parts.items()
    ]
    return select_file_inputs(files, *columns).mapInArrow(
        partial(_split_json_batches, wanted=selectors, schema=schema), ddl
    )


def _split_json_batches(
    batches: Iterator[pa.RecordBatch], wanted: list[_SelectorNode], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def traverse(reader: JsonReader) -> Iterator[dict]:
        yield {"root": _ROOT_TYPES.get(reader.peek(), "scalar")}
        yield from _extract_rows(reader, wanted, "")

    def generate_rows() -> Iterator[dict]:
        for *values, content, uri in iter_rows(batches):
            passthrough = dict(zip(schema.names, values, strict=False))
            fault_row = {
                "root": "absent" if content is None and uri is None else "unreadable"
            }
            yield from (
                passthrough | row
                for row in read_document(content, uri, traverse) or [fault_row]
            )

    return (
        to_record_batch(rows, schema)
        for rows in batched(generate_rows(), _ROWS_PER_BATCH)
    )


def _extract_rows(
    reader: JsonReader, wanted: list[_SelectorNode], step: PathStep
) -> Iterator[dict]:
    """Yield the rows selected from the next value, located at `step`. `wanted` holds the remaining path steps."""
    nested_selectors = [selector for selector in wanted if selector.steps]
    for name, steps, shape in wanted:
        if not steps:
            location = (
                {"key": encode_utf8(step)} if isinstance(step, str) else {"index": step}
            )
            yield {
                "part": name,
                **location,
                name: None if nested_selectors else _read(reader, shape),
            }
    for child in reader.children() if nested_selectors else ():
        matching_steps = (f".{child}", ".*") if isinstance(child, str) else ("[*]",)
        if child_selectors := [
            _SelectorNode(name, steps[1:], shape)
            for name, steps, shape in nested_selectors
            if steps[0] in matching_steps
        ]:
            yield from _extract_rows(reader, child_selectors, child)
        else:
            reader.skip()


def _read(reader: JsonReader, shape: _Shape | None) -> object:
    first_char = reader.peek()
    if shape is str:
        text = reader.text()
        return (
            encode_utf8(unquote(text))
            if first_char == '"'
            else None if text == "null" else text
        )
    if shape is bytes:
        return reader.text().encode()
    if shape is int:
        text = reader.text()
        return (
            int(text)
            if _INT_PATTERN.fullmatch(text) and int(text).bit_length() < 32
            else None
        )
    if isinstance(shape, list) and first_char == "[":
        return [_read(reader, shape[0]) for _ in reader.children()]
    if isinstance(shape, dict) and first_char == "{":
        members = ((key, _read(reader, shape.get(key))) for key in reader.children())
        return {key: value for key, value in members if key in shape}
    return reader.skip()


def _arrow_to_python_type(arrow_type: pa.DataType) -> _Shape:
    if pa.types.is_struct(arrow_type):
        return {field.name: _arrow_to_python_type(field.type) for field in arrow_type}
    if pa.types.is_list(arrow_type):
        return [_arrow_to_python_type(arrow_type.value_type)]
    return {pa.string(): str, pa.binary(): bytes, pa.int32(): int}[arrow_type]
