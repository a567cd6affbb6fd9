"""Direct file I/O on shared storage, for files whose name or location Spark's writers can't control."""

import hashlib
import io
import os
import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.arrow import iter_rows
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.runtime import is_local_session

_URI_SCHEME_PATTERN = re.compile(r"[a-z][a-z0-9+.-]+:/")
_INCOMPLETE_MARKER = "_unfinished"


def resolve_folder_uri(spark: SparkSession, path: str | os.PathLike) -> str:
    """Resolve `path` to a URI that refers to the same location on every cluster node."""
    path = os.fspath(path).rstrip("/")
    if _URI_SCHEME_PATTERN.match(path):
        return path
    if not is_local_session(spark):
        raise ValueError(
            f"On a cluster, give {path!r} with its scheme, such as hdfs:// or s3a://"
        )
    return f"file://{os.path.abspath(path)}"


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the `path` of every file under a folder. Spark's own listing would skip names starting with `_` or `.`."""
    entries = create_literal_df(spark, zip(Folder(uri).names()), "path string")
    return entries.mapInArrow(partial(_list_entries, uri=uri), "path string")


def open_content(content: bytes | None, uri: str | None) -> BinaryIO:
    """Open a binary stream from `uri`, falling back to `content`. The stream is empty if both are None."""
    if uri is None:
        return io.BytesIO(content or b"")
    parent, _, name = uri.rpartition("/")
    return Folder(parent).open(name)


class Folder:
    """A folder on any file system that Arrow supports. Paths are relative to it and separated by `/`."""

    def __init__(self, uri: str):
        self.uri = uri
        self._prepared: set[str] = set()
        if uri.startswith("file:"):
            self._system = fs.LocalFileSystem()
            self._root = "/" + uri.removeprefix("file:").lstrip("/")
        else:
            self._system, self._root = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", uri)
            )

    def names(self, path: str | None = None) -> list[str]:
        """Return the sorted names directly under `path` (default: the root), or an empty list if it doesn't exist."""
        selector = fs.FileSelector(
            self._locate(path) if path else self._root, allow_not_found=True
        )
        return sorted(entry.base_name for entry in self._system.get_file_info(selector))

    def files(self, path: str) -> list[str]:
        """Recursively list the files under `path`, or just `path` itself if it is a file."""
        if self._system.get_file_info(self._locate(path)).is_file:
            return [path]
        entries = self._system.get_file_info(
            fs.FileSelector(self._locate(path), recursive=True)
        )
        return [
            posixpath.relpath(entry.path, self._root)
            for entry in entries
            if entry.is_file
        ]

    def has(self, path: str) -> bool:
        return (
            self._system.get_file_info(self._locate(path)).type != fs.FileType.NotFound
        )

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for sequential or random-access reading."""
        return self._system.open_input_file(self._locate(path))

    def read(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    def write(self, path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        """Stream `chunks` to `path`, and return the file's size and SHA-256.

        Data is written to a temporary file and renamed once complete, so failed or retried tasks are safe.
        """
        target_path = self._locate(path)
        temp_path = self._locate(f"{_INCOMPLETE_MARKER}/{uuid.uuid4().hex}")
        # Create each directory only once: on an object store, that takes more requests than writing a small file.
        for parent in {
            posixpath.dirname(target_path),
            posixpath.dirname(temp_path),
        } - self._prepared:
            self._system.create_dir(parent)
            self._prepared.add(parent)
        size, digest = 0, hashlib.sha256()
        with self._system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            for chunk in chunks:
                size += stream.write(chunk)
                digest.update(chunk)
        self._system.move(temp_path, target_path)
        return size, digest.hexdigest()

    def _locate(self, path: str) -> str:
        if any(segment in ("", ".", "..") for segment in path.split("/")):
            raise ValueError(f"{path!r} is not a path inside {self.uri}")
        return f"{self._root}/{path}"


class RunOwnedFolder(Folder):
    """A uniquely named folder owned by the current run. This is the only folder type that can be deleted."""

    def __init__(self, parent_uri: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(f"{parent_uri}/{self.name}")

    def remove(self, sparing: Collection[str] = ()) -> None:
        """Delete the folder recursively, preserving the subfolders whose URIs are in `sparing` and their ancestors."""
        self._prepared.clear()
        preserved_paths = {
            self._root + uri.removeprefix(self.uri)
            for uri in sparing
            if uri.startswith(self.uri)
        }
        stack = [self._root]
        while stack:
            path = stack.pop()
            if any(preserved.startswith(f"{path}/") for preserved in preserved_paths):
                entries = self._system.get_file_info(fs.FileSelector(path))
                stack += [
                    f"{path}/{entry.base_name}"
                    for entry in entries
                    if not entry.is_file
                ]
            elif path not in preserved_paths:
                with suppress(FileNotFoundError):
                    self._system.delete_dir(path)


def _list_entries(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    for (entry,) in iter_rows(batches):
        yield pa.record_batch([pa.array(folder.files(entry), pa.string())], ["path"])
