"""Test the store's atomic commits and the file sink."""

import json

import pytest
from pyarrow import fs
from pyspark.sql.functions import expr

from tallyhouse.keys import Period
from tallyhouse.operators.frames import create_literal_df, union_by_name
from tallyhouse.storage.folders import Folder, RunOwnedFolder
from tallyhouse.storage.store import (
    ConcurrentModificationError,
    Draft,
    SchemaMismatch,
    Store,
)
from tests.support.compare import collect_sorted_tuples

OLD_ROWS = [(1, 2018, 1), (2, 2018, 2), (3, 2022, 1), (3, 2022, 1), (4, None, None)]


def make_votes_df(spark, rows):
    return create_literal_df(spark, rows, "votes int, ano int, turno int")


def list_files_recursively(folder):
    return {path for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def root(spark, tmp_path):
    with Draft(spark, tmp_path / "a store") as draft:
        draft.replace("votes", make_votes_df(spark, OLD_ROWS))
        draft.commit()
    return tmp_path / "a store"


def test_replace_periods_preserves_other_partitions(spark, root):
    old_snapshot = Store(spark, root)
    with Draft(spark, root) as draft:
        draft.replace_periods(
            "votes",
            make_votes_df(spark, [(9, 2018, 1), (9, 2022, 1)]),
            [Period(2018, 1), Period(2018, 2)],
        )
        assert collect_sorted_tuples(Store(spark, root).table("votes")) == OLD_ROWS
        draft.commit()
    assert collect_sorted_tuples(Store(spark, root).table("votes")) == [
        *OLD_ROWS[2:],
        (9, 2018, 1),
    ]
    assert collect_sorted_tuples(old_snapshot.table("votes")) == OLD_ROWS


def test_superseded_folders_are_listed_but_not_deleted(spark, root):
    (first_write_dir,) = (root / "tables" / "votes").iterdir()
    assert Store(spark, root).superseded_folders() == []
    with Draft(spark, root) as draft:
        draft.replace("votes", make_votes_df(spark, OLD_ROWS))
        draft.commit()
    assert (
        Store(spark, root).superseded_folders() == [f"file://{first_write_dir}"]
        and first_write_dir.exists()
    )


def test_failed_write_is_rolled_back(spark, root):
    files_before = list_files_recursively(root)
    failing_df = (
        make_votes_df(spark, OLD_ROWS)
        .repartition(1)
        .withColumn("votes", expr("votes div (ano - 2022)"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), Draft(spark, root) as draft:
        draft.replace_all(
            {"other": make_votes_df(spark, OLD_ROWS), "votes": failing_df}
        )
        draft.commit()
    assert (
        Store(spark, root).names == ["votes"]
        and list_files_recursively(root) == files_before
    )


def test_empty_table_preserves_schema(spark, root):
    with Draft(spark, root) as draft:
        draft.replace("votes", make_votes_df(spark, []))
        assert (
            draft.table("votes").dtypes == make_votes_df(spark, []).dtypes
            and draft.table("votes").isEmpty()
        )


@pytest.mark.parametrize(
    "schema",
    [
        "votes bigint, ano int, turno int",
        "ano int, turno int, votes int",
        "n int, ano int, turno int",
    ],
)
def test_replace_periods_rejects_schema_mismatch(spark, root, schema):
    with pytest.raises(SchemaMismatch), Draft(spark, root) as draft:
        draft.replace_periods(
            "votes", create_literal_df(spark, [], schema), [Period(2018, 1)]
        )


def test_committing_stale_draft_raises_concurrent_modification_error(spark, root):
    with Draft(spark, root) as first_draft, Draft(spark, root) as second_draft:
        first_draft.commit()
        with pytest.raises(ConcurrentModificationError):
            second_draft.commit()


def test_writing_multiple_files_creates_each_directory_once(tmp_path, monkeypatch):
    created_dirs = []

    class RecordingFileSystem(fs.LocalFileSystem):
        def create_dir(self, path):
            created_dirs.append(path.rpartition("/")[2])
            super().create_dir(path)

    monkeypatch.setattr(fs, "LocalFileSystem", RecordingFileSystem)
    folder = RunOwnedFolder(f"file://{tmp_path}", "release-")
    for path in ("a/1", "b/1", "a/2"):
        folder.write(path, [b"old"])
    assert sorted(created_dirs) == ["_unfinished", "a", "b"]

    folder.remove()
    folder.write("a/1", [b"new"])
    assert folder.files("a") == ["a/1"] and folder.read("a/1") == b"new"


@pytest.mark.parametrize("path", ["../outside", "/absolute", "a//b"])
def test_write_rejects_path_traversal(tmp_path, path):
    with pytest.raises(ValueError, match="not a path inside"):
        Folder(f"file://{tmp_path}").write(path, [b""])
