"""Diff a release against an earlier one, at file level and at value level within JSON documents.

Changed files are detected by hash. Only changed documents are parsed, into one row per node, and the old and
new nodes are joined on a hash of their JSON path. This distributes even one huge document's diff across the cluster.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tallyhouse.arrow import to_record_batch, arrow_schema, iter_rows
from tallyhouse.audits.release_privacy import reported_locations
from tallyhouse.operators.frames import create_literal_df, union_by_name
from tallyhouse.operators.joins import broadcast_if_small, join_summary
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.runtime import materialise
from tallyhouse.sources.downloads import with_size_and_hash, select_file_inputs
from tallyhouse.sources.json_stream import (
    JsonReader,
    encode_utf8,
    read_document,
    format_path_step,
    unquote,
)
from tallyhouse.sources.raw_files import read_release_folder
from tallyhouse.storage.store import Store

CHANGE_TYPES = ("added", "removed", "changed")

_FILE_KEY = ["release_id", "path"]
_NODE_SCHEMA = "node binary, parent binary, location string, value struct<kind: string, number: double, text: binary>"
_NODES_PER_BATCH = 2000
_CHANGE_TYPE_EXPR = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"


def compare_releases(release_files_df: DataFrame) -> DataFrame:
    """Diff each release against its predecessor by `release_id` (`previous_id`). The first release only adds files.

    Each `added`, `removed` or `changed` file gets a row with an empty `location`. If both versions of a changed
    `.json` file parse, each differing value also gets a row. Objects are compared by key, arrays by index and
    numbers as doubles. Descendants of a value that was added, removed or changed type are omitted. Old and new
    numbers and texts are included, but redacted on any side that the privacy audit flags.
    """
    release_ids_df = release_files_df.selectExpr("0 AS series", "release_id").distinct()
    ranked_df = materialise(
        with_row_numbers(release_ids_df, ["series"], ["release_id"])
    )
    previous_df = ranked_df.selectExpr(
        "release_id AS previous_id", "list_order + 1 AS list_order"
    )
    return _compare(
        release_files_df,
        ranked_df.join(previous_df, "list_order", "left").select(
            "release_id", "previous_id"
        ),
    )


def compare_with_published(store: Store, proposed_uri: str) -> DataFrame:
    """Diff a proposed release folder against the published release, like `compare_releases` with URIs as ids."""
    uris = proposed_uri, store.release.uri if store.release else None
    files_df = union_by_name(
        read_release_folder(store.spark, uri).withColumn("release_id", lit(uri))
        for uri in uris
        if uri
    )
    return _compare(
        files_df,
        create_literal_df(store.spark, [uris], "release_id string, previous_id string"),
    )


def count_changes(changes_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Count added, removed and changed files for each `release_id` in `releases_df`, even if all counts are 0."""
    combined_df = union_by_name(
        [changes_df.filter("location = ''"), releases_df.select("release_id")]
    )
    return combined_df.groupBy("release_id").agg(
        *(
            count_if(col("change") == change_type).alias(change_type)
            for change_type in CHANGE_TYPES
        )
    )


def _compare(files_df: DataFrame, release_pairs_df: DataFrame) -> DataFrame:
    hashes_df = materialise(
        with_size_and_hash(files_df).select(*_FILE_KEY, "actual_sha256")
    )
    combined_df = union_by_name(
        join_summary(
            hashes_df.toDF(join_key, "path", side), release_pairs_df, [join_key]
        )
        for side, join_key in (("old", "previous_id"), ("new", "release_id"))
    )
    hash_pairs_df = combined_df.groupBy(*_FILE_KEY, "previous_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    file_changes_df = materialise(
        hash_pairs_df.filter("NOT old <=> new").selectExpr(
            *_FILE_KEY, "previous_id", _CHANGE_TYPE_EXPR
        )
    )

    changed_json_df = broadcast_if_small(
        file_changes_df.filter("change = 'changed' AND endswith(path, '.json')").drop(
            "change"
        )
    )
    old_files_df = files_df.withColumnRenamed("release_id", "previous_id").join(
        changed_json_df, ["previous_id", "path"]
    )
    value_changes_df = _diff_json_values(
        old_files_df, files_df.join(changed_json_df, _FILE_KEY)
    ).join(changed_json_df, _FILE_KEY)
    return union_by_name(
        [file_changes_df.withColumn("location", lit("")), value_changes_df]
    ).select(
        "release_id",
        "previous_id",
        "path",
        "location",
        "change",
        "old_number",
        "new_number",
        "old_text",
        "new_text",
    )


def _diff_json_values(old_files_df: DataFrame, new_files_df: DataFrame) -> DataFrame:
    """Diff JSON documents node by node. Both inputs must be keyed by the newer release's `release_id`."""
    old_nodes_df, new_nodes_df = (
        _extract_json_nodes(files_df).toDF(
            *_FILE_KEY, "node", f"{side}_parent", f"{side}_location", side
        )
        for side, files_df in (("old", old_files_df), ("new", new_files_df))
    )
    diff_df = (
        old_nodes_df.join(new_nodes_df, [*_FILE_KEY, "node"], "full")
        .filter("NOT old <=> new")
        .withColumns(
            {
                name: coalesce(f"old_{name}", f"new_{name}")
                for name in ("parent", "location")
            }
        )
    )
    redaction_exprs = []
    for side, files_df in (("old", old_files_df), ("new", new_files_df)):
        private_locations_df = reported_locations(files_df).withColumn(
            f"{side}_private", lit(True)
        )
        diff_df = diff_df.join(private_locations_df, [*_FILE_KEY, "location"], "left")
        redaction_exprs += [
            f"if({side}_private, NULL, {side}.number) AS {side}_number",
            f"if({side}_private, NULL, make_valid_utf8(string({side}.text))) AS {side}_text",
        ]
    # Redact private values before anything is materialised.
    redacted_df = materialise(
        diff_df.selectExpr(
            *_FILE_KEY,
            "node",
            "parent",
            "location",
            _CHANGE_TYPE_EXPR,
            *redaction_exprs,
        )
    )
    topmost_changes_df = redacted_df.join(
        redacted_df.selectExpr(*_FILE_KEY, "node AS parent"),
        [*_FILE_KEY, "parent"],
        "left_anti",
    )
    # An unmatched root node means that the other version is not valid JSON.
    return topmost_changes_df.filter("parent IS NOT NULL OR change = 'changed'")


def _extract_json_nodes(files_df: DataFrame) -> DataFrame:
    output_ddl = (
        f"{files_df.select(*_FILE_KEY).schema.toNullable().toDDL()}, {_NODE_SCHEMA}"
    )
    return select_file_inputs(files_df, *_FILE_KEY).mapInArrow(
        partial(_flatten_json_batches, schema=arrow_schema(output_ddl)), output_ddl
    )


def _flatten_json_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_rows = iter_rows(batches)
    node_rows = (
        (*file_key, *node)
        for *file_key, content, uri in file_rows
        for node in read_document(content, uri, _iter_json_nodes) or ()
    )
    return (
        to_record_batch(chunk, schema) for chunk in batched(node_rows, _NODES_PER_BATCH)
    )


def _iter_json_nodes(reader: JsonReader) -> Iterator[tuple]:
    """Yield `(node_id, parent_id, location, value)` for each JSON node.

    The id is a hash of the path steps, because keys may contain dots and brackets that make a location ambiguous.
    """
    ancestors: list[tuple[bytes, bytes]] = []
    for path_steps, token in reader.nodes():
        del ancestors[len(path_steps) :]
        parent_id, node_id, location = None, b"", b"$"
        if path_steps:
            parent_id, location = ancestors[-1]
            node_id = blake2b(
                parent_id + ascii(path_steps[-1]).encode(), digest_size=16
            ).digest()
            location += encode_utf8(format_path_step(path_steps[-1]))
        ancestors.append((node_id, location))
        yield node_id, parent_id, location, _parse_json_token(token)


def _parse_json_token(token: str) -> tuple[str, float | None, bytes | None]:
    if token.startswith('"'):
        return "string", None, unquote(token).encode(errors="surrogatepass")
    if token in ("true", "false"):
        return "boolean", None, token.encode()
    return (
        (token, None, None)
        if token in ("{", "[", "null")
        else ("number", float(token), None)
    )
