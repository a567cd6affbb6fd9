"""Helpers for the downloads table.

Each row holds a file's `url`, source (`fonte`), year (`ano`), registered size and hash, and `content`.
If the table has a `uri` column, files are read from that location instead, need no `content`, and
can be of any size. A file with neither is treated as missing.
"""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, isnotnull, lit

from tallyhouse.functions.lists import make_struct
from tallyhouse.keys import Period
from tallyhouse.storage.folders import open_content

GAZETTEER_SOURCE = "municipios"
MESH_SOURCE = "malha"
PHOTO_SOURCE = "fotos"
GEOGRAPHY_SOURCES = (GAZETTEER_SOURCE, MESH_SOURCE)


def filter_by_source(downloads: DataFrame, *sources: str) -> DataFrame:
    return downloads.filter(col("fonte").isin(*sources))


def is_present(downloads: DataFrame) -> Column:
    return isnotnull("uri" if "uri" in downloads.columns else "content")


def select_file_inputs(downloads: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, followed by the `content` and `uri` columns that a task needs to open each file."""
    return downloads.selectExpr(
        *columns,
        "content",
        "uri" if "uri" in downloads.columns else "string(NULL) AS uri"
    )


def compute_download_status(downloads: DataFrame) -> DataFrame:
    """Compute each file's actual size, hash and status: `missing`, `new`, `intact` or `changed`.

    A file is intact, and need not be downloaded again, only if its size and hash both match the registered values.
    """
    status_sql = """CASE WHEN size_bytes IS NULL THEN 'missing'
                     WHEN sha256 IS NULL THEN 'new'
                     WHEN tamanho = size_bytes AND sha256 = actual_sha256 THEN 'intact'
                     ELSE 'changed' END AS status"""
    return with_size_and_hash(downloads).selectExpr(
        "url", "fonte", "ano", "size_bytes", "actual_sha256", status_sql
    )


def compute_fingerprints(downloads: DataFrame) -> DataFrame:
    """Return the source, year, actual SHA-256 and size of every file that is present."""
    present_df = downloads.filter(is_present(downloads))
    return with_size_and_hash(present_df).selectExpr(
        "url", "fonte", "ano", "actual_sha256 AS sha256", "size_bytes"
    )


def lineage(files: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return one row per loaded period and input file, pairing each period with its year's and geography `files`."""
    periods_array = array(
        *(
            make_struct(ano=lit(year), turno=lit(round_number))
            for year, round_number in periods
        )
    )
    return (
        files.withColumnRenamed("ano", "file_year")
        .select("*", inline(periods_array.cast("array<struct<ano: int, turno: int>>")))
        .filter(expr("file_year = ano") | col("fonte").isin(*GEOGRAPHY_SOURCES))
        .select("ano", "turno", "fonte", "url", "sha256", "size_bytes")
    )


def with_size_and_hash(files: DataFrame) -> DataFrame:
    """Add `size_bytes` and `actual_sha256` columns computed from each file's content."""
    if "uri" not in files.columns:
        return files.selectExpr(
            "*",
            "bigint(length(content)) AS size_bytes",
            "sha2(content, 256) AS actual_sha256",
        )
    size_and_hash_udf = arrow_udf(
        _measure_files, "size_bytes bigint, actual_sha256 string"
    )
    return files.withColumn("measured", size_and_hash_udf("uri")).select(
        "*", "measured.*"
    )


def _measure_files(uris: pa.Array) -> pa.Array:
    def compute_size_and_hash(uri: str) -> tuple[int, str]:
        with open_content(None, uri) as file:
            digest = hashlib.file_digest(file, "sha256")
            return file.tell(), digest.hexdigest()

    result_type = pa.struct({"size_bytes": pa.int64(), "actual_sha256": pa.string()})
    return pa.array(
        [compute_size_and_hash(uri) if uri else None for uri in uris.to_pylist()],
        result_type,
    )
