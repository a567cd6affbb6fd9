"""Read candidate photos. Only photos of presidential candidates may be stored."""

import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, regexp_extract

from tallyhouse.arrow import to_record_batch, arrow_schema, iter_rows
from tallyhouse.functions.columns import min_columns
from tallyhouse.functions.votes import is_presidential
from tallyhouse.keys import PERIOD_KEY
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.archives import (
    CorruptArchiveError,
    iter_member_chunks,
    open_archive,
)
from tallyhouse.sources.downloads import (
    PHOTO_SOURCE,
    filter_by_source,
    select_file_inputs,
)

# Captures the candidate id at the end of a photo's filename. The pattern is valid in both Python and Spark.
PHOTO_NAME_PATTERN = r"(?i)([0-9]+)_div\.jpe?g(?![\s\S])"

_CANDIDATE_KEY = [*PERIOD_KEY, "sq_candidato"]
_LISTING_SCHEMA = "url string, ano int, member_index int, member string, sha256 string"
_CONTENT_SCHEMA = "url string, member_index int, content binary"


def is_photo(member: str) -> bool:
    return bool(re.search(PHOTO_NAME_PATTERN, member, re.ASCII))


def list_photos(downloads: DataFrame) -> DataFrame:
    """Return one photo location per year and candidate id, keeping the first by url and then by archive order."""
    archives = select_file_inputs(
        filter_by_source(downloads, PHOTO_SOURCE), "url", "ano"
    )
    members = archives.mapInArrow(
        partial(_list_members, schema=arrow_schema(_LISTING_SCHEMA)), _LISTING_SCHEMA
    )
    photos = members.withColumn(
        "sq_candidato",
        regexp_extract("member", PHOTO_NAME_PATTERN, 1).try_cast("bigint"),
    )
    photos_with_id = photos.filter("sq_candidato IS NOT NULL")
    return top_n_per_group(
        photos_with_id, ["ano", "sq_candidato"], ["url", "member_index"]
    ).drop("list_order")


def photo_allowlist(listing: DataFrame, candidate_votes: DataFrame) -> DataFrame:
    """Return the photo status (`stored`, `missing` or `refused`) per presidential election and candidate id."""
    presidential_votes = candidate_votes.filter(is_presidential())
    candidates = presidential_votes.groupBy(*_CANDIDATE_KEY).agg(
        *min_columns(["nr_candidato"]), lit(True).alias("runs")
    )
    available_photos = listing.join(candidates.select(*PERIOD_KEY).distinct(), "ano")
    status_sql = "CASE WHEN runs IS NULL THEN 'refused' WHEN member IS NULL THEN 'missing' ELSE 'stored' END"
    return candidates.join(available_photos, _CANDIDATE_KEY, "full").selectExpr(
        *_CANDIDATE_KEY,
        f"{status_sql} AS status",
        "nr_candidato",
        "member",
        "if(runs, sha256, NULL) AS sha256",
        "url",
        "member_index",
    )


def read_allowed_photos(downloads: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the original bytes of each `stored` photo, by period and candidate.

    Only these members are extracted from the archives. For a refused photo, only the filename is ever retained.
    """
    allowed_photos = allowlist.filter("status = 'stored'")
    indexes_by_url = broadcast_if_small(
        allowed_photos.groupBy("url").agg(
            collect_set("member_index").alias("member_indexes")
        )
    )
    archives = select_file_inputs(
        filter_by_source(downloads, PHOTO_SOURCE), "url"
    ).join(indexes_by_url, "url")
    contents = archives.mapInArrow(
        partial(_read_members, schema=arrow_schema(_CONTENT_SCHEMA)), _CONTENT_SCHEMA
    )
    return allowed_photos.join(contents, ["url", "member_index"]).select(
        *_CANDIDATE_KEY, "nr_candidato", "content"
    )


def _list_members(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for url, year, content, uri in iter_rows(batches):
        with suppress(CorruptArchiveError), open_archive(content, uri) as archive:
            rows = [
                (
                    url,
                    year,
                    index,
                    member.filename,
                    sha256(b"".join(iter_member_chunks(archive, member))).hexdigest(),
                )
                for index, member in enumerate(archive.infolist())
                if is_photo(member.filename)
            ]
            yield to_record_batch(rows, schema)


def _read_members(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for url, content, uri, indexes in iter_rows(batches):
        with open_archive(content, uri) as archive:
            for index in indexes:
                yield to_record_batch(
                    [(url, index, archive.read(archive.infolist()[index]))], schema
                )
