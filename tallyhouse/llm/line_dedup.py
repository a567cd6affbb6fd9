"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, notices and licence lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    unhex,
)

from tallyhouse.functions.lists import or_empty
from tallyhouse.llm.frames import (
    document_key,
    join_results,
    lower_ascii,
    text_or_empty,
    with_salted_aggregates,
)
from tallyhouse.llm.words import WHITE_SPACE
from tallyhouse.runtime import materialise_as_parquet

MIN_DOCUMENTS = 10


def drop_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1
) -> DataFrame:
    """Drop every line whose normalised key occurs in at least `min_documents` documents.

    Text is split on line feeds; a null or empty text is one empty line. A line's key is the line with ASCII
    whitespace trimmed and A-Z lowercased. Lines with keys shorter than `min_length` code points are always kept.
    A line repeated within a document, or across duplicate rows, is counted once.

    Adds `dropped_lines` (0-based positions), `kept_lines` and `kept_text`, which is empty if no lines remain.
    """
    # Materialise the hashes: both counting and dropping read them, and they cost far more to compute than to store.
    line_hashes_df = materialise_as_parquet(
        _hash_lines(documents, min_length), "line-hashes"
    )
    # Salting by document puts all of a document's lines in one salt bucket, so the partial distinct counts can be summed.
    line_counts_df = with_salted_aggregates(
        line_hashes_df,
        ["line_hash"],
        "document",
        documents=(count_distinct("document"), F.sum),
    )
    dropped_lines_df = (
        line_counts_df.filter(col("documents") >= min_documents)
        .groupBy("document")
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )

    kept_positions = array_except(
        sequence(lit(0), size("kept_lines") - 1), "dropped_lines"
    )
    return (
        join_results(documents, dropped_lines_df)
        .withColumns(
            {"dropped_lines": or_empty("dropped_lines"), "kept_lines": _split_lines()}
        )
        .withColumn(
            "kept_lines",
            transform(kept_positions, lambda position: col("kept_lines")[position]),
        )
        .withColumn("kept_text", array_join("kept_lines", "\n"))
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    return (
        documents.select(document_key(), "text")
        .select("document", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE.decode())))
        .filter(length("line") >= min_length)
        .select(
            "document",
            "position",
            unhex(sha2(lower_ascii(col("line")), 256)).alias("line_hash"),
        )
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")
