"""Near-duplicate detection with SimHash, which gives similar texts fingerprints with a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct
from xxhash import xxh64_intdigest

from tallyhouse.functions.lists import make_struct
from tallyhouse.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
)
from tallyhouse.llm.frames import (
    document_key,
    join_results,
    make_text_udf,
    with_salted_aggregates,
)
from tallyhouse.llm.hamming_index import PAGE_SIZE, find_spanning_edges
from tallyhouse.llm.words import WHITE_SPACE, split_words
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_summary
from tallyhouse.runtime import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLES_PER_BATCH = 1 << 14


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. The words of a shingle are joined by a space, and
    repeated shingles count each time. A text with fewer than `shingle_words` words forms a single shingle, and
    a text with no words has fingerprint zero.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Adds `fingerprint`, `component_id` (the cluster's smallest id) and `representative`, which is true for the
    document with that id. Ties between texts with the same id are broken deterministically. Null and blank
    texts have fingerprint zero and are clustered like any other. `page_size` does not affect the result.
    """
    fingerprints = materialise(_fingerprint_documents(documents, shingle_words))
    clusters = _cluster_fingerprints(fingerprints, max_distance, page_size).drop(
        "first"
    )
    assignments = join_summary(
        fingerprints.distinct(), clusters, ["fingerprint"]
    ).selectExpr(
        "document",
        "fingerprint",
        "leader.doc_id AS component_id",
        "document = leader AS representative",
    )
    return join_results(documents, assignments)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one representative row per cluster, with the input columns only. Among duplicate rows, the choice is arbitrary."""
    clusters = _cluster_fingerprints(
        _fingerprint_documents(documents, shingle_words), max_distance, PAGE_SIZE
    )
    representatives = clusters.filter("first = leader").selectExpr("leader AS document")
    keyed = documents.select(document_key(), struct("*").alias("row"))
    return (
        keyed.join(representatives, "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    return documents.select(
        document_key(), simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest document key (`first`) and cluster representative (`leader`).

    Fingerprints are deduplicated first, so identical ones are never searched repeatedly or paired with each other.
    """
    sort_key = make_struct(unidentified=isnull("document.doc_id"), document="document")
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = materialise(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, page_size
        )
    )
    components = connected_components(edges.selectExpr("string(one)", "string(other)"))
    clustered = distinct_fingerprints.join(
        components.selectExpr("bigint(node) AS fingerprint", "component"), "fingerprint"
    )
    representatives = with_salted_aggregates(
        clustered, ["component"], "fingerprint", leader=(F.min("first"), F.min)
    )
    return distinct_fingerprints.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "first.document AS first",
        "coalesce(leader, first).document AS leader",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, WHITE_SPACE)
    n_words = np.diff(words.text_bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    first_word = concat_ranges(words.text_bounds[:-1], n_shingles)
    text_index = bounds_to_segment_ids(lengths_to_bounds(n_shingles))
    starts = words.word_bounds[first_word]
    ends = (
        words.word_bounds[
            np.minimum(first_word + shingle_words, words.text_bounds[text_index + 1])
        ]
        - 1
    )

    buffer = words.spaced.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int32)
    for offset in range(0, len(first_word), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            buffer[start:end]
            for start, end in zip(
                starts[batch].tolist(), ends[batch].tolist(), strict=True
            )
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        # Sum four 16-bit counters at a time in each uint64; a batch is too small to overflow them.
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .astype(np.uint16)
            .view(np.uint64)
        )
        text_starts = np.flatnonzero(np.diff(text_index[batch], prepend=-1))
        bit_counts[text_index[batch][text_starts]] += np.add.reduceat(
            bits.reshape(-1, 16), text_starts
        ).view(np.uint16)
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())
