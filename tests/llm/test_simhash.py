import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import hamming_index, queries
from tallyhouse.llm.hamming_index import find_spanning_edges
from tallyhouse.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.operators.frames import create_literal_df
from tests.support.compare import read_input_rows, collect_sorted_tuples


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def propagate_min_labels(labels, pairs):
    labels, changed = list(labels), True
    while changed:
        changed = False
        for src, dst in pairs:
            changed |= labels[src] != labels[dst]
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def make_fingerprint_df(spark, values):
    return create_literal_df(
        spark, zip(values.view(np.int64).tolist()), "fingerprint bigint"
    )


def test_report_matches_brute_force(spark, data_dir):
    rows = read_input_rows(data_dir, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    components = propagate_min_labels(ids, find_near_duplicate_pairs(fingerprints, 2))
    expected = sorted(
        zip(ids, (f"{value:016x}" for value in fingerprints), components, strict=True)
    )
    assert collect_sorted_tuples(queries.near_duplicates(spark, data_dir)) == expected


@pytest.mark.parametrize(("distance", "page_size"), [(2, 4), (3, 300)])
def test_index_components_match_all_pairs_components(spark, distance, page_size):
    rng = np.random.default_rng(1)
    bit_flips = np.uint64(1) << rng.integers(64, size=(40, 30, 4), dtype=np.uint64)
    steps = np.bitwise_xor.reduce(
        bit_flips * (rng.random(bit_flips.shape) < 0.6), axis=2
    )
    centers = rng.integers(1 << 64, size=(40, 1), dtype=np.uint64)
    dense = np.arange(256, dtype=np.uint64) << np.uint64(56)
    values = np.unique(
        np.concatenate(
            [
                (centers ^ np.bitwise_xor.accumulate(steps, axis=1)).ravel(),
                dense,
                ~dense,
            ]
        )
    )

    edges = find_spanning_edges(
        make_fingerprint_df(spark, values), distance, page_size
    ).collect()
    actual_pairs = np.searchsorted(
        values, np.array(edges, np.int64).view(np.uint64)
    ).tolist()
    nodes = range(len(values))
    assert propagate_min_labels(nodes, actual_pairs) == propagate_min_labels(
        nodes, find_near_duplicate_pairs(values, distance)
    )


def test_upper_nodes_prune_most_page_pairs(spark):
    values = np.unique(
        np.random.default_rng(2).integers(1 << 64, size=8000, dtype=np.uint64)
    )
    pages_df = (
        hamming_index._build_pages(make_fingerprint_df(spark, values), 8)
        .drop("ranks")
        .checkpoint()
    )
    assert (
        hamming_index._find_candidate_page_pairs(pages_df, 2).count()
        < 0.1 * pages_df.count() ** 2 / 2
    )


def test_clusters_edge_case_rows(documents):
    long_text = " ".join(f"w{i % 70_001}" for i in range(150_000))
    rows = [
        (1, None),
        (2, " \n"),
        (3, "One  two"),
        (3, "One  two"),
        (None, "one\ttwo"),
        (4, long_text),
        (5, long_text + " x"),
    ]
    clusters_df = cluster_near_duplicates(documents(rows))
    actual = collect_sorted_tuples(
        clusters_df, "doc_id", "text", "fingerprint", "component_id", "representative"
    )
    assert all(
        fingerprint % (1 << 64) == reference_simhash(text)
        for _, text, fingerprint, *_ in actual
    )
    assert [(doc_id, *assignment) for doc_id, _, _, *assignment in actual] == [
        (None, 3, False),
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (3, 3, True),
        (4, 4, True),
        (5, 4, False),
    ]


def test_keeps_one_row_per_cluster(documents):
    long_text = " ".join(f"w{i}" for i in range(2000))
    texts = [
        f"{long_text} {' '.join(map(str, range(extra_words)))}"
        for extra_words in range(0, 400, 10)
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    representative_ids = sorted(
        set(
            propagate_min_labels(
                range(len(texts)), find_near_duplicate_pairs(fingerprints, 2)
            )
        )
    )
    assert 1 < len(representative_ids) < len(set(fingerprints))

    edge_case_rows = [
        (50, "One two"),
        (50, "One two"),
        (None, "one\ttwo"),
        (None, "alone"),
        (51, None),
        (52, ""),
    ]
    input_df = documents([*enumerate(texts), *edge_case_rows])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, *representative_ids, 50, 51]


def test_empty_table(documents):
    assert cluster_near_duplicates(documents([])).collect() == []
