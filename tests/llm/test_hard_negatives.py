import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.hard_negatives import mine_hard_negatives
from tallyhouse.llm.multi_index import Codebooks, MultiIndex, ScoreWindow
from tallyhouse.operators.frames import create_literal_df
from tests.llm import plain
from tests.support.compare import read_input_rows, collect_sorted_tuples


def embeddings(spark, rows):
    df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(
            ("score", "cell", "shard", "vector", "is_anchor", "rank"), lit("extra")
        )
    )


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(12, 16))[rng.integers(12, size=count)] + rng.normal(
        0, 0.1, (count, 16)
    )


def build_index(vectors):
    codebooks = Codebooks.fit(vectors[:500], 16)
    order = np.argsort(codebooks.cells(vectors))
    return MultiIndex(codebooks, order, vectors[order], codebooks.cells(vectors)[order])


def test_cells_are_visited_once_in_descending_order_of_valid_upper_bounds():
    vectors = np.floor(256 * make_clustered_vectors(2000))
    index = build_index(vectors)
    for query in vectors[:20]:
        cells = list(index.cells_by_bound(query))
        assert [bound for bound, _, _ in cells] == sorted(
            (bound for bound, _, _ in cells), reverse=True
        )
        assert sorted(
            position for _, start, end in cells for position in range(start, end)
        ) == list(range(2000))
        assert all(
            (index.vectors[start:end] @ query).max() <= bound
            for bound, start, end in cells
        )


def test_search_on_clustered_vectors_stops_early_with_exact_results():
    vectors = np.floor(256 * make_clustered_vectors(5000))
    index, num_scored = build_index(vectors), 0
    for query in vectors[:20]:
        scores = (vectors @ query).astype(int)
        window = ScoreWindow(int(0.8 * scores.max()), int(0.95 * scores.max()), 5)
        num_scored += index.search(query, [window], lambda positions: positions >= 0)
        ids_in_window = np.flatnonzero((scores >= window.low) & (scores <= window.high))
        assert (
            window.ids.tolist()
            == sorted(ids_in_window, key=lambda vec_id: (-scores[vec_id], vec_id))[:5]
        )
    assert num_scored < 20 * 5000 / 3


@pytest.mark.parametrize("shard_components", [40, 1000, 1 << 20])
def test_edge_case_rows_and_ties_match_brute_force(spark, settings, shard_components):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = np.random.default_rng(1)
    # Low-cardinality components produce many ties, and a third of the rows share the same vector.
    vectors = [
        (rng.integers(-2, 3, 5) / 4).tolist() if i % 3 else [0.5] * 5
        for i in range(150)
    ]
    rows = [(i - 20, vector, int(rng.integers(3))) for i, vector in enumerate(vectors)]
    rows += [
        (200, None, 1),
        (204, [0.5] * 5, None),
        (208, [0.5, None], 1),
        (None, [0.5] * 5, 1),
        rows[0],
        rows[1],
    ]
    rows += [
        (212, [float("nan")] * 5, 1),
        (216, [float("inf")] * 5, 1),
        (220, [], 1),
        (224, [0.7], 2),
    ]
    rows += [(228, [0.5] * 5, 7), (232, [0.3] * 5, 8), (236, [-0.3] * 5, 8)]
    triples_df = mine_hard_negatives(
        embeddings(spark, rows),
        col("vec_id") % 4 == 0,
        shard_components=shard_components,
    )
    assert (
        collect_sorted_tuples(triples_df)
        == plain.hard_negatives(rows, lambda vec_id: vec_id % 4 == 0)
        != []
    )


@pytest.mark.parametrize("size", [3000, 1_000_000])
def test_large_components_are_scored_exactly_or_rejected(spark, size):
    rows = [
        (i, (size * vector).tolist(), i % 2)
        for i, vector in enumerate(make_clustered_vectors(80))
    ]
    assert collect_sorted_tuples(
        mine_hard_negatives(embeddings(spark, rows), lit(True))
    ) == plain.hard_negatives(rows, np.isreal)
    with pytest.raises(ValueError, match="smaller"):
        mine_hard_negatives(embeddings(spark, [(1, [1e30], 1)]), lit(True))


@pytest.mark.parametrize("rows", [[], [(0, [], 1)], [(0, [0.5], 1), (1, [0.5], 1)]])
def test_too_few_rows_produce_no_triples(spark, rows):
    triples_df = mine_hard_negatives(embeddings(spark, rows), lit(True))
    assert (
        triples_df.collect() == []
        and [dtype for _, dtype in triples_df.dtypes]
        == ["bigint"] * 2 + ["int"] + ["bigint"] * 3
    )


def test_sample_data_matches_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_input_rows(data_dir, "embeddings")
    ]
    expected = plain.hard_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    assert (
        collect_sorted_tuples(queries.training_triples(spark, data_dir, anchor_step=10))
        == expected
        != []
    )
