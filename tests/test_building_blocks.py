"""Test the generic operators against brute-force results, forcing the work across many tasks."""

import random
from itertools import product

import duckdb
import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import expand_grouping_sets, create_literal_df
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.operators.similar_names import find_similar_names
from tallyhouse.runtime import run_concurrently
from tests.support.compare import collect_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def group_by_label(labels_df) -> set[frozenset]:
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(labels_df):
        nodes_by_component.setdefault(component, []).append(node)
    return set(map(frozenset, nodes_by_component.values()))


def test_connected_components_on_chains_stars_and_random_edges(spark, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(1)
    chain = [f"c{number}" for number in rng.sample(range(600), 600)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(("hub", f"s{number}") for number in range(300)),
        ("loop", "loop"),
    ]
    edges += [
        (f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)
    ] * 2
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected.update(dict.fromkeys(merged, merged))
    labels_df = connected_components(
        create_literal_df(spark, edges, "a string, b string"), edges_in_memory=40
    )
    assert group_by_label(labels_df) == set(expected.values())


def test_connected_components_on_empty_input(spark):
    assert (
        collect_sorted_tuples(
            connected_components(create_literal_df(spark, [], "a string, b string"))
        )
        == []
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    group_sizes = {"large": 500, None: 40, "single": 1}
    rows = [
        (group, 1000 - index)
        for group, size in group_sizes.items()
        for index in range(size)
    ]
    numbered_df = with_row_numbers(
        create_literal_df(spark, rows, "name string, value int"), ["name"], ["value"]
    )
    assert set(collect_sorted_tuples(numbered_df)) == {
        (group, value, value - 1000 + group_sizes[group], group_sizes[group])
        for group, value in rows
    }


def test_find_similar_names_matches_brute_force(spark):
    rng = random.Random(2)
    short_names = [
        "".join(letters)
        for length in range(5)
        for letters in product("AB", repeat=length)
    ]
    query_names, reference_names = (
        short_names
        + ["".join(rng.choices("ABC", k=rng.randint(5, 16))) for _ in range(300)]
        for _ in range(2)
    )
    all_pairs_sql = """SELECT a, b, 1 - levenshtein(a, b) / greatest(len(a), len(b))
                   FROM (SELECT a, unnest($2) AS b FROM unnest($1) AS names(a))
                   WHERE a != '' AND 5 * levenshtein(a, b) <= 2 * greatest(len(a), len(b))"""
    expected = {
        ("AA", *pair)
        for pair in duckdb.execute(
            all_pairs_sql, [query_names, reference_names]
        ).fetchall()
    }
    matches_df = find_similar_names(
        create_literal_df(
            spark,
            [("AA", name) for name in [*query_names, None]],
            "state string, name string",
        ),
        create_literal_df(
            spark, product(["AA", "BB"], reference_names), "state string, name string"
        ),
    )
    assert len(expected) > 1000 and collect_sorted_tuples(matches_df) == sorted(
        expected
    )


def test_expand_grouping_sets_nulls_columns_outside_each_set(spark):
    df = create_literal_df(spark, [("AA", 7, 3)], "state string, city int, votes int")
    expanded_df = expand_grouping_sets(
        df,
        {"city": ("state", "city"), "state": ("state",), "all": ()},
        ("state", "city"),
    )
    assert collect_sorted_tuples(expanded_df) == [
        ("all", None, None, 3),
        ("city", "AA", 7, 3),
        ("state", "AA", None, 3),
    ]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]
