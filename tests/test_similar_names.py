"""Test the fuzzy name join against a brute-force comparison of all pairs. All names are synthetic."""

import random

import pytest

from tallyhouse.operators.similar_names import (
    join_on_signature,
    build_signatures,
    find_similar_names,
)

SYLLABLES = [consonant + vowel for consonant in "BCDGLMNPRSTV" for vowel in "AEIOU"]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def find_similar_pairs_brute_force(query_rows, reference_rows):
    scored_pairs = (
        (
            state,
            query_name,
            reference_name,
            edit_distance(query_name, reference_name),
            max(len(query_name), len(reference_name)),
        )
        for state, query_name in set(query_rows)
        for reference_state, reference_name in set(reference_rows)
        if state and state == reference_state and query_name and reference_name
    )
    return sorted(
        (*key, 1 - distance / max_length)
        for *key, distance, max_length in scored_pairs
        if 5 * distance <= 2 * max_length
    )


def tables(spark, *row_lists):
    return [
        spark.createDataFrame(rows, "sg_uf string, name string").coalesce(1)
        for rows in row_lists
    ]


def add_typos(name: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, len(name) // 2 + 1)):
        index = rng.randint(0, len(name))
        name = (
            name[:index]
            + rng.choice(["", "A", "B", "Z"])
            + name[index + rng.randint(0, 1) :]
        )
    return name


def place_names(count: int, rng: random.Random):
    return [("AA", "".join(rng.choices(SYLLABLES, k=5))) for _ in range(count)]


@pytest.mark.parametrize("pieces", [1, 2, 3, 4])
def test_every_signature_size_finds_all_similar_pairs(spark, pieces):
    rng = random.Random(pieces)
    reference_rows = [
        (rng.choice("XY"), "".join(rng.choices("ABCD", k=rng.randint(1, 16))))
        for _ in range(160)
    ]
    query_rows = [(state, add_typos(name, rng)) for state, name in reference_rows]
    edge_cases = [
        ("X", ""),
        ("X", None),
        (None, "ABCD"),
        reference_rows[0],
        reference_rows[0],
    ]
    matches_df = find_similar_names(
        *tables(spark, query_rows + edge_cases, reference_rows + edge_cases),
        piece_counts=[pieces],
    )
    assert sorted(map(tuple, matches_df.collect())) == find_similar_pairs_brute_force(
        query_rows + edge_cases, reference_rows + edge_cases
    )


def test_state_with_many_names_gets_fewer_candidate_pairs_and_same_matches(spark):
    rng = random.Random(7)
    small_state_rows = [("BB", "PORTOVELHO"), ("BB", "PORTOBELO")]
    input_dfs = tables(
        spark,
        place_names(2_000, rng) + small_state_rows,
        place_names(12_000, rng) + small_state_rows,
    )
    assert (
        3 * join_on_signature(*build_signatures(*input_dfs)).count()
        < join_on_signature(*build_signatures(*input_dfs, [1])).count()
    )
    assert sorted(find_similar_names(*input_dfs).collect()) == sorted(
        find_similar_names(*input_dfs, [1]).collect()
    )


def test_empty_input_returns_no_pairs(spark):
    assert find_similar_names(*tables(spark, [], [("AA", "LAGOA")])).collect() == []


def test_rejects_zero_piece_count(spark):
    with pytest.raises(ValueError, match="at least one piece"):
        find_similar_names(*tables(spark, [], []), piece_counts=[0])
