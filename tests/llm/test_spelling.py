import random
from itertools import product

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.spelling import group_variants, extract_word_occurrences
from tallyhouse.llm.trie_frontier import find_one_edit_pairs
from tallyhouse.operators.frames import create_literal_df
from tests.llm import plain
from tests.support.compare import read_input_rows, collect_sorted_tuples


def collect_one_edit_pairs(spark, words):
    return sorted(
        map(
            sorted,
            find_one_edit_pairs(
                create_literal_df(spark, zip(words), "word string")
            ).collect(),
        )
    )


def test_dense_vocabulary_yields_each_pair_once(spark):
    rng = random.Random(0)
    words = {
        "".join(letters)
        for size in range(1, 5)
        for letters in product("aé", repeat=size)
    }
    words |= {
        "".join(rng.choices("abé𝔷", (5, 3, 1, 1), k=rng.randint(5, 11)))
        for _ in range(6000)
    }
    neighbors = plain.find_one_edit_neighbors(words)
    assert collect_one_edit_pairs(spark, words) == sorted(
        [word, neighbor]
        for word in neighbors
        for neighbor in neighbors[word]
        if word < neighbor
    )


def test_finds_one_edit_pairs_of_very_long_words(spark):
    base = "".join(random.Random(1).choices("abc", k=200_000))
    variants = [
        base[:-1],
        base[1:],
        base[:150_000] + "x" + base[150_001:],
        base[:70_000] + "y" + base[70_000:],
    ]
    two_edit_variant = base[:150_000] + "zz" + base[150_002:]
    assert collect_one_edit_pairs(spark, [base, two_edit_variant, *variants]) == sorted(
        sorted([base, variant]) for variant in variants
    )


def test_assigns_forms_and_roots_and_breaks_ties(spark, documents):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelink": 20,
        "spelinks": 2,
        "spellinh": 201,
        "spellingg": 1,
    }
    counts |= {
        "bandanas": 20,
        "bandanes": 20,
        "bandanos": 2,
        "Élégante": 2,
        "élégante": 20,
        "short": 9,
        "shirt": 90,
    }
    texts = [
        f"{word.upper() if word.isascii() else word},3" * count
        for word, count in counts.items()
    ]
    rows = [
        *enumerate(texts),
        (None, "repeated"),
        (None, "repeated"),
        (50, None),
        (51, ""),
    ]
    assert collect_sorted_tuples(
        group_variants(extract_word_occurrences(documents(rows)))
    ) == [
        ("bandanas", None, "bandanas", 20, 2, None),
        ("bandanes", None, "bandanes", 20, 2, None),
        ("bandanos", "bandanas", "bandanas", 2, 2, 20),
        ("repeated", None, "repeated", 2, 0, None),
        ("speling", "spelling", "spelling", 200, 2, 2000),
        ("spelink", "speling", "spelling", 20, 2, 200),
        ("spelinks", "spelink", "spelling", 2, 1, 20),
        ("spelling", None, "spelling", 2000, 2, None),
        ("spellinh", None, "spellinh", 201, 1, None),
        ("Élégante", "élégante", "élégante", 2, 1, 20),
        ("élégante", None, "élégante", 20, 1, None),
    ]


def test_empty_table_and_invalid_dominance(documents):
    variants_df = group_variants(extract_word_occurrences(documents([])))
    assert variants_df.collect() == [] and variants_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
    with pytest.raises(ValueError, match="circle"):
        group_variants(extract_word_occurrences(documents([])), dominance=1)


def test_report_matches_brute_force(spark, data_dir):
    tokens = [
        token
        for row in read_input_rows(data_dir, "documents")
        for token in plain.tokenize_words(row["text"])
    ]
    assert collect_sorted_tuples(
        queries.spelling_variants(spark, data_dir)
    ) == plain.find_spelling_variants(tokens)
