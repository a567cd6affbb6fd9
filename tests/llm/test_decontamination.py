import random
import re

import pytest

from tallyhouse.llm import decontamination, queries, sql
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    hit_positions,
)
from tallyhouse.operators.frames import create_literal_df
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples

PASSAGE = " ".join(f"word{i}" for i in range(13))


@pytest.fixture
def items(spark):
    return lambda rows: create_literal_df(
        spark, rows, "item_id bigint, text string"
    ).selectExpr("*", "1 AS words")


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_contamination_brute_force(doc_id, text, benchmark, window_words):
    words = tokenize_words(text)
    hit_words = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        item_words = tokenize_words(item_text)
        width = min(len(item_words), window_words)
        windows = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if width
        ]
        for start in range(len(words)):
            if words[start : start + width] in windows:
                hit_words |= set(range(start, start + width))
                item_ids |= {item_id} - {None}
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "hit_words": sorted(hit_words),
        "item_ids": sorted(item_ids),
    }


def test_report_matches_sql(spark, data_dir, stated):
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir), stated(sql.BENCHMARK_OVERLAP)
    )


@pytest.mark.parametrize("window_words", [2, 5, 13])
def test_matches_brute_force_with_saturated_bitmap_filter(
    documents, items, monkeypatch, window_words
):
    monkeypatch.setattr(decontamination, "_BITMAP_BITS", 64)
    monkeypatch.setattr(decontamination, "_WORDS_AT_ONCE", 100)
    monkeypatch.setattr(decontamination, "_PROBES_AT_ONCE", 70)
    rng = random.Random(1)
    # The last two words share a prefix, suffix and length, so their hashes collide.
    vocabulary = [
        "a",
        "B",
        "é",
        "É",
        "7",
        "a-a",
        "\n",
        "beginning0andending",
        "beginning1andending",
    ]

    def random_text(max_words):
        return " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))

    benchmark = [(i, random_text(9)) for i in range(40)] + [
        (3, "7 7"),
        (3, "7 7"),
        (None, "b, é"),
        (99, None),
    ]
    rows = [(i, random_text(60)) for i in range(80)] + [
        (80, None),
        (81, "7 7"),
        (81, "7 7"),
        (None, "B É é"),
    ]
    benchmark += [(100 + doc_id, text[40:200]) for doc_id, text in rows[:20]]
    rows.append((82, " ".join(text for _, text in rows[:20])))
    result_df = find_contamination(
        documents(rows), items(benchmark), window_words
    ).withColumn("hit_words", hit_positions())
    expected = [
        find_contamination_brute_force(*row, benchmark, window_words) for row in rows
    ]
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)


def test_threshold_boundaries_and_match_at_end_of_long_text(documents, items):
    texts = [
        "x " * 247 + PASSAGE,
        "x " * 248 + PASSAGE,
        PASSAGE.removesuffix("2"),
        "x " * 2_000_000 + PASSAGE.upper(),
    ]
    result_df = find_contamination(
        documents(texts), items([(7, f"before {PASSAGE} after")])
    )
    assert collect_sorted_tuples(
        result_df.selectExpr("doc_id", "n_hit", "contaminated")
    ) == [
        (0, 13, True),
        (1, 13, False),
        (2, 0, False),
        (3, 13, False),
    ]


def test_fully_contaminated_text_and_passage_shared_by_many_items(documents, items):
    benchmark_df = items(
        [(-1, "0 " * 13), *((i, f"{PASSAGE} {PASSAGE}") for i in range(10_000))]
    )
    docs_df = documents(["0 " * 2_000_000, f"{PASSAGE} " * 1000, "clean"])
    result_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "n_hit", "size(hit_masks)", "size(item_ids)"
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 2_000_000, 31_250, 1),
        (1, 13_000, 204, 10_000),
        (2, 0, 0, 0),
    ]
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_empty_tables(documents, items):
    assert find_contamination(documents([]), items([(1, PASSAGE)])).collect() == []
    assert collect_sorted_tuples(
        find_contamination(documents([PASSAGE]), items([])), "n_words", "contaminated"
    ) == [(13, False)]
