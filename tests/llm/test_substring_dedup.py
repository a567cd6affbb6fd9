import random
import re
import tracemalloc
from hashlib import sha256
from math import inf

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, substring_dedup
from tallyhouse.llm.anchors import iter_anchored_fragments
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.support.compare import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    collect_sorted_tuples,
)

REPETITIVE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"\0" * 40, b"ab" * 35, b"a" * 70]),
    max_size=12,
)


def dedup_substrings_brute_force(rows, length):
    texts = [
        (inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_order, text in sorted(texts, reverse=True):
        first_doc_by_window |= dict.fromkeys(
            (text[i : i + length] for i in range(len(text) - length + 1)), doc_order
        )
    for (doc_id, _), (doc_order, text) in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first_doc_by_window[text[i : i + length]] < doc_order:
                duplicate_mask[i : i + length] = b"x" * length
        removed = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        kept = b"".join(
            text[match.start() : match.end()]
            for match in re.finditer(b"\0+", duplicate_mask)
        )
        yield {"doc_id": doc_id, "n_bytes": len(text), "removed": removed, "kept": kept}


def test_report_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, size, size - len(kept), len(removed), sha256(kept).hexdigest())
        for doc_id, size, removed, kept in map(
            dict.values, dedup_substrings_brute_force(rows, 50)
        )
    ]
    assert collect_sorted_tuples(
        queries.repeated_substrings(spark, data_dir)
    ) == sorted(expected)


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None)
@given(REPETITIVE_CHUNKS_STRATEGY.map(b"".join), st.integers(8, 500))
def test_buckets_form_the_suffix_array(text, bucket_size):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize("length", [8, 21, 50])
def test_fragments_cover_every_window_once_and_equal_windows_share_a_key(length):
    rng = random.Random(1)
    passages = [rng.randbytes(rng.randint(1, 90)) for _ in range(30)] + [b"a" * 80]
    text = b"".join(rng.choices(passages, k=1500))
    key_by_window, window_starts = {}, []
    for batch in iter_anchored_fragments(
        np.frombuffer(text, np.uint8), np.array([0, 3, 1000, len(text)]), length
    ):
        for start, num_windows, key in zip(*batch, strict=True):
            window_starts += range(start, start + num_windows)
            assert all(
                key_by_window.setdefault(text[i : i + length], key) == key
                for i in range(start, start + num_windows)
            )
    assert window_starts == [
        *range(3, 1001 - length),
        *range(1000, len(text) + 1 - length),
    ]


@pytest.mark.parametrize(
    "division", [{}, {"hot_anchor": 3, "block_bytes": 3000}, {"block_bytes": 2000}]
)
def test_edge_case_rows_match_brute_force_regardless_of_partitioning(
    documents, division
):
    rng = random.Random(2)
    passages = [
        "".join(rng.choices("abé世 ", k=rng.randint(1, 40))) for _ in range(12)
    ] + ["z" * 150]
    rows = [
        (rng.randint(-5, 70), "".join(rng.choices(passages, k=rng.randint(0, 9))))
        for _ in range(90)
    ]
    repeated_text = "only this document has these words, but it has them twice. " * 2
    rows += [
        (None, passages[-1]),
        (None, repeated_text.upper()),
        (None, repeated_text.upper()),
        (80, None),
        (81, repeated_text),
        (81, repeated_text),
    ]
    rows += [
        (82, repeated_text[:49]),
        (83, repeated_text[:50]),
        (84, repeated_text[:25]),
        (85, repeated_text[25:50]),
    ]
    cleaned_df = remove_repeated_substrings(documents(rows), **division)
    assert "note" in cleaned_df.columns
    assert_same_rows(
        collect_rows(cleaned_df.select("doc_id", "n_bytes", "removed", "kept")),
        list(dedup_substrings_brute_force(rows, 50)),
    )


def test_very_long_texts(documents):
    long_text = random.Random(3).randbytes(700_000).hex()
    cleaned_df = remove_repeated_substrings(
        documents([long_text, f"new {long_text[-100:]} end"])
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "kept") == [
        (0, long_text.encode()),
        (1, b"new  end"),
    ]


def test_long_runs_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_THINNED_BYTES", 2_000_000)
    texts = [
        "=" * 50,
        "x" + "=" * 90_000 + "y",
        "ab" * 25,
        "ab" * 45_000 + "a",
        "abc" * 9000,
        "abc" * 9000 + "=" * 49,
    ]
    cleaned_df = remove_repeated_substrings(documents(texts)).select(
        "doc_id", "n_bytes", "removed", "kept"
    )
    assert_same_rows(
        collect_rows(cleaned_df),
        list(dedup_substrings_brute_force(list(enumerate(texts)), 50)),
    )


@pytest.mark.parametrize("run", [b"==", b"ab"])
def test_long_run_has_bounded_memory_and_shuffle_size(run):
    job = substring_dedup._SubstringDedupJob(
        50, 1, substring_dedup.BLOCK_BYTES, substring_dedup.HOT_ANCHOR_THRESHOLD
    )
    block = pa.table(
        {"block": [0], "doc_order": [0], "text": [run * 1_000_000], "others": [0]}
    )
    shared_anchors = job.find_shared(job.count_anchors(block))
    tracemalloc.start()
    fragments = job.send_fragments(block, shared_anchors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 200 << 20 and fragments.nbytes < 20_000


def test_final_plan_scans_input_once(spark, tiny_dir):
    report_df = queries.repeated_substrings(spark, tiny_dir)
    report_df.collect()
    final_plan = (
        report_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert final_plan.count("FileScan") == 1


def test_empty_table(documents):
    assert remove_repeated_substrings(documents([])).collect() == []
