from collections import Counter
from itertools import pairwise, product
from math import log10, prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import hidden_markov, lm_scoring, queries
from tallyhouse.llm.arrays import binary_array, lengths_to_bounds
from tallyhouse.llm.hidden_markov import HiddenMarkovModel
from tallyhouse.llm.lm_scoring import END_TOKEN, score_texts, train_language_model
from tests.support.compare import read_input_rows, collect_sorted_tuples

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 1]]


def tokenize_with_end_marker(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def enumerate_weighted_paths(model, sequence):
    for path in product(range(len(model.start)), repeat=len(sequence)):
        transition_prob = prod(
            model.transitions[transition] for transition in pairwise(path)
        )
        yield path, model.start[path[0]] * transition_prob * model.emissions[
            sequence, path
        ].prod()


def make_random_hmm_and_sequences(lengths):
    rng = np.random.default_rng(2)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    return (
        model,
        rng.integers(4, size=sum(lengths), dtype=np.uint16),
        lengths_to_bounds(lengths),
    )


@pytest.fixture
def work(monkeypatch):
    """Count the symbols and steps processed by the forward recursion and the transfer matrix computation."""
    counters = Counter()

    def instrument(name):
        method = getattr(HiddenMarkovModel, f"_{name}")

        def wrapper(model, symbols, steps, *args):
            counters.update({name: len(symbols), "steps": len(steps) - 1})
            return method(model, symbols, steps, *args)

        return wrapper

    for name in ("forward", "transfers"):
        monkeypatch.setattr(HiddenMarkovModel, f"_{name}", instrument(name))
    return counters


@pytest.mark.parametrize("segment", [1, 2, 3, 100])
def test_forward_backward_matches_brute_force_for_any_segment_length(
    monkeypatch, segment
):
    monkeypatch.setattr(hidden_markov, "_SYMBOLS_AT_ONCE", 4)
    rng = np.random.default_rng(1)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        paths = dict(enumerate_weighted_paths(model, sequence))
        likelihoods.append(sum(paths.values()))
        for path, weight in paths.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, path * 2), weight / likelihoods[-1])

    packed = np.concatenate(SEQUENCES), lengths_to_bounds(
        [len(sequence) for sequence in SEQUENCES]
    )
    assert model.log10_likelihoods(*packed, segment) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(*packed, segment) == pytest.approx(counts)


@pytest.mark.parametrize(
    "method", [HiddenMarkovModel.log10_likelihoods, HiddenMarkovModel.expected_counts]
)
def test_only_outlier_length_sequence_is_segmented(work, method):
    model, symbols, bounds = make_random_hmm_and_sequences(
        [7, *range(1500, 1560), 20_000, 1]
    )
    actual = method(model, symbols, bounds)
    assert (work["forward"], work["transfers"]) == (len(symbols), 20_000)
    for segment in (100, 20_000):
        assert actual == pytest.approx(
            method(model, symbols, bounds, segment), rel=1e-10
        )


def test_training_batches_long_sequences_together_regardless_of_position(work):
    model, symbols, bounds = make_random_hmm_and_sequences([2000, *[100] * 400] * 60)
    batch = pa.record_batch([binary_array(symbols, bounds)], ["symbols"])
    (counts,) = hidden_markov._compute_expected_counts(
        iter([batch]), model, ["a", "b", "c"]
    )
    assert work["transfers"] == 0 and work["steps"] < 2500
    assert sum(counts[state].to_numpy() for state in "abc")[4:] == pytest.approx(
        np.bincount(symbols)
    )


def test_batched_scores_match_individual_scores(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_BLOCK_BYTES", 8)
    hmm, _, _ = make_random_hmm_and_sequences([1])
    lexicon = lm_scoring._Lexicon(
        pa.array([END_TOKEN, b"a", b"b", b"c"]), np.array([9, 7, 5, 2]), 3
    )
    texts = pa.array(
        ["a b new c", None, "", "C other a A " * 3, "x" * 100, " ", "b new", "c"]
    )
    individual = [
        lm_scoring._score_block(texts[i : i + 1], lexicon, hmm)[0].as_py()
        for i in range(len(texts))
    ]
    batched = lm_scoring._score_block(texts, lexicon, hmm).to_pylist()
    assert batched == [
        row | {"chain_score": pytest.approx(row["chain_score"], rel=1e-12)}
        for row in individual
    ]
    assert batched[3]["rare"] == [b"other"] * 3


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    tokens_by_doc = {
        row["doc_id"]: tokenize_with_end_marker(row["text"])
        for row in read_input_rows(data_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()

    report = queries.text_likelihoods(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(tokens_by_doc)
    for row in report:
        tokens = tokens_by_doc[row.doc_id]
        unigram_score = sum(
            log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-10)
    held_out_rows = [row for row in report if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_edge_case_row_scores_match_full_model_probability(documents):
    rows = [
        (1, "a b a c"),
        (1, "a b a c"),
        (2, "A d d e\tb"),
        (3, None),
        (4, " "),
        (None, "c a"),
    ]
    model = train_language_model(
        documents(rows), states=2, passes=2, emitted_tokens=1, frequent_tokens=2
    )
    # Only "a" gets its own symbol. The other words share a class, which also has one out-of-vocabulary entry.
    smoothed_counts = {b"b": 3.5, b"c": 3.5, b"d": 2.5, b"e": 1.5, b"new": 0.5}

    scored_rows = score_texts(documents([*rows, (5, "new e new")]), model).collect()
    assert len(scored_rows) == 7
    for row in scored_rows:
        tokens = tokenize_with_end_marker(row.text)
        symbols = [{END_TOKEN: 0, b"a": 1}.get(token, 2) for token in tokens]
        in_class_prob = prod(
            smoothed_counts[token] / sum(smoothed_counts.values())
            for token in tokens
            if token in smoothed_counts
        )
        assert 10**row.score == pytest.approx(
            in_class_prob
            * sum(dict(enumerate_weighted_paths(model.chain, symbols)).values())
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            len(tokens) - tokens.count(b"new"),
        )

    (long_text_row,) = score_texts(documents(["a d " * 500_000]), model).collect()
    assert (
        long_text_row.n_tokens == 1_000_001
        and -3_000_000 < long_text_row.score < -100_000
    )


def test_token_length_does_not_affect_scores(documents):
    def compute_scores(word):
        docs_df = documents([f"{word} b {word} c {word}", f"{word} b c b"])
        return collect_sorted_tuples(
            score_texts(docs_df, train_language_model(docs_df, states=2, passes=1)),
            "score",
            "base_score",
        )

    assert np.array(compute_scores("x" * 5000)) == pytest.approx(
        np.array(compute_scores("x"))
    )


def test_uncapped_emission_vocabulary_includes_all_repeated_tokens(documents):
    docs_df = documents([" ".join(map(str, range(70_000)))] * 2)
    model = train_language_model(
        docs_df, states=2, passes=1, emitted_tokens=None, frequent_tokens=1
    )
    row = score_texts(docs_df, model).first()
    assert len(model.chain.emissions) == 70_002 and row.score > row.base_score


def test_empty_tables(documents):
    model = train_language_model(documents([]), passes=1)
    assert score_texts(documents([]), model).collect() == []
    assert collect_sorted_tuples(
        score_texts(documents(["a"]), model), "n_tokens", "n_known", "base_score"
    ) == [(2, 0, 0.0)]
