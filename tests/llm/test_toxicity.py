import random
from zlib import crc32

import numpy as np
import pytest

from tallyhouse.llm import queries, recurrent
from tallyhouse.llm.toxicity import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.operators.frames import create_literal_df
from tests.llm import plain
from tests.support.compare import read_input_rows, collect_sorted_tuples

# Synthetic test data: words starting with "grumbl" are placeholders for toxic terms.
TOXIC_WORDS = ["grumble", "grumbler", "grumbling", "grumbled"]


def make_random_text(rng, num_words):
    return " ".join(
        "".join(rng.choices(["la", "to", "mi", "ne", "sa"], k=3))
        for _ in range(num_words)
    )


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    texts = [
        (
            doc_id,
            f"{make_random_text(rng, rng.randrange(60))} {rng.choice(TOXIC_WORDS) * toxic} {make_random_text(rng, 5)}",
        )
        for doc_id, toxic in labels
    ]
    edge_case_labels = [(0, 1), (1, None), (None, 1), (999, 1)]
    return train_toxicity_model(
        create_literal_df(spark, [*texts, (999, None)], "doc_id bigint, text string"),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_gradients_match_finite_differences_and_padding_has_no_effect():
    rng = np.random.default_rng(1)
    network = recurrent.BiGRUNetwork(
        *(param.astype(float) for param in recurrent.init_network(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    targets = np.array([1, 0])

    def compute_loss():
        logits = recurrent.compute_logits(network, inputs, mask)
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    network_grads, input_grads = recurrent.compute_gradients(
        network, inputs, mask, targets
    )
    for values, grads in zip(
        [*network, inputs], [*network_grads, input_grads], strict=True
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-5
            )
            values[index] -= 1e-7
    unpadded_logits = recurrent.compute_logits(network, inputs[:3], mask[:3])
    assert recurrent.compute_logits(network, inputs, mask)[1] == pytest.approx(
        unpadded_logits[1]
    )


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    report = queries.toxicity_scores(spark, data_dir).collect()
    assert len(report) == len(read_input_rows(data_dir, "documents"))
    for row in report:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label, min_recall in ((0, 0.95), (1, 0.6)):
        predictions = [
            row.predicted
            for row in report
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_detects_unseen_spelling_at_every_position(model, documents):
    words = make_random_text(random.Random(2), 2 * WINDOW_WORDS + 3).split()
    texts = [
        " ".join([*words[:i], "GRUMBLES!", *words[i:]]) for i in range(len(words) + 1)
    ]
    assert score_toxicity(documents(texts), model).filter("score < 0.5").collect() == []


def test_scores_edge_case_rows(model, documents):
    long_text = make_random_text(random.Random(3), 400_000)
    rows = [(1, None), (2, ""), (3, "?!"), (4, long_text), (5, f"{long_text} grumble")]
    rows += [(6, "grumble"), (6, "grumble"), (None, "la")]
    scores = collect_sorted_tuples(
        score_toxicity(documents(rows), model), "doc_id", "score"
    )
    assert scores[1:4] == [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [5, 6, 6]


def test_learns_labels_from_very_long_texts(spark, documents):
    rng = random.Random(4)
    toxic_texts = [
        f"{make_random_text(rng, 9)} {rng.choice(TOXIC_WORDS)}" for _ in range(30)
    ]
    documents_df = documents(
        [*toxic_texts, *(make_random_text(rng, 20_000) for _ in range(30))]
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(60)]
    )
    model = train_toxicity_model(
        documents_df, labels_df, sample_bytes=100_000, excerpt_bytes=4000
    )
    assert collect_sorted_tuples(
        score_toxicity(documents_df, model).filter("score >= 0.5"), "doc_id"
    ) == list(zip(range(30)))


def reference_window_score(model, words):
    network = model.network

    def sum_embeddings(table, hashes):
        indices = table.known.get_indexer(np.array(hashes, np.uint64))
        return table.vectors[:, indices[indices >= 0]].sum(axis=1)

    def iter_hidden_states(direction, inputs):
        state = np.zeros(network.state_weights.shape[-1])
        for features in inputs:
            input_proj = np.split(
                network.input_weights[direction] @ features
                + network.gate_bias[direction, :, 0],
                3,
            )
            hidden_proj = np.split(network.state_weights[direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    word_embeddings = [
        sum_embeddings(model.words, [plain.hash_word(word)]) for word in words
    ]
    inputs = np.hstack(
        [
            word_embeddings,
            [
                sum_embeddings(
                    model.characters, plain.hash_char_ngrams(word, (4, 6, 8))
                )
                for word in words
            ],
        ]
    )
    bidirectional_states = np.hstack(
        [
            list(iter_hidden_states(0, inputs)),
            list(iter_hidden_states(1, inputs[::-1]))[::-1],
        ]
    )
    pooled = np.average(
        bidirectional_states,
        axis=0,
        weights=np.exp(bidirectional_states @ network.heads[0]),
    )
    return 1 / (1 + np.exp(-pooled @ network.heads[1] - network.bias[0]))


def test_scores_match_reference_forward_pass_over_all_windows(model, documents):
    rng = random.Random(5)
    texts = [
        make_random_text(rng, 1),
        make_random_text(rng, 41),
        f"{make_random_text(rng, 140)} Grumblé {make_random_text(rng, 9)}",
    ]
    for row in score_toxicity(documents(texts), model).collect():
        words = row.text.split()
        windows = [
            words[start:][:WINDOW_WORDS]
            for start in range(0, len(words) - WINDOW_WORDS, WINDOW_STRIDE)
        ]
        expected = max(
            reference_window_score(model, window)
            for window in [*windows, words[-WINDOW_WORDS:]]
        )
        assert row.score == pytest.approx(expected, rel=1e-3)


def test_empty_tables(spark, model, documents):
    assert score_toxicity(documents([]), model).collect() == []
    untrained_model = train_toxicity_model(
        documents(["grumble"]), make_labels_df(spark, [])
    )
    assert score_toxicity(documents(["grumble"]), untrained_model).first().score < 0.5
