import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import in_fold, read_table
from tallyhouse.llm.language_id import identify_languages, train_language_identifier
from tallyhouse.llm.training import collect_training_sample, text_reference_columns
from tests.llm import plain
from tests.support.compare import read_input_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def identifier(corpus):
    return train_language_identifier(corpus.filter(~in_fold(1, 3)), rejection_rate=0.05)


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(data_dir, "documents")
    }
    report = queries.languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in report
    )
    eval_rows = [
        row
        for row in report
        if row.held_out and row.lang_pred != "und" and labels[row.doc_id]
    ]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 0
    )


def test_scores_are_calibrated_and_rejection_improves_accuracy(
    corpus, identifier, documents
):
    rng = random.Random(1)
    held_out_rows = corpus.filter(in_fold(1, 3)).collect() * 5
    predictions_df = identify_languages(
        documents([rng.choice(row.text.split()) for row in held_out_rows]), identifier
    )
    outcomes = [
        (row, row.lang_pred == held_out_rows[row.doc_id].lang)
        for row in predictions_df.filter("lang_pred != 'und'").collect()
    ]
    assert abs(sum(row.score - correct for row, correct in outcomes)) < 0.05 * len(
        outcomes
    )
    rejected, accepted = (
        [correct for row, correct in outcomes if row.rejected is flag]
        for flag in (True, False)
    )
    assert sum(rejected) / len(rejected) + 0.15 < sum(accepted) / len(accepted)


def test_edge_case_rows(corpus, identifier, documents):
    german, english = (
        corpus.filter(f"lang = '{lang}' AND n_chars > 2000").first().text
        for lang in ("de", "en")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- ½ …"),
        (4, german),
        (4, german),
        (None, english + german * 500),
        (5, "世"),
    ]
    actual = collect_sorted_tuples(
        identify_languages(documents(rows), identifier),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    undetermined = [(doc_id, "und", True) for doc_id in (1, 2, 3)]
    assert actual[:-1] == [
        (None, "de", False),
        *undetermined,
        (4, "de", False),
        (4, "de", False),
    ]
    assert actual[-1][1] in identifier.languages


def test_empty_tables(documents, identifier):
    assert identify_languages(documents([]), identifier).collect() == []
    untrained = train_language_identifier(documents([]).withColumn("lang", lit("en")))
    assert collect_sorted_tuples(
        identify_languages(documents(["words"]), untrained), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_training_sample_is_bounded_and_stratified_by_label(documents):
    docs_df = documents(
        [f"text {i:05}" for i in range(1000)] + ["text 00000"] * 500 + [None, ""]
    )
    labelled_df = docs_df.select(
        (col("text") > "text 00994").alias("label"), *text_reference_columns()
    )
    row_limited = collect_training_sample(
        labelled_df, docs_df, max_rows=50, max_bytes=10_000
    )
    assert (
        len(row_limited["text"].unique()) == len(row_limited) == 50
        and row_limited["label"].to_pylist().count(True) == 5
    )
    byte_limited = collect_training_sample(
        labelled_df.repartition(7), docs_df, max_rows=500, max_bytes=1000
    )
    assert len(byte_limited) == 100 and byte_limited[:50].equals(row_limited)


def test_learns_language_with_only_very_long_texts(corpus, documents):
    english = [row.text for row in corpus.filter("lang = 'en'").take(200)]
    german = " ".join(row.text for row in corpus.filter("lang = 'de'").collect()) * 3
    docs_df = documents([*english, *(german[500 * i :][:300_000] for i in range(30))])
    labelled_df = docs_df.withColumn("lang", expr("if(doc_id < 200, 'en', 'de')"))
    predictions_df = identify_languages(
        labelled_df.filter("lang = 'de'"), train_language_identifier(labelled_df)
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred") == [("de",)] * 30


def test_oversized_text_is_excerpted_from_start_to_end_unless_required_in_full(
    documents,
):
    long_text = " ".join(f"é{i}" for i in range(50_000))
    docs_df = documents([long_text, long_text + "!", "short"])
    labelled_df = docs_df.select(
        col("doc_id").alias("label"), *text_reference_columns()
    )
    sample = collect_training_sample(
        labelled_df,
        docs_df,
        10,
        max_bytes=1000,
        excerpt_bytes=800,
        needed_whole=col("label") == 1,
    )
    excerpts, full_text, short_text = sample.sort_by("label")["text"].to_pylist()
    assert (
        len(excerpts) < 850
        and excerpts.startswith("é0 ")
        and excerpts.endswith("é49999")
    )
    assert (full_text, short_text) == (long_text + "!", "short")


def test_ties_are_broken_alphabetically(identifier, documents):
    zero_weight_model = identifier._replace(weights=0 * identifier.weights)
    assert identify_languages(
        documents(["words"]), zero_weight_model
    ).first().lang_pred == min(identifier.languages)


def test_scores_match_reference_softmax_over_mean_ngram_embeddings(corpus, identifier):
    for row in (
        identify_languages(corpus.filter("doc_id % 40 = 0"), identifier)
        .filter("lang_pred != 'und'")
        .collect()
    ):
        words = re.findall("[^\0-@[-`{-\x7f]+", row.text)
        buckets = [
            ngram_hash >> 47
            for word in words
            for ngram_hash in plain.hash_char_ngrams(word, (2, 3, 4))
        ]
        exp_logits = np.exp(
            identifier.weights
            @ identifier.embeddings[:, buckets].mean(axis=1, dtype=float)
        )
        assert row.lang_pred == identifier.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4)
