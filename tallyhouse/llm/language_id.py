"""Language identification from the average embedding of a text's hashed character n-grams."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums
from tallyhouse.llm.frames import make_text_udf, struct_array, with_struct_fields
from tallyhouse.llm.memory import release_freed_memory
from tallyhouse.llm.training import (
    EXCERPT_BYTES,
    apply_gradient_step,
    collect_training_sample,
    sum_embeddings,
    text_reference_columns,
)
from tallyhouse.llm.words import WHITE_SPACE_AND_PUNCTUATION, split_words, hash_subwords

UNDETERMINED = "und"
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 8 << 20
REJECTION_RATE = 0.01

_SEPARATORS = WHITE_SPACE_AND_PUNCTUATION + b"0123456789"
_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_STEPS, _BATCH, _LEARNING_RATE = 1200, 32, 4.0
_MAX_EXCERPT_LENGTH = 48
_CALIBRATION_SHARE = 0.1
_CALIBRATION_EXCERPTS = 4000


class LanguageIdentifier(NamedTuple):
    """A softmax classifier with n-gram `embeddings[dimension, bucket]` and a linear layer `weights[language, dimension]`."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float


class _TextFeatures:
    """Texts encoded as sequences of vocabulary indices (`words`), with each distinct word mapped to n-gram hash `buckets`."""

    def __init__(self, texts: pa.Array):
        tokenized = split_words(texts, _SEPARATORS)
        vocabulary, self.words = tokenized.distinct()
        _, ngram_hashes, self.gram_bounds = hash_subwords(vocabulary, _NGRAM_SIZES)
        self.buckets = (ngram_hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        self.bounds, self.gram_counts = tokenized.text_bounds, np.diff(self.gram_bounds)

    def averages(self, embeddings: np.ndarray) -> np.ndarray:
        sums = sum_embeddings(
            sum_embeddings(embeddings, self.buckets, self.gram_bounds),
            self.words,
            self.bounds,
        )
        return sums / np.maximum(
            segment_sums(self.gram_counts[self.words], self.bounds), 1
        )

    def excerpts(
        self, texts: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a random excerpt of each text and return the buckets and their bounds. Short excerpts are most likely."""
        word_counts = self.bounds[texts + 1] - self.bounds[texts]
        lengths = np.minimum(
            word_counts, (_MAX_EXCERPT_LENGTH ** rng.random(len(texts))).astype(int)
        )
        words = self.words[
            concat_ranges(
                self.bounds[texts] + rng.integers(word_counts - lengths + 1), lengths
            )
        ]
        buckets = self.buckets[
            concat_ranges(self.gram_bounds[words], self.gram_counts[words])
        ]
        return (
            buckets,
            lengths_to_bounds(self.gram_counts[words])[lengths_to_bounds(lengths)],
        )


def train_language_identifier(
    documents: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    excerpt_bytes: int = EXCERPT_BYTES,
    rejection_rate: float = REJECTION_RATE,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the `text` and non-null `lang` of a sample limited by `sample_rows` and `sample_bytes`.

    Every language gets its share of the sample, regardless of text length. A text longer than `excerpt_bytes`
    may be represented by excerpts taken from across the whole text; see `collect_training_sample`.

    A tenth of the sample is held out from gradient descent. Excerpts of it are used to calibrate scores as
    probabilities by temperature scaling, and `min_score` is set to reject `rejection_rate` of those excerpts.
    """
    labelled_df = documents.select(
        col("lang").alias("label"), *text_reference_columns()
    )
    identifier = fit(
        collect_training_sample(
            labelled_df, documents, sample_rows, sample_bytes, excerpt_bytes
        ),
        rejection_rate,
        seed,
    )
    release_freed_memory()
    return identifier


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and a `rejected` flag for low scores.

    Only `text` is used. A null text or one without letters is labelled `und`, scored 0 and rejected, as is
    every text if the model has no languages. Ties are broken by language name, in ascending order.
    """
    predict_udf = make_text_udf(
        partial(_predict, identifier=identifier),
        "lang_pred string, score double, rejected boolean",
    )
    return with_struct_fields(documents, predict_udf("text"))


def fit(sample: pa.Table, rejection_rate: float, seed: int) -> LanguageIdentifier:
    rng = np.random.default_rng(seed)
    features = _TextFeatures(sample["text"].combine_chunks())
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    embeddings = np.zeros((_EMBEDDING_DIM, 1 << _BUCKET_BITS), np.float32)
    weights = rng.normal(size=(len(languages), _EMBEDDING_DIM)) / np.sqrt(
        _EMBEDDING_DIM
    )
    non_empty_indices = np.flatnonzero(np.diff(features.bounds))
    if not len(non_empty_indices):
        return LanguageIdentifier([], embeddings, weights, 1.0)
    train_indices, holdout_indices = _split(non_empty_indices, labels)

    for learning_rate in np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False):
        batch = rng.choice(train_indices, _BATCH)
        buckets, bounds = features.excerpts(batch, rng)
        hidden = sum_embeddings(embeddings, buckets, bounds) / np.diff(bounds)
        errors = _softmax(weights @ hidden)
        errors[labels[batch], np.arange(_BATCH)] -= 1
        apply_gradient_step(
            embeddings,
            buckets,
            bounds,
            learning_rate * (weights.T @ errors) / np.diff(bounds),
        )
        weights -= learning_rate / _LEARNING_RATE * errors @ hidden.T / _BATCH

    batch = rng.choice(holdout_indices, _CALIBRATION_EXCERPTS)
    buckets, bounds = features.excerpts(batch, rng)
    logits = weights @ sum_embeddings(embeddings, buckets, bounds) / np.diff(bounds)
    target_indices = labels[batch], np.arange(len(batch))
    inverse_temperature = max(
        np.geomspace(1 / 4, 4, 25),
        key=lambda scale: np.log(
            _softmax(scale * logits)[target_indices] + 1e-12
        ).sum(),
    )
    min_score = np.quantile(
        _softmax(inverse_temperature * logits).max(axis=0), rejection_rate
    )
    return LanguageIdentifier(
        languages.tolist(), embeddings, inverse_temperature * weights, float(min_score)
    )


def _split(texts: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split text indices into training and calibration sets, stratified by language. With too few texts, both get all."""
    by_language = [texts[labels[texts] == language] for language in np.unique(labels)]
    holdout_indices = np.concatenate(
        [indices[: int(_CALIBRATION_SHARE * len(indices))] for indices in by_language]
    )
    return np.setdiff1d(texts, holdout_indices), (
        holdout_indices if len(holdout_indices) else texts
    )


def _predict(texts: pa.Array, identifier: LanguageIdentifier) -> pa.Array:
    predictions = np.full(len(texts), len(identifier.languages))
    scores = np.zeros(len(texts))
    if identifier.languages:
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        probabilities = _softmax(
            identifier.weights @ _TextFeatures(texts).averages(identifier.embeddings)
        )[:, has_letters]
        predictions[has_letters], scores[has_letters] = probabilities.argmax(
            axis=0
        ), probabilities.max(axis=0)
    language_names = pa.array([*identifier.languages, UNDETERMINED])
    return struct_array(
        lang_pred=language_names.take(predictions),
        score=scores,
        rejected=scores < identifier.min_score,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
