"""A toxicity classifier: a bidirectional GRU with attention pooling over overlapping windows of words.

Each word is represented by its own embedding concatenated with the sum of its character n-gram embeddings,
so out-of-vocabulary spellings still carry signal. A text's score is the maximum over its windows, in both
training and inference, so a toxic passage is not diluted by the clean text around it.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm import recurrent
from tallyhouse.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tallyhouse.llm.frames import make_text_udf
from tallyhouse.llm.memory import release_freed_memory
from tallyhouse.llm.training import (
    EXCERPT_BYTES,
    apply_gradient_step,
    collect_training_sample,
    sum_embeddings,
    text_reference_columns,
)
from tallyhouse.llm.words import WHITE_SPACE_AND_PUNCTUATION, split_words, hash_subwords

SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 12 << 20
THRESHOLD = 0.5
WINDOW_WORDS, WINDOW_STRIDE = 40, 32

_NGRAM_SIZES = (4, 6, 8)
_DIMENSIONS, _HIDDEN = 4, 8
_MAX_FEATURES, _MIN_TEXTS = 1 << 17, 2
_PRIOR_TEXTS, _WEAK_EVIDENCE = 10, 0.7
_STEPS, _BATCH = 300, 32
_NETWORK_RATE = 0.02
_WORD_RATE = 0.05
_GRAM_RATE = 0.005
# Label noise: the assumed probability of a toxic label without any toxic window. Prevents overfitting to such labels.
_UNEXPLAINED = 0.1
_WINDOW_BATCH_SIZE = 1024


class Embedding(NamedTuple):
    """An embedding table, `vectors[dimension, row]`, for the feature hashes in `known`. Unknown features map to zero."""

    known: pd.Index
    vectors: np.ndarray


class ToxicityModel(NamedTuple):
    words: Embedding
    characters: Embedding
    network: recurrent.BiGRUNetwork


class _TokenizedTexts:
    """Texts encoded as word ids in `words`. `features` holds (hashes, bounds) for whole words and for character n-grams."""

    def __init__(self, texts: pa.Array):
        tokens = split_words(texts, WHITE_SPACE_AND_PUNCTUATION)
        vocab, self.words = tokens.distinct()
        self.bounds = tokens.text_bounds
        word_hashes, ngram_hashes, ngram_bounds = hash_subwords(vocab, _NGRAM_SIZES)
        self.features = [
            (word_hashes, np.arange(len(word_hashes) + 1)),
            (ngram_hashes, ngram_bounds),
        ]

    def windows(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return window starts, window lengths and per-text window bounds for the given indices of non-empty texts."""
        lengths = self.bounds[texts + 1] - self.bounds[texts]
        max_offsets = np.maximum(lengths - WINDOW_WORDS, 0)
        bounds = lengths_to_bounds(-(-max_offsets // WINDOW_STRIDE) + 1)
        text_idx = bounds_to_segment_ids(bounds)
        offsets = np.minimum(
            WINDOW_STRIDE * (np.arange(len(text_idx)) - bounds[text_idx]),
            max_offsets[text_idx],
        )
        return (
            self.bounds[texts][text_idx] + offsets,
            (lengths - max_offsets)[text_idx],
            bounds,
        )

    def padded(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' padded word ids, shaped [step, window], and a mask of the non-padding positions."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        return self.words[starts + np.minimum(steps, lengths - 1)], steps < lengths


class _EmbeddingLookup:
    """Maps each distinct word in a batch of texts to its rows in one embedding table."""

    def __init__(self, embedding: Embedding, hashes: np.ndarray, bounds: np.ndarray):
        rows = embedding.known.get_indexer(hashes)
        is_known = rows >= 0
        self.vectors = embedding.vectors
        self.rows = rows[is_known]
        self.bounds = lengths_to_bounds(segment_sums(is_known, bounds))

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = self.bounds[words + 1] - self.bounds[words]
        return (
            self.vectors,
            self.rows[concat_ranges(self.bounds[words], counts)],
            lengths_to_bounds(counts),
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    excerpt_bytes: int = EXCERPT_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Train on `labels` (`doc_id`, `toxic` 0 or 1), using a sample of texts bounded by `sample_rows` and `sample_bytes`.

    The sample is stratified by label, regardless of text length. A clean text over `excerpt_bytes` may be
    reduced to evenly spaced excerpts, as described in `collect_training_sample`. Toxic texts are never
    excerpted, since a single window may account for the label.

    Rows with a null id, text or label are ignored. Unless both classes are present, the model gives every
    text with words the same score: high if there were only toxic examples, otherwise low.
    """
    labels_df = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    labelled_df = documents.select("doc_id", *text_reference_columns()).join(
        labels_df, "doc_id"
    )
    model = fit(
        collect_training_sample(
            labelled_df,
            documents,
            sample_rows,
            sample_bytes,
            excerpt_bytes,
            col("label"),
        ),
        seed,
    )
    release_freed_memory()
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add `column` with the maximum toxicity probability over all windows of `text`, or 0 if it has no words."""
    return documents.withColumn(
        column, make_text_udf(partial(_score_batch, model=model), "double")("text")
    )


def fit(sample: pa.Table, seed: int) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    texts = _TokenizedTexts(sample["text"].combine_chunks())
    release_freed_memory()
    is_toxic = sample["label"].to_numpy().astype(bool)
    embeddings = _init_embeddings(texts, is_toxic, rng)
    model = ToxicityModel(
        *embeddings, recurrent.init_network(2 * _DIMENSIONS, _HIDDEN, rng)
    )
    has_words = np.diff(texts.bounds) > 0
    class_indices = np.flatnonzero(has_words & is_toxic), np.flatnonzero(
        has_words & ~is_toxic
    )
    if not all(map(len, class_indices)):
        model.network.heads[:], model.network.bias[:] = 0, (
            5 if len(class_indices[0]) else -5
        )
        return model

    lookups = _build_lookups(model, texts)
    optimiser = recurrent.Adam(model.network)
    for lr_scale in np.linspace(1, 0, _STEPS, endpoint=False):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH // 2) for indices in class_indices]
        )
        unique_texts, inverse = np.unique(batch, return_inverse=True)
        starts, lengths, bounds = texts.windows(unique_texts)
        logits = _compute_window_logits(
            model.network, texts, starts, lengths, partial(_embed_words, lookups)
        )
        top_windows = np.lexsort([logits, bounds_to_segment_ids(bounds)])[
            bounds[1:] - 1
        ][inverse]

        words, mask = texts.padded(starts[top_windows], lengths[top_windows])
        probs = recurrent.sigmoid(logits[top_windows])
        targets = is_toxic[batch] * probs / (_UNEXPLAINED + (1 - _UNEXPLAINED) * probs)
        network_grads, input_grads = recurrent.compute_gradients(
            model.network, _embed_words(lookups, words), mask, targets
        )
        optimiser.update(network_grads, lr_scale * _NETWORK_RATE)
        embedding_grads = np.split(
            input_grads.swapaxes(0, 1).reshape(2 * _DIMENSIONS, -1), 2
        )
        for lookup, grad, lr in zip(
            lookups, embedding_grads, (_WORD_RATE, _GRAM_RATE), strict=True
        ):
            apply_gradient_step(*lookup.of(words.ravel()), lr_scale * lr * grad)
    return model


def _init_embeddings(
    texts: _TokenizedTexts, is_toxic: np.ndarray, rng: np.random.Generator
) -> list[Embedding]:
    """Initialise embeddings for the most frequent features, seeding one dimension from each feature's toxicity log-odds.

    Labels apply to whole texts, so with purely random initialisation the network tends to memorise their rare words.
    """
    vocab_size = max(len(texts.features[0][0]), 1)
    text_ids, word_ids = np.divmod(
        pd.unique(bounds_to_segment_ids(texts.bounds) * vocab_size + texts.words),
        vocab_size,
    )
    doc_freq = np.bincount(word_ids)
    toxic_doc_freq = np.bincount(word_ids, is_toxic[text_ids])
    toxic_rate = (toxic_doc_freq.sum() + 1) / (doc_freq.sum() + 2)

    embeddings = []
    for hashes, bounds in texts.features:
        feature_ids, unique_hashes = pd.factorize(hashes)
        counts, toxic_counts = (
            np.bincount(feature_ids, np.repeat(freq, np.diff(bounds)))
            for freq in (doc_freq, toxic_doc_freq)
        )
        odds = (toxic_counts / toxic_rate + _PRIOR_TEXTS) / (
            (counts - toxic_counts) / (1 - toxic_rate) + _PRIOR_TEXTS
        )
        top_features = np.argsort(-counts, kind="stable")[
            : min(np.count_nonzero(counts >= _MIN_TEXTS), _MAX_FEATURES)
        ]
        vectors = rng.normal(0, 0.01, (_DIMENSIONS, len(top_features))).astype(
            np.float32
        )
        vectors[0] = np.maximum(np.log(odds[top_features]) - _WEAK_EVIDENCE, 0)
        embeddings.append(Embedding(pd.Index(unique_hashes[top_features]), vectors))
    return embeddings


def _build_lookups(
    model: ToxicityModel, texts: _TokenizedTexts
) -> list[_EmbeddingLookup]:
    return [
        _EmbeddingLookup(table, *features)
        for table, features in zip(
            (model.words, model.characters), texts.features, strict=True
        )
    ]


def _embed_words(lookups: list[_EmbeddingLookup], words: np.ndarray) -> np.ndarray:
    inverse, unique_words = pd.factorize(words.ravel())
    vectors = np.concatenate(
        [sum_embeddings(*lookup.of(unique_words)) for lookup in lookups]
    )
    return vectors.take(inverse.reshape(words.shape), axis=1).swapaxes(0, 1)


def _compute_window_logits(
    network: recurrent.BiGRUNetwork,
    texts: _TokenizedTexts,
    starts: np.ndarray,
    lengths: np.ndarray,
    embed: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    logits = np.empty(len(starts), np.float32)
    for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
        words, mask = texts.padded(starts[batch], lengths[batch])
        logits[batch] = recurrent.compute_logits(network, embed(words), mask)
    return logits


def _score_batch(block: pa.Array, model: ToxicityModel) -> pa.Array:
    texts = _TokenizedTexts(block)
    scores = np.zeros(len(block))
    vectors = np.concatenate(
        [
            sum_embeddings(lookup.vectors, lookup.rows, lookup.bounds)
            for lookup in _build_lookups(model, texts)
        ]
    )
    non_empty_idx = np.flatnonzero(np.diff(texts.bounds))
    starts, lengths, bounds = texts.windows(non_empty_idx)
    logits = _compute_window_logits(
        model.network,
        texts,
        starts,
        lengths,
        lambda words: vectors.take(words, 1).swapaxes(0, 1),
    )
    scores[non_empty_idx] = recurrent.sigmoid(
        np.maximum.reduceat(logits, bounds[:-1], dtype=np.float64)
    )
    return pa.array(scores)
