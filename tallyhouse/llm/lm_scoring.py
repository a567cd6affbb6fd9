"""Score the likelihood of each text under a hidden Markov language model trained on the corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The states emit the
most frequent tokens directly and all others through one fallback class, in which a token's probability is
its smoothed share of the exact corpus counts. This covers the full vocabulary with a fixed-size model.
The counts of a bounded number of frequent tokens are broadcast to tasks, so only rare tokens need a join.
Long tokens are replaced by their SHA-256 digest, which also bounds the size in bytes without changing any
probability.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    list_array,
    segment_sums,
)
from tallyhouse.llm.frames import (
    document_key,
    join_results,
    map_text_blocks,
    make_text_udf,
    struct_array,
    iter_text_blocks,
)
from tallyhouse.llm.hidden_markov import HiddenMarkovModel, fit_baum_welch, symbol_dtype
from tallyhouse.llm.memory import release_freed_memory
from tallyhouse.llm.words import WHITE_SPACE, split_words
from tallyhouse.runtime import materialise_as_parquet

NUM_STATES = 16
NUM_PASSES = 6
MAX_EMITTED_TOKENS = 1 << 14
MAX_FREQUENT_TOKENS = 1 << 18
# Additive smoothing applied to every count, including the single entry for all unseen tokens.
PSEUDO_COUNT = 0.5
# Words are never empty, so this cannot collide with a real token.
END_TOKEN = b""

_BLOCK_BYTES = 4 << 20
# Scoring several blocks together lets them share one lexicon lookup and batches their long texts across time steps.
_SCORING_BLOCK_BYTES = 4 * _BLOCK_BYTES
_MAX_SPELLED_TOKEN_LENGTH = 64
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, n_in_class bigint, log_counts double, log_counts_in_class double, "
    "chain_score double, rare array<binary>"
)


class _Lexicon(NamedTuple):
    """The end token, then the frequent tokens by descending count. The first `emitted` tokens have their own HMM symbol."""

    tokens: pa.Array
    counts: np.ndarray
    emitted: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds each training `token` and its count `n`; `train_tokens` and `distinct_tokens` summarise it."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    chain: HiddenMarkovModel


def train_language_model(
    documents: DataFrame,
    states: int = NUM_STATES,
    passes: int = NUM_PASSES,
    emitted_tokens: int | None = MAX_EMITTED_TOKENS,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
    seed: int = 0,
) -> LanguageModel:
    """Count and train on every token of every row, including duplicate rows. A null text is just the end token.

    `emitted_tokens` is the number of tokens that states emit directly, which determines the model size; None
    uses all tokens that occur more than once. `frequent_tokens` limits which other tokens are collected and
    broadcast, and does not affect scores. Empty input yields an untrained model.
    """
    partial_counts_df = map_text_blocks(
        documents, _count_tokens, "token binary, n bigint", _BLOCK_BYTES
    )
    counts_df = materialise_as_parquet(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    is_end = col("token") == lit(END_TOKEN)
    num_tokens, num_distinct, num_end_tokens = counts_df.select(
        F.sum("n"), count("*"), F.sum(when(is_end, col("n")))
    ).first()

    # Tokens seen only once stay in the fallback class, so the model learns the probability of an unseen token.
    repeated_df = counts_df.filter((col("n") > 1) & ~is_end)
    if emitted_tokens is None:
        emitted_tokens = repeated_df.count()
    top_tokens = (
        repeated_df.orderBy(desc("n"), "token")
        .limit(max(frequent_tokens, emitted_tokens))
        .toArrow()
    )
    top_tokens = top_tokens.sort_by([("n", "descending"), ("token", "ascending")])
    lexicon = _Lexicon(
        pa.concat_arrays(
            [
                pa.array([END_TOKEN]),
                top_tokens["token"].combine_chunks().cast(pa.binary()),
            ]
        ),
        np.append(num_end_tokens or 0, top_tokens["n"].to_numpy()),
        1 + min(len(top_tokens), emitted_tokens),
    )

    emitted_counts = lexicon.counts[: lexicon.emitted]
    background = (
        np.append(emitted_counts, (num_tokens or 0) - emitted_counts.sum())
        + PSEUDO_COUNT
    )
    sequences_df = map_text_blocks(
        documents,
        partial(_encode_sequences, lexicon=lexicon),
        "symbols binary",
        _BLOCK_BYTES,
    )
    chain = fit_baum_welch(
        materialise_as_parquet(sequences_df, "symbols"),
        background / background.sum(),
        states,
        passes,
        seed,
    )
    return LanguageModel(counts_df, num_tokens or 0, num_distinct, lexicon, chain)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score`, the log10 probability of the whole text including its end token.

    Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score`, the log10 probability
    under the smoothed unigram model. A null or empty text is scored as just the end token.
    """
    lexicon = model.lexicon
    score_udf = make_text_udf(
        partial(_score_block, lexicon=lexicon, chain=model.chain),
        _PARTIAL_SCORE_SCHEMA,
        _SCORING_BLOCK_BYTES,
    )
    partial_scores_df = documents.select(
        document_key(),
        *alias_columns(row=monotonically_increasing_id(), part=score_udf("text"))
    )
    partial_scores_df = materialise_as_parquet(
        partial_scores_df.select("document", "row", "part.*"), "scores"
    )
    rare_known_df = (
        partial_scores_df.select("row", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            *alias_columns(
                rare_known=count("*"),
                rare_gain=F.sum(F.log10(col("n") / PSEUDO_COUNT + 1)),
            )
        )
    )

    total_mass = model.train_tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
    emitted_counts = lexicon.counts[: lexicon.emitted]
    class_mass = (
        total_mass
        - emitted_counts.sum()
        - PSEUDO_COUNT * np.count_nonzero(emitted_counts)
    )
    within_class_score = (
        col("log_counts_in_class")
        + col("rare_gain")
        - col("n_in_class") * log10(class_mass)
    )
    score_columns = alias_columns(
        n_known=col("n_known") + col("rare_known"),
        base_score=col("log_counts")
        + col("rare_gain")
        - col("n_tokens") * log10(total_mass),
        score=col("chain_score") + within_class_score,
    )
    scores_df = (
        partial_scores_df.join(rare_known_df, "row", "left")
        .fillna(0)
        .select("document", "n_tokens", *score_columns)
    )
    return join_results(documents, scores_df.dropDuplicates(["document"]))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of distinct tokens, each token's index in it, and the bounds of the texts."""
    words = split_words(texts, WHITE_SPACE)
    vocabulary, token_ids = words.distinct()
    is_long = pc.greater(pc.binary_length(vocabulary), _MAX_SPELLED_TOKEN_LENGTH)
    # Words never contain a space, so the space prefix keeps digests from colliding with them.
    digests = [
        b" " + sha256(token).digest()
        for token in vocabulary.filter(is_long).to_pylist()
    ]
    vocabulary = (
        pc.replace_with_mask(vocabulary, is_long, pa.array(digests, vocabulary.type))
        if digests
        else vocabulary
    )
    token_ids = np.insert(token_ids, words.text_bounds[1:], len(vocabulary))
    return (
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]),
        token_ids,
        words.text_bounds + np.arange(len(texts) + 1),
    )


def _ranks(tokens: pa.Array, known_tokens: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, known_tokens).fill_null(len(known_tokens)).to_numpy()


def _count_tokens(texts: pa.Array) -> pa.RecordBatch:
    vocabulary, token_ids, _ = _tokenize(texts)
    return pa.record_batch([vocabulary, np.bincount(token_ids)], ["token", "n"])


def _encode_sequences(texts: pa.Array, lexicon: _Lexicon) -> pa.RecordBatch:
    vocabulary, token_ids, bounds = _tokenize(texts)
    symbols = _ranks(vocabulary, lexicon.tokens[: lexicon.emitted]).astype(
        symbol_dtype(lexicon.emitted + 1)
    )
    return pa.record_batch([binary_array(symbols[token_ids], bounds)], ["symbols"])


def _look_up_token_ranks(
    texts: pa.Array, known_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's rank in `known_tokens`, the bounds of the texts, and the unmatched tokens in order."""
    vocabulary, token_ids, bounds = zip(
        *map(_tokenize, iter_text_blocks([texts], _BLOCK_BYTES)), strict=True
    )
    for block_token_ids, offset in zip(
        token_ids, lengths_to_bounds([*map(len, vocabulary)]), strict=False
    ):
        block_token_ids += offset
    vocabulary = pa.concat_arrays(vocabulary)
    token_ids = np.concatenate(token_ids, dtype=np.int32)
    release_freed_memory()
    ranks = _ranks(vocabulary, known_tokens)[token_ids]
    return (
        ranks,
        lengths_to_bounds(np.concatenate([*map(np.diff, bounds)])),
        vocabulary.take(token_ids[ranks == len(known_tokens)]),
    )


def _score_block(
    texts: pa.Array, lexicon: _Lexicon, chain: HiddenMarkovModel
) -> pa.Array:
    """Compute partial scores within a task. `rare` tokens are treated as unseen; the later join corrects for this."""
    ranks, bounds, rare_tokens = _look_up_token_ranks(texts, lexicon.tokens)
    release_freed_memory()
    counts = np.append(lexicon.counts, 0)
    log_counts = np.log10(counts + PSEUDO_COUNT)
    in_class = np.arange(len(counts)) >= lexicon.emitted
    return struct_array(
        n_tokens=np.diff(bounds),
        n_known=segment_sums((counts > 0)[ranks], bounds),
        n_in_class=segment_sums(ranks >= lexicon.emitted, bounds),
        log_counts=segment_sums(log_counts[ranks], bounds),
        log_counts_in_class=segment_sums((log_counts * in_class)[ranks], bounds),
        chain_score=chain.log10_likelihoods(np.minimum(ranks, lexicon.emitted), bounds),
        rare=list_array(
            rare_tokens,
            lengths_to_bounds(segment_sums(ranks == len(lexicon.tokens), bounds)),
        ),
    )
