"""Brute-force reference implementations of the corpus operators, in pure Python."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def hard_negatives(
    rows: Iterable[tuple], is_anchor: Callable[[int], bool]
) -> list[tuple]:
    """Mine hard-negative triples from (id, vector, label) rows by scoring every row against every anchor."""
    valid_rows = {
        row_id: ([math.floor(256 * x) for x in vector], label)
        for row_id, vector, label in rows
        if None not in (row_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = []
    for anchor_id, (anchor_vector, anchor_label) in valid_rows.items():
        if not is_anchor(anchor_id):
            continue
        scores = {
            row_id: sum(map(int.__mul__, anchor_vector, vector))
            for row_id, (vector, _) in valid_rows.items()
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor_id},
            key=lambda row_id: (-scores[row_id], row_id),
        )
        for positive_id in [
            row_id for row_id in ranked_ids if valid_rows[row_id][1] == anchor_label
        ][:5]:
            positive_score = scores[positive_id]
            negative_ids = [
                n
                for n in ranked_ids
                if valid_rows[n][1] != anchor_label
                and 80 * positive_score <= 100 * scores[n] <= 100 * positive_score
            ]
            triples += [
                (anchor_id, positive_id, rank, n, positive_score, scores[n])
                for rank, n in enumerate(negative_ids[:5], 1)
            ]
    return sorted(triples)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", lower_ascii(text or ""))


def find_one_edit_neighbors(words: Iterable[str]) -> dict[str, set[str]]:
    """Map each word to the words at edit distance 1, found by deleting and wildcarding each character."""
    neighbors = {word: set() for word in words}
    words_by_pattern = defaultdict(set)
    for word in neighbors:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
            if (deletion := word[:i] + word[i + 1 :]) in neighbors:
                neighbors[word].add(deletion)
                neighbors[deletion].add(word)
    for matching_words in words_by_pattern.values():
        for word in matching_words:
            neighbors[word] |= matching_words - {word}
    return neighbors


def find_spelling_variants(occurrences: Iterable[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 7 and n >= 2
    }
    neighbors = find_one_edit_neighbors(counts)
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def hash_values(values: Iterable[int]) -> int:
    state = 1
    for value in values:
        state = (state ^ value) * 0x9E3779B97F4A7C15 % 2**64
        state ^= state >> 32
    return state


def hash_word(word: str) -> int:
    padded = f" {word.lower()}"
    return (
        sum(
            hash_values([len(padded) + 1 - i, ord(char)])
            for i, char in enumerate(padded)
        )
        % 2**64
    )


def hash_char_ngrams(word: str, sizes: Iterable[int]) -> list[int]:
    padded = f" {word.lower()} "
    return [
        hash_values(map(ord, padded[start : start + size]))
        for size in sizes
        for start in range(len(padded) - size + 1)
    ]
