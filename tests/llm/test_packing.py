import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.bin_evolution import Island, fewest_bins
from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tallyhouse.llm.quick_encoding import FastEncoder
from tallyhouse.operators.frames import create_literal_df
from tests.support.compare import read_input_rows, collect_sorted_tuples


def reference_split_text(tokenizer, text, capacity):
    """Return each chunk's index, start offset and token IDs, splitting from the end of the text."""
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    ends = sorted(range(len(ids), 0, -capacity))
    return [
        (i, start, np.array(ids[start:end], "<u4"))
        for i, (start, end) in enumerate(pairwise([0, *ends]))
    ]


def count_bins_best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(feasible_loads))] += length
        else:
            bin_loads.append(length)
    return len(bin_loads)


def count_optimal_bins(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    candidates = [
        (*bin_loads[:i], load + lengths[0], *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    ]
    return min(
        count_optimal_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def make_triplet_lengths(num_bins, seed=0):
    """Generate lengths that exactly fill `num_bins` bins of 1000, three per bin: a hard case for greedy packing."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def validate_and_count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *offsets, total = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == offsets and total <= capacity
    return len(sequences)


@examples(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_small_inputs_are_packed_optimally(lengths):
    island = Island(np.array(lengths), 20, 5, np.random.default_rng(0))
    island.evolve(100)
    assert all(
        np.bincount(individual.packing, lengths).max() <= 20
        for individual in island.population
    )
    assert (
        fewest_bins(np.array(lengths), 20)
        <= count_optimal_bins(lengths, 20)
        == island.elite.cost[0]
    )


def test_crossover_inherits_whole_bins_from_parents():
    def get_bins(packing):
        return {
            frozenset(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing) - {-1}
        }

    island = Island(make_triplet_lengths(40), 1000, 5, np.random.default_rng(0))
    receiver = island.population[-1].packing
    donor = island.elite.packing
    child = island.cross(receiver, donor)
    assert (
        set() < get_bins(child) - get_bins(receiver) <= get_bins(donor)
        and child.min() == -1
    )
    assert island.repair(child).min() >= 0


def test_evolution_beats_initial_population_and_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(80).tolist()
    chunks_df = create_literal_df(spark, zip(lengths), "length bigint")
    initial_count = validate_and_count_sequences(
        pack_pieces(chunks_df, 1000, EvolutionConfig(children=0)), 1000
    )
    evolved_count = validate_and_count_sequences(pack_pieces(chunks_df, 1000), 1000)
    assert (
        80
        <= evolved_count
        < initial_count
        <= count_bins_best_fit_decreasing(lengths, 1000)
    )


def test_underfilled_sequences_are_repacked_across_shards(spark):
    chunks_df = create_literal_df(
        spark, [(10,)] * 1000 + [(100,)] * 3 + [(None,), (0,), (101,)], "length bigint"
    )
    packed_df = pack_pieces(chunks_df, 100, EvolutionConfig(shard_pieces=100, epochs=2))
    assert (
        validate_and_count_sequences(packed_df.filter("sequence_id IS NOT NULL"), 100)
        == 103
    )
    assert collect_sorted_tuples(packed_df.filter("sequence_id IS NULL"), "length") == [
        (None,),
        (0,),
        (101,),
    ]


def test_fast_encoder_matches_reference_tokenizer(tokenizer_file):
    edge_cases = [
        "'",
        "ll",
        "s",
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        "\xa0",
        "a",
        "1",
        "½",
        "!",
        "é",
        "世",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(edge_cases, 12)) for _ in range(3000)]
    texts += [
        " ".join(f"a{chr(code_point)}'s" for code_point in range(0x10000, 0x20000, 11)),
        "",
        " " * 9000 + "x",
        "ab" * 9000,
    ]
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    actual = (
        FastEncoder(Vocabulary.load(tokenizer_file)).encode(pa.array(texts)).to_pylist()
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        encoding.ids for encoding in expected
    ]


def test_edge_case_documents_round_trip_through_packing(documents, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [
        None,
        "",
        "a" + " a" * 14,
        "a" + " a" * 15,
        "ação <|endoftext|> 日本語",
        "very long " * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    packed_df = pack_pieces(
        chunk_documents(documents(rows), Vocabulary.load(tokenizer_file), 16), 16
    )

    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    assert validate_and_count_sequences(packed_df, 16) == len(sequences)
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.filter("note = 'extra'").collect()
    ]
    expected = [
        (doc_id, i, start, ids.tobytes())
        for doc_id, text in rows
        for i, start, ids in reference_split_text(tokenizer, text, 16)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_table_produces_no_sequences(documents, tokenizer_file):
    packed_df = pack_pieces(
        chunk_documents(documents([]), Vocabulary.load(tokenizer_file))
    )
    assert packed_df.collect() == assemble_sequences(packed_df).collect() == []


def test_sample_data_packing_is_no_worse_than_best_fit_decreasing(
    spark, data_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    packed_df = queries.packed_pieces(spark, data_dir, tokenizer_file)
    expected = sorted(
        (row["doc_id"], chunk_index, start, len(ids), zlib.crc32(ids))
        for row in read_input_rows(data_dir, "documents")
        for chunk_index, start, ids in reference_split_text(
            tokenizer, row["text"], 2048
        )
    )
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert validate_and_count_sequences(
        packed_df, 2048
    ) <= count_bins_best_fit_decreasing([chunk[3] for chunk in expected], 2048)
