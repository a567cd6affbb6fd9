import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallyhouse.llm.frames import iter_text_blocks, with_salted_aggregates
from tallyhouse.llm.words import WHITE_SPACE, split_words, hash_subwords
from tests.support.compare import collect_sorted_tuples

TEXTS_STRATEGY = st.lists(st.none() | st.text("aBÉ世 \n\x0b\x1c\xa0\0"))


def test_salting_spreads_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": 30, "spark.sql.adaptive.enabled": False})
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    aggregated_df = with_salted_aggregates(
        skewed_df, ["key"], "id", size=(count("*"), F.sum)
    )
    partition_stats_df = aggregated_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("size").alias("size")
    )
    ((max_partition_size, max_group_size),) = collect_sorted_tuples(
        partition_stats_df.agg(F.max("rows"), F.max("size"))
    )
    assert max_group_size == 10_000 and max_partition_size < 3000


@given(TEXTS_STRATEGY, st.integers(1, 30))
def test_text_blocks_preserve_texts_and_order(texts, block_bytes):
    blocks = [
        block.to_pylist()
        for block in iter_text_blocks([pa.array(texts, pa.string())], block_bytes)
    ]
    assert sum(blocks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in block[1:]) <= block_bytes
        for block in blocks
    )


@given(TEXTS_STRATEGY)
def test_split_words_matches_regex(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], WHITE_SPACE)
    distinct_words, indexes = words.distinct()
    actual = distinct_words.take(indexes).to_pylist()
    for i, text in enumerate(texts):
        expected = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        assert actual[words.text_bounds[i] : words.text_bounds[i + 1]] == expected


def test_subword_hashes_are_independent_of_other_words():
    words = pa.array([f"É{i}ß" for i in range(10_000)])
    word_hashes, ngram_hashes, bounds = hash_subwords(words, sizes=(2, 4))
    for i in (0, 4095, 4096, 9999):
        single_word = hash_subwords(words[i : i + 1], sizes=(2, 4))
        assert single_word.whole.tolist() == [word_hashes[i]]
        assert (
            single_word.grams.tolist()
            == ngram_hashes[bounds[i] : bounds[i + 1]].tolist()
        )
    assert hash_subwords(words[:0], sizes=(2, 4)).gram_bounds.tolist() == [0]


def test_subword_hashes_ignore_case_and_respect_word_boundaries():
    word_hashes, ngram_hashes, bounds = hash_subwords(
        pa.array(["Été", "été", "étés", "a"]), sizes=(2, 4)
    )
    assert word_hashes[0] == word_hashes[1] != word_hashes[2] and bounds.tolist() == [
        0,
        6,
        12,
        20,
        22,
    ]
    assert (
        set(ngram_hashes[:6]) == set(ngram_hashes[6:12])
        and len(set(ngram_hashes[6:12]) & set(ngram_hashes[12:20])) == 4
    )
