import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyhouse.llm.corpus import read_table
from tallyhouse.runtime import get_shared_folder
from tallyhouse.storage.folders import Folder
from tests.support.compare import read_input_rows, collect_sorted_tuples

STAGES = dict(corpus_pipeline.STAGES)

pytestmark = pytest.mark.usefixtures("tokenizer_file")


def test_drops_injected_bad_documents_and_keeps_clean_ones(
    spark, data_root, documents, tmp_path
):
    input_dir = str(data_root / "sf0.01")
    toxic_by_id = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(input_dir, "labels")
    }
    english_rows = [
        row
        for row in read_input_rows(input_dir, "documents")
        if row["lang"] == "en" and row["n_chars"] > 2000
    ]
    toxic_text = next(
        row["text"] for row in english_rows if toxic_by_id.get(row["doc_id"])
    )
    benchmark_text = read_input_rows(input_dir, "benchmark")[2]["text"]
    clean_texts = {
        doc_id: " ".join(str(1000 * doc_id + i) for i in range(300))
        for doc_id in range(12)
    }
    rows = [
        (doc_id, f"{text}\nAll rights reserved.")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (20, toxic_text),
        (21, clean_texts[3].replace(" ", "  ")),
        (22, benchmark_text),
        (23, None),
        (24, ""),
        rows[0],
    ]
    docs_df = documents(rows).withColumn("n_chars", length("text").cast("long"))

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        previous_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ]
        assert name == "bpe" or docs_df.dtypes == previous_df.dtypes

    assert (
        ids_by_stage["toxicity"]
        == ids_by_stage["line_dedup"]
        == [0, *clean_texts, 21, 22, 23, 24]
    )
    assert ids_by_stage["simhash_near_dedup"] == [*clean_texts, 22, 23]
    assert ids_by_stage["decontamination"] == ids_by_stage["bpe"] == [*clean_texts, 23]
    assert collect_sorted_tuples(previous_df, "doc_id", "text", "n_chars", "score") == [
        *((doc_id, text, len(text), "extra") for doc_id, text in clean_texts.items()),
        (23, None, None, "extra"),
    ]
    assert collect_sorted_tuples(docs_df.select("round_trips").distinct()) == [(True,)]


@pytest.mark.parametrize("name", STAGES)
def test_stage_accepts_empty_table(spark, tiny_dir, documents, name):
    assert STAGES[name](spark, documents([]), tiny_dir).collect() == []


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_long_text_null_id_and_extra_columns(
    spark, tiny_dir, documents, name
):
    rows = [(1, " ".join(map(str, range(300_000)))), (None, "11 22 33 44")]
    result_df = STAGES[name](
        spark,
        documents(rows).selectExpr("*", "1L AS n_chars", "'own' AS decoded_text"),
        tiny_dir,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "decoded_text") == [
        (None, "own"),
        (1, "own"),
    ]


def test_full_run_keeps_most_documents_and_cleans_up_intermediate_tables(
    spark, tiny_dir
):
    shared_folder = Folder(get_shared_folder(spark))
    existing_names = set(shared_folder.names())
    result_df = corpus_pipeline.run_pipeline(spark, tiny_dir)
    input_count = read_table(spark, tiny_dir, "documents").count()
    assert (
        input_count / 2
        < result_df.filter("round_trips").count()
        == result_df.select("doc_id").distinct().count()
        < input_count
    )
    assert {
        name.partition("-")[0] for name in set(shared_folder.names()) - existing_names
    } & set(STAGES) == {"bpe"}
