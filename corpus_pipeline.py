"""Pipeline that turns raw documents into token ids for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder containing `documents`, `labels`
and `benchmark`. Every stage but the last returns the retained documents with their input columns.
Null and empty texts, null ids and duplicate rows are handled as described in `tallyhouse.llm`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm import bpe, decontamination, line_dedup, simhash, toxicity
from tallyhouse.llm.corpus import in_fold, read_table
from tallyhouse.llm.frames import text_or_empty
from tallyhouse.operators.frames import spread
from tallyhouse.runtime import get_shared_folder
from tallyhouse.storage.folders import RunOwnedFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels. Texts without words are kept.

    One fifth of the labels is held out so that the filter can be evaluated on them.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    model = toxicity.train_toxicity_model(
        read_table(spark, sf_dir, "documents"), train_labels
    )
    scored_df = toxicity.score_toxicity(_pack_columns(docs), model)
    return _unpack_columns(scored_df.filter(col("score") < toxicity.THRESHOLD), docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update `n_chars`.

    No documents are dropped, and those without common lines are returned unchanged.
    """
    cleaned_df = line_dedup.drop_common_lines(_pack_columns(docs))
    has_dropped_lines = size("dropped_lines") > 0
    return _unpack_columns(
        cleaned_df,
        docs,
        text=when(has_dropped_lines, col("kept_text")).otherwise(col("text")),
        n_chars=when(has_dropped_lines, length("kept_text")).otherwise(
            col("others.n_chars")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, the one with the smallest id. Texts without words form one group."""
    return simhash.drop_near_duplicates(spread(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts without words are kept."""
    return decontamination.drop_contaminated(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips` (whether decoding reproduces the text).

    These three overwrite any input columns of the same name. All other columns are passed through.
    """
    decoded_df = bpe.encode_and_decode(_pack_columns(docs), bpe.Vocabulary.load())
    token_columns = {
        "token_ids": "token_ids",
        "n_tokens": "n_tokens",
        "round_trips": col("decoded_text") == text_or_empty(),
    }
    passthrough_columns = [
        col("others")[name].alias(name)
        for name in docs.drop("text", *token_columns).columns
    ]
    return decoded_df.select(*passthrough_columns, *alias_columns(**token_columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, checkpointing each result as Parquet under `spark.checkpoint.dir`.

    Each checkpoint is deleted once the next one is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        folder = RunOwnedFolder(get_shared_folder(spark), f"{name}-")
        result_df.write.parquet(folder.uri)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(folder.uri)
        previous_folder = folder
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so that an operator's output columns cannot overwrite them."""
    passthrough_struct = struct(*(f"`{name}`" for name in docs.drop("text").columns))
    return spread(docs).select("doc_id", "text", passthrough_struct.alias("others"))


def _unpack_columns(
    packed_df: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    column_exprs = {"text": col("text")} | overrides
    return packed_df.select(
        *(
            column_exprs.get(name, col("others")[name]).alias(name)
            for name in original_df.columns
        )
    )
