"""Helpers for reading corpus tables and assigning documents to holdout folds.

A corpus directory contains `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label). Each table is stored as `<name>.parquet`
and may have additional columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Match rows where the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
