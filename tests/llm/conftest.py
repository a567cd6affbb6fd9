import os

import duckdb
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.bpe import DEFAULT_TOKENIZER_FILE
from tallyhouse.llm.corpus import table_path
from tallyhouse.operators.frames import create_literal_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "position",
    "line",
    "documents",
    "first",
    "leader",
    "fingerprint",
    "shingle",
    "words",
    "n_words",
    "label",
    "score",
    "token",
    "n_tokens",
    "token_ids",
    "block",
    "bucket",
    "kept_text",
    "dropped_lines",
    "results",
)


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts or (id, text) pairs, with extra columns to test name collisions."""

    def create_documents_df(rows):
        id_text_pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        df = create_literal_df(
            spark, id_text_pairs, "doc_id bigint, text string"
        ).repartition(3)
        return df.withColumns(
            {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "note")}
        )

    return create_documents_df


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@pytest.fixture
def stated(data_dir):
    """Return a function that runs a DuckDB query over the corpus tables and returns the rows as dicts."""

    def run_query(query: str) -> list[dict]:
        connection = duckdb.connect()
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]

    return run_query
