"""Output helpers for the built-in jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime import new_scratch_path
from tallyhouse.storage.folders import resolve_folder_uri
from tallyhouse.storage.store import Draft

log = logging.getLogger(__name__)


def resolve_output_uri(spark: SparkSession, output: str | None, purpose: str) -> str:
    if output:
        return resolve_folder_uri(spark, output)
    uri = new_scratch_path(spark, purpose)
    log.info("Writing to %s", uri)
    return uri


@contextmanager
def updating(spark: SparkSession, output: str | None) -> Iterator[Draft]:
    """Yield a draft of the store at `output`, and commit it if the block exits without an exception."""
    with Draft(spark, resolve_output_uri(spark, output, "store")) as draft:
        yield draft
        draft.commit()


def save_report(table_name: str, report_df: DataFrame, output: str | None) -> DataFrame:
    """Save a job's auxiliary report as a table in the store at `output`, and return the stored table."""
    with updating(report_df.sparkSession, output) as store:
        store.replace(table_name, report_df)
    return store.table(table_name)
