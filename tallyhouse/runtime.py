"""Spark session configuration, shared scratch storage and checkpointing."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An election run compiles several hundred stages, and the next run reuses nearly all of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tallyhouse") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect query results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def is_local_session(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block keep the overrides."""
    original_settings = spark.conf.getAll
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            if key in original_settings:
                spark.conf.set(key, original_settings[key])
            else:
                spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which all executors can access.

    The setting is optional only for local sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{posixpath.normpath(urlsplit(configured_dir).path)}/"
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_session(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like `materialise`, but write Parquet. Use for large results where downstream steps can prune columns."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently, so one job's straggler tasks don't leave the cluster idle.

    Results are returned in the order of `jobs`. Failures are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
