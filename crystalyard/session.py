"""Spark session configuration and helpers for checkpointing intermediate results to a shared directory."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# For steps that write out their results. Spark otherwise keeps their shuffle files until the driver runs GC.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    name: str = "crystalyard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any other session."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, for the duration of the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def task_count(spark: SparkSession) -> int:
    """Return the target task count: the default parallelism, or the configured shuffle partitions if higher."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    return max(
        int(shuffle_partitions) if shuffle_partitions.isdigit() else 0,
        spark.sparkContext.defaultParallelism,
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if auto-broadcast is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount = threshold.rstrip("bkmgtp")
    return int(amount) * 1024 ** "bkmgtp".index(threshold[len(amount) :][:1])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads to make use of idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="crystalyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return posixpath.join(get_shared_dir(spark), f"crystalyard-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` that collects its metrics during the write, with no extra pass.

    Write the returned DataFrame as is: Spark drops the observation of an empty input to a join or shuffle.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses the session's codec if set, else Zstandard, which suits digests and text."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return rows.write.option("compression", codec or "zstd")


def checkpoint_to_parquet(
    rows: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Materialize the DataFrame like ``checkpoint``, but as a Parquet table.

    Spark has accurate size statistics for a Parquet table, while a checkpoint inherits an estimate that
    every join inflates. Use this in loops, and when readers benefit from column pruning.
    Set ``compact`` to write bulky data with ``compressed_writer``.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark)
    (compressed_writer(rows) if compact else rows.write).partitionBy(
        *partition_by
    ).parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)
