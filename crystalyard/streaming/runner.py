"""Utilities for starting a streaming query and awaiting its termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crystalyard.session import default_settings, task_count
from crystalyard.sources.workspace import Workspace

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    With an ``interval``, such as ``"5 minutes"``, the job runs continuously; without one, it processes all
    available data and returns. ``max_bytes`` limits how much each micro-batch reads from each table.
    """

    interval: str | None = None
    max_bytes: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    workspace: Workspace,
    trigger: Pace,
) -> None:
    """Resume from the last checkpoint, calling ``write_batch`` with each micro-batch's new or updated rows and batch ID.

    Delivery is at-least-once: after a restart, ``write_batch`` may receive the last micro-batch again.
    """
    spark = workspace.spark
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", workspace.path(f"stream_progress/{name}"))
    )
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(
        spark,
        {
            **_ROCKSDB_STATE_CONFIG,
            "spark.sql.shuffle.partitions": str(task_count(spark)),
        },
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
