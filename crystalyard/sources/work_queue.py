"""The download queue, stored as append-only plain text so that an external consumer can tail it."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from crystalyard.sources import files


class WorkQueue:
    """A queue with one ``batch-<number>`` directory per micro-batch, holding text files with one ID per line.

    Each batch is written to a staging directory, moved into the queue, and never modified afterwards.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, batch_id: int, ids_df: DataFrame) -> None:
        """Publish a batch's IDs, unless an earlier attempt has already published that batch."""
        batch_dir = posixpath.join(self.path, f"batch-{batch_id:012d}")
        if not files.exists(self.spark, batch_dir):
            staging_dir = posixpath.join(f"{self.path}_drafts", uuid.uuid4().hex)
            ids_df.select("id").write.text(staging_dir)
            files.move(self.spark, staging_dir, batch_dir)
