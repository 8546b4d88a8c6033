"""Corpus table reader and column helpers shared by the text operators."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from crystalyard.sources import files

# Normalized document text used by all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD.
CLEAN_TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"

# A duplicate group is salted in joins if it has at least this many rows and exceeds half the average rows per task.
SKEW_THRESHOLD_ROWS = 256

_SAMPLE_HASH_RANGE = 1 << 53


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(
        files.verbatim(posixpath.join(data_dir, f"{name}.parquet"))
    )


def wrap_in_struct(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add helper columns beside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_cols.items()),
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash, so the result does not depend on partitioning.

    Rows are filtered to about twice the limit before the shuffle, so only a small set is sorted.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE))
    cutoff = min(
        _SAMPLE_HASH_RANGE * 2 * limit // max(df.count(), 1), _SAMPLE_HASH_RANGE
    )
    return df.filter(row_hash < cutoff).distinct().orderBy(row_hash).limit(limit)
