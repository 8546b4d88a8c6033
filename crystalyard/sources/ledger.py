"""Read and write the ledger: plain text with one line per ID whose structure file is stored.

The text is the source of truth. Large versions are indexed alongside it so that small batches avoid a full scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from crystalyard.sources import files
from crystalyard.sources.key_index import IndexLookup
from crystalyard.sources.versions import Versions


def read_ledger_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files or directories into a ``line`` column, ignoring missing paths."""
    existing_paths = [
        files.verbatim(path) for path in paths if files.exists(spark, path)
    ]
    if not existing_paths:
        return files.empty_dataframe(spark, "line string")
    return spark.read.text(existing_paths).selectExpr("value AS line")


def parse_ledger_entries(lines_df: DataFrame) -> DataFrame:
    """Return each non-blank line as an ``id``, without trimming or deduplicating."""
    return lines_df.filter(col("line").rlike(r"\S")).selectExpr("line AS id")


def get_ledger_ids(lines_df: DataFrame) -> DataFrame:
    """Return the distinct recorded IDs."""
    return parse_ledger_entries(lines_df).distinct()


class Ledger:
    """A versioned ledger that supports appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def exists(self) -> bool:
        """Return whether the ledger has been written."""
        return self.versions.last() is not None

    def lines(self) -> DataFrame:
        """Return a snapshot of the current lines. Later appends are not visible in it."""
        return read_ledger_lines(self.spark, *self.versions.current())

    def ids(self) -> DataFrame:
        """Return the distinct IDs currently in the ledger."""
        return get_ledger_ids(self.lines())

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's ``id`` is currently in the ledger."""
        return df.join(
            self.ids().withColumn(flag_column, lit(True)), "id", "left"
        ).fillna({flag_column: False})

    def unrecorded(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``id`` is not in the ledger. Small batches avoid shuffling or fully scanning it."""
        lookup = IndexLookup(df, ["id"])
        entries_df = self.versions.near(
            lookup,
            lambda version_dirs: parse_ledger_entries(
                read_ledger_lines(self.spark, *version_dirs)
            ),
        )
        return lookup.absent_from(entries_df)

    def record(self, ids_df: DataFrame) -> None:
        """Idempotently append the IDs that are not yet in the ledger. The input IDs must be distinct."""
        self.append(self.unrecorded(ids_df.select("id")))

    def append(self, new_ids_df: DataFrame) -> None:
        """Append IDs without checking the ledger. They must be distinct and not yet recorded."""
        with self.versions.create(covers_from=None) as version_dir:
            _write_lines(new_ids_df.selectExpr("id AS line"), version_dir)
        self.versions.fold(
            lambda version_dirs, target: _write_lines(
                read_ledger_lines(self.spark, *version_dirs), target
            )
        )

    def replace(self, lines_df: DataFrame) -> None:
        """Overwrite the ledger with ``lines_df``. Readers see the old ledger until the new one is committed."""
        with self.versions.create() as version_dir:
            _write_lines(lines_df, version_dir)


def _write_lines(lines_df: DataFrame, path: str) -> None:
    # Readers strip a byte order mark at the start of a file, so prepend a newline to lines that begin with one.
    lines_df.select(regexp_replace("line", "^\ufeff", "\n\ufeff")).write.text(path)
