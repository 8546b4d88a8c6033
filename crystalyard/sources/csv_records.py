"""Split externally written CSV files into records, using multiple tasks per file.

When quoted fields may contain line breaks, Spark reads each file in a single task, because a task that starts
mid-file cannot tell whether it is inside quotes. That depends only on the parity of the preceding quotes, so this
module reads plain lines, counts the quotes in each file split, and uses a running total to resolve later splits.
Fields containing a quote must be quoted, with inner quotes doubled, per RFC 4180.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from crystalyard.operators.skew import measured
from crystalyard.session import checkpoint_to_parquet
from crystalyard.sources import files

_SPLIT_KEY = ["file", "offset"]


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the raw text of each CSV ``record``, excluding headers, blank lines and trailing line terminators."""
    lines_df = spark.read.text(
        list(map(files.verbatim, paths)), lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(length(value) - length(replace(value, '"'))) % 2 AS flips""",
    )
    # Materialize so that all readers see the same ``place`` values, even if tasks are retried.
    lines_df = checkpoint_to_parquet(lines_df)
    preceding_splits_window = (
        Window.partitionBy("file")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = (
        lines_df.groupBy(_SPLIT_KEY)
        .agg(F.sum("flips").alias("n_flips"), F.min("place").alias("first_place"))
        .withColumn(
            "flips_before",
            coalesce(F.sum("n_flips").over(preceding_splits_window), lit(0)),
        )
    )
    lines_df = lines_df.join(measured(splits_df), _SPLIT_KEY).filter(
        "offset > 0 OR place > first_place"
    )

    # A split that starts outside quotes and has balanced quotes on every line needs no sorting.
    is_balanced_split = expr("n_flips = 0 AND flips_before % 2 = 0")
    running_window = Window.partitionBy(_SPLIT_KEY).orderBy("place")
    mixed_lines_df = lines_df.filter(~is_balanced_split).withColumn(
        "n", col("flips_before") + F.sum("flips").over(running_window)
    )
    is_complete_record = expr("flips = 0 AND n % 2 = 0")
    multiline_records_df = (
        mixed_lines_df.filter(~is_complete_record)
        .groupBy("file", expr("(n + 1) DIV 2"))
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(offset, place, line))).line, '\\n') AS line"
            )
        )
    )
    single_line_records_df = (
        lines_df.filter(is_balanced_split)
        .select("line")
        .union(mixed_lines_df.filter(is_complete_record).select("line"))
    )
    strip_cr_expr = r"regexp_replace(line, '\\r\\z', '') AS record"
    return (
        single_line_records_df.union(multiline_records_df.select("line"))
        .selectExpr(strip_cr_expr)
        .filter("record != ''")
    )
