"""Approximate aggregations using mergeable sketches, for metrics where an exact result is not worth the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from crystalyard.functions.payloads import payload, size_in_bytes
from crystalyard.functions.times import utc_month
from crystalyard.operators.responses import filter_accepted_responses

_SKETCH_MERGE_PARTITIONS = 64


def estimate_distinct_hits(hits: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return exact hit counts and approximate distinct ID counts per anion and month, per anion and overall.

    Each hit is added to one HyperLogLog sketch, and the rollup levels merge those sketches. The default
    precision has a standard error of 0.8%.
    """
    return (
        hits.groupBy("anion", utc_month("received_at").alias("hit_month"))
        .agg(
            count("*").alias("n"), hll_sketch_agg("id", precision_bits).alias("sketch")
        )
        .rollup("anion", "hit_month")
        .agg(
            F.sum("n").alias("n_hits"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_ids"),
        )
    )


def estimate_payload_sizes(
    downloads: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return the file count, total and maximum size, and approximate size percentiles per kind and month."""
    sizes = filter_accepted_responses(downloads).select(
        "response_id",
        "kind",
        utc_month("received_at").alias("size_month"),
        size_in_bytes(payload()).alias("size"),
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "size",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        sizes.distinct()
        .groupBy("kind", "size_month")
        .agg(
            count("*").alias("n_files"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            *(
                quantiles[index].alias(f"p{percentile}_bytes")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_values(
    rows: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Return the heavy hitters among the non-null values of ``column``.

    Every value with a share of at least ``min_share`` is included, and none with less than half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total; m is chosen to
    keep that below a quarter of ``min_share``. Sketches are merged in two stages so that no single task
    has to merge a sketch from every partition.
    """
    num_counters = math.ceil(4 * 3.5 / min_share)
    num_candidates = math.ceil(2 / min_share)
    return (
        rows.filter(isnotnull(column))
        .groupBy(spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(`{column}`, {num_counters}) AS sketch"),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("n").alias("n_total"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (`{column}`, est_rows)",
            "n_total",
        )
        .filter(col("est_rows") >= 0.75 * min_share * col("n_total"))
    )
