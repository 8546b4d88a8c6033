"""Join, aggregation and repartitioning helpers for skewed data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from crystalyard.operators.estimates import frequent_values
from crystalyard.session import (
    broadcast_limit,
    checkpoint,
    observe_metrics,
    checkpoint_to_parquet,
    task_count,
)

_ROW_OVERHEAD_BYTES = 16
# Keys below this share are left to adaptive query execution (AQE). This also bounds the size of the hot-key sketch.
_MIN_SALTED_SHARE = 1 / 1024
_MIN_SALTED_ROWS = 10_000
_ROWS_PER_SPLIT = 100_000


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """Checkpointed ``rows`` and their observed metrics. ``is_small`` is true if they fit the broadcast threshold."""

    rows: DataFrame
    n_rows: int
    is_small: bool
    metrics: Mapping[str, Any]

    def hinted(self, part: DataFrame | None = None) -> DataFrame:
        """Return the rows, or the subset ``part``, with a broadcast or merge join hint based on the measured size."""
        return (self.rows if part is None else part).hint(
            "broadcast" if self.is_small else "merge"
        )


def counted(
    rows: DataFrame, weighed: Sequence[str] | None = None, **metrics: Column
) -> MeasuredCheckpoint:
    """Checkpoint ``rows``, collecting the row count, estimated size and ``metrics`` in the same pass.

    ``weighed`` limits the size estimate to the columns that would be broadcast. It defaults to all columns.
    """
    observed_df, observation = observe_metrics(
        rows, _rows=count("*"), _bytes=_estimate_total_bytes(rows, weighed), **metrics
    )
    checkpointed_df = checkpoint(observed_df)
    stats = dict(observation.get)
    return MeasuredCheckpoint(
        checkpointed_df,
        stats.pop("_rows"),
        (stats.pop("_bytes") or 0) <= broadcast_limit(rows.sparkSession),
        stats,
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    AQE splits a skewed join partition across tasks, but only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate
    does not qualify, because it reuses the aggregate's shuffle. A null-safe join is partitioned
    differently from any grouping, so this join is always eligible for skew splitting. If the table
    turns out to be small, Spark broadcasts it instead.

    Consecutive lookups on the same key would share a shuffle again, so join the lookup tables first.
    """
    aliases = {key: f"_{key}_in_table" for key in on}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    min_rows: int = _MIN_SALTED_ROWS,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` with salting, for unaggregated rows where one key can dominate at any scale.

    A first pass finds the hot keys: those with over half a task's share of the rows and at least ``min_rows``
    rows. There are at most two thousand, regardless of cluster size. Only hot keys are salted, each in
    proportion to its share, and only their rows in ``table`` are replicated. If ``rows`` is an expensive subset
    of a plain scan, pass that scan as ``drawn_from``. The first pass then reads it, so ``rows`` is computed once.
    """
    num_tasks = task_count(rows.sparkSession)
    key_source = rows if drawn_from is None else drawn_from
    frequent_keys = frequent_values(
        key_source.select(xxhash64(*on).alias("key")),
        "key",
        _hot_key_threshold(num_tasks),
    ).collect()
    hot_key_shares = {
        row.key: row.est_rows / row.n_total
        for row in frequent_keys
        if row.est_rows >= min_rows
    }
    return _lookup_with_salts(rows, table, on, how, hot_key_shares, rows.columns)


def size_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    costly_rows: bool = False,
) -> DataFrame:
    """Run a ``lookup`` against a table that is much smaller than ``rows`` but unbounded, such as the runs table.

    The table is checkpointed and measured. If it fits, it is broadcast and ``rows`` is not shuffled; otherwise hot
    keys are salted. Neither strategy needs AQE. Salting reads the keys twice, so set ``costly_rows`` if ``rows``
    is more than a plain scan, to checkpoint it before salting.
    """
    table_checkpoint = counted(table)
    if table_checkpoint.is_small:
        return lookup(rows, table_checkpoint.hinted(), on, how)
    return salted_lookup(
        checkpoint_to_parquet(rows) if costly_rows else rows,
        table_checkpoint.hinted(),
        on,
        how,
    )


def apply_per_distinct_value(
    rows: DataFrame,
    value_col: str,
    row_key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the distinct values of ``value_col`` and join the new columns back. Reads ``rows`` twice.

    Values are counted during deduplication. If the result is too large to broadcast, values with over half a
    task's share of the rows are salted by ``row_key``. Every other value has a single row in the lookup table.
    """
    num_tasks = task_count(rows.sparkSession)
    value_counts = (
        rows.groupBy(value_col)
        .agg(count("*").alias("_n"))
        .repartition(num_tasks, xxhash64(value_col))
    )
    derived = counted(transform(value_counts), total=F.sum("_n"), most=F.max("_n"))
    table = derived.hinted().drop("_n")
    total_rows = derived.metrics["total"] or 0
    min_hot_rows = max(_hot_key_threshold(num_tasks) * total_rows, _MIN_SALTED_ROWS)
    hot_key_shares = {}
    if not derived.is_small and (derived.metrics["most"] or 0) >= min_hot_rows:
        hot_values = derived.rows.filter(col("_n") >= min_hot_rows)
        hot_key_shares = dict(
            hot_values.select(xxhash64(value_col), col("_n") / total_rows).collect()
        )
    return _lookup_with_salts(rows, table, [value_col], "left", hot_key_shares, row_key)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table fits the broadcast threshold. ``counted`` does this while checkpointing."""
    (size_bytes,) = table.select(_estimate_total_bytes(table)).first()
    return (size_bytes or 0) <= broadcast_limit(table.sparkSession)


def measured(table: DataFrame) -> DataFrame:
    """Materialize one side of a join and hint a broadcast or sort-merge join based on its measured size.

    Spark cannot tell that an aggregate of a huge input is tiny until it has started shuffling the other side.
    The hint also stops it from broadcasting that other side, whose size estimate ignores ``explode``.
    """
    return counted(table).hinted()


def newest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``extra_aggs`` computed over all of the key's rows.

    Unlike a ranking window, this partially aggregates to one row per key in each task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    grouped = rows.groupBy(*keys).agg(latest_row, *extra_aggs)
    return grouped.select(*keys, "_last.*", *grouped.columns[len(keys) + 1 :])


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Hash-partition distinct rows across all tasks, before a step that costs much more than the shuffle.

    Spark sizes partitions by bytes, so it would otherwise pack small but compute-heavy rows into a few tasks.
    """
    return rows.repartition(task_count(rows.sparkSession), xxhash64(*rows.columns))


def with_group_size(
    rows: DataFrame, keys: Sequence[str], row_key: Sequence[str], name: str
) -> DataFrame:
    """Add a column ``name`` with the number of rows that have the same ``keys``.

    Groups are salted by the unique ``row_key``, so only their partial counts are shuffled to a single task.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*row_key), lit(4 * task_count(rows.sparkSession)))
    )
    group_sizes = (
        salted.groupBy(*keys, "_salt")
        .count()
        .select(
            *keys, "_salt", F.sum("count").over(Window.partitionBy(*keys)).alias(name)
        )
    )
    return lookup(salted, group_sizes, [*keys, "_salt"]).drop("_salt")


def repeat_rows(
    rows: DataFrame, count_col: str, piece: int = _ROWS_PER_SPLIT
) -> DataFrame:
    """Repeat each row of a materialized DataFrame ``count_col`` times. Counts must be positive.

    Counts up to ``piece`` are exploded without a shuffle. Larger ones are split and repartitioned across all tasks.
    """
    is_large = col(count_col) > piece
    return explode_by_count(
        rows.filter(~is_large).union(
            split_and_repartition(rows.filter(is_large), count_col, piece)
        ),
        count_col,
    )


def split_and_repartition(
    rows: DataFrame, count_col: str, piece: int = _ROWS_PER_SPLIT
) -> DataFrame:
    """Split each row whose ``count_col`` exceeds ``piece`` into rows that sum to its count, and repartition evenly."""
    splits = rows.withColumn(
        "_done", expr(f"explode(sequence(0L, `{count_col}` - 1, {piece}L))")
    )
    return (
        repartition_evenly(splits)
        .withColumn(count_col, expr(f"least(`{count_col}` - _done, {piece}L)"))
        .drop("_done")
    )


def explode_by_count(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times within its partition. Counts must be positive and bounded."""
    return rows.withColumn("_copy", expr(f"explode(sequence(1L, `{count_col}`))")).drop(
        count_col, "_copy"
    )


def _hot_key_threshold(num_tasks: int) -> float:
    return max(1 / (2 * num_tasks), _MIN_SALTED_SHARE)


def _lookup_with_salts(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot_key_shares: Mapping[int, float],
    row_key: Sequence[str],
) -> DataFrame:
    """Run a ``lookup``, salting each key whose hash is in ``hot_key_shares`` in proportion to its share."""
    if not hot_key_shares:
        return lookup(rows, table, on, how)
    key_hash = xxhash64(*on)
    total_salts = 8 * task_count(rows.sparkSession)
    salts_by_key = expr(
        f"map({', '.join(f'{hot_hash}L, {math.ceil(total_salts * share)}L' for hot_hash, share in hot_key_shares.items())})"
    )
    num_salts = when(
        key_hash.isin(list(hot_key_shares)), salts_by_key[key_hash]
    ).otherwise(1)
    salted = rows.withColumn("_salt", pmod(xxhash64(*row_key), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted, replicated, [*on, "_salt"], how).drop("_salt")


def _estimate_total_bytes(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> Column:
    """Build an aggregate expression that estimates the broadcast size of ``rows`` in bytes."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES}L"]
    for field in (rows.schema[name] for name in columns or rows.columns):
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
        size_exprs.append("8")
    return expr(f"sum({' + '.join(size_exprs)})")
