"""Skew-resistant window operations that do not need a single task per group.

A window function processes each group, or the whole table if there are no partition keys, in a single task.
Here rows are first range-partitioned into *slices* of roughly equal size, regardless of the key distribution.
Windows are evaluated within each slice, and per-slice aggregates carry state across slice boundaries.

Range boundaries are sampled, so slices are checkpointed to keep them identical for every consumer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from crystalyard.operators.skew import lookup
from crystalyard.session import checkpoint

SLICE_COLUMN = "_slice"

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number with one shuffle. ``order_by`` must define a total order."""
    row_offset = monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    sliced = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({SLICE_COLUMN: spark_partition_id(), output_col: row_offset})
    )
    return sliced.withColumn(
        output_col, col(output_col) + _partition_offset(sliced, count("*"))
    ).drop(SLICE_COLUMN)


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **totals: str
) -> DataFrame:
    """Add global cumulative sums. ``totals`` maps each output column name to a non-null integer column."""
    window = SplitWindow((), order_by)
    sliced = window.slice(df)
    running_window = window.within_slice().rowsBetween(Window.unboundedPreceding, 0)
    sums = {
        name: F.sum(value_col).over(running_window)
        + _partition_offset(sliced, F.sum(value_col))
        for name, value_col in totals.items()
    }
    return sliced.withColumns(sums).drop(SLICE_COLUMN)


def _partition_offset(sliced: DataFrame, agg_expr: Column) -> Column:
    """Return the sum of ``agg_expr`` over all preceding slices. Collects one number per partition to the driver."""
    slice_totals = dict(sliced.groupBy(SLICE_COLUMN).agg(agg_expr).collect())
    offsets = accumulate(
        (slice_totals.get(index, 0) for index in range(max(slice_totals, default=0))),
        initial=0,
    )
    return expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE_COLUMN}]"
    )


@dataclass(frozen=True)
class SplitWindow:
    """An equivalent of ``Window.partitionBy(keys).orderBy(order)`` that scales to groups of any size.

    Call ``slice`` once, then any number of the other methods on its result.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition and checkpoint ``df``, adding the slice ID that the other methods require."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def within_slice(self, backwards: bool = False) -> WindowSpec:
        """Return the window spec over a group's rows within a single slice."""
        direction = desc if backwards else asc
        return Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(
            *map(direction, self.order)
        )

    def previous(self, sliced: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the nearest non-null value of ``value_col`` before each row in its group."""
        return self._nearest(sliced, value_col, output_col, backwards=False)

    def following(
        self, sliced: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the nearest non-null value of ``value_col`` after each row in its group."""
        return self._nearest(sliced, value_col, output_col, backwards=True)

    def running_sum(
        self, sliced: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of the non-null column ``value_col`` within each group, including the current row."""
        local_sum = F.sum(value_col).over(
            self.within_slice().rowsBetween(Window.unboundedPreceding, 0)
        )
        carries = self._carries(
            sliced, F.sum(value_col), F.sum("_summary"), backwards=False
        )
        joined = lookup(
            sliced.withColumn(output_col, local_sum),
            carries,
            [SLICE_COLUMN, *self.keys],
        )
        return joined.withColumn(
            output_col, expr(f"`{output_col}` + coalesce(_carry, 0)")
        ).drop("_carry")

    def _nearest(
        self, sliced: DataFrame, value_col: str, output_col: str, backwards: bool
    ) -> DataFrame:
        preceding_rows = self.within_slice(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        boundary_func = min_by if backwards else max_by
        slice_agg = boundary_func(
            value_col, when(isnotnull(value_col), struct(*self.order))
        )
        carries = self._carries(
            sliced, slice_agg, last("_summary", ignorenulls=True), backwards
        )
        with_local_value = sliced.withColumn(
            output_col, last(value_col, ignorenulls=True).over(preceding_rows)
        )
        joined = lookup(with_local_value, carries, [SLICE_COLUMN, *self.keys])
        return joined.withColumn(output_col, coalesce(output_col, "_carry")).drop(
            "_carry"
        )

    def _carries(
        self, sliced: DataFrame, slice_agg: Column, carry_agg: Column, backwards: bool
    ) -> DataFrame:
        """Return the value that each group carries into a slice from the preceding slices in scan order.

        At most one group spans each slice boundary, so the broadcast has fewer rows than there are slices.
        """
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(desc(SLICE_COLUMN) if backwards else asc(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return broadcast(
            sliced.groupBy(SLICE_COLUMN, *self.keys)
            .agg(slice_agg.alias("_summary"))
            .select(
                SLICE_COLUMN,
                *self.keys,
                carry_agg.over(preceding_slices).alias("_carry"),
            )
            .filter("_carry IS NOT NULL")
        )
