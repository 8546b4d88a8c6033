"""Repeated determinations of one phase: structures that chains of nearly equal unit cells connect.

Each cell becomes a point with six coordinates, scaled so that two are linked exactly if they differ by at most 1
in each. Space is cut into unit *boxes*. The points of a box are all linked without being compared, and a link
can only lead into a neighbouring box. So the graph has one vertex per occupied box, and two of them need just one
linked pair of points as a witness. A phase that was determined a million times thus costs a few vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    ln,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from crystalyard.functions.ids import numeric_sort_keys
from crystalyard.operators.components import label_connected_components
from crystalyard.operators.file_contents import ANGLE_COLUMNS, LENGTH_COLUMNS
from crystalyard.operators.skew import lookup, salted_lookup
from crystalyard.session import checkpoint_to_parquet

PHASE_KEY = ["reduced_formula", "space_group"]
# Added to each limit, so that a difference right at the limit links whatever its rounding.
MARGIN = 1e-9
POINTS_PER_BLOCK = 256

_AXES = range(len(LENGTH_COLUMNS) + len(ANGLE_COLUMNS))
_BOX_PAIR_KEY = ["box", "other"]
# In boxes. Wider tiles repeat fewer boxes, and compare more of them where they lie close.
_TILE_WIDTH = 4.0


def is_comparable() -> Column:
    """Whether a structure has a formula, a space group and a cell of six positive, finite numbers. Never null."""
    known = [f"{name} IS NOT NULL" for name in PHASE_KEY]
    sized = [
        f"{name} > 0 AND {name} < double('inf')"
        for name in (*LENGTH_COLUMNS, *ANGLE_COLUMNS)
    ]
    return expr(f"({' AND '.join(known + sized)}) IS TRUE")


def phases(
    structures: DataFrame,
    length_limit: float = 0.01,
    angle_limit: float = 1.0,
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Each comparable structure with its ``phase_id``, the phase's smallest ID, and the ``phase_size``.

    Two are linked if formula and space group are equal, each length differs by at most the share ``length_limit``
    of the larger one, and each angle by at most ``angle_limit`` degrees. ``block_size`` changes no result.
    """
    if not (0 <= length_limit < 1 and angle_limit >= 0):
        raise ValueError(
            "the length limit is a share below 1, and neither limit is negative"
        )
    placed = structures.filter(is_comparable()).select(
        "id", *PHASE_KEY, _scaled_coordinates(length_limit, angle_limit).alias("point")
    )
    corner = expr("transform(point, value -> value - pmod(value, 1D))")
    points = checkpoint_to_parquet(
        placed.select(
            "id", "point", struct(*PHASE_KEY, corner.alias("corner")).alias("box")
        )
    )
    boxes = checkpoint_to_parquet(points.groupBy("box").agg(*_summary()))

    names = label_connected_components(_find_box_edges(points, boxes, block_size)).toDF(
        "name", "component"
    )
    members = boxes.join(names, "name", "left").withColumn(
        "component", coalesce("component", "name")
    )
    smallest = min_by("name", struct(*numeric_sort_keys("name"))).alias("phase_id")
    totals = members.groupBy("component").agg(
        smallest, F.sum("n_points").alias("phase_size")
    )
    of_box = lookup(members, totals, ["component"]).select(
        "box", "phase_id", "phase_size"
    )
    grouped = salted_lookup(points.select("id", "box"), of_box, ["box"])
    return grouped.select(
        "id", *(f"box.{name}" for name in PHASE_KEY), "phase_id", "phase_size"
    )


def _scaled_coordinates(length_limit: float, angle_limit: float) -> Column:
    """With share s and margin m, ``b - a <= s b + m`` is the same as ``(b + m/s) / (a + m/s) <= 1 / (1 - s)``."""

    def scaled(length: Column) -> Column:
        return (
            ln(length + MARGIN / length_limit) / -math.log1p(-length_limit)
            if length_limit
            else length / MARGIN
        )

    angles = (col(name) / (angle_limit + MARGIN) for name in ANGLE_COLUMNS)
    return array(*(scaled(col(name)) for name in LENGTH_COLUMNS), *angles)


def _summary() -> list[Column]:
    """Aggregates of a box: its smallest ID as its ``name``, its ``n_points``, and the bounds ``low`` and ``high``."""
    coordinates = [col("point")[axis] for axis in _AXES]
    return [
        min_by("id", struct(*numeric_sort_keys("id"))).alias("name"),
        count("*").alias("n_points"),
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
    ]


def _find_neighbour_boxes(boxes: DataFrame) -> DataFrame:
    """Each ``box`` with the summary of every other occupied one whose points come within reach.

    A box has 728 neighbours, nearly all empty, so they are not looked up one by one. Space is cut into coarser
    *tiles*, and each box goes to those that it touches, which are fewer than four on average. Two neighbours
    count in the tile of the lowest corner that they share. A tile has room for a fixed number of boxes.
    """

    def rounded_down(value: Column, width: float = _TILE_WIDTH) -> Column:
        return value - pmod(value, lit(width))

    tiled, starts = boxes.select("box.*", "name", "low", "high"), [
        f"start_{axis}" for axis in _AXES
    ]
    for axis, start in enumerate(starts):
        touched = (rounded_down(col("corner")[axis] + step) for step in (0, 1))
        tiled = tiled.withColumn(start, explode(array_distinct(array(*touched))))
    tiled = tiled.select(
        *PHASE_KEY, "name", "low", "high", xxhash64(*PHASE_KEY, *starts).alias("tile")
    )

    # The two sides differ only in their names, and so share one shuffle.
    own, other = (
        tiled.toDF(*(f"{side}_{name}" for name in tiled.columns))
        for side in ("own", "other")
    )
    corners = [
        [rounded_down(col(low)[axis], 1.0) for axis in _AXES]
        for low in ("own_low", "other_low")
    ]
    kind = [col(f"own_{name}").alias(name) for name in PHASE_KEY]
    meet = [
        *(expr(f"own_{name} = other_{name}") for name in ("tile", *PHASE_KEY)),
        expr("own_name != other_name"),
        _boxes_within_range("own_low", "own_high"),
        *(F.abs(one - another) <= 1 for one, another in zip(*corners)),
        col("own_tile")
        == xxhash64(
            *kind, *(rounded_down(greatest(*edges)) for edges in zip(*corners))
        ),
    ]
    box = struct(*kind, array(*corners[0]).alias("corner")).alias("box")
    pairs = own.join(other.hint("merge"), meet)
    return pairs.select(
        box, col("own_name").alias("name"), "other_name", "other_low", "other_high"
    )


def _find_box_edges(points: DataFrame, boxes: DataFrame, block_size: int) -> DataFrame:
    """The names ``a`` and ``b`` of the boxes between which some pair of points is linked."""
    facing = salted_lookup(
        points.select("box", "point").distinct(),
        _find_neighbour_boxes(boxes),
        ["box"],
        "inner",
    )
    off_centre = """aggregate(transform(point, (value, axis) -> abs(2 * value - other_low[axis] - other_high[axis])),
        0D, (total, gap) -> total + gap * gap) AS off_centre"""
    facing = facing.filter(_boxes_within_range("point", "point"))
    facing = checkpoint_to_parquet(
        facing.selectExpr("name AS box", "other_name AS other", "point", off_centre)
    )

    # The two points that lie nearest to each other's boxes nearly always settle a pair.
    scouts = facing.groupBy(_BOX_PAIR_KEY).agg(
        min_by("point", "off_centre").alias("scout"),
        ceil(count("*") / block_size).alias("n_blocks"),
    )
    opposite = scouts.toDF("other", "box", "other_scout", "other_blocks")
    pairs = checkpoint_to_parquet(
        scouts.join(opposite, _BOX_PAIR_KEY).selectExpr(
            "*", f"{_within_tolerance_sql('scout', 'other_scout')} AS settled"
        )
    )

    # For the rest, every block of one side's facing points is tried against every block of the other's.
    blocks = (
        lookup(facing, pairs.filter("NOT settled"), _BOX_PAIR_KEY, "inner")
        .groupBy(
            *_BOX_PAIR_KEY,
            "other_blocks",
            pmod(xxhash64("point"), "n_blocks").alias("block"),
        )
        .agg(collect_list("point").alias("points"))
        .selectExpr(
            *_BOX_PAIR_KEY,
            "block",
            "explode(sequence(0, other_blocks - 1)) AS other_block",
            "points",
        )
    )
    opposite = blocks.toDF("other", "box", "other_block", "block", "other_points")
    has_witness = f"exists(points, one -> exists(other_points, another -> {_within_tolerance_sql('one', 'another')}))"
    witnessed = (
        blocks.filter("box < other")
        .join(opposite, [*_BOX_PAIR_KEY, "block", "other_block"])
        .filter(has_witness)
    )
    return (
        pairs.filter("settled AND box < other")
        .select(_BOX_PAIR_KEY)
        .union(witnessed.select(_BOX_PAIR_KEY))
        .toDF("a", "b")
    )


def _boxes_within_range(low: str, high: str) -> Column:
    gaps = (
        f"other_low[{axis}] - {high}[{axis}], {low}[{axis}] - other_high[{axis}]"
        for axis in _AXES
    )
    return expr(f"greatest({', '.join(gaps)}) <= 1")


def _within_tolerance_sql(one: str, another: str) -> str:
    return f"array_max(zip_with({one}, {another}, (a, b) -> abs(a - b))) <= 1"
