"""Match each formula with fractional amounts to the nearest compound with integer amounts.

This is an exact nearest-neighbour join on the L1 distance between atomic fractions. Chemical
systems can be heavily skewed, so comparing all pairs within a system is avoided. Instead, the
search uses branch and bound over a grid: any member of a cell gives an upper bound on the nearest
distance, and the cell's bounding box gives a lower bound for all its members. Cells that cannot
contain a nearest neighbour are pruned, and dense cells are subdivided until they are small enough
to compare exhaustively.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from crystalyard.functions.sql_text import evaluate_once
from crystalyard.operators.compounds import chemical_system
from crystalyard.operators.skew import lookup
from crystalyard.operators.subsystems import join_subsystems
from crystalyard.session import checkpoint_to_parquet

TIE_TOLERANCE = 1e-9
_SPLITS_PER_AXIS = 4
_MAX_LEVEL = 24
_PRUNING_TOLERANCE = 2 * TIE_TOLERANCE
_SEARCH_COLUMNS = ["reduced_formula", "subsystem", "point", "outside", "best"]


def find_solid_solution_parents(compounds: DataFrame, cell_size: int = 64) -> DataFrame:
    """Return one row per fractional compound, with its ``parent_formula`` and its ``similarity`` to that parent.

    A parent has integer amounts and a subset of the compound's symbols. Distances within ``TIE_TOLERANCE``
    of the minimum are ties, broken by the lexicographically smallest formula. ``cell_size`` affects only
    performance.
    """
    vectors = checkpoint_to_parquet(
        compounds.withColumn("fraction", col("composition.fraction"))
        .withColumn("symbol", col("composition.symbol"))
        .select(
            "reduced_formula",
            "n_entries",
            chemical_system().alias("system"),
            expr("sort_array(arrays_zip(symbol, fraction)).fraction AS fractions"),
        )
    )
    solutions = vectors.filter("contains(reduced_formula, '.')")
    parents = vectors.filter("NOT contains(reduced_formula, '.')").selectExpr(
        "reduced_formula AS parent_formula",
        "system AS subsystem",
        "fractions AS target",
    )

    min_distance = F.min("distance").over(Window.partitionBy("reduced_formula"))
    nearest_parents = (
        _find_candidate_parents(solutions, parents, cell_size)
        .withColumn("nearest", min_distance)
        .filter(f"distance <= nearest + {TIE_TOLERANCE}")
        .groupBy("reduced_formula")
        .agg(F.min(struct("parent_formula", "distance")).alias("winner"))
    )
    return solutions.join(nearest_parents, "reduced_formula", "left").selectExpr(
        "reduced_formula",
        "n_entries",
        "winner.parent_formula",
        "1 - winner.distance / 2 AS similarity",
    )


def _find_candidate_parents(
    solutions: DataFrame, parents: DataFrame, cell_size: int
) -> DataFrame:
    """Return each solution's candidate parents with their ``distance``. All nearest parents are included."""
    active_cells = _build_root_cells(solutions, parents)
    candidate_dfs = []
    for level in range(_MAX_LEVEL + 1):
        active_cells = checkpoint_to_parquet(_prune_cells(active_cells, level))
        is_leaf = expr(f"n_members <= {cell_size} OR {level} = {_MAX_LEVEL}")
        cell_members = parents.selectExpr("*", f"{_cell_index_sql(level)} AS cell")
        candidate_dfs.append(
            lookup(
                active_cells.filter(is_leaf),
                cell_members,
                ["subsystem", "cell"],
                "inner",
            )
        )

        dense_cells = active_cells.filter(~is_leaf).selectExpr(
            *_SEARCH_COLUMNS, "cell AS outer_cell"
        )
        if dense_cells.isEmpty():
            break
        child_cells = _aggregate_cells(parents, level + 1).selectExpr(
            "*", f"transform(cell, edge -> edge DIV {_SPLITS_PER_AXIS}) AS outer_cell"
        )
        active_cells = lookup(
            dense_cells, child_cells, ["subsystem", "outer_cell"], "inner"
        )

    return (
        reduce(DataFrame.union, candidate_dfs)
        .select(
            "reduced_formula",
            "parent_formula",
            "best",
            evaluate_once(expr(_distance_sql("target"))).alias("distance"),
        )
        .filter(f"distance <= best + {_PRUNING_TOLERANCE}")
    )


def _build_root_cells(solutions: DataFrame, parents: DataFrame) -> DataFrame:
    """Pair each solution with one root cell for each of its subsystems.

    ``point`` holds the solution's fractions of the subsystem's symbols, and ``outside`` the sum of the others.
    """
    subsystems = join_subsystems(
        solutions.select("system").distinct(), _aggregate_cells(parents, 0)
    )
    point_sql = "transform(split(subsystem, '-'), symbol -> fractions[array_position(symbols, symbol) - 1])"
    return (
        lookup(
            solutions.selectExpr("*", "split(system, '-') AS symbols"),
            subsystems,
            ["system"],
            "inner",
        )
        .selectExpr("*", f"{point_sql} AS point", "2D AS best")
        .selectExpr(
            "*", "aggregate(point, 1D, (rest, share) -> rest - share) AS outside"
        )
    )


def _prune_cells(active_cells: DataFrame, level: int) -> DataFrame:
    """Tighten each solution's upper bound ``best``, and drop the cells whose lower bound exceeds it."""
    cell_width = f"{float(_SPLITS_PER_AXIS) ** -level!r}D"
    surplus = _array_sum_sql(
        f"zip_with(point, cell, (share, edge) -> greatest(share - (edge + 1) * {cell_width}, 0D))"
    )
    deficit = _array_sum_sql(
        f"zip_with(point, cell, (share, edge) -> greatest(edge * {cell_width} - share, 0D))"
    )
    is_within_bound = f"at_least <= best + {_PRUNING_TOLERANCE}"
    # Fractions sum to one, so the distance is twice the surplus and also twice the deficit.
    lower_bound = expr(f"2 * greatest(outside + {surplus}, {deficit})")
    return (
        active_cells.withColumn("at_least", evaluate_once(lower_bound))
        .filter(is_within_bound)
        .withColumn("best", expr(f"least(best, {_distance_sql('example')})"))
        .withColumn("best", F.min("best").over(Window.partitionBy("reduced_formula")))
        .filter(is_within_bound)
        .select(*_SEARCH_COLUMNS, "cell", "n_members")
    )


def _aggregate_cells(parents: DataFrame, level: int) -> DataFrame:
    return parents.groupBy("subsystem", expr(f"{_cell_index_sql(level)} AS cell")).agg(
        count("*").alias("n_members"),
        expr(
            "min_by(target, struct(length(parent_formula), parent_formula)) AS example"
        ),
    )


def _cell_index_sql(level: int) -> str:
    return f"transform(target, share -> floor(share * {_SPLITS_PER_AXIS**level}L))"


def _distance_sql(vector_col: str) -> str:
    return "outside + " + _array_sum_sql(
        f"zip_with(point, {vector_col}, (mine, theirs) -> abs(mine - theirs))"
    )


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (so_far, value) -> so_far + value)"
