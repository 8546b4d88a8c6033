"""An exact set-containment join for chemical systems, written as ``Ca-O-Zr``.

Comparing all pairs of systems is quadratic, and enumerating all subsets of a system is exponential
in its symbol count. Instead, each candidate is indexed by its few rarest symbols, the *anchor*. Each
system probes the index with its subsets up to that size, then verifies the remaining symbols of each match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crystalyard.functions.elements import MAX_SYMBOLS
from crystalyard.functions.sql_text import literal
from crystalyard.operators.skew import lookup, measured, repartition_evenly

ANCHOR_SYMBOLS = 4
_BASE = MAX_SYMBOLS + 1


def join_subsystems(systems: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each ``system`` to the candidates whose ``subsystem`` is a subset of its symbols."""
    symbols_by_rarity = _rank_symbols_by_rarity(candidates)

    def sorted_ranks_sql(system_col: str) -> str:
        ranks_sql = f"transform(split({system_col}, '-'), symbol -> find_in_set(symbol, {literal(symbols_by_rarity)}))"
        return f"sort_array(array_remove({ranks_sql}, 0))"

    anchor_sql = f"aggregate(slice({sorted_ranks_sql('subsystem')}, 1, {ANCHOR_SYMBOLS}), 0L, (key, rank) -> key * {_BASE} + rank)"
    indexed_candidates = measured(
        candidates.selectExpr("*", f"{anchor_sql} AS _anchor")
    )

    # Each iteration extends a subset with a later symbol, or terminates it by moving past the end of the array.
    probes = repartition_evenly(systems).selectExpr(
        "*", f"{sorted_ranks_sql('system')} AS _ranks", "0L AS _anchor", "-1 AS _place"
    )
    for _ in range(ANCHOR_SYMBOLS):
        probes = probes.withColumn(
            "_place",
            expr("explode(sequence(least(_place + 1, size(_ranks)), size(_ranks)))"),
        ).withColumn(
            "_anchor",
            expr(f"coalesce(_anchor * {_BASE} + get(_ranks, _place), _anchor)"),
        )

    return (
        lookup(
            probes.filter("_anchor > 0").drop("_ranks", "_place"),
            indexed_candidates,
            ["_anchor"],
            "inner",
        )
        .filter(f"""_anchor < {_BASE ** (ANCHOR_SYMBOLS - 1)}
            OR size(array_except(split(subsystem, '-'), split(system, '-'))) = 0""")
        .drop("_anchor")
    )


def _rank_symbols_by_rarity(candidates: DataFrame) -> str:
    """Return up to ``MAX_SYMBOLS`` of the candidates' symbols as a comma-separated string, rarest first."""
    symbol_counts = (
        candidates.selectExpr("explode(split(subsystem, '-')) AS symbol")
        .groupBy("symbol")
        .count()
    )
    return ",".join(
        row.symbol for row in symbol_counts.orderBy("count", "symbol").take(MAX_SYMBOLS)
    )
