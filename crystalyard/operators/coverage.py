"""Measure harvest coverage of the catalog, and plan the searches that would fetch the remaining entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    explode,
    expr,
    row_number,
    struct,
)

from crystalyard.functions.sql_text import let
from crystalyard.operators.ordering import with_running_totals
from crystalyard.operators.responses import filter_accepted_responses
from crystalyard.operators.search import SEARCH_KEY
from crystalyard.operators.skew import lookup
from crystalyard.session import checkpoint_to_parquet

_HARVEST_PARTS = ("cif", "properties", "image", "xy")
_GROUP_KEY = ["num_elements", "anions"]


def compute_harvest_coverage(
    catalog_hits: DataFrame, ledger: DataFrame, downloads: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Count the distinct IDs that have each harvest part, per search, per anion and overall.

    ``chunks`` holds the accepted property responses. An entry has a single element count, so only the
    grand total could double-count it; there it is counted under its first anion only.
    """
    harvested_parts = (
        filter_accepted_responses(downloads)
        .selectExpr("id", "kind AS part")
        .union(ledger.selectExpr("id", "'cif'"))
        .union(chunks.selectExpr("explode(ids)", "'properties'"))
        .groupBy("id")
        .agg(
            *(
                expr(f"bool_or(part = '{part}') AS has_{part}")
                for part in _HARVEST_PARTS
            )
        )
    )
    conditions = {
        "n_entries": "true",
        **{f"n_{part}": f"has_{part}" for part in _HARVEST_PARTS},
        "n_complete": " AND ".join(f"has_{part}" for part in _HARVEST_PARTS),
    }
    rollup_expr = """inline(array(
        named_struct('anion', anion, 'num_elements', num_elements, 'counts', true),
        named_struct('anion', anion, 'num_elements', NULL, 'counts', true),
        named_struct('anion', NULL, 'num_elements', NULL, 'counts', anion = first_anion)))"""
    rollup_rows = (
        catalog_hits.withColumn(
            "first_anion", F.min("anion").over(Window.partitionBy("id"))
        )
        .join(harvested_parts, "id", "left")
        .selectExpr(rollup_expr, *(f"has_{part}" for part in _HARVEST_PARTS))
    )
    grand_total_placeholder = catalog_hits.sparkSession.sql("SELECT false AS counts")
    return (
        rollup_rows.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(SEARCH_KEY)
        .agg(
            *(
                expr(f"count_if(counts AND {condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def greedy_search_cover(
    outstanding_hits: DataFrame, task_budget: int = 50_000_000
) -> DataFrame:
    """Order searches by greedy set cover: each adds as many uncovered IDs as possible, until all are covered.

    IDs are first aggregated into counts per set of matching searches. An entry has a single element
    count, so searches for different counts never overlap and each count is an independent subproblem.
    Distributed passes shrink the input until no subproblem needs more than ``task_budget`` steps.
    """
    groups = checkpoint_to_parquet(
        outstanding_hits.groupBy("id", "num_elements")
        .agg(expr("sort_array(collect_set(anion)) AS anions"))
        .groupBy(_GROUP_KEY)
        .agg(count("*").alias("n_ids"))
    )
    selections = []
    while _estimate_max_greedy_steps(groups) > task_budget:
        selections.append(checkpoint_to_parquet(_find_dominant_searches(groups)))
        covered = lookup(
            _explode_anions(groups), selections[-1], SEARCH_KEY, "left_semi"
        )
        groups = checkpoint_to_parquet(
            groups.join(covered.select(_GROUP_KEY), _GROUP_KEY, "left_anti")
        )
    selections.append(_finish_greedy_cover(groups))

    # Marginal gains never increase, so sorting by gain and the tie-breaker restores the selection order.
    selected = reduce(DataFrame.unionByName, selections).selectExpr(
        "*", "-n_new AS loss", "1 AS one"
    )
    numbered = with_running_totals(
        selected, ["loss", *SEARCH_KEY], step="one", n_covered="n_new"
    )
    return numbered.selectExpr("int(step) AS step", *SEARCH_KEY, "n_new", "n_covered")


def _explode_anions(groups: DataFrame) -> DataFrame:
    return groups.withColumn("anion", explode("anions"))


def _estimate_max_greedy_steps(groups: DataFrame) -> float:
    """Return an upper bound on the steps that ``_finish_greedy_cover`` takes for any one element count."""
    steps = (
        _explode_anions(groups)
        .groupBy("num_elements")
        .agg(expr("count(*) * pow(count(DISTINCT anion), 2) AS n"))
    )
    return steps.agg(F.max("n")).first()[0] or 0


def _find_dominant_searches(groups: DataFrame) -> DataFrame:
    """Return the searches that outrank every other search they share an uncovered ID with.

    No overlapping search can be selected before such a search, so its gain is final and all can be selected at once.
    """
    gains = (
        _explode_anions(groups).groupBy(SEARCH_KEY).agg(F.sum("n_ids").alias("n_new"))
    )
    gain_rank = row_number().over(
        Window.partitionBy(_GROUP_KEY).orderBy(desc("n_new"), "anion")
    )
    return (
        lookup(_explode_anions(groups), gains, SEARCH_KEY)
        .withColumn("place", gain_rank)
        .groupBy(*SEARCH_KEY, "n_new")
        .agg(F.max("place").alias("worst_place"))
        .filter("worst_place = 1")
        .drop("worst_place")
    )


def _finish_greedy_cover(groups: DataFrame) -> DataFrame:
    """Complete the greedy cover for each element count in a single fold over its few remaining groups."""
    greedy_step_expr = let(
        best="""array_min(transform(array_distinct(flatten(state.open.anions)), anion -> named_struct(
            'loss', aggregate(state.open, 0L, (n, g) -> IF(array_contains(g.anions, anion), n - g.n_ids, n)),
            'anion', anion)))""",
        result="""named_struct(
            'open', filter(state.open, g -> NOT array_contains(g.anions, best.anion)),
            'chosen', concat(state.chosen, array(named_struct('anion', best.anion, 'n_new', -best.loss))))""",
    )
    cover_expr = f"""aggregate(
        array_distinct(flatten(open.anions)),
        named_struct('open', open, 'chosen', CAST(array() AS ARRAY<STRUCT<anion: STRING, n_new: BIGINT>>)),
        (state, turn) -> IF(size(state.open) = 0, state, {greedy_step_expr})).chosen"""
    return (
        groups.groupBy("num_elements")
        .agg(collect_list(struct("anions", "n_ids")).alias("open"))
        .selectExpr("num_elements", f"inline({cover_expr})")
    )
