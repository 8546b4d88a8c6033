"""Helpers for building long SQL expressions that stay readable and avoid repeated evaluation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format the values as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def let(*, result: str, **steps: str) -> str:
    """Build a SQL let-expression that evaluates each of ``steps`` once, in order, and then ``result``.

    Later steps and the result refer to earlier steps by name. Spark does not eliminate common
    subexpressions inside lambdas, so every reference would otherwise be recomputed.
    """
    for name, value in reversed(steps.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    Otherwise, predicate pushdown inlines the expression into every filter on that column.
    """
    return explode(array(column))
