"""Parsing, normalizing and checking the formulas of a table.

Formulas are parsed in the row that holds them. Stored tables, where most texts are repeats, go through
``per_spelling`` so that each text is parsed once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, sort_array, struct, when

from crystalyard.functions import formulas
from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.long_amounts import make_exact_formula_parser
from crystalyard.functions.species import species_symbols
from crystalyard.functions.sql_text import evaluate_once
from crystalyard.operators.skew import apply_per_distinct_value


def with_formula_parts(
    rows: DataFrame,
    elements: PeriodicTable,
    parts: Sequence[str],
    formula: str = "structured_formula",
) -> DataFrame:
    """Add some of the following columns, which are all null for an invalid formula.

    ``reduced_formula`` is exact at any number of digits, and so are the ``lowest_terms``, the amounts of a
    whole-number formula as text. ``composition`` lists the elements by electronegativity, each with its
    ``rank`` in that order, its ``symbol``, and its ``amount`` and atomic ``fraction`` as the nearest doubles.
    Only the formulas that overflow the native decimals leave the JVM.
    """
    native = {
        "composition": lambda: formulas.composition("_atoms"),
        "reduced_formula": lambda: formulas.spelling("_atoms", elements),
        "lowest_terms": lambda: formulas.lowest_terms("_atoms"),
    }
    exact = make_exact_formula_parser(elements)(
        when(formulas.is_out_of_range("_sums"), col(f"`{formula}`"))
    )
    chosen = struct(
        *(coalesce(native[part](), col("_exact")[part]).alias(part) for part in parts)
    )
    return (
        rows.withColumn(
            "_sums", evaluate_once(formulas.parse_element_sums(formula, elements))
        )
        .withColumns(
            {
                "_exact": exact,
                "_atoms": evaluate_once(formulas.validated_atoms("_sums")),
            }
        )
        .select(
            *(f"`{name}`" for name in rows.columns if name not in parts),
            inline(array(chosen)),
        )
    )


def with_composition(
    rows: DataFrame, elements: PeriodicTable, formula: str = "structured_formula"
) -> DataFrame:
    """Add the parsed ``composition``, which is null for an invalid formula."""
    return with_formula_parts(rows, elements, ["composition"], formula)


def with_reduced_formula(
    rows: DataFrame, elements: PeriodicTable, formula: str = "structured_formula"
) -> DataFrame:
    """Add ``reduced_formula``: lowest terms in one spelling, or null for an invalid formula."""
    return with_formula_parts(rows, elements, ["reduced_formula"], formula)


def apply_per_distinct_formula(
    step: Callable[[DataFrame, PeriodicTable], DataFrame],
    rows: DataFrame,
    elements: PeriodicTable,
    row_key: Sequence[str] = ("id",),
) -> DataFrame:
    """``step(rows, elements)`` with one evaluation per distinct formula text. It reads ``rows`` twice."""
    return apply_per_distinct_value(
        rows, "structured_formula", row_key, lambda spellings: step(spellings, elements)
    )


def drop_invalid_formulas(rows: DataFrame) -> DataFrame:
    """Drop the rows whose formula could not be reduced."""
    return rows.filter("reduced_formula IS NOT NULL")


def formula_elements(entries: DataFrame, elements: PeriodicTable) -> DataFrame:
    """One row per entry and element of its formula, with its amount and atomic fraction."""
    return (
        apply_per_distinct_formula(with_composition, entries, elements)
        .selectExpr("id", "inline(composition)")
        .drop("rank")
    )


def invalid_formulas(entries: DataFrame, elements: PeriodicTable) -> DataFrame:
    """The entries without a usable formula, with the ``reason``."""
    return (
        with_composition(entries, elements)
        .filter("composition IS NULL")
        .select(
            *entries.columns,
            formulas.invalid_formula_reason("structured_formula", elements).alias(
                "reason"
            ),
        )
    )


def find_element_mismatches(entries: DataFrame, elements: PeriodicTable) -> DataFrame:
    """The entries whose element count or species disagree with their valid formula."""
    return (
        with_composition(entries, elements)
        .filter("composition IS NOT NULL")
        .withColumn("listed", evaluate_once(species_symbols()))
        .withColumn("parsed", sort_array("composition.symbol"))
        .filter("listed != parsed OR n_elements IS DISTINCT FROM size(parsed)")
        .selectExpr(
            "id",
            "n_elements",
            "size(parsed) AS formula_count",
            "array_join(array_except(parsed, listed), ',') AS not_in_species",
            "array_join(array_except(listed, parsed), ',') AS not_in_formula",
        )
    )
