"""Arbitrary-precision fallback for the rare formulas whose amounts do not fit Spark's decimals.

The native expressions validate the syntax of every formula and reduce nearly all of them. Only well-formed
formulas that they flag as out of range are parsed here, using exact arithmetic.
"""

from __future__ import annotations

import decimal
import math
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Mapping
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.formulas import DOUBLED_FORMULAS, POLYANION_GAP, TOKEN

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARSED_FORMULA_SCHEMA = """struct<composition: array<struct<rank: int, symbol: string, amount: double, fraction: double>>,
    reduced_formula: string, lowest_terms: array<string>>"""
_ARROW_ATOM_TYPE = pa.struct(
    {
        "rank": pa.int32(),
        "symbol": pa.string(),
        "amount": pa.float64(),
        "fraction": pa.float64(),
    }
)
_ARROW_PARSED_FORMULA_TYPE = pa.struct(
    {
        "composition": pa.list_(_ARROW_ATOM_TYPE),
        "reduced_formula": pa.string(),
        "lowest_terms": pa.list_(pa.string()),
    }
)


def make_exact_formula_parser(
    periodic_table: PeriodicTable,
) -> Callable[[Column], Column]:
    """Create a UDF that parses a well-formed formula into ``composition``, ``reduced_formula`` and ``lowest_terms``.

    The UDF returns null for null input and for formulas without atoms. Each distinct formula is parsed once per batch.
    """
    electronegativities = dict(
        zip(periodic_table.symbols, periodic_table.electronegativities)
    )

    def parse_long_formulas(formulas: pa.Array) -> pa.Array:
        encoded = formulas.dictionary_encode()
        parsed = [
            _parts(formula, electronegativities)
            for formula in encoded.dictionary.to_pylist()
        ]
        return pa.array(parsed, _ARROW_PARSED_FORMULA_TYPE).take(encoded.indices)

    return arrow_udf(parse_long_formulas, _PARSED_FORMULA_SCHEMA)


def _parts(
    formula: str, electronegativities: Mapping[str, Decimal | None]
) -> tuple | None:
    with decimal.localcontext(
        prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN
    ):
        sums = _parse_element_sums(formula)
        atoms = [
            (rank, symbol, sums[symbol].normalize())
            for rank, symbol in enumerate(electronegativities, 1)
            if sums.get(symbol)
        ]
    if not atoms:
        return None
    amounts = {symbol: Fraction(amount) for _, symbol, amount in atoms}
    total = sum(amounts.values())
    composition = [
        (rank, symbol, float(amount), float(amounts[symbol] / total))
        for rank, symbol, amount in atoms
    ]
    if not all(amount.is_integer() for amount in amounts.values()):
        return (
            composition,
            "".join(f"{symbol}{amount:f}" for _, symbol, amount in atoms),
            None,
        )
    counts, _ = _reduce_counts(
        [(symbol, int(amount)) for symbol, amount in amounts.items()]
    )
    return (
        composition,
        _spelling(counts, electronegativities),
        [_format_number(n) for _, n in counts],
    )


def _parse_element_sums(formula: str) -> dict[str, Decimal]:
    """Sum the amounts per element, scanning right to left so a group's multiplier is seen before its members."""
    sums = defaultdict(Decimal)
    multipliers = [Decimal(1)]
    for token, digits in reversed(re.findall(TOKEN, formula)):
        amount = multipliers[-1] * Decimal(digits or 1)
        if token in ")]":
            multipliers.append(amount)
        elif token in "([":
            multipliers.pop()
        else:
            sums[token] += amount
    return sums


def _spelling(
    counts: list[tuple[str, int]], electronegativities: Mapping[str, Decimal | None]
) -> str:
    last_two = [electronegativities[symbol] for symbol, _ in counts[-2:]]
    if (
        len(counts) >= 3
        and None not in last_two
        and last_two[1] - last_two[0] < Decimal(POLYANION_GAP)
    ):
        polyanion, multiplier = _reduce_counts(counts[-2:])
        if multiplier > 1:
            return f"{_terms(counts[:-2])}({_terms(polyanion)}){_format_number(multiplier)}"
    formula = _terms(counts)
    return (
        _terms([(symbol, 2) for symbol, _ in counts])
        if formula in DOUBLED_FORMULAS
        else formula
    )


def _reduce_counts(counts: list[tuple[str, int]]) -> tuple[list[tuple[str, int]], int]:
    factor = math.gcd(*(n for _, n in counts))
    return [(symbol, n // factor) for symbol, n in counts], factor


def _terms(counts: list[tuple[str, int]]) -> str:
    return "".join(
        symbol if n == 1 else symbol + _format_number(n) for symbol, n in counts
    )


def _format_number(number: int) -> str:
    # Format via Decimal to avoid Python's 4,300-digit limit on int-to-string conversion.
    return f"{Decimal(number):f}"
