"""Recursive-descent formula parser with exact arithmetic, used as a reference for the Spark expressions."""

from __future__ import annotations

import math
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import count

from crystalyard.functions.elements import PeriodicTable


def parse_formula(formula: str | None, table: PeriodicTable) -> dict[str, Fraction]:
    """Return the positive amounts by element symbol, or an empty dict if the formula is invalid."""
    tokens = re.findall(r"[A-Z][a-z]*|[0-9.]+|\S", formula or "", re.ASCII)[::-1]

    def parse_group(closing_bracket: str | None) -> Counter:
        total = Counter()
        while (
            token := tokens.pop() if tokens else None
        ) != closing_bracket or not total:
            if token in ("(", "["):
                term = parse_group(")" if token == "(" else "]")
            elif token in table.symbols:
                term = {token: Fraction(1)}
            else:
                raise ValueError(token)
            factor = (
                Fraction(tokens.pop())
                if tokens and tokens[-1][0] in "0123456789."
                else 1
            )
            for symbol, amount in term.items():
                total[symbol] += amount * factor
        return total

    try:
        return {
            symbol: amount for symbol, amount in parse_group(None).items() if amount
        }
    except (ValueError, ArithmeticError):
        return {}


def fractions(formula: str, table: PeriodicTable) -> dict[str, float]:
    amounts = parse_formula(formula, table)
    return {
        symbol: float(amount / sum(amounts.values()))
        for symbol, amount in amounts.items()
    }


def format_decimal(amount: Fraction) -> str:
    scale = next(n for n in count() if (amount * 10**n).is_integer())
    integer_part, fractional_part = divmod(int(amount * 10**scale), 10**scale)
    return f"{integer_part}.{fractional_part:0{scale}d}" if scale else str(integer_part)


def reduce_formula(formula: str | None, table: PeriodicTable) -> str | None:
    amounts = parse_formula(formula, table)
    electronegativity = dict(zip(table.symbols, table.electronegativities))
    sorted_symbols = sorted(
        amounts,
        key=lambda symbol: (
            electronegativity[symbol] is None,
            electronegativity[symbol] or 0,
            symbol,
        ),
    )
    if any(amount % 1 for amount in amounts.values()):
        return "".join(
            symbol + format_decimal(amounts[symbol]) for symbol in sorted_symbols
        )

    def reduce_by_gcd(symbols: list[str]) -> tuple[str, int]:
        factor = math.gcd(*(int(amounts[symbol]) for symbol in symbols))
        counts = [int(amounts[symbol]) // factor for symbol in symbols]
        return (
            "".join(
                symbol + ("" if n == 1 else str(n))
                for symbol, n in zip(symbols, counts)
            ),
            factor,
        )

    reduced, common_factor = reduce_by_gcd(sorted_symbols)
    if (
        len(sorted_symbols) >= 3
        and electronegativity[sorted_symbols[-1]]
        and electronegativity[sorted_symbols[-1]]
        - electronegativity[sorted_symbols[-2]]
        < Decimal("1.65")
    ):
        anion, anion_factor = reduce_by_gcd(sorted_symbols[-2:])
        if anion_factor > common_factor:
            cations = re.findall("[A-Z][a-z]?[0-9]*", reduced)[:-2]
            return f"{''.join(cations)}({anion}){anion_factor // common_factor}"
    if reduced in "H N O F Cl HO LiO NaO KO RbO CsO".split():
        return "".join(f"{symbol}2" for symbol in sorted_symbols)
    return reduced or None
