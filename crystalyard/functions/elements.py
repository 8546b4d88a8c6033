"""Valid element symbols and their canonical order in formulas."""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

_SYMBOL = re.compile("[A-Z][a-z]?")
MAX_SYMBOLS = 26 * 27


@dataclass(frozen=True)
class PeriodicTable:
    """Element symbols sorted by ascending electronegativity (nulls last), with ties broken by code point."""

    symbols: tuple[str, ...]
    electronegativities: tuple[Decimal | None, ...]

    @classmethod
    def from_frame(cls, elements_df: DataFrame) -> PeriodicTable:
        """Build the table from a DataFrame with ``symbol`` and ``electronegativity`` columns.

        A symbol is one uppercase letter and an optional lowercase letter, so there are at most
        ``MAX_SYMBOLS`` of them and the table is small enough to embed in expressions as a literal.
        """
        rows = (
            elements_df.select("symbol", "electronegativity")
            .orderBy(asc_nulls_last("electronegativity"), "symbol")
            .take(MAX_SYMBOLS + 1)
        )
        symbols = tuple(row.symbol for row in rows)
        if len(set(symbols)) < len(symbols) or not all(
            _SYMBOL.fullmatch(s or "") for s in symbols
        ):
            raise ValueError(
                "element symbols must be unique: a capital and at most one small letter"
            )
        return cls(symbols, tuple(row.electronegativity for row in rows))
