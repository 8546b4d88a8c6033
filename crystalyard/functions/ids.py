"""Expressions for entry IDs. IDs are arbitrary-length strings, so ``007`` and ``7`` are different entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit, ltrim, regexp_like, regexp_replace


def is_entry_id(text: Column | str) -> Column:
    """Check whether the text consists only of ASCII digits."""
    return regexp_like(text, lit(r"\A[0-9]+\z"))


def normalize_entry_id(entry_id: Column | str) -> Column:
    """Strip leading zeros from the ID, keeping it a string. An all-zero ID becomes ``0``."""
    return regexp_replace(entry_id, r"\A0+(?=[0-9])", "")


def numeric_sort_keys(id_col: str) -> list[Column]:
    """Return sort keys that order IDs of any length numerically, then lexicographically (``007`` before ``7``)."""
    digits = ltrim(id_col, lit("0"))
    return [length(digits), digits, col(id_col)]
