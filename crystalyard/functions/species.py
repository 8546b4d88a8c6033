"""Expressions for an entry's ``species``: its elements with oxidation states, such as ``Fe+3`` and ``O-2``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from crystalyard.functions.sql_text import let, literal

_ION_PATTERN = literal(r"\A[A-Z][a-z]?[+-][0-9]\z")
_ION_NAMES = f"filter(array_distinct(coalesce(species, array())), name -> name RLIKE {_ION_PATTERN})"


def species_symbols() -> Column:
    """Return the sorted, distinct ASCII-letter prefixes of the species. Malformed species are included as is."""
    leading_letters = "transform(coalesce(species, array()), name -> regexp_extract(name, '^[A-Za-z]*', 0))"
    return expr(f"sort_array(array_except({leading_letters}, array('', NULL)))")


def ions() -> Column:
    """Return a ``struct<symbol, state>`` for each distinct species consisting of a symbol, a sign and one digit."""
    return expr(
        f"""transform(sort_array({_ION_NAMES}), name -> named_struct(
        'symbol', substr(name, 1, length(name) - 2), 'state', int(substr(name, -2))))"""
    )


def known_oxidation_states(composition_col: str) -> Column:
    """Return the oxidation state of each element in a composition, or null unless exactly one of ``ions`` matches."""
    matching_ions = (
        "filter(names, name -> substr(name, 1, length(name) - 2) = atom.symbol)"
    )
    return expr(
        let(
            names=_ION_NAMES,
            result=f"""transform(
                transform(`{composition_col}`, atom -> {matching_ions}),
                found -> IF(size(found) = 1, int(substr(found[0], -2)), NULL))""",
        )
    )
