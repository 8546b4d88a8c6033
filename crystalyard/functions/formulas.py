"""Native Spark expressions for parsing, validating and normalizing chemical formulas.

A formula's *atoms* are ``array<struct<rank int, symbol string, amount decimal(18,8)>>``: one item per
element with a positive amount, ordered by ``rank``, the element's 1-based index in the ``PeriodicTable``.
These expressions never raise and never round an amount: a formula that needs more than ten integer or
eight fractional digits is flagged as out of range and falls back to ``long_amounts``.

Every function takes the *name* of its input column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.sql_text import let, literal, literals

# Diatomic molecules and peroxides, which are written with twice their reduced amounts.
DOUBLED_FORMULAS = ("H", "N", "O", "F", "Cl", "HO", "LiO", "NaO", "KO", "RbO", "CsO")

# Two elements whose Pauling electronegativities differ by less than this are grouped as a polyanion, such as (PO4).
POLYANION_GAP = "1.65"

# Matches an element symbol or bracket, and the amount that follows it.
TOKEN = r"([A-Z][a-z]*|[()\[\]])\s*([0-9.]*)"

_DECIMAL = "DECIMAL(18, 8)"
_ONE = f"CAST(1 AS {_DECIMAL})"
_ZERO = f"CAST(0 AS {_DECIMAL})"

# Possessive quantifiers prevent backtracking, so matching takes linear time and cannot overflow the stack.
_AMOUNT_PATTERN = r"\s*+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)?+\s*+"
_TERM_SEQUENCE = literal(
    rf"\A\s*+(?:(?:[(\[]\s*+)*+[A-Z][a-z]*+{_AMOUNT_PATTERN}(?:[)\]]{_AMOUNT_PATTERN})*+)++\z"
)
_TOKEN = literal(TOKEN)
_EXCESS_PRECISION = literal(r"\.[0-9]{8}0*+[1-9]")
_BRACKET = literal(r"[()\[\]]")
_NON_WHITESPACE = literal(r"\S")
_INVALID_CHARACTER = literal(r"[^A-Za-z0-9\s.()\[\]]")


def parse_element_sums(formula_col: str, periodic_table: PeriodicTable) -> Column:
    """Parse a formula such as ``Ca3 (P O4)2``, expanding its groups and summing the amounts per element.

    Returns null for invalid syntax. Unlike atoms, the sums include unknown symbols, zero amounts, and nulls
    for out-of-range amounts.
    """
    return expr(_element_sums_sql(f"`{formula_col}`", periodic_table))


def is_out_of_range(sums_col: str) -> Column:
    """Check whether a ``parse_element_sums`` result is well-formed but has an out-of-range (null) amount."""
    return expr(
        f"array_min(`{sums_col}`.rank) > 0 AND exists(`{sums_col}`, atom -> atom.amount IS NULL)"
    )


def validated_atoms(sums_col: str) -> Column:
    """Convert a ``parse_element_sums`` result to atoms, dropping zero amounts.

    Returns null unless all symbols are known, all amounts are in range and at least one is positive.
    """
    return expr(f"""IF(
        forall(`{sums_col}`, atom -> atom.rank > 0 AND atom.amount IS NOT NULL) AND array_max(`{sums_col}`.amount) > {_ZERO},
        filter(`{sums_col}`, atom -> atom.amount > {_ZERO}),
        NULL)""")


def spelling(atoms_col: str, periodic_table: PeriodicTable) -> Column:
    """Format atoms as a canonical reduced formula, such as ``SrTiO3`` for the atoms of ``O6 Sr2 Ti2``."""
    return expr(_spelling(f"`{atoms_col}`", periodic_table))


def invalid_formula_reason(formula_col: str, periodic_table: PeriodicTable) -> Column:
    """Return the first of six reason codes that applies to an invalid formula."""
    formula_sql = f"`{formula_col}`"
    has_unknown_symbol = f"""exists(
        regexp_extract_all({formula_sql}, '[A-Za-z][a-z]*', 0), word -> {_element_rank('word', periodic_table)} = 0)"""
    unmatched_brackets = f"""aggregate(regexp_extract_all({formula_sql}, {_BRACKET}, 0), '',
        (stack, bracket) -> IF(
            substr(stack, -1) || bracket IN ('()', '[]'),
            substr(stack, 1, length(stack) - 1),
            stack || bracket))"""
    return expr(f"""CASE
        WHEN {formula_sql} IS NULL OR {formula_sql} NOT RLIKE {_NON_WHITESPACE} THEN 'missing'
        WHEN {formula_sql} RLIKE {_INVALID_CHARACTER} THEN 'bad_character'
        WHEN {has_unknown_symbol} THEN 'unknown_symbol'
        WHEN {unmatched_brackets} != '' THEN 'unbalanced'
        WHEN {formula_sql} NOT RLIKE {_TERM_SEQUENCE} THEN 'bad_syntax'
        ELSE 'no_atoms'
    END""")


def composition(atoms_col: str) -> Column:
    """Return the atoms with their ``amount`` and atomic ``fraction`` as doubles.

    Amounts are scaled to integers first, so that equal proportions produce identical doubles.
    """
    return expr(
        let(
            amounts=f"transform(`{atoms_col}`, atom -> rint(double(atom.amount) * 1e8))",
            total="aggregate(amounts, 0D, (so_far, amount) -> so_far + amount)",
            result=f"""transform(`{atoms_col}`, (atom, i) -> named_struct('rank', atom.rank, 'symbol', atom.symbol,
                'amount', double(atom.amount), 'fraction', amounts[i] / total))""",
        )
    )


def lowest_terms(atoms_col: str) -> Column:
    """Return the amounts divided by their GCD as strings, or null unless all amounts are integers."""
    reduced_counts = let(
        counts=f"CAST(`{atoms_col}`.amount AS ARRAY<BIGINT>)",
        factor=_gcd("counts"),
        result="transform(counts, n -> string(n DIV factor))",
    )
    return expr(f"IF({_has_integer_amounts(f'`{atoms_col}`')}, {reduced_counts}, NULL)")


def _element_rank(symbol_sql: str, periodic_table: PeriodicTable) -> str:
    """Build SQL for the symbol's 1-based index in the table, or 0 if the symbol is unknown."""
    return f"find_in_set({symbol_sql}, {literal(','.join(periodic_table.symbols))})"


def _tokenize(formula_sql: str) -> str:
    """Build SQL that pairs each symbol and bracket with its amount, which is null if out of range."""
    return f"""zip_with(
        regexp_extract_all({formula_sql}, {_TOKEN}, 1),
        regexp_extract_all({formula_sql}, {_TOKEN}, 2),
        (head, digits) -> named_struct('symbol', head, 'amount', CASE
            WHEN digits = '' THEN {_ONE}
            WHEN length(digits) < 10 OR digits NOT RLIKE {_EXCESS_PRECISION} THEN try_cast(digits AS {_DECIMAL})
        END))"""


def _expand_groups(tokens_sql: str) -> str:
    """Build SQL that scales symbol tokens by their group multipliers, yielding null for unbalanced brackets.

    Tokens are scanned right to left, so a group's multiplier is seen before its members. ``groups`` is the
    stack of open groups, innermost first, each with its expected opening bracket and cumulative multiplier.
    """
    scaled_amount = let(
        product="token.amount * walk.groups[0].amount",
        result=f"IF(round(product, 8) = product, try_cast(product AS {_DECIMAL}), NULL)",
    )
    return f"""aggregate(
        reverse({tokens_sql}),
        CAST(struct(array(struct('', 1)), array()) AS STRUCT<
            groups: ARRAY<STRUCT<opener: STRING, amount: {_DECIMAL}>>,
            atoms: ARRAY<STRUCT<symbol: STRING, amount: {_DECIMAL}>>>),
        (walk, token) -> CASE
            WHEN token.symbol IN (')', ']') THEN named_struct(
                'groups', array_prepend(walk.groups, named_struct(
                    'opener', IF(token.symbol = ')', '(', '['), 'amount', {scaled_amount})),
                'atoms', walk.atoms)
            WHEN token.symbol NOT IN ('(', '[') THEN named_struct(
                'groups', walk.groups,
                'atoms', array_append(walk.atoms, named_struct(
                    'symbol', token.symbol, 'amount', {scaled_amount})))
            WHEN token.symbol = walk.groups[0].opener THEN named_struct(
                'groups', slice(walk.groups, 2, size(walk.groups)),
                'atoms', walk.atoms)
        END,
        walk -> IF(size(walk.groups) = 1, walk.atoms, NULL))"""


def _element_sums_sql(formula_sql: str, periodic_table: PeriodicTable) -> str:
    terms = f"IF({formula_sql} RLIKE {_BRACKET}, {_expand_groups(_tokenize(formula_sql))}, {_tokenize(formula_sql)})"
    sums = let(
        ranked=f"""sort_array(transform({terms}, atom -> named_struct(
            'rank', {_element_rank('atom.symbol', periodic_table)}, 'symbol', atom.symbol, 'amount', atom.amount)))""",
        result=f"""IF(size(array_distinct(ranked.rank)) = size(ranked), ranked, transform(
            filter(ranked, (atom, i) -> i = 0 OR ranked[i - 1].rank != atom.rank),
            atom -> named_struct('rank', atom.rank, 'symbol', atom.symbol, 'amount', aggregate(
                filter(ranked, other -> other.rank = atom.rank),
                {_ZERO},
                (total, other) -> try_cast(total + other.amount AS {_DECIMAL})))))""",
    )
    return f"IF({formula_sql} RLIKE {_TERM_SEQUENCE}, {sums}, NULL)"


def _gcd(numbers_sql: str) -> str:
    """Build SQL for the greatest common divisor of an array of positive integers.

    Euclid's algorithm takes at most five steps per digit of the smaller number (Lamé's theorem).
    """
    return f"""aggregate({numbers_sql}, array_min({numbers_sql}), (divisor, n) -> IF(
        n % divisor = 0L,
        divisor,
        aggregate(
            array_repeat(0, 5 * length(CAST(divisor AS STRING))),
            array(divisor, n % divisor),
            (pair, step) -> IF(pair[1] = 0L, pair, array(pair[1], pair[0] % pair[1])))[0]))"""


def _has_integer_amounts(atoms_sql: str) -> str:
    return f"forall({atoms_sql}, atom -> atom.amount = CAST(CAST(atom.amount AS BIGINT) AS {_DECIMAL}))"


def _spelling(atoms_sql: str, periodic_table: PeriodicTable) -> str:
    """Build SQL that formats atoms as a formula, reduced to lowest terms only if all amounts are integers.

    ``factors.overall`` is the GCD of all amounts. ``factors.polyanion`` is the GCD of the last two if they
    can form a polyanion, and 0 otherwise; they are parenthesized if it exceeds ``factors.overall``. All
    amounts in ``DOUBLED_FORMULAS`` are 1, so doubling appends a 2 to each symbol.
    """
    electronegativity_csv = ",".join(
        "" if value is None else str(value)
        for value in periodic_table.electronegativities
    )

    def electronegativity_at(index: int) -> str:
        values = f"try_cast(split({literal(electronegativity_csv)}, ',') AS ARRAY<DECIMAL(9, 6)>)"
        return f"element_at({values}, element_at({atoms_sql}, {index}).rank)"

    integer_formula = let(
        counts=f"CAST({atoms_sql}.amount AS ARRAY<BIGINT>)",
        factors=f"""named_struct('overall', {_gcd('counts')}, 'polyanion', IF(
            size(counts) >= 3 AND {electronegativity_at(-1)} - {electronegativity_at(-2)} < {POLYANION_GAP},
            {_gcd('slice(counts, -2, 2)')}, 0L))""",
        terms=f"""transform(
            transform(counts, (n, i) -> n DIV IF(
                i < size(counts) - 2, factors.overall, greatest(factors.overall, factors.polyanion))),
            (n, i) -> concat({atoms_sql}[i].symbol, IF(n = 1L, '', CAST(n AS STRING))))""",
        result=f"""CASE
            WHEN factors.polyanion > factors.overall THEN concat_ws('',
                slice(terms, 1, size(terms) - 2), '(', slice(terms, -2, 2), ')',
                CAST(factors.polyanion DIV factors.overall AS STRING))
            WHEN size(terms) <= 2 AND concat_ws('', terms) IN ({literals(DOUBLED_FORMULAS)})
                THEN concat_ws('2', terms, '')
            ELSE concat_ws('', terms)
        END""",
    )
    fractional_formula = f"""array_join(transform({atoms_sql}, atom -> concat(atom.symbol,
        trim(TRAILING '.' FROM trim(TRAILING '0' FROM try_cast(atom.amount AS STRING))))), '')"""
    return f"IF({_has_integer_amounts(atoms_sql)}, {integer_formula}, {fractional_formula})"
