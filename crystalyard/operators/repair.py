"""Propose repairs for the invalid formulas that are dropped from datasets.

Each repair method generates candidates. These are parsed with the standard parser, validated against
the entry's species and ranked, and the best one per entry is proposed. Nothing is modified in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    expr,
    initcap,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    trim,
)

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.species import ions, known_oxidation_states, species_symbols
from crystalyard.functions.sql_text import literals, evaluate_once
from crystalyard.operators.formulas import invalid_formulas, with_formula_parts
from crystalyard.operators.skew import lookup
from crystalyard.session import checkpoint_to_parquet

PLACEHOLDERS = ("", "?", "-", "na", "n/a", "nan", "none", "null", "unknown")

_HOMOGLYPHS = (
    "₀₁₂₃₄₅₆₇₈₉０１２３４５６７８９（）{}[]\u00a0\u3000",
    "01234567890123456789()()()  ",
)
_ADDUCT_PATTERN = r"[·•⋅*]\s*([0-9.]*)([^·•⋅*]+)"

# (pattern, replacement) pairs, applied in order.
_REMARK_RULES = (
    (r"(?<=[0-9]),(?=[0-9])", "."),  # decimal comma
    (r"""\A[\s"']+""", ""),  # leading quotes
    (r"""(?s)[,;"].*""", ""),  # trailing remark: , "beta" form
    (
        r"(?<=[A-Z0-9)\s])\((?=[^()]*[a-z]{3})[^()0-9]*\)(?![0-9])",
        "",
    ),  # parenthesized remark: (low T)
    (r"[-+±−]\s*(?:δ|delta|[xyzd])(?![A-Za-z])", ""),  # variable stoichiometry: +δ, -x
)
_PUNCTUATION_RULES = (
    (r"[^A-Za-z0-9\s.()]", " "),  # unsupported characters
    (r"\(\s*\)[0-9.]*", " "),  # empty groups
    (r"\A[\s0-9.)]+|[\s(]+\z", ""),  # invalid leading or trailing characters
    (r"\s+", " "),
)

_CONFIDENCE_SQL = """CASE
    WHEN method IN ('text', 'reissue') AND fits_species AND NOT guessed THEN 'high'
    WHEN method = 'text' AND fits_species AND neutral THEN 'high'
    WHEN method = 'text' AND fits_species THEN 'medium'
    WHEN method != 'reissue' AND NOT guessed THEN 'medium'
    ELSE 'low'
END"""
_RANKING_SQL = """struct(
    array_position(array('high', 'medium', 'low'), confidence),
    array_position(array('text', 'reissue', 'charge_balance', 'same_species'), method),
    NOT neutral,
    variant)"""


def repair_formulas(entries: DataFrame, elements: PeriodicTable) -> DataFrame:
    """Return one row per entry with an invalid formula, with the ``reason`` and a proposed repair, if any.

    ``method`` identifies the source of the proposal: ``text`` is the entry's own formula cleaned of
    remarks and typos, ``reissue`` an entry with the same collection code and elements, ``charge_balance``
    the only neutral compound of two ions, and ``same_species`` the most common compound of the same ions.
    ``confidence`` is ``high`` if the species confirm a ``text`` or ``reissue`` proposal, ``low`` for an
    unconfirmed reissue or a guess among several candidates, and ``medium`` otherwise.
    """
    species_set = expr("sort_array(array_distinct(species)) AS species")
    entries = entries.select("id", "collection_code", "structured_formula", species_set)
    symbols = sort_array(
        array_distinct(transform(species_symbols(), lambda symbol: initcap(symbol)))
    )
    invalid_entries = checkpoint_to_parquet(
        invalid_formulas(entries, elements).withColumns(
            {"symbols": symbols, "ions": ions()}
        )
    )

    candidate_dfs = [
        _propose_from_text(invalid_entries, elements),
        _propose_from_reissues(invalid_entries, entries, elements),
        _propose_from_charge_balance(invalid_entries),
        _propose_from_same_species(invalid_entries, entries, elements),
    ]
    columns = [
        "id",
        "symbols",
        "species",
        "method",
        "variant",
        "guessed",
        "proposed_formula",
    ]
    candidates = reduce(DataFrame.union, (df.select(columns) for df in candidate_dfs))
    charges_sql = (
        "zip_with(composition, states, (atom, state) -> double(atom.amount) * state)"
    )
    is_neutral = f"abs(aggregate({charges_sql}, 0D, (total, charge) -> total + charge)) < 1e-6 IS TRUE AS neutral"
    best_candidates = (
        with_formula_parts(
            candidates, elements, ["composition", "reduced_formula"], "proposed_formula"
        )
        .filter("composition IS NOT NULL")
        .withColumn("states", known_oxidation_states("composition"))
        .selectExpr(
            "*", "sort_array(composition.symbol) = symbols AS fits_species", is_neutral
        )
        .withColumn("confidence", expr(_CONFIDENCE_SQL))
        .groupBy("id")
        .agg(
            expr(
                f"min_by(struct(proposed_formula, reduced_formula, method, confidence), {_RANKING_SQL}) AS best"
            )
        )
    )
    return invalid_entries.join(best_candidates, "id", "left").select(
        "id", "structured_formula", "reason", "best.*"
    )


def _propose_from_text(
    invalid_entries: DataFrame, elements: PeriodicTable
) -> DataFrame:
    """Generate candidates from the entry's own text, with and without an adduct such as ``· 2 H2 O``.

    An unmatched parenthesis or a number with two decimal points yields several variants, flagged as ``guessed``.
    """
    cleaned = _apply_regex_rules(
        translate("structured_formula", *_HOMOGLYPHS), _REMARK_RULES
    )
    adduct_variants = array(
        regexp_replace(cleaned, _ADDUCT_PATTERN, " ($2)$1"),
        regexp_replace(cleaned, _ADDUCT_PATTERN, ""),
    )
    drop_paren_sql = """transform(
        filter(sequence(1, length(text)), place -> substr(text, place, 1) IN ('(', ')')),
        place -> overlay(text PLACING '' FROM place FOR 1))"""
    truncate_number_sql = """transform(
        filter(sequence(length(garbled), 0), n -> NOT endswith(substr(garbled, 1, n), '.')),
        n -> replace(text, garbled, substr(garbled, 1, n)))"""
    variants_sql = f"""CASE
        WHEN regexp_count(text, '[(]') > regexp_count(text, '[)]') THEN {drop_paren_sql}
        WHEN regexp_count(text, '[(]') < regexp_count(text, '[)]') THEN reverse({drop_paren_sql})
        WHEN garbled != '' THEN {truncate_number_sql}
        ELSE array(text)
    END"""
    return (
        invalid_entries.filter(~lower(trim("structured_formula")).isin(*PLACEHOLDERS))
        .select(
            "*", posexplode(array_distinct(adduct_variants)).alias("reading", "text")
        )
        .withColumn(
            "text",
            evaluate_once(
                _apply_regex_rules(_normalize_symbols(elements), _PUNCTUATION_RULES)
            ),
        )
        .withColumn("garbled", regexp_extract("text", r"[0-9]*\.[0-9]*\.[0-9.]*", 0))
        .withColumn("variants", evaluate_once(expr(variants_sql)))
        .selectExpr("*", "posexplode(variants) AS (place, proposed_formula)")
        .selectExpr(
            "*",
            "'text' AS method",
            "2 * place + reading AS variant",
            "size(variants) > 1 AS guessed",
        )
    )


def _normalize_symbols(elements: PeriodicTable) -> Column:
    """Capitalize the element symbols in ``text`` and drop other words along with their amounts.

    All-lowercase or all-uppercase text is tokenized on the entry's own symbols first, to distinguish
    ``C O`` from ``Co``.
    """
    symbol_pattern = "concat_ws('|', filter(symbols, s -> length(s) = 2), filter(symbols, s -> length(s) = 1), '[a-z]{1,2}')"
    token_pattern = f"IF(text IN (lower(text), upper(text)), '(?i:' || {symbol_pattern} || ')', '[A-Za-z][a-z]*')"
    return expr(f"""array_join(
        filter(
            transform(regexp_extract_all(text, {token_pattern} || '[0-9.]*|[^A-Za-z]', 0), piece -> initcap(piece)),
            piece -> regexp_extract(piece, '^[A-Za-z]*', 0) IN ({literals(['', *elements.symbols])})),
        '')""")


def _propose_from_reissues(
    invalid_entries: DataFrame, entries: DataFrame, elements: PeriodicTable
) -> DataFrame:
    return (
        _with_most_common_compound(
            invalid_entries.filter("collection_code IS NOT NULL"),
            entries,
            "collection_code",
            elements,
        )
        .filter("size(array_except(symbols, parsed_symbols)) = 0")
        .selectExpr(
            "*",
            "'reissue' AS method",
            "0 AS variant",
            "n_agreeing < n_similar AS guessed",
        )
    )


def _propose_from_charge_balance(invalid_entries: DataFrame) -> DataFrame:
    has_two_opposite_ions = "size(symbols) = 2 AND size(ions) = 2 AND get(ions, 0).state * get(ions, 1).state < 0"
    return invalid_entries.filter(has_two_opposite_ions).selectExpr(
        "*",
        "concat(ions[0].symbol, abs(ions[1].state), ' ', ions[1].symbol, abs(ions[0].state)) AS proposed_formula",
        "'charge_balance' AS method",
        "0 AS variant",
        "false AS guessed",
    )


def _propose_from_same_species(
    invalid_entries: DataFrame, entries: DataFrame, elements: PeriodicTable
) -> DataFrame:
    return (
        _with_most_common_compound(
            invalid_entries.filter("size(symbols) > 0"), entries, "species", elements
        )
        .filter("parsed_symbols = symbols")
        .selectExpr(
            "*",
            "'same_species' AS method",
            "0 AS variant",
            "2 * n_agreeing <= n_similar AS guessed",
        )
    )


def _with_most_common_compound(
    invalid_entries: DataFrame, entries: DataFrame, key: str, elements: PeriodicTable
) -> DataFrame:
    """Add the most common compound per ``key``, shared by ``n_agreeing`` of its ``n_similar`` valid entries."""
    formula_counts = entries.groupBy(key, "structured_formula").count()
    matching_formulas = lookup(
        formula_counts, invalid_entries.select(key).distinct(), [key], "left_semi"
    )
    most_common = (
        with_formula_parts(
            matching_formulas, elements, ["composition", "reduced_formula"]
        )
        .filter("composition IS NOT NULL")
        .groupBy(
            key,
            expr("reduced_formula AS proposed_formula"),
            expr("sort_array(composition.symbol) AS parsed_symbols"),
        )
        .agg(F.sum("count").alias("n_agreeing"))
        .groupBy(key)
        .agg(
            F.max(struct("n_agreeing", "proposed_formula", "parsed_symbols")).alias(
                "commonest"
            ),
            F.sum("n_agreeing").alias("n_similar"),
        )
        .select(key, "commonest.*", "n_similar")
    )
    return lookup(invalid_entries, most_common, [key], "inner")


def _apply_regex_rules(text: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, rule: regexp_replace(acc, *rule), rules, text)
