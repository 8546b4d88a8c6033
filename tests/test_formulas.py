"""Tests for formula parsing and reduction. The malformed formulas are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crystalyard.functions import long_amounts
from crystalyard.functions.elements import PeriodicTable
from crystalyard.operators import compounds, formulas
from tests import slow_chemistry
from tests.compare import rows

REDUCED_FORMULAS = {
    "Sr2 Ti2 O6": "SrTiO3",
    "Li Fe (P O4)": "LiFePO4",
    "Ca3 [P O4]2": "Ca3(PO4)2",
    "La2 O2 S": "La2SO2",
    "Cu2 Zn Sn S4": "ZnCu2SnS4",
    "(La0.7 Sr0.3) Mn O3": "Sr0.3La0.7Mn1O3",
    "Ca (S O4) (H2 O)2": "CaH4SO6",
    "Mg (O H)2": "Mg(HO)2",
    "K2 ((U O2) (S O4)2)": "K2U(SO5)2",
    "Mg Al2 O4": "MgAl2O4",
    "Fe Fe2 O4": "Fe3O4",
    "Fe0.950 O10": "Fe0.95O10",
    "(Fe.5 O0.75)4.": "Fe2O3",
    "H0.00000001 O": "H0.00000001O1",
    "Fe0.500000000000 (O0.0001)0.0001": "Fe0.5O0.00000001",
    "\tFe 2\r\nO 3 Ti0\n": "Fe2O3",
    "C O": "CO",
    "Co": "Co",
    "O3": "O2",
    "Na O": "Na2O2",
    "H4 O4": "H2O2",
    "D2 H2": "DH",
    "Ne2 He2 F": "FHe2Ne2",
    "Fe4807526976 O7778742049": "Fe4807526976O7778742049",
    "(" * 300 + "Fe2 O3" + ")" * 300: "Fe2O3",
    "Fe2 O3 " * 3000: "Fe2O3",
    "Ba0.333333333 Ti O3": "Ba0.333333333Ti1O3",
    "Fe99999999999": "Fe",
    "Fe20000000000 O30000000000": "Fe2O3",
    "Fe0.000000001 O100": "Fe0.000000001O100",
    "Fe0.999999999 O": "Fe0.999999999O1",
    "(Fe0.00001)0.00001 O": "Fe0.0000000001O1",
    "Fe9999999999 Fe O": "Fe10000000000O",
    "((Ca3 (P O4)2)0.0000000005)2000000000000": "Ca3(PO4)2",
    "(Na O)70000000000": "Na2O2",
    "(Ne2 He2 F)30000000000": "FHe2Ne2",
    f"Fe{'3' * 5000} O3": f"Fe{'1' * 5000}O",
    "(" * 2000 + "Fe2 O3" + ")10" * 2000: "Fe2O3",
}
INVALID_FORMULAS_BY_ERROR = {
    "missing": [None, "", " \t\n"],
    "bad_character": ["Fe₂ O₃", "Fe\u00a0O", "Fe O-x", "Xx (?", "Fe٣"],
    "unknown_symbol": [
        "nan",
        "None",
        "NA",
        "Fee",
        "C o",
        "Fe2x",
        "Xx0 Fe",
        "Xx99999999999",
        "(Xx",
    ],
    "unbalanced": [")Fe(", "(Fe]", "([Fe)]", "Ba (Ti O3", "2 Fe)"],
    "bad_syntax": ["2 Fe", "Fe ()", "Fe 2 3", "Fe1.2.3", "Fe.", "(2 Fe)", "7"],
    "no_atoms": ["Fe0", "(Fe O)0.0", "(Fe99999999999)0"],
}


def make_formulas_df(spark, raw_formulas):
    return spark.createDataFrame(
        list(enumerate(raw_formulas)), "id int, structured_formula string"
    )


def reduce_formulas(spark, elements, raw_formulas) -> list[str | None]:
    return [
        reduced
        for _, _, reduced in rows(
            formulas.with_reduced_formula(
                make_formulas_df(spark, raw_formulas), elements
            )
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reduces_known_formulas(spark, elements, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert (
        dict(zip(REDUCED_FORMULAS, reduce_formulas(spark, elements, REDUCED_FORMULAS)))
        == REDUCED_FORMULAS
    )


def test_invalid_formulas_report_first_validation_error(spark, elements):
    expected = {
        formula: reason
        for reason, raw_formulas in INVALID_FORMULAS_BY_ERROR.items()
        for formula in raw_formulas
    }
    invalid_df = formulas.invalid_formulas(
        make_formulas_df(spark, [*expected, "Fe O"]), elements
    )
    assert {formula: reason for _, formula, reason in rows(invalid_df)} == expected


@pytest.mark.parametrize(
    "long_ones", [[], ["20000000000", "0.333333333", "0.00000000005", f"6{'0' * 40}"]]
)
def test_random_formulas_match_reference_parser(spark, elements, long_ones):
    rng = random.Random(5)
    amounts = [
        "",
        "",
        "",
        "2",
        "2",
        " 3",
        "4",
        "6",
        "15",
        "0",
        ".5",
        "1.25",
        *long_ones,
    ]

    def random_formula(depth: int) -> str:
        terms = []
        for _ in range(rng.randint(1, 3)):
            symbol = rng.choice("H D O Na Cl C Co S Se P Fe He Ar".split())
            term = (
                rng.choice(["(%s)", "[ %s]"]) % random_formula(depth - 1)
                if depth and rng.random() < 0.3
                else symbol
            )
            terms.append(term + rng.choice(amounts))
        return rng.choice(["", " "]).join(terms)

    def corrupt_formula(formula: str) -> str:
        position = rng.randrange(len(formula))
        return (
            formula[:position]
            + rng.choice([*"()[]. 2aX\n", ""])
            + formula[position + rng.randint(0, 1) :]
        )

    raw_formulas = [random_formula(3) for _ in range(3000)]
    raw_formulas += map(corrupt_formula, raw_formulas[:])
    assert reduce_formulas(spark, elements, raw_formulas) == [
        slow_chemistry.reduce_formula(formula, elements) for formula in raw_formulas
    ]

    parsed = rows(
        formulas.formula_elements(make_formulas_df(spark, raw_formulas), elements)
    )
    assert {(entry_id, symbol): amount for entry_id, symbol, amount, _ in parsed} == {
        (entry_id, symbol): float(amount)
        for entry_id, formula in enumerate(raw_formulas)
        for symbol, amount in slow_chemistry.parse_formula(formula, elements).items()
    }


def test_python_fallback_is_used_only_for_out_of_range_amounts(
    spark, elements, monkeypatch
):
    monkeypatch.setattr(
        long_amounts,
        "_parts",
        lambda formula, electronegativities: (None, "python", None),
    )
    raw_formulas = [
        "Fe2 O3",
        "Fe9999999999.99999999 O",
        "Fe0.333333333",
        "Xx0.333333333",
        "(Fe0.333333333",
        None,
    ]
    assert reduce_formulas(spark, elements, raw_formulas) == [
        "Fe2O3",
        "Fe9999999999.99999999O1",
        "python",
        None,
        None,
        None,
    ]


def test_formulas_with_large_amounts_are_grouped_into_compounds_and_families(
    spark, elements
):
    large_amount = 10**30 + 1
    raw_formulas = [
        "(Ca Ti O3)20000000000",
        "Ca Ti O3",
        f"(Sr Ti O3){large_amount}",
        f"Fe{large_amount} O",
        f"Co{large_amount} O",
        f"Ni{large_amount + 1} O",
    ]
    compounds_df = compounds.aggregate_compounds(
        make_formulas_df(spark, raw_formulas), elements
    )
    assert (
        dict(rows(compounds_df.select("reduced_formula", "n_entries")))["CaTiO3"] == 2
    )
    assert [
        size for _, _, size in rows(compounds.find_substitution_families(compounds_df))
    ] == [2, 2, 2, 1, 2]


TERMS_STRATEGY = st.lists(
    st.tuples(st.sampled_from("H O Na P Ca Fe Ne".split()), st.integers(1, 500)),
    min_size=1,
    max_size=5,
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(TERMS_STRATEGY, min_size=40, max_size=40), st.integers(2, 1000))
def test_reduction_is_idempotent_and_invariant_to_scale_and_order(
    spark, elements, compositions, scale
):
    originals = [
        " ".join(f"{symbol}{n}" for symbol, n in terms) for terms in compositions
    ]
    transformed = [
        "".join(f"{symbol}{n * scale}" for symbol, n in reversed(terms))
        for terms in compositions
    ]
    reduced = reduce_formulas(spark, elements, originals)
    assert reduce_formulas(spark, elements, transformed + reduced) == reduced + reduced


@pytest.mark.parametrize("symbols", [["H", "H"], ["Uuo"], ["a,b"]])
def test_periodic_table_rejects_invalid_symbols(spark, symbols):
    elements_df = spark.createDataFrame(
        [(symbol, None) for symbol in symbols],
        "symbol string, electronegativity decimal(3,2)",
    )
    with pytest.raises(ValueError, match="symbols"):
        PeriodicTable.from_frame(elements_df)
