"""Tests for compound analysis, search coverage and formula repair, using brute-force references."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crystalyard.definitions import inline_dependencies
from crystalyard.operators import compounds
from crystalyard.operators.coverage import greedy_search_cover
from crystalyard.operators.solid_solutions import find_solid_solution_parents
from crystalyard.plans import chemistry, worklists
from tests import slow_chemistry
from tests.compare import rows, run_sql
from tests.tables import entry, write_input_tables, get_scale_dir


def make_compounds_df(spark, elements, formulas):
    return compounds.aggregate_compounds(
        spark.createDataFrame(list(zip(formulas)), "structured_formula string"),
        elements,
    )


def test_counts_subsystem_entries_for_any_number_of_elements(
    spark, elements, as_if_large
):
    rng = random.Random(6)
    symbols = elements.symbols[:32]
    systems = [
        frozenset(rng.sample(symbols[:10], rng.randint(1, 10))) for _ in range(400)
    ]
    systems += [frozenset(symbols), frozenset(symbols[1:]), frozenset(symbols[20:])]
    summary_df = compounds.summarize_chemical_systems(
        make_compounds_df(spark, elements, [" ".join(system) for system in systems])
    )
    assert dict(rows(summary_df.select("chemical_system", "n_entries_within"))) == {
        "-".join(sorted(system)): sum(other <= system for other in systems)
        for system in systems
    }


def test_finds_nearest_parents_in_dense_chemical_system(spark, elements):
    rng = random.Random(7)

    def random_formula(decimals: list[str]) -> str:
        symbols = rng.choice(
            [["La", "Mn", "O"]] * 4 + [["Mn", "O"], ["La", "Sr", "Mn", "O"]]
        )
        return " ".join(
            f"{symbol}{rng.randint(1, 12)}{rng.choice(decimals)}" for symbol in symbols
        )

    formulas = [random_formula([""]) for _ in range(600)] + [
        random_formula(["", ".5", ".01"]) for _ in range(150)
    ]
    formulas += ["Ag0.5 Au0.5", "Ag", "Au", "Xe0.5 F", "Ag0.5"]
    vectors = {
        slow_chemistry.reduce_formula(formula, elements): slow_chemistry.fractions(
            formula, elements
        )
        for formula in formulas
    }

    def find_nearest_parent(composition: dict[str, float]) -> tuple:
        distances = {
            name: sum(
                abs(fraction - candidate.get(symbol, 0))
                for symbol, fraction in composition.items()
            )
            for name, candidate in vectors.items()
            if "." not in name and candidate.keys() <= composition.keys()
        }
        if not distances:
            return None, None
        min_distance = min(distances.values())
        parent = min(
            name
            for name, distance in distances.items()
            if distance <= min_distance + 1e-9
        )
        return parent, pytest.approx(1 - distances[parent] / 2, abs=1e-12)

    actual = rows(
        find_solid_solution_parents(
            make_compounds_df(spark, elements, formulas), cell_size=8
        )
    )
    assert {name: (parent, similarity) for name, _, parent, similarity in actual} == {
        name: find_nearest_parent(vector)
        for name, vector in vectors.items()
        if "." in name
    }


def test_families_link_equal_amount_substitutions_transitively(spark, elements):
    formulas = [
        "Ca Zr O3",
        "Ca2 Ti2 O6",
        "Sr Ti O3",
        "Ca2 Zr O3",
        "Na2 O2",
        "Na Cl",
        "Fe",
        "Ca0.5 Zr O3",
    ]
    assert rows(
        compounds.find_substitution_families(
            make_compounds_df(spark, elements, formulas)
        )
    ) == [
        ("Ca2ZrO3", "Ca2ZrO3", 1),
        ("CaTiO3", "CaTiO3", 3),
        ("CaZrO3", "CaTiO3", 3),
        ("Na2O2", "Na2O2", 2),
        ("NaCl", "Na2O2", 2),
        ("SrTiO3", "CaTiO3", 3),
    ]


def reference_greedy_cover(hits: list[tuple]) -> list[tuple]:
    remaining, steps, n_covered = {}, [], 0
    for entry_id, anion, num_elements in hits:
        remaining.setdefault((anion, num_elements), set()).add(entry_id)
    while any(remaining.values()):
        best = min(remaining, key=lambda search: (-len(remaining[search]), search))
        n_covered += len(remaining[best])
        steps.append((len(steps) + 1, *best, len(remaining[best]), n_covered))
        remaining = {search: ids - remaining[best] for search, ids in remaining.items()}
    return steps


@pytest.mark.parametrize(
    "task_budget", [0, 300, 10**9], ids=["in passes", "mixed", "in one fold"]
)
def test_greedy_cover_matches_reference_for_any_task_budget(spark, task_budget):
    rng = random.Random(8)
    anions = ["O-2", "S-2", "o-2", "～", "𝐎", ""]
    hits = [
        (str(key), anion, key % 3)
        for key in range(90)
        for anion in rng.sample(anions, rng.choice([1, 1, 2, 3]))
    ]
    hits_df = spark.createDataFrame(hits, "id string, anion string, num_elements int")
    assert rows(greedy_search_cover(hits_df, task_budget)) == reference_greedy_cover(
        hits
    )


def test_search_cover_matches_reference_for_pending_entries(
    spark, awkward_dir, empty_dir
):
    pending_sql = inline_dependencies(
        "-- uses: catalog_search, downloaded_ids\nFROM catalog_search ANTI JOIN downloaded_ids USING (id)"
    )
    for input_dir in (get_scale_dir("sf0.01"), awkward_dir, empty_dir):
        assert rows(worklists.search_cover(spark, input_dir)) == reference_greedy_cover(
            rows(run_sql(pending_sql, input_dir))
        )


def test_repairs_report_evidence_and_confidence(spark, inbox):
    # These malformed formulas are synthetic test data.
    cases = {
        entry_id: (entry(entry_id, formula, species, **overrides), expected)
        for entry_id, formula, species, overrides, expected in [
            ("1", "Fe₂ O₃", "Fe+3 O-2", {}, ("Fe2O3", "text", "high")),
            (
                "2",
                'Ba Ti O3+δ, "beta" form',
                "Ba+2 Ti+4 O-2",
                {},
                ("BaTiO3", "text", "high"),
            ),
            (
                "3",
                "Ca S O4 · 2 H2 O",
                "Ca+2 S+6 O-2 H+1",
                {},
                ("CaH4SO6", "text", "high"),
            ),
            (
                "4",
                "Ca S O4 · 2 H2 O\n(low T)",
                "Ca+2 S+6 O-2",
                {},
                ("CaSO4", "text", "high"),
            ),
            ("5", "CACO3", "Ca+2 C+4 O-2", {}, ("CaCO3", "text", "high")),
            ("6", "co3o4", "Co+2 Co+3 O-2", {}, ("Co3O4", "text", "high")),
            ("7", "(Ca3 (P O4)2", "Ca+2 P+5 O-2", {}, ("Ca3(PO4)2", "text", "high")),
            ("8", "2 Ln Na Cl Xq2 ()", "", {}, ("NaCl", "text", "medium")),
            ("9", "Al2 O31.2.5", "Al+3 O-2", {}, ("Al2O3", "text", "high")),
            (
                "10",
                None,
                "Sr+2 Ti+4 O-2",
                {"collection_code": 1},
                ("Sr2TiO4", "reissue", "high"),
            ),
            ("11", "nan", "Sr+2 Ti+4 O-2", {}, ("SrTiO3", "same_species", "medium")),
            ("12", "Ti0", "Zr+4 S-2", {}, ("ZrS2", "charge_balance", "medium")),
            ("13", "NA", "K+1 Y+3 F-1", {}, (None, None, None)),
            ("14", "?", "", {"collection_code": None}, (None, None, None)),
        ]
    }
    valid_entries = [entry("20", "Sr2 Ti O4", "Sr+2 Ti+4 O-2", collection_code=1)]
    valid_entries += [
        entry(entry_id, "Sr Ti O3", "Ti+4 Sr+2 O-2") for entry_id in ("21", "22", "23")
    ]
    proposals_df = chemistry.repair_formulas(
        spark,
        write_input_tables(
            inbox,
            entries=[invalid_entry for invalid_entry, _ in cases.values()]
            + valid_entries,
        ),
    )
    assert {row[0]: row[-3:] for row in rows(proposals_df)} == {
        entry_id: expected for entry_id, (_, expected) in cases.items()
    }


def test_repair_returns_one_row_per_invalid_entry_with_valid_proposals(
    spark, elements, awkward_dir, empty_dir
):
    for input_dir in (get_scale_dir("sf0.01"), awkward_dir, empty_dir):
        proposals = rows(chemistry.repair_formulas(spark, input_dir))
        assert [row[:3] for row in proposals] == rows(
            chemistry.invalid_formulas(spark, input_dir)
        )
        assert all(
            slow_chemistry.reduce_formula(proposed, elements) == reduced
            for *_, proposed, reduced, _, _ in proposals
        )


def test_repair_confidence_reflects_accuracy(spark, elements, inbox):
    # Corrupt valid formulas so that the originals can serve as ground truth.
    corruptions = [
        str.lower,
        str.upper,
        "({}".format,
        "{})".format,
        "2 {}".format,
        "{}-x".format,
        "{} Xq2".format,
    ]
    corruptions += [
        '{}, "beta" form'.format,
        "{}\n(low T)".format,
        lambda text: text.replace("2", "₂") + " ()",
        lambda _: None,
    ]
    rng = random.Random(10)
    catalog = pq.read_table(
        Path(get_scale_dir("sf0.1"), "crystal_entries.parquet")
    ).to_pylist()
    originals = {}
    for row in rng.sample(catalog, len(catalog) // 4):
        if original := slow_chemistry.reduce_formula(
            row["structured_formula"], elements
        ):
            originals[row["id"]] = original
            row["structured_formula"] = rng.choice(corruptions)(
                row["structured_formula"]
            )

    proposals = chemistry.repair_formulas(
        spark, write_input_tables(inbox, entries=catalog)
    ).toPandas()
    proposals = proposals[proposals.id.isin(originals)]
    is_restored = proposals.reduced_formula == proposals.id.map(originals)
    accuracy = is_restored.groupby(proposals.confidence).mean()
    assert is_restored.mean() > 0.85
    assert (
        accuracy["high"] > 0.98
        and accuracy["high"] >= accuracy["medium"] > accuracy["low"]
    )
