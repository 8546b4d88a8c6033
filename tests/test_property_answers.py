"""Tests for parsing property responses. The malformed bodies are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from crystalyard.functions.tsv import QUOTE_AWARE_PARSER, REMARK, Property
from crystalyard.operators.properties import parse_property_rows
from crystalyard.plans import datasets, harvests, properties
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace
from tests.compare import sort_rows, read_csv_folder, rows
from tests.tables import HEADER, at, chunk, entry, write_input_tables, search

RESPONSE_CASES = [
    (
        ["2", "1"],
        HEADER + "902\tFe2 O3\t\n901\tNa Cl\t\n",
        "ok",
        [(902, "Fe2 O3"), (901, "Na Cl")],
    ),
    (
        ["3"],
        "StructuredFormula\tCollectionCode\r\n NA \t+903\r\n",
        "ok",
        [(903, " NA ")],
    ),
    (["4", "4"], HEADER + "\n\t\t\n904", "ok", [(None, None), (904, None)]),
    (["5"], HEADER + '"905"\t"a ""b"""\n', "ok", [(905, 'a "b"')]),
    (
        ["6", "7"],
        HEADER + f'906.0\t""\n{2**63}\tNaN\n',
        "ok",
        [(None, None), (None, "NaN")],
    ),
    (["8"], "collectioncode\tFormula\n908\tFe\n", "ok", [(None, None)]),
    (["9", "10"], HEADER + "909\tFe\n", "too_few_rows", []),
    (["11"], HEADER + "1\tFe\n2\tFe\n", "too_many_rows", []),
    (["12"], HEADER, "too_few_rows", []),
    (["13"], None, "too_few_rows", []),
]


def test_rows_map_to_ids_by_position_when_counts_match(spark, inbox):
    responses = [chunk({}, ids=ids, body=body) for ids, body, _, _ in RESPONSE_CASES]
    input_dir = write_input_tables(inbox, chunks=responses + responses)
    assert [row[-1] for row in rows(properties.chunk_check(spark, input_dir))] == [
        verdict for _, _, verdict, _ in RESPONSE_CASES
    ]
    assert [row[-3:] for row in rows(properties.attach_ids(spark, input_dir))] == [
        (entry_id, *values)
        for ids, _, _, expected_rows in RESPONSE_CASES
        for entry_id, values in zip(ids, expected_rows)
    ]


def test_keeps_latest_row_including_nulls_and_ignores_rejected_responses(spark, inbox):
    responses = [
        chunk({"1": "Fe O"}),
        chunk({"1": ""}, received_at=at(days=1)),
        chunk({"1": "Cu O"}, received_at=at(days=2), ids=["1", "2"]),
    ]
    latest_df = properties.latest_properties(
        spark, write_input_tables(inbox, chunks=responses)
    )
    assert rows(latest_df) == [("1", responses[1]["chunk_id"], 901, None, 2)]


def test_reverting_to_earlier_values_starts_new_version(spark, inbox):
    responses = [
        chunk({"1": formula}, received_at=at(days=day))
        for day, formula in enumerate(["Fe", "Fe", "", "", "Fe"])
    ]
    assert rows(
        properties.property_history(
            spark, write_input_tables(inbox, chunks=responses)
        ).drop("id", "collection_code")
    ) == [
        (1, "Fe", at(days=0), at(days=2), 2),
        (2, None, at(days=2), at(days=4), 2),
        (3, "Fe", at(days=4), None, 1),
    ]


def test_catalog_upsert_is_idempotent(spark, inbox, workspace):
    input_dir = write_input_tables(
        inbox,
        entries=[entry("1"), entry("2")],
        chunks=[chunk({"1": "Fe O", "2": "", "3": "Cu"})],
    )
    first_result = rows(
        properties.catalog_upsert(spark, input_dir, workspace=workspace)
    )
    assert [row[-2:] for row in first_result] == [
        ("Fe O", "updated"),
        ("Ba Ti O3", "unchanged"),
        ("Cu", "inserted"),
    ]
    assert rows(
        properties.catalog_upsert(spark, input_dir, workspace=workspace)
    ) == sort_rows((*row[:-1], "unchanged") for row in first_result)


def test_property_derives_snake_case_column_and_rejects_unsupported_type():
    assert [
        Property(name).column for name in ("CellVolume", "HMS", "ANXFormula", "id")
    ] == [
        "cell_volume",
        "hms",
        "anx_formula",
        "id",
    ]
    with pytest.raises(ValueError, match="type"):
        Property("Authors", "array<string>")


def test_quote_aware_parser_matches_python_csv_reader(spark, inbox):
    rng, names = random.Random(8), ["A", "B\tb", "C"]
    tokens = ["\t", "\t", "\n", "\r\n", "\r", '"', '"', '""', "a", "é ", "\\"]
    bodies = [
        '\nA\t"B\tb"\t"C"\r\n' + "".join(rng.choices(tokens, k=rng.randint(0, 16)))
        for _ in range(4000)
    ]
    bodies.append('A\t"B\tb"\n"' + '""\n' * 30_000 + '"' + "\t" * 50_000)
    expected = []
    for chunk_id, body in enumerate(bodies):
        _, *records = filter(
            None, csv.reader(io.StringIO(body, newline=""), delimiter="\t")
        )
        padded_records = (
            [field or None for field in [*record, "", ""][:3]] for record in records
        )
        expected += [
            (chunk_id, pos, *fields) for pos, fields in enumerate(padded_records, 1)
        ]
    input_dir = write_input_tables(
        inbox,
        chunks=[
            chunk({"1": ""}, chunk_id=chunk_id, body=body)
            for chunk_id, body in enumerate(bodies)
        ],
    )
    assert (
        rows(
            parse_property_rows(
                LandingZone(spark, input_dir).chunks,
                list(map(Property, names)),
                QUOTE_AWARE_PARSER,
            )
        )
        == expected
    )


def test_quoted_delimiters_are_preserved_only_with_quote_aware_parser(spark, inbox):
    input_dir = write_input_tables(
        inbox,
        searches=[search("1 2")],
        chunks=[chunk({"1": '"Ba\tTi O3"', "2": '"Fe\r\nO"'})],
    )
    assert rows(
        properties.chunk_check(spark, input_dir).select("n_rows", "verdict")
    ) == [(3, "too_many_rows")]
    assert rows(
        properties.chunk_check(spark, input_dir, scanner=QUOTE_AWARE_PARSER).select(
            "n_rows", "verdict"
        )
    ) == [(2, "ok")]
    latest_df = properties.latest_properties(
        spark, input_dir, scanner=QUOTE_AWARE_PARSER
    )
    assert rows(latest_df.select("id", "structured_formula")) == [
        ("1", "Ba\tTi O3"),
        ("2", "Fe\r\nO"),
    ]
    harvested_df = harvests.full_harvest(spark, input_dir, scanner=QUOTE_AWARE_PARSER)
    assert rows(harvested_df.select("id", "reduced_formula")) == [
        ("1", "BaTiO3"),
        ("2", "FeO"),
    ]


def test_free_text_dataset_keeps_remarks_and_large_amounts_and_reports_rejected_input(
    spark, elements, inbox, workspace
):
    body = f'StructuredFormula\t{REMARK.name}\n(Fe2 O3)20000000000\t" a\tb\n""7"""\n(Fe\tbroken\n'
    responses = [
        chunk({}, ids=["007", "8"], body=body),
        chunk({}, ids=["1", "2", "3"], body=body, chunk_id=5),
    ]
    output = Workspace(spark, workspace)
    chunks_df = LandingZone(spark, write_input_tables(inbox, chunks=responses)).chunks
    saved_df = datasets.save_free_text_dataset(chunks_df, elements, output)
    assert rows(saved_df) == [
        ("007", None, ' a\tb\n"7"', "(Fe2 O3)20000000000", "Fe2O3")
    ]
    assert read_csv_folder(workspace)[1] == [
        ["007", "", ' a\tb\n"7"', "(Fe2 O3)20000000000", "Fe2O3"]
    ]
    assert rows(
        output.snapshots("reports/invalid_formulas").load("id string, reason string")
    ) == [("8", "unbalanced")]
    unused_df = output.snapshots("reports/unused_responses").load(
        "response_id bigint, problem string"
    )
    assert rows(unused_df) == [(5, "too_few_rows")]
