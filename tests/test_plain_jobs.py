"""Tests for the basic jobs against hand-computed expected rows."""

from __future__ import annotations

import pytest

from crystalyard.functions.tsv import DENSITY, STRUCTURED_FORMULA
from crystalyard.plans import properties, worklists
from tests.compare import rows
from tests.tables import HEADER, chunk, entry, write_input_tables, run, search


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    valid_chunk = chunk(
        {}, chunk_id=1, ids=["2", "3"], body=HEADER + "901\tFe\t\n902\t\t\n"
    )
    return write_input_tables(
        tmp_path_factory.mktemp("plain"),
        entries=[entry("1"), entry("2", None), entry("4", "Cu")],
        ledger=["10", "10", "9", "009", "note", "8 "],
        runs=[
            run(1, test_mode=True, test_ids=["5", "5", "-6"]),
            run(2, test_ids=["7"]),
        ],
        searches=[search("1 01 1"), search("1 2 x"), search("3", status=500)],
        chunks=[
            valid_chunk,
            valid_chunk,
            chunk({"5": "K"}, chunk_id=2, ids=["2", "5"]),
            chunk({"6": "K"}, status=500),
        ],
    )


def test_deduplicates_samples_and_validates_ids(spark, folder):
    assert rows(worklists.distinct_ids(spark, folder)) == [("01",), ("1",), ("2",)]
    assert rows(worklists.sample_ids(spark, folder, size=2)) == [("009",), ("9",)]
    source_by_id = dict(rows(worklists.valid_ids(spark, folder)))
    assert source_by_id == {"5": "test_run"} | dict.fromkeys(
        ["10", "9", "009"], "ledger"
    )


def test_builds_property_tables(spark, folder):
    assert rows(properties.property_rows(spark, folder)) == [
        (1, 1, 901, "Fe"),
        (1, 2, 902, None),
        (2, 1, 905, "K"),
    ]
    assert rows(properties.null_properties(spark, folder)) == [
        ("5", None, None),
        ("6", None, None),
    ]
    selected_df = properties.select_properties(
        spark, folder, wanted=[DENSITY, STRUCTURED_FORMULA]
    )
    assert rows(selected_df) == [
        ("1", None, "Ba Ti O3"),
        ("2", None, None),
        ("4", None, "Cu"),
    ]


def test_transitively_shared_codes_form_one_conflict_group(spark, inbox):
    catalog = [
        entry("9"),
        entry("10"),
        entry("3"),
        *(entry(key, collection_code=None) for key in "45"),
    ]
    conflicting_chunk = chunk(
        {},
        ids=["77", "77", "77", "3"],
        body=HEADER + "909\tK\n910\tK\n910\tK\n903\tK\n",
    )
    groups_df = properties.conflict_groups(
        spark, write_input_tables(inbox, entries=catalog, chunks=[conflicting_chunk])
    )
    assert rows(groups_df) == [(key, "10", 3, 2) for key in ("10", "77", "9")]
