"""Tests for the outputs and edge cases of the dataset jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from crystalyard.definitions import load_definition
from crystalyard.functions.tsv import STRUCTURED_FORMULA, Property
from crystalyard.plans import datasets, refresh, runs, worklists
from crystalyard.sources.workspace import Workspace
from tests.compare import assert_results_equal, read_csv_folder, rows, run_sql
from tests.tables import (
    at,
    chunk,
    entry,
    write_input_tables,
    run,
    get_scale_dir,
    search,
)

OXYSULFIDE = entry("7", "La2 O2 S", "La+3 O-2 S-2")


def test_run_writes_to_own_directory_and_overwrites_only_with_pending_ids(
    spark, tmp_path, workspace
):
    catalog = [
        OXYSULFIDE,
        entry("8"),
        entry("9", "Ba (Ti O3"),
        entry("10", collection_name="THEORETICAL"),
    ]
    output_path = Path(
        workspace, "O-2_S-2_elements_3_4", "crystal_dataset_3_4_elements.csv"
    )

    def build_and_read_ids(*ledger: str) -> tuple[int, list[str]]:
        input_dir = write_input_tables(
            tmp_path / "-".join(ledger), entries=catalog, ledger=ledger
        )
        n_returned = datasets.build_dataset(
            spark, input_dir, base_folder=workspace
        ).count()
        return n_returned, [record[0] for record in read_csv_folder(output_path)[1]]

    assert build_and_read_ids("007", "8 ") == (3, ["7", "7", "8"])
    assert build_and_read_ids("7") == (1, ["8"])
    assert build_and_read_ids("7", "8", "9") == (0, ["8"])
    assert build_and_read_ids("7", "8") == (0, [])
    assert [
        len(read_csv_folder(history_path)[1])
        for history_path in sorted(output_path.with_name("_history").iterdir())
    ] == [3, 1]


def test_duplicate_search_produces_duplicate_rows(spark, inbox, workspace):
    dataset_df = datasets.build_dataset(
        spark,
        write_input_tables(inbox, entries=[OXYSULFIDE, entry("8")]),
        anions=["S-2", "S-2"],
        element_counts=[3],
        base_folder=workspace,
    )
    assert rows(dataset_df) == [("7", 907, "La2 O2 S", "La2SO2")] * 2
    assert Path(
        workspace, "S-2_S-2_elements_3", "crystal_dataset_3_elements.csv"
    ).exists()


@pytest.mark.parametrize(
    ("answer", "ledger", "expected"),
    [
        (
            chunk({"1": "Fe O", "2": "Cu", "3": "?"}),
            ["2"],
            [("1", 901, "Fe O", "FeO")] * 2,
        ),
        (chunk({"1": "Fe O"}, ids=["1", "3"]), ["2"], []),
        (
            chunk({}, ids=["1", "2"], body="CollectionCode\n5\n6\n"),
            ["2"],
            [("1", 5, None, None)] * 2
            + [("2", None, None, None), ("3", None, None, None)],
        ),
        (chunk({}, ids=["1"], body="CollectionCode\n5\n"), ["1", "2", "3"], []),
    ],
    ids=["formulas arrive", "nothing arrives", "no formula column", "nothing pending"],
)
def test_hit_filtering_depends_on_property_response(
    spark, inbox, answer, ledger, expected
):
    input_dir = write_input_tables(
        inbox, searches=[search("1 1 2 3")], chunks=[answer], ledger=ledger
    )
    assert rows(datasets.build_dataset_from_responses(spark, input_dir)) == expected


def test_custom_property_dataset_reduces_requested_formula(spark, inbox, workspace):
    input_dir = write_input_tables(
        inbox, searches=[search("1 2")], chunks=[chunk({"1": "Fe2 O2", "2": "?"})]
    )
    datasets.custom_property_dataset(
        spark,
        input_dir,
        wanted=[Property("Title"), STRUCTURED_FORMULA],
        workspace=workspace,
    )
    assert read_csv_folder(workspace) == (
        ["id", "Title", "StructuredFormula", "reduced_formula"],
        [["1", "", "Fe2 O2", "FeO"]],
    )


def test_preview_keeps_all_ids_only_when_none_match_catalog(spark, inbox, workspace):
    input_dir = write_input_tables(
        inbox, entries=[entry("1"), entry("2", "?")], ledger=["40", "5"]
    )
    assert rows(datasets.preview_ledger_sample(spark, input_dir)) == [
        ("40", None, None, None),
        ("5", None, None, None),
    ]
    datasets.preview_ledger_sample(
        spark, input_dir, ids=["1", "1", "2", "5"], workspace=workspace
    )
    assert (
        read_csv_folder(Path(workspace, "crystal_dataset_test_mode.csv"))[1]
        == [["1", "901", "Ba Ti O3", "BaTiO3"]] * 2
    )


def test_archive_returns_latest_write_per_path(spark, tmp_path, workspace):
    def read_archived_rows(base_folder: str, suffix: str = "3_elements") -> list[tuple]:
        archive = Workspace(spark, workspace).archive(runs.RUN_ARCHIVE)
        return rows(
            archive.load(
                f"{base_folder}/O-2_elements_3/crystal_dataset_{suffix}.csv"
            ).select("run_id", "id")
        )

    first_dir = write_input_tables(
        tmp_path / "first",
        ledger=["9"],
        runs=[
            run(1),
            run(2),
            run(3),
            run(4, base_folder="/b"),
            run(5, test_mode=True, test_ids=["9", "9"]),
        ],
        searches=[
            search("1", run_id=1),
            search("2 2", run_id=2),
            search("9", run_id=3),
            search("2", run_id=4),
        ],
        chunks=[
            chunk({"1": "Fe"}, run_id=1),
            chunk({"2": "Cu"}, run_id=2),
            chunk({"2": "Zn"}, run_id=4),
            chunk({"9": "K"}, run_id=5),
        ],
    )
    assert runs.run_datasets(spark, first_dir, workspace=workspace).count() == 6
    assert (
        read_archived_rows("/data"),
        read_archived_rows("/b"),
        read_archived_rows("/data", "test_mode"),
    ) == (
        [(2, "2")] * 2,
        [(4, "2")],
        [(5, "9")] * 2,
    )
    assert [row[1:] for row in rows(runs.lost_dataset_rows(spark, first_dir))] == [
        ("1", "Fe", 1, 2)
    ]
    expected_master = [("1", 901, "Fe", "Fe", 1, 1, 1), ("2", 902, "Zn", "Zn", 4, 2, 2)]
    assert (
        rows(runs.consolidate_datasets(spark, first_dir, workspace=workspace))
        == expected_master
    )
    assert rows(
        Workspace(spark, workspace).snapshots("master_dataset").load("id string")
    ) == [("1",), ("2",)]

    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in Path(workspace, runs.RUN_ARCHIVE).rglob("*.csv")
    }
    later_dir = write_input_tables(
        tmp_path / "later",
        runs=[run(6, started_at=at(days=1))],
        searches=[search("3", run_id=6)],
    )
    runs.run_datasets(spark, later_dir, workspace=workspace)
    assert (
        read_archived_rows("/data"),
        read_archived_rows("/b"),
        read_archived_rows("/never"),
    ) == ([], [(4, "2")], [])
    assert {
        path: path.stat().st_mtime_ns
        for path in Path(workspace, runs.RUN_ARCHIVE).rglob("*.csv")
    } == mtimes_before

    runs.run_datasets(spark, first_dir, workspace=workspace)
    assert Workspace(spark, workspace).archive(runs.RUN_ARCHIVE).all_runs().count() == 6
    assert (read_archived_rows("/data"), read_archived_rows("/b")) == ([], [(4, "2")])


def test_consolidation_preserves_ids_from_all_runs(spark, workspace):
    runs.run_datasets(spark, get_scale_dir("sf0.01"), workspace=workspace)
    expected_ids_sql = f"""SELECT DISTINCT id FROM ({load_definition('run_datasets')}) JOIN harvest_runs USING (run_id)
        WHERE NOT test_mode AND reduced_formula IS NOT NULL"""
    master_df = runs.consolidate_datasets(
        spark, get_scale_dir("sf0.01"), workspace=workspace
    )
    assert_results_equal(
        master_df.select("id"), run_sql(expected_ids_sql, get_scale_dir("sf0.01"))
    )


def test_refresh_preserves_existing_rows_and_is_idempotent(spark, tmp_path, workspace):
    refresh.refresh_dataset(
        spark,
        write_input_tables(tmp_path / "first", entries=[OXYSULFIDE, entry("8")]),
        workspace=workspace,
    )
    later_dir = write_input_tables(
        tmp_path / "later",
        entries=[OXYSULFIDE, entry("8", "Sr Ti O3"), entry("9")],
        ledger=["7"],
    )
    expected = [("7", "La2SO2", "kept")] * 2 + [
        ("8", "SrTiO3", "added"),
        ("9", "BaTiO3", "added"),
    ]
    for _ in range(2):
        assert (
            rows(
                refresh.refresh_dataset(spark, later_dir, workspace=workspace).select(
                    "id", "reduced_formula", "origin"
                )
            )
            == expected
        )


def test_backfill_inserts_each_valid_row_once(spark, inbox, workspace):
    input_dir = write_input_tables(
        inbox,
        entries=[entry("1"), entry("2", "?"), entry("3")],
        ledger=["1", "2", "3"],
        chunks=[chunk({"3": "Fe"})],
    )
    for _ in range(2):
        assert rows(
            refresh.property_backfill(spark, input_dir, workspace=workspace).select(
                "id"
            )
        ) == [("1",), ("2",)]
    assert rows(Workspace(spark, workspace).dataset().rows().select("id")) == [("1",)]


def test_property_requests_are_chunked_and_saved_in_numeric_order(
    spark, inbox, workspace, as_if_large
):
    input_dir = write_input_tables(
        inbox, searches=[search(f"10 {'9' * 30} 7 007 0 9 1{'0' * 30} 7")]
    )
    assert rows(
        worklists.property_chunks(spark, input_dir, size=3, workspace=workspace)
    ) == [
        (1, 3, "0 007 7"),
        (2, 3, f"9 10 {'9' * 30}"),
        (3, 1, f"1{'0' * 30}"),
    ]
    saved_df = (
        Workspace(spark, workspace)
        .snapshots("property_requests")
        .load("chunk_no bigint, ids array<string>")
    )
    assert rows(saved_df)[0] == (1, ["0", "007", "7"])
