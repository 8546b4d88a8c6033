"""Tests for the dataset store: merge semantics and incremental bucket rewrites."""

from __future__ import annotations

import random
from pathlib import Path

from crystalyard.functions.tsv import CELL_VOLUME, STRUCTURED_FORMULA
from crystalyard.plans import harvests, refresh
from crystalyard.sources import files, saved_dataset
from crystalyard.sources.saved_dataset import DatasetStore
from crystalyard.sources.workspace import Workspace
from tests.compare import rows
from tests.stops import crash_after
from tests.tables import chunk, download, entry, write_input_tables, search


def entries(spark, codes_by_id: dict[str, int | None]):
    values = ", ".join(
        f"('{key}', bigint({'NULL' if code is None else code}))"
        for key, code in codes_by_id.items()
    )
    codes_df = spark.sql(f"FROM VALUES {values} AS given(id, collection_code)")
    return codes_df.selectExpr(
        "*", "'Fe' AS structured_formula", "'Fe' AS reduced_formula", "2 AS n_hits"
    )


def get_collection_codes(dataset: DatasetStore) -> list[tuple]:
    return rows(dataset.entries().select("id", "collection_code"))


def test_refresh_preserves_rows_from_previous_harvest(spark, inbox, workspace):
    input_dir = write_input_tables(
        inbox,
        entries=[entry("1"), entry("2"), entry("3")],
        searches=[search("1 1 2")],
        chunks=[chunk({"1": "Fe O", "2": "Cu"})],
        downloads=[download("1"), download("2", status=500)],
    )
    with crash_after(DatasetStore, "merge"):
        harvests.full_harvest(spark, input_dir, workspace=workspace)
    assert rows(Workspace(spark, workspace).ledger().ids()) == []
    harvests.full_harvest(spark, input_dir, workspace=workspace)

    result_df = refresh.refresh_dataset(spark, input_dir, workspace=workspace).select(
        "id", "reduced_formula", "origin"
    )
    assert rows(result_df) == [("1", "FeO", "kept")] * 2 + [
        ("2", "BaTiO3", "added"),
        ("3", "BaTiO3", "added"),
    ]


def test_extra_properties_are_saved_and_run_without_formulas_preserves_recorded_rows(
    spark, tmp_path, workspace
):
    responses = {
        "first": "StructuredFormula\tCellVolume\nFe O\t80.5\n?\t1\n",
        "second": "CellVolume\n7\n8\n",
    }
    for name, body in responses.items():
        tables = {
            "searches": [search("1 2")],
            "chunks": [chunk({}, ids=["1", "2"], body=body)],
        }
        input_dir = write_input_tables(
            tmp_path / name, downloads=[download("1")], **tables
        )
        harvests.full_harvest(
            spark,
            input_dir,
            wanted=[STRUCTURED_FORMULA, CELL_VOLUME],
            workspace=workspace,
        )
    saved_df = (
        Workspace(spark, workspace)
        .dataset()
        .entries()
        .select("id", "reduced_formula", "other_properties")
    )
    assert rows(saved_df) == [
        ("1", "FeO", '{"cell_volume":80.5}'),
        ("2", None, '{"cell_volume":8.0}'),
    ]


def test_refresh_rewrites_only_changed_buckets(spark, tmp_path, workspace):
    def refresh_and_list_files(name: str, catalog: list[dict]) -> set[str]:
        input_dir = write_input_tables(tmp_path / name, entries=catalog)
        assert (
            refresh.refresh_dataset(spark, input_dir, workspace=workspace).count()
            == 200
        )
        return set(Workspace(spark, workspace).dataset().entries().inputFiles())

    catalog = [entry(str(key)) for key in range(200)]
    old_files = refresh_and_list_files("first", catalog)
    assert (
        len(old_files) == saved_dataset.MIN_BUCKETS
        and refresh_and_list_files("same", catalog) == old_files
    )
    new_files = refresh_and_list_files(
        "changed", [entry("0", "Sr Ti O3"), *catalog[1:]]
    )
    assert len(new_files - old_files) == len(old_files - new_files) == 1
    assert len(list(Path(workspace, "dataset").glob("version=*"))) == 2


def test_merges_match_reference_dict_across_rebucketing(
    spark, workspace, as_if_large, monkeypatch
):
    monkeypatch.setattr(saved_dataset, "IDS_PER_BUCKET", 8)
    rng = random.Random(1)
    dataset = Workspace(spark, workspace).dataset()
    expected = {}
    for step, size in enumerate([2, 3, 40, 90, 1, 30]):
        batch = {
            f"{key % 150:0{key // 50}d}": rng.choice([None, 1, 2])
            for key in rng.sample(range(250), size)
        }
        (dataset.add_missing if step == 5 else dataset.merge)(
            entries(spark, batch), "test"
        )
        expected = batch | expected if step == 5 else expected | batch
        assert get_collection_codes(dataset) == sorted(expected.items())
    assert len(dataset.entries().inputFiles()) > saved_dataset.MIN_BUCKETS
    assert dataset.rows().count() == 2 * len(expected)


def test_previous_version_stays_current_until_merge_commits(spark, workspace):
    dataset = Workspace(spark, workspace).dataset()
    dataset.merge(entries(spark, {"1": 1, "2": 2}), "test")
    with crash_after(files, "write_bytes"):
        dataset.merge(entries(spark, {"2": 20, "3": 30}), "test")
    assert get_collection_codes(dataset) == [("1", 1), ("2", 2)]
    dataset.merge(entries(spark, {"3": 3}), "test")
    assert get_collection_codes(dataset) == [("1", 1), ("2", 2), ("3", 3)]
