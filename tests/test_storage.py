"""Readers and writers. The awkward texts and payloads are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from crystalyard import session
from crystalyard.plans import artifacts, worklists
from crystalyard.sources import files, versions
from crystalyard.sources.dataset_csv import read_dataset_csv, write_dataset_csv
from crystalyard.sources.ledger import get_ledger_ids, read_ledger_lines
from crystalyard.sources.workspace import Workspace
from tests.compare import sort_rows, read_csv_folder, rows, get_shuffled_columns
from tests.tables import at, download, write_input_tables

DATASET_SCHEMA = "id string, collection_code bigint, structured_formula string, reduced_formula string"


def counted(function, calls: Counter):
    def counting(*arguments, **options):
        calls[function.__name__] += 1
        return function(*arguments, **options)

    return counting


def test_csv_keeps_every_text_for_spark_and_for_other_readers(spark, workspace):
    rng = random.Random(2)
    texts = [
        "NA",
        "NaN",
        "None",
        "null",
        " x ",
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "\r\n",
        "#",
        "\x00",
        "\ufeff",
        "",
        None,
    ]
    texts += [
        "".join(rng.choices("a ,\"\\\r\n\té𝐎#'", k=rng.randint(1, 7)))
        for _ in range(3000)
    ]
    written = [
        (f"00{key}", rng.choice([None, -5, 2**63 - 1]), text, rng.choice(texts))
        for key, text in enumerate(texts)
    ]

    read_back = write_dataset_csv(
        spark.createDataFrame(written, DATASET_SCHEMA), workspace
    )
    assert rows(read_back) == sort_rows(
        (key, code, text or None, other or None) for key, code, text, other in written
    )
    header, records = read_csv_folder(workspace)
    assert header == ["id", "CollectionCode", "StructuredFormula", "reduced_formula"]
    assert records == sorted(
        ["" if value is None else str(value) for value in row] for row in written
    )


def test_csv_files_of_other_tools_can_be_read(spark, tmp_path):
    file = tmp_path / "old.csv"
    file.write_bytes(
        b'id,CollectionCode,StructuredFormula,reduced_formula\r\n007,5,"a,b",Fe\r\n8,6.0,,\r\n'
    )
    assert rows(read_dataset_csv(spark, [str(file)])) == [
        ("007", 5, "a,b", "Fe"),
        ("8", 6, None, None),
    ]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (None, []),
        (b"", []),
        (b" \n\t\n", []),
        (b"1\n2\r\n2\n007\n7 \n\n8", ["007", "1", "2", "7 ", "8"]),
    ],
)
def test_a_text_ledger_is_a_set_of_verbatim_lines(spark, tmp_path, content, expected):
    if content is not None:
        (tmp_path / "ledger.txt").write_bytes(content)
    assert rows(
        get_ledger_ids(read_ledger_lines(spark, str(tmp_path / "ledger.txt")))
    ) == list(zip(expected))
    assert rows(worklists.ledger_scan(spark, str(tmp_path))) == list(zip(expected))


def test_a_saved_ledger_keeps_every_line_verbatim(spark, inbox):
    lines = ["\ufeff7", "7", "e\u0301", "é", "a\u2028b", "\x00", "7\f", '"7"']
    assert rows(
        worklists.ledger_scan(spark, write_input_tables(inbox, ledger=lines))
    ) == sort_rows(zip(lines))


def test_a_failed_write_leaves_the_earlier_snapshot_in_force(spark, workspace):
    table = Workspace(spark, workspace).snapshots("numbers")
    table.save(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.save(
            spark.range(9).filter(assert_true(col("id") < 8, "disk full").isNull())
        )
    assert rows(table.load("id bigint")) == [(0,), (1,)]
    table.save(table.load("id bigint").selectExpr("id + 5 AS id"))
    assert rows(table.load("id bigint")) == [(5,), (6,)]


def test_folding_changes_neither_keyed_tables_nor_ledgers(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD_AT", 3)
    output = Workspace(spark, workspace)
    table = output.keyed_table("numbers", "id string, step int", ["id"])
    ledger = output.ledger()
    for step in range(7):
        changes = spark.range(step, step + 2, numPartitions=1).selectExpr(
            "string(id) AS id", f"{step} AS step"
        )
        table.upsert(changes)
        ledger.record(changes)
    assert rows(table.load()) == [(str(key), min(key, 6)) for key in range(8)]
    assert rows(ledger.lines()) == list(zip("01234567"))
    assert len(table.versions.current()) == len(ledger.versions.current()) == 3


def test_folding_rewrites_each_change_only_once_per_tier(spark, workspace, monkeypatch):
    monkeypatch.setattr(versions, "FOLD_AT", 3)
    history = versions.Versions(spark, workspace)
    contents = {}
    rewrites = Counter()

    def merge(folders: list[str], target: str) -> None:
        contents[target] = [change for folder in folders for change in contents[folder]]
        rewrites.update(contents[target])

    for change in range(30):
        with history.create(covers_from=None) as folder:
            contents[folder] = [change]
        history.fold(merge)
    assert [contents[folder] for folder in history.current()] == [
        list(range(27)),
        [27, 28, 29],
    ]
    assert max(rewrites.values()) == 3


def test_current_versions_are_found_without_visiting_the_past(
    spark, workspace, monkeypatch
):
    history = versions.Versions(spark, workspace)
    # A long history whose folders the storage has already expired.
    Path(workspace, "_claims").mkdir(parents=True)
    for number in range(1, 1001):
        Path(workspace, "_claims", str(number)).touch()
    for covers_from in (0, None):
        with history.create(covers_from):
            pass

    calls = Counter()
    for name in ("exists", "names_in"):
        monkeypatch.setattr(files, name, counted(getattr(files, name), calls))
    assert history.current() == [
        f"{workspace}/version=1001",
        f"{workspace}/version=1002",
    ]
    assert calls["names_in"] == 2 and calls["exists"] < 40


def test_exported_files_are_described_as_they_lie_in_the_folder(
    spark, inbox, workspace
):
    folder = write_input_tables(
        inbox, downloads=[download("007"), download("7", "xy", body=None)]
    )
    manifest = artifacts.export_artifact_folder(spark, folder, workspace=workspace)
    assert Path(workspace, "files/cifs/007.cif").read_bytes() == b"cif 007\n"
    Path(workspace, "files/cifs/007.cif").write_bytes(b"cut")
    assert rows(manifest.select("path", "n_bytes")) == [
        ("cifs/007.cif", 3),
        ("xy_exports/7_xy_export.csv", 0),
    ]


def test_an_export_visits_subfolders_in_turns_and_keeps_no_copy_of_the_payloads(
    spark, inbox, workspace
):
    downloads = [
        download(str(key), kind) for key in range(200) for kind in ("cif", "xy")
    ]
    manifest = artifacts.export_artifact_folder(
        spark, write_input_tables(inbox, downloads=downloads), workspace=workspace
    )
    assert (
        not get_shuffled_columns(manifest)
        and "payload" not in spark.read.parquet(*manifest.inputFiles()).columns
    )
    assert len(list(groupby(manifest.toArrow()["kind"].to_pylist()))) > 100
    expected = sorted(
        (one["id"], one["kind"], hashlib.sha256(one["body"].encode()).hexdigest())
        for one in downloads
    )
    assert rows(manifest.select("id", "kind", "sha256")) == expected


def test_the_store_keeps_bytes_and_only_newer_downloads_replace_them(
    spark, tmp_path, workspace
):
    first = [
        download("007", body="é\r\n"),
        download("7", "image", content=b"\xff\x00"),
        download("8", "xy"),
        download("x1"),
    ]
    later = [
        download("007", body="older", received_at=at(days=-1)),
        download("8", "xy", body=None, received_at=at(days=1)),
    ]
    folders = [
        write_input_tables(tmp_path / "first", downloads=first),
        write_input_tables(tmp_path / "later", downloads=later),
    ]
    for folder in [*folders, folders[0]]:
        artifacts.artifact_store(spark, folder, workspace=workspace)

    output = Workspace(spark, workspace)
    store = output.artifacts()
    assert rows(store.read("cif").select("path", "text")) == [("cifs/007.cif", "é\r\n")]
    assert rows(store.read("image").select("path", "payload")) == [
        ("images/7_powder_pattern.jpg", b"\xff\x00")
    ]
    assert rows(store.read("xy").select("path", "text")) == [
        ("xy_exports/8_xy_export.csv", "")
    ]
    assert not list(Path(workspace, "artifacts").glob("*/version=3"))
    assert rows(output.snapshots("reports/malformed_ids").load("id string")) == [
        ("x1",)
    ]


def test_names_from_arguments_cannot_leave_the_workspace(spark, workspace):
    with pytest.raises(ValueError, match="outside"):
        Workspace(spark, workspace).path("../other_elements_3/data.csv")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_a_cluster_has_to_name_a_shared_folder(master):
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster)
