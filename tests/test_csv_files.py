"""Tests for parallel reads of large CSV files and recovery from interrupted overwrites. Edge cases are synthetic."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from crystalyard.plans import datasets
from crystalyard.sources import files
from crystalyard.sources.dataset_csv import (
    DATASET_LAYOUT,
    read_dataset_csv,
    write_dataset_csv,
)
from tests.compare import sort_rows, read_csv_folder, rows
from tests.stops import crash_after
from tests.tables import entry, write_input_tables


def make_edge_case_records() -> list[tuple]:
    """Return mostly plain rows, plus values that resemble extra CSV records and one spanning several input splits."""
    rng = random.Random(6)
    values = [
        "".join(rng.choices('a,"\r\n é', k=6)) if 900 < key < 1200 else "Fe O"
        for key in range(4000)
    ]
    values += ['x\n7,8,"y",z\n\n', "line\n" * 5000, "\n"]
    return [(f"0{key}", key or None, value, "FeO") for key, value in enumerate(values)]


def make_dataset_df(spark, records: list[tuple]):
    return spark.createDataFrame(
        pa.table(list(zip(*records)), [field.column for field in DATASET_LAYOUT])
    )


def test_reads_large_part_file_in_multiple_partitions_without_data_loss(
    spark, workspace, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    saved_df = write_dataset_csv(
        make_dataset_df(spark, make_edge_case_records()).coalesce(1), workspace
    )
    assert len(list(Path(workspace).glob("part-0*.csv"))) == 1
    assert (
        saved_df.filter("structured_formula = 'Fe O'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 5
    )
    assert (
        rows(saved_df)
        == rows(read_dataset_csv(spark, [workspace]))
        == sort_rows(make_edge_case_records())
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_external_csv_files_in_multiple_partitions(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "7k"})
    for name in ("a.csv", "b.csv"):
        with (tmp_path / name).open("w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [[field.name for field in DATASET_LAYOUT], *make_edge_case_records()]
            )
    assert (
        spark.read.text(str(tmp_path / "a.csv"))
        .select(spark_partition_id())
        .distinct()
        .count()
        > 10
    )
    assert rows(read_dataset_csv(spark, [str(tmp_path)])) == sort_rows(
        make_edge_case_records() * 2
    )


@pytest.mark.parametrize(
    ("owner", "step", "call", "survivor"),
    [
        (DataFrameWriter, "csv", 1, "old"),
        (DataFrameWriter, "csv", 2, "old"),
        (files, "move", 1, "old"),
        (files, "touch", 1, "new"),
        (files, "move", 2, "new"),
        (files, "move", 3, "new"),
    ],
)
def test_crash_at_any_step_leaves_one_complete_dataset(
    spark, workspace, owner, step, call, survivor
):
    def write_version(version: str) -> None:
        write_dataset_csv(
            make_dataset_df(
                spark, [("1", 1, "Fe", version), ("2", 2, "Fe\nO", version)]
            ).coalesce(1),
            workspace,
        )

    write_version("old")
    with crash_after(owner, step, call):
        write_version("new")
    assert (
        rows(read_dataset_csv(spark, [workspace]).select("reduced_formula"))
        == [(survivor,)] * 2
    )
    write_version("last")
    assert [record[-1] for record in read_csv_folder(workspace)[1]] == ["last"] * 2
    history_paths = sorted(
        path
        for path in Path(workspace).with_name("_history").iterdir()
        if path.suffix != ".successor"
    )
    assert [read_csv_folder(path)[1][0][-1] for path in history_paths] == list(
        dict.fromkeys(["old", survivor])
    )


def test_run_without_pending_ids_completes_interrupted_overwrite(
    spark, inbox, workspace
):
    with crash_after(files, "touch"):
        datasets.build_dataset(
            spark,
            write_input_tables(inbox, entries=[entry("1")]),
            base_folder=workspace,
        )
    assert (
        rows(
            datasets.build_dataset(
                spark, write_input_tables(inbox, ledger=["1"]), base_folder=workspace
            )
        )
        == []
    )
    output_path = Path(
        workspace, "O-2_S-2_elements_3_4", "crystal_dataset_3_4_elements.csv"
    )
    assert read_csv_folder(output_path)[1] == [["1", "901", "Ba Ti O3", "BaTiO3"]]
