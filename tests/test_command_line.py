from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crystalyard import __main__ as command_line
from crystalyard.functions.tsv import QUOTE_AWARE_PARSER, Property
from tests.compare import read_csv_folder
from tests.tables import download, entry, write_input_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)


def test_cli_options_are_passed_to_job(inbox, workspace, capsys):
    input_dir = write_input_tables(
        inbox, entries=[entry("1"), entry("2", "Na Cl", "Na+1 Cl-1")]
    )
    command_line.main(
        [
            "build_dataset",
            input_dir,
            "--anions",
            "Cl-1",
            "--element-counts",
            "2",
            "3",
            "--base-folder",
            workspace,
        ]
    )
    assert read_csv_folder(Path(workspace, "Cl-1_elements_2_3"))[1] == [
        ["2", "902", "Na Cl", "NaCl"]
    ]
    assert "NaCl" in capsys.readouterr().out


def test_result_option_writes_parquet(inbox, tmp_path):
    input_dir = write_input_tables(inbox, downloads=[download("1")])
    command_line.main(
        [
            "stream_artifact_store",
            input_dir,
            "--max-bytes",
            "1000000",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result")["path"].to_pylist() == ["cifs/1.cif"]


def test_parses_typed_property_arguments():
    args = command_line.build_parser().parse_args(
        [
            "custom_property_dataset",
            "in",
            "--wanted",
            "Title",
            "Density:double",
            "--quote-aware",
        ]
    )
    assert (
        args.wanted == [Property("Title"), Property("Density", "double")]
        and args.scanner is QUOTE_AWARE_PARSER
    )
