"""Tests for how many rows each campaign step scans from the shared downloads and manifest. All payloads are synthetic."""

from __future__ import annotations

import pytest

from crystalyard.operators.decoding import DecodedDownloads
from crystalyard.operators.skew import counted
from crystalyard.plans import harvests
from crystalyard.plans.harvests import Command
from crystalyard.sources.landed import LandingZone
from tests.compare import rows, count_scanned_rows
from tests.tables import LARGE_DATA_CONFIG, at, download, write_input_tables, search


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_stores_and_reports_scan_only_relevant_downloads(
    spark, inbox, configure, settings
):
    configure(settings | {"spark.sql.adaptive.enabled": "false"})
    successful = [
        download(entry_id, kind)
        for entry_id in ("1", "2", "3", "x")
        for kind in ("cif", "image", "xy")
    ]
    edge_cases = [download("2", body=None, received_at=at(days=1)), download(None)]
    failed = [
        download("1", status=500, received_at=at(days=1)),
        download(None, "xy", status=None),
    ]
    landing_zone = LandingZone(
        spark,
        write_input_tables(inbox, downloads=[*successful, *edge_cases, *failed] * 2),
    )
    downloads = DecodedDownloads.decode(
        landing_zone.downloads,
        counted(spark.range(1, 3).selectExpr("string(id) AS id")),
    )

    structures_df = downloads.files().filter("kind = 'cif'").select("id", "payload")
    report_df = downloads.unused().select("kind", "problem")
    assert rows(structures_df) == [("1", b"cif 1\n"), ("2", b"")]
    assert rows(report_df) == [("cif", "http_error"), ("xy", "network_error")]
    assert (count_scanned_rows(structures_df), count_scanned_rows(report_df)) == (2, 2)


def test_empty_downloads_produce_no_files_or_failures(spark, empty_dir):
    requested_ids = counted(spark.range(1).selectExpr("string(id) AS id"))
    downloads = DecodedDownloads.decode(
        LandingZone(spark, empty_dir).downloads, requested_ids
    )
    assert rows(downloads.files()) == rows(downloads.unused()) == []


def test_campaign_scans_shared_manifest_once_for_all_commands(spark, inbox, configure):
    configure(LARGE_DATA_CONFIG | {"spark.sql.adaptive.enabled": "false"})
    input_dir = write_input_tables(
        inbox,
        searches=[search("1"), search("2", anion="S-2")],
        downloads=[download("1"), download("2")],
    )
    commands = [
        Command(["O-2"], [3], kinds=["cif", "image"]),
        Command(["S-2"], [3], kinds=["cif", "xy"]),
    ]
    saved_df = harvests.harvest_campaign(
        spark, input_dir, commands=[Command(["S-2"], [3], kinds=["xy"]), *commands]
    )
    paths_df = saved_df.select("command_no", "id", "cif_path")
    assert rows(paths_df) == [
        (1, "2", None),
        (2, "1", "saved/O-2_elements_3/cifs/1.cif"),
        (3, "2", "saved/S-2_elements_3/cifs/2.cif"),
    ]
    assert count_scanned_rows(paths_df) == 2
