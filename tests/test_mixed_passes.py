"""Tests for how many times a mixed-mode harvest scans the downloads. All payloads are synthetic."""

from __future__ import annotations

import pytest

from crystalyard.functions.payloads import fingerprint
from crystalyard.operators.skew import counted
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace
from crystalyard.streaming import mixed
from tests.compare import rows, with_row_counter
from tests.tables import (
    LARGE_DATA_CONFIG,
    QUOTA_TEXT,
    at,
    chunk,
    download,
    write_input_tables,
    search,
)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_stream_detects_failures_and_hashes_in_same_pass(
    spark, inbox, workspace, configure, monkeypatch, settings
):
    def spy_stream(landing_zone: LandingZone, name: str, *args):
        stream_df = original_stream(landing_zone, name, *args)
        return (
            with_row_counter(stream_df, n_read)
            if name == "artifact_responses"
            else stream_df
        )

    configure(settings)
    n_read = spark.sparkContext.accumulator(0)
    original_stream = LandingZone.stream
    monkeypatch.setattr(LandingZone, "stream", spy_stream)
    april = {"received_at": at(days=40)}
    may = {"received_at": at(days=70)}
    april_downloads = [download(key, **april) for key in ("1", "2", "9", "x", "", None)]
    may_downloads = [
        download("2", body=None, **may),
        download("1", "xy", **may),
        download("3", None, **may),
    ]
    failed_downloads = [
        download("1", status=403, body=QUOTA_TEXT, **may),
        download(None, "xy", status=None),
    ]
    downloads = [
        *april_downloads,
        *may_downloads,
        *failed_downloads,
        download("3", None, status=500),
    ] * 2
    responses = {
        "searches": [search("1 2 3"), search(body=None)],
        "chunks": [chunk({"1": "Fe"}, ids=["1", "2"])],
    }
    result_df = mixed.run_mixed_mode_harvest(
        spark,
        write_input_tables(inbox, downloads=downloads, **responses),
        workspace=workspace,
    )

    assert rows(result_df.select("id", "cif_sitting", "in_ledger")) == [
        ("1", 2, True),
        ("2", 2, True),
        ("3", None, False),
    ]
    output = Workspace(spark, workspace)
    assert rows(output.artifacts().read("cif", "xy").select("id", "text")) == [
        ("1", "cif 1\n"),
        ("2", ""),
    ]
    schema = "kind string, response_id bigint, problem string"
    report = output.keyed_table(
        "sittings/2/reports/unused_responses", schema, ["kind", "response_id"]
    )
    assert rows(report.load().drop("response_id")) == [
        *[
            (None, "http_error"),
            ("cif", "quota_exceeded"),
            ("properties", "too_few_rows"),
        ],
        *[("search", "no_idnums"), ("xy", "network_error")],
    ]
    assert n_read.value == 2 * len(downloads)


def test_unique_and_duplicate_payloads_are_fetched_in_one_pass(
    spark, workspace, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    payload_expr = "binary(IF(id % 100 = 0, 'error page', 'cif ' || id)) AS payload"
    source_df = spark.range(300).selectExpr(
        "id AS response_id", "'cif' AS kind", payload_expr
    )
    source_df = source_df.select("*", *fingerprint("payload"))
    entries = counted(source_df.filter("response_id > 1").drop("payload"))
    payloads = Workspace(spark, workspace).artifacts().payloads
    n_read = spark.sparkContext.accumulator(0)
    payloads.add(entries, with_row_counter(source_df, n_read), ["response_id"])

    expected = ["error page", *(f"cif {key}" for key in range(2, 300) if key % 100)]
    assert rows(payloads.load().selectExpr("string(payload)")) == sorted(zip(expected))
    # The source is scanned twice: once for the digests and once for the payload bytes.
    assert n_read.value == 2 * 300
