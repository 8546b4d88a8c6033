"""Tests that small-batch lookups return correct results while scanning only a fraction of a large table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from crystalyard.sources import key_index
from crystalyard.sources.key_index import IndexLookup
from crystalyard.sources.workspace import Workspace
from tests.compare import rows, count_scanned_rows
from tests.stops import crash_after

N_RECORDED = 200_000


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch, configure):
    monkeypatch.setattr(key_index, "BUCKET_BYTES", 64 << 10)
    configure({"spark.sql.adaptive.enabled": "false"})


def ids(spark, *range_args: int):
    return spark.range(*range_args).selectExpr("string(id) AS id")


def test_small_batch_scans_fraction_of_large_ledger(spark, workspace):
    ledger = Workspace(spark, workspace).ledger(
        ids(spark, 0, 2 * N_RECORDED, 2).toDF("line")
    )
    with crash_after(DataFrameWriter, "parquet"):
        ledger.unrecorded(ids(spark, 4))

    # Two of these IDs are in the ledger, so two of the 32 buckets have to be decoded.
    pending_df = ledger.unrecorded(ids(spark, 4))
    assert (
        rows(pending_df) == [("1",), ("3",)]
        and 0 < count_scanned_rows(pending_df) < N_RECORDED / 12
    )

    # These IDs hash to every bucket, but the Bloom filters rule them out.
    pending_df = ledger.unrecorded(ids(spark, 1, 600, 2))
    assert (
        len(rows(pending_df)) == 300
        and len(pending_df.inputFiles()) == 32
        and count_scanned_rows(pending_df) < N_RECORDED / 12
    )
    assert len(list(Path(workspace, "ledger", "indexes").rglob("finished-*"))) == 1

    ledger.record(ids(spark, 4))
    assert (
        rows(ledger.unrecorded(ids(spark, 6))) == [("5",)]
        and ledger.lines().count() == N_RECORDED + 2
    )


def test_large_batch_does_not_build_index(spark, workspace):
    ledger = Workspace(spark, workspace).ledger(
        ids(spark, 0, 2 * N_RECORDED, 2).toDF("line")
    )
    assert ledger.unrecorded(ids(spark, 10_000)).count() == 5000
    assert not Path(workspace, "ledger", "indexes").exists()


def test_keyed_table_lookup_returns_latest_rows_across_indexed_and_unindexed_versions(
    spark, workspace
):
    table = Workspace(spark, workspace).keyed_table(
        "numbers", "id string, step int", ["id"]
    )
    for step, range_args in enumerate([(N_RECORDED,), (1, N_RECORDED), (2, 3)]):
        table.upsert(ids(spark, *range_args).selectExpr("id", f"{step} AS step"))
    matched_df = table.load(near=IndexLookup(ids(spark, -1, 3), ["id"]))
    assert (
        rows(matched_df) == [("0", 0), ("1", 1), ("2", 2)]
        and count_scanned_rows(matched_df) < N_RECORDED / 2
    )
    assert rows(table.load(near=IndexLookup(ids(spark, 0), ["id"]))) == []
