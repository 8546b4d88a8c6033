"""Tests for workspace formula counts, file export, auditing and CSV import. Payloads and corruption are synthetic."""

from __future__ import annotations

import csv
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit, sha2, spark_partition_id

from crystalyard.plans import artifacts, harvests, holdings
from crystalyard.sources import files, saved_dataset, versions
from crystalyard.sources.artifact_store import PayloadStore
from crystalyard.sources.workspace import Workspace
from tests.compare import (
    sort_rows,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
    get_shuffled_columns,
)
from tests.stops import crash_after
from tests.tables import at, chunk, download, write_input_tables, search

ENTRY_SCHEMA = "id string, collection_code bigint, structured_formula string, reduced_formula string, n_hits bigint"


def merge(dataset, entries: dict[str, tuple]) -> None:
    records = [
        (key, code, formula, formula, n_hits)
        for key, (code, formula, n_hits) in entries.items()
    ]
    dataset.merge(dataset.spark.createDataFrame(records, ENTRY_SCHEMA), "test")


def test_census_matches_full_recount_after_merges_deletes_crashes_and_compaction(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD_AT", 2)
    rng = random.Random(5)
    expected_entries = {}
    output = Workspace(spark, workspace)
    assert rows(holdings.formula_census(spark, workspace)) == []
    for step in range(4):
        formulas = ["Fe", "FeO", None, f"C{step}"]
        samples = [
            (rng.choice([None, 7]), rng.choice(formulas), rng.randint(1, 3))
            for _ in range(10)
        ]
        updates = {str(rng.randrange(12)): sample for sample in samples}
        merge(output.dataset(), updates)
        expected_entries |= updates
        del expected_entries[deleted_id := rng.choice(sorted(expected_entries))]
        output.dataset().revise(
            output.dataset()
            .entries()
            .filter(col("id") == deleted_id)
            .withColumn("n_hits", lit(0))
        )
        with crash_after(files, "write_bytes", 1 + step % 2):
            holdings.formula_census(spark, workspace)

        counters = Counter(), Counter(), Counter()
        for code, formula, n_hits in expected_entries.values():
            for counter, increment in zip(counters, (1, n_hits, code is None)):
                counter[formula] += increment
        expected = sort_rows(
            (formula, *(counter[formula] for counter in counters))
            for formula in counters[0]
        )
        assert rows(holdings.formula_census(spark, workspace)) == expected
    assert len(output.census().versions.current()) == 1


def test_census_update_and_lookup_for_single_entry_read_one_bucket(
    spark, workspace, monkeypatch
):
    def spy_read_buckets(session, schema, folders):
        folders = list(folders)
        opened_buckets.extend(Path(folder).name for folder in folders)
        return original_read_buckets(session, schema, folders)

    dataset = Workspace(spark, workspace).dataset()
    opened_buckets = []
    original_read_buckets = saved_dataset.read_buckets
    merge(dataset, {str(key): (1, "Fe", 1) for key in range(100)})
    holdings.formula_census(spark, workspace)
    merge(dataset, {"7": (None, "FeO", 2)})
    monkeypatch.setattr(saved_dataset, "read_buckets", spy_read_buckets)
    for _ in range(2):
        assert rows(holdings.formula_census(spark, workspace)) == [
            ("Fe", 99, 99, 0),
            ("FeO", 1, 2, 1),
        ]
    assert rows(
        dataset.entries(spark.sql("SELECT '7' AS id")).select("id", "n_hits")
    ) == [("7", 2)]
    assert len(opened_buckets) == 3 and len(set(opened_buckets)) == 1


def test_exports_files_of_selected_entries_byte_for_byte(spark, inbox, workspace):
    def export_files(**filters) -> tuple[list, list]:
        holdings.dataset_files(spark, workspace, kinds=["cif", "image"], **filters)
        files_df = output.snapshots("dataset_files").load(
            "id string, reduced_formula string, payload binary, kind string"
        )
        return rows(files_df), rows(
            output.snapshots("reports/missing_files").load("id string, kind string")
        )

    downloads = [
        *(download(key, body="same\r\n") for key in "124"),
        download("1", "image"),
    ]
    chunks = [chunk({"1": "Fe2 O2", "2": "Na Cl", "3": "O Fe", "4": "Fe ("})]
    input_dir = write_input_tables(
        inbox, searches=[search("1 1 2 3 4")], chunks=chunks, downloads=downloads
    )
    harvests.full_harvest(spark, input_dir, workspace=workspace)
    output = Workspace(spark, workspace)

    oxide_files = [
        ("1", "FeO", b"same\r\n", "cif"),
        ("1", "FeO", b"\xff\xd81", "image"),
    ]
    salt_files = [("2", "NaCl", b"same\r\n", "cif")]
    assert export_files() == (
        oxide_files + salt_files,
        [("2", "image"), ("3", "cif"), ("3", "image")],
    )
    assert export_files(formulas=["FeO"]) == (
        oxide_files,
        [("3", "cif"), ("3", "image")],
    )
    assert export_files(ids=["2", "2", "02", "4"]) == (salt_files, [("2", "image")])
    assert export_files(ids=["2"], formulas=["FeO"]) == ([], [])


def test_large_export_prunes_unused_columns(
    spark, inbox, workspace, as_if_large, monkeypatch
):
    def spy_attached_to(payloads, entries, kinds):
        joined_columns.update(entries.columns)
        return original_attached_to(payloads, entries, kinds)

    output = Workspace(spark, workspace)
    artifacts.cif_ingest(
        spark,
        write_input_tables(inbox, downloads=list(map(download, "123"))),
        workspace=workspace,
    )
    merge(output.dataset(), {key: (1, "Fe", 1) for key in "12"})
    joined_columns = set()
    original_attached_to = PayloadStore.attached_to
    monkeypatch.setattr(PayloadStore, "attached_to", spy_attached_to)
    exported_df = holdings.dataset_files(spark, workspace).select("id", "sha256")
    assert (
        "path" in joined_columns
        and not {"response_id", "received_at", "source"} & joined_columns
    )

    index_rows = rows(output.artifacts().index().select("id", "sha256"))
    assert (
        rows(exported_df) == index_rows[:2]
        and rows(output.artifacts().read("cif").select("id", "sha256")) == index_rows
    )
    parquet_files = Path(workspace, "dataset_files").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in parquet_files
    } == {"ZSTD"}


def test_selective_read_scans_few_rows_and_does_not_shuffle_payloads(
    spark, workspace, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    store = Workspace(spark, workspace).artifacts()
    range_df = spark.range(36_000, numPartitions=12)
    payload_expr = (
        "CAST(IF(id % 3 = 0, 'error page', 'cif ' || id) AS BINARY) AS payload"
    )
    source_df = range_df.selectExpr(
        "string(id) AS id", "'cif' AS kind", "string(id) AS path", payload_expr
    )
    store.upsert(
        source_df.withColumn("sha256", sha2("payload", 256)), source_df, origin=["path"]
    )

    subset_df = store.read(
        "cif", among=spark.sql("VALUES ('1'), ('2'), ('none') AS wanted (id)")
    ).select("id", "text")
    assert rows(subset_df) == [("1", "cif 1"), ("2", "cif 2")]
    assert 0 < count_scanned_rows(subset_df) < 36_000 / 10 and not {
        "payload",
        "text",
    } & get_shuffled_columns(subset_df)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    full_df = store.read("cif")
    assert rows(full_df.select("id", "payload")) == rows(
        source_df.select("id", "payload")
    )
    assert (
        max(n_rows for _, n_rows in rows(full_df.groupBy(spark_partition_id()).count()))
        < 36_000 / 4
    )


def test_verification_shuffles_index_once_and_ignores_replaced_files(
    spark, inbox, workspace, configure
):
    later_downloads = [download("0", body="new", received_at=at(days=1))]
    for downloads in ([download(str(key)) for key in range(200)], later_downloads):
        artifacts.cif_ingest(
            spark, write_input_tables(inbox, downloads=downloads), workspace=workspace
        )
    store = Workspace(spark, workspace).artifacts()
    remaining_df = store.payloads.load().filter(
        "string(payload) NOT IN ('cif 0\\n', 'cif 1\\n')"
    )
    with store.payloads.versions.create() as version_dir:
        remaining_df.write.partitionBy("kind").parquet(version_dir)

    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
        }
    )
    verified_df = store.verified()
    assert count_shuffled_rows(verified_df) <= 201
    assert rows(verified_df.drop("is_intact")) == rows(store.index())
    assert rows(
        verified_df.filter("is_intact IS NOT TRUE").select("id", "is_intact")
    ) == [("1", None)]


def test_audit_reports_every_inconsistency_and_omits_valid_entries(
    spark, inbox, workspace
):
    output = Workspace(spark, workspace)
    assert rows(holdings.audit_workspace(spark, workspace)) == []
    downloads = [
        *map(download, "1245"),
        download("1", "xy"),
        download("2", "xy"),
        download("2", "image", content=b""),
    ]
    artifacts.artifact_store(
        spark, write_input_tables(inbox, downloads=downloads), workspace=workspace
    )
    output.ledger(
        spark.createDataFrame(
            [(line,) for line in [*"11235", "", "see notes"]], "line string"
        )
    )
    merge(output.dataset(), {key: (1, "Fe", 1) for key in "13456"})

    payloads = output.artifacts().payloads
    corrupted_payload = expr("IF(string(payload) = 'cif 1\\n', X'00', payload)")
    remaining_df = (
        payloads.load()
        .filter("string(payload) != 'xy 2\\n'")
        .withColumn("payload", corrupted_payload)
    )
    with payloads.versions.create() as version_dir:
        remaining_df.write.partitionBy("kind").parquet(version_dir)
    assert rows(holdings.audit_workspace(spark, workspace)) == [
        ("1", "cif", "damaged_file"),
        ("2", None, "recorded_without_row"),
        ("2", "image", "empty_file"),
        ("2", "xy", "lost_file"),
        ("3", None, "recorded_without_file"),
        ("4", None, "unrecorded_file"),
        ("see notes", None, "malformed_line"),
    ]


def test_csv_import_keeps_last_valid_row_and_does_not_overwrite_entries(
    spark, empty_dir, tmp_path, workspace
):
    older_rows = [
        ("1", "5.0", "Fe2 O2", "OFe"),
        ("2", 6, "Na Cl", ""),
        ("3", 7, "Cu", "Cu"),
        ("9", 1, "Zn", "Zn"),
    ]
    newer_rows = [
        *[("2", "", "K2\nCl2", "")] * 2,
        ("2", 8, "Li", "Li"),
        ("3", 7, 'Cu "(', ""),
        ("007", 9, "S", "S"),
    ]
    newer_rows += [("x1", 1, "Fe", "Fe"), ("", 1, "Fe", "Fe")]
    paths = [str(tmp_path / name) for name in ("older.csv", "newer.csv", "empty.csv")]
    for path, records in zip(paths, (older_rows, newer_rows, [])):
        with open(path, "w", newline="") as file:
            csv.writer(file).writerows(
                [
                    ("id", "CollectionCode", "StructuredFormula", "reduced_formula"),
                    *records,
                ]
            )
    output = Workspace(spark, workspace)
    merge(output.dataset(), {"9": (2, "Fe", 3)})

    imported = rows(
        holdings.import_dataset_csv(
            spark, empty_dir, csv_files=paths, workspace=workspace
        )
    )
    assert imported == [
        ("007", 9, "S", "S", 1, "csv"),
        ("1", 5, "Fe2 O2", "FeO", 1, "csv"),
        ("2", None, "K2\nCl2", "KCl", 2, "csv"),
        ("3", 7, "Cu", "Cu", 1, "csv"),
        ("9", 2, "Fe", "Fe", 3, "test"),
    ]
    rejected_df = output.snapshots("reports/unusable_rows").load(
        "id string, file int, reason string"
    )
    assert rows(rejected_df) == [
        (None, 2, "malformed_id"),
        ("3", 2, "invalid_formula"),
        ("x1", 2, "malformed_id"),
    ]

    version = output.dataset().version()
    assert (
        rows(
            holdings.import_dataset_csv(
                spark, empty_dir, csv_files=paths[:1], workspace=workspace
            )
        )
        == imported
    )
    assert output.dataset().version() == version
