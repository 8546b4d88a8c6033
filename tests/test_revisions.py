"""Tests for dataset revisions, diffs between versions, and incremental releases."""

from __future__ import annotations

import json
import random
from itertools import combinations

from pyspark.sql.functions import col, lit

from crystalyard.plans.revisions import release_dataset, revise_dataset
from crystalyard.sources import files, saved_dataset
from crystalyard.sources.workspace import Workspace
from tests.compare import rows, find_unscalable_operators
from tests.stops import crash_after
from tests.tables import entry, write_input_tables
from tests.test_saved_dataset import get_collection_codes, entries


def withdraw_entries(dataset, *ids: str) -> None:
    dataset.revise(
        dataset.entries().filter(col("id").isin(*ids)).withColumn("n_hits", lit(0))
    )


def test_revise_applies_valid_catalog_corrections_and_is_idempotent(
    spark, inbox, workspace
):
    catalog = [
        entry("1", "Fe"),
        entry("2", "Fe4 O6"),
        entry("3", "Fe", collection_code=5),
        entry("4", "Fe (", collection_code=5),
        entry("5", None, collection_code=None),
    ]
    input_dir = write_input_tables(inbox, entries=catalog)
    output = Workspace(spark, workspace)
    harvested_df = entries(
        spark, {str(key): 900 + key for key in range(1, 7)}
    ).withColumn("cell_volume", lit(80.5))
    output.dataset().merge(harvested_df, "test")

    assert rows(revise_dataset(spark, input_dir, workspace=workspace)) == [
        ("2", "revised", 902, 902, "Fe", "Fe4 O6", "Fe", "Fe2O3", 2, 2),
        ("3", "revised", 903, 5, "Fe", "Fe", "Fe", "Fe", 2, 2),
    ]
    report_df = output.snapshots("reports/unrevised_entries").load(
        "id string, finding string"
    )
    assert rows(report_df) == [("4", "invalid_formula"), ("6", "unlisted")]
    assert (
        rows(output.dataset().entries().select("other_properties"))
        == [('{"cell_volume":80.5}',)] * 6
    )

    version = output.dataset().version()
    assert (
        rows(revise_dataset(spark, input_dir, workspace=workspace)) == []
        and output.dataset().version() == version
    )
    withdrawn_df = revise_dataset(
        spark, input_dir, workspace=workspace, withdraw_unlisted=True
    )
    assert rows(withdrawn_df) == [
        ("6", "withdrawn", 906, None, "Fe", None, "Fe", None, 2, None)
    ]
    assert get_collection_codes(output.dataset()) == [
        ("1", 901),
        ("2", 902),
        ("3", 5),
        ("4", 904),
        ("5", 905),
    ]


def test_merge_preserves_omitted_properties_and_applies_explicit_nulls(
    spark, workspace
):
    dataset = Workspace(spark, workspace).dataset()

    def merge_and_read(*exprs: str) -> tuple:
        dataset.merge(
            spark.range(1).selectExpr("'1' AS id", "1 AS n_hits", *exprs), "test"
        )
        (row,) = dataset.entries().collect()
        return (
            row.collection_code,
            row.reduced_formula,
            json.loads(row.other_properties),
        )

    formula_exprs = "'Fe2' AS structured_formula", "'Fe' AS reduced_formula"
    volume_only = {"volume": 80.5}
    all_props = {"volume": 80.5, "group": 'P "1"'}
    assert merge_and_read(
        "7L AS collection_code", *formula_exprs, "80.5D AS volume"
    ) == (7, "Fe", volume_only)
    assert merge_and_read(
        """'P "1"' AS group""", "string(NULL) AS reduced_formula"
    ) == (7, "Fe", all_props)
    version = dataset.version()
    assert (
        merge_and_read("80.5D AS volume")
        == merge_and_read(*formula_exprs)
        == (7, "Fe", all_props)
    )
    assert dataset.version() == version
    assert merge_and_read(
        "bigint(NULL) AS collection_code", "string(NULL) AS group"
    ) == (None, "Fe", volume_only)


def test_changes_between_any_versions_match_reference_dicts_across_rebucketing(
    spark, workspace, as_if_large, monkeypatch
):
    monkeypatch.setattr(saved_dataset, "IDS_PER_BUCKET", 4)
    rng = random.Random(2)
    dataset = Workspace(spark, workspace).dataset()
    states = [(None, {})]
    for size in (12, 40):
        batch = {
            str(key): rng.choice([None, 1, 2]) for key in rng.sample(range(50), size)
        }
        dataset.merge(entries(spark, batch), f"batch of {size}")
        states.append((dataset.version(), states[-1][1] | batch))
    withdrawn_ids = sorted(states[-1][1])[::3]
    withdraw_entries(dataset, *withdrawn_ids)
    states.append(
        (
            dataset.version(),
            {
                key: code
                for key, code in states[-1][1].items()
                if key not in withdrawn_ids
            },
        )
    )

    assert len(dataset.entries().inputFiles()) > saved_dataset.MIN_BUCKETS
    for (from_version, old), (to_version, new) in combinations(states, 2):
        expected = [
            (
                key,
                "added" if key not in old else "revised" if key in new else "withdrawn",
                old.get(key),
                new.get(key),
            )
            for key in sorted({key for key, _ in old.items() ^ new.items()})
        ]
        code_exprs = "old.collection_code AS old_code", "new.collection_code"
        assert (
            rows(
                dataset.changes(from_version, to_version).selectExpr(
                    "id", "change", *code_exprs
                )
            )
            == expected
        )


def test_changes_reads_only_the_modified_bucket(spark, workspace):
    dataset = Workspace(spark, workspace).dataset()
    dataset.merge(entries(spark, {str(key): 1 for key in range(100)}), "test")
    base_version = dataset.version()
    dataset.merge(entries(spark, {"7": 2}), "test")
    changes_df = dataset.changes(base_version, dataset.version())
    assert (
        rows(changes_df.select("id", "change")) == [("7", "revised")]
        and len(changes_df.inputFiles()) == 2
    )
    assert not any(
        find_unscalable_operators(dataset.changes(since, base_version))
        for since in (None, base_version)
    )


def test_changes_are_released_exactly_once_after_crash_and_replica_catches_up(
    spark, workspace
):
    dataset = Workspace(spark, workspace).dataset()
    releases = Workspace(spark, workspace).releases()

    def publish_release() -> list[tuple]:
        return rows(
            release_dataset(spark, workspace).select("id", "change", "collection_code")
        )

    assert publish_release() == []
    dataset.merge(entries(spark, {"1": 1, "2": 2, "3": 3}), "test")
    assert publish_release() == [
        ("1", "added", 1),
        ("2", "added", 2),
        ("3", "added", 3),
    ]
    replica = dataset.entries()

    dataset.merge(entries(spark, {"2": 20, "4": 4}), "test")
    with crash_after(files, "write_bytes"):
        publish_release()
    withdraw_entries(dataset, "1")
    assert publish_release() == [
        ("1", "withdrawn", None),
        ("2", "revised", 20),
        ("4", "added", 4),
    ]
    withdraw_entries(dataset, "4")
    assert publish_release() == [("4", "withdrawn", None)] and publish_release() == []
    assert (
        rows(releases.catch_up(replica, 1))
        == rows(releases.catch_up(replica.limit(0), 0))
        == rows(dataset.entries())
    )
