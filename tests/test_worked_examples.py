"""Tests for reports over two small synthetic harvests, with hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from crystalyard.plans import (
    artifacts,
    chemistry,
    datasets,
    monitoring,
    properties,
    runs,
    searches,
    worklists,
)
from crystalyard.sources.workspace import Workspace
from crystalyard.streaming import monitors
from tests.compare import rows
from tests.tables import (
    HEADER,
    QUOTA_TEXT,
    START_TIME,
    at,
    chunk,
    download,
    entry,
    write_input_tables,
    run,
    search,
)

FOLDER = "/data/O-2_elements_3"


@pytest.fixture(scope="module")
def overlapping_runs(tmp_path_factory):
    """Write inputs where run 2 starts exactly when run 1 stores ID 1, and run 3 just after run 1 hits its quota."""
    first_search = search("1 2 2 3 5")
    first_download = download("1", response_id=21, received_at=at(hours=1))
    return write_input_tables(
        tmp_path_factory.mktemp("runs"),
        entries=[
            entry("1"),
            entry("2"),
            entry("3", collection_name="THEORETICAL"),
            entry("5", n_elements=None),
        ],
        ledger=["5", "5", "note", " "],
        runs=[
            run(1),
            run(2, started_at=at(hours=1)),
            run(3, started_at=at(hours=2, microseconds=1), base_folder="/data/"),
            run(4, test_mode=True, test_ids=["1", "1", "2", "x"], base_folder=""),
            run(5, test_mode=True, base_folder="b"),
        ],
        searches=[
            first_search,
            first_search,
            search(status=500),
            search("1 2", run_id=2),
            search("1 2 3", run_id=3),
        ]
        + [search("3", run_id=run_id) for run_id in (4, 99)],
        chunks=[chunk({"1": "Fe", "2": "?"}, run_id=4)],
        downloads=[
            first_download,
            first_download,
            download(
                "2",
                response_id=22,
                received_at=at(hours=2),
                status=403,
                body=f"Error: {QUOTA_TEXT}",
            ),
            download("2", response_id=23, received_at=at(hours=2), run_id=2),
            download("5", response_id=24, received_at=at(hours=2), body="cif 1\n"),
            download("3", response_id=25, received_at=at(days=29), status=None),
            download(
                "3", response_id=26, received_at=at(days=30), status=403, run_id=2
            ),
            download("1", response_id=27, received_at=at(days=30), run_id=99),
            download("01", "image", response_id=28, content=b""),
            download("1", "image", response_id=29, run_id=2),
            download("1", "xy", response_id=30, status=500),
        ],
    )


@pytest.fixture(scope="module")
def doubtful_answers(tmp_path_factory):
    """Write inputs with search hits that do not match the catalog, and misordered or incomplete property responses."""
    first_search = search("1 1 2 01 -3 4.0 -3", response_id=1)
    return write_input_tables(
        tmp_path_factory.mktemp("answers"),
        entries=[
            entry("1"),
            entry("2", "La2 O2 S", "La+3 O-2 S-2"),
            entry("3", "Ba (Ti", collection_name=None),
            entry("4", "Fe O", "Fe+2 S-2"),
            entry("5", n_elements=4, collection_code=904),
        ],
        ledger=["2"],
        runs=[
            run(1, anions=["O-2", "S-2"], element_counts=[3, 3]),
            run(2, test_mode=True),
        ],
        searches=[
            first_search,
            first_search,
            search(response_id=2),
            search("2 3 4", response_id=3),
            search("1 2", response_id=4, anion="S-2"),
        ],
        chunks=[
            chunk(
                {"2": "Cu", "1": "Fe", "3": "", "9": "?"},
                chunk_id=1,
                ids=["1", "2", "3", "4"],
            ),
            chunk(
                {},
                chunk_id=2,
                ids=["1", "2", "4", "5"],
                body=f"{HEADER}904\tK\t\n902\tZn\t\n902\tNi\t\n",
            ),
        ],
    )


def test_id_is_pending_unless_stored_strictly_before_run_start(spark, overlapping_runs):
    expected = [(1, "1"), (1, "2"), (1, "3"), (2, "1"), (2, "2"), (3, "3")]
    assert rows(worklists.run_pending_ids(spark, overlapping_runs)) == expected
    assert rows(runs.run_summary(spark, overlapping_runs)) == [
        (1, 2, 2, 1, 5, 4, 3, 1, 1, 1),
        (2, 2, 1, 0, 2, 2, 2, 1, 1, 1),
        (3, 4, 1, 0, 3, 3, 1, 1, 1, 0),
    ]


def test_run_folder_paths_are_joined_with_at_most_one_slash(spark, overlapping_runs):
    assert rows(runs.run_folders(spark, overlapping_runs)) == [
        *(
            (run_id, FOLDER, f"{FOLDER}/crystal_dataset_3_elements.csv", 3)
            for run_id in (1, 2, 3)
        ),
        (4, "O-2_elements_3", "O-2_elements_3/crystal_dataset_test_mode.csv", 1),
        (5, "b/O-2_elements_3", "b/O-2_elements_3/crystal_dataset_test_mode.csv", 1),
    ]


def test_download_at_quota_stop_timestamp_counts_as_after_stop(spark, overlapping_runs):
    assert rows(monitoring.quota_stops(spark, overlapping_runs)) == [
        (1, at(hours=2), 1, 1, 2, 1, 3)
    ]


def test_quota_usage_is_summed_over_rolling_30_day_window(spark, overlapping_runs):
    assert rows(monitoring.daily_quota_usage(spark, overlapping_runs)) == [
        (None, date(2025, 3, 31), 1, 1, 0, 1, 1),
        ("lab", date(2025, 3, 1), 4, 3, 1, 1, 3),
        ("lab", date(2025, 3, 30), 1, 0, 0, 0, 3),
        ("lab", date(2025, 3, 31), 1, 0, 0, 0, 0),
    ]


def test_failed_pattern_download_for_stored_id_is_skipped_on_resume(
    spark, overlapping_runs
):
    assert rows(monitoring.retry_queue(spark, overlapping_runs)) == [
        ("1", "xy", 1, 1, START_TIME, START_TIME, "http_error", True),
        ("3", "cif", 2, 2, at(days=29), at(days=30), "http_error", False),
    ]


def test_coverage_counts_only_searchable_entries(spark, overlapping_runs):
    groups = [(None, None), ("O-2", None), ("O-2", 3)]
    assert rows(monitoring.harvest_coverage(spark, overlapping_runs)) == [
        (*key, 2, 2, 2, 1, 0, 0) for key in groups
    ]


def test_ledger_adds_stored_structures_and_drops_malformed_lines(
    spark, overlapping_runs
):
    assert rows(artifacts.ledger_append(spark, overlapping_runs)) == [("1",), ("2",)]
    assert rows(artifacts.ledger_rebuild(spark, overlapping_runs)) == [
        ("1", "added", 0, True, True),
        ("2", "added", 0, True, True),
        ("5", "downloaded_again", 2, True, True),
        ("note", "malformed", 1, False, False),
    ]


def test_artifact_paths_reports_pattern_name_collisions_and_excludes_unknown_runs(
    spark, overlapping_runs
):
    assert rows(artifacts.artifact_paths(spark, overlapping_runs)) == [
        (f"{FOLDER}/cifs/1.cif", "cif", "1", 1, 21, 1, 1),
        (f"{FOLDER}/cifs/2.cif", "cif", "2", 2, 23, 1, 1),
        (f"{FOLDER}/cifs/5.cif", "cif", "5", 1, 24, 1, 1),
        (f"{FOLDER}/images/1_powder_pattern.jpg", "image", "1", 2, 29, 2, 2),
    ]


def test_empty_and_duplicate_payloads_are_flagged_as_suspect(spark, overlapping_runs):
    assert rows(
        artifacts.suspect_artifacts(spark, overlapping_runs).drop("sha256")
    ) == [
        ("01", "image", "empty", 0, 1),
        ("1", "cif", "shared_payload", 6, 2),
        ("5", "cif", "shared_payload", 6, 2),
    ]


def test_hourly_window_is_start_inclusive_and_deduplicates_responses(
    spark, overlapping_runs
):
    counts_df = (
        monitors.stream_outcome_counts(spark, overlapping_runs)
        .filter("kind = 'cif'")
        .drop("kind")
    )
    assert rows(counts_df)[:3] == [
        (at(hours=1), "ok", 1, 1),
        (at(hours=2), "ok", 2, 2 / 3),
        (at(hours=2), "quota_exceeded", 1, 1 / 3),
    ]


def test_preview_keeps_duplicates_and_skips_filtering_when_no_formulas_returned(
    spark, overlapping_runs, workspace
):
    expected = [(4, "1", 901, "Fe", "Fe")] * 2 + [(5, "5", None, None, None)]
    assert (
        rows(runs.preview_dataset(spark, overlapping_runs, workspace=workspace))
        == expected
    )
    archive = Workspace(spark, workspace).archive(runs.PREVIEW_ARCHIVE)
    assert (
        rows(
            archive.load("O-2_elements_3/crystal_dataset_test_mode.csv").drop(
                "dataset_path"
            )
        )
        == expected[:2]
    )


def test_search_grid_keeps_duplicate_element_counts_and_orders_by_anion_first(
    spark, doubtful_answers
):
    assert rows(searches.search_grid(spark, doubtful_answers)) == [
        (1, cell, anion, 3, f"composition : {anion} AND numberofelements : 3")
        for cell, anion in enumerate(["O-2", "O-2", "S-2", "S-2"], 1)
    ]


def test_signed_and_decimal_tokens_are_rejected(spark, doubtful_answers):
    expected = [(1, "-3", 1, "O-2", 3, 2), (1, "4.0", 1, "O-2", 3, 1)]
    assert rows(searches.rejected_id_tokens(spark, doubtful_answers)) == expected


def test_hits_are_grouped_by_exact_id_string(spark, doubtful_answers):
    expected = [
        ("01", 0, 1, 1),
        ("1", 1, 3, 2),
        ("2", 2, 3, 2),
        ("3", 0, 1, 1),
        ("4", 0, 1, 1),
    ]
    assert rows(searches.union_hits(spark, doubtful_answers)) == expected


def test_search_audit_reports_first_matching_reason_for_unconfirmed_hit(
    spark, doubtful_answers
):
    assert rows(searches.search_audit(spark, doubtful_answers)) == [
        ("O-2", 3, "01", "unknown_id", 1),
        ("O-2", 3, "3", "other_collection", 1),
        ("O-2", 3, "4", "other_count", 1),
        ("S-2", 3, "1", "anion_absent", 1),
    ]


def test_drift_skips_empty_responses_and_overlap_ignores_duplicates(
    spark, doubtful_answers
):
    expected_drift = (3, 1, "/data/O-2_S-2_elements_3_3", "O-2", 3, 2, 2, 1)
    assert rows(searches.search_drift(spark, doubtful_answers)) == [expected_drift]
    assert rows(searches.anion_overlap(spark, doubtful_answers)) == [
        ("O-2", "S-2", 5, 2, 2, 0.4)
    ]


def test_enrichment_preserves_all_hits(spark, doubtful_answers):
    enriched_df = (
        datasets.enrich(spark, doubtful_answers)
        .filter("response_id = 1")
        .drop("structured_formula")
    )
    assert rows(enriched_df) == [
        (1, 1, "1", 901),
        (1, 2, "1", 901),
        (1, 3, "2", 902),
        (1, 4, "01", None),
    ]
    grouped = datasets.enrich_hits(spark, doubtful_answers).groupBy(
        "id", "collection_code", "reduced_formula", "fate"
    )
    assert rows(grouped.count()) == [
        ("01", None, None, "no_properties", 1),
        ("1", 902, "Cu", "kept", 3),
        ("2", 901, "Fe", "in_ledger", 3),
        ("3", 903, None, "no_formula", 1),
        ("4", 909, None, "invalid_formula", 1),
    ]


def test_union_properties_excludes_rejected_responses(spark, doubtful_answers):
    union_df = properties.union_properties(spark, doubtful_answers).filter(
        "id IN ('2', '5')"
    )
    assert rows(union_df.select("id", "structured_formula")) == [
        ("2", "Fe"),
        ("2", "La2 O2 S"),
        ("5", "Ba Ti O3"),
    ]


def test_row_is_misaligned_only_if_code_matches_another_requested_id(
    spark, doubtful_answers
):
    assert rows(properties.misaligned_chunks(spark, doubtful_answers)) == [
        (1, 1, 4, 4, 3, 2, True)
    ]


def test_salvage_requires_unique_collection_code_and_keeps_first_row(
    spark, doubtful_answers
):
    assert rows(properties.salvage_rejected_chunks(spark, doubtful_answers)) == [
        (2, "1", None, None, None),
        (2, "2", 2, 902, "Zn"),
        (2, "4", None, None, None),
        (2, "5", None, None, None),
    ]


def test_element_mismatches_are_reported_and_invalid_formulas_quarantined(
    spark, doubtful_answers, workspace
):
    assert rows(chemistry.element_count_check(spark, doubtful_answers)) == [
        ("4", 2, 2, "O", "S"),
        ("5", 4, 3, "", ""),
    ]
    chemistry.invalid_formulas(spark, doubtful_answers, workspace=workspace)
    quarantine_df = (
        Workspace(spark, workspace)
        .snapshots("quarantine")
        .load("id string, reason string")
    )
    assert rows(quarantine_df) == [("3", "unbalanced")]
