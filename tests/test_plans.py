"""Regression tests for physical plan properties that matter at scale and are easy to break."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr

from crystalyard.operators import formulas, skew, worklist
from crystalyard.operators.datasets import build_dataset_entries
from crystalyard.operators.decoding import select_final_downloads
from crystalyard.operators.properties import get_latest_properties
from crystalyard.operators.search import parse_search_hits
from crystalyard.plans import datasets, monitoring, properties, worklists
from crystalyard.session import checkpoint
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.ledger import parse_ledger_entries
from crystalyard.sources.workspace import Workspace
from tests.compare import physical_plan, find_unscalable_operators


@pytest.fixture(autouse=True)
def unabridged_plans(configure, as_if_large):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


def get_table_scan(table: str, df) -> str:
    (scan,) = [
        line
        for line in physical_plan(df).split("FileScan")[1:]
        if f"{table}.parquet" in line
    ]
    return scan


def test_scalability_check_detects_unscalable_plans(spark):
    range_df = spark.range(100, numPartitions=4)
    assert find_unscalable_operators(
        range_df.selectExpr("row_number() OVER (ORDER BY -id)")
    )
    assert find_unscalable_operators(
        range_df.toDF("low").join(range_df, expr("low < id"))
    )


def test_search_predicates_are_pushed_down_to_catalog_scan(spark, awkward_dir):
    scan = get_table_scan(
        "crystal_entries",
        datasets.get_pending_entries(LandingZone(spark, awkward_dir), ["O-2"], [3, 4]),
    )
    assert "EqualTo(collection_name,EXPERIMENTAL_INORGANIC)" in scan
    assert "In(n_elements, [3,4])" in scan


@pytest.mark.parametrize(
    "job",
    [
        worklists.run_pending_ids,
        worklists.pattern_requests,
        monitoring.harvest_coverage,
    ],
)
def test_metadata_jobs_prune_payload_columns(spark, awkward_dir, job):
    read_schema = re.search(
        "ReadSchema: struct<(.*)>",
        get_table_scan("artifact_responses", job(spark, awkward_dir)),
    )[1]
    assert (
        "status" in read_schema
        and "body" not in read_schema
        and "content" not in read_schema
    )


def test_formula_is_parsed_once_even_when_filtered(spark, awkward_dir):
    landing_zone = LandingZone(spark, awkward_dir)
    reduced_df = formulas.with_reduced_formula(
        landing_zone.catalog, landing_zone.elements
    )
    unfiltered_plan, filtered_plan = map(
        physical_plan, (reduced_df, formulas.drop_invalid_formulas(reduced_df))
    )
    assert (
        unfiltered_plan.count("ArrowEvalPython")
        == filtered_plan.count("ArrowEvalPython")
        == 1
    )
    assert (
        unfiltered_plan.count("find_in_set") == filtered_plan.count("find_in_set") == 1
    )


def test_ids_are_attached_without_a_join(spark, awkward_dir):
    plan = physical_plan(properties.attach_ids(spark, awkward_dir))
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_payloads_are_shuffled_once_even_if_worklist_cannot_be_broadcast(
    spark, awkward_dir
):
    pending_ids = skew.counted(worklists.pending_ids(spark, awkward_dir))
    downloads_df = select_final_downloads(
        LandingZone(spark, awkward_dir).downloads, pending_ids
    )
    assert physical_plan(downloads_df).count("Exchange") == 1


def test_harvest_decodes_hits_once_and_shuffles_rows_only_for_parsing(
    spark, awkward_dir
):
    landing_zone = LandingZone(spark, awkward_dir)
    found_ids_df = worklist.aggregate_found_ids(
        parse_search_hits(landing_zone.searches),
        parse_ledger_entries(landing_zone.ledger_lines),
    )
    assert physical_plan(found_ids_df).count("Exchange") == 2
    plan = physical_plan(
        build_dataset_entries(
            checkpoint(found_ids_df),
            get_latest_properties(landing_zone.chunks),
            landing_zone.elements,
        )
    )
    assert "search_responses" not in plan and plan.count("Exchange") == 4


def test_repeat_rows_does_not_shuffle_small_counts(spark):
    counts_df = checkpoint(spark.range(1, 9).toDF("n"))
    (shuffle_subplan,) = physical_plan(
        skew.repeat_rows(counts_df, "n", piece=500)
    ).split("Exchange")[1:]
    assert "> 500" in shuffle_subplan and "<= 500" not in shuffle_subplan


def test_small_batch_lookup_does_not_shuffle_ledger(spark, awkward_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200"})
    batch_df = checkpoint(spark.range(3).selectExpr("string(id) AS id"))
    ledger = Workspace(spark).ledger(LandingZone(spark, awkward_dir).ledger_lines)
    above_join, below_join = physical_plan(ledger.unrecorded(batch_df)).split(
        "LeftSemi"
    )
    assert (
        "FileScan text" not in above_join
        and "FileScan text" in below_join
        and "hashpartitioning" not in below_join
    )
