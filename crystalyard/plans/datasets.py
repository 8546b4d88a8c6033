"""Jobs that build one dataset and save it as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.formulas import invalid_formula_reason
from crystalyard.functions.paths import PREVIEW_FILE, search_dataset_path
from crystalyard.functions.tsv import (
    CELL_VOLUME,
    COLLECTION_CODE,
    DENSITY,
    PLAIN_PARSER,
    QUOTE_AWARE_PARSER,
    REMARK,
    SPACE_GROUP,
    STANDARD_PROPERTIES,
    STRUCTURED_FORMULA,
    Property,
    TsvParser,
)
from crystalyard.operators import datasets, worklist
from crystalyard.operators.datasets import DATASET_COLUMNS, DATASET_SCHEMA
from crystalyard.operators.decoding import DecodedChunks, DecodedSearches
from crystalyard.operators.formulas import (
    drop_invalid_formulas,
    apply_per_distinct_formula,
    with_reduced_formula,
)
from crystalyard.operators.properties import (
    get_latest_properties,
    add_missing_properties,
    select_properties,
)
from crystalyard.operators.search import find_matching_entries, parse_search_hits
from crystalyard.operators.skew import (
    MeasuredCheckpoint,
    counted,
    explode_by_count,
    repeat_rows,
)
from crystalyard.session import checkpoint, run_concurrently
from crystalyard.sources.dataset_csv import (
    build_dataset_layout,
    promote_staged_datasets,
    write_dataset_csv,
)
from crystalyard.sources.files import empty_dataframe
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.ledger import parse_ledger_entries
from crystalyard.sources.workspace import Workspace

DEFAULT_ANIONS = ("O-2", "S-2")
DEFAULT_ELEMENT_COUNTS = (3, 4)
CELL_PROPERTIES = (COLLECTION_CODE, SPACE_GROUP, CELL_VOLUME, DENSITY)
PROPERTIES_WITH_REMARK = (COLLECTION_CODE, REMARK, STRUCTURED_FORMULA)

HARVEST_FILE = "crystal_dataset.csv"
CUSTOM_FILE = "crystal_dataset_custom.csv"
CATALOG_FILE = "crystal_catalog.csv"
FREE_TEXT_FILE = "crystal_dataset_free_text.csv"


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    anions: Sequence[str] = DEFAULT_ANIONS,
    element_counts: Sequence[int] = DEFAULT_ELEMENT_COUNTS,
    base_folder: str | None = None,
) -> DataFrame:
    """Build a dataset of the matching catalog entries that have not been downloaded yet.

    The dataset overwrites any previous one in the run's folder under ``base_folder``. If other jobs
    maintain a ledger in that base folder, it takes precedence over the landing zone's ledger. If no ID
    is pending, existing output is preserved and the result is empty.
    """
    landing = LandingZone(spark, data_dir)
    path = Workspace(spark, base_folder).path(
        search_dataset_path(anions, element_counts)
    )
    pending, entries = get_reduced_pending_entries(
        landing, anions, element_counts, base_folder
    )
    if not pending.n_rows:
        return _handle_no_pending(spark, path, STANDARD_PROPERTIES)
    return write_dataset_csv(explode_by_count(entries, "n_hits"), path)


def get_pending_entries(
    landing: LandingZone,
    anions: Sequence[str],
    element_counts: Sequence[int],
    workspace: str | None = None,
) -> DataFrame:
    """Return matching catalog entries not in the ledger, with the number of searches they match as ``n_hits``."""
    hits = find_matching_entries(landing.catalog, anions, element_counts).select(
        *DATASET_COLUMNS[:-1], "n_hits"
    )
    return hits.join(landing.current_ledger(workspace), "id", "left_anti")


def get_reduced_pending_entries(
    landing: LandingZone,
    anions: Sequence[str],
    element_counts: Sequence[int],
    workspace: str | None = None,
) -> tuple[MeasuredCheckpoint, DataFrame]:
    """Return all pending entries and the subset with a ``reduced_formula``, scanning the catalog once."""
    pending, elements = run_concurrently(
        landing.spark,
        lambda: counted(
            get_pending_entries(landing, anions, element_counts, workspace),
            weighed=["id"],
        ),
        lambda: landing.elements,
    )
    return pending, drop_invalid_formulas(
        apply_per_distinct_formula(with_reduced_formula, pending.rows, elements)
    )


def build_dataset_from_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    scanner: TsvParser = PLAIN_PARSER,
    workspace: str | None = None,
) -> DataFrame:
    """Build the dataset from all responses in the landing zone, treating them as a single normal run.

    Failed searches and rejected property responses are listed in the ``unused_responses`` report.
    If no ID is pending, existing output is preserved and the result is empty.
    """
    landing = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)

    def decode_searches() -> tuple[DecodedSearches, MeasuredCheckpoint]:
        searches = DecodedSearches.decode(landing.searches)
        return searches, checkpoint_found_ids(
            searches.hits(), landing.current_ledger_lines(workspace)
        )

    (searches, found_ids), chunks, elements = run_concurrently(
        spark,
        decode_searches,
        lambda: DecodedChunks.decode(landing.chunks, scanner=scanner),
        lambda: landing.elements,
    )

    def save_dataset() -> DataFrame:
        entries = checkpoint(
            datasets.build_dataset_entries(found_ids.rows, chunks.delivered(), elements)
        )
        return save_harvested_dataset(found_ids, entries, output.path(HARVEST_FILE))

    unused_responses = searches.unused().union(chunks.unused())
    return run_concurrently(
        spark, save_dataset, lambda: output.report("unused_responses", unused_responses)
    )[0]


def checkpoint_found_ids(
    hits: DataFrame, ledger_lines: DataFrame
) -> MeasuredCheckpoint:
    """Checkpoint a run's found IDs before the ledger changes, and collect the ``n_pending`` metric."""
    found_ids = worklist.aggregate_found_ids(hits, parse_ledger_entries(ledger_lines))
    return counted(found_ids, weighed=["id"], n_pending=count_if("pending"))


def save_harvested_dataset(
    found_ids: MeasuredCheckpoint,
    entries: DataFrame,
    path: str,
    wanted: Sequence[Property] = STANDARD_PROPERTIES,
) -> DataFrame:
    """Write the checkpointed dataset entries to CSV and read them back. Skip the write if no ID is pending."""
    if not found_ids.metrics["n_pending"]:
        return _handle_no_pending(entries.sparkSession, path, wanted)
    layout = build_dataset_layout(wanted)
    return write_dataset_csv(
        add_missing_properties(repeat_rows(entries, "n_hits"), layout), path, layout
    )


def save_free_text_dataset(
    chunks: DataFrame,
    elements: PeriodicTable,
    output: Workspace,
    wanted: Sequence[Property] = PROPERTIES_WITH_REMARK,
) -> DataFrame:
    """Build a dataset from property responses only, allowing tabs and line breaks in quoted fields.

    Returns the dataset as read back from CSV, with one row per ID that has a response and a valid formula. ``wanted``
    must include the formula. Excluded records are listed in the ``unused_responses`` and ``invalid_formulas`` reports.
    """
    decoded = DecodedChunks.decode(chunks, wanted, QUOTE_AWARE_PARSER)
    df = checkpoint(
        apply_per_distinct_formula(with_reduced_formula, decoded.newest, elements)
    )
    reason = invalid_formula_reason(STRUCTURED_FORMULA.column, elements).alias("reason")
    invalid_df = df.filter("reduced_formula IS NULL").select(
        "id", STRUCTURED_FORMULA.column, reason
    )
    return run_concurrently(
        output.spark,
        lambda: write_dataset_csv(
            drop_invalid_formulas(df),
            output.path(FREE_TEXT_FILE),
            build_dataset_layout(wanted),
        ),
        lambda: output.report("unused_responses", decoded.unused()),
        lambda: output.report("invalid_formulas", invalid_df),
    )[0]


def custom_property_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted: Sequence[Property] = CELL_PROPERTIES,
    scanner: TsvParser = PLAIN_PARSER,
    workspace: str | None = None,
) -> DataFrame:
    """Build a dataset with one row per pending ID and the properties listed in ``wanted``.

    Properties missing from the responses are null. Rows are dropped only if the formula is among the
    properties and is invalid.
    """
    landing = LandingZone(spark, data_dir)
    pending = worklist.pending_ids(
        parse_search_hits(landing.searches), landing.current_ledger(workspace)
    )
    df = pending.join(
        get_latest_properties(landing.chunks, wanted, scanner=scanner), "id", "left"
    )
    if "structured_formula" in df.columns:
        df = drop_invalid_formulas(with_reduced_formula(df, landing.elements))
    layout = build_dataset_layout(wanted)
    return write_dataset_csv(
        add_missing_properties(df, layout),
        Workspace(spark, workspace).path(CUSTOM_FILE),
        layout,
    )


def preview_ledger_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] = (),
    workspace: str | None = None,
) -> DataFrame:
    """Enrich the given IDs, or a small sample of the ledger, with catalog properties in test mode.

    The preview is saved separately from regular datasets. If there are no IDs, nothing is written. For a
    test run that uses landed responses and includes powder patterns, see ``trial_harvest``.
    """
    landing = LandingZone(spark, data_dir)
    ids = list(ids) or [
        row.id
        for row in worklist.sample_ledger_ids(
            landing.current_ledger(workspace)
        ).collect()
    ]
    if not ids:
        return empty_dataframe(spark, DATASET_SCHEMA)
    ids_df = spark.range(1, numPartitions=1).select(explode(lit(ids)).alias("id"))
    properties = counted(select_properties(landing.catalog.filter(col("id").isin(ids))))
    df = datasets.build_preview_dataset(
        ids_df, properties.rows, landing.elements, any_arrived=properties.n_rows > 0
    )
    return write_dataset_csv(df, Workspace(spark, workspace).path(PREVIEW_FILE))


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join search hits to catalog properties on ID. IDs missing from the catalog get nulls."""
    landing = LandingZone(spark, data_dir)
    hits = parse_search_hits(landing.searches).select("response_id", "pos", "id")
    return datasets.join_properties(hits, select_properties(landing.catalog))


def enrich_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search hit to its properties and label why it is included in or excluded from the dataset."""
    landing = LandingZone(spark, data_dir)
    hits = parse_search_hits(landing.searches).select("response_id", "pos", "id")
    classified = datasets.classify_hits(
        hits, landing.ledger, get_latest_properties(landing.chunks), landing.elements
    )
    return classified.select("response_id", "pos", *DATASET_COLUMNS, "fate")


def dataset_csv(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Export the whole catalog with reduced formulas as CSV, and return it as read back."""
    return write_dataset_csv(
        LandingZone(spark, data_dir).reduced_catalog,
        Workspace(spark, workspace).path(CATALOG_FILE),
    )


def _handle_no_pending(
    spark: SparkSession, path: str, wanted: Sequence[Property]
) -> DataFrame:
    """Return an empty dataset, preserving existing output and promoting any that an interrupted run left staged."""
    promote_staged_datasets(spark, path)
    return add_missing_properties(
        empty_dataframe(spark, "id string"), build_dataset_layout(wanted)
    )
