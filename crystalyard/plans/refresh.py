"""Jobs that update a saved dataset incrementally instead of overwriting it with only the new rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crystalyard.operators import datasets
from crystalyard.operators.datasets import DATASET_COLUMNS
from crystalyard.operators.formulas import drop_invalid_formulas
from crystalyard.operators.sittings import (
    build_monthly_results,
    compute_monthly_fingerprints,
)
from crystalyard.operators.skew import lookup, newest, repeat_rows
from crystalyard.plans.datasets import (
    DEFAULT_ANIONS,
    DEFAULT_ELEMENT_COUNTS,
    get_reduced_pending_entries,
)
from crystalyard.session import checkpoint, checkpoint_to_parquet
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.ledger import get_ledger_ids
from crystalyard.sources.sittings import MonthlyHarvestStore
from crystalyard.sources.workspace import Workspace


def refresh_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    anions: Sequence[str] = DEFAULT_ANIONS,
    element_counts: Sequence[int] = DEFAULT_ELEMENT_COUNTS,
    workspace: str | None = None,
) -> DataFrame:
    """Merge matching entries that are not in the ledger into the workspace's accumulated dataset.

    Returns the full dataset, with ``origin`` set to ``added`` for rows from this refresh and ``kept`` for the rest.
    Only the parts of the saved table that contain changed rows are rewritten.
    """
    dataset = Workspace(spark, workspace).dataset()
    pending, entries_df = get_reduced_pending_entries(
        LandingZone(spark, data_dir), anions, element_counts, workspace
    )
    dataset.merge(entries_df, source="catalog")
    added_df = pending.hinted(entries_df.selectExpr("id", "'added' AS origin"))
    return lookup(dataset.rows(), added_df, ["id"]).fillna({"origin": "kept"})


def property_backfill(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Backfill missing or invalid properties of downloaded IDs from the catalog.

    Later runs never retry these IDs, because the ledger only tracks CIFs. Rows with a valid formula are
    inserted into the saved dataset unless their ID already exists. The result also includes the skipped rows.
    """
    landing = LandingZone(spark, data_dir)
    backfill_df = checkpoint(
        datasets.build_backfill_rows(
            landing.recorded, landing.chunks, landing.catalog, landing.elements
        )
    )
    valid_df = drop_invalid_formulas(backfill_df).selectExpr(
        *DATASET_COLUMNS, "1 AS n_hits"
    )
    Workspace(spark, workspace).dataset().add_missing(valid_df, source="backfill")
    return backfill_df


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    last_month: date | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Harvest incrementally by month, carrying the ledger and the dataset forward.

    Each month writes its rows, then its ledger entries, then a fingerprint of its input responses, so the
    job is safe to interrupt at any point. Late-arriving responses invalidate a completed month's fingerprint,
    so that month and all later ones are reprocessed. Months after ``last_month`` are excluded.

    The job stores no artifacts, so it maintains its own ledger and does not modify the artifact store's.
    """
    landing = LandingZone(spark, data_dir)
    store = MonthlyHarvestStore(Workspace(spark, workspace).within("months"))
    responses = (landing.searches, landing.chunks, landing.downloads)
    last_month = last_month or date.max
    if pending_months := store.due(
        compute_monthly_fingerprints(*responses), last_month
    ):
        results_df = build_monthly_results(*responses, landing.elements).filter(
            col("harvest_month").isin(*pending_months)
        )
        results_df = checkpoint_to_parquet(
            results_df.hint("rebalance", "harvest_month"),
            partition_by=["harvest_month"],
        )
        for month, fingerprint in pending_months.items():
            ledger_ids_df = get_ledger_ids(
                landing.ledger_lines.union(store.ledger_lines(before=month))
            )
            pending_df = checkpoint(
                results_df.filter(col("harvest_month") == month).join(
                    ledger_ids_df, "id", "left_anti"
                )
            )
            store.save(
                month,
                fingerprint,
                drop_invalid_formulas(pending_df),
                pending_df.filter("has_cif"),
            )
    latest_df = newest(store.rows(through=last_month), ["id"], ["harvest_month"])
    return repeat_rows(checkpoint(latest_df), "n_hits")
