"""Jobs that correct the accumulated dataset and publish its changes to downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from crystalyard.operators.revisions import find_catalog_mismatches, flatten_changes
from crystalyard.session import checkpoint
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace


def revise_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str,
    withdraw_unlisted: bool = False,
) -> DataFrame:
    """Apply catalog corrections to the workspace's accumulated dataset and return the changes.

    Harvests and refreshes skip IDs that are already in the ledger, so they miss later corrections to a formula
    or code. Additional properties and hit counts are preserved. An entry is left unchanged if its catalog formula
    is invalid or, unless ``withdraw_unlisted`` is set, if it is missing from the catalog. These entries are listed
    in the ``unrevised_entries`` report. Changes are committed atomically, and the job is idempotent.
    """
    landing = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    dataset = output.dataset()
    previous_version = dataset.version()
    mismatches_df = checkpoint(
        find_catalog_mismatches(dataset.entries(), landing.catalog, landing.elements)
    )
    should_revise = col("finding").isin(
        "corrected", *(["unlisted"] if withdraw_unlisted else [])
    )
    output.report(
        "unrevised_entries",
        mismatches_df.filter(~should_revise).select(
            "id", "finding", "structured_formula"
        ),
    )
    column_updates = {
        "n_hits": expr("IF(finding = 'unlisted', 0, n_hits)"),
        "source": lit("revision"),
    }
    dataset.revise(mismatches_df.filter(should_revise).withColumns(column_updates))
    return flatten_changes(dataset.changes(previous_version, dataset.version()))


def release_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the accumulated dataset's changes since its last release and return the new release.

    Here ``data_dir`` is the workspace. A release has one row per ``added``, ``revised`` or ``withdrawn`` ID,
    with its new entry, so applying the releases in order rebuilds the dataset. The cost is proportional to
    the changed buckets. If there has been no merge since the last release, no rows are written or returned.
    """
    output = Workspace(spark, data_dir)
    return output.releases().publish(output.dataset())
