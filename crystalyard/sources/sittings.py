"""Persistent state for a harvest that runs in monthly increments."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame

from crystalyard.operators.datasets import DATASET_SCHEMA
from crystalyard.sources import files
from crystalyard.sources.versions import Versions
from crystalyard.sources.workspace import Workspace

_ROW_SCHEMA = f"{DATASET_SCHEMA}, harvest_month date, n_hits bigint"
_FINGERPRINT_PREFIX = "_STAMP_"


class MonthlyHarvestStore:
    """Stores each month's dataset rows and ledger lines separately so that any month can be reprocessed.

    A month's fingerprint hashes its own responses together with the previous month's fingerprint, so a change
    also invalidates all later months. Months whose responses are no longer in the input are left unchanged.
    """

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.workspace = workspace
        months = map(date.fromisoformat, files.names_in(self.spark, workspace.folder))
        self._finished = {
            month: Workspace(self.spark, version_dir)
            for month in months
            for version_dir in self._versions(month).current()
        }

    def due(
        self, response_fingerprints: Mapping[date, str], last_month: date
    ) -> dict[date, str]:
        """Return the missing or stale months in chronological order, mapped to their new fingerprints."""
        pending_months, fingerprint = {}, ""
        for month in sorted(
            month
            for month in {*response_fingerprints, *self._finished}
            if month <= last_month
        ):
            saved_fingerprint = self._saved_stamp(month)
            input_fingerprint = response_fingerprints.get(month)
            fingerprint = (
                sha256(f"{fingerprint} {input_fingerprint}".encode()).hexdigest()
                if input_fingerprint
                else saved_fingerprint
            )
            if fingerprint != saved_fingerprint:
                pending_months[month] = fingerprint
        return pending_months

    def save(
        self, month: date, fingerprint: str, dataset_df: DataFrame, ledger_df: DataFrame
    ) -> None:
        """Overwrite the month's output. The previous version stays visible until the new one is committed."""
        with self._versions(month).create() as version_dir:
            month_workspace = Workspace(self.spark, version_dir)
            month_workspace.snapshots("rows").save(dataset_df)
            month_workspace.ledger().append(ledger_df)
            files.touch(
                self.spark, month_workspace.path(_FINGERPRINT_PREFIX + fingerprint)
            )
        self._finished[month] = month_workspace

    def ledger_lines(self, before: date) -> DataFrame:
        """Return the ledger lines added by months earlier than ``before``."""
        monthly_dfs = (
            month_workspace.ledger().lines()
            for month, month_workspace in self._finished.items()
            if month < before
        )
        return reduce(
            DataFrame.union,
            monthly_dfs,
            files.empty_dataframe(self.spark, "line string"),
        )

    def rows(self, through: date) -> DataFrame:
        """Return the rows of all months up to and including ``through``, with repeat counts in ``n_hits``."""
        month_workspaces = (
            month_workspace
            for month, month_workspace in self._finished.items()
            if month <= through
        )
        monthly_dfs = (
            month_workspace.snapshots("rows").load(_ROW_SCHEMA)
            for month_workspace in month_workspaces
        )
        return reduce(
            DataFrame.union, monthly_dfs, files.empty_dataframe(self.spark, _ROW_SCHEMA)
        )

    def _saved_stamp(self, month: date) -> str | None:
        if month not in self._finished:
            return None
        (marker_name,) = files.names_in(
            self.spark, self._finished[month].folder, prefix=_FINGERPRINT_PREFIX
        )
        return marker_name.removeprefix(_FINGERPRINT_PREFIX)

    def _versions(self, month: date) -> Versions:
        return Versions(self.spark, self.workspace.path(month.isoformat()))
