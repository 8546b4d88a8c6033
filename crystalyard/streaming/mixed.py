"""A harvest that runs in three phases: batch, streaming and catalog refresh."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, regexp_extract

from crystalyard.functions.outcomes import is_structure_download, is_http_ok
from crystalyard.operators import artifacts
from crystalyard.operators.decoding import (
    DecodedDownloads,
    classify_downloads,
    unused_responses,
)
from crystalyard.operators.formulas import drop_invalid_formulas
from crystalyard.plans.datasets import (
    DEFAULT_ANIONS,
    DEFAULT_ELEMENT_COUNTS,
    HARVEST_FILE,
    get_reduced_pending_entries,
)
from crystalyard.plans.harvests import Command, HarvestRunner
from crystalyard.sources import files
from crystalyard.sources.key_index import IndexLookup
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace
from crystalyard.streaming.harvest import stream_pending_entries
from crystalyard.streaming.runner import Pace, run_stream

BATCH_UNTIL = datetime(2025, 4, 1, tzinfo=timezone.utc)

_PHASE_PREFIX = "sitting "
_WORK_LIST_SCHEMA = "id string, n_hits bigint"
_PROBLEM_SCHEMA = "kind string, response_id bigint, run_id bigint, problem string"


class _HarvestPhase:
    """One phase of the harvest, with a private workspace (``own``) for its work list, reports and checkpoints."""

    def __init__(self, shared: Workspace, phase_number: int):
        self.shared = shared
        self.own = shared.within(f"sittings/{phase_number}")
        self.source = f"{_PHASE_PREFIX}{phase_number}"
        self.work_list = self.own.snapshots("work_list")

    def hold(self, run_phase: Callable[[_HarvestPhase], None]) -> None:
        """Run the phase unless an earlier attempt has already completed it."""
        if not files.exists(
            self.own.spark, success_marker := self.own.path("_FINISHED")
        ):
            run_phase(self)
            files.touch(self.own.spark, success_marker)


def run_mixed_mode_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_until: datetime = BATCH_UNTIL,
    anions: Sequence[str] = DEFAULT_ANIONS,
    element_counts: Sequence[int] = DEFAULT_ELEMENT_COUNTS,
    batch_bytes: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Run a harvest in three phases that share the workspace's ledger, CIF store and cumulative dataset.

    Phase 1 is a batch run over the responses received before ``batch_until``. Phase 2 streams all responses,
    ``batch_bytes`` at a time. Phase 3 adds the catalog entries for ``anions`` and ``element_counts``, and stores
    no CIFs. Each phase starts from the persisted state, processes the IDs missing from the ledger at its start,
    and upserts its rows over those of earlier phases. An interrupted job resumes in the phase where it stopped.

    Returns one row per ID that was pending in any phase, with the number of such phases in ``n_sittings`` and
    the phases that supplied its CIF and its dataset rows, as read back from storage at the end.
    """
    landed = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    ledger = output.ledger(landed.ledger_lines)
    phases = [_HarvestPhase(output, phase_number) for phase_number in (1, 2, 3)]
    phases[0].hold(
        partial(
            _run_batch_phase, LandingZone(spark, data_dir, received_before=batch_until)
        )
    )
    phases[1].hold(partial(_run_streaming_phase, landed, Pace(max_bytes=batch_bytes)))
    phases[2].hold(partial(_run_catalog_refresh_phase, landed, anions, element_counts))

    work_lists_df = reduce(
        DataFrame.union, (phase.work_list.load(_WORK_LIST_SCHEMA) for phase in phases)
    )
    pending_df = work_lists_df.groupBy("id").agg(
        count("*").cast("int").alias("n_sittings")
    )
    cifs_df = (
        output.artifacts()
        .manifest(["cif"])
        .select("id", _extract_phase_number("cif_sitting"), "sha256")
    )
    entries_df = output.dataset().entries()
    dataset_df = entries_df.select(
        "id",
        _extract_phase_number("dataset_sitting"),
        "collection_code",
        "reduced_formula",
    )
    return ledger.mark(pending_df.join(cifs_df, "id", "left"), "in_ledger").join(
        dataset_df, "id", "left"
    )


def _run_batch_phase(landed: LandingZone, sitting: _HarvestPhase) -> None:
    config = Command(kinds=["cif"], needs_formula=True)
    runner = HarvestRunner(landed, sitting.shared, [config], source=sitting.source)
    search_results = runner.find(config)
    # Keep the first attempt's work list, since an interrupted attempt may already have added IDs to the ledger.
    if not sitting.work_list.exists():
        sitting.work_list.save(search_results.rows.filter("pending"))
    runner.run(config, search_results, sitting.own, sitting.own.path(HARVEST_FILE))


def _run_streaming_phase(
    landed: LandingZone, pace: Pace, sitting: _HarvestPhase
) -> None:
    """Run the streaming phase. A later response can retract a row, so rows are merged after the streams catch up."""
    shared = sitting.shared
    store = sitting.shared.artifacts()
    entries_table = stream_pending_entries(
        "entries", landed, sitting.own, shared.ledger().lines(), pace
    )
    pending_df = sitting.work_list.save(entries_table.load().select("id", "n_hits"))
    shared.dataset().merge(drop_invalid_formulas(entries_table.load()), sitting.source)
    report_table = sitting.own.keyed_table(
        "reports/unused_responses", _PROBLEM_SCHEMA, ["kind", "response_id"]
    )

    def write_downloads(batch_df: DataFrame, batch_id: int) -> None:
        """Hash the CIFs and detect failures in one pass, then read only the payloads to store in a second pass."""
        batch_lookup = IndexLookup(
            artifacts.hash_payloads(classify_downloads(batch_df)), ["id"]
        )
        latest_df = artifacts.get_latest_artifacts(
            batch_lookup.rows.filter("NOT failed").drop("run_id", "outcome", "failed"),
            ["id"],
        )
        pending_cifs_df = latest_df.join(
            entries_table.load(near=batch_lookup), "id", "left_semi"
        )
        downloads_df = artifacts.get_successful_downloads(
            batch_df.filter("kind = 'cif'")
        )
        store.upsert(
            pending_cifs_df.withColumn("source", lit(sitting.source)), downloads_df
        )
        report_table.upsert(DecodedDownloads(batch_lookup.rows).unused().distinct())

    streams = [
        landed.stream(f"{name}_responses", pace.max_bytes)
        for name in ("search", "property", "artifact")
    ]
    attempts_df = artifacts.with_row_location(streams[-1]).filter(
        is_structure_download() | ~is_http_ok()
    )
    run_stream("downloads", attempts_df, write_downloads, sitting.own, pace)
    unused_df = unused_responses(*streams[:-1])
    run_stream(
        "unused_answers",
        unused_df,
        lambda batch_df, batch_id: report_table.upsert(batch_df.distinct()),
        sitting.own,
        pace,
    )
    shared.ledger().record(store.structure_ids(among=pending_df))


def _run_catalog_refresh_phase(
    landed: LandingZone,
    anions: Sequence[str],
    element_counts: Sequence[int],
    sitting: _HarvestPhase,
) -> None:
    pending, entries_df = get_reduced_pending_entries(
        landed, anions, element_counts, sitting.shared.folder
    )
    sitting.work_list.save(pending.rows.select("id", "n_hits"))
    sitting.shared.dataset().merge(entries_df, sitting.source)


def _extract_phase_number(alias: str) -> Column:
    return (
        regexp_extract("source", rf"\A{_PHASE_PREFIX}([0-9])\z", 1)
        .try_cast("int")
        .alias(alias)
    )
