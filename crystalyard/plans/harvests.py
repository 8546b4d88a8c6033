"""End-to-end harvest jobs that turn landed responses into stored files, datasets and an updated ledger."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    struct,
    when,
)

from crystalyard.functions.outcomes import artifact_outcome
from crystalyard.functions.paths import PREVIEW_FILE, search_dataset_path
from crystalyard.functions.payloads import fingerprint, payload
from crystalyard.functions.tsv import (
    CELL_VOLUME,
    PLAIN_PARSER,
    SPACE_GROUP,
    STANDARD_PROPERTIES,
    STRUCTURED_FORMULA,
    Property,
    TsvParser,
)
from crystalyard.operators import artifacts, datasets, patterns, worklist
from crystalyard.operators.decoding import (
    DecodedChunks,
    DecodedDownloads,
    DecodedSearches,
)
from crystalyard.operators.patterns import PATTERN_KINDS
from crystalyard.operators.properties import add_missing_properties
from crystalyard.operators.search import matches_search, parse_search_hits
from crystalyard.operators.skew import MeasuredCheckpoint, counted, lookup
from crystalyard.plans.artifacts import ALL_KINDS
from crystalyard.plans.datasets import (
    HARVEST_FILE,
    checkpoint_found_ids,
    save_harvested_dataset,
)
from crystalyard.session import checkpoint, run_concurrently, checkpoint_to_parquet
from crystalyard.sources.dataset_csv import build_dataset_layout, write_dataset_csv
from crystalyard.sources.files import empty_dataframe
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace

TEST_MODE_FOLDER = "test_mode"

_OUTCOME_SCHEMA = "round_no int, id string, batch bigint, pos int, chunk_no bigint, response_id bigint, outcome string"


@dataclass(frozen=True)
class Command:
    """Configuration for one normal run. Without anions and element counts, all search responses are used.

    If no response has a formula column, all hits are kept without validation, unless ``needs_formula`` is set.
    """

    anions: Sequence[str] = ()
    element_counts: Sequence[int] = ()
    wanted: Sequence[Property] = STANDARD_PROPERTIES
    kinds: Sequence[str] = ALL_KINDS
    image_overrides: str = "{}"
    xy_overrides: str = "{}"
    needs_formula: bool = False

    @property
    def dataset_file(self) -> str:
        """Output path of the run's dataset, relative to the base folder."""
        return (
            search_dataset_path(self.anions, self.element_counts)
            if self._is_limited
            else HARVEST_FILE
        )

    def sends(self) -> Column:
        """Return a predicate that matches the responses to this run's searches."""
        return (
            matches_search(self.anions, self.element_counts)
            if self._is_limited
            else lit(True)
        )

    @property
    def _is_limited(self) -> bool:
        return bool(self.anions or self.element_counts)


# Ternary oxides with large images, then a wider search with cell properties and patterns for molybdenum radiation.
OXIDES_THEN_SULFIDES = (
    Command(
        ("O-2",),
        (3,),
        kinds=("cif", "image"),
        image_overrides='{"width":500,"height":500,"xmax":90}',
    ),
    Command(
        ("O-2", "S-2"),
        (3, 4),
        wanted=(STRUCTURED_FORMULA, SPACE_GROUP, CELL_VOLUME),
        kinds=("cif", "xy"),
        xy_overrides='{"lambda_val":0.7093}',
    ),
)


class HarvestRunner:
    """Runs harvests that share an input folder and a workspace's ledger, CIFs and accumulated dataset.

    The responses needed by the configs in ``commands`` are decoded once and reused. Saved records are
    tagged with ``source``.
    """

    def __init__(
        self,
        landing: LandingZone,
        output: Workspace,
        commands: Sequence[Command],
        scanner: TsvParser = PLAIN_PARSER,
        source: str = "harvest",
    ):
        self._landed = landing
        self._output = output
        self._commands = commands
        self._source = source
        searches = landing.searches.filter(
            reduce(or_, (config.sends() for config in commands))
        )
        wanted = list(
            dict.fromkeys(prop for config in commands for prop in config.wanted)
        )
        if len({prop.column for prop in wanted}) < len(wanted):
            raise ValueError("the commands must agree on the type of each property")
        self.ledger, self._searches, self._chunks, _ = run_concurrently(
            landing.spark,
            lambda: output.ledger(landing.ledger_lines),
            lambda: DecodedSearches.decode(searches),
            lambda: DecodedChunks.decode(landing.chunks, wanted, scanner),
            lambda: landing.elements,
        )

    def find(self, config: Command) -> MeasuredCheckpoint:
        """Checkpoint the IDs found by the config's searches, flagging those not in the current ledger as pending."""
        return checkpoint_found_ids(
            self._searches_of(config).hits(), self.ledger.lines()
        )

    def run(
        self,
        config: Command,
        found_ids: MeasuredCheckpoint,
        run_output: Workspace,
        dataset_path: str,
    ) -> DataFrame:
        """Save the rows and files of the pending IDs and return the run's dataset.

        Patterns and reports are written to ``run_output``. The ledger is written last, so an ID is only
        recorded after both its CIF and its dataset rows are saved.
        """
        spark = self._landed.spark
        pending = replace(found_ids, rows=filter_pending_ids(found_ids))

        def save_dataset() -> DataFrame:
            properties = self._chunks.delivered(config.wanted)
            properties = add_missing_properties(
                properties, [STRUCTURED_FORMULA] if config.needs_formula else []
            )
            entries = checkpoint(
                datasets.build_dataset_entries(
                    found_ids.rows, properties, self._landed.elements
                )
            )
            return run_concurrently(
                spark,
                lambda: save_harvested_dataset(
                    found_ids, entries, dataset_path, config.wanted
                ),
                lambda: self._output.dataset().merge(
                    entries.filter("pending").drop("pending"), self._source
                ),
            )[0]

        def save_artifacts() -> None:
            params = _resolve_params(
                run_output, config.kinds, config.image_overrides, config.xy_overrides
            )
            downloads, entries = self._downloads_of(list(params), pending)
            entries = _with_params(entries, params).withColumn(
                "source", lit(self._source)
            )
            unused = (
                self._searches_of(config)
                .unused()
                .union(self._chunks.unused())
                .union(downloads.unused())
            )
            run_concurrently(
                spark,
                lambda: self._store(entries, downloads.files(), run_output),
                lambda: run_output.report("unused_responses", unused),
            )

        dataset, _ = run_concurrently(spark, save_dataset, save_artifacts)
        if "cif" in config.kinds:
            self.ledger.append(
                self._output.artifacts().structure_ids(among=pending.rows)
            )
        return dataset

    def _searches_of(self, config: Command) -> DecodedSearches:
        return DecodedSearches(self._searches.answers.filter(config.sends()))

    def _downloads_of(
        self, kinds: Sequence[str], pending: MeasuredCheckpoint
    ) -> tuple[DecodedDownloads, DataFrame]:
        """Return the decoded downloads of the given kinds and the file metadata (no payloads) for ``pending`` IDs."""
        kind_filter = col("kind").isin(*kinds)
        if len(self._commands) == 1:
            downloads = DecodedDownloads.decode(
                self._landed.downloads.filter(kind_filter), pending
            )
            return downloads, downloads.files().drop("payload")
        downloads = DecodedDownloads(
            self._downloads_of_all.attempts.filter(kind_filter)
        )
        return downloads, downloads.files().drop("payload").join(
            pending.hinted(), "id", "left_semi"
        )

    @cached_property
    def _downloads_of_all(self) -> DecodedDownloads:
        """Decoded downloads for the IDs currently pending in any config.

        Safe to cache because the ledger is append-only, so later runs never need additional IDs.
        """
        found_ids = checkpoint_found_ids(self._searches.hits(), self.ledger.lines())
        kind_filter = col("kind").isin(
            sorted({kind for config in self._commands for kind in config.kinds})
        )
        return DecodedDownloads.decode(
            self._landed.downloads.filter(kind_filter),
            replace(found_ids, rows=filter_pending_ids(found_ids)),
        )

    def _store(
        self, entries: DataFrame, payloads: DataFrame, run_output: Workspace
    ) -> None:
        if run_output.folder != self._output.folder:
            run_output.artifacts().upsert(
                entries.filter("kind != 'cif'"),
                payloads.filter("kind != 'cif'"),
                DecodedDownloads.ORIGIN,
            )
            entries = entries.filter("kind = 'cif'")
            payloads = payloads.filter("kind = 'cif'")
        self._output.artifacts().upsert(entries, payloads, DecodedDownloads.ORIGIN)


def filter_pending_ids(found_ids: MeasuredCheckpoint) -> DataFrame:
    """Return the pending IDs in ``found_ids``, which form the run's work list."""
    return found_ids.rows.filter("pending").select("id")


def full_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    anions: Sequence[str] = (),
    element_counts: Sequence[int] = (),
    wanted: Sequence[Property] = STANDARD_PROPERTIES,
    kinds: Sequence[str] = ALL_KINDS,
    image_overrides: str = "{}",
    xy_overrides: str = "{}",
    scanner: TsvParser = PLAIN_PARSER,
    workspace: str | None = None,
) -> DataFrame:
    """Run a complete harvest, from landed responses to stored files, dataset and updated ledger.

    By default, all search responses and artifact kinds are processed. Given ``anions`` and
    ``element_counts``, only those searches are processed and the dataset is saved in a folder specific to
    them. The dataset has the ``wanted`` properties, and its rows are also merged into the workspace's
    accumulated dataset. Patterns are stored with their resolved parameters.

    Returns one row per pending ID summarizing what was saved. The stages fail independently; see the
    ``unused_responses`` and ``refused_overrides`` reports. The ledger is written last and only this
    run's IDs are appended, so an interrupted job is safe to rerun.
    """
    landing = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    config = Command(
        anions, element_counts, wanted, kinds, image_overrides, xy_overrides
    )
    runner = HarvestRunner(landing, output, [config], scanner)
    found_ids = runner.find(config)
    batches, dataset = run_concurrently(
        spark,
        lambda: worklist.assign_id_batches(filter_pending_ids(found_ids)),
        lambda: runner.run(config, found_ids, output, output.path(config.dataset_file)),
    )
    path_aggs = {
        f"{kind}_path": _aggregate_for_kinds("path", kind) for kind in ALL_KINDS
    }
    summary = _summarize_ids(
        runner.ledger.mark(batches, "in_ledger"),
        output.artifacts().index(),
        path_aggs,
        dataset,
    )
    return summary.select(
        "id",
        "batch",
        "cif_path",
        "image_path",
        "xy_path",
        "in_ledger",
        "dataset_rows",
        "reduced_formula",
    )


def harvest_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    commands: Sequence[Command] = OXIDES_THEN_SULFIDES,
    base_folder: str = "saved",
    scanner: TsvParser = PLAIN_PARSER,
    workspace: str | None = None,
) -> DataFrame:
    """Run several harvests in order against the workspace's ledger, each in its own folder under ``base_folder``.

    Each folder holds that run's dataset, patterns and reports. CIFs go to the workspace-level store, because
    the shared ledger tracks them, and all rows are also merged into the workspace's accumulated dataset.

    Returns one row per run and ID that was pending when the run started, as read back after the last run. An ID
    without a CIF stays pending for the next run that finds it. If a run requests both
    pattern kinds, ``pattern_path`` and ``params`` refer to the XY export if there is one.
    """
    if not commands:
        raise ValueError("a campaign needs at least one command")
    landing = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    runner = HarvestRunner(landing, output, commands, scanner)
    runs = []
    datasets_by_folder = {}
    for config in commands:
        path = posixpath.join(base_folder, config.dataset_file)
        folder, found_ids = posixpath.dirname(path), runner.find(config)
        dataset = runner.run(
            config, found_ids, output.within(folder), output.path(path)
        )
        runs.append(
            (config, folder, worklist.assign_id_batches(filter_pending_ids(found_ids)))
        )
        if folder not in datasets_by_folder or found_ids.metrics["n_pending"]:
            datasets_by_folder[folder] = dataset

    # No per-run filter is pushed down to this scan, so Spark shuffles the shared manifest once for all runs.
    cif_index = output.artifacts().index().filter("kind = 'cif'")

    def summarize_run(
        command_no: int, config: Command, folder: str, batches: DataFrame
    ) -> DataFrame:
        artifact_index = (
            output.within(folder).artifacts().index().filter("kind != 'cif'")
        )
        artifact_index = artifact_index.filter(col("kind").isin(*config.kinds))
        artifact_index = (
            cif_index.union(artifact_index) if "cif" in config.kinds else artifact_index
        )
        artifact_index = artifact_index.withColumn(
            "path", concat(lit(posixpath.join(folder, "")), "path")
        )
        artifact_aggs = {
            "cif_path": _aggregate_for_kinds("path", "cif"),
            "pattern": _aggregate_for_kinds("struct(path, params)", *PATTERN_KINDS),
        }
        run_dataset = add_missing_properties(
            datasets_by_folder[folder], build_dataset_layout([SPACE_GROUP, CELL_VOLUME])
        )
        value_columns = ["reduced_formula", SPACE_GROUP.column, CELL_VOLUME.column]
        select_exprs = [
            "cif_path",
            "pattern.path AS pattern_path",
            "pattern.params",
            "dataset_rows",
            *value_columns,
        ]
        summary = _summarize_ids(
            batches, artifact_index, artifact_aggs, run_dataset, value_columns
        )
        return summary.selectExpr(
            f"{command_no} AS command_no", "id", "batch", *select_exprs
        )

    return reduce(
        DataFrame.union,
        (summarize_run(command_no, *run) for command_no, run in enumerate(runs, 1)),
    )


def trial_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] = (),
    kinds: Sequence[str] = PATTERN_KINDS,
    image_overrides: str = '{"color":true}',
    xy_overrides: str = '{"xmax":90}',
    scanner: TsvParser = PLAIN_PARSER,
    workspace: str | None = None,
) -> DataFrame:
    """Run a test harvest that saves the dataset and powder patterns of selected IDs under ``test_mode``.

    ``ids`` defaults to the IDs of all recorded test runs, falling back to a sample of the ledger.
    The job runs no searches, stores no CIFs and does not modify the ledger. If there are no IDs, nothing is written.
    Returns one row per distinct ID summarizing what was saved.
    """
    landing = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace).within(TEST_MODE_FOLDER)
    (requested_ids, distinct_ids), dataset = _get_trial_ids(
        landing, ids, workspace
    ), empty_dataframe(spark, datasets.DATASET_SCHEMA)
    kinds = [kind for kind in kinds if kind in PATTERN_KINDS]

    def save_dataset() -> DataFrame:
        chunks = DecodedChunks.decode(landing.chunks, scanner=scanner)
        df = datasets.build_preview_dataset(
            requested_ids,
            chunks.delivered(),
            landing.elements,
            any_arrived=chunks.n_accepted > 0,
        )
        return write_dataset_csv(df, output.path(PREVIEW_FILE))

    def save_patterns() -> None:
        params = _resolve_params(output, kinds, image_overrides, xy_overrides)
        downloads = DecodedDownloads.decode(
            landing.downloads.filter(col("kind").isin(list(params))), distinct_ids
        )
        output.artifacts().upsert(
            _with_params(downloads.files(), params),
            downloads.files(),
            DecodedDownloads.ORIGIN,
        )
        trial_failures = lookup(
            downloads.failed(), distinct_ids.hinted(), ["id"], "left_semi"
        )
        output.report("unused_responses", DecodedDownloads(trial_failures).unused())

    if distinct_ids.n_rows:
        dataset, _ = run_concurrently(spark, save_dataset, save_patterns)
    artifact_index = output.artifacts().index().filter(col("kind").isin(kinds))
    artifact_aggs = {
        f"{kind}_{field}": _aggregate_for_kinds(field, kind)
        for kind in PATTERN_KINDS
        for field in ("path", "params")
    }
    # CSV reads an empty ID back as null.
    summary = _summarize_ids(
        distinct_ids.rows, artifact_index, artifact_aggs, dataset.fillna({"id": ""})
    )
    return summary.select("id", "dataset_rows", "reduced_formula", *artifact_aggs)


def download_rounds(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Process CIF downloads in rounds, updating the store and the ledger, until a round has no successes.

    Each round builds a work list from the saved ledger and matches each ID to its earliest unused CIF
    response. It saves its ``work_list`` and ``outcomes`` under ``downloads/<n>`` before storing anything.
    On restart, rounds with a success are kept and their writes completed, and the next round is replanned
    to pick up newly landed IDs and responses. Returns the outcomes of all rounds.
    """
    landing = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    ledger = output.ledger(landing.ledger_lines)
    store = output.artifacts()
    found_ids = checkpoint(
        worklist.deduplicate_ids(parse_search_hits(landing.searches))
    )
    history = empty_dataframe(spark, _OUTCOME_SCHEMA)
    cif_downloads = artifacts.with_row_location(landing.downloads).filter(
        "kind = 'cif'"
    )
    # Rounds operate on keys and metadata only. A payload is fetched only by the round that stores it.
    metadata_columns = (
        "place",
        artifact_outcome().alias("outcome"),
        *fingerprint(payload()),
    )
    attempts = checkpoint_to_parquet(
        cif_downloads.select(
            *artifacts.ARTIFACT_KEY, *artifacts.ARRIVAL_ORDER, *metadata_columns
        )
    )

    def checkpoint_successes(outcomes: DataFrame) -> MeasuredCheckpoint:
        return counted(outcomes.filter("outcome = 'ok'").select("id", "response_id"))

    for round_no in count(1):
        round_output = output.within(f"downloads/{round_no}")
        outcomes = round_output.snapshots("outcomes").load(_OUTCOME_SCHEMA)
        if output.snapshots(f"downloads/{round_no + 1}/work_list").exists():
            history = history.union(outcomes)
            continue
        if not (successes := checkpoint_successes(outcomes)).n_rows:
            work_list = round_output.snapshots("work_list").save(
                _assign_round_batches(
                    worklist.pending_ids(found_ids, ledger.ids()), round_no
                )
            )
            outcomes = round_output.snapshots("outcomes").save(
                _join_next_attempt(work_list, attempts, history)
            )
            successes = checkpoint_successes(outcomes)
        history = history.union(outcomes)
        if not successes.n_rows:
            return history
        successful_attempts = attempts.join(
            successes.hinted(), "response_id", "left_semi"
        )
        store.add_missing(
            artifacts.get_latest_artifacts(successful_attempts),
            artifacts.get_successful_downloads(cif_downloads),
        )
        ledger.record(successes.rows)


def _resolve_params(
    output: Workspace, kinds: Sequence[str], *overrides: str
) -> dict[str, str | None]:
    """Map each kind to its request parameters (``None`` for CIFs). Report and omit kinds with rejected overrides."""
    params_df = patterns.resolve_single_run_params(
        output.spark, dict(zip(PATTERN_KINDS, overrides))
    )
    resolved = {row.kind: row for row in params_df.collect() if row.kind in kinds}
    rejected_kinds = [
        kind for kind, row in resolved.items() if row.refused_key is not None
    ]
    if rejected_kinds or output.snapshots("reports/refused_overrides").exists():
        output.report(
            "refused_overrides",
            params_df.filter(col("kind").isin(rejected_kinds)).drop("params"),
        )
    return {
        kind: resolved[kind].params if kind in resolved else None
        for kind in kinds
        if kind not in rejected_kinds
    }


def _with_params(files: DataFrame, params: Mapping[str, str | None]) -> DataFrame:
    params_column = coalesce(
        *(when(col("kind") == kind, params.get(kind)) for kind in PATTERN_KINDS)
    )
    return files.withColumn("params", params_column.cast("string"))


def _aggregate_for_kinds(value_expr: str, *kinds: str) -> Column:
    """Return an aggregate for the maximum of ``value_expr`` over an ID's stored artifacts of the given kinds."""
    return F.max(when(col("kind").isin(*kinds), expr(value_expr)))


def _summarize_ids(
    ids: DataFrame,
    artifact_index: DataFrame,
    artifact_aggs: Mapping[str, Column],
    dataset: DataFrame,
    value_columns: Sequence[str] = ("reduced_formula",),
) -> DataFrame:
    """Left join distinct IDs to their artifact aggregates, ``dataset_rows`` count and dataset ``value_columns``."""
    row_counts = dataset.groupBy("id", *value_columns).agg(
        F.count("*").alias("dataset_rows")
    )
    artifacts_per_id = artifact_index.groupBy("id").agg(
        *(agg.alias(name) for name, agg in artifact_aggs.items())
    )
    return (
        ids.join(artifacts_per_id, "id", "left")
        .join(row_counts, "id", "left")
        .fillna({"dataset_rows": 0})
    )


def _get_trial_ids(
    landing: LandingZone, ids: Sequence[str], workspace: str | None
) -> tuple[DataFrame, MeasuredCheckpoint]:
    """Return the IDs for a test run, both as requested and deduplicated."""
    explicit_ids = landing.spark.range(1, numPartitions=1).select(
        explode(lit(list(ids))).alias("id")
    )
    requested_ids = (
        explicit_ids
        if ids
        else landing.runs.filter("test_mode").selectExpr("explode(test_ids) AS id")
    )
    if (distinct_ids := counted(worklist.deduplicate_ids(requested_ids))).n_rows:
        return requested_ids, distinct_ids
    sample = counted(worklist.sample_ledger_ids(landing.current_ledger(workspace)))
    return sample.rows, sample


def _assign_round_batches(pending: DataFrame, round_no: int) -> DataFrame:
    chunk_no = f"((batch - 1) * {worklist.BATCH_SIZE} + pos - 1) DIV {worklist.CHUNK_SIZE} + 1 AS chunk_no"
    return worklist.assign_id_batches(pending).selectExpr(
        f"{round_no} AS round_no", "id", "batch", "pos", chunk_no
    )


def _join_next_attempt(
    work_list: DataFrame, attempts: DataFrame, used_attempts: DataFrame
) -> DataFrame:
    """Add the ``response_id`` and ``outcome`` of each ID's earliest unused attempt to the work list."""
    earliest = F.min(struct(*artifacts.ARRIVAL_ORDER, "outcome")).alias("answer")
    next_attempts = (
        attempts.join(used_attempts, "response_id", "left_anti")
        .groupBy("id")
        .agg(earliest)
    )
    outcome = "coalesce(answer.outcome, 'no_response') AS outcome"
    return work_list.join(next_attempts, "id", "left").selectExpr(
        *work_list.columns, "answer.response_id", outcome
    )
