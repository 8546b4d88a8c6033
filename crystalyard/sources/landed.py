"""Read the landing zone: a catalog snapshot, run arguments and raw responses."""

from __future__ import annotations

import posixpath
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crystalyard.functions.elements import PeriodicTable
from crystalyard.operators.formulas import (
    apply_per_distinct_formula,
    with_reduced_formula,
)
from crystalyard.operators.worklist import get_recorded_ids
from crystalyard.sources import files
from crystalyard.sources.ledger import (
    parse_ledger_entries,
    get_ledger_ids,
    read_ledger_lines,
)
from crystalyard.sources.workspace import Workspace

SCHEMAS = {
    "crystal_entries": (
        "id string, species array<string>, n_elements int, collection_name string,"
        " collection_code bigint, structured_formula string"
    ),
    "chem_elements": "symbol string, atomic_number int, electronegativity decimal(3,2)",
    "ledger_lines": "line string",
    "harvest_runs": (
        "run_id bigint, account string, started_at timestamp, anions array<string>,"
        " element_counts array<int>, base_folder string, test_mode boolean, test_ids array<string>,"
        " want_image boolean, image_overrides string, want_xy boolean, xy_overrides string"
    ),
    "search_responses": (
        "response_id bigint, run_id bigint, received_at timestamp, anion string, num_elements int,"
        " status int, content_type string, body string"
    ),
    "property_responses": (
        "chunk_id bigint, run_id bigint, received_at timestamp, ids array<string>, status int,"
        " body string"
    ),
    "artifact_responses": (
        "response_id bigint, run_id bigint, received_at timestamp, id string, kind string,"
        " status int, body string, content binary"
    ),
}

TEXT_LEDGER_FILE = "ledger.txt"


class LandingZone:
    """The tables in an input directory, each a Parquet file or directory named ``<table>.parquet``.

    Responses may be delivered more than once; rows with the same first column are exact duplicates.
    If ``received_before`` is set, responses received at or after that time are filtered out.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        received_before: datetime | None = None,
    ):
        self.spark = spark
        self.folder = input_dir
        self.received_before = received_before

    @cached_property
    def catalog(self) -> DataFrame:
        """The service's catalog, one row per entry."""
        return self.table("crystal_entries")

    @cached_property
    def reduced_catalog(self) -> DataFrame:
        """The catalog with a ``reduced_formula`` column added."""
        return apply_per_distinct_formula(
            with_reduced_formula, self.catalog, self.elements
        )

    @cached_property
    def elements(self) -> PeriodicTable:
        """The periodic table of element symbols allowed in formulas."""
        return PeriodicTable.from_frame(self.table("chem_elements"))

    @cached_property
    def ledger_lines(self) -> DataFrame:
        """The initial ledger before any run, read from the table or else ``ledger.txt``. Empty if neither exists."""
        if files.exists(self.spark, self._path("ledger_lines")):
            return self.table("ledger_lines")
        return read_ledger_lines(
            self.spark, posixpath.join(self.folder, TEXT_LEDGER_FILE)
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The distinct IDs in ``ledger_lines``."""
        return get_ledger_ids(self.ledger_lines)

    @cached_property
    def recorded(self) -> DataFrame:
        """The ledger history: the initial IDs plus those added by each stored CIF. See ``get_recorded_ids``."""
        return get_recorded_ids(self.downloads, parse_ledger_entries(self.ledger_lines))

    @cached_property
    def runs(self) -> DataFrame:
        """The arguments of each run."""
        return self.table("harvest_runs")

    @cached_property
    def searches(self) -> DataFrame:
        """Search responses, one per search."""
        return self._responses("search_responses")

    @cached_property
    def chunks(self) -> DataFrame:
        """Property responses, one per requested chunk of IDs."""
        return self._responses("property_responses")

    @cached_property
    def downloads(self) -> DataFrame:
        """Artifact responses, one per attempt to download a CIF, an image or an XY export."""
        return self._responses("artifact_responses")

    def current_ledger_lines(self, workspace_path: str | None) -> DataFrame:
        """Return the lines of the workspace ledger if it exists, falling back to the initial ledger."""
        workspace_ledger = (
            Workspace(self.spark, workspace_path).ledger() if workspace_path else None
        )
        return (
            workspace_ledger.lines()
            if workspace_ledger and workspace_ledger.exists()
            else self.ledger_lines
        )

    def current_ledger(self, workspace_path: str | None) -> DataFrame:
        """Return the distinct IDs in ``current_ledger_lines``."""
        return get_ledger_ids(self.current_ledger_lines(workspace_path))

    def table(self, name: str, like: str | None = None) -> DataFrame:
        """Read a table with its declared schema, or with the schema of the table named by ``like``."""
        return self.spark.read.schema(SCHEMAS[like or name]).parquet(
            files.verbatim(self._path(name))
        )

    def stream(self, name: str, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        path = files.verbatim(self._path(name))
        if files.is_file(self.spark, self._path(name)):
            # File streams require a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(path)

    def _responses(self, name: str) -> DataFrame:
        responses_df = self.table(name)
        return (
            responses_df.filter(col("received_at") < self.received_before)
            if self.received_before
            else responses_df
        )

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")
