"""Jobs that parse stored files into tables that join to datasets on ``id``. The files are not modified."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crystalyard.operators import artifacts, file_contents, phases
from crystalyard.operators.file_contents import ANGLE_COLUMNS, LENGTH_COLUMNS
from crystalyard.operators.formulas import (
    apply_per_distinct_formula,
    with_reduced_formula,
)
from crystalyard.operators.pattern_matches import find_nearest_patterns
from crystalyard.session import checkpoint_to_parquet
from crystalyard.sources.landed import LandingZone
from crystalyard.sources.workspace import Workspace


def structure_table(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Extract the formula, space group, unit cell and number of atom sites from every stored CIF.

    Error pages and empty files produce rows with null values. The ``incomplete_cells`` report lists
    the files with a missing cell length or angle.
    """
    landing_zone = LandingZone(spark, data_dir)
    output = Workspace(spark, workspace)
    parsed_cifs = _parse_stored_files(
        landing_zone, output, "cif", file_contents.structure_fields
    )
    has_incomplete_cell = " OR ".join(
        f"{name} IS NULL" for name in (*LENGTH_COLUMNS, *ANGLE_COLUMNS)
    )
    output.report(
        "incomplete_cells",
        parsed_cifs.filter(has_incomplete_cell).select(
            "id", *LENGTH_COLUMNS, *ANGLE_COLUMNS
        ),
    )
    normalized = apply_per_distinct_formula(
        with_reduced_formula, parsed_cifs, landing_zone.elements
    )
    structures = normalized.select(
        "id",
        "reduced_formula",
        "space_group",
        *LENGTH_COLUMNS,
        *ANGLE_COLUMNS,
        "cell_volume",
        "n_sites",
    )
    return output.snapshots("structures").save(structures)


def powder_peaks(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """List the peaks of every stored XY export by descending intensity, without smoothing or thresholding.

    The ``empty_patterns`` report lists the files with no valid data points.
    """
    output = Workspace(spark, workspace)
    peak_lists = _parse_stored_files(
        LandingZone(spark, data_dir), output, "xy", file_contents.peak_lists
    )
    output.report("empty_patterns", peak_lists.filter("n_points = 0").select("id"))
    return output.snapshots("powder_peaks").save(
        file_contents.explode_peaks(peak_lists)
    )


def duplicate_structures(
    spark: SparkSession,
    data_dir: str,
    *,
    length_limit: float = 0.01,
    angle_limit: float = 1.0,
    workspace: str | None = None,
) -> DataFrame:
    """Deduplicate the stored structures by grouping repeated determinations of the same phase.

    Structures in a phase share a formula and space group, and their unit cells match directly or transitively:
    lengths within the relative tolerance ``length_limit`` and angles within ``angle_limit`` degrees. Axes are compared
    by name. The ``distinct_structures`` table keeps the smallest ID of each phase, and the ``incomparable_structures``
    report lists structures with a missing formula, space group or unit cell.
    """
    output = Workspace(spark, workspace)
    structures = structure_table(spark, data_dir, workspace=output.folder)
    output.report("incomparable_structures", structures.filter(~phases.is_comparable()))
    phase_assignments = output.snapshots("phases").save(
        phases.phases(structures, length_limit, angle_limit)
    )
    representatives = phase_assignments.filter("id = phase_id").select(
        "id", "phase_size"
    )
    output.snapshots("distinct_structures").save(structures.join(representatives, "id"))
    return phase_assignments


def pattern_matches(
    spark: SparkSession, data_dir: str, *, k: int = 5, workspace: str | None = None
) -> DataFrame:
    """For each stored XY export, find the ``k`` nearest exports of other entries by cosine similarity of their peaks.

    Matches show which phases could be confused in a measurement. The search is approximate, but the scores are exact.
    """
    output = Workspace(spark, workspace)
    peaks = powder_peaks(spark, data_dir, workspace=output.folder)
    return output.snapshots("pattern_matches").save(find_nearest_patterns(peaks, k))


def _parse_stored_files(
    landing_zone: LandingZone,
    output: Workspace,
    kind: str,
    parse: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Ingest the landing zone's downloads of one kind into the workspace, then parse all stored files of that kind.

    Each distinct file is parsed once, in the task that reads it.
    """
    store = output.artifacts()
    store.ingest(
        artifacts.get_successful_downloads(
            artifacts.with_row_location(landing_zone.downloads).filter(
                f"kind = '{kind}'"
            )
        )
    )
    parsed = store.derive([kind], lambda payloads: parse(payloads, "content_key"))
    return checkpoint_to_parquet(parsed.drop(*store.index().columns[1:]))
