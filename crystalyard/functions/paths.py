"""Path conventions for a run's output directory, dataset and downloaded artifacts."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    regexp_extract,
    when,
)

from crystalyard.functions.ids import normalize_entry_id

# Maps each artifact kind to its subdirectory and file name suffix.
ARTIFACT_FILES = {
    "cif": ("cifs", ".cif"),
    "image": ("images", "_powder_pattern.jpg"),
    "xy": ("xy_exports", "_xy_export.csv"),
}
DATASET_FILE = "crystal_dataset_%s_elements.csv"
PREVIEW_FILE = "crystal_dataset_test_mode.csv"
RUN_FOLDER = "%s_elements_%s"


def artifact_path() -> Column:
    """Build the path for ``id`` and ``kind``, relative to the run directory. Only CIF names keep leading zeros."""
    kind = col("kind")
    stem = when(kind == "cif", col("id")).otherwise(normalize_entry_id("id"))
    return coalesce(
        *(
            when(kind == kind_name, concat(lit(f"{subdir}/"), stem, lit(suffix)))
            for kind_name, (subdir, suffix) in ARTIFACT_FILES.items()
        )
    )


def extract_id_from_file_name(file_name: Column | str, kind: str) -> Column:
    """Extract the entry ID from a file name of the given kind, or return an empty string if it does not match."""
    _, suffix = ARTIFACT_FILES[kind]
    return regexp_extract(file_name, rf"\A([0-9]+){re.escape(suffix)}\z", 1)


def run_folder() -> Column:
    """A run's folder, such as ``/data/O-2_S-2_elements_3_4``, from its arguments as typed."""
    base_dir = expr(
        "IF(right(base_folder, 1) IN ('', '/'), base_folder, base_folder || '/')"
    )
    return concat(
        base_dir,
        format_string(RUN_FOLDER, array_join("anions", "_"), _joined_element_counts()),
    )


def dataset_path() -> Column:
    """Build a run's dataset path. Test runs use a separate file so they never overwrite the real dataset."""
    file_name = when(col("test_mode"), PREVIEW_FILE).otherwise(
        format_string(DATASET_FILE, _joined_element_counts())
    )
    return concat_ws("/", run_folder(), file_name)


def search_dataset_path(anions: Sequence[str], element_counts: Sequence[int]) -> str:
    """Return the ``dataset_path`` of a single non-test run, relative to its base directory."""
    joined_counts = "_".join(map(str, element_counts))
    return posixpath.join(
        RUN_FOLDER % ("_".join(anions), joined_counts), DATASET_FILE % joined_counts
    )


def _joined_element_counts() -> Column:
    return expr("array_join(CAST(element_counts AS ARRAY<STRING>), '_')")
