"""Builders for small input directories. All test data defined here is synthetic."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crystalyard.sources.landed import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
HEADER = "CollectionCode\tStructuredFormula\t\n"
QUOTA_TEXT = "Cif download limit exceeded"

# Disable partition coalescing and broadcast joins so that small inputs get the same query plans as large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_keys = count(1000)


def get_scale_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``START_TIME``, e.g. ``at(days=2)``."""
    return START_TIME + timedelta(**offset)


def entry(
    entry_id: str,
    formula: str | None = "Ba Ti O3",
    species: str = "Ba+2 Ti+4 O-2",
    **changes,
) -> dict:
    return {
        "id": entry_id,
        "species": species.split(),
        "n_elements": len(species.split()),
        "collection_name": "EXPERIMENTAL_INORGANIC",
        "collection_code": 900 + int(entry_id) % 10**9,
        "structured_formula": formula,
    } | changes


def run(run_id: int, **changes) -> dict:
    return {
        "run_id": run_id,
        "account": "lab",
        "started_at": START_TIME,
        "anions": ["O-2"],
        "element_counts": [3],
        "base_folder": "/data",
        "test_mode": False,
        "want_image": False,
        "image_overrides": "{}",
        "want_xy": False,
        "xy_overrides": "{}",
    } | changes


def search(entry_ids: str = "", **changes) -> dict:
    return {
        "response_id": next(_keys),
        "run_id": 1,
        "received_at": START_TIME,
        "anion": "O-2",
        "num_elements": 3,
        "status": 200,
        "content_type": "application/xml",
        "body": f"<answer><idnums>{entry_ids}</idnums></answer>",
    } | changes


def chunk(formulas: dict[str, str], **changes) -> dict:
    """Build a property response row with each ID's formula and the collection code that ``entry`` assigns to it."""
    lines = "".join(
        f"{entry(entry_id)['collection_code']}\t{formula}\t\n"
        for entry_id, formula in formulas.items()
    )
    return {
        "chunk_id": next(_keys),
        "run_id": 1,
        "received_at": START_TIME,
        "ids": list(formulas),
        "status": 200,
        "body": HEADER + lines,
    } | changes


def download(entry_id: str, kind: str = "cif", **changes) -> dict:
    payload = (
        {"content": b"\xff\xd8" + entry_id.encode()}
        if kind == "image"
        else {"body": f"{kind} {entry_id}\n"}
    )
    key_fields = {"response_id": next(_keys), "run_id": 1, "id": entry_id, "kind": kind}
    return key_fields | {"received_at": START_TIME, "status": 200} | payload | changes


def write_input_tables(
    input_dir: Path,
    entries: Sequence[dict] = (),
    ledger: Sequence[str] = (),
    runs: Sequence[dict] = (),
    searches: Sequence[dict] = (),
    chunks: Sequence[dict] = (),
    downloads: Sequence[dict] = (),
) -> str:
    """Append the given rows as one Parquet file per table, creating ``input_dir`` and any missing tables."""
    rows_by_table = {
        "crystal_entries": entries,
        "ledger_lines": [{"line": line} for line in ledger],
        "harvest_runs": runs,
        "search_responses": searches,
        "property_responses": chunks,
        "artifact_responses": downloads,
    }
    for name in SCHEMAS:
        template_path = Path(get_scale_dir("sf0.001"), f"{name}.parquet")
        table_dir = input_dir / f"{name}.parquet"
        is_new = not table_dir.exists()
        table_dir.mkdir(parents=True, exist_ok=True)
        if name not in rows_by_table:
            shutil.copyfile(template_path, table_dir / "all.parquet")
        elif rows_by_table[name] or is_new:
            arrow_table = pa.Table.from_pylist(
                list(rows_by_table[name]), pq.read_schema(template_path)
            )
            pq.write_table(arrow_table, table_dir / "_incoming")
            (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(input_dir)
