"""The workspace's cumulative dataset, which every harvest and refresh merges its rows into.

The dataset is a Parquet table hash-bucketed by ``id``. A merge rewrites only the buckets that contain changed
rows, into a new version. Each version has a small manifest mapping buckets to the versions that store them, so
readers scan plain files with no merge-on-read and see the previous snapshot until the merge commits. Comparing
two manifests also shows which buckets differ, so two versions can be diffed without reading the other buckets.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    first,
    from_json,
    lit,
    map_concat,
    map_filter,
    parse_json,
    size,
    struct,
    to_json,
    to_variant_object,
    when,
)

from crystalyard.functions.tsv import STANDARD_PROPERTIES, Property
from crystalyard.operators.datasets import DATASET_COLUMNS, DATASET_SCHEMA
from crystalyard.operators.properties import add_missing_properties
from crystalyard.operators.skew import MeasuredCheckpoint, counted, repeat_rows
from crystalyard.session import observe_metrics
from crystalyard.sources import files
from crystalyard.sources.key_index import (
    BUCKET_COLUMN,
    compute_bucket_count,
    hash_bucket,
    read_buckets,
)
from crystalyard.sources.versions import Versions

ENTRY_SCHEMA = (
    f"{DATASET_SCHEMA}, other_properties string, n_hits bigint, source string"
)
IDS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 8

_MANIFEST_FILE = "_layout.json"
_VALUE_COLUMNS = [*DATASET_COLUMNS[1:], "other_properties", "n_hits", "source"]


class _BucketManifest(NamedTuple):
    """The version that stores each bucket (None for an empty bucket) and the estimated total ID count."""

    versions: list[str | None]
    n_ids: int


class DatasetStore:
    """A bucketed table with one *entry* per ID, representing ``n_hits`` identical dataset rows.

    ``other_properties`` holds non-standard properties as JSON, and ``source`` names the job that wrote
    the entry. The bucket count doubles as the table grows; only then is a full rewrite required.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def version(self) -> str | None:
        """Return the current version name for use with ``changes``, or None before the first merge."""
        version_dir = self.versions.last()
        return version_dir and posixpath.basename(version_dir)

    def entries(self, among: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of all entries, or of the IDs in ``among``, reading only their buckets."""
        manifest = self._layout(self.version())
        if among is None:
            return self._read(manifest, range(len(manifest.versions)))
        requested_ids = _count_with_buckets(among.select("id"), manifest)
        return self._read(manifest, requested_ids.metrics["buckets"]).join(
            requested_ids.hinted(), "id", "left_semi"
        )

    def rows(self) -> DataFrame:
        """Return the dataset expanded to one row per hit."""
        return repeat_rows(self.entries().select(*DATASET_COLUMNS, "n_hits"), "n_hits")

    def changes(self, from_version: str | None, to_version: str | None) -> DataFrame:
        """Return the IDs whose entries differ between two versions, with their values as ``old`` and ``new`` structs.

        ``change`` is ``added``, ``revised`` or ``withdrawn``. Changes to ``source`` alone are ignored, as are
        changes reverted between the two versions. Buckets shared by both versions are not read.
        """
        old_manifest = self._layout(from_version)
        new_manifest = self._layout(to_version)
        shared_buckets = set(enumerate(old_manifest.versions)) & set(
            enumerate(new_manifest.versions)
        )
        old_df, new_df = (
            _pack_values(
                self._read(
                    manifest,
                    sorted(
                        n for n, _ in set(enumerate(manifest.versions)) - shared_buckets
                    ),
                ),
                name,
            )
            for manifest, name in ((old_manifest, "old"), (new_manifest, "new"))
        )
        is_unchanged = (
            col("old").dropFields("source").eqNullSafe(col("new").dropFields("source"))
        )
        change_expr = "IF(old IS NULL, 'added', IF(new IS NULL, 'withdrawn', 'revised')) AS change"
        # A full outer join would be planned as a nested loop if one side is known to be empty, as before the first merge.
        grouped = old_df.unionByName(new_df, allowMissingColumns=True).groupBy("id")
        paired_df = grouped.agg(
            *(first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
        )
        return paired_df.filter(~is_unchanged).selectExpr(
            "id", change_expr, "old", "new"
        )

    def merge(self, entries: DataFrame, source: str) -> None:
        """Upsert ``entries`` by ID. IDs must be unique within ``entries``.

        Properties present as columns in ``entries`` are overwritten, even with nulls. All others keep their stored
        values, so a run that requests fewer properties does not erase those written by other runs.
        """

        def get_changed_entries(
            incoming_df: DataFrame, existing_df: DataFrame
        ) -> DataFrame:
            merged_df = incoming_df.join(
                _pack_values(existing_df, "old"), "id", "left"
            ).withColumns(_get_inherited_values(entries.columns))
            return merged_df.filter(
                ~struct(*_VALUE_COLUMNS).eqNullSafe(col("old"))
            ).drop("old")

        self._merge(_conform_to_schema(entries, source), get_changed_entries)

    def add_missing(self, entries: DataFrame, source: str) -> None:
        """Insert entries with new IDs, leaving existing entries unchanged."""
        self._merge(
            _conform_to_schema(entries, source),
            lambda incoming_df, existing_df: incoming_df.join(
                existing_df, "id", "left_anti"
            ),
        )

    def revise(self, entries: DataFrame) -> None:
        """Atomically write back modified rows from ``entries()``. Entries with ``n_hits`` set to 0 are deleted."""
        manifest = self._layout(self.version())
        if (
            changes := _count_with_buckets(
                entries.select("id", *_VALUE_COLUMNS), manifest
            )
        ).n_rows:
            self._rewrite(manifest, changes)

    def _merge(
        self,
        entries: DataFrame,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        manifest = self._layout(self.version())
        changes = _count_with_buckets(entries, manifest)
        if any(manifest.versions[bucket] for bucket in changes.metrics["buckets"]):
            existing_df = self._read(manifest, changes.metrics["buckets"])
            if changes.is_small:
                existing_df = existing_df.join(
                    changes.hinted(changes.rows.select("id")), "id", "left_semi"
                )
            changes = _count_with_buckets(
                compute_changes(changes.rows, existing_df), manifest
            )
        if changes.n_rows:
            self._rewrite(manifest, changes)

    def _rewrite(self, manifest: _BucketManifest, changes: MeasuredCheckpoint) -> None:
        n_buckets = max(
            compute_bucket_count((manifest.n_ids + changes.n_rows) / IDS_PER_BUCKET),
            len(manifest.versions),
        )
        needs_rebucketing = n_buckets > len(manifest.versions)
        input_buckets = (
            range(len(manifest.versions))
            if needs_rebucketing
            else changes.metrics["buckets"]
        )
        output_buckets = set(range(n_buckets) if needs_rebucketing else input_buckets)
        reused_versions = [
            None if bucket in output_buckets else manifest.versions[bucket]
            for bucket in range(n_buckets)
        ]

        unchanged_df = self._read(manifest, input_buckets).join(
            changes.hinted(changes.rows.select("id")), "id", "left_anti"
        )
        bucketed_df = unchanged_df.union(changes.rows.filter("n_hits > 0")).withColumn(
            BUCKET_COLUMN, hash_bucket("id", n_buckets)
        )
        bucketed_df, observation = observe_metrics(
            bucketed_df.repartition(len(output_buckets), BUCKET_COLUMN),
            n_ids=count("*"),
        )
        with self.versions.create(
            covers_from=None if any(reused_versions) else 0
        ) as version_dir:
            bucketed_df.write.partitionBy(BUCKET_COLUMN).parquet(version_dir)
            nonempty_buckets = {
                int(name.partition("=")[2])
                for name in files.names_in(
                    self.spark, version_dir, prefix=BUCKET_COLUMN
                )
            }
            versions = [
                posixpath.basename(version_dir) if n in nonempty_buckets else reused
                for n, reused in enumerate(reused_versions)
            ]
            # Hash buckets are nearly equal in size, so extrapolate the total ID count from those just written.
            n_ids = observation.get["n_ids"] * n_buckets // len(output_buckets)
            files.write_bytes(
                self.spark,
                posixpath.join(version_dir, _MANIFEST_FILE),
                json.dumps([versions, n_ids]).encode(),
            )

    def _layout(self, version: str | None) -> _BucketManifest:
        if version is None:
            return _BucketManifest([None] * MIN_BUCKETS, 0)
        return _BucketManifest(
            *json.loads(
                files.read_bytes(
                    self.spark,
                    posixpath.join(self.versions.path, version, _MANIFEST_FILE),
                )
            )
        )

    def _read(self, manifest: _BucketManifest, buckets: Iterable[int]) -> DataFrame:
        bucket_dirs = (
            f"{self.versions.path}/{manifest.versions[n]}/{BUCKET_COLUMN}={n}"
            for n in buckets
            if manifest.versions[n]
        )
        return read_buckets(self.spark, ENTRY_SCHEMA, bucket_dirs)


def _count_with_buckets(
    entries: DataFrame, manifest: _BucketManifest
) -> MeasuredCheckpoint:
    return counted(
        entries,
        weighed=["id"],
        buckets=collect_set(hash_bucket("id", len(manifest.versions))),
    )


def _pack_values(entries: DataFrame, name: str) -> DataFrame:
    return entries.select("id", struct(*_VALUE_COLUMNS).alias(name))


def _get_extra_property_names(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in (*DATASET_COLUMNS, "n_hits")]


def _get_inherited_values(input_columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that fill in properties missing from ``input_columns`` from the ``old`` struct."""
    missing_columns = [
        prop.column for prop in STANDARD_PROPERTIES if prop.column not in input_columns
    ]
    missing_columns += (
        ["reduced_formula"] if "structured_formula" in missing_columns else []
    )
    old_props, new_props = (
        from_json(name, "map<string, variant>")
        for name in ("old.other_properties", "other_properties")
    )
    inherited_props = map_filter(
        old_props, lambda name, _: ~name.isin(_get_extra_property_names(input_columns))
    )
    # Variants sort their keys, so equal properties serialize to the same JSON regardless of run order.
    merged_json = to_json(
        to_variant_object(
            map_concat(inherited_props, coalesce(new_props, create_map()))
        )
    )
    other_properties = when(size(inherited_props) > 0, merged_json).otherwise(
        col("other_properties")
    )
    is_unchanged = to_json(parse_json(other_properties)) == to_json(
        parse_json("old.other_properties")
    )
    other_properties = when(is_unchanged, col("old.other_properties")).otherwise(
        other_properties
    )
    return {name: col("old")[name] for name in missing_columns} | {
        "other_properties": other_properties
    }


def _conform_to_schema(entries: DataFrame, source: str) -> DataFrame:
    extra_columns = _get_extra_property_names(entries.columns)
    return add_missing_properties(
        entries, [*STANDARD_PROPERTIES, Property("reduced_formula")]
    ).select(
        *DATASET_COLUMNS,
        (
            to_json(struct(*extra_columns))
            if extra_columns
            else lit(None).cast("string")
        ).alias("other_properties"),
        col("n_hits").cast("bigint"),
        lit(source).alias("source"),
    )
