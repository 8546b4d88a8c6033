"""Storage for downloaded files in two tables, instead of one small file per entry.

*Payloads* are content-addressed and immutable: identical bytes are stored once, keyed by their SHA-256. The narrow
*manifest* maps each ID and kind to its payload. New parameters, a repeated download or an error page shared by
thousands of IDs therefore add no duplicate payloads, and merging manifest versions moves no payload data. An entry
is committed only after its payload is written, so jobs are safe to interrupt at any point.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from crystalyard.functions.paths import ARTIFACT_FILES
from crystalyard.operators.artifacts import (
    ARRIVAL_ORDER,
    ARTIFACT_KEY,
    ORIGIN,
    hash_payloads,
    get_latest_artifacts,
)
from crystalyard.operators.skew import (
    MeasuredCheckpoint,
    counted,
    salted_lookup,
    size_aware_lookup,
)
from crystalyard.session import compressed_writer
from crystalyard.sources import files
from crystalyard.sources.key_index import IndexLookup
from crystalyard.sources.versions import KeyedTable, Versions

# ``params``, ``run_id`` and ``started_at`` describe a pattern request, and ``source`` identifies the job that
# stored the file. Each is null if that job did not provide it.
_INDEX_COLUMN_TYPES = {
    "id": "string",
    "kind": "string",
    "path": "string",
    "sha256": "string",
    "n_bytes": "bigint",
    "response_id": "bigint",
    "received_at": "timestamp",
    "params": "string",
    "run_id": "bigint",
    "started_at": "timestamp",
    "source": "string",
}
_REQUEST_COLUMNS = ["params", "run_id", "started_at"]
_CONTENT_KEY = ["sha256", "kind"]
_PAYLOAD_SCHEMA = "sha256 string, payload binary, kind string"
_TEXT_EXPR = "IF(kind = 'image', NULL, make_valid_utf8(string(payload))) AS text"
# Write a Bloom filter on sha256 for each row group, sized adaptively to the number of digests.
_SHA256_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#sha256": "true",
    "parquet.bloom.filter.fpp#sha256": "0.0002",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#sha256": "10",
}


class PayloadStore:
    """Append-only table of the distinct payloads of each kind, partitioned by kind."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def load(self) -> DataFrame:
        """Return ``sha256``, ``payload`` and ``kind`` as a plain table scan."""
        return self._read(self.versions.current())

    def add(
        self,
        entries: MeasuredCheckpoint,
        sources: DataFrame,
        origin: Sequence[str] = ORIGIN,
    ) -> None:
        """Append the entries' payloads that are not yet stored, taken from the ``sources`` rows matching on ``origin``.

        The join key is the origin, not the digest, so a payload shared by a third of all rows causes no skew.
        Payloads are not shuffled if the origins can be broadcast, or if ``sources`` has a ``sha256`` column and
        the duplicate or unneeded digests can be broadcast. Otherwise all payloads are shuffled once.
        """
        if self.versions.last():
            probe = IndexLookup(
                _deduplicate_by_content(entries.rows, origin), _CONTENT_KEY
            )
            existing_df = self.versions.near(
                probe, lambda folders: self._read(folders).select(_CONTENT_KEY)
            )
            entries = counted(probe.absent_from(existing_df), weighed=origin)
        if entries.n_rows:
            selected_df = _select_payload_sources(entries, sources, origin)
            with self.versions.create(covers_from=None) as folder:
                _write(
                    selected_df.select(
                        sha2("payload", 256).alias("sha256"), "payload", "kind"
                    ),
                    folder,
                )
            self.versions.fold(
                lambda folders, target: _write(self._read(folders), target)
            )

    def describing(
        self,
        entries: DataFrame,
        kinds: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        unmerged_df: DataFrame | None = None,
    ) -> DataFrame:
        """Join the stored entries of the given kinds to the columns that ``transform`` derives from their payloads.

        ``transform`` receives each distinct payload once, as ``content_key``, ``payload`` and ``text``, and must
        preserve that key. It runs in the scan stage, so only its output is shuffled. Skewed digests, such as that
        of a common error page, are salted. If ``unmerged_df`` provides the entries' unmerged versions, skew is
        detected from it, so the versions are merged only once.
        """
        content_key = expr("unhex(sha256) || binary(kind) AS content_key")
        is_requested_kind = col("kind").isin(*kinds)
        derived_df = transform(
            self.load()
            .filter(is_requested_kind)
            .select(content_key, "payload", expr(_TEXT_EXPR))
        )
        passthrough_columns = [
            name for name in entries.columns if name not in derived_df.columns
        ]
        keyed_df = entries.filter(is_requested_kind).select(
            *passthrough_columns, content_key
        )
        unmerged_keys_df = (
            None
            if unmerged_df is None
            else unmerged_df.filter(is_requested_kind).select(content_key)
        )
        return salted_lookup(
            keyed_df, derived_df, ["content_key"], drawn_from=unmerged_keys_df
        ).drop("content_key")

    def attached_to(self, entries: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Join the stored entries of the given kinds to their ``payload`` and ``text``.

        Entries are broadcast when small enough, which avoids shuffling payloads, and for a few hundred entries
        only the row groups containing their digests are decoded. Otherwise each distinct payload is shuffled once.
        """
        is_requested_kind = col("kind").isin(*kinds)
        probe = IndexLookup(
            entries.filter(is_requested_kind), _CONTENT_KEY, weighed=entries.columns
        )
        payloads = probe.filtering(self.load().filter(is_requested_kind))
        if probe.is_small:
            joined_df = payloads.join(broadcast(probe.rows), _CONTENT_KEY)
        else:
            binary_keyed_df = salted_lookup(
                _sha256_to_binary(probe.rows),
                _sha256_to_binary(payloads).hint("merge"),
                _CONTENT_KEY,
                "inner",
            )
            joined_df = _sha256_to_hex(binary_keyed_df)
        return joined_df.select(*entries.columns, "payload", expr(_TEXT_EXPR))

    def faults(self, entries: DataFrame) -> DataFrame:
        """Return each ``sha256`` and ``kind`` whose payload is corrupt (``is_intact`` is false) or missing (null).

        Payloads are hashed in the scan stage. Digests are compared in one aggregation, so frequent ones cause no skew.
        """
        checked_df = self.load().selectExpr(
            *_CONTENT_KEY, "sha2(payload, 256) <=> sha256 AS is_intact"
        )
        combined_df = _sha256_to_binary(
            checked_df.unionByName(
                entries.select(_CONTENT_KEY), allowMissingColumns=True
            )
        )
        status_df = combined_df.groupBy(_CONTENT_KEY).agg(
            bool_and("is_intact").alias("is_intact")
        )
        return _sha256_to_hex(status_df.filter("is_intact IS NOT TRUE"))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return files.empty_dataframe(self.spark, _PAYLOAD_SCHEMA)
        reader = self.spark.read.schema(_PAYLOAD_SCHEMA).option(
            "basePath", self.versions.path
        )
        return reader.parquet(*map(files.verbatim, folders)).drop("version")


class ArtifactStore:
    """Stores one unmodified payload per ``id`` and ``kind``.

    Writers pass *entries*, one per ID and kind with a ``sha256`` in place of the bytes, and *sources*, which
    hold those bytes as ``payload``, or None if they are already stored. The ``origin`` columns are the join key
    that matches each entry to exactly one source row.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(map(" ".join, _INDEX_COLUMN_TYPES.items()))
        self.table = KeyedTable(
            spark, posixpath.join(path, "manifest"), schema, ARTIFACT_KEY, compact=True
        )
        self.payloads = PayloadStore(spark, posixpath.join(path, "payloads"))

    def ingest(self, downloads_df: DataFrame) -> None:
        """Upsert the latest ``get_successful_downloads`` row per ID and kind. Rows must include their row location."""
        self.upsert(get_latest_artifacts(hash_payloads(downloads_df)), downloads_df)

    def upsert(
        self,
        entries: DataFrame,
        sources: DataFrame | None,
        origin: Sequence[str] = ORIGIN,
    ) -> None:
        """Upsert the entries that are new, were received later than the stored ones, or fulfill a request.

        An entry with ``params`` fulfills a request. It replaces the stored entry even if its response is older,
        unless that entry came from a run that started later. An entry without ``params`` inherits the stored
        request columns if the payload is unchanged.
        """
        is_newer = struct(*ARRIVAL_ORDER) > _stored_fields_struct(ARRIVAL_ORDER)
        is_superseded = isnotnull("started_at") & (
            struct("started_at", "run_id")
            < _stored_fields_struct(["started_at", "run_id"])
        )
        has_changed = struct("sha256", *_REQUEST_COLUMNS) != _stored_fields_struct(
            ["sha256", *_REQUEST_COLUMNS]
        )
        update_condition = when(isnull("params"), is_newer).otherwise(
            ~is_superseded & (has_changed | is_newer)
        )
        self.put(entries, sources, update_condition, origin)

    def add_missing(self, entries: DataFrame, sources: DataFrame) -> None:
        """Insert the entries that are not yet stored, leaving existing ones unchanged."""
        self.put(entries, sources, lit(False))

    def put(
        self,
        entries: DataFrame,
        sources: DataFrame | None,
        update_condition: Column,
        origin: Sequence[str] = ORIGIN,
    ) -> None:
        """Insert new entries, and update existing ones where ``update_condition`` is true.

        The condition can reference the existing entry as the ``stored`` struct. If nothing changes, nothing is written.
        """
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in _INDEX_COLUMN_TYPES.items()
            if name not in entries.columns
        }
        entries = entries.withColumns(missing_columns).select(
            *dict.fromkeys([*_INDEX_COLUMN_TYPES, *origin])
        )
        if self.table.exists():
            probe = IndexLookup(entries, ARTIFACT_KEY, kinds=collect_set("kind"))
            is_same_kind = col("kind").isin(probe.metrics["kinds"])
            existing_df = self.table.load(
                near=probe,
                narrow=lambda rows: _sha256_to_binary(rows.filter(is_same_kind)),
            )
            existing_df = existing_df.select(*ARTIFACT_KEY, struct("*").alias("stored"))
            inherits_request = "params IS NULL AND sha256 = stored.sha256"
            entries = (
                _sha256_to_hex(
                    _sha256_to_binary(probe.rows).join(
                        existing_df, ARTIFACT_KEY, "left"
                    )
                )
                .withColumn(
                    "stored",
                    col("stored").withField("sha256", lower(F.hex("stored.sha256"))),
                )
                .filter(isnull("stored") | update_condition)
                .withColumns(
                    {
                        name: expr(f"IF({inherits_request}, stored.{name}, {name})")
                        for name in _REQUEST_COLUMNS
                    }
                )
                .drop("stored")
            )
        changes = counted(entries, weighed=origin)
        if changes.n_rows:
            payload_steps = (
                []
                if sources is None
                else [lambda: self.payloads.add(changes, sources, origin)]
            )
            self.table.upsert(changes.rows.select(*_INDEX_COLUMN_TYPES), *payload_steps)

    def index(self, among: DataFrame | None = None) -> DataFrame:
        """Return the stored entries without reading any payloads.

        If given, ``among`` must have distinct IDs and is inner-joined to the entries on ``id``. For a small set
        of IDs, only the matching buckets of a large manifest are read.
        """
        if among is None:
            return self.table.load()
        probe = IndexLookup(among, ["id"])
        return _sha256_to_hex(
            _sha256_to_binary(self.table.load(near=probe)).join(probe.rows, "id")
        )

    def structure_ids(self, among: DataFrame | None = None) -> DataFrame:
        """Return the IDs that have a stored CIF, optionally restricted to those in ``among``."""
        cif_ids_df = self.index().filter("kind = 'cif'").select("id")
        return (
            cif_ids_df if among is None else cif_ids_df.join(among, "id", "left_semi")
        )

    def derive(
        self, kinds: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the index for the given kinds with columns derived by ``transform``; see ``PayloadStore.describing``."""
        return self.payloads.describing(
            self.index(), kinds, transform, self.table.unmerged()
        )

    def read(
        self, *kinds: str, among: DataFrame | None = None, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``index`` for the given kinds with each ``payload``. CIFs and XY exports are also decoded as ``text``.

        If ``columns`` is given, only those index columns are selected, plus ``sha256`` and ``kind``.
        """
        entries = self.index(among)
        if columns:
            entries = entries.select(*dict.fromkeys([*columns, *_CONTENT_KEY]))
        return self.payloads.attached_to(entries, kinds)

    def verified(
        self, columns: Sequence[str] = tuple(_INDEX_COLUMN_TYPES)
    ) -> DataFrame:
        """Return the index ``columns`` with ``is_intact``: whether the payload matches its digest, or null if missing."""
        required_columns = list(
            dict.fromkeys([*ARTIFACT_KEY, "sha256", *columns, "version"])
        )
        entries = self.table.load(
            narrow=lambda rows: _sha256_to_binary(rows.select(required_columns))
        )
        faults_df = _sha256_to_binary(
            self.payloads.faults(self.table.unmerged())
        ).withColumn("is_faulty", lit(True))
        checked_df = size_aware_lookup(
            entries.filter(col("kind").isin(*ARTIFACT_FILES)), faults_df, _CONTENT_KEY
        )
        return _sha256_to_hex(checked_df).selectExpr(
            *columns, "IF(is_faulty, is_intact, true) AS is_intact"
        )

    def manifest(self, kinds: Sequence[str] = tuple(ARTIFACT_FILES)) -> DataFrame:
        """Return the index with ``n_bytes`` and ``sha256`` recomputed from the stored payloads."""
        return _sha256_to_hex(
            self.derive(
                kinds, lambda payloads: _sha256_to_binary(measure_payloads(payloads))
            )
        )


def measure_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each payload with its ``n_bytes`` and ``sha256``."""
    return hash_payloads(payloads.drop("text"))


def _stored_fields_struct(names: Sequence[str]) -> Column:
    return struct(*(col("stored")[name].alias(name) for name in names))


def _sha256_to_binary(rows: DataFrame) -> DataFrame:
    """Convert ``sha256`` to binary. The hex form is twice as large, and shuffle compression does not shrink it."""
    return rows.withColumn("sha256", unhex("sha256"))


def _sha256_to_hex(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sha256", lower(F.hex("sha256")))


def _deduplicate_by_content(entries: DataFrame, origin: Sequence[str]) -> DataFrame:
    first_origin_aggs = (min_by(name, origin[0]).alias(name) for name in origin)
    return _sha256_to_hex(
        _sha256_to_binary(entries).groupBy(_CONTENT_KEY).agg(*first_origin_aggs)
    )


def _select_payload_sources(
    entries: MeasuredCheckpoint, sources: DataFrame, origin: Sequence[str]
) -> DataFrame:
    """Select one source row for each distinct payload that the entries reference."""

    def semi_join_on_origin(entries_df: DataFrame, sources_df: DataFrame) -> DataFrame:
        return sources_df.join(
            entries.hinted(_deduplicate_by_content(entries_df, origin).select(*origin)),
            list(origin),
            "left_semi",
        )

    if entries.is_small or "sha256" not in sources.columns:
        return semi_join_on_origin(entries.rows, sources)

    # A referenced tag (content key hash) with a single source needs no deduplication. Collisions count as ambiguous.
    tagged_entries_df, tagged_sources_df = (
        rows.withColumn("tag", xxhash64(*_CONTENT_KEY))
        for rows in (entries.rows, sources)
    )
    occurrences_df = tagged_sources_df.selectExpr("tag", "1 AS offers").union(
        tagged_entries_df.selectExpr("tag", "0")
    )
    tags_df = occurrences_df.groupBy("tag").agg(
        expr("sum(offers) = 1 AND min(offers) = 0 AS is_sole")
    )
    ambiguous_tags = counted(tags_df.filter("NOT is_sole").select("tag"))
    if not ambiguous_tags.is_small:
        return semi_join_on_origin(entries.rows, sources)
    # At most one origin is selected per ambiguous digest, so these can be broadcast too and one pass is enough.
    selected_origins_df = _deduplicate_by_content(
        tagged_entries_df.join(ambiguous_tags.hinted(), "tag", "left_semi"), origin
    ).select(*origin)
    return (
        tagged_sources_df.join(
            ambiguous_tags.hinted().withColumn("is_contested", lit(True)), "tag", "left"
        )
        .join(
            broadcast(selected_origins_df.withColumn("is_chosen", lit(True))),
            list(origin),
            "left",
        )
        .filter("is_contested IS NULL OR is_chosen")
    )


def _write(payloads: DataFrame, folder: str) -> None:
    compressed_writer(payloads).options(**_SHA256_BLOOM_FILTER_OPTIONS).partitionBy(
        "kind"
    ).parquet(folder)
