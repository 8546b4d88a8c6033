"""Read and write datasets as CSV that other tools can parse losslessly.

Files are UTF-8 with a header. Fields are never trimmed and are quoted where needed, with inner quotes
doubled. Nulls are written as empty fields, so an empty string is read back as null. Each dataset is a
directory of part files, so that it can be written in parallel.

Spark cannot split a file that may contain multiline records. The few rows with line breaks are therefore
written to separate small part files, which keeps all other part files splittable.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    desc,
    from_csv,
    inline,
    lit,
    pmod,
    xxhash64,
)

from crystalyard.functions.tsv import STANDARD_PROPERTIES, Property
from crystalyard.operators.skew import size_aware_lookup
from crystalyard.session import observe_metrics, run_concurrently, task_count
from crystalyard.sources import files
from crystalyard.sources.csv_records import read_csv_records
from crystalyard.sources.versions import Versions

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": "", "lineSep": "\n"}
_READ_OPTIONS = {**_CSV_OPTIONS, "mode": "FAILFAST"}
_READ_TYPE_OVERRIDES = {"bigint": "decimal(20, 0)"}

# Commit marker, written last. It also tells readers that multiline rows are in separate part files.
_COMPLETE = "_COMPLETE"
_MULTILINE_PART_PREFIX = "part-multiline-"
_ROWS_PER_MULTILINE_PART = 200_000
_STAGING_SUFFIX = ".successor"


def build_dataset_layout(
    properties: Sequence[Property] = STANDARD_PROPERTIES,
) -> tuple[Property, ...]:
    """Return the columns of a dataset file, in order."""
    return (Property("id"), *properties, Property("reduced_formula"))


DATASET_LAYOUT = build_dataset_layout()
RUN_DATASET_LAYOUT = (
    Property("run_id", "bigint"),
    Property("dataset_path"),
    *DATASET_LAYOUT,
)

_RUN_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in RUN_DATASET_LAYOUT)
_WRITER_SCHEMA = "run_id bigint, started_at timestamp, dataset_path string"
_VERSION_EXPR = (
    "bigint(regexp_extract(_metadata.file_path, '.*/version=([0-9]+)/')) AS version"
)


def write_dataset_csv(
    df: DataFrame, path: str, layout: Sequence[Property] = DATASET_LAYOUT
) -> DataFrame:
    """Overwrite the dataset at ``path`` and return the written rows, read back from storage.

    The previous output stays in place until the new one is complete. It is then moved to the sibling
    ``_history`` directory, so that rows omitted by a resumed run can be recovered. If the job fails at any
    point, ``read_dataset_csv`` returns either the old or the new dataset in full. The input is evaluated
    twice if any row contains a line break, so checkpoint it if it is expensive to compute.
    """
    spark = df.sparkSession
    renamed_df = _with_header_names(df, layout)
    history_dir, name = _get_history_location(path)
    staging_dir = posixpath.join(
        history_dir,
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{name}{_STAGING_SUFFIX}",
    )
    observed_df, observation = observe_metrics(
        renamed_df, n_spanning=count_if(_is_multiline(layout))
    )
    observed_df.filter(~_is_multiline(layout)).write.options(**_WRITE_OPTIONS).csv(
        staging_dir
    )
    if observation.get["n_spanning"]:
        multiline_dir = posixpath.join(staging_dir, "_apart")
        options = {**_WRITE_OPTIONS, "maxRecordsPerFile": _ROWS_PER_MULTILINE_PART}
        renamed_df.filter(_is_multiline(layout)).hint("rebalance").write.options(
            **options
        ).csv(multiline_dir)
        for part in files.names_in(spark, multiline_dir, prefix="part-"):
            files.move(
                spark,
                f"{multiline_dir}/{part}",
                f"{staging_dir}/{part.replace('part-', _MULTILINE_PART_PREFIX)}",
            )
    files.touch(spark, posixpath.join(staging_dir, _COMPLETE))
    promote_staged_datasets(spark, path)
    return _read_single_dataset(spark, path, layout)


def promote_staged_datasets(spark: SparkSession, path: str) -> None:
    """Move each complete staged dataset to ``path``, oldest first, archiving the output it replaces."""
    for staging_dir in _list_staged_datasets(spark, path):
        if files.exists(spark, path):
            files.move(spark, path, staging_dir.removesuffix(_STAGING_SUFFIX))
        files.move(spark, staging_dir, path)


def read_dataset_csv(
    spark: SparkSession,
    paths: Sequence[str],
    layout: Sequence[Property] = DATASET_LAYOUT,
) -> DataFrame:
    """Read datasets with an explicit schema, keeping IDs as strings and splitting large files across tasks.

    A path may also be a file or directory written by an external tool. Integers may be formatted
    like ``5.0``, as tools without nullable integer types write them.
    """
    resolved_paths = [
        max(_list_staged_datasets(spark, path), default=path) for path in paths
    ]
    native_paths = [
        path
        for path in resolved_paths
        if files.exists(spark, posixpath.join(path, _COMPLETE))
    ]
    dfs = [_read_single_dataset(spark, path, layout) for path in native_paths]
    if external_paths := [path for path in resolved_paths if path not in native_paths]:
        options = {name: str(value) for name, value in _READ_OPTIONS.items()}
        parsed_df = read_csv_records(spark, external_paths).select(
            inline(array(from_csv("record", _build_read_schema(layout), options)))
        )
        dfs.append(_cast_to_layout(parsed_df, layout))
    return reduce(DataFrame.union, dfs)


class DatasetArchive:
    """Append-only CSV archive of every run's dataset, with last-writer-wins reads per dataset path.

    Each save adds one version containing the runs' rows and a small ``writers`` table that lists those
    runs. Existing files are never modified. A directory per dataset would produce millions of small files,
    so datasets share files, partitioned by a hash bucket of the path. Reading one dataset scans one bucket.
    Multiline rows are stored in separate partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def save(self, df: DataFrame, writers_df: DataFrame) -> None:
        """Save the rows of the runs in ``writers_df``. A run may have no rows, and saving it again replaces it."""
        n_buckets = task_count(self.spark)
        bucketed_df = (
            _with_header_names(df, RUN_DATASET_LAYOUT)
            .selectExpr(
                "*",
                f"{n_buckets} AS buckets",
                f"pmod(xxhash64(dataset_path), {n_buckets}) AS bucket",
            )
            .withColumn("multiline", _is_multiline(RUN_DATASET_LAYOUT))
            .hint("rebalance", "bucket")
        )
        writer = bucketed_df.write.partitionBy(
            "multiline", "buckets", "bucket"
        ).options(**_WRITE_OPTIONS)
        with self.versions.create(covers_from=None) as version_dir:
            run_concurrently(
                self.spark,
                lambda: writer.csv(f"{version_dir}/rows"),
                lambda: writers_df.select(
                    "run_id", "started_at", "dataset_path"
                ).write.parquet(f"{version_dir}/writers"),
            )

    def load(self, dataset_path: str) -> DataFrame:
        """Return the rows of the latest run that wrote to ``dataset_path``."""
        writers_df = self._writers().filter(col("dataset_path") == dataset_path)
        latest_writer = writers_df.orderBy(
            desc("started_at"), desc("run_id"), desc("version")
        ).first()
        if latest_writer is None:
            return files.empty_dataframe(self.spark, _RUN_SCHEMA)
        bucket_filter = col("bucket") == pmod(xxhash64(lit(dataset_path)), "buckets")
        df = self._rows(
            [f"{self.versions.path}/version={latest_writer.version}"], bucket_filter
        )
        return df.filter(col("run_id") == latest_writer.run_id).drop("version")

    def all_runs(self) -> DataFrame:
        """Return the rows of every run, including runs whose path was overwritten by a later run."""
        df = self._rows(version_dirs := self.versions.current())
        if len(version_dirs) > 1:
            latest_versions_df = (
                self._writers().groupBy("run_id").agg(F.max("version").alias("version"))
            )
            df = size_aware_lookup(
                df,
                latest_versions_df,
                ["run_id", "version"],
                "left_semi",
                costly_rows=True,
            )
        return df.drop("version")

    def _rows(
        self, version_dirs: Sequence[str], bucket_filter: Column | None = None
    ) -> DataFrame:
        """Read the given versions and add a ``version`` column. ``bucket_filter`` requires a single version."""
        df = files.empty_dataframe(self.spark, f"{_RUN_SCHEMA}, version bigint")
        for multiline in ("false", "true"):
            partition_dirs = [
                f"{version_dir}/rows/multiline={multiline}"
                for version_dir in version_dirs
            ]
            if paths := [
                files.verbatim(folder)
                for folder in partition_dirs
                if files.exists(self.spark, folder)
            ]:
                reader = _build_csv_reader(self.spark, RUN_DATASET_LAYOUT)
                raw_df = reader.csv(
                    paths,
                    multiLine=multiline,
                    recursiveFileLookup=bucket_filter is None,
                )
                df = df.union(
                    _cast_to_layout(
                        (
                            raw_df
                            if bucket_filter is None
                            else raw_df.filter(bucket_filter)
                        ),
                        RUN_DATASET_LAYOUT,
                        _VERSION_EXPR,
                    )
                )
        return df

    def _writers(self) -> DataFrame:
        paths = [
            files.verbatim(f"{version_dir}/writers")
            for version_dir in self.versions.current()
        ]
        if not paths:
            return files.empty_dataframe(
                self.spark, f"{_WRITER_SCHEMA}, version bigint"
            )
        return (
            self.spark.read.schema(_WRITER_SCHEMA)
            .parquet(*paths)
            .selectExpr("*", _VERSION_EXPR)
        )


def _with_header_names(df: DataFrame, layout: Sequence[Property]) -> DataFrame:
    return df.selectExpr(*(f"`{field.column}` AS `{field.name}`" for field in layout))


def _is_multiline(layout: Sequence[Property]) -> Column:
    combined_text = concat_ws(
        "", *(f"`{field.name}`" for field in layout if field.type == "string")
    )
    return combined_text.contains("\n") | combined_text.contains("\r")


def _get_history_location(path: str) -> tuple[str, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_history"), name


def _list_staged_datasets(spark: SparkSession, path: str) -> list[str]:
    history_dir, name = _get_history_location(path)
    staged_names = sorted(files.names_in(spark, history_dir, suffix=_STAGING_SUFFIX))
    staging_dirs = (
        posixpath.join(history_dir, staged_name)
        for staged_name in staged_names
        if staged_name.partition("-")[2] == name + _STAGING_SUFFIX
    )
    return [
        folder
        for folder in staging_dirs
        if files.exists(spark, posixpath.join(folder, _COMPLETE))
    ]


def _read_single_dataset(
    spark: SparkSession, path: str, layout: Sequence[Property]
) -> DataFrame:
    escaped_path = files.verbatim(path)
    df = _build_csv_reader(spark, layout).csv(
        escaped_path, pathGlobFilter="part-[0-9]*"
    )
    if files.names_in(spark, path, prefix=_MULTILINE_PART_PREFIX):
        df = df.union(
            _build_csv_reader(spark, layout).csv(
                escaped_path,
                pathGlobFilter=f"{_MULTILINE_PART_PREFIX}*",
                multiLine=True,
            )
        )
    return _cast_to_layout(df, layout)


def _build_csv_reader(
    spark: SparkSession, layout: Sequence[Property]
) -> DataFrameReader:
    return spark.read.schema(_build_read_schema(layout)).options(**_READ_OPTIONS)


def _build_read_schema(layout: Sequence[Property]) -> str:
    return ", ".join(
        f"`{field.name}` {_READ_TYPE_OVERRIDES.get(field.type, field.type)}"
        for field in layout
    )


def _cast_to_layout(
    df: DataFrame, layout: Sequence[Property], *extra_exprs: str
) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.type}) AS `{field.column}`"
            for field in layout
        ),
        *extra_exprs,
    )
