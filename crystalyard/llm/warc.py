"""Read and write web pages as WARC 1.1 archives with payload deduplication and a capture index.

Each record is a separate gzip member, so it can be fetched with a single range read. Each task attempt
writes its own file, and only the attempts that Spark commits are indexed.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    nullif,
    sha2,
    struct,
    to_json,
)

from crystalyard.llm.capture_index import escape_url, write_index
from crystalyard.llm.corpus import SKEW_THRESHOLD_ROWS
from crystalyard.llm.workers import (
    SLICE_BYTES,
    ddl_to_arrow_type,
    create_file,
    open_file,
    distribute_package,
    iter_text_slices,
)
from crystalyard.operators.skew import fits_broadcast, salted_lookup
from crystalyard.session import checkpoint_to_parquet, task_count
from crystalyard.sources import files

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MISSING_URL_PLACEHOLDER = "urn:x-page:no-url"
_EXTENT_BYTES = 1 << 18
_WRITE_RESULT_SCHEMA = "url string, record_id string, source_id string, filename string, page_id long, offset long, length long"
_READ_RESULT_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and index them by URL.

    The payload is the full HTML in UTF-8, or empty if it is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the smallest ``page_id`` becomes a response record and the others become
    revisit records. Null IDs sort last and URLs break ties; exact duplicates of the selected row are also
    responses. URLs are escaped with ``escape_url``, and pages without a URL are indexed under null. Other
    columns are ignored, and empty input produces an archive with no records. ``captured_at`` defaults
    to the current time.
    """
    spark = pages.sparkSession
    if files.exists(spark, posixpath.join(folder, "index")):
        raise FileExistsError(f"{folder} already holds an archive")
    distribute_package(spark)
    uri = files.to_arrow_uri(spark, folder)
    capture_time = (captured_at or datetime.now()).astimezone(UTC)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    schema = pa.schema(ddl_to_arrow_type(_WRITE_RESULT_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = (
            f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        )
        with create_file(f"{uri}/{filename}") as file:
            for batch in (
                batch[rows]
                for batch in chain([first_batch], batches)
                for rows in iter_text_slices(batch["payload"])
            ):
                for page in (batch_pages := batch.to_pylist()):
                    member = gzip.compress(
                        _serialize_record(page, warc_date), compresslevel=5, mtime=0
                    )
                    page.update(
                        filename=filename, offset=file.tell(), length=file.write(member)
                    )
                yield pa.RecordBatch.from_pylist(batch_pages, schema)

    write_results = checkpoint_to_parquet(
        _with_revisit_sources(pages, min_revisit_bytes, warc_date).mapInArrow(
            write_partition, _WRITE_RESULT_SCHEMA
        )
    )
    write_index(_build_index_entries(write_results), folder, capture_time)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records for index entries as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    Revisit records resolve to the payload of the response they refer to. Entries are partitioned by file
    and byte range and sorted by offset, so each task reads a few ranges sequentially.
    """
    spark = captures.sparkSession
    distribute_package(spark)
    uri = files.to_arrow_uri(spark, folder)
    schema = pa.schema(ddl_to_arrow_type(_READ_RESULT_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_archive = lru_cache(maxsize=16)(
            lambda filename: open_file(f"{uri}/{filename}")
        )

        @lru_cache(maxsize=8)
        def read_record(
            filename: str, offset: int, length: int
        ) -> tuple[dict[str, str], bytes]:
            return parse_record(
                gzip.decompress(open_archive(filename).read_at(length, offset))
            )

        pages, n_bytes = [], 0
        for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
            fields, payload = read_record(**capture["record"])
            if fields["WARC-Type"] == "revisit":
                _, payload = read_record(**capture["original"])
            pages.append(_to_page_row(fields, payload))
            if (
                n_bytes := n_bytes + len(payload) + capture["record"]["length"]
            ) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(pages, schema)
                pages, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, schema)

    return (
        captures.select("record", "original")
        .repartition(
            task_count(spark),
            "record.filename",
            expr(f"record.offset DIV {_EXTENT_BYTES}"),
        )
        .sortWithinPartitions("record.filename", "record.offset")
        .mapInArrow(read_partition, _READ_RESULT_SCHEMA)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an uncompressed WARC record into its header fields and HTTP message body."""
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC record at this place")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _with_revisit_sources(
    pages: DataFrame, min_revisit_bytes: int, warc_date: str
) -> DataFrame:
    """Add a ``record_id`` to each page and, for revisits, ``source_*`` columns identifying the original response."""
    records = pages.select(
        col("page_id").cast("long"),
        escape_url(col("url")).alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    records = records.withColumn(
        "record_id", md5(to_json(struct("page_id", "url", "digest", lit(warc_date))))
    )
    originals = checkpoint_to_parquet(
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("min(struct(page_id IS NULL, page_id, url, record_id)) AS first"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr(
            "digest",
            "first.page_id AS source_page",
            "first.url AS source_url",
            "first.record_id AS source_id",
        )
    )
    if fits_broadcast(originals):
        joined = records.join(broadcast(originals), "digest", "left")
    else:
        joined = salted_lookup(
            records, originals, ["digest"], min_rows=SKEW_THRESHOLD_ROWS
        )
    return joined.withColumn("source_id", nullif("source_id", "record_id"))


def _build_index_entries(write_results: DataFrame) -> DataFrame:
    """Build index entries with the location of each ``record`` and, for revisits, of the ``original`` response."""
    entries = write_results.withColumn("record", struct("filename", "offset", "length"))
    responses = entries.filter("source_id IS NULL")
    revisits = entries.filter("source_id IS NOT NULL")
    response_locations = responses.groupBy(col("record_id").alias("source_id")).agg(
        F.min("record").alias("original")
    )
    resolved_revisits = salted_lookup(
        revisits, response_locations, ["source_id"], min_rows=SKEW_THRESHOLD_ROWS
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "url", "page_id", "record", "original"
    )


def _serialize_record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["source_id"] is not None
    payload = page["payload"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_uri(page["record_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] or _MISSING_URL_PLACEHOLDER,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_uri(page["source_id"]),
            "WARC-Refers-To-Target-URI": page["source_url"] or _MISSING_URL_PLACEHOLDER,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": page["source_page"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_uri(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _to_page_row(fields: dict[str, str], payload: bytes) -> dict:
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = (
        None
        if fields["WARC-Target-URI"] == _MISSING_URL_PLACEHOLDER
        else fields["WARC-Target-URI"]
    )
    return dict(
        page_id=page_id,
        url=url,
        record_type=fields["WARC-Type"],
        refers_to=refers_to,
        payload=payload,
    )
