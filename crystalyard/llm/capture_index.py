"""A two-level CDXJ index that maps URLs to record locations in an archive.

Each capture is a line ``<key> <timestamp> <JSON>`` whose key has the host reversed, so that a domain
and its subdomains sort together. Spark range-partitions and sorts the lines into *parts*. Each part has a file
of gzip blocks and a block index with the first and last key of each block. A lookup binary-searches the
block index, range-reads the matching blocks and binary-searches within them.

The ``index/parts`` table has one row per sorted partition and is the only data collected to the driver.
Lines are unique, so the captures of a hot URL spread across many parts and tasks, which avoids skew.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    nvl,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from crystalyard.llm.workers import create_file, open_file, distribute_package
from crystalyard.session import task_count
from crystalyard.sources import files

LINES_PER_BLOCK = 256

_LOCATION_SCHEMA = "struct<filename: string, offset: long, length: long>"
_CAPTURE_SCHEMA = (
    f"url string, page_id long, record {_LOCATION_SCHEMA}, original {_LOCATION_SCHEMA}"
)
# Skips the scheme and userinfo, then captures the host, any port other than 80 or 443, the path and the query.
_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"([^/?#]*?)(?::(?:80|443)|(:[0-9]+))?(?=[/?#]|\z)([^?#]*)\??([^#]*)"
)
_ROWS_PER_BATCH = 4096


def escape_url(url: Column) -> Column:
    """Percent-encode spaces and strip control characters so that the URL is safe in headers and index lines."""
    printable = regexp_replace(make_valid_utf8(url.cast("string")), r"[\x00-\x1F]", "")
    return nullif(replace(printable, lit(" "), lit("%20")), lit(""))


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key: ``https://www.Example.com/a?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``.

    Any string produces a key; null maps to ``)/``.
    """
    host, port, path, query = (
        regexp_extract(nvl(escape_url(url), lit("")), _URL_PATTERN, n)
        for n in range(1, 5)
    )
    labels = split(regexp_replace(lower(host), r"^www[0-9]*\.|\.\z", ""), r"\.")
    sorted_query = when(
        query != "", concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    )
    normalized_path = when(path == "", "/").otherwise(path)
    return concat_ws(
        "",
        array_join(reverse(labels), ","),
        port,
        lit(")"),
        normalized_path,
        sorted_query,
    )


def write_index(
    captures: DataFrame,
    base_dir: str,
    timestamp: datetime,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write an index of ``url``, ``page_id``, ``record`` and ``original`` rows to ``<base_dir>/index``."""
    distribute_package(captures.sparkSession)
    uri = files.to_arrow_uri(captures.sparkSession, posixpath.join(base_dir, "index"))

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        block_index = []
        lines = chain.from_iterable(
            batch["line"].to_pylist() for batch in chain([first_batch], batches)
        )
        with create_file(f"{uri}/{name}.cdxj.gz") as file:
            for block in batched(lines, lines_per_block):
                content = gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(),
                    compresslevel=5,
                    mtime=0,
                )
                block_index.append(
                    (
                        block[0].partition(" ")[0],
                        block[-1].partition(" ")[0],
                        file.tell(),
                        len(content),
                    )
                )
                file.write(content)
        with create_file(f"{uri}/{name}.idx") as file:
            file.write(
                "".join(
                    "{} {} {} {}\n".format(*entry) for entry in block_index
                ).encode()
            )
        yield pa.record_batch(
            {
                "first_key": [block_index[0][0]],
                "last_key": [block_index[-1][1]],
                "part": [name],
            }
        )

    line = concat_ws(
        " ", url_key(col("url")), lit(f"{timestamp:%Y%m%d%H%M%S}"), to_json(struct("*"))
    )
    sorted_lines = (
        captures.select(line.alias("line"))
        .repartitionByRange("line")
        .sortWithinPartitions("line")
    )
    parts = sorted_lines.mapInArrow(
        write_part, "first_key string, last_key string, part string"
    )
    parts.write.parquet(posixpath.join(base_dir, "index", "parts"))


def lookup_urls(urls: DataFrame, base_dir: str) -> DataFrame:
    """Return each capture whose key matches any ``url``, once. URLs missing from the archive produce no rows."""
    keys = urls.select(url_key(col("url")).alias("key")).distinct()
    return _scan_ranges(
        keys.selectExpr("key || ' ' AS low", "key || '!' AS high"), base_dir
    )


def lookup_domains(domains: DataFrame, base_dir: str) -> DataFrame:
    """Return the distinct captures from each ``domain`` and its subdomains, on any port."""
    hosts = domains.select(
        substring_index(url_key(col("domain")), ")", 1).alias("host")
    ).distinct()
    host_delimiters = hosts.selectExpr("host", "explode(array(')', ',', ':')) AS mark")
    ranges = host_delimiters.selectExpr(
        "host || mark AS low", "host || char(ascii(mark) + 1) AS high"
    )
    return _scan_ranges(ranges, base_dir).distinct()


def _scan_ranges(ranges: DataFrame, base_dir: str) -> DataFrame:
    """Return the captures whose index lines fall in each half-open range ``[low, high)``."""
    spark = ranges.sparkSession
    index_dir = posixpath.join(base_dir, "index")
    distribute_package(spark)
    uri = files.to_arrow_uri(spark, index_dir)
    manifest = spark.read.parquet(
        files.verbatim(posixpath.join(index_dir, "parts"))
    ).collect()
    parts = spark.sparkContext.broadcast(
        sorted((first.encode(), last.encode(), name) for first, last, name in manifest)
    )

    def route_to_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routed = (
            (name, *bounds)
            for bounds in _rows(batches)
            for *_, name in _overlapping_entries(parts.value, *bounds)
        )
        return _to_record_batches(routed, ["part", "low", "high"])

    def search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in groupby(_rows(batches), itemgetter(0)):
            yield from _to_record_batches(
                zip(_scan_index_part(f"{uri}/{name}", map(itemgetter(1, 2), rows))),
                ["line"],
            )

    return (
        ranges.selectExpr("binary(low)", "binary(high)")
        .mapInArrow(route_to_parts, "part string, low binary, high binary")
        .repartition(task_count(spark), "part")
        .sortWithinPartitions("part", "low")
        .mapInArrow(search_parts, "line binary")
        .selectExpr(
            f"inline(array(from_json(split(string(line), ' ', 3)[2], '{_CAPTURE_SCHEMA}')))"
        )
    )


def _scan_index_part(
    uri: str, ranges: Iterable[tuple[bytes, bytes]]
) -> Iterator[bytes]:
    with open_file(f"{uri}.idx") as file:
        block_index = [entry.split(b" ") for entry in file.read().splitlines()]
    with open_file(f"{uri}.cdxj.gz") as file:

        @lru_cache(maxsize=1)
        def read_block(offset: int, length: int) -> list[bytes]:
            return gzip.decompress(file.read_at(length, offset)).splitlines()

        for low, high in ranges:
            for *_, offset, length in _overlapping_entries(block_index, low, high):
                lines = read_block(int(offset), int(length))
                yield from lines[bisect_left(lines, low) : bisect_left(lines, high)]


def _overlapping_entries(
    entries: Sequence[Sequence], low: bytes, high: bytes
) -> Sequence[Sequence]:
    """Filter sorted ``(first_key, last_key, ...)`` entries to those that may contain lines in ``[low, high)``."""
    start = bisect_left(entries, low, key=lambda entry: entry[1] + b" ")
    return entries[
        start : bisect_left(entries, high, start, key=lambda entry: entry[0] + b" ")
    ]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )


def _to_record_batches(
    rows: Iterable[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(pa.array, zip(*chunk))), names)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )
