"""Parse property responses, whose TSV rows map to the requested IDs by position only.

``scanner`` is the parser that splits a body into records and fields. Free-text properties require
``tsv.QUOTE_AWARE_PARSER``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, get, lit, size, when

from crystalyard.functions.outcomes import is_http_ok, transport_outcome
from crystalyard.functions.tsv import (
    PLAIN_PARSER,
    STANDARD_PROPERTIES,
    STRUCTURED_FORMULA,
    Property,
    TsvParser,
)
from crystalyard.operators.responses import filter_accepted_responses
from crystalyard.operators.skew import newest

VALUES = [prop.column for prop in STANDARD_PROPERTIES]
ARRIVAL_ORDER = ["received_at", "chunk_id", "pos"]


def parse_property_rows(
    chunks: DataFrame,
    properties: Sequence[Property] = STANDARD_PROPERTIES,
    scanner: TsvParser = PLAIN_PARSER,
) -> DataFrame:
    """Parse every HTTP 200 response into typed rows, even if its row count does not match the request."""
    parsed = parse_and_validate_chunks(
        filter_accepted_responses(chunks).dropDuplicates(["chunk_id"]), scanner
    )
    lineage = ["chunk_id", expr("place + 1 AS pos")]
    return _decode_properties(
        parsed,
        "posexplode(records) AS (place, record)",
        "record",
        lineage,
        properties,
        scanner,
    )


def parse_and_validate_chunks(
    chunks: DataFrame, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Replace ``body`` with its ``header`` fields and data ``records``, and add validation columns.

    Adds ``n_ids``, ``n_rows``, ``verdict`` (see ``check_chunk_row_counts``) and ``has_formula``, which
    indicates whether the header includes the formula column.
    """
    verdict = when(~is_http_ok(), transport_outcome()).otherwise(
        expr(
            "IF(n_rows < n_ids, 'too_few_rows', IF(n_rows > n_ids, 'too_many_rows', 'ok'))"
        )
    )
    body_columns = {
        "header": scanner.fields(get("body", 0)),
        "records": expr("slice(body, 2, size(body))"),
    }
    return (
        chunks.withColumn("body", scanner.records("body"))
        .withColumns(body_columns)
        .selectExpr(
            "* EXCEPT (body)",
            "size(ids) AS n_ids",
            "IF(status = 200, size(records), NULL) AS n_rows",
        )
        .withColumns(
            {
                "verdict": verdict,
                "has_formula": scanner.header_index("header", STRUCTURED_FORMULA) >= 0,
            }
        )
    )


def check_chunk_row_counts(
    chunks: DataFrame, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Compare each response's row count with its requested ID count. Only ``ok`` verdicts are accepted."""
    return (
        parse_and_validate_chunks(chunks, scanner)
        .select("chunk_id", "run_id", "n_ids", "n_rows", "verdict")
        .distinct()
    )


def filter_accepted_chunks(
    chunks: DataFrame, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Return the HTTP 200 responses with exactly one row per requested ID."""
    return filter_accepted_responses(chunks).filter(_row_count_matches(scanner))


def filter_miscounted_chunks(
    chunks: DataFrame, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Return the HTTP 200 responses with too few or too many rows."""
    return filter_accepted_responses(chunks).filter(~_row_count_matches(scanner))


def flag_formula_headers(chunks: DataFrame) -> DataFrame:
    """Return each accepted response's ``run_id`` and whether its header has the formula column (``has_formula``)."""
    return parse_and_validate_chunks(filter_accepted_chunks(chunks)).select(
        "run_id", "has_formula"
    )


def attach_ids(
    chunks: DataFrame,
    properties: Sequence[Property] = STANDARD_PROPERTIES,
    scanner: TsvParser = PLAIN_PARSER,
) -> DataFrame:
    """Return the rows of accepted responses, each with the ``id`` requested at the same ``pos``.

    Responses are deduplicated first. IDs and records are then zipped within each row to avoid a join.
    Supports streaming DataFrames.
    """
    accepted_chunks = filter_accepted_chunks(chunks, scanner).dropDuplicates(
        ["chunk_id"]
    )
    return attach_ids_to_validated(
        parse_and_validate_chunks(accepted_chunks, scanner), properties, scanner
    )


def attach_ids_to_validated(
    accepted_chunks: DataFrame, properties: Sequence[Property], scanner: TsvParser
) -> DataFrame:
    """Attach IDs like ``attach_ids``, given the accepted rows from ``parse_and_validate_chunks``."""
    explode_sql = "posexplode(arrays_zip(ids, records)) AS (place, pair)"
    lineage = [
        "chunk_id",
        expr("place + 1 AS pos"),
        "run_id",
        "received_at",
        expr("pair.ids AS id"),
    ]
    return _decode_properties(
        accepted_chunks, explode_sql, "pair.records", lineage, properties, scanner
    )


def get_latest_properties(
    chunks: DataFrame,
    properties: Sequence[Property] = STANDARD_PROPERTIES,
    per: Sequence[str] = ("id",),
    scanner: TsvParser = PLAIN_PARSER,
) -> DataFrame:
    """Return the latest accepted values per ID, or per run and ID. Nulls are not filled from earlier rows."""
    latest = newest(attach_ids(chunks, properties, scanner), per, ARRIVAL_ORDER)
    return latest.select(*per, *(prop.column for prop in properties))


def get_latest_properties_with_lineage(
    chunks: DataFrame, scanner: TsvParser = PLAIN_PARSER
) -> DataFrame:
    """Like ``get_latest_properties``, but include the source chunk and the observation count per ID."""
    property_rows = attach_ids(chunks, scanner=scanner).drop("run_id")
    latest = newest(property_rows, ["id"], ARRIVAL_ORDER, count("*").alias("n_seen"))
    return latest.select("id", "chunk_id", *VALUES, "n_seen")


def add_missing_properties(df: DataFrame, properties: Sequence[Property]) -> DataFrame:
    """Add a typed null column for each property missing from ``df``."""
    missing = [prop for prop in properties if prop.column not in df.columns]
    return df.withColumns({prop.column: lit(None).cast(prop.type) for prop in missing})


def select_properties(
    df: DataFrame, properties: Sequence[Property] = STANDARD_PROPERTIES
) -> DataFrame:
    """Select ``id`` and the requested properties in order, filling missing columns with nulls."""
    return add_missing_properties(df, properties).select(
        "id", *(prop.column for prop in properties)
    )


def union_properties(*tables: DataFrame) -> DataFrame:
    """Union property tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def _row_count_matches(scanner: TsvParser) -> Column:
    return size(scanner.records("body")) - 1 == size("ids")


def _decode_properties(
    parsed_chunks: DataFrame,
    explode_sql: str,
    record_column: str,
    lineage: Sequence[Column | str],
    properties: Sequence[Property],
    scanner: TsvParser,
) -> DataFrame:
    """Find each property's index in the response header, then explode the records and extract the values."""
    index_columns = {prop: f"_index_of_{prop.column}" for prop in properties}
    values = [
        scanner.field_value("fields", index, prop).alias(prop.column)
        for prop, index in index_columns.items()
    ]
    return (
        parsed_chunks.withColumns(
            {
                index: scanner.header_index("header", prop)
                for prop, index in index_columns.items()
            }
        )
        .selectExpr("*", explode_sql)
        .withColumn("fields", scanner.fields(record_column))
        .select(*lineage, *values)
    )
