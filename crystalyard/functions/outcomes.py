"""Expressions that classify the outcome of a request from its raw response columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from crystalyard.functions.search_xml import has_idnums, idnums_text

# Values sent by the service: the content type of search responses and the quota-exceeded error message.
XML_CONTENT_TYPE = "application/xml"
QUOTA_MESSAGE = "Cif download limit exceeded"


def is_http_ok() -> Column:
    """Check whether the HTTP status is exactly 200. Never null."""
    return expr("status <=> 200")


def is_xml() -> Column:
    """Check whether a search response has an XML content type."""
    return col("content_type").contains(XML_CONTENT_TYPE)


def is_structure_download() -> Column:
    """Check whether an artifact response is a successful CIF download, the only event that the ledger records."""
    return expr("kind = 'cif' AND status <=> 200")


def quota_exceeded() -> Column:
    """Check whether a CIF request was rejected because the account exceeded its download quota."""
    return expr("kind = 'cif' AND status = 403") & col("body").contains(QUOTA_MESSAGE)


def transport_outcome() -> Column:
    """Classify a response as ``ok``, ``http_error``, or ``network_error`` if the status is null."""
    return expr(
        "IF(status IS NULL, 'network_error', IF(status = 200, 'ok', 'http_error'))"
    )


def artifact_outcome() -> Column:
    """Return ``quota_exceeded`` for a download rejected over quota, otherwise its transport outcome."""
    return when(quota_exceeded(), "quota_exceeded").otherwise(transport_outcome())


def search_outcome() -> Column:
    """Return ``ok`` if a search response lists at least one entry ID, otherwise the first failure reason."""
    ids_text = idnums_text("body")
    body_outcome = (
        when(ids_text.rlike(r"(?<!\S)[0-9]++(?!\S)"), "ok")
        .when(ids_text.rlike(r"\S"), "no_valid_ids")
        .when(has_idnums("body"), "empty_idnums")
        .otherwise("no_idnums")
    )
    return (
        when(~is_http_ok(), transport_outcome())
        .when(is_xml(), body_outcome)
        .otherwise("bad_content_type")
    )
