"""Expressions for download payloads, which are stored, sized and hashed without modification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, octet_length, sha2


def payload() -> Column:
    """Return an artifact response's bytes: ``content`` for images, otherwise ``body`` as UTF-8. Null becomes empty."""
    return expr("coalesce(IF(kind = 'image', content, CAST(body AS BINARY)), X'')")


def size_in_bytes(data: Column | str) -> Column:
    """Return the size of a payload in bytes."""
    return octet_length(data).cast("bigint")


def fingerprint(data: Column | str) -> list[Column]:
    """Return the ``n_bytes`` and ``sha256`` columns for a payload."""
    return [size_in_bytes(data).alias("n_bytes"), sha2(data, 256).alias("sha256")]
