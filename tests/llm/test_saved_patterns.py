"""Tests for applying saved PII context patterns to later batches. All phone numbers are synthetic."""

from __future__ import annotations

import math

import pyarrow as pa

from crystalyard.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    mask_personal_data,
)
from tests.compare import sort_rows, physical_plan, rows
from tests.llm.corpora import make_documents_df, table


def listed(spark, patterns):
    return table(
        spark, patterns, pattern=pa.string(), kind=pa.string(), confidence=pa.float64()
    )


def test_saved_patterns_mask_batch_without_seeds(spark, tmp_path):
    corpus_df = make_documents_df(
        spark,
        [(number, f"Please ring me +1 202 555 01{number:02d}") for number in range(30)],
    )
    learn_patterns(corpus_df, BootstrapConfig(iterations=1)).write.parquet(
        str(tmp_path / "patterns")
    )
    unchanged_rows = [(2, "Order 555-0199 has shipped"), (3, None), (None, "")]
    batch_df = make_documents_df(
        spark, [(1, "Do ring me 555-0199 tonight"), *unchanged_rows]
    )
    masked_df = mask_personal_data(
        batch_df, patterns=spark.read.parquet(str(tmp_path / "patterns"))
    )
    assert rows(masked_df.select("doc_id", "text")) == sort_rows(
        [(1, "Do ring me [PHONE] tonight"), *unchanged_rows]
    )
    assert "Python" not in physical_plan(masked_df)


def test_invalid_patterns_are_ignored_and_seeds_are_always_detected(spark):
    batch_df = make_documents_df(
        spark,
        [
            (
                1,
                "fax 555-0101, tel 555-0102, ref 555-0103, box 555-0104, or a@example.org",
            )
        ],
    )
    valid_patterns = [
        ("fax _", "phone", 0.8),
        ("fax _", "phone", 0.8),
        ("fax _", "card", 0.75),
    ]
    invalid_patterns = [
        ("tel _", "phone", 0.5),
        ("ref _", "name", 1.0),
        ("box _", "ip", math.nan),
        (None, "ip", 1.0),
    ]
    seed_span = ("email", 59, 72, None, 1.0)
    for patterns, expected in [
        (
            valid_patterns + invalid_patterns,
            [seed_span, ("phone", 4, 12, "fax _", 0.8)],
        ),
        ([], [seed_span]),
    ]:
        (row,) = find_personal_data(
            batch_df, patterns=listed(spark, patterns)
        ).collect()
        assert row.spans == expected
