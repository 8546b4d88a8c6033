"""Tests for PII seed detection against reference regexes and for pattern bootstrapping. All PII is synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit, size

from crystalyard.llm import personal_data, queries
from crystalyard.llm.personal_data import BootstrapConfig
from crystalyard.llm.spans import format_spans
from tests.compare import sort_rows, physical_plan, rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
)
from tests.tables import get_scale_dir

CARD_NUMBER = "4111111111111111"
NO_DISCOVERY = BootstrapConfig(min_confidence=1.0)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card_number(found: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(found)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


SEED_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 8 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_seed_spans(text: str | None) -> str:
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (regex, is_valid) in SEED_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    )


def embed_in_documents(*sentences: str) -> list[tuple[int, str]]:
    return [
        (n, f"{generate_text(n, 20)} {sentence} {generate_text(-n - 0.5, 9)}")
        for n, sentence in enumerate(sentences)
    ]


# "ring" co-occurs with seeds, so the first iteration learns it and discovers the local numbers.
# The second iteration learns "hotline" from those numbers, although it never co-occurs with a seed.
CHAINED_DOCUMENTS = embed_in_documents(
    *(f"ring +44 20 7946 {n:04d}" for n in range(60)),
    *(f"ring (555) 010-{n:04d}" for n in range(20)),
    *(f"Hotline: (555) 010-{n:04d}" for n in range(20)),
    "hotline 0800/555019",
    *(f"write to user{n}@example.org" for n in range(12)),
    "WRITE TO jo.doe [at] example [dot] org",
    *(f"order 2024-{n:06d}" for n in range(50)),
    *(f"order +44 20 7946 {n:04d}" for n in range(9)),
)


def discover_identifiers(
    spark, documents, config: BootstrapConfig = BootstrapConfig()
) -> set[tuple[str, str]]:
    spans_df = personal_data.find_personal_data(
        make_documents_df(spark, documents), config
    ).selectExpr("doc_id", "inline(spans)")
    spans = rows(
        spans_df.where("pattern IS NOT NULL").select("doc_id", "kind", "start", "end")
    )
    return {
        (kind, dict(documents)[doc_id][start:end]) for doc_id, kind, start, end in spans
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        *"a_.@@-+ ()%é😀\n",
        "b.c",
        "@x.y",
        "1",
        "07",
        "256",
        "1.2",
        "10.0.0.1",
        "+49 30",
    ]
    fragments += ["555 1234", CARD_NUMBER[:8], CARD_NUMBER[8:]]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(4000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", f"{'0' * 30}1.2.3.4"]
    texts += [f"{CARD_NUMBER} 1234", "4111-1111 1111-1111"]
    texts += [
        "+1234567",
        "+12345678",
        f"+{'1' * 16}",
        "+1 2.3.4.5 67890@a.b",
        "0" * 19,
        "0" * 20,
        "٣.1.2.3",
    ]
    documents = [*enumerate(texts), *make_edge_case_documents()]
    result_df = personal_data.find_personal_data(
        make_documents_df(spark, documents), NO_DISCOVERY
    )
    expected = sort_rows(
        (doc_id, reference_seed_spans(text)) for doc_id, text in documents
    )
    assert rows(result_df.select("doc_id", format_spans(col("spans")))) == expected


def test_pathological_inputs_scan_in_linear_time_without_stack_overflow(spark):
    texts = [
        "x" * 500_000 + "@",
        "7" * 500_000,
        "1 " * 200_000 + "1x",
        "a@b" + ".c" * 200_000,
        "é a@b.c" * 20_000,
    ]
    result_df = personal_data.find_personal_data(
        make_documents_df(spark, enumerate(texts)), NO_DISCOVERY
    )
    span_stats = rows(
        result_df.selectExpr("doc_id", "size(spans)", "array_max(spans.end)")
    )
    assert span_stats == [
        (0, 0, None),
        (1, 0, None),
        (2, 0, None),
        (3, 1, 400_003),
        (4, 20_000, 140_000),
    ]


def test_bootstrapping_discovers_new_identifiers_and_patterns_iteratively(spark):
    first_iteration = {("phone", f"(555) 010-{n:04d}") for n in range(20)} | {
        ("email", "jo.doe [at] example [dot] org")
    }
    assert (
        discover_identifiers(spark, CHAINED_DOCUMENTS, BootstrapConfig(iterations=1))
        == first_iteration
    )
    assert discover_identifiers(spark, CHAINED_DOCUMENTS) == first_iteration | {
        ("phone", "0800/555019")
    }


def test_confidence_propagates_through_cooccurrence_graph(spark):
    patterns_df = personal_data.learn_patterns(
        make_documents_df(spark, CHAINED_DOCUMENTS)
    )
    pattern_stats = {pattern: rest for pattern, *rest in rows(patterns_df)}
    ring_confidence = 60 / (60 + 0.25 * 20 + 3)
    weighted_support = 20 * 0.95 * ring_confidence
    assert pattern_stats.keys() == {"ring _", "to _", "write to _", "hotline _"}
    assert pattern_stats["ring _"] == ["phone", pytest.approx(ring_confidence), 80, 1]
    assert pattern_stats["write to _"] == [
        "email",
        pytest.approx(12 / (12 + 0.25 + 3)),
        13,
        1,
    ]
    assert pattern_stats["hotline _"] == [
        "phone",
        pytest.approx(
            weighted_support / (weighted_support + 0.25 * (21 - weighted_support) + 3)
        ),
        21,
        2,
    ]


def test_duplicate_seeds_and_ambiguous_contexts_discover_no_identifiers(spark):
    footers = ["questions? ring +44 20 7946 0000"] * 600
    ambiguous = [
        f"see {seed}"
        for n in range(30)
        for seed in (f"user{n}@example.org", f"192.0.2.{n}")
    ]
    assert (
        discover_identifiers(
            spark,
            embed_in_documents(
                *footers, *ambiguous, "ring 555 0100", "see ticket-4711"
            ),
        )
        == set()
    )


def test_skewed_pattern_and_identifier_preserve_all_spans(spark):
    documents = embed_in_documents(
        *(f"ring +44 20 7946 {n:04d}" for n in range(20)), *["ring 555 0100"] * 900
    )
    result_df = personal_data.find_personal_data(make_documents_df(spark, documents))
    assert (
        rows(result_df.select(size("spans")).distinct()) == [(1,)]
        and result_df.count() == 920
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_masking_replaces_only_detected_spans_and_preserves_rows(spark):
    expected = {
        f"\ufeff😀 a@b.example, 192.0.2.1 or {CARD_NUMBER}.": "\ufeff😀 [EMAIL], [IP] or [CARD].",
        "x +1 192.0.2.1 55 y": "x [PHONE] y",
        "Please ring 555 0100, not order 555 0199.": "Please ring [PHONE], not order 555 0199.",
    } | {f"ring +44 20 7946 {n:04d}": "ring [PHONE]" for n in range(12)}
    documents_df = make_documents_df(
        spark,
        [
            *enumerate(expected),
            *((None, text) for text in expected),
            *make_edge_case_documents(),
        ],
    )
    documents_df = documents_df.withColumns(
        {name: lit(0) for name in ("spans", "mentions", "row_id", "hit", "a.b")}
    )
    masked_df = personal_data.mask_personal_data(documents_df)
    assert masked_df.dtypes == documents_df.dtypes
    assert rows(masked_df) == sort_rows(
        (doc_id, expected.get(text, text), *rest)
        for doc_id, text, *rest in rows(documents_df)
    )


def test_empty_input_returns_no_spans_or_patterns(spark):
    for operator in (
        personal_data.find_personal_data,
        personal_data.mask_personal_data,
        personal_data.learn_patterns,
    ):
        assert rows(operator(make_documents_df(spark, []))) == []


def test_personal_data_spans_query_matches_reference_with_no_false_discoveries(spark):
    expected = []
    for doc_id, text in read_shared_rows("documents", "doc_id", "text", scale="sf0.1"):
        formatted_spans = reference_seed_spans(text)
        counts = (formatted_spans.count(kind) for kind in SEED_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
                0,
            )
        )
    assert rows(
        queries.personal_data_spans(spark, get_scale_dir("sf0.1"))
    ) == sort_rows(expected)
