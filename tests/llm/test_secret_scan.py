"""Tests for secret scanning against reference regexes and held-out strings. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyspark
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crystalyard.llm import queries, secret_scan
from crystalyard.llm.spans import format_spans
from tests.compare import sort_rows, physical_plan, rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
    table,
)
from tests.tables import get_scale_dir

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
AWS_ACCESS_KEY = "AKIA" + "Q7X2M9ZK4W8B1J5T"
HIGH_ENTROPY_TOKEN = "zQ8xK2vJw9Xq4ZpY7bGf3RkM"


def reference_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = make_documents_df(
        spark,
        [(seed, generate_text(seed, 200)) for seed in range(20)]
        + make_edge_case_documents(),
    )
    return secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(corpus_df)
    )


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"token TOKEN to\u212aen api_key Passwd = : \" ' abcde 123456 😀é".split(),
        " ",
        "\n",
    ]
    fragments += [
        HEX_SECRET,
        HEX_SECRET[:23],
        HEX_SECRET.upper(),
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:19],
        "token=",
        "secret: '",
    ]
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 14))))
        for doc_id in range(500)
    ]
    documents += [
        *make_edge_case_documents(),
        (600, "token=token: abcdefgh"),
        (601, f"😀 token={HEX_SECRET}\n" * 5000),
    ]
    result_df = secret_scan.find_secrets(make_documents_df(spark, documents), model)
    pattern_spans = format_spans(
        F.filter("secrets", lambda span: span.kind != "random")
    )
    expected = sort_rows(
        (doc_id, listed(reference_pattern_spans(text))) for doc_id, text in documents
    )
    assert rows(result_df.select("doc_id", pattern_spans)) == expected
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 44)))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = """getElementsByClassName AbstractSingletonProxyFactoryBean internationalization max_partition_bytes
        SPARK_EXECUTOR_MEMORY content-security-policy usr/local/share/applications Donaudampfschifffahrt
        quarterly_report_2024_final XMLHttpRequestUpload NullPointerException 4111111111111111 test_utf8_round_trip
        counterrevolutionaries ____________________ docs/getting-started/installation""".split()
    result_df = secret_scan.find_secrets(
        make_documents_df(
            spark, [(0, f"see {token} here") for token in keys + identifiers]
        ),
        model,
    )
    flagged = {
        text.split()[1]
        for (text,) in rows(result_df.where("size(secrets) > 0").select("text"))
    }
    assert len(flagged & set(keys)) >= 0.98 * len(keys)
    assert [identifier for identifier in identifiers if identifier in flagged] == []


def test_avoids_false_positives_on_url_paths_alphabets_and_library_identifiers(
    spark, model
):
    benign_texts = [
        f"https://videos.example/channel/{HIGH_ENTROPY_TOKEN}",
        f"example.org/d/{HIGH_ENTROPY_TOKEN}/edit",
        f"http://[::1]/{HIGH_ENTROPY_TOKEN}",
    ]
    benign_texts += [
        f"http://localhost:8080/{HIGH_ENTROPY_TOKEN}",
        string.ascii_uppercase,
        string.ascii_letters + string.digits,
    ]
    urls_with_secrets = [
        f"https://example.org/a?sig={HIGH_ENTROPY_TOKEN}",
        f"https://me:{HIGH_ENTROPY_TOKEN}@example.org/a",
    ]
    masked_df = secret_scan.mask_secrets(
        make_documents_df(spark, enumerate(benign_texts + urls_with_secrets)), model
    ).select("doc_id", "text")
    assert [text for _, text in rows(masked_df)] == benign_texts + [
        url.replace(HIGH_ENTROPY_TOKEN, "[SECRET]") for url in urls_with_secrets
    ]

    sources = (
        file.read_text(encoding="utf-8")
        for file in Path(pyspark.__file__).parent.rglob("*.py")
    )
    identifiers = {
        name
        for source in sources
        for name in re.findall(r"(?:def|class|self\.) ?([A-Za-z_]\w{15,})", source)
    }
    result_df = secret_scan.find_secrets(
        make_documents_df(spark, enumerate(identifiers)), model
    )
    assert len(identifiers) > 2000 and result_df.where(
        "size(secrets) > 0"
    ).count() <= 0.002 * len(identifiers)


def test_likelihood_ratio_matches_markov_transition_probabilities(spark):
    labeled_samples = [
        ("abab", False),
        ("ab", False),
        ("aa", True),
        ("ba é", True),
        (None, True),
        ("bb", None),
    ]
    model = secret_scan.train_randomness_model(
        table(spark, labeled_samples, sample=pa.string(), is_random=pa.bool_()), 0
    )
    # Additive smoothing: each row of the transition matrix gets one pseudocount, split evenly over the 66 characters.
    a_to_b = (1 / 66 / 2) / ((3 + 1 / 66) / 4)
    b_to_a = 1
    ((likelihood_ratio,),) = rows(
        spark.range(1).selectExpr(f"exp({model.ratio(repr('aba='))})")
    )
    assert likelihood_ratio == pytest.approx(a_to_b * b_to_a, rel=1e-3)


def test_masking_replaces_only_secrets(spark, model):
    expected = {
        f'\ufeff😀 token = "{HEX_SECRET}" and {AWS_ACCESS_KEY}.': '\ufeff😀 token = "[SECRET]" and [SECRET].',
        f"password: x.{HEX_SECRET}.{HEX_SECRET}.y\ufeffz {HIGH_ENTROPY_TOKEN}": "password: [SECRET]\ufeffz [SECRET]",
        HIGH_ENTROPY_TOKEN: "[SECRET]",
        f"é {HEX_SECRET}\n" * 5000: "é [SECRET]\n" * 5000,
    }
    documents_df = make_documents_df(
        spark, [*enumerate(expected), *make_edge_case_documents()]
    )
    masked_df = secret_scan.mask_secrets(documents_df, model)
    assert masked_df.dtypes == documents_df.dtypes
    assert rows(masked_df) == sort_rows(
        (doc_id, expected.get(text, text), *rest)
        for doc_id, text, *rest in rows(documents_df)
    )


def test_model_only_adds_spans_not_matched_by_patterns(spark, model):
    result_df = secret_scan.find_secrets(
        make_documents_df(spark, [(1, f"token={HEX_SECRET} {HIGH_ENTROPY_TOKEN}")]),
        model,
    )
    assert rows(result_df.select(format_spans(col("secrets")))) == [
        ("assign:0:38,hex:6:38,random:39:63",)
    ]


def test_training_on_empty_input_returns_usable_model(spark):
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(make_documents_df(spark, []))
    )
    assert rows(secret_scan.find_secrets(make_documents_df(spark, []), model)) == []
    assert (
        model.log_ratios[ord("q"), ord("7")] > 0 > model.log_ratios[ord("e"), ord("r")]
    )


def test_secret_spans_query_matches_reference(spark):
    expected = []
    for doc_id, text in read_shared_rows("documents", "doc_id", "text"):
        spans = reference_pattern_spans(text)
        counts = (
            sum(kind == pattern_kind for kind, _, _ in spans)
            for pattern_kind in secret_scan.PATTERN_KINDS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(listed(spans).encode()).hexdigest(),
                listed(spans),
                0,
            )
        )
    assert rows(queries.secret_spans(spark, get_scale_dir("sf0.01"))) == sort_rows(
        expected
    )
