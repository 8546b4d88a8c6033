"""Tests for quality rules against a Python reference and labeled data. The low-quality texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from crystalyard.llm import quality, queries
from crystalyard.llm.quality import (
    BASE_POLICY,
    PROSE_ONLY_POLICY,
    RULES,
    STANDARD_POLICY,
)
from tests.compare import sort_rows, physical_plan, rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
    table,
)
from tests.tables import get_scale_dir

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "é😀\t", "#|", "\n", " \n", "\r\n", "A "]
    documents = [
        (n, "".join(rng.choices(fragments[: rng.randint(1, 10)], k=rng.randint(0, 40))))
        for n in range(400)
    ]
    documents += make_edge_case_documents()
    ledger_df = quality.build_rule_ledger(make_documents_df(spark, documents))
    assert rows(ledger_df.select("doc_id", *METRIC_COLUMNS)) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in documents
    )


def test_each_rule_sets_a_distinct_bit(spark):
    words = generate_text(1, 90).split()
    failing_texts = {
        "too_short": "Only nine words are in this one short line.",
        "repeated_passages": " ".join(words + words[:15]) + ".",
        "repeated_lines": "".join(
            f"{generate_text(seed, 9)}\nMenu.\n" for seed in range(10)
        ),
        "many_symbols": "## ".join(words),
        "odd_word_length": " ".join(word * 6 for word in words),
        "few_letters": " ".join(
            f"{number + 100} {word}" for number, word in enumerate(words)
        ),
        "shouting": " ".join(words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "unfinished_lines": generate_text(1, 90).replace(".", ""),
    }
    assert list(failing_texts) == list(RULES)
    ledger_df = quality.build_rule_ledger(
        make_documents_df(
            spark, [*enumerate(failing_texts.values()), (99, generate_text(2, 90))]
        )
    )
    assert rows(ledger_df.select("doc_id", "failed_rules")) == [
        (bit, 1 << bit) for bit in range(len(RULES))
    ] + [(99, 0)]


def test_base_policy_thresholds_are_inclusive(spark):
    words = [f"word{first}{second}" for first in "abcdefg" for second in "abcdefg"]
    word_lists = [words[:10], words[:9], words[:45] + words[:5], words[:44] + words[:5]]
    filtered_df = quality.filter_by_policy(
        make_documents_df(spark, enumerate(map(" ".join, word_lists))), BASE_POLICY
    )
    assert rows(filtered_df.select("doc_id")) == [(0,), (2,)]


def test_filter_preserves_columns_and_computes_metrics_once_without_python_udfs(spark):
    documents_df = make_documents_df(spark, make_edge_case_documents())
    filtered_df = quality.filter_by_policy(documents_df)
    plan = physical_plan(filtered_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert rows(filtered_df) == [
        row
        for row in rows(documents_df)
        if row[1] and row[0] not in (903, 904, 906, 907)
    ]
    assert plan.count("n_repeat_words, ") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_ablations_match_reapplying_policy_without_each_rule(spark):
    rng = random.Random(2)
    masks = [
        rng.getrandbits(9) & rng.getrandbits(9) & rng.getrandbits(9) & ~4
        for _ in range(300)
    ]
    masks = [mask | 1 if mask & 8 else mask for mask in masks]
    actual = {
        row[:2]: row[2:]
        for row in rows(
            quality.ablations(table(spark, zip(masks), failed_rules=pa.int64()))
        )
    }
    for policy in (BASE_POLICY, STANDARD_POLICY, PROSE_ONLY_POLICY):
        n_kept = sum(not mask & policy.mask for mask in masks)
        for rule in policy.rules:
            bit = 1 << list(RULES).index(rule)
            n_kept_without_rule = sum(not mask & policy.mask & ~bit for mask in masks)
            n_failed = sum(bool(mask & bit) for mask in masks)
            assert actual[policy.version, rule][:3] == (
                n_kept,
                n_failed,
                n_kept_without_rule - n_kept,
            )
    assert actual[STANDARD_POLICY.version, "many_symbols"][3] == 8 | 1
    assert actual[STANDARD_POLICY.version, "repeated_lines"][3] is None


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = quality.build_rule_ledger(make_documents_df(spark, []))
    assert rows(ledger_df) == rows(quality.ablations(ledger_df)) == []


def test_standard_policy_agrees_with_labels(spark):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, get_scale_dir("sf0.01")).collect()
    }
    labeled_verdicts = [
        (verdicts[doc_id], label)
        for doc_id, label in read_shared_rows("labels", "doc_id", "quality")
    ]
    assert not any(
        verdict.kept and verdict.base_failed for verdict in verdicts.values()
    )
    matches = [
        verdict.kept == label
        for verdict, label in labeled_verdicts
        if not verdict.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_different_policy_reuses_saved_ledger_without_reading_documents(
    spark, workspace
):
    standard_df = queries.quality_verdicts(spark, get_scale_dir("sf0.001"), workspace)
    store = quality.LedgerStore(spark, workspace)
    base_df = store.verdicts(quality.POLICIES["base-1"])
    for verdicts_df in (standard_df, base_df):
        assert all("/ledger/" in file for file in verdicts_df.inputFiles())
    assert {"n_unfinished_lines", "n_shouted_words", *METRIC_COLUMNS} < set(
        base_df.columns
    )
    n_kept = dict(rows(store.load("ablations").select("policy", "n_kept")))
    assert (
        n_kept["standard-1"]
        == standard_df.where("kept").count()
        < base_df.where("kept").count()
        == n_kept["base-1"]
    )


def test_metric_overrides_passthrough_column_with_same_name(spark):
    ledger_df = quality.build_rule_ledger(
        make_documents_df(spark, [(1, "a b")]),
        carry=["doc_id", "n_words", "failed_rules", "measured"],
    )
    assert rows(
        ledger_df.select("doc_id", "n_words", "measured", ledger_df.failed_rules % 2)
    ) == [(1, 2, "theirs", 1)]
