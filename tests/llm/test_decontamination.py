"""Test retrieval against exhaustive BM25 scoring, and leak detection on synthetic benchmark items."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from crystalyard.llm import bm25, decontamination, queries
from crystalyard.llm.decontamination import LeakCriteria, ItemMatcher, Passages
from tests.compare import rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
    table,
)
from tests.tables import get_scale_dir

QUESTION = generate_text(-1.5, 30)
ANSWER = generate_text(-2.5, 12)


def make_items_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_block_max_wand_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    frequencies = rng.poisson(
        np.linspace(1.2, 0.02, 40) * rng.uniform(0.2, 1.5, (150, 1))
    )
    items, keys = (
        np.repeat(axis.ravel(), frequencies.ravel())
        for axis in np.indices(frequencies.shape)
    )
    min_score_ratios = rng.uniform(0.3, 0.9, 150)
    index = bm25.Bm25Index(keys, items, min_score_ratios, block_size)

    lengths = frequencies.sum(axis=1, keepdims=True)
    doc_freqs = (frequencies > 0).sum(axis=0)
    idf = np.log(1 + (150 - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * frequencies
        * 2.2
        / (frequencies + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    n_retrieved = 0
    for query_size in range(0, 41, 2):
        query = rng.choice(40, query_size, replace=False)
        scores = weights[:, query].sum(axis=1)
        expected_items = np.flatnonzero(
            (scores >= min_score_ratios * weights.sum(axis=1)) & (scores > 0)
        )
        terms = index.terms_of(query)
        assert dict(index.search(terms[terms >= 0])) == pytest.approx(
            dict(zip(expected_items, scores[expected_items]))
        )
        n_retrieved += len(expected_items)
    assert 300 < n_retrieved < 2500


def test_detects_item_regardless_of_passage_boundaries():
    matcher = ItemMatcher([(1, ANSWER, None)], LeakCriteria())
    filler = generate_text(1, 300).split()
    texts = [
        " ".join([*filler[:offset], ANSWER, *filler[offset : offset + offset % 3]])
        for offset in range(200)
    ]
    assert all(len(leaks) == 1 for leaks in matcher.leaks(Passages(texts)))
    halves = [" ".join(filler[:58] + ANSWER.split()[:6]), " ".join(ANSWER.split()[6:])]
    assert matcher.leaks(Passages(halves)) == [[], []]


def test_question_and_answer_are_verified_separately(spark):
    edited_words = [
        word if i % 10 < 9 else "other" for i, word in enumerate(QUESTION.split())
    ]
    snippets = {
        1: f"{QUESTION} {ANSWER}",
        2: QUESTION.upper().replace(" ", " —\n"),
        3: ANSWER,
        4: " ".join(edited_words),
        5: " ".join(QUESTION.split()[5:18]),
        6: " ".join(QUESTION.split()[5:13]),
        7: " ".join(reversed(QUESTION.split())),
    }
    documents_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 100)} {text} {generate_text(n + 50, 100)}")
            for n, text in snippets.items()
        ],
    )
    items_df = table(
        spark,
        [(1, QUESTION, ANSWER)],
        item_id=pa.int64(),
        question=pa.string(),
        answer=pa.string(),
    )
    leaks_df = decontamination.find_leaks(documents_df, items_df).drop(
        "item_id", "bm25", "matched_words"
    )
    assert rows(leaks_df) == [
        (1, 1, 1, 42),
        (2, 1, 0, 30),
        (3, 0, 1, 12),
        (4, 0.9, 0, 9),
        (5, 13 / 30, 0, 13),
    ]


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        ("Which river runs through the old town of Quellbach?", "The Ammer"),
        ("Who founded Quellbach?", "Odo Ammerling"),
        ("Why?", "The river froze"),
    ],
)
def test_detects_short_item_with_words_between_question_and_answer(question, answer):
    text = f"{generate_text(1, 70)} {question} Answer: {answer} {generate_text(2, 70)}"
    (leaks,) = ItemMatcher([(1, question, answer)], LeakCriteria()).leaks(
        Passages([text])
    )
    assert [leak[2:5] for leak in leaks] == [
        (1, 1, len(f"{question} {answer}".split()))
    ]


def test_detects_full_short_question_but_ignores_common_phrase_near_short_answer():
    question = "Does a river run through the town of Quellbach?"
    texts = [question, "Yes, I saw a river run through the town."]
    question_leaks, unrelated_leaks = ItemMatcher(
        [(1, question, "Yes")], LeakCriteria()
    ).leaks(Passages(texts))
    assert [leak[2:] for leak in question_leaks] == [
        (1, 0, 9, 9)
    ] and unrelated_leaks == []


def test_detects_full_short_items_but_ignores_their_common_phrases(spark):
    japanese = "次のうち正しいものはどれですか？富士山は日本で一番高い山です"
    items = [
        japanese,
        "Define entropy",
        "Capital Peru? Lima city",
        "Why? Because",
        "Quellbach",
    ]
    items += ["Which is prime? None of the above", "What is this? A cat"]
    contaminated = [
        f"今日の問題：{japanese}。",
        "Now define entropy.",
        "Capital Peru? Answer: Lima city",
        "Q: Why? A: Because",
    ]
    contaminated += [
        "QUELLBACH!",
        "Which is prime? The answer is: none of the above.",
        "So, what is this? A cat.",
    ]
    clean = [
        "次のうち正しいものはどれですか？猫は魚です",
        "Define the entropy",
        "Lima city is the capital, Peru says",
    ]
    clean += [
        "Why did it fail? Because",
        "Visit Quellbach",
        "If none of the above fixes your printer, call support",
    ]
    clean += ["What is this fee for? I have a cat"]
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, enumerate(contaminated + clean)),
        make_items_df(spark, enumerate(items)),
    )
    assert rows(leaks_df.select("doc_id", "item_id")) == [
        (n, n) for n in range(len(items))
    ]


def test_edited_passage_detection_agrees_with_brute_force():
    rng, criteria = random.Random(7), LeakCriteria()
    items = [
        re.findall(r"\w+", generate_text(-n - 0.5, rng.randint(15, 60)).lower())
        for n in range(40)
    ]

    def apply_random_edits(words: list[str], rate: float) -> list[str]:
        edits = (
            [[], ["other"], [word, "extra"]] if rng.random() < rate else [[word]]
            for word in words
        )
        return [word for choices in edits for word in rng.choice(choices)]

    def has_leaked(item: list[str], text: str) -> bool:
        def find_ngram_starts(width: int) -> list[int]:
            return [
                start
                for start in range(len(item) - width + 1)
                if f" {' '.join(item[start : start + width])} " in text
            ]

        matched = np.isin(
            np.arange(len(item)),
            [start + offset for start in find_ngram_starts(5) for offset in range(5)],
        )
        overlap = max(
            part.mean() for part in np.split(matched, [len(item) - len(item) // 4])
        )
        return bool(find_ngram_starts(criteria.min_run)) or (
            overlap >= criteria.min_overlap and matched.sum() >= 10
        )

    snippets = [
        " ".join(apply_random_edits(items[n % 40], rate=n % 7 / 25)) for n in range(400)
    ]
    texts = [
        f"{generate_text(n, 50 + n % 90)} {snippet} {generate_text(n + 0.25, 30)}"
        for n, snippet in enumerate(snippets)
    ]
    expected = {
        (n, item_id)
        for n, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_leaked(item, text)
    }
    matcher = ItemMatcher(
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        criteria,
    )
    actual = {
        (n, leak[0])
        for n, leaks in enumerate(matcher.leaks(Passages(texts)))
        for leak in leaks
    }
    assert (
        actual <= expected
        and len(actual) >= 0.99 * len(expected)
        and 300 < len(expected) < 400
    )
    assert sum(n % 7 <= 2 for n, _ in actual) >= 0.95 * sum(
        n % 7 <= 2 for n in range(400)
    )


@pytest.mark.parametrize(
    "criteria",
    [LeakCriteria(), LeakCriteria(index_bytes=2000)],
    ids=["one index", "several"],
)
def test_handles_edge_case_items_and_documents(spark, criteria):
    long_item = generate_text(-3.5, 500)
    short_item = "Which river runs through the old town of Quellbach? The Ammer"
    items_without_terms = [(3, None), (4, ""), (5, " ?")]
    items_df = make_items_df(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, short_item),
            (6, long_item),
            *items_without_terms,
        ],
    )
    contaminated = [
        (1, f"{generate_text(1, 30_000)} {QUESTION}"),
        (2, short_item),
        (2, short_item),
        (None, f"{long_item} {QUESTION}"),
    ]
    documents_df = make_documents_df(spark, contaminated + make_edge_case_documents())
    leaks_df = decontamination.find_leaks(documents_df, items_df, criteria).select(
        "doc_id", "item_id", "matched_words"
    )
    assert rows(leaks_df) == [
        (None, 1, 30),
        (None, 6, 500),
        (1, 1, 30),
        (2, None, 11),
        (2, None, 11),
    ]
    assert rows(
        decontamination.drop_contaminated(documents_df, items_df, criteria)
    ) == rows(make_documents_df(spark, make_edge_case_documents()))


def test_sharding_benchmark_preserves_scores(spark):
    texts = [
        f"Choose the one best answer to this. {generate_text(-n - 0.25, 12 + 9 * n)}"
        for n in range(8)
    ]
    items_df = make_items_df(spark, enumerate(texts))
    documents_df = make_documents_df(
        spark, [(n, f"{generate_text(n, 70)} {text}") for n, text in enumerate(texts)]
    )
    unsharded_leaks = rows(decontamination.find_leaks(documents_df, items_df))
    sharded_leaks = rows(
        decontamination.find_leaks(
            documents_df, items_df, LeakCriteria(index_bytes=1000)
        )
    )
    assert [leak[:2] for leak in unsharded_leaks] == [(n, n) for n in range(8)]
    assert sharded_leaks == [pytest.approx(leak) for leak in unsharded_leaks]


def test_sharded_benchmark_is_not_collected_to_driver_and_uses_single_pass(
    spark, monkeypatch
):
    texts = [
        f"Choose the one best answer to this. {generate_text(-n - 0.25, 40)}"
        for n in range(8)
    ]
    items_df = make_items_df(spark, enumerate(texts))
    documents_df = make_documents_df(spark, enumerate(texts))
    original_collect = type(items_df).collect
    collected = []

    def spy_collect(self):
        collected.append(original_collect(self))
        return collected[-1]

    monkeypatch.setattr(type(items_df), "collect", spy_collect)
    leaks_df = decontamination.find_leaks(
        documents_df, items_df, LeakCriteria(index_bytes=500)
    )
    assert "one best answer" not in str(collected)
    assert "Union" not in leaks_df._jdf.queryExecution().analyzed().toString()
    assert rows(leaks_df.select("doc_id", "item_id")) == [(n, n) for n in range(8)]


def test_empty_tables_have_no_leaks(spark):
    assert (
        rows(
            decontamination.find_leaks(
                make_documents_df(spark, []), make_items_df(spark, [(1, QUESTION)])
            )
        )
        == []
    )
    assert (
        rows(
            decontamination.find_leaks(
                make_documents_df(spark, [(1, QUESTION)]), make_items_df(spark, [])
            )
        )
        == []
    )


def test_leak_report_matches_substring_search_on_shared_documents(spark):
    def read_normalized(table_name: str, id_column: str) -> list[tuple[int, str]]:
        return [
            (n, " ".join(re.findall(r"\w+", text.casefold())))
            for n, text in read_shared_rows(table_name, id_column, "text")
        ]

    documents = read_normalized("documents", "doc_id")
    items = read_normalized("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    ]
    assert rows(
        queries.benchmark_leaks(spark, get_scale_dir("sf0.01")).select(
            "doc_id", "item_id"
        )
    ) == sorted(expected)
