"""Test fill-in-the-middle against a pure-Python reference and as a round trip. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import regex

from crystalyard.llm import infilling
from crystalyard.llm.infilling import Sentinels, InfillingConfig
from tests.compare import sort_rows, physical_plan, rows
from tests.llm.corpora import make_documents_df, make_edge_case_documents

ADDED_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def reference_infill(doc_id: int | None, text: str, config: InfillingConfig) -> tuple:
    units = re.findall(config.unit, text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    parts = [
        sentinel + part
        for sentinel, part in zip(config.sentinels, (prefix, suffix, middle))
    ]
    form, order = (
        ("spm", (1, 0, 2))
        if draws[3] % 100 < config.spm_percent
        else ("psm", (0, 1, 2))
    )
    return len(units), form, len(prefix), len(middle), "".join(parts[i] for i in order)


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(),
        InfillingConfig(
            infilling.WORDS,
            seed=1,
            percent=60,
            spm_percent=20,
            sentinels=Sentinels("‹a›", "‹b›", "$."),
        ),
        InfillingConfig(infilling.CHARACTERS),
    ],
    ids=["lines", "words", "characters"],
)
def test_infilling_matches_reference_and_round_trips(spark, settings):
    rng = random.Random(3)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "a",
        "b c",
        "😀",
        "é",
        " ",
        "<",
        ">",
        "<P",
        "S>",
        "M",
        "\ufeff",
    ]
    documents = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 14)))) for n in range(800)
    ]
    documents += [
        (1, "a<P>b"),
        (2, "<M>"),
        (3, "x\n<S>\n"),
        *make_edge_case_documents(),
    ]
    result_df = infilling.fill_in_middle(make_documents_df(spark, documents), settings)
    actual_df = result_df.select(
        "doc_id", *ADDED_COLUMNS, infilling.restore_text(settings.sentinels)
    )
    assert rows(actual_df) == sort_rows(
        (doc_id, *reference_infill(doc_id, text or "", settings), text or "")
        for doc_id, text in documents
    )


def test_handles_million_line_text(spark):
    documents = [(5, "a\n" * 1_000_000 + "end")]
    actual_df = infilling.fill_in_middle(make_documents_df(spark, documents)).select(
        ADDED_COLUMNS
    )
    assert rows(actual_df) == [reference_infill(*documents[0], InfillingConfig())]


def test_overwrites_existing_columns_and_evaluates_udf_once(spark):
    documents_df = spark.range(3).selectExpr(
        "id AS doc_id", "'a\\nb' AS text", *(f"1 AS {name}" for name in ADDED_COLUMNS)
    )
    result_df = infilling.fill_in_middle(documents_df)
    assert rows(result_df) == [
        (doc_id, "a\nb", *reference_infill(doc_id, "a\nb", InfillingConfig()))
        for doc_id in range(3)
    ]
    plan = physical_plan(result_df.select(*ADDED_COLUMNS, infilling.restore_text()))
    assert plan.count("cut(") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            infilling.fill_in_middle(make_documents_df(spark, [])).select(ADDED_COLUMNS)
        )
        == []
    )


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=Sentinels(*marks))


def test_raises_when_unit_pattern_does_not_cover_text():
    with pytest.raises(ValueError, match="cover"):
        infilling.choose_split_points(regex.compile("([a-z])*"), "a1", 0, 0)
