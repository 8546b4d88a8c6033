"""Tests that the caching BatchEncoder returns the same token IDs as the tokenizers library."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from crystalyard.llm import tokenizing
from crystalyard.llm.tokenizing import BatchEncoder, resolve_tokenizer_path
from tests.llm.corpora import read_shared_rows

FRAGMENTS = [
    *(
        "a",
        "word",
        "The",
        "ΟΔΟΣ",
        "İ",
        "é",
        "e\u0301",
        "\u0301",
        "ß",
        "日本",
        "한",
        "😀",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x00",
        "\x1c",
        "\x7f",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
    ),
    *("\ufeff", "1", "23", "'s", "'", "_", ".", ",", "...", "!", "<|endoftext|>", "<|"),
    *("Z", "Ñ", "ÿ", "×", "÷", ";", ":", "?", "###", "$", "%", "&", "*"),
]


@cache
def library_and_encoder(name: str) -> tuple[Tokenizer, BatchEncoder]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return tokenizer, BatchEncoder(tokenizer)


def assert_same_ids(
    tokenizer: Tokenizer, encoder: BatchEncoder, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_on_word_boundaries_preserves_token_ids(name, texts):
    assert_same_ids(*library_and_encoder(name), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_library_on_shared_documents(name):
    assert_same_ids(
        *library_and_encoder(name),
        [text for (text,) in read_shared_rows("documents", "text")],
    )


def test_added_token_is_matched_inside_word():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["zzq"])
    assert_same_ids(tokenizer, BatchEncoder(tokenizer), ["a buzzquake"])


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 10)
    for start in range(0, 200, 15):
        text = " ".join(f"w{i % 70}" for i in range(start, start + 30))
        assert_same_ids(*library_and_encoder("byte_bpe_50k.json"), [text])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        tokenizer, BatchEncoder(tokenizer), ["one, two.\nthree", "", "four"]
    )
