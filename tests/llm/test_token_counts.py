"""Tests for token counts against a reference Viterbi search and SentencePiece's unigram algorithm."""

from __future__ import annotations

import random
import re
import struct
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from crystalyard.llm import queries, token_counts
from crystalyard.llm.token_counts import UnigramModel
from crystalyard.llm.tokenizing import resolve_tokenizer_path
from tests.compare import sort_rows, rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    read_shared_rows,
)
from tests.tables import get_scale_dir

PIECE_LOG_PROBS = {"▁": -2, "a": -2, "b": -2, "x": -3}
PIECE_LOG_PROBS |= {
    "ab": -4,
    "▁a": -3,
    "▁▁": -3,
    "aba": -5,
    "bab": -4.5,
    "xxx": -4,
    "cé": -6,
}


def reference_viterbi(text: str) -> tuple[float, int]:
    """Return ``(cost, n_tokens)`` for the lowest-cost segmentation of the full text, breaking ties by fewest tokens."""
    costs = {
        piece.replace("▁", " "): -score for piece, score in PIECE_LOG_PROBS.items()
    }
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (len(piece), cost, 1)
            for piece, cost in costs.items()
            if text.endswith(piece, 0, end)
        ]
        if text[end - 1] not in costs:
            candidates.append((1, 16, len(text[end - 1].encode())))
        best.append(
            min(
                (best[end - length][0] + cost, best[end - length][1] + n_tokens)
                for length, cost, n_tokens in candidates
            )
        )
    return best[-1]


def normalize_spaces(text: str | None) -> str:
    return " " + text.replace("▁", " ") if text else ""


@cache
def random_documents() -> list[tuple]:
    rng = random.Random(1)
    return [
        (n, "".join(rng.choices("aaabbbx cé▁\n", k=rng.randint(0, 25))))
        for n in range(300)
    ] + make_edge_case_documents()


def test_token_counts_match_reference_viterbi(spark):
    expected = []
    for doc_id, text in random_documents():
        cost, n_tokens = reference_viterbi(normalize_spaces(text))
        expected.append(
            (
                doc_id,
                len(re.findall(" +[^ ]*", normalize_spaces(text))),
                n_tokens,
                -float(cost),
            )
        )
    assert rows(
        token_counts.count_tokens(
            make_documents_df(spark, random_documents()), UnigramModel(PIECE_LOG_PROBS)
        )
    ) == sort_rows(expected)


def test_pretoken_table_has_one_row_per_distinct_pretoken(spark):
    counts = Counter(
        word
        for _, text in random_documents()
        for word in re.findall(" +[^ ]*", normalize_spaces(text))
    )
    pretokens_df = token_counts.pretoken_table(
        make_documents_df(spark, random_documents()), UnigramModel(PIECE_LOG_PROBS)
    )
    assert rows(pretokens_df) == sort_rows(
        (word, n, reference_viterbi(word)[1]) for word, n in counts.items()
    )


def serialize_unigram_model(log_probs: dict[str, float]) -> bytes:
    """Serialize the pieces and their log probabilities as a SentencePiece unigram model protobuf."""
    entries = [b"\n\x05<unk>\x18\x02"]
    for piece, score in log_probs.items():
        entries.append(
            b"\n%c%s\x15%s"
            % (len(piece.encode()), piece.encode(), struct.pack("<f", score))
        )
    return b"".join(b"\n%c%s" % (len(entry), entry) for entry in entries)


def test_segmentation_matches_sentencepiece_given_same_scores():
    bpe_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    rng = random.Random(2)
    log_probs = {
        bpe_tokenizer.id_to_piece(n): -rng.randint(5000, 12_000) / 1000
        for n in range(259, len(bpe_tokenizer))
    }
    reference_tokenizer = SentencePieceProcessor(
        model_proto=serialize_unigram_model(log_probs)
    )
    model = UnigramModel(log_probs)
    corpus_text = " ".join(
        text for (text,) in read_shared_rows("documents", "text", scale="sf0.001")[:30]
    )
    words = sorted(set(re.findall(r"\b[a-zA-Z][a-zäöüéèñó]*[.,]?", corpus_text)))
    n_tokens, costs = model.terminals(pa.array([f" {word}" for word in words]))
    assert costs.tolist() == [
        round(-1000 * sum(reference_tokenizer.get_score(ids)))
        for ids in reference_tokenizer.encode(words)
    ]
    assert n_tokens.tolist() == [len(ids) for ids in reference_tokenizer.encode(words)]


def test_empty_input_returns_no_counts(spark):
    for operator in (token_counts.count_tokens, token_counts.pretoken_table):
        assert (
            rows(operator(make_documents_df(spark, []), UnigramModel(PIECE_LOG_PROBS)))
            == []
        )


def test_count_overrides_passthrough_column_with_same_name(spark):
    documents_df = make_documents_df(spark, [(1, None)]).selectExpr("*", "7 AS counted")
    counts_df = token_counts.count_tokens(
        documents_df,
        UnigramModel(PIECE_LOG_PROBS),
        carry=["n_tokens", "counted", "row"],
    )
    assert rows(counts_df.select("n_tokens", "counted", "row")) == [(0, 7, "theirs")]


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="across words"):
        UnigramModel({"of▁the": -1})


def test_counts_from_merge_ranks_approximate_bpe_tokenizer(spark):
    bpe_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    actual = dict(
        rows(
            queries.unigram_token_counts(spark, get_scale_dir("sf0.001")).select(
                "doc_id", "n_tokens"
            )
        )
    )
    expected = {
        doc_id: len(bpe_tokenizer.encode(text))
        for doc_id, text in read_shared_rows(
            "documents", "doc_id", "text", scale="sf0.001"
        )
    }
    assert actual.keys() == expected.keys()
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.05)
