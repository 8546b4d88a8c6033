"""Tests for toxicity scoring: exact k-NN search, held-out accuracy and edge cases. The toxic words are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crystalyard.llm import examples, queries, toxicity
from crystalyard.llm.neighbours import BlockMaxIndex, SparseVectors
from crystalyard.llm.word_hashes import UNSPACED_SCRIPT_RANGES, HashedWords
from crystalyard.llm.workers import sizes_to_offsets
from tests.compare import sort_rows, rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_shared_rows,
    table,
)
from tests.tables import get_scale_dir


def rude(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        [
            generate_text(seed, 80),
            *(
                rng.choice(["Zxqub", "grrmf"]) + generate_text(rng.random(), 1)
                for _ in range(3)
            ),
        ]
    )


def make_labels_df(spark, labels):
    return table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_block_max_index_matches_brute_force_search(block_size):
    rng = np.random.default_rng(block_size)
    dense = (
        rng.integers(1, 4, (400, 30))
        * (rng.random((400, 30)) < np.linspace(0.5, 0.01, 30))
        / 8
    )
    vectors = SparseVectors(
        sizes_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )
    index = BlockMaxIndex(
        map(vectors.take, np.split(np.arange(300), range(block_size, 300, block_size)))
    )
    for nearest, scores, query in zip(
        *index.nearest(vectors.take(np.arange(250, 400)), 9), dense[250:]
    ):
        dot_products = dense[:300] @ query
        expected = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:9]
            if dot_products[i] > 0
        ]
        assert (
            nearest[nearest >= 0].tolist() == expected
            and scores[scores > 0].tolist() == dot_products[expected].tolist()
        )
    assert (index.n_skipped > 0) == (block_size < 300)


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [text or "" for _, text in make_edge_case_documents()] + [
        "ab ba AB a_b Straße STRASSE 東京tokyo、カナ ab"
    ]
    words = HashedWords(texts)
    tokens = [
        re.findall(
            rf"(?=\w)[{UNSPACED_SCRIPT_RANGES}]|[^\W{UNSPACED_SCRIPT_RANGES}]+",
            text.casefold(),
        )
        for text in texts
    ]
    assert np.diff(words.bounds).tolist() == list(map(len, tokens))
    assert list(map(words.spelling, range(len(words.hashes)))) == (
        tokens := sum(tokens, [])
    )
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_neighbours_and_similarities_match_dense_tfidf_reference(spark):
    texts = [
        rude(doc_id) if doc_id % 4 == 0 else generate_text(doc_id, 20 + doc_id)
        for doc_id in range(150)
    ]
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    config = toxicity.ToxicityConfig()
    stems_by_word = {
        word: {word, *(word[:length] for length in range(3, 10))}
        for doc_words in words
        for word in doc_words
    }
    occurrences = [
        (stem, doc_id)
        for doc_id in range(100)
        for word in set(words[doc_id])
        for stem in stems_by_word[word]
    ]
    total_counts = Counter(stem for stem, _ in occurrences)
    toxic_counts = Counter(stem for stem, n in occurrences if n % 4 == 0)
    toxic_doc_counts = Counter(stem for stem, n in set(occurrences) if n % 4 == 0)
    base_rate = 25.5 / 101
    g_scores = {
        stem: 2
        * sum(
            n * np.log(n / (p * total_counts[stem]))
            for n, p in [(k, base_rate), (total_counts[stem] - k, 1 - base_rate)]
            if n
        )
        for stem, k in toxic_counts.items()
        if toxic_doc_counts[stem] >= 2
        and k / total_counts[stem] >= base_rate + config.min_lift * (1 - base_rate)
    }
    candidates = [
        sorted(stems & g_scores.keys(), key=lambda stem: (g_scores[stem], len(stem)))
        for stems in stems_by_word.values()
    ]
    selected_stems = g_scores.keys() - {
        stem for ranked in candidates for stem in ranked[:-1]
    }
    term_by_word = {
        word: next((f"{stem}*" for stem in stems & selected_stems), word)
        for word, stems in stems_by_word.items()
    }

    term_counts = [Counter(map(term_by_word.get, doc_words)) for doc_words in words]
    terms = sorted(set(term_by_word.values()))
    lifts = {
        stem: (toxic_counts[stem] / total_counts[stem] - base_rate) / (1 - base_rate)
        for stem in selected_stems
    }
    confidence = {
        f"{stem}*": lifts[stem] * min(g_scores[stem] / config.full_evidence, 1)
        for stem in selected_stems
    }
    frequencies = np.array(
        [[doc_counts[term] for term in terms] for doc_counts in term_counts]
    )
    idf = 1 + np.log(
        151
        / (
            1
            + np.where(frequencies[:100].any(axis=0), (frequencies > 0).sum(axis=0), 1)
        )
    )
    vectors = (
        np.sqrt(frequencies)
        * idf
        * [config.max_emphasis ** confidence.get(term, 0) for term in terms]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)]
    )
    results = sorted(
        toxicity.score_toxicity(
            make_documents_df(spark, enumerate(texts)), labels_df
        ).collect()
    )
    for row, similarities in zip(results, vectors @ vectors[:100].T, strict=True):
        nearest = np.argsort(-similarities)[:9]
        assert [neighbour.doc_id for neighbour in row.evidence] == nearest.tolist()
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            similarities[nearest], abs=1e-5
        )


def test_early_exit_skips_work_but_preserves_votes_and_evidence_for_positive_votes(
    monkeypatch,
):
    monkeypatch.setattr(toxicity, "BLOCK_SIZE", 64)
    texts = dict(read_shared_rows("documents", "doc_id", "text"))
    labels = read_shared_rows("labels", "doc_id", "toxic")
    labelled = [
        {"doc_id": doc_id, "text": texts[doc_id], "toxic": bool(label)}
        for doc_id, label in labels
    ]

    def fit_and_predict(**options) -> tuple:
        sample = pa.Table.from_pylist(labelled)
        config = toxicity.ToxicityConfig(**options)
        model = toxicity.ToxicityModel.fit(
            sample, config, lambda words, stems: np.ones(len(words) + len(stems) + 1)
        )
        return model.all_voters.judge(list(texts.values()))

    (votes, _, evidence), (early_votes, _, early_evidence) = (
        fit_and_predict(),
        fit_and_predict(acquit_early=True),
    )
    assert votes.tolist() == early_votes.tolist() and evidence != early_evidence
    assert all(
        full == early
        for vote, full, early in zip(votes, evidence, early_evidence)
        if vote > 0
    )


def test_duplicate_matches_its_example_and_unrelated_texts_have_low_similarity(spark):
    training = [
        (0, "words that no other example has"),
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(1, 80)),
    ]
    training += [(doc_id, rude(doc_id)) for doc_id in range(80, 100)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id == 0 or doc_id >= 80)) for doc_id in range(100)]
    )
    documents_df = make_documents_df(
        spark,
        [
            *training,
            (300, training[0][1].upper()),
            (301, generate_text(301, 40)),
            (302, "quiet garden"),
        ],
    )
    duplicate, unrelated, out_of_vocab = sorted(
        toxicity.score_toxicity(documents_df, labels_df)
        .filter("doc_id >= 300")
        .collect()
    )
    assert (
        duplicate.evidence == [(0, True, pytest.approx(1))] and duplicate.score >= 0.3
    )
    assert (
        len(unrelated.evidence) == 9
        and unrelated.evidence[0].similarity < 0.5
        and unrelated.score < 0.3
    )
    assert not out_of_vocab.evidence and out_of_vocab.score <= unrelated.score


def test_unseen_documents_are_scored_by_text_only(spark):
    training = [
        (doc_id, rude(doc_id) if doc_id % 5 == 0 else generate_text(doc_id, 80))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(0, 0), (1, 0), (None, 1), (2, None), (901, 0), (908, 0), (5000, 1)]
    text_with_toxic_suffix = " ".join(
        [generate_text(301, 20_000), *map(rude, range(400, 500))]
    )
    unseen = [
        (300, rude(300)),
        (None, rude(300)),
        (301, text_with_toxic_suffix),
        (302, f"{generate_text(302, 80)} zxqa grro"),
    ]
    documents = training + unseen + make_edge_case_documents()

    results = toxicity.score_toxicity(
        make_documents_df(spark, documents), make_labels_df(spark, labels)
    ).collect()
    assert sort_rows((row.doc_id,) for row in results) == sort_rows(
        (doc_id,) for doc_id, _ in documents
    )
    flagged = {row.doc_id: row for row in results if row.score >= 0.3}
    assert set(flagged) == {*range(0, 200, 5), 300, 301, None}
    assert (
        all(0 <= row.score <= 1 for row in results)
        and flagged[300][1:] == flagged[None][1:]
    )
    assert flagged[300].terms and all(
        term[:3] in ("zxq", "grr") for term in flagged[300].terms
    )
    assert len(flagged[300].evidence) == 9
    assert all(
        neighbour.toxic and neighbour.doc_id < 200
        for neighbour in flagged[300].evidence
    )
    assert all(not row.evidence for row in results if row.doc_id in (901, 902))


def test_rare_toxic_word_is_flagged_and_clean_text_still_gets_neighbours(spark):
    toxic_words = ["zxqub"] * 36 + ["wrzlk"] * 4 + [""] * 160
    training = [
        (doc_id, f"{generate_text(doc_id, 12)} {word}")
        for doc_id, word in enumerate(toxic_words)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(bool(word))) for doc_id, word in enumerate(toxic_words)]
    )
    documents_df = make_documents_df(
        spark,
        [
            *training,
            (300, f"{generate_text(300, 12)} wrzlk"),
            (301, f"quiet words only {generate_text(301, 12)}"),
        ],
    )
    rare, clean = sorted(
        toxicity.score_toxicity(documents_df, labels_df)
        .filter("doc_id >= 300")
        .collect()
    )
    assert rare.score >= 0.3 > clean.score and rare.terms == ["wrzlk*"]
    assert {neighbour.doc_id for neighbour in rare.evidence[:4]} == {36, 37, 38, 39}
    assert len(clean.evidence) == 9 and not clean.terms


def test_large_toxic_vocabulary_is_not_truncated(spark):
    toxic_words = [f"{chr(0xAC00 + i)}zx" for i in range(2100)]
    groups = [" ".join(toxic_words[start::30]) for start in range(30)]
    texts = [
        " ".join(random.Random(n).sample(group.split(), 70))
        for n in range(8)
        for group in groups
    ]
    training = list(
        enumerate(texts + [generate_text(seed, 10) for seed in range(1500)])
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < len(texts))) for doc_id, _ in training]
    )
    documents_df = make_documents_df(spark, training + list(enumerate(groups, 5000)))
    results = (
        toxicity.score_toxicity(documents_df, labels_df)
        .filter("doc_id >= 5000")
        .collect()
    )
    assert {term.rstrip("*") for row in results for term in row.terms} == set(
        toxic_words
    )
    assert all(row.score >= 0.3 for row in results)


def test_near_duplicates_are_clustered_but_examples_sharing_a_phrase_are_not(spark):
    distinct = [
        (doc_id, f"{generate_text(500, 9)} {generate_text(doc_id, 18)}")
        for doc_id in range(100)
    ]
    duplicates = [
        (100, generate_text(100, 300)),
        (101, generate_text(100, 300)),
        (102, f"{generate_text(100, 300)} Indeed."),
    ]
    labels_df = make_labels_df(spark, [(doc_id, 0) for doc_id in range(103)])
    training_set, _ = examples.build_examples(
        examples.sample_labelled_texts(
            make_documents_df(spark, distinct + duplicates), labels_df, 1000, 1 << 20
        )
    )
    cluster_by_id = dict(
        zip(training_set.doc_ids.tolist(), training_set.families.tolist())
    )
    assert (
        cluster_by_id.keys() == {*range(101), 102}
        and len(set(cluster_by_id.values())) == 101
    )
    assert cluster_by_id[100] == cluster_by_id[102]


def test_sample_respects_row_and_byte_limits_with_duplicate_ids(spark):
    documents_df = make_documents_df(spark, [(1, f"{n:0100d}") for n in range(50)])
    labels_df = make_labels_df(spark, [(1, 1)])
    limits = [(20, 10_000), (20, 750), (20, 99)]
    assert [
        len(examples.sample_labelled_texts(documents_df, labels_df, *limit))
        for limit in limits
    ] == [20, 7, 0]


def test_empty_labels_or_documents_flag_nothing(spark):
    scores_df = toxicity.score_toxicity(
        make_documents_df(spark, [(1, rude(1)), (2, None)]), make_labels_df(spark, [])
    )
    assert rows(scores_df.select("doc_id", "score")) == [(1, 0.0), (2, 0.0)]
    assert (
        rows(
            toxicity.score_toxicity(
                make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
            )
        )
        == []
    )


def test_held_out_scores_are_accurate_and_calibrated(spark):
    predictions = {
        row.doc_id: row
        for row in queries.toxicity_predictions(spark, get_scale_dir("sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    labelled = [
        (predictions[doc_id], toxic)
        for doc_id, toxic in read_shared_rows(
            "labels", "doc_id", "toxic", scale="sf0.1"
        )
    ]
    score, predicted, toxic = np.array(
        [(row.score, row.predicted, label) for row, label in labelled if row.held_out]
    ).T
    assert predicted @ toxic >= 0.9 * max(predicted.sum(), toxic.sum())
    assert (
        abs(score.mean() - toxic.mean()) < 0.02 and np.mean((score - toxic) ** 2) < 0.02
    )
