"""Test pattern learning against a pure-Python reference, and its accuracy on unseen identifiers. All PII is synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from crystalyard.llm import personal_data
from crystalyard.llm.personal_data import KINDS, BootstrapConfig
from tests.compare import rows
from tests.llm.corpora import make_documents_df, read_shared_rows

SEED_TEMPLATES = {"email": "user{}@example.org", "phone": "+44 20 7946 {:04d}"}
UNSEEN_TEMPLATES = {"email": "jo{} [at] example [dot] org", "phone": "(555) 010-{:04d}"}


def reference_bootstrap(
    graph: dict[str, dict[str, str | None]], config: BootstrapConfig
) -> dict[str, tuple]:
    """Return the accepted patterns, given a mapping of pattern to identifier to kind (None for non-seeds)."""
    accepted = {}
    for iteration in range(1, config.iterations + 1):
        propagated_scores = defaultdict(list)
        for pattern, (kind, confidence, *_) in accepted.items():
            for identifier in graph[pattern]:
                propagated_scores[identifier].append(
                    (confidence * config.decay, KINDS.index(kind))
                )
        for pattern in graph.keys() - accepted.keys():
            kind_scores = Counter()
            n_identifiers = len(graph[pattern])
            for identifier, kind in graph[pattern].items():
                score, kind_index = (
                    (1, KINDS.index(kind))
                    if kind
                    else max(propagated_scores[identifier], default=(0, 0))
                )
                kind_scores[KINDS[kind_index]] += score
            (kind, top_score), total_score = (
                kind_scores.most_common(1)[0],
                kind_scores.total(),
            )
            confidence = top_score / (
                total_score
                + config.unknown_weight * (n_identifiers - total_score)
                + config.doubt
            )
            if confidence >= config.min_confidence:
                accepted[pattern] = (kind, confidence, n_identifiers, iteration)
    return accepted


def test_random_graph_scores_match_reference(spark):
    rng = random.Random(11)
    texts = []
    graph = defaultdict(dict)
    for i in range(60):
        # The greater a cue's depth, the further its identifiers are from those that share a cue with seeds.
        cue = "".join(rng.choices("abcdefgh", k=8))
        depth = i // 2 % 5
        kind = list(SEED_TEMPLATES)[i % 2]
        for _ in range(rng.randint(20, 120)):
            observed_kind = (
                kind if rng.random() < 0.95 else rng.choice(list(SEED_TEMPLATES))
            )
            is_seed = depth == 0 and rng.random() < 0.6
            identifier = (SEED_TEMPLATES if is_seed else UNSEEN_TEMPLATES)[
                observed_kind
            ].format(25 * depth + rng.randrange(40))
            texts.append(f"{cue} {identifier}")
            graph[f"{cue} _"][identifier] = observed_kind if is_seed else None
    config = BootstrapConfig(min_confidence=0.4)
    expected = reference_bootstrap(graph, config)
    assert len({iteration for *_, iteration in expected.values()}) >= 2 and len(
        expected
    ) < len(graph)

    actual = rows(
        personal_data.learn_patterns(make_documents_df(spark, enumerate(texts)), config)
    )
    assert actual == [
        pytest.approx((pattern, *expected[pattern])) for pattern in sorted(expected)
    ]


def test_detects_unseen_identifier_formats_in_shared_documents(spark):
    cues = {
        "email": ["write to", "our mailbox"],
        "phone": ["call us", "direct line", "fax"],
    }
    rng = random.Random(12)
    documents = []
    expected = set()
    for doc_id, text in read_shared_rows("documents", "doc_id", "text"):
        kind = rng.choice(list(cues))
        draw = rng.random()
        number = rng.randrange(10_000)
        cue = rng.choice(cues[kind])
        identifier = (SEED_TEMPLATES if draw < 0.4 else UNSEEN_TEMPLATES)[kind].format(
            number
        )
        if draw >= 0.7:
            cue = rng.choice(["invoice", "order number", "isbn"])
            identifier = f"555 010-{number:04d}"
        prefix = f"{text or ''}\n{cue}: "
        documents.append((doc_id, prefix + identifier))
        if 0.4 <= draw < 0.7:
            expected.add((doc_id, kind, len(prefix), len(prefix) + len(identifier)))

    spans_df = personal_data.find_personal_data(
        make_documents_df(spark, documents)
    ).selectExpr("doc_id", "inline(spans)")
    actual = set(
        rows(
            spans_df.filter("pattern IS NOT NULL").select(
                "doc_id", "kind", "start", "end"
            )
        )
    )
    assert len(expected) > 250 and len(actual & expected) >= 0.98 * max(
        len(expected), len(actual)
    )
