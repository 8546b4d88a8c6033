"""Tests that estimates stay within their error bounds and models beat their baselines on held-out rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from crystalyard.definitions import load_definition, inline_dependencies
from crystalyard.models.failure_risk import build_download_features
from crystalyard.models.oxidation import OXIDATION_STATES, OxidationModel
from crystalyard.operators import estimates
from crystalyard.plans import chemistry, monitoring, properties, searches
from crystalyard.sources.landed import LandingZone
from tests import slow_chemistry
from tests.compare import rows, run_sql
from tests.tables import (
    QUOTA_TEXT,
    at,
    download,
    entry,
    write_input_tables,
    get_scale_dir,
)

TRAINING_END = "TIMESTAMPTZ '2025-05-01 00:00:00+00'"


@pytest.fixture(params=["shared", "awkward", "empty"])
def data_dir(request):
    return (
        get_scale_dir("sf0.01")
        if request.param == "shared"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def exact(dependencies: str, sql: str, data_dir: str) -> list[tuple]:
    return rows(
        run_sql(inline_dependencies(f"-- uses: {dependencies}\n{sql}"), data_dir)
    )


def test_approx_distinct_hits_are_within_tolerance(spark, data_dir):
    sql = """SELECT anion, m, count(*) AS n, count(DISTINCT id)
        FROM (SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS m FROM dated_hits)
        GROUP BY ROLLUP (anion, m) HAVING n > 0"""
    expected = [
        (*group, pytest.approx(n_ids, rel=0.03, abs=2))
        for *group, n_ids in exact("dated_hits", sql, data_dir)
    ]
    assert rows(searches.approx_distinct_hits(spark, data_dir)) == expected


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """SELECT kind, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE, list(n_bytes)
        FROM download_attempts WHERE status = 200 GROUP BY ALL"""
    groups = exact("download_attempts", sql, data_dir)
    for actual, (kind, month, sizes) in zip(
        rows(monitoring.approx_payload_sizes(spark, data_dir)), groups, strict=True
    ):
        assert actual[:5] == (kind, month, len(sizes), sum(sizes), max(sizes))
        for estimate, quantile in zip(actual[5:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in sizes
            assert (
                sum(size < estimate for size in sizes)
                <= (quantile + 0.002) * len(sizes) + 1
            )
            assert (
                sum(size <= estimate for size in sizes)
                >= (quantile - 0.002) * len(sizes) - 1
            )


def assert_frequent_items(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {value for value, n in exact_counts.items() if n >= 0.002 * total} <= {
        value for value, _, _ in actual
    }
    for value, estimate, n_total in actual:
        assert n_total == total
        assert (
            exact_counts[value] >= 0.001 * total >= abs(estimate - exact_counts[value])
        )


def test_finds_frequent_formulas(spark, data_dir):
    sql = """SELECT reduced_formula, count(*)
        FROM attach_ids JOIN formula_spellings USING (structured_formula) GROUP BY ALL"""
    exact_counts = Counter(dict(exact("attach_ids, formula_spellings", sql, data_dir)))
    assert_frequent_items(
        rows(properties.approx_frequent_formulas(spark, data_dir)), exact_counts
    )


def test_finds_frequent_values_when_cardinality_far_exceeds_sketch_size(spark):
    values_df = spark.range(400_000, numPartitions=5).selectExpr(
        "IF(id % 499 = 0, -1, IF(id % 1009 = 0, -2, id)) AS value"
    )
    assert_frequent_items(
        rows(estimates.frequent_values(values_df, "value")),
        Counter(values_df.toArrow()["value"].to_pylist()),
    )


def assert_valid_clusters(assignments: pd.DataFrame, elements, k: int) -> None:
    vectors = pd.DataFrame(
        [
            slow_chemistry.fractions(formula, elements)
            for formula in assignments.reduced_formula
        ]
    ).fillna(0)
    centroids = vectors.groupby(assignments.cluster_no).mean()
    assert set(centroids.index) <= set(range(k))
    assert len(centroids) == min(k, len(vectors.drop_duplicates()))
    assert len(vectors.assign(cluster=assignments.cluster_no).drop_duplicates()) == len(
        vectors.drop_duplicates()
    )
    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(assignments)), centroids.index.get_indexer(assignments.cluster_no)
    ]
    np.testing.assert_allclose(assignments.sq_distance, assigned_distances, atol=1e-12)
    assert (
        assigned_distances > distances.min(axis=1, initial=np.inf) + 1e-9
    ).sum() <= 0.02 * len(assignments)


def test_clustering_converges_without_empty_clusters(spark, elements, data_dir):
    clusters_df = chemistry.composition_clusters(spark, data_dir)
    assert [row[:2] for row in rows(clusters_df)] == [
        row[:2] for row in rows(run_sql(load_definition("formula_groups"), data_dir))
    ]
    assert_valid_clusters(clusters_df.toPandas(), elements, 16)


def test_k_distinct_vectors_get_one_cluster_each(spark, elements, inbox):
    formulas = [f"Fe0.{n} O0.{n}" for n in range(11, 99)] + [
        f"Fe{n} O{n + 1}" for n in range(40, 55)
    ]
    input_dir = write_input_tables(
        inbox,
        entries=[entry(str(key), formula) for key, formula in enumerate(formulas)],
    )
    assert_valid_clusters(
        chemistry.composition_clusters(spark, input_dir).toPandas(), elements, 16
    )


def test_predicts_oxidation_state_for_every_formula_element(spark, data_dir):
    actual = rows(chemistry.infer_oxidation_states(spark, data_dir))
    sql = """SELECT id, symbol, CASE WHEN len(own) = 1 THEN own[1][-2:]::INT END, id LIKE '%7'
        FROM (
          SELECT *, list_distinct(list_filter(species, lambda s: regexp_full_match(s, symbol || '[+-][0-9]'))) AS own
          FROM formula_elements JOIN crystal_entries USING (id))"""
    assert [row[:4] for row in actual] == exact("formula_elements", sql, data_dir)
    assert all(-9 <= row[4] <= 9 for row in actual)


def test_oxidation_model_beats_most_frequent_state_baseline(spark):
    states = (
        chemistry.infer_oxidation_states(spark, get_scale_dir("sf0.01"))
        .dropna()
        .toPandas()
    )
    baseline = (
        states[~states.held_out]
        .groupby("symbol")
        .known_state.agg(lambda labels: labels.mode().min())
    )
    held_out = states[states.held_out]
    n_errors = (held_out.predicted_state != held_out.known_state).sum()
    assert n_errors < (held_out.symbol.map(baseline) != held_out.known_state).sum() / 3


def test_oxidation_states_follow_charge_balance_and_ignore_held_out_labels(
    spark, inbox
):
    catalog = [
        entry("1", "Fe O", "Fe+2 O-2"),
        entry("2", "Fe2 O3", "Fe+3 O-2"),
        entry("3", "Fe4 O6", ""),
    ]
    catalog += [entry(f"{n}7", "Fe O2 Xe", "Fe+4 O-2 Xe+8") for n in range(1, 9)]
    predicted = {
        row[:2]: row[4]
        for row in rows(
            chemistry.infer_oxidation_states(
                spark, write_input_tables(inbox, entries=catalog)
            )
        )
    }
    assert [
        predicted[key] for key in [("1", "Fe"), ("3", "Fe"), ("3", "O"), ("17", "Xe")]
    ] == [2, 3, -2, 0]
    assert predicted["17", "Fe"] != 4


def test_oxidation_state_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    counts = np.zeros((3, 7, len(OXIDATION_STATES)))
    counts[0, :6][:, np.isin(OXIDATION_STATES, (1, 2, 5))] = rng.uniform(1, 60, (6, 3))
    counts[1, 6, np.isin(OXIDATION_STATES, (-2, -1))] = 900, 40
    state_counts = counts.sum(axis=0)
    candidates = np.array(list(product(*[(1, 2, 5)] * 6, (-2, -1))))
    costs = -np.log(
        state_counts[np.arange(7), candidates - OXIDATION_STATES[0]]
        / state_counts.sum(axis=1)
    ).sum(axis=1)

    formulas = np.column_stack(
        [rng.integers(1, 30, (600, 6)), rng.integers(10, 200, 600)]
    )
    charges = np.abs(formulas @ candidates.T) / formulas.sum(axis=1, keepdims=True)
    total_costs = costs + np.where(charges == 0, 0, 4 + 12 * charges)
    is_ionic = total_costs.min(axis=1) < 4 + np.log(940.5 / 0.5)
    expected = candidates[total_costs.argmin(axis=1)] * is_ionic[:, None]
    assert (costs[total_costs.argmin(axis=1)] > np.sort(costs)[100])[
        is_ionic
    ].sum() > 50 and not is_ionic.all()

    compositions = [
        (number, list(enumerate(amounts)))
        for number, amounts in enumerate(formulas.tolist())
    ]
    parsed_df = spark.createDataFrame(
        compositions, "number int, composition array<struct<rank: int, amount: int>>"
    )
    predictions_df = parsed_df.coalesce(1).select(
        "number", OxidationModel(counts).predict()
    )
    assert [
        states for _, states in sorted(predictions_df.collect())
    ] == expected.tolist()


def test_oxidation_model_trains_on_single_element_entries(spark, inbox):
    catalog = [entry("1", "Fe", "Fe+2"), entry("17", "Fe2", ""), entry("2", "Cu", "")]
    predictions_df = chemistry.infer_oxidation_states(
        spark, write_input_tables(inbox, entries=catalog)
    )
    assert rows(predictions_df.select("id", "predicted_state")) == [
        ("1", 2),
        ("17", 2),
        ("2", 0),
    ]


def test_run_history_feature_spans_midnight(spark, inbox):
    quota_failure = download(
        "1", status=403, body=QUOTA_TEXT, received_at=at(minutes=-1)
    )
    downloads_df = LandingZone(
        spark,
        write_input_tables(
            inbox, downloads=[quota_failure, download("2", received_at=at(minutes=1))]
        ),
    ).downloads
    assert rows(
        build_download_features(downloads_df).where("NOT failed").select("run_history")
    ) == [("refused",)]


def test_failure_risk_beats_training_failure_rate_baseline(spark):
    input_dir = get_scale_dir("sf0.1")
    sql = f"SELECT avg((outcome <> 'ok')::INT) FROM download_attempts WHERE received_at < {TRAINING_END}"
    ((base_rate,),) = exact("download_attempts", sql, input_dir)
    predictions = monitoring.download_failure_risk(spark, input_dir).toPandas()

    def log_loss(risk) -> float:
        return -np.log(np.where(predictions.failed, risk, 1 - risk)).mean()

    assert log_loss(predictions.risk) < 0.8 * log_loss(base_rate)


def test_scores_each_download_after_training_cutoff_once(spark, data_dir):
    predictions = rows(monitoring.download_failure_risk(spark, data_dir))
    sql = f"SELECT response_id, kind, outcome <> 'ok' FROM download_attempts WHERE received_at >= {TRAINING_END}"
    assert [row[:3] for row in predictions] == exact("download_attempts", sql, data_dir)
    assert all(0 < row[3] < 1 for row in predictions)


def test_failure_risk_does_not_leak_simultaneous_or_future_outcomes(spark, tmp_path):
    rng = random.Random(9)
    train_rows = [
        download(
            str(n % 9),
            received_at=at(minutes=7 * n),
            status=rng.choice([200, 200, 500]),
        )
        for n in range(300)
    ]

    def predict_risks(status: int) -> list[float]:
        test_rows = [
            download(
                str(n % 9),
                response_id=n,
                received_at=at(days=90 + n // 20),
                status=status,
            )
            for n in range(40)
        ]
        predictions_df = monitoring.download_failure_risk(
            spark,
            write_input_tables(
                tmp_path / str(status), downloads=train_rows + test_rows
            ),
        )
        return [risk for *_, risk in rows(predictions_df)[:20]]

    assert predict_risks(200) == pytest.approx(predict_risks(500), abs=1e-9)
