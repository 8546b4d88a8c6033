"""Predict the probability that a download fails, using only data available before its response.

The model is a logistic regression over a few categorical features: the kind, the hour of the day, the
ID format, and the outcomes of earlier downloads for the same ID and for the same run.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, when

from crystalyard.functions.ids import is_entry_id
from crystalyard.functions.sql_text import literal
from crystalyard.functions.times import HOUR, time_bucket
from crystalyard.operators.responses import get_download_outcomes
from crystalyard.operators.skew import lookup
from crystalyard.session import checkpoint

FEATURES = ["kind", "hour_of_day", "id_shape", "id_history", "run_history"]

_TIME_SLOT = timedelta(seconds=10)
_RUN_HISTORY_WINDOW = timedelta(minutes=5)
_MAX_LOG_ODDS = 10


def build_download_features(downloads: DataFrame) -> DataFrame:
    """Return one row per download attempt, with the ``failed`` label and the ``FEATURES`` columns.

    History is aggregated per time bucket and read from earlier buckets only. This prevents leakage from the
    response itself or from concurrent ones, and limits even the busiest ID or run to one row per bucket.
    """
    attempts = checkpoint(
        get_download_outcomes(downloads).withColumns(
            {
                "failed": expr("outcome != 'ok'"),
                "hour": time_bucket("received_at", HOUR),
                "moment": time_bucket("received_at", _TIME_SLOT),
            }
        )
    )
    id_window = (
        Window.partitionBy("id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    id_history = _history(attempts, ["id", "hour"], id_window).selectExpr(
        "id",
        "hour",
        "concat(least(n_failed, 3), ' failed, ', least(n_seen - n_failed, 2), ' ok') AS id_history",
    )
    run_window = (
        Window.partitionBy("run_id")
        .orderBy("moment")
        .rangeBetween(-(_RUN_HISTORY_WINDOW // _TIME_SLOT), -1)
    )
    failure_decile = "floor(10 * (n_failed + 0.5) / (n_seen + 5))"
    run_history = _history(attempts, ["run_id", "moment"], run_window).selectExpr(
        "run_id",
        "moment",
        f"IF(n_refused > 0, 'refused', string({failure_decile})) AS run_history",
    )
    id_shape = when(~is_entry_id("id"), "malformed").when(
        col("id").startswith("0"), "padded"
    )
    return lookup(
        lookup(attempts, id_history, ["id", "hour"]), run_history, ["run_id", "moment"]
    ).select(
        "response_id",
        "received_at",
        "failed",
        "kind",
        expr("string(pmod(hour, 24)) AS hour_of_day"),
        id_shape.otherwise(expr("string(least(length(id), 20))")).alias("id_shape"),
        "id_history",
        "run_history",
    )


@dataclass(frozen=True)
class RiskModel:
    """Log-odds model of failure: an intercept plus a weight per (feature, category) seen in training."""

    intercept: float
    weights: Mapping[tuple[str, str], float]

    @classmethod
    def fit(cls, examples: DataFrame) -> RiskModel:
        """Fit the model to the output of ``build_download_features``.

        Every feature has a small, fixed cardinality, so the optimizer iterates over weighted
        category combinations and the categories are safe to collect to the driver.
        """
        training = checkpoint(
            examples.groupBy(*FEATURES, expr("double(failed) AS label")).count()
        )
        n_examples, n_failed, *feature_values = training.agg(
            expr("coalesce(sum(count), 0)"),
            expr("coalesce(sum(count * label), 0)"),
            *map(collect_set, FEATURES),
        ).first()
        if n_failed in (0, n_examples):
            return cls(math.log((n_failed + 1) / (n_examples - n_failed + 1)), {})

        categories = [
            (feature, value)
            for feature, values in zip(FEATURES, feature_values)
            for value in sorted(values)
        ]
        one_hot = ", ".join(
            f"double({feature} = {literal(value)})" for feature, value in categories
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=2 / n_examples, standardization=False, tol=1e-4
        )
        model = estimator.fit(
            training.withColumn("features", array_to_vector(expr(f"array({one_hot})")))
        )
        return cls(
            model.intercept,
            dict(zip(categories, model.coefficients.toArray().tolist())),
        )

    def risk(self) -> Column:
        """Return the failure probability, strictly between 0 and 1. Unseen categories have zero weight."""
        terms = [f"{self.intercept!r}D"]
        for feature in FEATURES:
            cases = [
                f"WHEN {literal(value)} THEN {weight!r}D"
                for (name, value), weight in self.weights.items()
                if name == feature
            ]
            if cases:
                terms.append(f"CASE {feature} {' '.join(cases)} ELSE 0D END")
        return expr(
            f"1 / (1 + exp(-least(greatest({' + '.join(terms)}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"
        )


def predict_download_failure_risk(
    downloads: DataFrame, split_time: datetime
) -> DataFrame:
    """Train on the attempts before ``split_time`` and predict the failure ``risk`` of the rest."""
    examples = checkpoint(build_download_features(downloads))
    is_training = col("received_at") < lit(split_time)
    model = RiskModel.fit(examples.filter(is_training))
    return examples.filter(~is_training).select(
        "response_id", "kind", "failed", model.risk().alias("risk")
    )


def _history(
    attempts: DataFrame, bucket_keys: list[str], window: WindowSpec
) -> DataFrame:
    counts = {
        "n_seen": "count(*)",
        "n_failed": "count_if(failed)",
        "n_refused": "count_if(outcome = 'quota_exceeded')",
    }
    return (
        attempts.groupBy(bucket_keys)
        .agg(*(expr(f"{count_expr} AS {name}") for name, count_expr in counts.items()))
        .withColumns(
            {name: coalesce(F.sum(name).over(window), lit(0)) for name in counts}
        )
    )
