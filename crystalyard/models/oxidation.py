"""Predict oxidation states from chemical formulas alone.

The model counts how often each element takes each state in three roles: as the anion (the most
electronegative element of its formula), in any other position, and as the only element. The prediction
is the most likely charge-neutral assignment of states, unless an alloy with all states zero is more
likely. A branch-and-bound search finds the exact optimum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from crystalyard.functions.elements import PeriodicTable
from crystalyard.functions.species import known_oxidation_states
from crystalyard.operators.formulas import apply_per_distinct_formula, with_composition
from crystalyard.session import checkpoint

OXIDATION_STATES = np.arange(-9, 10)
_ZERO_STATE_MASK = OXIDATION_STATES == 0
_CANDIDATE_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9
_CATION, _ANION, _ALONE = _ROLES = range(3)

# Costs are negative log-likelihoods. Doping and vacancies leave a small net charge, so a charge
# imbalance incurs a fixed penalty plus a term proportional to the net charge per atom.
_CHARGE_IMBALANCE_PENALTY = 4.0
_PENALTY_PER_CHARGE = 12.0
# Floor on each anion's alloy probability. Candidates less likely than the alloy are pruned, so this bounds the search.
_MIN_ALLOY_FRACTION = 1e-5


@dataclass(frozen=True)
class OxidationModel:
    """Frequency model where ``counts[role, rank, i]`` is how often that element had ``OXIDATION_STATES[i]``."""

    counts: np.ndarray

    @classmethod
    def fit(cls, training: DataFrame, elements: PeriodicTable) -> OxidationModel:
        """Fit the model to the ``composition`` column and ``known``, its per-element states (null if unknown).

        The counts collected to the driver have at most one row per symbol, role and state.
        """
        role_expr = f"CASE size(ranks) WHEN 1 THEN {_ALONE} WHEN place + 1 THEN {_ANION} ELSE {_CATION} END AS role"
        observations = (
            training.selectExpr(
                "composition.rank AS ranks", "posexplode(known) AS (place, state)"
            )
            .selectExpr(role_expr, "ranks[place] AS rank", "state")
            .filter("state IS NOT NULL")
        )
        counts = np.zeros(
            (len(_ROLES), len(elements.symbols) + 1, len(OXIDATION_STATES))
        )
        for role, rank, state, n in (
            observations.groupBy(observations.columns).count().collect()
        ):
            counts[role, rank, OXIDATION_STATES == state] = n
        return cls(counts)

    def predict(self) -> Column:
        """Return the predicted state of each element of the ``composition`` column, in the same order."""
        options, option_costs = self._charged_options()
        anion_counts = self.counts[_ANION]
        single_element_states = OXIDATION_STATES[
            (self.counts[_ALONE] + _ZERO_STATE_MASK / 2).argmax(axis=1)
        ]
        alloy_fraction = (
            (anion_counts[:, _ZERO_STATE_MASK].sum(axis=1) + 0.5)
            / (anion_counts.sum(axis=1) + 1)
        ).clip(_MIN_ALLOY_FRACTION)
        alloy_costs = _CHARGE_IMBALANCE_PENALTY - np.log(
            alloy_fraction / (1 - alloy_fraction)
        )

        # These functions are nested so they are pickled by value and executors don't need this package installed.
        def imbalance_cost(charge: np.ndarray) -> np.ndarray:
            return np.where(
                charge < _ROUNDING_TOLERANCE,
                0,
                _CHARGE_IMBALANCE_PENALTY + _PENALTY_PER_CHARGE * charge,
            )

        def find_best_states(ranks: np.ndarray, amounts: np.ndarray) -> np.ndarray:
            """Return the lowest-cost states for a matrix of formulas with the same number of elements.

            Partial assignments are expanded depth-first, most likely states first. Ties go to the first one found.
            """
            n_rows, n_elements = ranks.shape
            roles = np.where(np.arange(n_elements) == n_elements - 1, _ANION, _CATION)
            states = options[roles, ranks]
            costs = option_costs[roles, ranks]
            charges = states * (amounts / amounts.sum(axis=1, keepdims=True))[..., None]
            valid_charges = np.where(np.isfinite(costs), charges, np.nan)
            element_bounds = np.stack(
                [
                    costs[..., 0],
                    np.nanmin(valid_charges, axis=2),
                    np.nanmax(valid_charges, axis=2),
                ]
            )
            remaining_bounds = element_bounds.sum(
                axis=2, keepdims=True
            ) - element_bounds.cumsum(axis=2)
            best_states = np.zeros(ranks.shape, np.int8)
            best_cost = alloy_costs[ranks[:, -1]]

            def update_best(
                row: np.ndarray, assignment: np.ndarray, cost: np.ndarray
            ) -> None:
                order = np.lexsort((cost, row))
                best_per_row = order[np.unique(row[order], return_index=True)[1]]
                improved = best_per_row[
                    cost[best_per_row] < best_cost[row[best_per_row]]
                ]
                best_states[row[improved]], best_cost[row[improved]] = (
                    assignment[improved],
                    cost[improved],
                )

            greedy_cost = costs[..., 0].sum(axis=1) + imbalance_cost(
                np.abs(charges[..., 0].sum(axis=1))
            )
            update_best(np.arange(n_rows), states[..., 0], greedy_cost)
            stack = [
                [
                    np.arange(n_rows),
                    best_states[:, :0],
                    np.zeros(n_rows),
                    np.zeros(n_rows),
                ]
            ]
            while stack:
                row, assignment, cost, charge = stack.pop()
                depth = assignment.shape[1]
                cost, charge = (
                    cost[:, None] + costs[row, depth],
                    charge[:, None] + charges[row, depth],
                )
                min_cost, min_charge, max_charge = remaining_bounds[:, row, depth, None]
                lower_bound = (
                    cost
                    + min_cost
                    + imbalance_cost(
                        np.maximum(charge + min_charge, -charge - max_charge)
                    )
                )
                unpruned = parent, option = np.nonzero(
                    lower_bound < best_cost[row, None] + _ROUNDING_TOLERANCE
                )
                row, assignment = row[parent], np.column_stack(
                    [assignment[parent], states[row[parent], depth, option]]
                )
                if depth == n_elements - 1:
                    update_best(row, assignment, lower_bound[unpruned])
                    continue
                children, batch_starts = (
                    row,
                    assignment,
                    cost[unpruned],
                    charge[unpruned],
                ), range(0, len(row), _CANDIDATE_BATCH_SIZE)
                stack += (
                    [array[start : start + _CANDIDATE_BATCH_SIZE] for array in children]
                    for start in reversed(batch_starts)
                )
            return best_states

        @arrow_udf("array<int>")
        def predict_states(ranks: pa.Array, amounts: pa.Array) -> pa.Array:
            sizes = ranks.value_lengths().to_numpy()
            offsets = np.cumsum([0, *sizes], dtype=np.int32)
            flat_ranks = ranks.flatten().to_numpy()
            flat_amounts = amounts.flatten().to_numpy()
            states = single_element_states[flat_ranks].astype(np.int32)
            for size in np.unique(sizes[sizes > 1]):
                indices = offsets[:-1][sizes == size, None] + np.arange(size)
                states[indices] = find_best_states(
                    flat_ranks[indices], flat_amounts[indices]
                )
            return pa.ListArray.from_arrays(offsets, states)

        return predict_states(
            "composition.rank", col("composition.amount").cast("array<double>")
        )

    def _charged_options(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed non-zero states and their costs per role and rank, padded with infinite cost.

        An element with no examples in one role falls back to its counts in the other role, then to state zero.
        """
        charged_counts = np.where(_ZERO_STATE_MASK, 0, self.counts[[_CATION, _ANION]])
        for fallback in (charged_counts.sum(axis=0), _ZERO_STATE_MASK):
            charged_counts = np.where(
                charged_counts.any(axis=2, keepdims=True), charged_counts, fallback
            )
        with np.errstate(divide="ignore"):
            costs = -np.log(charged_counts / charged_counts.sum(axis=2, keepdims=True))
        cost_order = np.argsort(costs, axis=2, kind="stable")[
            ..., : (charged_counts > 0).sum(axis=2).max()
        ]
        return OXIDATION_STATES[cost_order].astype(np.int8), np.take_along_axis(
            costs, cost_order, axis=2
        )


def infer_oxidation_states(
    entries: DataFrame, elements: PeriodicTable, held_out: Column
) -> DataFrame:
    """Train on the entries that are not ``held_out``, then predict a state for each element of every entry."""
    known_states = known_oxidation_states("composition").alias("known")
    parsed = checkpoint(
        apply_per_distinct_formula(with_composition, entries, elements)
        .filter("composition IS NOT NULL")
        .select("id", "composition", known_states, held_out.alias("held_out"))
    )
    model = OxidationModel.fit(parsed.filter("NOT held_out"), elements)
    return (
        parsed.withColumn("predicted", model.predict())
        .selectExpr(
            "id", "held_out", "inline(arrays_zip(composition, known, predicted))"
        )
        .selectExpr(
            "id",
            "composition.symbol",
            "known AS known_state",
            "held_out",
            "predicted AS predicted_state",
        )
    )
