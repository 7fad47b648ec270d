"""Expected rewards in an absorbing Markov chain defined by a transition table.

Solves ``(I - P) v = r`` with GMRES (Saad and Schultz, 1986) regardless of input size. Vectors stay in a DataFrame, each
iteration is one join with the transitions, and only a few dot products are collected to the driver. Unlike
fixed-point iteration, it is not slowed down by walks that cycle for a long time before absorption.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.operators.joins import lookup_join, size_in_bytes
from channelbook.operators.stacking import union_all
from channelbook.session import materialize

logger = logging.getLogger(__name__)

_TOLERANCE = 1e-10
_FIRST_CYCLE_STEPS = 32
# A new basis vector is mostly rounding error if orthogonalization shrinks it to this fraction of its original norm.
_NEGLIGIBLE_THRESHOLD = 1e-7

# An auxiliary goal with a small constant reward per visit measures the expected time to absorption. The error of any
# value is at most the maximum residual times that duration.
_DURATION_GOAL = ""
_DURATION_REWARD = 1e-6


def expected_rewards(transitions: DataFrame, rewards: DataFrame) -> DataFrame:
    """Compute the expected total reward from each state until absorption, for multiple goals at once.

    ``transitions`` has ``state``, ``next_state`` and ``probability``; a state's absorption probability is 1 minus
    the sum of its outgoing probabilities. ``rewards`` has ``goal``, ``state`` and the ``value`` per visit. States and
    goals are non-empty strings. The result has the same columns as ``rewards``; a missing row means 0.

    Values are verified to be within 1e-10 of the solution, or as close as floating-point precision allows. There is no
    iteration limit. Raises ArithmeticError if some walks are never absorbed.
    """
    transitions, rewards = _remove_self_loops(materialize(transitions), rewards)
    states = (
        union_all(
            [
                transitions,
                transitions.select(F.col("next_state").alias("state")),
                rewards,
            ]
        )
        .select("state")
        .distinct()
    )
    duration_rewards = states.withColumns(
        {"goal": F.lit(_DURATION_GOAL), "reward": F.lit(_DURATION_REWARD)}
    )
    solver = _Solver(transitions, union_all([rewards, duration_rewards]))

    cycle_steps = _FIRST_CYCLE_STEPS
    expected_norm = math.inf
    while True:
        residual_norm, max_residual, duration_bound = solver.measure()
        if max_residual * duration_bound <= _TOLERANCE or residual_norm > expected_norm:
            break
        target_norm = min(_TOLERANCE, residual_norm) / (
            1000 if math.isinf(duration_bound) else 10 * duration_bound
        )
        # If a cycle converges but the true residual does not halve, only rounding error remains.
        expected_norm = (
            residual_norm / 2
            if solver.improve(residual_norm, target_norm, cycle_steps)
            else math.inf
        )
        cycle_steps *= 2
    if math.isinf(duration_bound):
        raise ArithmeticError("the chain has walks that never end")
    logger.info(
        "chain solved in %d steps, error at most %.1e",
        solver.steps,
        max_residual * duration_bound,
    )
    return solver.vectors.filter(F.col("goal") != _DURATION_GOAL).select(
        "goal", "state", "value"
    )


def _remove_self_loops(
    transitions: DataFrame, rewards: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent chain without self-loops, which takes far fewer iterations to solve."""
    is_self_loop = F.col("state") == F.col("next_state")
    self_loops = transitions.filter(is_self_loop).select(
        "state", F.col("probability").alias("stay")
    )
    expected_visits = 1 / (1 - F.coalesce("stay", F.lit(0.0)))
    outgoing = lookup_join(
        transitions.filter(~is_self_loop), self_loops, "state", "left"
    )
    return (
        materialize(
            outgoing.select(
                "state",
                "next_state",
                (F.col("probability") * expected_visits).alias("probability"),
            )
        ),
        rewards.join(self_loops, "state", "left").select(
            "goal", "state", (F.col("value") * expected_visits).alias("reward")
        ),
    )


class _Solver:
    """Restarted GMRES solver that stacks all goals into one vector, with a row per goal and state.

    Each row holds its ``reward``, its current ``value`` estimate, its component of each Krylov vector in ``basis``,
    and its component of the latest transition matrix-vector product in ``moved``.
    """

    def __init__(self, transitions: DataFrame, rewards: DataFrame):
        self._moves, self._bytes = transitions, 0
        self.steps = 0
        initial_columns = {
            "value": F.lit(0.0),
            "moved": F.lit(0.0),
            "basis": F.array(F.lit(0.0)),
        }
        self.vectors = materialize(rewards.withColumns(initial_columns))

    def measure(self) -> tuple[float, float, float]:
        """Return the residual's L2 norm and max norm, and an upper bound on the expected time to absorption."""
        residual = F.abs(_residual())
        is_duration = F.col("goal") == _DURATION_GOAL
        metrics = [
            F.sqrt(F.sum(residual * residual)),
            F.max(residual),
            F.max(F.when(is_duration, F.col("value"))),
            F.max(F.when(is_duration, residual)),
            size_in_bytes(self.vectors),
        ]
        residual_norm, max_residual, duration, duration_residual, self._bytes = (
            self.vectors.agg(*map(F.zeroifnull, metrics)).first()
        )
        return (
            residual_norm,
            max_residual,
            (
                duration / (_DURATION_REWARD - duration_residual)
                if duration_residual < _DURATION_REWARD / 2
                else math.inf
            ),
        )

    def improve(self, residual_norm: float, target_norm: float, max_steps: int) -> bool:
        """Run one GMRES cycle from the current residual. Return True if it converged within ``max_steps``."""
        self.vectors = self.vectors.withColumn(
            "basis", F.array(_residual() / residual_norm)
        )
        gram = np.eye(max_steps + 1)
        hessenberg = np.zeros((max_steps + 1, max_steps))
        for n in range(1, max_steps + 1):
            self._move(F.element_at("basis", -1), n)
            basis_dots, matvec_dots = self._dot_products()
            # The basis is only approximately orthogonal. Using its Gram matrix avoids a reorthogonalization pass.
            gram[n - 1, :n] = gram[:n, n - 1] = basis_dots[:n]
            projection_coeffs = np.linalg.solve(gram[:n, :n], matvec_dots[:n])
            orthogonal_norm = math.sqrt(
                max(matvec_dots[n] - projection_coeffs @ matvec_dots[:n], 0)
            )
            hessenberg[: n + 1, n - 1] = *projection_coeffs, orthogonal_norm

            cholesky_factor = np.linalg.cholesky(gram[: n + 1, : n + 1]).T
            lhs = cholesky_factor @ (np.eye(n + 1, n) - hessenberg[: n + 1, :n])
            rhs = residual_norm * cholesky_factor[:, 0]
            weights = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
            converged = (
                np.linalg.norm(lhs @ weights - rhs) <= target_norm
                or orthogonal_norm <= _NEGLIGIBLE_THRESHOLD * matvec_dots[n] ** 0.5
            )
            if converged or n == max_steps:
                break
            basis_vector = (
                F.col("moved") - _linear_combination(projection_coeffs)
            ) / orthogonal_norm
            self.vectors = self.vectors.withColumn(
                "basis", F.array_append("basis", basis_vector)
            )
        self.vectors = self.vectors.withColumn(
            "value", F.col("value") + _linear_combination(weights)
        )
        self._move(F.col("value"), n)
        return converged

    def _move(self, vector: Column, basis_size: int) -> None:
        terms = self.vectors.select(
            "goal", F.col("state").alias("next_state"), vector.alias("term")
        )
        matvec = (
            lookup_join(
                self._moves, terms, "next_state", "inner", lookup_bytes=self._bytes
            )
            .groupBy("goal", "state")
            .agg(F.sum(F.col("probability") * F.col("term")).alias("moved"))
        )
        joined = (
            self.vectors.drop("moved")
            .join(matvec, ["goal", "state"], "full")
            .fillna(0.0)
        )
        zeros = F.lit(np.zeros(basis_size))
        self.vectors = materialize(
            joined.withColumn("basis", F.coalesce("basis", zeros))
        )
        self.steps += 1

    def _dot_products(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dot products of each vector in ``[*basis, moved]`` with the last basis vector and with ``moved``."""
        entries = self.vectors.select(
            "*",
            F.posexplode(F.array_append("basis", F.col("moved"))).alias("n", "entry"),
        )
        products = [
            F.sum(F.col("entry") * other)
            for other in (F.element_at("basis", -1), F.col("moved"))
        ]
        totals = (
            entries.groupBy("n").agg(*products, size_in_bytes(self.vectors)).collect()
        )
        _, basis_dots, matvec_dots, sizes = np.array(sorted(totals)).T
        self._bytes = int(sizes[0])
        return basis_dots, matvec_dots


def _residual() -> Column:
    return F.col("reward") + F.col("moved") - F.col("value")


def _linear_combination(weights: np.ndarray) -> Column:
    terms = F.zip_with("basis", F.lit(weights), lambda entry, weight: entry * weight)
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
