"""Entropy balancing: find the sampling rates closest to uniform that satisfy token constraints.

Based on Hainmueller, "Entropy Balancing for Causal Effects" (2012). The rates that minimise
relative entropy are exponential tilts, ``exp(group multiplier + slopes . features)``, here capped
at a maximum rate. Multipliers and slopes are found by minimising a convex dual with Newton's method.

Each cell belongs to one group, so the Hessian is diagonal in the multipliers. They stay in a
DataFrame, so their number is unbounded. Only the Schur complement for the few slopes is collected
to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, exp, greatest, least, lit, when

from pinfold.llm.frames import estimate_task_count
from pinfold.operators.keyed import MAX_BROADCAST_ROWS
from pinfold.sources.storage import checkpoint

# A multiplier of this magnitude saturates a group's rate at 0 or at the maximum rate.
_PINNED = 50.0
_MAX_ITERATIONS = 100


def solve_sampling_rates(
    cells: DataFrame,
    targets: DataFrame,
    features: int,
    max_rate: float,
    tolerance: float,
) -> DataFrame:
    """Add a ``rate`` to each cell of (``group``, ``features``, ``size``) whose group has a target.

    At these rates, each ``group`` yields its ``target`` token count, or as many as ``max_rate``
    allows, and each feature has zero mean over the sampled tokens. Both constraints hold within
    ``tolerance``, relative to the token count. The ``features`` argument is the number of features.
    Raises ``ValueError`` if the constraints are infeasible.
    """
    capacities = cells.groupBy("group").agg(
        (F.sum("size") * float(max_rate)).alias("most")
    )
    target = col("target")
    max_tokens = col("most")
    initial_multiplier = (
        when(target <= 0, -_PINNED).when(target >= max_tokens, _PINNED).otherwise(0.0)
    )
    clamped_target = greatest(least(target, max_tokens), lit(0.0)).alias("target")
    groups = checkpoint(
        capacities.join(targets, "group").select(
            "group", clamped_target, initial_multiplier.alias("multiplier")
        )
    )
    dual = _DualProblem(cells, features, float(max_rate), groups.count())

    best = dual.evaluate(groups, np.zeros(features))
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        if best.violation() <= tolerance:
            return dual.tilted(best.groups, best.slopes).select(*cells.columns, "rate")
        trial = dual.evaluate(*best.newton_step(step_size))
        best, step_size = (
            (trial, 1.0) if trial.is_below(best) else (best, step_size / 2)
        )
    raise ValueError(
        f"the constraints cannot be met; one is off by {best.violation():.3g}"
    )


def _dot_product(name: str, weights: np.ndarray) -> Column:
    return sum(
        (col(name)[i] * float(weight) for i, weight in enumerate(weights)), lit(0.0)
    )


def _to_double_array(values) -> Column:
    return array(*values).cast("array<double>")


@dataclass(frozen=True)
class _Point:
    """The dual evaluated at given multipliers and slopes: per-group derivatives and ``totals``."""

    groups: DataFrame
    slopes: np.ndarray
    totals: Row

    def violation(self) -> float:
        if not self.totals.taken:
            return 0.0
        imbalance = np.abs(self.totals.moments).max(initial=0) / max(
            self.totals.taken, 1
        )
        return max(self.totals.worst_excess, imbalance)

    def is_below(self, other: "_Point") -> bool:
        rounding_tolerance = 1e-12 * _PINNED * other.totals.taken
        return self.totals.value <= other.totals.value + rounding_tolerance

    def newton_step(self, step_size: float) -> tuple[DataFrame, np.ndarray]:
        schur = np.reshape(self.totals.schur, (len(self.slopes), len(self.slopes)))
        slope_step = -np.linalg.pinv(schur) @ np.array(self.totals.reduced_gradient)
        multiplier_step = (col("excess") + _dot_product("coupling", slope_step)) / col(
            "curvature"
        )
        multiplier = (col("multiplier") - multiplier_step * step_size).alias(
            "multiplier"
        )
        return (
            self.groups.select("group", "target", multiplier),
            self.slopes + step_size * slope_step,
        )


@dataclass(frozen=True)
class _DualProblem:
    cells: DataFrame
    features: int
    max_rate: float
    group_count: int

    def tilted(self, groups: DataFrame, slopes: np.ndarray) -> DataFrame:
        group_params = groups.select("group", "target", "multiplier")
        if self.group_count <= MAX_BROADCAST_ROWS:
            group_params = broadcast(group_params)
        log_rate = col("multiplier") + _dot_product("features", slopes)
        log_overshoot = greatest(log_rate - math.log(self.max_rate), lit(0.0))
        rate = least(exp(log_rate), lit(self.max_rate))
        return self.cells.join(group_params, "group").withColumns(
            {"rate": rate, "beyond": log_overshoot}
        )

    def evaluate(self, groups: DataFrame, slopes: np.ndarray) -> _Point:
        """Evaluate the dual and its derivatives, aggregating over cells and then over groups."""
        feature_indices = range(self.features)
        index_pairs = [(i, j) for i in feature_indices for j in feature_indices]
        feature = col("features")
        coupling = col("coupling")
        sampled_tokens = col("size") * col("rate")
        # Above the rate cap the true curvature is zero. Decaying it instead lets a step move back.
        cell_curvature = sampled_tokens * exp(-col("beyond"))
        excess = F.sum(sampled_tokens) - col("target")
        group_stats = (
            self.tilted(groups, slopes)
            .groupBy("group", "target", "multiplier")
            .agg(
                F.sum(sampled_tokens * (1 + col("beyond"))).alias("potential"),
                excess.alias("excess"),
                # This lower bound damps a multiplier's own step to at most 1.
                greatest(F.sum(cell_curvature), F.abs(excess), lit(1e-30)).alias(
                    "curvature"
                ),
                _to_double_array(
                    F.sum(sampled_tokens * feature[i]) for i in feature_indices
                ).alias("moments"),
                _to_double_array(
                    F.sum(cell_curvature * feature[i]) for i in feature_indices
                ).alias("coupling"),
                _to_double_array(
                    F.sum(cell_curvature * feature[i] * feature[j])
                    for i, j in index_pairs
                ).alias("hessian"),
            )
        )
        groups = checkpoint(group_stats.coalesce(estimate_task_count(self.group_count)))
        excess, target, curvature = col("excess"), col("target"), col("curvature")
        moments = col("moments")
        hessian = col("hessian")
        totals = groups.agg(
            F.sum(col("potential") - col("multiplier") * target).alias("value"),
            F.sum(excess + target).alias("taken"),
            F.max(F.abs(excess) / greatest(target, lit(1.0))).alias("worst_excess"),
            _to_double_array(F.sum(moments[i]) for i in feature_indices).alias(
                "moments"
            ),
            _to_double_array(
                F.sum(moments[i] - coupling[i] * excess / curvature)
                for i in feature_indices
            ).alias("reduced_gradient"),
            _to_double_array(
                F.sum(hessian[flat_index] - coupling[i] * coupling[j] / curvature)
                for flat_index, (i, j) in enumerate(index_pairs)
            ).alias("schur"),
        ).first()
        return _Point(groups, slopes, totals)
