"""Estimate per-reporter and per-assignee effects on the log odds of a fix.

The model is an L2-regularised logistic regression with one coefficient per account and role. It minimises
the summed log loss plus half the sum of squared effects. The number of accounts grows with the data, so the
effects stay in DataFrames rather than a single vector. With one role's effects fixed, each account of the other
can take an independent Newton step; block coordinate descent alternates between the roles until convergence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from fixcast.errors import ConvergenceError
from fixcast.operators.skew import find_hot_keys, salted_shuffle_join
from fixcast.session import create_local_df
from fixcast.sources.scratch import ScratchFolder

_ROLES = ("reporter", "assignee")
_RESULT_SCHEMA = (
    "role string, person_id bigint, bugs bigint, effect double, intercept double"
)
# The penalty makes the Hessian diagonally dominant by 1, so the error in any effect is roughly bounded by
# the largest gradient.
_MAX_GRADIENT, _MAX_SWEEPS = 0.005, 2000


@dataclass(frozen=True)
class _NewtonStepResult:
    """One role's materialised ``accounts`` before a step, their ``effects`` after it, and the intercept ``shift``."""

    accounts: DataFrame
    effects: DataFrame
    shift: float
    steepest: float
    folder: ScratchFolder


def fit_effects(bugs: DataFrame) -> DataFrame:
    """Fit the model and return ``bugs``, ``effect`` and the shared ``intercept`` per ``role`` and ``person_id``.

    The input needs ``reporter_id``, ``assignee_id`` and ``label``. The result is empty unless both labels occur.
    """
    pairs, totals = ScratchFolder(bugs.sparkSession, "pairs").keep_measured(
        bugs.groupBy("reporter_id", "assignee_id").agg(
            count("*").alias("bugs"), F.sum("label").alias("fixed")
        ),
        bugs=F.sum("bugs"),
        fixed=F.sum("fixed"),
    )
    if not totals["fixed"] or totals["fixed"] == totals["bugs"]:
        return create_local_df(bugs.sparkSession, [], _RESULT_SCHEMA)

    intercept = math.log(totals["fixed"] / (totals["bugs"] - totals["fixed"]))
    hot_keys = {role: find_hot_keys(pairs, [f"{role}_id"]) for role in _ROLES}
    steps: dict[str, _NewtonStepResult] = {}

    def with_effects(df: DataFrame, role: str) -> DataFrame:
        if role in steps:
            return salted_shuffle_join(df, steps[role].effects, hot_keys[role])
        return df.selectExpr(
            "*", f"0D AS {role}_effect", f"0D AS {role}_boost", f"0 AS {role}_streak"
        )

    for _ in range(_MAX_SWEEPS):
        for role, other_role in (_ROLES, _ROLES[::-1]):
            previous_step = steps.get(role)
            # Join the role being updated last, so that its aggregation needs no extra shuffle.
            steps[role] = _newton_step(
                with_effects(with_effects(pairs, other_role), role), role, intercept
            )
            if previous_step:
                previous_step.folder.remove()
            if role == "assignee" and all(
                step.steepest <= _MAX_GRADIENT for step in steps.values()
            ):
                reporters, assignees = (
                    step.accounts.selectExpr(
                        f"'{name}' AS role", "person_id", "bugs", "effect"
                    )
                    for name, step in steps.items()
                )
                return reporters.union(assignees).withColumn(
                    "intercept", lit(intercept)
                )
            intercept += steps[role].shift
    raise ConvergenceError(
        f"The person effects did not settle in {_MAX_SWEEPS} sweeps."
    )


def _newton_step(pairs: DataFrame, role: str, intercept: float) -> _NewtonStepResult:
    """Update one role's effects with steps clipped to [-1, 1], and shift their mean into the intercept.

    An isolated group of accounts would converge slowly, because the two roles' updates keep cancelling out.
    Assignees whose steps keep the same direction therefore accumulate momentum (Nesterov, 1983) in ``boost``.
    """
    probability_expr = (
        f"1 / (1 + exp(-reporter_effect - assignee_effect - {intercept!r}D)) AS chance"
    )
    newton_steps = (
        pairs.selectExpr("*", probability_expr, f"{role}_id AS person_id")
        .groupBy("person_id")
        .agg(
            expr("sum(bugs) AS bugs"),
            expr(f"sum(bugs * chance - fixed) + max({role}_effect) AS gradient"),
            expr("sum(bugs * chance * (1 - chance)) + 1 AS curvature"),
            *[
                expr(f"max({role}_{name}) AS {name}")
                for name in ("effect", "boost", "streak")
            ],
        )
        .selectExpr("*", "greatest(-1, least(1, -gradient / curvature)) AS step")
    )
    use_momentum = "step * (step + boost) > 0" if role == "assignee" else "false"
    momentum_step = (
        "greatest(-1, least(1, step + streak / (streak + 1.5D) * (step + boost)))"
    )
    updates = newton_steps.selectExpr(
        "*",
        f"if({use_momentum}, {momentum_step}, step) AS move",
        f"if({use_momentum}, streak + 1, 0) AS next_streak",
    )

    folder = ScratchFolder(pairs.sparkSession, "effects")
    accounts, metrics = folder.keep_measured(
        updates, mean=expr("avg(effect + move)"), steepest=expr("max(abs(gradient))")
    )
    effects = accounts.selectExpr(
        f"person_id AS {role}_id",
        f"effect + move - {metrics['mean']!r}D AS {role}_effect",
        f"move - step AS {role}_boost",
        f"next_streak AS {role}_streak",
    )
    return _NewtonStepResult(
        accounts, effects, metrics["mean"], metrics["steepest"], folder
    )
