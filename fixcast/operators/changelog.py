"""Operators on change logs, where each row records a field's new value (``what``) and a timestamp (``changed_at``).

Rows with a null timestamp are ignored. Ties are broken by value, with null lowest, so results do not depend
on row order or duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fixcast.operators.ordered import GroupOrder, next_row, previous_row, sum_before
from fixcast.operators.skew import find_hot_keys, join_dimensions
from fixcast.sources.scratch import materialize


def drop_null_timestamps(log: DataFrame) -> DataFrame:
    """Drop changes with a null ``changed_at``."""
    return log.where("changed_at IS NOT NULL")


def get_max_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the maximum row in each group, comparing ``columns`` from left to right.

    This uses an aggregate rather than a window, so each task shuffles only one row per group.
    """
    return (
        df.groupBy(*keys)
        .agg(expr(f"max(struct({', '.join(columns)})) AS row"))
        .selectExpr(*keys, "row.*")
    )


def get_latest_change(log: DataFrame, *columns: str) -> DataFrame:
    """Return ``changed_at`` and ``columns`` of the latest change for each bug."""
    return get_max_row_per_group(
        drop_null_timestamps(log), ["bug_id"], ["changed_at", *columns]
    )


def get_latest_value(log: DataFrame, output_col: str) -> DataFrame:
    """Return the field's latest value for each bug as ``output_col``. A null does not fall back to an older value."""
    return get_latest_change(log, "what").selectExpr("bug_id", f"what AS {output_col}")


def get_values_as_of(
    logs: DataFrame, cutoffs: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Return point-in-time field values for each bug with a change at or before its ``as_of`` in ``cutoffs``.

    ``fields`` maps each output column to its ``log_name`` in ``logs``.
    """
    changes = join_dimensions(
        drop_null_timestamps(logs).drop("who"), (cutoffs, "bug_id")
    ).where("changed_at <= as_of")
    latest_values = [
        expr(
            f"max(if(log_name = '{log_name}', struct(changed_at, what), NULL)).what AS {output_col}"
        )
        for output_col, log_name in fields.items()
    ]
    return changes.groupBy("bug_id").agg(*latest_values)


def build_value_intervals(
    log: DataFrame, keys: Sequence[str] = ("bug_id",)
) -> DataFrame:
    """Build validity intervals (SCD Type 2), with one row per period in which a field kept the same ``value``.

    An interval runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), when the field changes to
    ``next_value``; the latter two are null in the last interval. ``interval_no`` starts at 1 within each group.

    Regular keys need one shuffle. Hot keys whose history is too long for one task are processed separately:
    deduplicated to one row per second, then range-partitioned by time.
    """
    changes = drop_null_timestamps(log).selectExpr(*keys, "changed_at", "what")
    hot_keys = find_hot_keys(changes, keys)
    ordering = GroupOrder(keys, ["changed_at"])
    if not hot_keys:
        return _build_intervals(
            _deduplicate_by_timestamp(changes.repartition(*keys), keys), ordering
        )
    regular_intervals = _build_intervals(
        _deduplicate_by_timestamp(
            changes.where(~hot_keys.is_hot).repartition(*keys), keys
        ),
        ordering,
    )
    hot_changes = materialize(
        _deduplicate_by_timestamp(changes.where(hot_keys.is_hot), keys),
        "long-histories",
    )
    return regular_intervals.union(
        _build_intervals(
            hot_changes, GroupOrder.planned(hot_changes, keys, ["changed_at"])
        )
    )


def _deduplicate_by_timestamp(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.groupBy(*keys, "changed_at").agg(expr("max(what) AS value"))


def _build_intervals(changes: DataFrame, ordering: GroupOrder) -> DataFrame:
    with_previous = ordering.add(ordering.ranged(changes), before=previous_row("value"))
    interval_starts = with_previous.where(
        "before IS NULL OR NOT before.value <=> value"
    )
    numbered = ordering.add(
        interval_starts, earlier=sum_before("1"), after=next_row("changed_at", "value")
    )
    return numbered.selectExpr(
        *ordering.by,
        "int(earlier + 1) AS interval_no",
        "value",
        "changed_at AS valid_from",
        "after.changed_at AS valid_to",
        "after.value AS next_value",
    )
