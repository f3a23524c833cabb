"""Skew-tolerant window functions: running aggregates, lag and lead over groups of any size.

A standard window sorts each group in a single task. Here, oversized groups are range-partitioned
by their sort key. Each range is windowed separately and then combined with one summary row from
each of the other ranges, which gives the same result as the standard window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from fixcast.operators.skew import (
    HotKeys,
    fits_one_task,
    sample_for_partitioning,
    sized,
)


@dataclass(frozen=True)
class Running:
    """A window expression that can be evaluated per range and merged across a group's ranges.

    ``summarise`` aggregates a range's values, given the sort key. ``over`` is applied to the
    values within a range and to the summaries across ranges, and ``combine`` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(expr: str) -> Running:
    """Sum an expression over the group's preceding rows; 0 for the first row."""
    return Running(
        F.expr(expr),
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows_window(window)), lit(0)
        ),
        summarise=lambda column, sort_key: F.sum(column),
        combine=lambda local, cross_range: local + coalesce(cross_range, lit(0)),
    )


def sum_overall(expr: str) -> Running:
    """Sum an expression over the whole group."""
    return Running(
        F.expr(expr),
        over=lambda column, window: F.sum(column).over(_unbounded_window(window)),
        summarise=lambda column, sort_key: F.sum(column),
        combine=lambda local, cross_range: coalesce(cross_range, local),
    )


def max_before(expr: str) -> Running:
    """Return the maximum non-null value of an expression over the group's preceding rows."""
    return Running(
        F.expr(expr),
        over=lambda column, window: F.max(column).over(_preceding_rows_window(window)),
        summarise=lambda column, sort_key: F.max(column),
        combine=greatest,
    )


def previous_row(*columns: str) -> Running:
    """Return a struct of ``columns`` from the previous row; null for the group's first row."""
    return Running(
        struct(*columns), lambda row, window: lag(row).over(window), max_by, coalesce
    )


def next_row(*columns: str) -> Running:
    """Return a struct of ``columns`` from the next row; null for the group's last row."""
    return Running(
        struct(*columns), lambda row, window: lead(row).over(window), min_by, coalesce
    )


@dataclass(frozen=True)
class GroupOrder:
    """A window specification that partitions on ``by`` and sorts ascending on the numeric ``order`` columns.

    The sort key must be unique within a group, and none of the columns may contain nulls. ``cuts`` maps
    the hash of each large group to the sorted lower bounds of its ranges, excluding the first range.
    If it is empty, all groups are assumed to be small.
    """

    by: Sequence[str]
    order: Sequence[str]
    cuts: Mapping[int, list[list]] = field(default_factory=dict)

    @classmethod
    def planned(
        cls, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> GroupOrder:
        """Sample ``rows`` to choose range boundaries, which also suit any filtered subset of them."""
        boundaries = {}
        if sampling := sample_for_partitioning(rows.select(*group_cols, *order_cols)):
            sample, samples_per_range = sampling
            ranked = sample.withColumn(
                "_number",
                row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
            )
            starts = ranked.where(col("_number") % samples_per_range == 0).select(
                xxhash64(*group_cols), *order_cols
            )
            for group_hash, *values in sorted(starts.collect()):
                boundaries.setdefault(group_hash, []).append(values)
        return cls(group_cols, order_cols, boundaries)

    def ranged(self, rows: DataFrame) -> DataFrame:
        """Add a ``_range`` column if any group is split, so that several ``add`` calls can share one shuffle."""
        if not self.cuts or "_range" in rows.columns:
            return rows
        schema = f"struct<{', '.join(f'{name}: array<{dtype}>' for name, dtype in rows.select(*self.order).dtypes)}>"
        bound_arrays = {
            group_hash: dict(zip(self.order, zip(*bounds)))
            for group_hash, bounds in self.cuts.items()
        }
        lookup = from_json(
            lit(json.dumps(bound_arrays)), f"map<string, {schema}>"
        ).cast(f"map<bigint, {schema}>")
        # The single-element array makes Spark look up the group once instead of at every binary search step.
        range_index = transform(array(lookup[xxhash64(*self.by)]), self._cuts_passed)[0]
        return rows.withColumn("_range", when(self._is_large, range_index).otherwise(0))

    def add(self, rows: DataFrame, **exprs: Running) -> DataFrame:
        """Add a column to ``rows`` for each named window expression."""
        with_range = self.ranged(rows)
        keys = [*self.by, "_range"] if self.cuts else self.by
        window = Window.partitionBy(*keys).orderBy(*self.order)
        windowed = with_range.select(
            "*",
            *[
                expr.over(expr.value, window).alias(name)
                for name, expr in exprs.items()
            ],
        )
        if not self.cuts:
            return windowed
        merged_cols = [
            expr.combine(col(name), col("_carried")[name]).alias(name)
            for name, expr in exprs.items()
        ]
        return windowed.join(self._carried(with_range, exprs), keys, "left").select(
            *rows.columns, *merged_cols
        )

    @property
    def _is_large(self) -> Column:
        return HotKeys(
            self.by,
            {group_hash: len(bounds) + 1 for group_hash, bounds in self.cuts.items()},
        ).is_hot

    def _cuts_passed(self, boundaries: Column) -> Column:
        """Count the group's range boundaries at or before the current row, using binary search."""
        *leading_cols, last_col = self.order
        strides = [
            2**bit
            for bit in reversed(range(max(map(len, self.cuts.values())).bit_length()))
        ]

        def advance(count: Column, stride: Column) -> Column:
            pivot = {
                name: get(boundaries[name], count + stride - 1) for name in self.order
            }
            is_at_or_before = pivot[last_col] <= col(last_col)
            for name in reversed(leading_cols):
                is_at_or_before = when(
                    pivot[name] == col(name), is_at_or_before
                ).otherwise(pivot[name] < col(name))
            return when(is_at_or_before, count + stride).otherwise(count)

        return aggregate(lit(strides), lit(0), advance)

    def _carried(self, with_range: DataFrame, exprs: dict[str, Running]) -> DataFrame:
        """Return one row per range of each large group, with the expressions evaluated across its ranges."""
        summaries = [
            expr.summarise(expr.value, struct(*self.order)).alias(name)
            for name, expr in exprs.items()
        ]
        window = Window.partitionBy(*self.by).orderBy("_range")
        cross_range = struct(
            *[expr.over(col(name), window).alias(name) for name, expr in exprs.items()]
        )
        ranges = (
            with_range.where(self._is_large).groupBy(*self.by, "_range").agg(*summaries)
        )
        return ranges.select(*self.by, "_range", cross_range.alias("_carried"))


def with_running_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **exprs: Running,
) -> DataFrame:
    """Materialize ``rows`` unless they fit in one task, choose range boundaries and add the window columns."""
    rows = sized(rows, fits_one_task)
    return GroupOrder.planned(rows, group_cols, order_cols).add(rows, **exprs)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
