"""Per-group means and variances that can be merged across groups without rescanning the data.

A single aggregation serves feature scaling and every naive Bayes model, whichever folds or years it trains on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Moments:
    """The count, mean and population variance of a set of values."""

    count: int = 0
    mean: float = 0.0
    variance: float = 0.0

    def __add__(self, other: Moments) -> Moments:
        weight = other.count / max(self.count + other.count, 1)
        delta = other.mean - self.mean
        variance = (
            (1 - weight) * self.variance
            + weight * other.variance
            + weight * (1 - weight) * delta**2
        )
        return Moments(self.count + other.count, self.mean + weight * delta, variance)


@dataclass(frozen=True)
class GroupedMoments:
    """Collected moments, with one row in ``cells`` per group and column."""

    columns: Sequence[str]
    cells: list[Row]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
    ) -> GroupedMoments:
        """Collect the moments of ``columns``, grouped by low-cardinality keys such as label, fold or year.

        A constant column gets its exact value as the mean and a variance of exactly 0.
        """
        unpivoted = df.unpivot(
            list(group_cols), list(columns), "column", "value"
        ).where("value IS NOT NULL")
        stats = unpivoted.groupBy(*group_cols, "column").agg(
            expr("count(*) AS n"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr("if(min(value) = max(value), 0, var_pop(value)) AS variance"),
        )
        return cls(columns, sorted(stats.collect()))

    def where(self, predicate: Callable[[Row], bool]) -> GroupedMoments:
        """Return only the groups whose grouping values satisfy ``predicate``."""
        return GroupedMoments(self.columns, list(filter(predicate, self.cells)))

    def pooled(self) -> dict[str, Moments]:
        """Merge each column's moments across all groups."""
        totals = dict.fromkeys(self.columns, Moments())
        for row in self.cells:
            totals[row.column] += Moments(row.n, row.mean, row.variance)
        return totals
