"""Standardisation and correlation of numeric columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline

from fixcast.operators.moments import GroupedMoments, Moments

SCALING_SCHEMA = "feature string, mean double, deviation double"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler using the population standard deviation; MLlib's uses the sample standard deviation."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        return cls.from_moments(GroupedMoments.of(df, columns).pooled())

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> Scaler:
        return cls(
            {name: stats.mean for name, stats in moments.items()},
            {name: stats.variance**0.5 for name, stats in moments.items()},
        )

    @classmethod
    def from_rows(cls, rows: Iterable[Sequence]) -> Scaler:
        """Restore a scaler from the output of ``rows()``."""
        rows = list(rows)
        return cls(
            {name: mean for name, mean, _ in rows},
            {name: stddev for name, _, stddev in rows},
        )

    def rows(self) -> list[tuple]:
        """Serialise the scaler to rows matching ``SCALING_SCHEMA``."""
        return [
            (name, mean, self.deviations[name]) for name, mean in self.means.items()
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns to zero mean and unit variance. Constant columns become 0; nulls are preserved."""

        def scaling_sql(name: str) -> str:
            if not self.deviations[name]:
                return f"if(`{name}` IS NULL, NULL, 0D) AS `{name}`"
            return f"(`{name}` - {self.means[name]!r}D) / {self.deviations[name]!r}D AS `{name}`"

        return df.selectExpr(
            *[
                scaling_sql(name) if name in self.means else f"`{name}`"
                for name in df.columns
            ]
        )

    def apply_to_moments(self, moments: Mapping[str, Moments]) -> dict[str, Moments]:
        """Return the moments that the underlying values would have after ``apply``."""
        factors = {
            name: 1 / stddev if stddev else 0.0
            for name, stddev in self.deviations.items()
        }
        return {
            name: Moments(
                raw.count,
                (raw.mean - self.means[name]) * factors[name],
                raw.variance * factors[name] ** 2,
            )
            for name, raw in moments.items()
        }


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair ``feature_a``, ``feature_b``; null if either is constant.

    Uses the mean product of the standardised columns, which takes two scans but avoids catastrophic cancellation.
    """
    scaler = Scaler.fit(df, columns)
    non_constant_cols = [name for name in columns if scaler.deviations[name]]
    corr_exprs = {(name, name): "1D" for name in non_constant_cols}
    for a, b in combinations(non_constant_cols, 2):
        corr_exprs[a, b] = corr_exprs[b, a] = (
            f"greatest(-1D, least(1D, sum(`{a}` * `{b}`) / count(*)))"
        )
    matrix_sql = ", ".join(
        f"struct('{a}' AS feature_a, '{b}' AS feature_b, {corr_exprs.get((a, b), 'double(NULL)')} AS r)"
        for a, b in product(columns, repeat=2)
    )
    aggregated = scaler.apply(df).agg(
        count("*"), expr(f"array({matrix_sql})").alias("matrix")
    )
    return aggregated.select(inline("matrix"))
