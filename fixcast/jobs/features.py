"""Build the label and the ten numeric features used to train the classifiers."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from fixcast.functions.encoding import OS_FAMILIES, encode_by_keyword, label
from fixcast.jobs import dictionaries, rates
from fixcast.jobs.build import BugTables
from fixcast.models.naive_bayes import NaiveBayesModel
from fixcast.operators.moments import GroupedMoments
from fixcast.operators.scaling import Scaler
from fixcast.operators.skew import join_dimensions
from fixcast.operators.splitting import TRAIN_BUCKETS, with_split
from fixcast.sources.scratch import materialize

# Ordered mapping of feature name to SQL expression over the bugs table joined with rates and codes.
_FEATURE_EXPRESSIONS = {
    "open_time": "closing - opening",
    "assignments": "assignments",
    "cc": "cc",
    "product": "product_code",
    "os": "os_code",
    "success_assignee": "success_assignee",
    "success_reporter": "success_reporter",
    "component": "component_code",
    "social": "social",
    "equal": "int(reporter_id = assignee_id)",
}
FEATURES = list(_FEATURE_EXPRESSIONS)
_METADATA_COLUMNS = ("product AS product_name", "bucket", "split")
# Adds ``bucket`` and ``split`` to rows with a ``bug_id``.
Splitter = Callable[[DataFrame], DataFrame]


def build_feature_rows(
    tables: BugTables, *extra_exprs: str, codes: DataFrame | None = None
) -> DataFrame:
    """Return one row per bug with its ``label``, ``FEATURES`` and any ``extra_exprs`` over the bugs table.

    Products and components are encoded with ``codes``, which by default are fitted on these bugs.
    """
    enriched = join_dimensions(
        tables.bugs.select(
            "*", label(), encode_by_keyword(col("os"), OS_FAMILIES).alias("os_code")
        ).drop("os"),
        *dictionaries.build_code_dimensions(
            dictionaries.fit_category_codes(tables.bugs) if codes is None else codes
        ),
        rates.build_rate_dimension(tables.assignees, "assignee"),
        rates.build_rate_dimension(tables.reporters, "reporter"),
        how="left",
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()]
    return enriched.selectExpr("bug_id", "label", *feature_exprs, *extra_exprs)


@dataclass(frozen=True)
class FeatureSet:
    """Materialized ``build_feature_rows`` output with ``bucket``, ``split`` and ``product_name``, plus its scaler.

    ``moments`` holds the moments of the unscaled features, grouped by bucket and label.
    """

    raw: DataFrame
    moments: GroupedMoments
    scaler: Scaler

    @classmethod
    def fitted_on_all(
        cls, tables: BugTables, splitter: Splitter = with_split
    ) -> FeatureSet:
        """Build features with rates and scaling from all bugs. Each bug's own label leaks into its rates."""
        raw, moments = _materialize_with_moments(
            build_feature_rows(
                replace(tables, bugs=splitter(tables.bugs)), *_METADATA_COLUMNS
            )
        )
        return cls(raw, moments, Scaler.from_moments(moments.pooled()))

    @classmethod
    def fitted_on_train(
        cls, tables: BugTables, splitter: Splitter = with_split
    ) -> FeatureSet:
        """Build features with rates and scaling from the training split only, so held-out labels cannot leak.

        Accounts without training bugs get the overall training rate. An empty training split yields no rows.
        """
        bugs = splitter(tables.bugs)
        train = bugs.where("split = 'train'")
        base_rate = train.agg(avg(label())).collect()[0][0]
        bugs = bugs.where(lit(base_rate is not None))
        leak_free_tables = BugTables(
            bugs,
            rates.success_rates(train, "assignee"),
            rates.success_rates(train, "reporter"),
        )
        features = build_feature_rows(leak_free_tables, *_METADATA_COLUMNS)
        raw, moments = _materialize_with_moments(
            features.fillna(base_rate or 0.0, rates.RATE_COLUMNS)
        )
        train_moments = moments.where(lambda group: group.bucket in TRAIN_BUCKETS)
        return cls(raw, moments, Scaler.from_moments(train_moments.pooled()))

    @cached_property
    def standardised(self) -> DataFrame:
        return self.scaler.apply(self.raw)

    def part(self, *splits: str) -> DataFrame:
        """Return the ``standardised`` rows in the given splits."""
        return self.standardised.where(col("split").isin(*splits))

    def naive_bayes(
        self, buckets: Collection[int] = TRAIN_BUCKETS
    ) -> NaiveBayesModel | None:
        """Fit naive Bayes on the ``standardised`` rows in ``buckets``, reusing ``moments`` to avoid another scan."""
        return NaiveBayesModel.from_moments(
            self.moments.where(lambda group: group.bucket in buckets), self.scaler
        )


def _materialize_with_moments(features: DataFrame) -> tuple[DataFrame, GroupedMoments]:
    materialized = materialize(features, "features")
    return materialized, GroupedMoments.of(materialized, FEATURES, ["bucket", "label"])
