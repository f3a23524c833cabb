"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single expression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from fixcast.models.base import ColumnModel
from fixcast.models.training import TrainingSet
from fixcast.operators.moments import GroupedMoments
from fixcast.operators.scaling import Scaler

PARAMETER_SCHEMA = (
    "label int, feature string, n bigint, prior double, mean double, variance double"
)
# Fraction of the largest variance that is added to every variance, so that none is zero.
_SMOOTHING = 1e-9


@dataclass(frozen=True)
class NaiveBayesModel(ColumnModel):
    """A fitted model: the training row count per label, and a (mean, variance) per feature and label."""

    counts: tuple[int, int]
    normals: dict[str, list[tuple[float, float]]]

    @classmethod
    def from_moments(
        cls, moments: GroupedMoments, scaler: Scaler | None = None
    ) -> NaiveBayesModel | None:
        """Build a model from training moments grouped by ``label``, applying ``scaler`` if given.

        Return None if either class is missing or all features are constant.
        """
        negative = moments.where(lambda group: group.label == 0).pooled()
        positive = moments.where(lambda group: group.label == 1).pooled()
        if scaler:
            negative, positive = scaler.apply_to_moments(
                negative
            ), scaler.apply_to_moments(positive)
        counts = tuple(
            max(feature_stats.count for feature_stats in stats.values())
            for stats in (negative, positive)
        )
        max_var = max(
            (negative[name] + positive[name]).variance for name in moments.columns
        )
        if not all(counts) or not max_var:
            return None
        normals = {
            name: [
                (stats[name].mean, stats[name].variance + _SMOOTHING * max_var)
                for stats in (negative, positive)
            ]
            for name in moments.columns
        }
        return cls(counts, normals)

    @classmethod
    def from_parameters(cls, rows: Iterable[Row]) -> NaiveBayesModel | None:
        """Rebuild a model from its ``parameters`` rows, or return None if there are no rows."""
        counts, normals = {}, defaultdict(list)
        for row in sorted(rows):
            counts[row.label] = row.n
            normals[row.feature].append((row.mean, row.variance))
        return cls((counts[0], counts[1]), dict(normals)) if counts else None

    def parameters(self) -> list[tuple]:
        """Return the model parameters as rows of ``PARAMETER_SCHEMA``."""
        return [
            (label, feature, count, count / sum(self.counts), *normals[label])
            for label, count in enumerate(self.counts)
            for feature, normals in self.normals.items()
        ]

    def margin(self) -> Column:
        """Return the log odds of label 1. Null features are treated as missing and contribute nothing."""
        return expr(_log_odds(list(self.normals), self.constants()))

    def prediction(self, margin: Column) -> Column:
        return margin > 0

    def only(self, features: Iterable[str]) -> NaiveBayesModel:
        """Return a copy of the model restricted to ``features``."""
        return NaiveBayesModel(
            self.counts, {feature: self.normals[feature] for feature in features}
        )

    def constants(self) -> list[str]:
        """Return the log-odds constants as SQL literals: the prior log odds, then five per feature."""
        values = [math.log(self.counts[1] / self.counts[0])]
        for (mean0, variance0), (mean1, variance1) in self.normals.values():
            values += [
                mean0,
                variance0,
                mean1,
                variance1,
                math.log(variance0 / variance1),
            ]
        return [f"{value!r}D" for value in values]


class NaiveBayes:
    """Gaussian naive Bayes estimator. It has no hyperparameters."""

    def fit(self, data: TrainingSet) -> NaiveBayesModel | None:
        return NaiveBayesModel.from_moments(
            GroupedMoments.of(data.rows, data.features, ["label"])
        )


def predict_by_group(
    models: Mapping[int, NaiveBayesModel | None], df: DataFrame, group_col: str
) -> DataFrame:
    """Add each group model's ``prediction`` and training size (``train_bugs``), dropping rows without a model."""
    models = {key: model for key, model in models.items() if model}
    if not models:
        return df.selectExpr(
            "*", "int(NULL) AS prediction", "bigint(NULL) AS train_bugs"
        ).where("false")
    entries = [
        f"{key}, struct({sum(model.counts)}L AS size, array({', '.join(model.constants())}) AS constants)"
        for key, model in models.items()
    ]
    first_model = next(iter(models.values()))
    constants = [
        f"_model.constants[{index}]" for index in range(len(first_model.constants()))
    ]
    with_model = df.selectExpr(
        "*", f"try_element_at(map({', '.join(entries)}), {group_col}) AS _model"
    )
    prediction = (
        f"int({_log_odds(list(first_model.normals), constants)} > 0) AS prediction"
    )
    return with_model.where("_model IS NOT NULL").selectExpr(
        *df.columns, prediction, "_model.size AS train_bugs"
    )


def _log_odds(features: Sequence[str], constants: Sequence[str]) -> str:
    terms = [constants[0]]
    for index, name in enumerate(features):
        mean0, variance0, mean1, variance1, log_ratio = constants[
            1 + 5 * index : 6 + 5 * index
        ]
        distances = f"pow(`{name}` - {mean0}, 2) / {variance0} - pow(`{name}` - {mean1}, 2) / {variance1}"
        terms.append(f"coalesce(({distances} + {log_ratio}) / 2, 0)")
    return " + ".join(terms)
