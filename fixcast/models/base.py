"""Base classes and scoring helpers shared by all classifiers."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, inline, lit, struct

from fixcast.models.training import TrainingSet
from fixcast.operators.skew import ensure_parallelism
from fixcast.sources.files import Folder

MODEL_FILE = "model.json"
_SCORE_TYPE = "struct<model: string, score: double, prediction: int>"


class Model(ABC):
    """A fitted classifier."""

    @abstractmethod
    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's raw output as ``output_col``. It increases with the probability of label 1."""

    @abstractmethod
    def save(self, folder: Folder) -> None:
        """Write the model to a new folder, as JSON and Parquet."""

    @classmethod
    @abstractmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written by ``save``."""

    def probability(self, margin: Column) -> Column:
        """Return the probability of label 1. By default the margin is interpreted as log odds."""
        return logistic(margin)

    def prediction(self, margin: Column) -> Column:
        """Return whether the model predicts label 1."""
        return self.probability(margin) > 0.5

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` (0 or 1) columns."""
        margin = col("margin")
        outputs = {
            "probability": self.probability(margin),
            "prediction": self.prediction(margin).cast("int"),
        }
        return self.with_margin(df, "margin").withColumns(outputs)


class ColumnModel(Model):
    """Base for small dataclass models whose output is a single column expression over their features."""

    @abstractmethod
    def margin(self) -> Column:
        """Return the model's raw output."""

    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.margin())

    def save(self, folder: Folder) -> None:
        folder.publish_text(
            MODEL_FILE,
            json.dumps(vars(self), default=lambda array: {"_array": array.tolist()}),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        def decode_array(fields: dict) -> dict | np.ndarray:
            return np.array(fields["_array"]) if "_array" in fields else fields

        return cls(**json.loads(folder.read_text(MODEL_FILE), object_hook=decode_array))


class Classifier(Protocol):
    """An estimator that holds hyperparameters and fits a ``Model``."""

    def fit(self, data: TrainingSet) -> Model | None:
        """Fit a model to training data that contains both labels."""


def score_with(model: Model | None, df: DataFrame) -> DataFrame:
    """Return ``model.score(df)``, or an empty DataFrame with the same columns if no model could be fitted."""
    if model:
        return model.score(df)
    outputs = [
        "double(NULL) AS margin",
        "double(NULL) AS probability",
        "int(NULL) AS prediction",
    ]
    return df.selectExpr("*", *outputs).where(lit(False))


def score_with_all(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Return one row per model and bug, with the predicted probability as ``score``."""
    df, outputs = repartition_for_scoring(df), []
    for index, (name, model) in enumerate(models.items()):
        df = model.with_margin(df, f"margin_{index}")
        margin = col(f"margin_{index}")
        outputs.append(
            struct(lit(name), model.probability(margin), model.prediction(margin)).cast(
                _SCORE_TYPE
            )
        )
    return df.select(
        "bug_id",
        "split",
        "label",
        inline(F.array(*outputs).cast(f"array<{_SCORE_TYPE}>")),
    )


def repartition_for_scoring(df: DataFrame) -> DataFrame:
    """Spread even small inputs across all cores, since scoring with a large ensemble costs far more than reading."""
    return ensure_parallelism(df, "bug_id", bytes_per_task=50_000)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in NumPy, using a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def matrix_column(
    compute: Callable[[np.ndarray], np.ndarray], features: Sequence[str]
) -> Column:
    """Apply ``compute`` to the feature matrix of each Arrow batch, producing one double per row."""

    @arrow_udf("double")
    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(compute(np.column_stack(columns)).astype(np.float64))

    return compute_batch(*features)
