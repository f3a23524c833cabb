"""A classification dataset that is not linearly separable: label 1 lies mostly inside a circle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fixcast.models.base import Model
from fixcast.session import create_local_df

FEATURES = ["across", "up", "noise", "constant"]


def make_ring_dataset(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels with 5% label noise."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(size=(size, 2)), rng.integers(-1, 2, size), np.zeros(size)]
    )
    return x, (((x[:, :2] ** 2).sum(axis=1) < 1.4) ^ (rng.random(size) < 0.05)).astype(
        int
    )


def make_ring_df(spark: SparkSession, x: np.ndarray, y: np.ndarray) -> DataFrame:
    records = [
        (bug_id, int(label), *values)
        for bug_id, (label, values) in enumerate(zip(y, x.tolist(), strict=True))
    ]
    return create_local_df(
        spark, records, f"bug_id bigint, label int, {' double, '.join(FEATURES)} double"
    )


def held_out_accuracy(spark: SparkSession, model: Model) -> float:
    scored = model.score(
        make_ring_df(spark, *make_ring_dataset(1000, seed=2))
    ).toPandas()
    assert scored.probability.between(0, 1).all()
    return (scored.prediction == scored.label).mean()
