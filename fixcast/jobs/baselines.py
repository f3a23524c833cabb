"""Deterministic baselines that trained models should beat, plus cross-validation and label leakage checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fixcast.jobs.build import BugTables
from fixcast.jobs.features import FeatureSet
from fixcast.models.base import score_with
from fixcast.models.naive_bayes import predict_by_group
from fixcast.operators import metrics
from fixcast.operators.splitting import BUCKETS
from fixcast.session import run_concurrently


def scores(features: FeatureSet, *splits: str) -> DataFrame:
    """Score the given splits with the assignee rate, reporter rate and naive Bayes baselines, keeping ``product``."""
    held_out_df = features.raw.where(col("split").isin(*splits))
    rates_df = held_out_df.selectExpr(
        "*", "success_assignee AS assignee_rate", "success_reporter AS reporter_rate"
    )
    df = features.scaler.apply(rates_df)
    baselines = ["'Assignee Rate', assignee_rate", "'Reporter Rate', reporter_rate"]
    if model := features.naive_bayes():
        df = df.withColumn("probability", model.probability(model.margin()))
        baselines.append("'Naive Bayes', round(probability, 6)")
    return df.selectExpr(
        "*", f"stack({len(baselines)}, {', '.join(baselines)}) AS (model, score)"
    ).selectExpr(
        "model",
        "bug_id",
        "split",
        "label",
        "score",
        "int(score > 0.5) AS prediction",
        "product_name AS product",
    )


def cross_validate_naive_bayes(features: FeatureSet) -> DataFrame:
    """Return naive Bayes accuracy for each ``fold``, training on the other three folds."""
    models = {
        fold: features.naive_bayes(set(range(BUCKETS)) - {fold})
        for fold in range(BUCKETS)
    }
    predictions_df = predict_by_group(
        models, features.standardised.withColumnRenamed("bucket", "fold"), "fold"
    )
    return metrics.accuracy(predictions_df, ["fold", "train_bugs"])


def measure_leakage_gap(tables: BugTables) -> DataFrame:
    """Compare naive Bayes held-out accuracy with rates and scaling fitted on all bugs versus training bugs only."""
    fit_methods = {
        "all_rows": FeatureSet.fitted_on_all,
        "train_only": FeatureSet.fitted_on_train,
    }

    def predict(name: str) -> DataFrame:
        features = fit_methods[name](tables)
        return score_with(
            features.naive_bayes(), features.part("cv", "test")
        ).withColumn("fitted_on", lit(name))

    leaky_df, train_only_df = run_concurrently(
        tables.bugs.sparkSession, [partial(predict, name) for name in fit_methods]
    )
    return metrics.accuracy(
        leaky_df.union(train_only_df), ["fitted_on", "split"]
    ).selectExpr(
        "*",
        "correct - max(if(fitted_on = 'train_only', correct, NULL)) OVER (PARTITION BY split) AS extra_correct",
    )
