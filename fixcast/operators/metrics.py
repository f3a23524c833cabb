"""Evaluation metrics for binary classifiers.

Score DataFrames have the columns ``model``, ``bug_id``, ``split``, ``label`` (0 or 1), ``score`` and ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lag,
    pandas_udf,
    row_number,
    struct,
    try_divide,
    when,
)

from fixcast.functions.text import format_percent
from fixcast.operators.ordered import sum_before, sum_overall, with_running_values


def accuracy(scores: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Compute the row count ``n``, the number of ``correct`` predictions and the ``accuracy`` per group."""
    correct = count_if(col("prediction") == col("label")).alias("correct")
    counts = scores.groupBy(*group_cols).agg(count("*").alias("n"), correct)
    return counts.withColumn("accuracy", col("correct") / col("n"))


def accuracy_report(scores: DataFrame) -> DataFrame:
    """Report numeric and formatted ``accuracy`` per model and split, flagging each split's ``best`` models."""
    return accuracy(scores, ["model", "split"]).withColumns(
        {
            "accuracy_text": format_percent(col("correct"), col("n")),
            "best": col("correct")
            == F.max("correct").over(Window.partitionBy("split")),
        }
    )


def accuracy_intervals(
    scores: DataFrame, confidence: float = 0.95, resamples: int = 20_000, seed: int = 29
) -> DataFrame:
    """Compute a bootstrap confidence interval (``low``, ``high``) for each model's accuracy.

    The number of correct predictions in a resample is binomial, so replicates are drawn from the
    total and correct counts and the input is scanned only once.
    """

    @pandas_udf("low double, high double")
    def bootstrap_interval(
        sample_sizes: pd.Series, accuracies: pd.Series
    ) -> pd.DataFrame:
        quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]
        bounds = [
            np.quantile(
                np.random.default_rng(seed).binomial(n, p, resamples) / n,
                quantile_levels,
            )
            for n, p in zip(sample_sizes, accuracies, strict=True)
        ]
        return pd.DataFrame(bounds, columns=["low", "high"])

    with_bounds = accuracy(scores).withColumn(
        "bounds", bootstrap_interval("n", "accuracy")
    )
    return with_bounds.select("model", "n", "accuracy", "bounds.*")


def confusion_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall per group. Undefined ratios are null."""
    outcomes = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = [
        count_if((col("prediction") == prediction) & (col("label") == label)).alias(
            name
        )
        for name, (prediction, label) in outcomes.items()
    ]
    tp, fp, fn, tn = map(col, outcomes)
    ratios = {
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
        "precision": try_divide(tp, tp + fp),
        "recall": try_divide(tp, tp + fn),
    }
    return scores.groupBy(*group_cols).agg(*counts).withColumns(ratios)


def calibration_curve(scores: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed positive rate per model and score bin (``band``)."""
    score_bin = expr(f"int(least(floor(score * {num_bins}), {num_bins - 1})) AS band")
    return scores.groupBy("model", score_bin).agg(
        expr("count(*) AS n"),
        expr("avg(score) AS mean_score"),
        expr("avg(label) AS fixed_share"),
        expr("avg(pow(score - label, 2)) AS squared_error"),
    )


def mcnemar_tests(scores: DataFrame, baseline_model: str) -> DataFrame:
    """Run McNemar's test for every other model against ``baseline_model``, on the bugs that both scored.

    ``wins`` counts the bugs where the model is correct and the baseline is not. ``|z| > 2`` is significant at about 5%.
    """
    outcomes = scores.selectExpr("model", "bug_id", "prediction = label AS is_right")
    baseline = outcomes.where(col("model") == baseline_model).selectExpr(
        "bug_id", "is_right AS rival_is_right"
    )
    by_model = (
        outcomes.where(col("model") != baseline_model)
        .join(baseline, "bug_id")
        .groupBy("model")
    )
    return by_model.agg(
        expr("count(*) AS n"),
        expr("count_if(is_right AND NOT rival_is_right) AS wins"),
        expr("count_if(rival_is_right AND NOT is_right) AS losses"),
    ).selectExpr("*", "try_divide(wins - losses, sqrt(wins + losses)) AS z")


def roc_points(scores: DataFrame) -> DataFrame:
    """Compute each model's exact ROC curve: the origin as ``point`` 0, then one point per distinct score."""
    point = expr(
        "struct(higher_scores + 1 AS point, score AS threshold, "
        "positives_above + positives AS true_positives, negatives_above + negatives AS false_positives)"
    )
    origin = expr(
        "struct(0L AS point, double(NULL) AS threshold, 0L AS true_positives, 0L AS false_positives)"
    )
    points = when(col("higher_scores") == 0, array(origin, point)).otherwise(
        array(point)
    )
    curve = _cumulative_label_counts(scores).select(
        "model", inline(points), "all_positives", "all_negatives"
    )
    rates = {
        "tpr": try_divide("true_positives", "all_positives"),
        "fpr": try_divide("false_positives", "all_negatives"),
    }
    return curve.withColumns(rates).drop("all_positives", "all_negatives")


def roc_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC per model: the probability that a positive outscores a negative, with ties counting half."""
    u_statistic = F.sum(
        col("negatives") * (col("positives_above") + col("positives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc = try_divide(u_statistic, positives.cast("double") * negatives)
    by_model = _cumulative_label_counts(scores).groupBy("model")
    return by_model.agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )


def downsample_roc_curves(points: DataFrame, max_points: int = 250) -> DataFrame:
    """Downsample each curve from ``roc_points`` to at most ``max_points`` and compute the resulting AUC.

    Each curve is split into segments of equal width in ``tpr + fpr``, keeping the first and last point of each.
    With the default, every point is within 0.017 of a retained one and the AUC changes by less than 0.005.
    """
    segment_id = floor((col("tpr") + col("fpr")) * ((max_points - 1) // 4))
    point = struct("point", "threshold", "fpr", "tpr")
    segments = points.where("tpr IS NOT NULL AND fpr IS NOT NULL").groupBy(
        "model", segment_id
    )
    endpoints = segments.agg(
        array_distinct(array(F.min(point), F.max(point))).alias("ends")
    )
    window = Window.partitionBy("model").orderBy("point")
    trapezoid = (
        (col("fpr") - lag("fpr").over(window))
        * (col("tpr") + lag("tpr").over(window))
        / 2
    )
    downsampled = endpoints.select("model", inline("ends")).select(
        "model",
        (row_number().over(window) - 1).alias("step"),
        "threshold",
        "fpr",
        "tpr",
        trapezoid.alias("strip"),
    )
    return downsampled.withColumn(
        "auc", F.sum("strip").over(Window.partitionBy("model"))
    ).drop("strip")


def find_best_thresholds(scores: DataFrame) -> DataFrame:
    """Find each model's highest cv score that maximises cv accuracy as a threshold, with its cv and test accuracy."""
    conditions = {
        f"{split}_{name}": (col("split") == split) & (col("label") == label)
        for split in ("cv", "test")
        for name, label in (("positives", 1), ("negatives", 0))
    }

    def correct_sql(split: str) -> str:
        true_positives = f"{split}_positives_above + {split}_positives"
        return f"({true_positives} + all_{split}_negatives - {split}_negatives_above - {split}_negatives)"

    def accuracy_sql(split: str) -> str:
        return f"try_divide({correct_sql(split)}, all_{split}_positives + all_{split}_negatives) AS {split}_accuracy"

    candidates = _cumulative_counts_by_score(scores, conditions).where(
        "cv_positives + cv_negatives > 0"
    )
    best = expr(
        f"max(struct({correct_sql('cv')} AS right, score AS threshold, {accuracy_sql('cv')}, {accuracy_sql('test')}))"
    )
    return (
        candidates.groupBy("model")
        .agg(best.alias("best"))
        .select("model", "best.*")
        .drop("right")
    )


def _cumulative_label_counts(scores: DataFrame) -> DataFrame:
    return _cumulative_counts_by_score(
        scores, {"positives": col("label") == 1, "negatives": col("label") == 0}
    )


def _cumulative_counts_by_score(
    scores: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Count the rows matching each condition per model and distinct score: at that score, above it and in total."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    counts_by_score = (
        scores.groupBy("model", "score")
        .agg(*counts)
        .withColumn("descending", -col("score"))
    )
    window_exprs = {"higher_scores": sum_before("1")}
    for name in conditions:
        window_exprs[f"{name}_above"] = sum_before(name)
        window_exprs[f"all_{name}"] = sum_overall(name)
    return with_running_values(
        counts_by_score, ["model"], ["descending"], **window_exprs
    )
