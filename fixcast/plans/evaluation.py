"""Queries for baseline models and evaluation metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fixcast.jobs import baselines, bug_facts, track_record
from fixcast.operators import metrics
from fixcast.plans.inputs import derive_bug_tables, build_feature_set
from fixcast.sources.prediction_files import (
    read_prediction_files,
    write_prediction_files,
)
from fixcast.sources.scratch import materialize
from fixcast.sources.tracker import Tracker
from fixcast.sources.warehouse import Warehouse


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out bugs with the assignee rate, reporter rate and naive Bayes baselines."""
    return baselines.scores(build_feature_set(spark, data_dir), "cv", "test").drop(
        "product"
    )


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each baseline's accuracy on the cross-validation set and on the test set."""
    return metrics.accuracy_report(baseline_scores(spark, data_dir))


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each baseline's test accuracy."""
    return metrics.accuracy_intervals(_test_scores(spark, data_dir))


def paired_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reporter rate baseline with each other baseline using McNemar's test on the test set."""
    return metrics.mcnemar_tests(_test_scores(spark, data_dir), "Reporter Rate")


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's calibration curve on the test set, using ten equal-width score bins."""
    return metrics.calibration_curve(_test_scores(spark, data_dir))


def confusion_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix metrics per baseline and product on the test set."""
    return metrics.confusion_metrics(
        _test_scores(spark, data_dir), ["model", "product"]
    )


def decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each baseline's best threshold on the cross-validation set, and how it does on the test set."""
    return metrics.find_best_thresholds(baseline_scores(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's exact ROC curve on the test set."""
    return metrics.roc_points(_test_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's exact ROC AUC on the test set."""
    return metrics.roc_auc(_test_scores(spark, data_dir))


def thinned_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each test ROC curve for plotting."""
    return metrics.downsample_roc_curves(roc_points(spark, data_dir))


def prediction_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the baselines' test predictions to ``target``, replacing earlier ones, and read them back."""
    scores = materialize(_test_scores(spark, data_dir), "scores")
    accuracies = dict(
        metrics.accuracy_report(scores).select("model", "accuracy_text").collect()
    )
    warehouse = Warehouse.open(spark, target)
    with warehouse.change() as change:
        change.publish(
            "predictions", partial(write_prediction_files, scores, accuracies)
        )
    return read_prediction_files(spark, warehouse.published("predictions"))


def naive_bayes_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes accuracy with four-fold cross-validation."""
    return baselines.cross_validate_naive_bayes(build_feature_set(spark, data_dir))


def leakage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage: correct naive Bayes predictions gained by fitting rates and scaling on all bugs."""
    return baselines.measure_leakage_gap(derive_bug_tables(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest naive Bayes on each year's bugs, training on the bugs closed before that year."""
    return track_record.yearly_backtest(
        bug_facts.get_complete_closed_bugs(Tracker.in_folder(spark, data_dir))
    )


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.scores(build_feature_set(spark, data_dir), "test")
