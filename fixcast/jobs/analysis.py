"""Train the six classifiers on the stored bug tables, compare them, and publish the results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row

from fixcast.jobs import exploration
from fixcast.jobs.build import BugTables
from fixcast.jobs.features import FEATURES, FeatureSet
from fixcast.models.base import Classifier, Model, score_with_all
from fixcast.models.boosting import GradientBoosting
from fixcast.models.forest import RandomForest
from fixcast.models.kernel_svm import KernelSVM
from fixcast.models.linear import LogisticRegression
from fixcast.models.naive_bayes import NaiveBayes
from fixcast.models.network import NeuralNetwork
from fixcast.models.training import TrainingSet
from fixcast.operators import metrics
from fixcast.operators.splitting import with_exact_buckets, with_split
from fixcast.session import run_concurrently, create_local_df
from fixcast.sources.prediction_files import write_prediction_files
from fixcast.sources.scratch import materialize
from fixcast.sources.warehouse import Table, Warehouse

_log = logging.getLogger(__name__)

# Classifiers to compare, keyed by display name, in report order.
CLASSIFIERS: dict[str, Classifier] = {
    "Naive Bayes": NaiveBayes(),
    "Logistic Regression": LogisticRegression(),
    "Random Forest": RandomForest(),
    "Boosting Classifier": GradientBoosting(paired_levels=True),
    "Support Vector Machine": KernelSVM(),
    "Neural Network": NeuralNetwork(),
}

BOX_STATISTICS = Table(
    "box_statistics",
    "feature string, n bigint, minimum double, whisker_low double, q1 double, median double, q3 double, "
    "whisker_high double, maximum double, outliers bigint",
)
CORRELATIONS = Table(
    "correlations", "feature_a string, feature_b string, r double, r_rounded double"
)
ROC_POINTS = Table(
    "roc_points",
    "model string, point bigint, threshold double, true_positives bigint, false_positives bigint, "
    "tpr double, fpr double",
)
ROC_AUC = Table(
    "roc_auc", "model string, positives bigint, negatives bigint, auc double"
)
_ACCURACY_SCHEMA = "model string, model_no int, split string, n bigint, correct bigint, accuracy double"
_SPLIT_TITLES = {"cv": "Cross-validation set", "test": "Test set"}


@dataclass(frozen=True)
class ModelComparison:
    """Evaluation results: scores per model and bug, and accuracy per model and split."""

    scores: DataFrame
    accuracies: DataFrame


def get_classifiers_with_row_limit(max_train_rows: int) -> dict[str, Classifier]:
    """Return ``CLASSIFIERS`` with both tree ensembles capped at ``max_train_rows``. The others train on all rows."""
    names = "Random Forest", "Boosting Classifier"
    return CLASSIFIERS | {
        name: replace(CLASSIFIERS[name], max_train_rows=max_train_rows)
        for name in names
    }


def train(
    features: FeatureSet, classifiers: Mapping[object, Classifier]
) -> dict[object, Model]:
    """Fit the classifiers concurrently on one cached training set. Return no models if either class is missing."""
    with TrainingSet(features.part("train"), FEATURES) as training_set:
        if not training_set.has_both_labels:
            _log.warning(
                "No model is trained, because the %d training bugs lack a label",
                training_set.size,
            )
            return {}
        _log.info(
            "Training %d models on %d bugs in %d shards",
            len(classifiers),
            training_set.size,
            training_set.shards,
        )
        fit_tasks = [
            partial(classifier.fit, training_set) for classifier in classifiers.values()
        ]
        models = zip(
            classifiers,
            run_concurrently(features.raw.sparkSession, fit_tasks),
            strict=True,
        )
    return {name: model for name, model in models if model}


def analyse(
    warehouse: Warehouse,
    calibration: bool = False,
    explore: bool = False,
    fit_on_train: bool = False,
    exact_split: bool = False,
    also_judged: Sequence[str] = (),
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
    print_fn: Callable[[str], None] = print,
) -> ModelComparison:
    """Train on the training split of the stored bugs and print each model's accuracy.

    By default the models are evaluated on the test split, and their predictions, ROC points and
    AUC are written. With ``calibration`` they are evaluated on the cross-validation split and those
    outputs are skipped. ``explore`` concurrently writes feature box-plot statistics and correlations.
    ``fit_on_train`` prevents held-out labels from leaking into the success rates. ``exact_split`` produces
    an exact 50/25/25 split; by default a bug's split depends only on its id, so it is stable
    as bugs are added. ``also_judged`` lists additional splits to evaluate and print.
    """
    fit_features = (
        FeatureSet.fitted_on_train if fit_on_train else FeatureSet.fitted_on_all
    )
    features = fit_features(
        BugTables.stored(warehouse), with_exact_buckets if exact_split else with_split
    )
    exploration_tasks = (
        [partial(_store_statistics, warehouse, features)] if explore else []
    )
    models, *_ = run_concurrently(
        warehouse.spark, [partial(train, features, classifiers), *exploration_tasks]
    )

    splits = sorted({"cv" if calibration else "test", *also_judged})
    scores_df = materialize(score_with_all(models, features.part(*splits)), "scores")
    model_numbers = {name: number for number, name in enumerate(classifiers, start=1)}
    report = sorted(
        metrics.accuracy_report(scores_df).collect(),
        key=lambda row: model_numbers[row.model],
    )
    for split in splits:
        print_fn(
            format_accuracy_table(
                _SPLIT_TITLES[split], [row for row in report if row.split == split]
            )
        )

    if not calibration:
        test_scores_df = scores_df.where("split = 'test'")
        formatted_accuracies = {
            row.model: row.accuracy_text for row in report if row.split == "test"
        }
        with warehouse.change() as txn:
            txn.publish(
                "predictions",
                partial(write_prediction_files, test_scores_df, formatted_accuracies),
            )
            txn.replace(ROC_POINTS, metrics.roc_points(test_scores_df))
            txn.replace(ROC_AUC, metrics.roc_auc(test_scores_df))
    accuracies = [
        (
            row.model,
            model_numbers[row.model],
            row.split,
            row.n,
            row.correct,
            row.accuracy,
        )
        for row in report
    ]
    return ModelComparison(
        scores_df, create_local_df(warehouse.spark, accuracies, _ACCURACY_SCHEMA)
    )


def format_accuracy_table(title: str, report: Iterable[Row]) -> str:
    """Format ``metrics.accuracy_report`` rows as a text table, marking the best models with an asterisk."""
    lines = [
        f"{row.model:<24}{row.accuracy_text:>10}{' *' if row.best else ''}"
        for row in report
    ]
    return "\n".join([title, f"{'model':<24}{'accuracy':>10}", *lines])


def _store_statistics(warehouse: Warehouse, features: FeatureSet) -> None:
    with warehouse.change() as txn:
        txn.replace(BOX_STATISTICS, exploration.box_statistics(features.raw))
        txn.replace(CORRELATIONS, exploration.correlations(features.raw))
