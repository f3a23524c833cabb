"""Evaluate the full-size classifiers on held-out bugs against a naive Bayes baseline defined exactly in SQL."""

from pathlib import Path
from threading import Barrier
from unittest.mock import patch

import numpy as np
import pytest

from fixcast.errors import MissingTableError
from fixcast.jobs import analysis
from fixcast.jobs.features import FEATURES
from fixcast.models.naive_bayes import NaiveBayes
from fixcast.plans import exploration, predictions
from fixcast.plans.features import exact_size_split
from fixcast.plans.inputs import build_warehouse
from tests.messy_tracker import generate_messy_tables
from tests.support import run_sql_definition, pairwise_auc, rows, write_tracker

MODELS = [
    "Naive Bayes",
    "Logistic Regression",
    "Random Forest",
    "Boosting Classifier",
    "Support Vector Machine",
    "Neural Network",
]
SINGLE_MODELS = {
    "Logistic Regression": predictions.logistic_regression_predictions,
    "Random Forest": predictions.random_forest_predictions,
    "Boosting Classifier": predictions.boosting_predictions,
    "Support Vector Machine": predictions.svm_predictions,
    "Neural Network": predictions.neural_network_predictions,
}


def accuracy(scored_pdf, split):
    split_pdf = scored_pdf[scored_pdf.split == split]
    return (split_pdf.prediction == split_pdf.label).mean()


def compute_auc(scored_pdf):
    return pairwise_auc(scored_pdf.probability, scored_pdf.label)


def reference_naive_bayes(train_pdf, bugs_pdf):
    """Return the probability of label 1 for each row of ``bugs_pdf`` under Gaussian naive Bayes."""
    log_scores = []
    for _, class_pdf in train_pdf.groupby("label")[FEATURES]:
        variance = class_pdf.var(ddof=0) + 1e-9 * train_pdf[FEATURES].var(ddof=0).max()
        distances = (bugs_pdf[FEATURES] - class_pdf.mean()) ** 2 / variance + np.log(
            variance
        )
        log_scores.append(np.log(len(class_pdf)) - distances.sum(axis=1) / 2)
    return np.exp(log_scores[1] - np.logaddexp(*log_scores))


@pytest.fixture(scope="module")
def targets(tmp_path_factory):
    return {
        mode: str(tmp_path_factory.mktemp(mode))
        for mode in ("test", "calibration", "stored")
    }


@pytest.fixture(scope="module")
def bayes(sample_dir):
    return run_sql_definition(sample_dir, "naive_bayes_predictions").to_pandas()


def test_statistics_are_stored_concurrently_with_training(spark, tmp_path):
    warehouse = build_warehouse(
        spark, write_tracker(tmp_path, **generate_messy_tables())
    )
    barrier = Barrier(2, timeout=30)

    def patch_with_barrier(module, name):
        original_fn = getattr(module, name)

        def wait_and_call(*args):
            barrier.wait()
            return original_fn(*args)

        return patch.object(module, name, wait_and_call)

    with patch_with_barrier(analysis, "train"), patch_with_barrier(
        analysis.exploration, "box_statistics"
    ):
        result = analysis.analyse(
            warehouse,
            calibration=True,
            explore=True,
            classifiers={"Naive Bayes": NaiveBayes()},
        )
    assert rows(result.accuracies.select("model")) == [("Naive Bayes",)]
    assert [
        warehouse.read(table).count()
        for table in (analysis.BOX_STATISTICS, analysis.CORRELATIONS)
    ] == [11, 121]


def test_training_is_skipped_for_single_class_data(spark, tmp_path):
    tables = generate_messy_tables()
    tables["bug_reports"] = [
        (bug, "FIXED", *rest) for bug, _, *rest in tables["bug_reports"]
    ]
    result = analysis.analyse(build_warehouse(spark, write_tracker(tmp_path, **tables)))
    assert result.scores.isEmpty() and result.accuracies.isEmpty()


def test_analysis_requires_completed_build(warehouse):
    with pytest.raises(MissingTableError, match="no finished build"):
        analysis.analyse(warehouse)
