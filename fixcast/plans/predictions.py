"""Fit classifiers on the training set and predict which bugs get fixed.

A query returns no rows if its model cannot be fitted, e.g. when a class is missing from the training set.
``max_train_rows`` caps the training rows for random forest and gradient boosting; other classifiers use all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fixcast.functions.encoding import label
from fixcast.functions.outcomes import is_open
from fixcast.jobs import analysis, bug_facts, triage, tuning
from fixcast.jobs.features import FeatureSet
from fixcast.models import naive_bayes
from fixcast.models.base import Model, score_with, repartition_for_scoring
from fixcast.models.person_effects import fit_effects
from fixcast.models.trees import MAX_TRAIN_ROWS
from fixcast.operators.skew import join_dimensions
from fixcast.operators.splitting import with_split
from fixcast.plans.inputs import build_warehouse, build_feature_set
from fixcast.session import create_local_df
from fixcast.sources.scratch import materialize
from fixcast.sources.tracker import Tracker
from fixcast.sources.warehouse import Warehouse

_PREDICTION_COLUMNS = ["bug_id", "split", "label", "probability", "prediction"]


def calibration_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Build the tables, train all six classifiers, and compare them on the cross-validation set."""
    warehouse = build_warehouse(spark, data_dir, target)
    classifiers = analysis.get_classifiers_with_row_limit(max_train_rows)
    return analysis.analyse(
        warehouse, calibration=True, classifiers=classifiers
    ).accuracies.drop("split")


def calibration_run_with_statistics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Extend ``calibration_run`` with exploratory statistics, returning one row per feature and one per model."""
    warehouse = build_warehouse(spark, data_dir, target)
    classifiers = analysis.get_classifiers_with_row_limit(max_train_rows)
    accuracies = analysis.analyse(
        warehouse, calibration=True, explore=True, classifiers=classifiers
    ).accuracies
    label_correlations = warehouse.read(analysis.CORRELATIONS).where(
        "feature_a = 'label'"
    )
    feature_stats = label_correlations.join(
        warehouse.read(analysis.BOX_STATISTICS), expr("feature_b = feature"), "left"
    )
    return feature_stats.selectExpr(
        "'feature' AS kind",
        "feature_b AS item",
        "q1",
        "median",
        "q3",
        "r AS label_correlation",
    ).unionByName(
        accuracies.selectExpr("'model' AS kind", "model AS item", "accuracy"),
        allowMissingColumns=True,
    )


def final_test_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Build the tables, train all six classifiers, and publish their test set results."""
    warehouse = build_warehouse(spark, data_dir, target)
    result = analysis.analyse(
        warehouse, classifiers=analysis.get_classifiers_with_row_limit(max_train_rows)
    )
    auc_by_model = warehouse.read(analysis.ROC_AUC)
    scores_with_metrics = join_dimensions(
        result.scores, (result.accuracies, ["model", "split"]), (auc_by_model, "model")
    )
    return scores_with_metrics.selectExpr(
        "model",
        "bug_id",
        "label",
        "score AS probability",
        "prediction",
        "accuracy",
        "auc",
    )


def exact_split_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train all six classifiers using an exact 50/25/25 split and evaluate them on both held-out sets."""
    warehouse = build_warehouse(spark, data_dir, target)
    classifiers = analysis.get_classifiers_with_row_limit(max_train_rows)
    result = analysis.analyse(
        warehouse, exact_split=True, also_judged=["cv"], classifiers=classifiers
    )
    scores_with_metrics = join_dimensions(
        result.scores, (result.accuracies, ["model", "split"])
    )
    return scores_with_metrics.selectExpr(
        "model",
        "bug_id",
        "split",
        "label",
        "score AS probability",
        "prediction",
        "accuracy",
    )


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gaussian naive Bayes class priors and per-class feature means and variances."""
    model = build_feature_set(spark, data_dir).naive_bayes()
    return create_local_df(
        spark, model.parameters() if model else [], naive_bayes.PARAMETER_SCHEMA
    )


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gaussian naive Bayes probability and prediction for each held-out bug."""
    features = build_feature_set(spark, data_dir)
    return score_with(features.naive_bayes(), features.part("cv", "test")).select(
        _PREDICTION_COLUMNS
    )


def logistic_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds coefficient of each standardised feature, plus the intercept."""
    model = _fit(build_feature_set(spark, data_dir), "Logistic Regression")
    coefficients = {**model.weights, "intercept": model.intercept} if model else {}
    return create_local_df(
        spark, coefficients.items(), "term string, coefficient double"
    )


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression probability and prediction for each held-out bug."""
    return _score_held_out(spark, data_dir, "Logistic Regression").select(
        _PREDICTION_COLUMNS
    )


def random_forest_predictions(
    spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS
) -> DataFrame:
    """Score held-out bugs with a random forest of 1,000 trees of depth 15."""
    return _score_held_out(spark, data_dir, "Random Forest", max_train_rows).select(
        _PREDICTION_COLUMNS
    )


def boosting_predictions(
    spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS
) -> DataFrame:
    """Score held-out bugs with 1,000 gradient-boosted trees of depth 6."""
    return _score_held_out(
        spark, data_dir, "Boosting Classifier", max_train_rows
    ).select(_PREDICTION_COLUMNS)


def svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RBF-kernel SVM margin, probability and prediction for each held-out bug."""
    scored = _score_held_out(spark, data_dir, "Support Vector Machine")
    return scored.select(
        "bug_id", "split", "label", "margin", "probability", "prediction"
    )


def neural_network_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out bugs using a neural network with two hidden layers of 64 units."""
    return _score_held_out(spark, data_dir, "Neural Network").select(
        _PREDICTION_COLUMNS
    )


def calibrate_model_parameters(
    spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS
) -> DataFrame:
    """Tune each classifier's main hyperparameter over three values, testing only the best on cross-validation."""
    return tuning.tune(
        build_feature_set(spark, data_dir),
        defaults=analysis.get_classifiers_with_row_limit(max_train_rows),
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, max_train_rows: int = MAX_TRAIN_ROWS
) -> DataFrame:
    """Rank features by their impurity-based importance in the random forest."""
    model = _fit(build_feature_set(spark, data_dir), "Random Forest", max_train_rows)
    ranked = sorted(
        model.importances().items() if model else [],
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
    return create_local_df(spark, rows, "feature string, importance double, place int")


def score_open_bugs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each open bug's fix probability from filing-time features, also scoring test bugs for evaluation.

    The model and the open bugs' scores are stored in ``target``.
    """
    tracker = Tracker.in_folder(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    closed_bugs = with_split(bug_facts.get_complete_closed_bugs(tracker)).where(
        "split != 'cv'"
    )
    labelled = closed_bugs.select(
        "bug_id",
        col("reporter_id").alias("reporter"),
        col("split").alias("kind"),
        label(),
    )
    unlabelled = tracker.reports.where(is_open()).selectExpr(
        "bug_id", "reporter", "'open' AS kind", "NULL AS label"
    )
    bugs = materialize(
        triage.with_filing_inputs(tracker, unlabelled.union(labelled)), "filings"
    )

    triage.train(bugs.where("kind = 'train'"), warehouse)
    scored = triage.score(bugs.where("kind != 'train'"), warehouse)
    with warehouse.change() as change:
        change.replace(triage.OPEN_BUG_SCORES, scored.where("kind = 'open'"))
    return scored.select("bug_id", "kind", "label", "probability")


def person_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reporter's and assignee's effect on the odds of a fix, controlling for their collaborators."""
    return fit_effects(
        bug_facts.get_complete_closed_bugs(
            Tracker.in_folder(spark, data_dir)
        ).withColumn("label", label())
    )


def _fit(
    features: FeatureSet, name: str, max_train_rows: int = MAX_TRAIN_ROWS
) -> Model | None:
    return analysis.train(
        features, {name: analysis.get_classifiers_with_row_limit(max_train_rows)[name]}
    ).get(name)


def _score_held_out(
    spark: SparkSession, data_dir: str, name: str, max_train_rows: int = MAX_TRAIN_ROWS
) -> DataFrame:
    features = build_feature_set(spark, data_dir)
    return score_with(
        _fit(features, name, max_train_rows),
        repartition_for_scoring(features.part("cv", "test")),
    )
