import numpy as np
import pytest

from fixcast.operators import metrics
from fixcast.session import create_local_df
from tests.support import pairwise_auc, rows

SCORES_SCHEMA = (
    "model string, bug_id bigint, split string, label int, score double, prediction int"
)


def make_score_rows(model, scores, labels, split="test"):
    pairs = enumerate(zip(scores, labels, strict=True))
    return [
        (model, bug_id, split, int(label), float(score), int(score > 0.5))
        for bug_id, (score, label) in pairs
    ]


def make_noisy_scores(size, levels, seed=0):
    rng = np.random.default_rng(seed)
    scores = rng.integers(0, levels + 1, size) / levels
    return scores, (rng.random(size) < scores).astype(int)


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    records = make_score_rows("tied", [0.9, 0.9, 0.1], [1, 0, 0]) + make_score_rows(
        "one label", [0.3, 0.7], [1, 1]
    )
    result = metrics.roc_auc(create_local_df(spark, records, SCORES_SCHEMA))
    assert rows(result) == [("one label", 2, 0, None), ("tied", 1, 2, 0.75)]


def test_roc_curve_and_auc_match_brute_force(any_spark):
    scores, labels = make_noisy_scores(600, levels=100)
    df = create_local_df(any_spark, make_score_rows("m", scores, labels), SCORES_SCHEMA)
    expected = [(0, None, 0, 0)] + [
        (
            point,
            threshold,
            labels[scores >= threshold].sum(),
            (1 - labels[scores >= threshold]).sum(),
        )
        for point, threshold in enumerate(np.unique(scores)[::-1], start=1)
    ]
    assert rows(metrics.roc_points(df).drop("model", "tpr", "fpr")) == expected
    assert metrics.roc_auc(df).first().auc == pytest.approx(
        pairwise_auc(scores, labels)
    )


@pytest.mark.parametrize("tied_share", [0, 0.5])
def test_downsampled_roc_curves_approximate_exact_curves(spark, tied_share):
    scores, labels = make_noisy_scores(4000, levels=10**6)
    scores[: int(tied_share * len(scores))] = 0.4
    points = metrics.roc_points(
        create_local_df(
            spark,
            make_score_rows("m", scores, labels) + make_score_rows("flat", [0.2], [0]),
            SCORES_SCHEMA,
        )
    )
    exact = points.where("model = 'm'").toPandas()
    downsampled = metrics.downsample_roc_curves(points).orderBy("step").toPandas()
    sampled_points = downsampled[["fpr", "tpr"]].to_numpy()

    assert (
        set(downsampled.model) == {"m"}
        and list(downsampled.step) == list(range(len(downsampled)))
        and len(downsampled) <= 250
    )
    assert sampled_points[0].tolist() == [0, 0] and sampled_points[-1].tolist() == [
        1,
        1,
    ]
    assert len(downsampled.merge(exact, on=["threshold", "fpr", "tpr"])) == len(
        downsampled
    )
    assert (
        np.abs(exact[["fpr", "tpr"]].to_numpy()[:, None] - sampled_points)
        .max(axis=2)
        .min(axis=1)
        .max()
        <= 0.017
    )
    assert downsampled.auc[0] == pytest.approx(
        np.trapezoid(downsampled.tpr, downsampled.fpr)
    )
    assert downsampled.auc[0] == pytest.approx(pairwise_auc(scores, labels), abs=0.005)


def test_accuracy_intervals_match_row_level_bootstrap(spark):
    scores, labels = make_noisy_scores(400, levels=100)
    df = create_local_df(
        spark,
        make_score_rows("m", scores, labels)
        + make_score_rows("perfect", [0.9, 0.1], [1, 0]),
        SCORES_SCHEMA,
    )
    is_correct = (scores > 0.5) == labels
    bootstrap_accuracies = (
        np.random.default_rng(5).choice(is_correct, (5000, 400)).mean(axis=1)
    )
    lower, upper = (
        pytest.approx(bound, abs=0.006)
        for bound in np.quantile(bootstrap_accuracies, [0.025, 0.975])
    )
    result = rows(metrics.accuracy_intervals(df))
    assert result == [
        ("m", 400, is_correct.mean(), lower, upper),
        ("perfect", 2, 1.0, 1.0, 1.0),
    ]
    assert result == rows(metrics.accuracy_intervals(df.repartition(3)))


def test_threshold_selection_ignores_test_split_and_picks_highest_on_ties(any_spark):
    cv_data = [0.2, 0.4, 0.6, 0.8], [0, 1, 0, 1]
    records = (
        make_score_rows("m", *cv_data, "cv")
        + make_score_rows("m", [0.5, 0.7, 0.9], [1, 1, 1])
        + make_score_rows("untested", *cv_data, "cv")
    )
    result = metrics.find_best_thresholds(
        create_local_df(
            any_spark,
            records + make_score_rows("only tested", [0.1], [0]),
            SCORES_SCHEMA,
        )
    )
    assert rows(result) == [("m", 0.8, 0.75, 1 / 3), ("untested", 0.8, 0.75, None)]


def test_all_models_tied_for_top_accuracy_are_marked_best(spark):
    records = make_score_rows("a", [0.9, 0.9, 0.9], [1, 1, 0]) + make_score_rows(
        "b", [0.1, 0.9, 0.5], [1, 1, 0]
    )
    report = metrics.accuracy_report(
        create_local_df(
            spark, records + make_score_rows("c", [0, 0, 0], [1, 1, 0]), SCORES_SCHEMA
        )
    )
    assert rows(report.select("model", "accuracy_text", "best")) == [
        ("a", "66.6667%", True),
        ("b", "66.6667%", True),
        ("c", "33.3333%", False),
    ]


def test_ratios_with_zero_denominator_are_null(spark):
    df = create_local_df(
        spark,
        make_score_rows("m", [0.1, 0.2], [0, 0])
        + make_score_rows("twin", [0.3, 0.3], [0, 0]),
        SCORES_SCHEMA,
    )
    assert rows(metrics.confusion_metrics(df, ["model"]))[0] == (
        "m",
        0,
        0,
        0,
        2,
        1.0,
        None,
        None,
    )
    assert rows(metrics.mcnemar_tests(df, "m")) == [("twin", 2, 0, 0, None)]
