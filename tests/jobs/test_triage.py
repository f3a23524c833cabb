import hashlib

import pytest

from fixcast.jobs import triage
from fixcast.plans.predictions import score_open_bugs
from fixcast.session import create_local_df
from fixcast.sources.warehouse import Warehouse
from tests.messy_tracker import generate_messy_tables
from tests.support import run_sql_definition, pairwise_auc, rows, write_tracker


def bucket(bug):
    return int(hashlib.md5(f"29:{bug}".encode()).hexdigest()[:8], 16) % 4


@pytest.fixture(scope="module")
def target(tmp_path_factory):
    return str(tmp_path_factory.mktemp("triage"))


@pytest.fixture(scope="module")
def scored(spark, sample_dir, target):
    return score_open_bugs(spark, sample_dir, target).toPandas()


def test_holdout_auc_is_at_least_reporter_rate_baseline(scored, sample_dir):
    closed_pdf = (
        run_sql_definition(sample_dir, "closed_bugs")
        .to_pandas()
        .eval("label = outcome == 'FIXED'")
    )
    train_pdf = closed_pdf[closed_pdf.bug_id.map(bucket) < 2]
    test_pdf = closed_pdf[closed_pdf.bug_id.map(bucket) == 3]
    baseline_scores = test_pdf.reporter_id.map(
        train_pdf.groupby("reporter_id").label.mean()
    ).fillna(train_pdf.label.mean())
    scored_test_pdf = scored[scored.kind == "test"]
    assert rows(scored_test_pdf[["bug_id", "label"]].values) == rows(
        test_pdf[["bug_id", "label"]].values
    )
    assert pairwise_auc(
        scored_test_pdf.probability, scored_test_pdf.label
    ) >= pairwise_auc(baseline_scores, test_pdf.label)


def test_saved_model_scores_unseen_and_null_inputs_equally(spark, scored, target):
    bugs_df = create_local_df(
        spark,
        [["new"] * 4, [None] * 4],
        f"{' string, '.join(triage.INPUT_COLUMNS)} string",
    )
    unseen_row, null_row = triage.score(bugs_df, Warehouse(spark, target)).collect()
    assert 0 < unseen_row.probability == null_row.probability < 1


def test_post_filing_changes_and_holdout_labels_do_not_leak_into_scores(
    spark, large_spark, messy_dir, tmp_path
):
    tables = generate_messy_tables()
    opening_times = {
        bug: opened_at for bug, _, _, opened_at, _ in tables["bug_reports"] if opened_at
    }
    for log_name in ("product_log", "op_sys_log", "component_log"):
        tables[log_name] += [
            (bug, "changed later", opened_at + 1, 9)
            for bug, opened_at in opening_times.items()
        ]
    tables["bug_reports"] = [
        (bug, "WONTFIX" if bucket(bug) >= 2 and outcome == "FIXED" else outcome, *rest)
        for bug, outcome, *rest in tables["bug_reports"]
    ]
    scores_before, scores_after = (
        dict(
            score_open_bugs(session, data_dir).select("bug_id", "probability").collect()
        )
        for session, data_dir in (
            (spark, messy_dir),
            (large_spark, write_tracker(tmp_path, **tables)),
        )
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-5)
