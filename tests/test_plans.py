"""Tests for physical plan properties that affect scalability, and for the only approximate history query."""

import re

import pytest

from fixcast.jobs import bug_facts, rates
from fixcast.plans import bug_tables, features, history, quality
from fixcast.sources.tracker import Tracker, read_table
from fixcast.sources.warehouse import Warehouse
from fixcast.streaming import triage
from tests.support import (
    LARGE_TABLE_SETTINGS,
    run_sql_definition,
    physical_plan,
    rows,
    session_with,
)


@pytest.fixture(scope="module")
def explaining(spark):
    return session_with(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.maxMetadataStringLength": "10000"}
    )


@pytest.fixture(scope="module")
def bugs_plan(explaining, messy_dir):
    return physical_plan(
        bug_facts.build_bug_rows(
            bug_facts.build_bug_facts(Tracker.in_folder(explaining, messy_dir))
        )
    )


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_bugs_plan_scans_each_input_once(bugs_plan):
    assert [
        len(find_file_scans(bugs_plan, table))
        for table in ("bug_reports", *bug_facts.INPUT_LOGS)
    ] == [1] * 7
    assert bugs_plan.count("Exchange") == 7


def test_scans_use_predicate_pushdown_and_column_pruning(bugs_plan):
    assert re.search(
        r"PushedFilters: .*In\(current_status.*DUPLICATE",
        find_file_scans(bugs_plan, "bug_reports")[0],
    )
    assert find_file_scans(bugs_plan, "assigned_to_log")[0].endswith(
        "ReadSchema: struct<bug_id:bigint>"
    )
    assert "what" not in find_file_scans(bugs_plan, "resolution_log")[0]


def has_pushed_range(df, table_dir, column):
    scans = [
        line
        for line in physical_plan(df).splitlines()
        if "FileScan" in line and table_dir in line
    ]
    return scans and all(
        re.search(rf"PushedFilters: .*GreaterThanOrEqual\({column},", scan)
        for scan in scans
    )


def test_micro_batch_pushes_key_ranges_down_to_lookup_tables(spark, messy_dir):
    session = session_with(spark, {"spark.sql.maxMetadataStringLength": "10000"})
    warehouse = Warehouse.open(session)
    triage.fit_and_save_model(Tracker.in_folder(session, messy_dir), warehouse)
    batch_df = session.range(5, 9).selectExpr(
        "id AS bug_id", "id + 1 AS reporter_id", "'FIXED' AS outcome"
    )
    features_df = triage.lookup_filing_features(batch_df, warehouse)
    assert has_pushed_range(features_df, triage.PLACEMENTS.name, "bug_id")
    assert has_pushed_range(features_df, triage.RATES.name, "reporter_id")
    rates_df = rates.compute_updated_rates(
        warehouse.read(triage.RATES), batch_df.where("false"), batch_df, "reporter"
    )
    assert has_pushed_range(rates_df, triage.RATES.name, "reporter_id")


@pytest.mark.parametrize(
    "query",
    [
        bug_tables.bug_activity_counts,
        features.bug_features,
        history.past_success_rates,
        history.field_value_intervals,
        history.bug_state_after_one_week,
        quality.orphan_log_rows,
        quality.field_change_authors,
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    explaining, messy_dir, query
):
    plan = physical_plan(query(explaining, messy_dir))
    assert not re.search("CartesianProduct|Broadcast|SinglePartition|Python", plan)


def test_approx_distinct_watchers_is_within_tolerance_of_exact_counts(
    any_spark, sample_dir
):
    approx_counts = rows(history.approx_distinct_watchers(any_spark, sample_dir))
    exact_counts = rows(run_sql_definition(sample_dir, "exact_distinct_watchers"))
    assert approx_counts == [
        (*group, pytest.approx(watchers, rel=0.02, abs=1))
        for *group, watchers in exact_counts
    ]
