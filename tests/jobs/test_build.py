from pathlib import Path

import pytest

from fixcast.errors import ConstraintError, MissingTableError, QueryError
from fixcast.jobs import build
from fixcast.jobs.adhoc import run_query
from fixcast.jobs.build import BugTables
from fixcast.plans import bug_tables, features, quality
from fixcast.plans.inputs import build_warehouse
from fixcast.sources.scratch import scratch_scope
from fixcast.sources.tracker import Tracker
from fixcast.sources.warehouse import Warehouse
from tests.support import rows, write_tracker

# (bug ID, outcome, reporter, resolver). Bugs 10 to 12 share a reporter-resolver pair, as do 20 and 21.
BUGS = [
    (10, "FIXED", 1, 1),
    (11, "FIXED", 1, 1),
    (12, "WONTFIX", 1, 1),
    (13, "", 1, 2),
    (14, "DUPLICATE", 1, 3),
    (20, "FIXED", 2, 1),
    (21, "FIXED", 2, 1),
    (30, "FIXED", 3, None),
    (31, "FIXED", 3, 1),
]
EXPECTED = [
    (10, "FIXED", 100, 160, 1, 1, 1, 1, "Core", "Linux", "ui", 3, 1.0, 0.5),
    (13, "", 100, 160, 1, 2, 1, -1, "Core", "Linux", "ui", 1, 0.0, 0.5),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_initial_entries(value):
        return [(bug, value, 100, reporter) for bug, _, reporter, _ in BUGS]

    return write_tracker(
        tmp_path_factory.mktemp("by-hand"),
        bug_reports=[
            (bug, outcome, "CLOSED", 100, reporter)
            for bug, outcome, reporter, _ in BUGS
        ],
        resolution_log=make_initial_entries("")
        + [(bug, outcome, 160, resolver) for bug, outcome, _, resolver in BUGS],
        assigned_to_log=make_initial_entries("queue"),
        cc_log=make_initial_entries(None) + [(10, "", 110, 5), (10, "watcher", 120, 5)],
        product_log=make_initial_entries("Core")
        + [(10, "Moved", 130, 1), (20, "Core", 100, 2)],
        op_sys_log=make_initial_entries("Linux"),
        component_log=make_initial_entries("ui") + [(31, None, 150, 1)],
    )


@pytest.fixture(scope="module")
def built(spark, data_dir):
    return build_warehouse(spark, data_dir)


def unreadable_tracker():
    return Tracker(lambda name: pytest.fail(f"{name} was read again"))


def scratch_entries(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())


def test_build_produces_expected_tables_and_quarantine(built):
    assert rows(BugTables.stored(built).with_rates()) == EXPECTED
    assert rows(built.read(build.QUARANTINED_BUGS)) == [
        (20, "bug_id", "unique"),
        (30, "assignee_id", "not_null"),
        (31, "component", "not_null"),
    ]


@pytest.mark.parametrize(
    "step, bug",
    [("closed_bugs", 30), ("creation_snapshot", 20), ("pair_collaborations", 31)],
)
def test_each_step_quarantines_its_invalid_rows(spark, data_dir, tmp_path, step, bug):
    getattr(bug_tables, step)(spark, data_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert rows(
        warehouse.read(warehouse.tables()[f"quarantined_{step}"]).select("bug_id")
    ) == [(bug,)]


def test_partial_build_is_unreadable_and_resumes_without_rereading_input(
    spark, data_dir, warehouse
):
    entries_before = scratch_entries(spark)
    assert build.build(
        Tracker.in_folder(spark, data_dir), warehouse, "first", stop_after="bugs"
    ) == ["bugs"]
    resumed = Warehouse(spark, warehouse.path)
    with pytest.raises(MissingTableError):
        BugTables.stored(resumed)

    assert build.build(unreadable_tracker(), resumed, "first") == ["rates", "checks"]
    assert build.build(unreadable_tracker(), resumed, "first") == []
    assert scratch_entries(spark) == entries_before
    assert rows(BugTables.stored(resumed).with_rates()) == EXPECTED
    assert resumed.read(build.QUARANTINED_BUGS).count() == 3


def test_new_input_overwrites_tables_and_quarantine(
    spark, data_dir, tiny_dir, tmp_path
):
    build_warehouse(spark, tiny_dir, str(tmp_path))
    warehouse = build_warehouse(spark, data_dir, str(tmp_path))
    assert rows(BugTables.stored(warehouse).with_rates()) == EXPECTED
    assert warehouse.read(build.QUARANTINED_BUGS).count() == 3


def test_constraint_violation_prevents_build_completion(spark, data_dir, warehouse):
    build.build(
        Tracker.in_folder(spark, data_dir), warehouse, "first", stop_after="rates"
    )
    with warehouse.change() as txn:
        txn.clear(build.ASSIGNEES)
    with pytest.raises(ConstraintError, match="assignees has 2 missing keys"):
        build.build(unreadable_tracker(), warehouse, "first")
    assert build.get_completed_stage_source(warehouse) is None


def test_audit_detects_violations_in_corrupted_warehouse(spark, data_dir):
    corrupted = build_warehouse(spark, data_dir)
    with corrupted.change() as txn:
        txn.append(
            build.BUGS,
            corrupted.read(build.BUGS).where("bug_id = 10").replace("Linux", None),
        )
        txn.replace(
            build.ASSIGNEES, corrupted.read(build.ASSIGNEES).where("assignee_id = 2")
        )
    expected_audit = [
        ("assignees", 1, 0, 0, 1),
        ("bugs", 3, 1, 1, 0),
        ("reporters", 1, 0, 0, 0),
    ]
    assert rows(quality.bug_table_audit(spark, corrupted.path)) == expected_audit
    assert rows(quality.accounts_without_rates(BugTables.stored(corrupted))) == [
        ("assignee", 1, 2, 10)
    ]


def test_adhoc_query_reads_stored_tables(spark, built):
    query = """
        WITH rated AS (SELECT * FROM bugs JOIN assignees USING (assignee_id))
        SELECT bug_id, success_rate, '{braces}' FROM rated ORDER BY bug_id DESC;"""
    assert run_query(built, query).collect() == [
        (13, 0.0, "{braces}"),
        (10, 1.0, "{braces}"),
    ]
    assert not spark.catalog.tableExists("bugs")


def test_query_supports_arbitrary_columns_and_cleans_up_scratch_files(spark, built):
    files_before = set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*"))
    with scratch_scope():
        result_df = run_query(
            built,
            "SELECT bug_id, bug_id, NULL, map(1, os) FROM bugs_with_rates WHERE cc = 1",
        )
        assert result_df.collect() == [(10, 10, None, {1: "Linux"})]
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*")) == files_before


@pytest.mark.parametrize(
    "query",
    [
        "SELEC 1",
        "SELECT colour FROM bugs",
        "DROP TABLE bugs",
        "SELECT raise_error(os) FROM bugs",
    ],
)
def test_failing_query_raises_query_error(built, query):
    with pytest.raises(QueryError, match="The query failed"):
        run_query(built, query)
