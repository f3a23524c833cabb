import pytest

from fixcast.errors import ConstraintError
from fixcast.operators.constraints import (
    KeyedTable,
    audit_constraints,
    enforce_constraints,
    find_orphan_keys,
)
from fixcast.session import create_local_df
from tests.support import rows


@pytest.fixture
def people(spark):
    return create_local_df(
        spark,
        [(1, "a"), (1, "b"), (1, "b"), (2, None), (3, "")],
        "person int, name string",
    )


@pytest.fixture
def bugs(spark):
    return create_local_df(
        spark, [(10, 1), (12, 4), (11, 4), (13, 5)], "bug int, person int"
    )


def test_audit_counts_each_violation_type(people, bugs):
    tables = [
        KeyedTable("bugs", bugs, "bug"),
        KeyedTable("people", people, "person", children=bugs),
    ]
    assert rows(audit_constraints(tables)) == [
        ("bugs", 4, 0, 0, 0),
        ("people", 5, 1, 1, 2),
    ]


def test_enforce_constraints_reports_all_violations(people, bugs):
    enforce_constraints([KeyedTable("bugs", bugs, "bug")])
    with pytest.raises(
        ConstraintError, match="1 repeated keys.*1 rows with nulls.*2 missing keys"
    ):
        enforce_constraints([KeyedTable("people", people, "person", children=bugs)])


def test_orphan_keys_are_listed_with_child_count_and_example(people, bugs):
    assert rows(find_orphan_keys(bugs, people, "person", "bug")) == [
        (4, 2, 11),
        (5, 1, 13),
    ]
