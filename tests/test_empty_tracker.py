"""Check that every named query runs on an empty tracker dataset."""

import pytest

from fixcast.catalog import get_named_queries
from tests.support import running, selected_names

QUERIES = get_named_queries()
# These reports return one row per column or step, regardless of the input data.
FIXED_ROW_COUNTS = {
    "bug_attrition": 8,
    "raw_table_profile": 41,
    "feature_correlations": 121,
    "label_correlations": 10,
    "calibration_run_with_statistics": 11,
}


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    with running(
        spark, {name: QUERIES[name] for name in selected_names(request)}, empty_dir
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(on_empty, name):
    assert on_empty[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
