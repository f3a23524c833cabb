import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count

from fixcast.errors import FixcastError
from fixcast.llm.stage_store import StageStore


def test_job_resumes_from_failed_stage(spark, tmp_path):
    store = StageStore(spark, str(tmp_path), "input")
    row_count = count("*")
    store.table("first", lambda: spark.range(5), rows=row_count)
    with pytest.raises(PySparkException, match="stopped"):
        store.table(
            "second",
            lambda: spark.range(3).where("id < 2 OR raise_error('stopped') IS NULL"),
            rows=row_count,
        )
    assert [entry.name for entry in tmp_path.iterdir() if entry.is_dir()] == ["first"]

    store = StageStore(spark, str(tmp_path), "input")
    assert (
        store.table(
            "first",
            lambda: pytest.fail("A stored table was computed again."),
            rows=row_count,
        ).count()
        == 5
    )
    assert store.table("second", lambda: spark.range(3), rows=row_count).count() == 3
    assert [store.totals("first"), store.totals("second")] == [{"rows": 5}, {"rows": 3}]


def test_empty_table_preserves_columns(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "new"), None)
    assert store.table("none", lambda: spark.range(0), rows=count("*")).columns == [
        "id"
    ]
    assert store.totals("none") == {"rows": 0}


def test_directory_from_different_input_is_rejected_and_unmodified(spark, tmp_path):
    StageStore(spark, str(tmp_path / "begun"), {"size": 1})
    for directory in (tmp_path / "begun", tmp_path):
        with pytest.raises(FixcastError, match="not made from this input"):
            StageStore(spark, str(directory), {"size": 2})
    assert [entry.name for entry in tmp_path.iterdir()] == ["begun"]
