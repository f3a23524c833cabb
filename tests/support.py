"""Test helpers for creating Spark sessions, writing small tracker datasets and comparing rows."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import chdir, contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from fixcast.session import build_session, create_local_df
from fixcast.sources.files import Folder
from fixcast.sources.tracker import SCHEMAS
from fixcast.sql_definitions import sql_definition

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.fixcast.hotKeyRows": "12",
}
# Reduce query planning and codegen overhead, which dominates iterative jobs on small inputs.
SHORT_JOB_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
}
_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}


def local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local Spark session.

    The session uses a time zone far from UTC and a working directory from which Python workers cannot import
    the package. Results must not depend on either.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with chdir(checkpoint_dir):
        spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def running(
    spark: SparkSession,
    queries: Mapping[str, Callable],
    data_dir: str,
    settings: Mapping[str, str] | None = None,
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the queries and yield their futures by name. Small queries mostly wait, so they run concurrently."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(
                lambda query=query: query(
                    session_with(spark, settings or {}), data_dir
                ).toArrow()
            )
            for name, query in queries.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopping_at_commit() -> Iterator[None]:
    """Simulate a crash after files are written but before they are committed, and expect the block to raise."""
    with patch.object(
        Folder, "publish_text", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def selected_names(request) -> list[str]:
    """Return the ``name`` parameter of each selected test that uses the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


def write_table(path: Path, table_name: str, records: Iterable[Sequence]) -> None:
    """Write records to a Parquet file using the schema of the tracker table ``table_name``."""
    columns = map(str.split, SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in records], schema
        ),
        path,
    )


def write_tracker(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tracker tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_sql(data_dir, sql_definition(name))


def rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect all rows as tuples, sorted in ascending order with nulls first."""
    if isinstance(table, DataFrame):
        table = table.collect()
    elif isinstance(table, pa.Table):
        table = zip(*table.to_pydict().values(), strict=True)
    return sorted(
        map(tuple, table), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal rows, ignoring row and column order and comparing doubles to eight significant digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names), (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_cols = [
        field.name
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    for actual_row, expected_row in zip(
        rows(actual.select(sort_cols)), rows(expected.select(sort_cols)), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_cols}: {actual_row} instead of {expected_row}"


def evaluate(
    spark: SparkSession,
    func: Callable[[Column], Column],
    values: Iterable,
    dtype: str = "string",
) -> list:
    """Apply a column function to the values and collect the results."""
    df = create_local_df(spark, zip(values), f"value {dtype}")
    return [row[0] for row in df.select(func(df.value)).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return found == wanted
