"""Run ad hoc SQL queries against the stored bug tables."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from fixcast.errors import QueryError
from fixcast.jobs.build import BugTables
from fixcast.sources.scratch import materialize
from fixcast.sources.warehouse import Warehouse


def run_query(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query against ``bugs``, ``assignees``, ``reporters`` and the other warehouse tables.

    ``bugs_with_rates`` joins the first three and handles skew from accounts with many bugs.
    Table names are scoped to this query. It runs as a subquery, so statements such as ``DROP``
    or ``INSERT`` fail to parse. Execution is eager, so any failure is raised here as a ``QueryError``.
    """
    bug_tables = BugTables.stored(warehouse)
    tables = {name: warehouse.read(table) for name, table in warehouse.tables().items()}
    if "bugs_with_rates" in query.lower():
        tables["bugs_with_rates"] = bug_tables.with_rates()
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    try:
        result_df = warehouse.spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)
        return _stored(
            result_df, in_order=bool(re.search(r"\border\b", query, re.IGNORECASE))
        )
    except (PySparkException, Py4JJavaError) as error:
        raise QueryError(
            f"The query failed: {str(error).strip().splitlines()[0]}"
        ) from error


def _stored(df: DataFrame, in_order: bool) -> DataFrame:
    """Materialize a query result in scratch storage.

    Parquet does not preserve row order or support duplicate column names, untyped nulls or mixed intervals.
    """
    renamed_df = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    casts = {
        name: col(name).cast("string")
        for name, dtype in renamed_df.dtypes
        if dtype in ("void", "interval")
    }
    stored_df = materialize(
        renamed_df.withColumns({**casts, "position": monotonically_increasing_id()}),
        "query",
    )
    return (
        (stored_df.orderBy("position") if in_order else stored_df)
        .drop("position")
        .toDF(*df.columns)
    )
