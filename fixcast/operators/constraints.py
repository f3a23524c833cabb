"""Primary key, not-null and foreign key checks, since Parquet does not enforce these constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fixcast.errors import ConstraintError

VIOLATION_TYPES = ("repeated_keys", "rows_with_nulls", "missing_keys")


@dataclass(frozen=True)
class KeyedTable:
    """A table that must have no nulls, a unique ``key``, and a row for every key referenced by ``children``."""

    name: str
    rows: DataFrame
    key: str
    children: DataFrame | None = None


def audit_constraints(tables: Sequence[KeyedTable]) -> DataFrame:
    """Return ``row_count`` and a count for each of the ``VIOLATION_TYPES``, per table that has rows or child rows.

    All checks share one aggregation by key, so a heavily referenced key shuffles only one row per task.
    """
    key_dfs = []
    for table in tables:
        key_exprs = f"'{table.name}' AS table_name", f"{table.key} AS key"
        has_null = " OR ".join(f"`{name}` IS NULL" for name in table.rows.columns)
        key_dfs.append(
            table.rows.selectExpr(*key_exprs, "1 AS rows", f"int({has_null}) AS nulls")
        )
        if table.children is not None:
            key_dfs.append(
                table.children.selectExpr(*key_exprs, "0 AS rows", "0 AS nulls")
            )
    by_key = reduce(DataFrame.union, key_dfs).groupBy("table_name", "key")
    return (
        by_key.agg(expr("sum(rows) AS rows"), expr("sum(nulls) AS nulls"))
        .groupBy("table_name")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("count_if(rows > 1) AS repeated_keys"),
            expr("sum(nulls) AS rows_with_nulls"),
            expr("count_if(rows = 0) AS missing_keys"),
        )
    )


def enforce_constraints(tables: Sequence[KeyedTable]) -> None:
    """Raise a ``ConstraintError`` listing all violations, if there are any."""
    violations = [
        f"{row.table_name} has {row[violation_type]} {violation_type.replace('_', ' ')}"
        for row in sorted(audit_constraints(tables).collect())
        for violation_type in VIOLATION_TYPES
        if row[violation_type]
    ]
    if violations:
        raise ConstraintError("; ".join(violations))


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, key: str, child_id: str
) -> DataFrame:
    """Return each ``key`` missing from ``parents``, with its ``children`` count and lowest id as ``first_child``.

    Child rows are aggregated before the join, so a heavily referenced key contributes only one row.
    """
    child_counts = children.groupBy(key).agg(
        count("*").alias("children"), F.min(child_id).alias("first_child")
    )
    return child_counts.join(parents, key, "left_anti")
