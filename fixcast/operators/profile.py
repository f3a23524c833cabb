"""Exact column profiling for multiple tables in a single query plan."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fixcast.session import create_local_df

_COUNT_COLUMNS = [
    "row_count",
    "repeated_rows",
    "null_count",
    "empty_count",
    "distinct_count",
]


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile tables of integer and string columns, returning one row per table and column.

    Duplicate rows and values are collapsed first, so the data is reduced before it is grouped by column
    alone. Adjacent integers are packed into 64-bit bitmaps, which further compresses dense ids.
    """
    indexed_tables = list(enumerate(tables.values()))
    long_df = reduce(
        DataFrame.union,
        [_unpivot_table(table_no, df) for table_no, df in indexed_tables],
    )
    value_stats = long_df.groupBy(
        "table_no", "column_no", expr("number >> 6 AS block"), "text"
    ).agg(expr("count(*) AS rows"), expr("bit_or(1L << int(number & 63)) AS members"))
    column_stats = value_stats.groupBy("table_no", "column_no").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(rows) FILTER (WHERE block IS NULL AND text IS NULL) AS null_count"),
        expr("sum(rows) FILTER (WHERE text = '') AS empty_count"),
        expr("coalesce(sum(bit_count(members)), count(text)) AS distinct_count"),
        expr("max(length(text)) AS max_length"),
    )
    deduplicated = [
        df.distinct().selectExpr(f"{table_no} AS table_no")
        for table_no, df in indexed_tables
    ]
    distinct_counts = (
        reduce(DataFrame.union, deduplicated)
        .groupBy("table_no")
        .agg(expr("count(*) AS distinct_rows"))
    )

    names = [
        (table_no, column_no, table, column)
        for table_no, (table, df) in enumerate(tables.items())
        for column_no, column in enumerate(df.columns)
    ]
    return (
        create_local_df(
            long_df.sparkSession,
            names,
            "table_no int, column_no int, table_name string, column_name string",
        )
        .join(column_stats, ["table_no", "column_no"], "left")
        .join(distinct_counts, "table_no", "left")
        .withColumn("repeated_rows", expr("row_count - distinct_rows"))
        .select("table_name", "column_name", *_COUNT_COLUMNS, "max_length")
        .fillna(0, _COUNT_COLUMNS)
    )


def _unpivot_table(table_no: int, df: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and column, with the value in ``number`` or ``text``."""
    stack_args = [
        (
            f"{index}, bigint(NULL), `{name}`"
            if dtype == "string"
            else f"{index}, bigint(`{name}`), string(NULL)"
        )
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, number, text)"
    return df.selectExpr(f"{table_no} AS table_no", stack_expr)
