"""Shared column expressions, and helpers that protect input columns from name collisions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    transform,
    translate,
    xxhash64,
)

from fixcast.operators.skew import find_hot_keys, salted_join

WHITE_SPACE = " \t\n\x0b\x0c\r"


def coalesce_to_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body or its loops reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_key() -> Column:
    """Build a non-null join key that distinguishes documents with the same id but different text."""
    return struct(col("doc_id"), xxhash64(coalesce_to_empty("text")).alias("text_hash"))


def join_findings(df: DataFrame, findings: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Left-join per-document findings on the ``row_key`` stored in the ``row`` column.

    Findings grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    Hot keys are salted; they are detected in the narrow ``row_keys`` table to avoid an extra scan.
    """
    return salted_join(
        df, findings.hint("shuffle_hash"), find_hot_keys(row_keys, ["row"]), "left"
    )


def to_working_frame(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns``, followed by the columns of ``rows`` under temporary names to avoid collisions."""
    return rows.select(*columns.values(), "*").toDF(*columns, *_temp_column_names(rows))


def restore_with_results(
    rows: DataFrame, working_df: DataFrame, **results: Column
) -> DataFrame:
    """Restore the columns of ``rows`` after ``to_working_frame`` and add ``results``, replacing same-named columns."""
    pending = {name.lower(): column.alias(name) for name, column in results.items()}
    restored_columns = [
        pending.pop(name.lower(), col(temp_name).alias(name))
        for temp_name, name in zip(_temp_column_names(rows), rows.columns, strict=True)
    ]
    return working_df.select(*restored_columns, *pending.values())


def _temp_column_names(rows: DataFrame) -> list[str]:
    return [f"_own_{position}" for position in range(len(rows.columns))]
