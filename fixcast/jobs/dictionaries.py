"""Dictionary encoding for products and components, with codes assigned in order of first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from fixcast.operators.ordered import sum_before, with_running_values
from fixcast.operators.skew import join_dimensions
from fixcast.sources.warehouse import Table, Warehouse

FIELDS = ["product", "component"]
CATEGORY_CODES = Table(
    "category_codes", "field string, value string, code int", ("field", "value")
)


def fit_category_codes(bugs: DataFrame) -> DataFrame:
    """Assign zero-based codes to each field's distinct values, ordered by their minimum ``bug_id``."""
    grouped = bugs.unpivot("bug_id", FIELDS, "field", "value").groupBy("field", "value")
    value_stats = grouped.agg(
        expr("min(bug_id) AS first_bug_id"), expr("count(*) AS bugs")
    )
    return _assign_codes(value_stats, "first_bug_id").select(
        "field", "value", "code", "first_bug_id", "bugs"
    )


def build_code_dimensions(codes: DataFrame) -> list[tuple[DataFrame, str]]:
    """Build the ``join_dimensions`` inputs that add ``product_code`` and ``component_code``."""
    return [
        (
            codes.where(f"field = '{field}'").selectExpr(
                f"value AS {field}", f"code AS {field}_code"
            ),
            field,
        )
        for field in FIELDS
    ]


def with_category_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``product_code`` and ``component_code``. Null or unseen values get a null code."""
    encoded = join_dimensions(df, *build_code_dimensions(codes), how="left")
    return encoded.select(*df.columns, *[f"{field}_code" for field in FIELDS])


def extend_category_codes(warehouse: Warehouse, records: DataFrame) -> None:
    """Append codes for values in the incoming records that are not yet in the dictionary.

    Existing codes never change, since trained models rely on them. New values get the next
    available codes in ingestion order.
    """
    existing_codes = warehouse.read(CATEGORY_CODES)
    incoming = records.where(col("source_table").isin(FIELDS) & col("what").isNotNull())
    grouped = incoming.groupBy(
        col("source_table").alias("field"), col("what").alias("value")
    )
    first_seen = grouped.agg(expr("min(struct(file_id, line_no)) AS first")).select(
        "field", "value", "first.*"
    )
    new_values = first_seen.join(existing_codes, ["field", "value"], "left_anti")
    offsets = existing_codes.groupBy("field").agg(count("*").alias("taken"))
    new_codes = join_dimensions(
        _assign_codes(new_values, "file_id", "line_no"), (offsets, "field"), how="left"
    )
    with warehouse.change() as transaction:
        transaction.append(
            CATEGORY_CODES,
            new_codes.withColumn("code", expr("code + coalesce(taken, 0)")),
        )


def _assign_codes(values: DataFrame, *order_by: str) -> DataFrame:
    numbered = with_running_values(values, ["field"], order_by, earlier=sum_before("1"))
    return numbered.selectExpr(*values.columns, "int(earlier) AS code")
