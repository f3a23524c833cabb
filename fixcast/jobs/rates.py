"""Success rates: the fraction of an account's bugs that were fixed, as assignee or as reporter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when

from fixcast.functions.outcomes import is_fixed
from fixcast.operators.pruning import build_pruning_filter
from fixcast.operators.skew import join_dimensions
from fixcast.sources.warehouse import Table

ROLES = ("assignee", "reporter")
RATE_COLUMNS = [f"success_{role}" for role in ROLES]


def rate_table(name: str, role: str) -> Table:
    """Define a success rate table. Counts are stored too, to allow incremental updates."""
    schema = f"{role}_id bigint, total bigint, fixed_bugs bigint, success_rate double"
    return Table(name, schema, (f"{role}_id",))


def success_rates(bugs: DataFrame, role: str) -> DataFrame:
    """Compute ``total``, ``fixed_bugs`` and ``success_rate`` for each account in the given role."""
    counts = [count("*").alias("total"), count_if(is_fixed()).alias("fixed_bugs")]
    return _with_success_rate(bugs.groupBy(f"{role}_id").agg(*counts))


def compute_updated_rates(
    existing_rates: DataFrame, removed_bugs: DataFrame, added_bugs: DataFrame, role: str
) -> DataFrame:
    """Return updated rates for the accounts whose counts change after removing and adding the given bugs.

    An account with no remaining bugs has a ``total`` of 0.
    """
    key = f"{role}_id"

    def to_deltas(bugs: DataFrame, sign: int) -> DataFrame:
        return bugs.select(
            key,
            lit(sign).alias("bug"),
            when(is_fixed(), sign).otherwise(0).alias("fix"),
        )

    deltas = to_deltas(removed_bugs, -1).union(to_deltas(added_bugs, 1))
    net_deltas = deltas.groupBy(key).agg(
        F.sum("bug").alias("bugs"), F.sum("fix").alias("fixes")
    )
    counts = net_deltas.where("bugs != 0 OR fixes != 0").join(
        build_pruning_filter(deltas.select(key))(existing_rates), key, "left"
    )
    return _with_success_rate(
        counts.selectExpr(
            key,
            "coalesce(total, 0) + bugs AS total",
            "coalesce(fixed_bugs, 0) + fixes AS fixed_bugs",
        )
    )


def build_rate_dimension(rates: DataFrame, role: str) -> tuple[DataFrame, str]:
    """Build the ``join_dimensions`` input that adds ``success_<role>``."""
    return (
        rates.selectExpr(f"{role}_id", f"success_rate AS success_{role}"),
        f"{role}_id",
    )


def with_rates(
    bugs: DataFrame, assignees: DataFrame, reporters: DataFrame
) -> DataFrame:
    """Add ``success_assignee`` and ``success_reporter`` to ``bugs``. Unknown accounts get null."""
    dimensions = build_rate_dimension(assignees, "assignee"), build_rate_dimension(
        reporters, "reporter"
    )
    return join_dimensions(bugs, *dimensions, how="left").selectExpr(
        *bugs.columns, *RATE_COLUMNS
    )


def _with_success_rate(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("*", "try_divide(fixed_bugs, total) AS success_rate")
