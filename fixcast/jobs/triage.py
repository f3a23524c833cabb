"""Estimate the probability that a bug gets fixed, using only data available at filing time.

Reporter, product, operating system and component are encoded as *weight of evidence* (WoE): the log-odds
of a fix among training bugs with that value, relative to the base rate and smoothed for rare values. A
logistic regression combines the four features. Missing or unseen values have a WoE of 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, struct

from fixcast.models.base import score_with
from fixcast.models.linear import LinearModel, LogisticRegression
from fixcast.operators.changelog import get_values_as_of
from fixcast.operators.skew import join_dimensions
from fixcast.session import create_local_df
from fixcast.sources.scratch import materialize, scratch_scope
from fixcast.sources.tracker import Tracker
from fixcast.sources.warehouse import Table, Warehouse

INPUT_COLUMNS = ["reporter", "product", "op_sys", "component"]
EVIDENCE = Table(
    "triage_evidence", "input string, value string, evidence double", ("input", "value")
)
WEIGHTS = Table("triage_weights", "term string, weight double", ("term",))
OPEN_BUG_SCORES = Table(
    "open_bug_scores", "bug_id bigint, probability double", ("bug_id",)
)
# Number of pseudo-observations at the overall fix rate added to each value's counts.
_SMOOTHING_WEIGHT = 5


def with_filing_inputs(tracker: Tracker, reports: DataFrame) -> DataFrame:
    """Add ``INPUT_COLUMNS`` to ``reports`` as strings, using the values logged at or before each report's opening."""
    logs = {name: f"{name}_log" for name in INPUT_COLUMNS[1:]}
    as_of_times = tracker.reports.selectExpr("bug_id", "opening AS as_of")
    enriched = reports.join(
        get_values_as_of(tracker.logs(logs.values()), as_of_times, logs),
        "bug_id",
        "left",
    )
    return enriched.withColumn("reporter", col("reporter").cast("string"))


def train(bugs: DataFrame, warehouse: Warehouse) -> None:
    """Train on materialized ``with_filing_inputs`` output with a ``label``, and save the WoE table and weights.

    Weights are fitted on leave-one-out encodings, so each training bug is encoded as an unseen bug would be.
    The saved model is empty unless both classes are present.
    """
    n_bugs, n_fixed = bugs.agg(count("*"), count_if(col("label") == 1)).collect()[0]
    spark = warehouse.spark
    evidence = create_local_df(spark, [], EVIDENCE.schema)
    coefficients = {}
    with scratch_scope(), warehouse.change() as transaction:
        if 0 < n_fixed < n_bugs:
            values = bugs.unpivot("label", INPUT_COLUMNS, "input", "value").where(
                "value IS NOT NULL"
            )
            counts = struct(
                count("*").alias("bugs"), F.sum("label").alias("fixed")
            ).alias("record")
            value_counts = materialize(
                values.groupBy("input", "value").agg(counts), "records"
            )
            leave_one_out_woe = {
                name: _weight_of_evidence(col(name), n_fixed / n_bugs, 1, col("label"))
                for name in INPUT_COLUMNS
            }
            encoded = materialize(
                _encode_inputs(bugs, value_counts, "record").withColumns(
                    leave_one_out_woe
                ),
                "evidence",
            )
            model = LogisticRegression().fit_rows(encoded, INPUT_COLUMNS, n_bugs)
            coefficients = {**model.weights, "intercept": model.intercept}
            evidence = value_counts.withColumn(
                "evidence", _weight_of_evidence(col("record"), n_fixed / n_bugs)
            )
        transaction.replace(EVIDENCE, evidence)
        transaction.replace(
            WEIGHTS,
            create_local_df(spark, coefficients.items(), WEIGHTS.schema).coalesce(1),
        )


def score(bugs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score ``with_filing_inputs`` output with the saved model, adding a ``probability`` column."""
    weights = dict(sorted(warehouse.read(WEIGHTS).collect()))
    model = (
        LinearModel(intercept=weights.pop("intercept"), weights=weights)
        if weights
        else None
    )
    return score_with(
        model,
        _encode_inputs(bugs, warehouse.read(EVIDENCE), "evidence").fillna(
            0.0, INPUT_COLUMNS
        ),
    )


def _weight_of_evidence(
    counts: Column,
    base_rate: float,
    excluded_bugs: int = 0,
    excluded_fixed: Column | int = 0,
) -> Column:
    n_fixed = counts["fixed"] - excluded_fixed
    n_bugs = counts["bugs"] - excluded_bugs
    odds = (n_fixed + _SMOOTHING_WEIGHT * base_rate) / (
        n_bugs - n_fixed + _SMOOTHING_WEIGHT * (1 - base_rate)
    )
    return coalesce(log(odds) - math.log(base_rate / (1 - base_rate)), lit(0.0))


def _encode_inputs(
    bugs: DataFrame, lookup_table: DataFrame, encoding_col: str
) -> DataFrame:
    """Replace each input column of ``bugs`` with ``encoding_col`` from the matching row of ``lookup_table``."""
    dimensions = [
        (
            lookup_table.where(col("input") == name).selectExpr(
                f"value AS {name}", f"{encoding_col} AS _{name}"
            ),
            name,
        )
        for name in INPUT_COLUMNS
    ]
    joined = join_dimensions(bugs, *dimensions, how="left").drop(*INPUT_COLUMNS)
    return joined.withColumnsRenamed({f"_{name}": name for name in INPUT_COLUMNS})
