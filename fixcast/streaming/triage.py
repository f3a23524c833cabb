"""Score open bugs as their reports arrive, using the features available at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, size
from pyspark.sql.streaming import DataStreamWriter

from fixcast.functions.outcomes import is_open
from fixcast.jobs import bug_facts, dictionaries, rates
from fixcast.jobs.build import BugTables
from fixcast.jobs.features import FeatureSet
from fixcast.models import naive_bayes
from fixcast.models.base import score_with
from fixcast.operators.pruning import cluster_by_key, build_pruning_filter
from fixcast.operators.scaling import SCALING_SCHEMA, Scaler
from fixcast.operators.skew import join_dimensions
from fixcast.session import create_local_df
from fixcast.sources.scratch import materialize
from fixcast.sources.tracker import Tracker
from fixcast.sources.warehouse import Transaction, Table, Warehouse
from fixcast.streaming.sink import build_warehouse_writer

PARAMETERS = Table("scoring_parameters", naive_bayes.PARAMETER_SCHEMA)
SCALING = Table("scoring_scaling", SCALING_SCHEMA)
CODES = Table("scoring_codes", dictionaries.CATEGORY_CODES.schema)
RATES = rates.rate_table("scoring_reporters", "reporter")
PLACEMENTS = Table(
    "scoring_placements", "bug_id bigint, product string, component string"
)
SCORES = Table(
    "triage_scores",
    "bug_id bigint, known_features int, probability double",
    ("bug_id",),
)
# The features that can be available while a bug is still open.
_FILING_FEATURES = ["product", "component", "success_reporter"]


def fit_and_save_model(tracker: Tracker, warehouse: Warehouse) -> None:
    """Fit naive Bayes on the closed bugs and save it with the lookup tables needed for scoring."""
    spark = warehouse.spark
    tables = BugTables.derived(tracker)
    features = FeatureSet.fitted_on_all(tables)
    model = features.naive_bayes()
    params_by_table = {
        PARAMETERS: model.parameters() if model else [],
        SCALING: features.scaler.rows(),
    }
    with warehouse.change() as txn:
        for table, rows in params_by_table.items():
            txn.replace(table, create_local_df(spark, rows, table.schema).coalesce(1))
        txn.replace(CODES, dictionaries.fit_category_codes(tables.bugs))
        txn.replace(RATES, cluster_by_key(tables.reporters, "reporter_id"))
        txn.replace(
            PLACEMENTS,
            cluster_by_key(
                bug_facts.get_current_product_and_component(tracker), "bug_id"
            ),
        )
        txn.create(SCORES)


def triage_scores(streams: Tracker, warehouse: Warehouse) -> DataStreamWriter:
    """Append a score for each incoming open report, using the tables saved by ``fit_and_save_model``."""
    model = naive_bayes.NaiveBayesModel.from_parameters(
        warehouse.read(PARAMETERS).collect()
    )
    scaler = Scaler.from_rows(warehouse.read(SCALING).collect())

    def process_batch(txn: Transaction, reports_df: DataFrame) -> None:
        features_df = lookup_filing_features(
            materialize(reports_df, "reports"), txn.before
        )
        scored_df = score_with(
            model and model.only(_FILING_FEATURES), scaler.apply(features_df)
        )
        txn.append(
            SCORES,
            scored_df.withColumn(
                "known_features", size(array_compact(array(*_FILING_FEATURES)))
            ),
        )

    open_reports_df = streams.reports.where(is_open()).selectExpr(
        "bug_id", "reporter AS reporter_id"
    )
    return build_warehouse_writer(
        open_reports_df, warehouse, SCORES.name, process_batch
    )


def lookup_filing_features(reports_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the stored bug and reporter features for each report, reading only the matching key ranges."""
    product_component_df = build_pruning_filter(reports_df.select("bug_id"))(
        warehouse.read(PLACEMENTS)
    )
    reporter_rates_df = build_pruning_filter(reports_df.select("reporter_id"))(
        warehouse.read(RATES)
    )
    features_df = join_dimensions(
        reports_df.join(product_component_df, "bug_id", "left"),
        *dictionaries.build_code_dimensions(warehouse.read(CODES)),
        rates.build_rate_dimension(reporter_rates_df, "reporter"),
        how="left",
    )
    return features_df.selectExpr(
        "bug_id",
        "product_code AS product",
        "component_code AS component",
        "success_reporter",
    )
