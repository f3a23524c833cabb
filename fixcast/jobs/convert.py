"""Convert history dumps into the CSV format expected by the import job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from fixcast.sources import dumps as dump_source
from fixcast.sources.csv_files import write_log_files
from fixcast.sources.scratch import materialize
from fixcast.sources.warehouse import Table, Warehouse

FORMATS = ("json", "xml")


def quarantine_table(name: str) -> Table:
    """Return the quarantine table for unparseable dumps from the conversion published as ``name``."""
    return Table(
        f"quarantined_{name}",
        "dump_id bigint, source_table string, dump_format string",
        ("dump_id",),
    )


def convert_dumps(
    dumps_df: DataFrame, dump_format: str, warehouse: Warehouse
) -> DataFrame:
    """Publish dumps of one format as ``<format>_dumps``, with one CSV directory per source, and return the rows."""
    parsed_df = materialize(dump_source.parse_dumps(dumps_df, dump_format), "dumps")
    return _publish_dumps(
        warehouse,
        f"{dump_format}_dumps",
        parsed_df,
        dump_source.explode_updates(parsed_df),
    )


def clean_watchers(dumps_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the watcher (CC) history dumps as ``cc_dumps``, with one address per row, and return the rows."""
    watchers_df = dumps_df.where("source_table = 'cc'")
    parsed_df = reduce(
        DataFrame.union,
        [dump_source.parse_dumps(watchers_df, dump_format) for dump_format in FORMATS],
    )
    parsed_df = materialize(parsed_df, "dumps")
    cleaned_df = dump_source.explode_cc_addresses(
        dump_source.explode_updates(parsed_df)
    )
    _publish_dumps(
        warehouse,
        "cc_dumps",
        parsed_df,
        cleaned_df.selectExpr("*", "'cc' AS source_table"),
    )
    return cleaned_df


def _publish_dumps(
    warehouse: Warehouse, name: str, parsed_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    with warehouse.change() as txn:
        txn.publish(name, lambda folder: write_log_files(updates_df, folder))
        txn.replace(quarantine_table(name), parsed_df.where("updates IS NULL"))
    return updates_df
