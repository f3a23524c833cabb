"""Ingest CSV exports and archived dumps into tables.

Each query writes its results to the warehouse at ``target`` (temporary by default), overwriting
the results of any previous run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fixcast.jobs import convert, load
from fixcast.jobs.build import BugTables
from fixcast.sources.csv_files import read_export_files
from fixcast.sources.tracker import DUMPS, fingerprint, read_table
from fixcast.sources.warehouse import Warehouse


def populate_database_from_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the bug tables end to end from the CSV exports alone and return each bug with its rates."""
    warehouse = Warehouse.open(spark, target)
    load.populate(
        read_table(spark, data_dir, "export_lines"),
        warehouse,
        fingerprint(spark, data_dir),
    )
    return BugTables.stored(warehouse).with_rates()


def import_csv_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import the CSV exports into one raw text table per source, quarantining malformed lines."""
    warehouse = Warehouse.open(spark, target)
    with warehouse.change() as change:
        change.clear(*load.IMPORTED_TABLES)
        load.import_lines(change, read_table(spark, data_dir, "export_lines"))
    return load.read_all(warehouse, load.RAW_TABLES).drop("exported_at")


def load_typed_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CSV exports into one typed table per source, quarantining rows with malformed IDs or timestamps."""
    return _load_typed_tables(
        read_table(spark, data_dir, "export_lines"), Warehouse.open(spark, target)
    )


def unusable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the lines it would quarantine, with the reason for each."""
    return load.unusable_lines(read_table(spark, data_dir, "export_lines"))


def convert_json_dumps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten the JSON dumps into change-log CSV files, quarantining malformed dumps."""
    dumps = read_table(spark, data_dir, "history_dumps")
    return convert.convert_dumps(dumps, "json", Warehouse.open(spark, target))


def convert_xml_dumps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten the XML dumps into change-log CSV files, quarantining malformed dumps."""
    dumps = read_table(spark, data_dir, "history_dumps")
    return convert.convert_dumps(dumps, "xml", Warehouse.open(spark, target))


def clean_cc_lists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert the watcher history dumps to CSV files with one address per row."""
    dumps = read_table(spark, data_dir, "history_dumps")
    return convert.clean_watchers(dumps, Warehouse.open(spark, target))


def import_converted_dumps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert all dumps, including pasted text, to CSV files, load them, and return the typed change records."""
    warehouse = Warehouse.open(spark, target)
    dumps = reduce(
        DataFrame.union, [read_table(spark, data_dir, name) for name in DUMPS]
    )
    for dump_format in convert.FORMATS:
        convert.convert_dumps(dumps, dump_format, warehouse)
    lines = read_export_files(
        spark, *[warehouse.published(f"{name}_dumps") for name in convert.FORMATS]
    )
    return _load_typed_tables(lines, warehouse).select(
        "source_table", "bug_id", "what", "changed_at", "who"
    )


def _load_typed_tables(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    with warehouse.change() as change:
        change.clear(*load.LOADED_TABLES)
        load.load_lines(change, lines)
    return load.read_all(warehouse, load.TYPED_TABLES)
