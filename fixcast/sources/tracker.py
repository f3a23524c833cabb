"""Schemas and readers for the bug tracker tables: one report per bug, and one change log per field."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fixcast.errors import MissingTableError
from fixcast.sources.files import Folder
from fixcast.sources.warehouse import Table, Warehouse

LOG_SCHEMA = "bug_id bigint, what string, changed_at bigint, who bigint"
REPORT_SCHEMA = "bug_id bigint, current_resolution string, current_status string, opening bigint, reporter bigint"

# Maps the source names used in exports and dumps to log table names.
LOG_OF_SOURCE = {
    "resolution": "resolution_log",
    "assigned_to": "assigned_to_log",
    "cc": "cc_log",
    "product": "product_log",
    "op_sys": "op_sys_log",
    "component": "component_log",
    "bug_status": "status_log",
    "priority": "priority_log",
    "severity": "severity_log",
}
LOGS = tuple(LOG_OF_SOURCE.values())
# In these logs each row overwrites the field's value; in the CC log it appends to a list.
SINGLE_VALUE_LOGS = tuple(name for name in LOGS if name != "cc_log")
# Archived change histories. ``pasted_dumps`` covers free-text fields, whose values may span multiple lines.
DUMPS = ("history_dumps", "pasted_dumps")

SCHEMAS = {
    "bug_reports": REPORT_SCHEMA,
    **dict.fromkeys(LOGS, LOG_SCHEMA),
    "export_lines": "file_id bigint, line_no bigint, source_table string, exported_at bigint, line string",
    **dict.fromkeys(
        DUMPS, "dump_id bigint, source_table string, dump_format string, body string"
    ),
}

# Warehouse copies of the tracker tables. Ingested reports have provenance columns identifying their source line.
STORED_REPORTS = Table(
    "bug_reports",
    f"{REPORT_SCHEMA}, origin string, exported_at bigint, file_id bigint, line_no bigint",
    ("bug_id",),
)
STORED_LOGS = {name: Table(name, LOG_SCHEMA) for name in LOGS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table may be a single file or a directory."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(
                f"There is no table {name} in {data_dir}."
            ) from error
        raise


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the path and file metadata of ``data_dir`` for change detection."""
    return hashlib.sha256(
        repr((str(data_dir), Folder(spark, data_dir).stamps())).encode()
    ).hexdigest()


class Tracker:
    """Provides access to reports and logs by table name, independent of where they are stored."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = table

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Tracker:
        """Create a tracker over ``data_dir``, which is either a warehouse or a directory of Parquet tables."""
        if warehouse := Warehouse.find(spark, data_dir):
            return cls.in_warehouse(warehouse)
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> Tracker:
        """Create a tracker over the warehouse tables, including all merged deliveries."""
        tables = {STORED_REPORTS.name: STORED_REPORTS, **STORED_LOGS}
        return cls(
            lambda name: Table(name, SCHEMAS[name]).conform(
                warehouse.read(tables[name])
            )
        )

    @property
    def reports(self) -> DataFrame:
        return self.table("bug_reports")

    def logs(self, names: Iterable[str] = LOGS) -> DataFrame:
        """Union the given logs, adding each row's table name as ``log_name``."""
        log_dfs = [
            self.table(name).selectExpr(f"'{name}' AS log_name", "*") for name in names
        ]
        return reduce(DataFrame.unionByName, log_dfs)
