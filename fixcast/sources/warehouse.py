"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, and a versioned JSON manifest then lists the directories that
make up each table. A job that fails midway therefore leaves the previous tables readable, and a job
can commit a progress marker (a *mark*) atomically with the rows it wrote. A warehouse supports one
writer at a time. Superseded directories are retained, so earlier versions can still be read.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from fixcast.errors import CommitConflictError, ConstraintError, MissingTableError
from fixcast.operators.pruning import cluster_by_key
from fixcast.session import run_concurrently, estimated_bytes, create_local_df
from fixcast.sources.files import Folder
from fixcast.sources.scratch import ScratchFolder, materialize

# Upserts are stored as deltas and merged on read. After this many they are compacted into one delta,
# or into the base table once they have reached this fraction of its size.
MAX_PENDING_UPSERTS = 8
_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class Table:
    """A table definition: name, flat schema as ``"name type, ..."``, and key columns."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the table's columns from ``df`` by name and cast them to their declared types."""
        casts = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.types.items()
        ]
        return df.selectExpr(*casts, *extra_exprs)


class Warehouse:
    """A snapshot of the tables under ``path`` as of ``version``, which defaults to the latest."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/_manifests")
        self.version = self._newest_version() if version is None else version
        self._state = {"tables": {}, "marks": {}, "published": {}}
        if self.version:
            self._state = json.loads(
                self._manifests.read_text(_manifest_name(self.version))
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str | None = None) -> Warehouse:
        """Open the warehouse at ``path``, or a temporary one scoped to the application if no path is given."""
        return cls(spark, path or ScratchFolder(spark, "warehouse").path)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Warehouse | None:
        """Return the warehouse at ``path``, or ``None`` if it has no commits."""
        warehouse = cls(spark, path)
        return warehouse if warehouse.version else None

    def as_of(self, version: int) -> Warehouse:
        return Warehouse(self.spark, self.path, version)

    def tables(self) -> dict[str, Table]:
        entries = self._state["tables"].items()
        return {
            name: Table(name, entry["schema"], tuple(entry["key"]))
            for name, entry in entries
        }

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of the marker ``name``."""
        return self._state["marks"].get(name, default)

    def published(self, name: str) -> str:
        """Return the current directory of the published artifact ``name``."""
        if name not in self._state["published"]:
            raise MissingTableError(f"No {name} have been published in {self.path}.")
        return f"{self.path}/{self._state['published'][name]}"

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later commits."""
        entry = self._entry(table)
        base_df = self._scan(table.schema, entry["rows"], entry["linked"])
        if not entry["upserts"]:
            return base_df
        changes_df = self._pending(table)
        return _apply_changes(
            table,
            base_df,
            (
                _get_latest_changes(table, changes_df)
                if len(entry["upserts"]) > 1
                else changes_df
            ),
        )

    def written_since(self, table: Table, snapshot: Warehouse) -> DataFrame:
        """Return the rows that were appended, upserted, deleted or rewritten after ``snapshot``."""
        current_entry = self._entry(table)
        previous_entry = snapshot._entry(table)
        previous_folders = {*previous_entry["rows"], *previous_entry["upserts"]}
        new_folders = [
            folder
            for folder in current_entry["rows"] + current_entry["upserts"]
            if folder not in previous_folders
        ]
        return self._scan(table.schema, new_folders)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction. On exit, its staged writes run concurrently and are committed atomically."""
        txn = Transaction(self, copy.deepcopy(self._state))
        yield txn
        run_concurrently(self.spark, txn.writes)
        if txn.state == self._state:
            return
        try:
            self._manifests.publish_text(
                _manifest_name(self.version + 1), json.dumps(txn.state, indent=1)
            )
        except FileExistsError as error:
            raise CommitConflictError(
                f"Another job changed {self.path}; run this one again."
            ) from error
        self.version, self._state = self.version + 1, txn.state

    def _newest_version(self) -> int:
        """Binary-search the contiguous versions for the latest, to avoid listing a long-running stream's manifests."""
        upper_bound = 1
        while self._manifests.has(_manifest_name(upper_bound)):
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            key=lambda version: not self._manifests.has(_manifest_name(version)),
        )

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise MissingTableError(f"There is no table {table.name} in {self.path}.")
        return self._state["tables"][table.name]

    def _pending(self, table: Table) -> DataFrame:
        return self._scan(
            f"{table.schema}, _deleted boolean, _version bigint",
            self._entry(table)["upserts"],
        )

    def _scan(
        self, schema: str, folders: list[str], linked_paths: Iterable[str] = ()
    ) -> DataFrame:
        paths = [*linked_paths, *(f"{self.path}/{folder}" for folder in folders)]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction:
    """The staged writes of one commit on top of the snapshot ``before``. Each creates its table if needed."""

    def __init__(self, warehouse: Warehouse, state: dict):
        self.before = warehouse
        self.state = state
        self.writes: list[Callable[[], None]] = []

    def create(self, *tables: Table) -> None:
        """Create the tables that do not exist yet."""
        for table in tables:
            self._entry(table)

    def clear(self, *tables: Table) -> None:
        """Truncate the tables."""
        for table in tables:
            self._entry(table).update(linked=[], rows=[], upserts=[])

    def mark(self, name: str, value: Any) -> None:
        """Store a JSON-serializable marker with this commit, such as a job's progress."""
        self.state["marks"][name] = value

    def clone(self, table: Table, path: str) -> None:
        """Initialize ``table`` as a shallow clone of the Parquet data at ``path``, whose files must not change."""
        self.clear(table)
        self._entry(table)["linked"].append(Folder(self.before.spark, path).full_path())

    def replace(self, table: Table, df: DataFrame) -> None:
        self.clear(table)
        self.append(table, df)

    def append(self, table: Table, df: DataFrame, by_position: bool = False) -> None:
        """Append rows, matching their columns to the table's by name or by position."""
        named_df = df.toDF(*table.columns) if by_position else df
        self._entry(table)["rows"].append(self._write(table, table.conform(named_df)))

    def append_routed(
        self, tables: Iterable[Table], df: DataFrame, table_name_col: Column
    ) -> None:
        """Append each row to the table named by ``table_name_col``, in a single pass over ``df``."""
        entries = {table.name: self._entry(table) for table in tables}
        folder, path = self._new_folder("routed")

        def write_partitions() -> None:
            df.withColumn("table", table_name_col).write.partitionBy("table").parquet(
                path
            )
            for name in Folder(self.before.spark, path).names():
                if name.startswith("table="):
                    entries[name.removeprefix("table=")]["rows"].append(
                        f"{folder}/{name}"
                    )

        self.writes.append(write_partitions)

    def upsert(
        self, table: Table, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert rows by key, and delete those for which ``deleted`` is true.

        Keys must be unique in ``df``. Only the changed rows are written, except during compaction.
        """
        flagged_df = df.withColumn(
            "_deleted", lit(False) if deleted is None else deleted.eqNullSafe(True)
        )
        changes_df = table.conform(
            flagged_df, "_deleted", f"{self.before.version + 1}L AS _version"
        )
        entry = self._entry(table)
        if len(entry["upserts"]) < MAX_PENDING_UPSERTS:
            entry["upserts"].append(self._write(table, changes_df))
            return
        base_df = self.before._scan(table.schema, entry["rows"], entry["linked"])
        pending_df = self.before._pending(table)
        merged_df = _get_latest_changes(table, pending_df.union(changes_df))
        if estimated_bytes(pending_df) < estimated_bytes(base_df) * _COMPACTION_RATIO:
            entry["upserts"] = [self._write(table, merged_df)]
        else:
            self.replace(
                table,
                cluster_by_key(
                    _apply_changes(table, base_df, materialize(merged_df, "upserts")),
                    *table.key,
                ),
            )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace the artifact ``name`` with the files that ``write_fn`` writes to a new directory."""
        self.state["published"][name], path = self._new_folder(name)
        self.writes.append(lambda: write_fn(path))

    def _entry(self, table: Table) -> dict:
        empty_entry = {
            "schema": table.schema,
            "key": list(table.key),
            "linked": [],
            "rows": [],
            "upserts": [],
        }
        entry = self.state["tables"].setdefault(table.name, empty_entry)
        if entry["schema"] != table.schema:
            raise ConstraintError(
                f"The stored table {table.name} has other columns: {entry['schema']}."
            )
        return entry

    def _new_folder(self, name: str) -> tuple[str, str]:
        folder = f"{name}/{self.before.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        return folder, f"{self.before.path}/{folder}"

    def _write(self, table: Table, df: DataFrame) -> str:
        folder, path = self._new_folder(table.name)
        self.writes.append(lambda: df.write.parquet(path))
        return folder


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _get_latest_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    value_cols = [name for name in changes_df.columns if name not in table.key]
    latest_change = max_by(struct(*value_cols), "_version").alias("newest")
    return (
        changes_df.groupBy(*table.key).agg(latest_change).select(*table.key, "newest.*")
    )


def _apply_changes(
    table: Table, base_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    unchanged_df = base_df.join(changes_df, list(table.key), "left_anti").select(
        table.columns
    )
    return unchanged_df.union(changes_df.where(~col("_deleted")).select(table.columns))
