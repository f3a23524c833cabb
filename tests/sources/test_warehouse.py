import random

import pytest
from pyspark.sql.functions import col, isnull, when

from fixcast.errors import CommitConflictError, ConstraintError, MissingTableError
from fixcast.session import create_local_df
from fixcast.sources.warehouse import MAX_PENDING_UPSERTS, Table, Warehouse
from tests.support import rows

NOTES = Table("notes", "id bigint, note string", ("id",))
OTHERS = Table("others", "id bigint")


def make_notes(spark, *records):
    return create_local_df(spark, records, NOTES.schema)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.path)


def test_missing_table_raises_and_create_is_idempotent(spark, warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(NOTES)
    with warehouse.change() as txn:
        txn.append(NOTES, make_notes(spark, (1, "a")))
    with warehouse.change() as txn:
        txn.create(NOTES, OTHERS)
    assert rows(warehouse.read(NOTES)) == [(1, "a")]
    assert warehouse.read(OTHERS).dtypes == [("id", "bigint")]
    with pytest.raises(ConstraintError), warehouse.change() as txn:
        txn.create(Table("notes", "id int"))


def test_append_resolves_columns_by_name_or_position_and_casts(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(
            NOTES,
            create_local_df(
                spark, [("a", "x", "010")], "note string, unused string, id string"
            ),
        )
        txn.append(
            NOTES,
            create_local_df(spark, [(2, 3)], "note int, id int"),
            by_position=True,
        )
    assert rows(reopen_warehouse(warehouse).read(NOTES)) == [(2, "3"), (10, "a")]


def test_failed_commit_leaves_warehouse_unchanged(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace(NOTES, make_notes(spark, (1, "old")))
    with pytest.raises(Exception, match="lost"), warehouse.change() as txn:
        txn.replace(NOTES, make_notes(spark, (2, "new")))
        txn.mark("step", 2)
        txn.replace(OTHERS, spark.range(1).selectExpr("raise_error('lost') AS id"))
    for snapshot in (warehouse, reopen_warehouse(warehouse)):
        assert (
            rows(snapshot.read(NOTES)),
            snapshot.mark("step"),
            snapshot.has(OTHERS),
        ) == ([(1, "old")], None, False)


def test_concurrent_writer_raises_commit_conflict(warehouse):
    second_writer = reopen_warehouse(warehouse)
    with warehouse.change() as txn:
        txn.mark("winner", "first")
    with pytest.raises(CommitConflictError), second_writer.change() as txn:
        txn.mark("winner", "second")
    assert reopen_warehouse(warehouse).mark("winner") == "first"


def test_upserts_and_deletes_match_dict_semantics_across_compaction(spark, warehouse):
    rng, expected = random.Random(6), {}
    for step in range(MAX_PENDING_UPSERTS + 3):
        changes = {
            key: rng.choice(["delete", None, f"step {step}"])
            for key in rng.sample(range(12), 5)
        }
        with warehouse.change() as txn:
            txn.upsert(
                NOTES,
                make_notes(spark, *changes.items()).coalesce(1),
                deleted=col("note") == "delete",
            )
        expected = {
            key: note
            for key, note in {**expected, **changes}.items()
            if note != "delete"
        }
        assert rows(warehouse.read(NOTES)) == sorted(expected.items())


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(
            NOTES, spark.range(20_000).selectExpr("id", "md5(string(id)) AS note")
        )
    base_files = set(warehouse.read(NOTES).inputFiles())
    num_upserts = MAX_PENDING_UPSERTS + 2
    for step in range(num_upserts):
        with warehouse.change() as txn:
            txn.upsert(
                NOTES,
                make_notes(spark, (step, None), (-1, str(step))).coalesce(1),
                deleted=isnull("note"),
            )
    assert base_files < set(warehouse.read(NOTES).inputFiles())
    assert len(warehouse.read(NOTES).inputFiles()) == len(base_files) + 2
    assert rows(warehouse.read(NOTES).where(col("id") < num_upserts)) == [
        (-1, str(num_upserts - 1))
    ]


def test_time_travel_reads_earlier_versions(spark, warehouse):
    for record in [(1, "a"), (2, "b")]:
        with warehouse.change() as txn:
            txn.append(NOTES, make_notes(spark, record))
    assert rows(warehouse.as_of(1).read(NOTES)) == [(1, "a")]
    assert rows(warehouse.written_since(NOTES, warehouse.as_of(1))) == [(2, "b")]


def test_append_routed_writes_rows_to_multiple_tables(spark, warehouse):
    route = when(col("id") == 1, NOTES.name).otherwise(OTHERS.name)
    with warehouse.change() as txn:
        txn.append_routed([NOTES, OTHERS], make_notes(spark, (1, "a"), (2, "b")), route)
    assert (rows(warehouse.read(NOTES)), rows(warehouse.read(OTHERS))) == (
        [(1, "a")],
        [(2,)],
    )


def test_upsert_into_clone_leaves_source_unchanged(spark, warehouse, tmp_path):
    make_notes(spark, (1, "a")).write.parquet(str(tmp_path / "source"))
    with warehouse.change() as txn:
        txn.clone(NOTES, str(tmp_path / "source"))
    with warehouse.change() as txn:
        txn.upsert(NOTES, make_notes(spark, (1, "b")))
    assert rows(warehouse.read(NOTES)) == [(1, "b")]
    assert rows(spark.read.parquet(str(tmp_path / "source"))) == [(1, "a")]
