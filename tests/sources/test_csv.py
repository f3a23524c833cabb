import gzip
import os
import random
import re

from fixcast.plans import ingest
from fixcast.sources.csv_files import read_export_files
from tests.support import LARGE_TABLE_SETTINGS, rows, session_with


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "id,what",
        *[f"{number},größe {number}" if number % 7 else "" for number in range(2000)],
        "last,line",
    ]
    (tmp_path / "cc_cleaned.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    session = session_with(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.files.maxPartitionBytes": "1000"}
    )
    result = read_export_files(session, str(tmp_path)).select(
        "line_no", "source_table", "line"
    )
    assert rows(result) == [
        (line_no, "cc", line) for line_no, line in enumerate(lines, start=1)
    ]


def test_source_table_is_derived_from_file_name(spark, tmp_path):
    for name in ("reports.csv", "op_sys_2011-03.csv", "notes.txt"):
        (tmp_path / name).write_text("id\n")
    (tmp_path / "assigned_to-7.csv.gz").write_bytes(gzip.compress(b"id\n"))
    result = read_export_files(spark, str(tmp_path)).select(
        "source_table", "line_no", "line"
    )
    assert rows(result) == [
        ("assigned_to", 1, "id"),
        ("op_sys", 1, "id"),
        ("reports", 1, "id"),
    ]


def reference_csv_records(lines, n_columns):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
    start = 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]).removesuffix("\r")
            for end in range(start + 2, len(lines) + 1)
        )
        valid_records = (
            text
            for text in candidates
            if re.fullmatch(",".join([field_pattern] * n_columns), text)
        )
        record = next(valid_records, lines[start].removesuffix("\r"))
        yield start + 1, record
        start += record.count("\n") + 1


def test_multiline_fields_match_sequential_parsing(spark, tmp_path):
    # These fragments are synthetic, and most are deliberately malformed. Some can both open and close a quoted field.
    fragments = [
        '1,"open',
        'shut",2',
        'shut"\r',
        '"',
        '",',
        '","x",',
        '",3,"x"',
        ',"',
        '","',
    ]
    fragments += ["4,plain", "", 'a""b', 'x"y']
    rng, expected = random.Random(1), []
    for file_id, header in enumerate(["id,what", "id,what,who"], start=1):
        lines = [
            header,
            *rng.choices(fragments, k=300),
            *[',"'] * 5,
            *['"', '",', ',"'] * 3,
        ]
        (tmp_path / f"cc{file_id}.csv").write_bytes("\n".join(lines).encode())
        expected += [
            (file_id, *record)
            for record in reference_csv_records(lines, header.count(",") + 1)
        ]
    session = session_with(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.files.maxPartitionBytes": "500"}
    )
    assert (
        rows(
            read_export_files(session, str(tmp_path)).select(
                "file_id", "line_no", "line"
            )
        )
        == expected
    )
    assert sum("\n" in record for _, _, record in expected) > 20


def test_file_ids_follow_name_order_regardless_of_mtime(spark, tmp_path):
    for age, name in enumerate(["z/reports-1.csv", "a/reports-2.csv", "reports-3.csv"]):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{age + 1}\n")
        os.utime(tmp_path / name, (10**9 - age, 10**9 - age))
    assert rows(read_export_files(spark, str(tmp_path)).select("file_id", "line")) == [
        (1, "1"),
        (2, "2"),
        (3, "3"),
    ]


def test_import_is_idempotent(spark, tiny_dir, warehouse):
    for query in (ingest.import_csv_exports, ingest.load_typed_records):
        assert rows(query(spark, tiny_dir, warehouse.path)) == rows(
            query(spark, tiny_dir, warehouse.path)
        )
