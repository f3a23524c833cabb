"""Generate a small bug tracker dataset with frequent data quality issues of every kind and skewed keys.

Each key type has one hot key that holds a third of the rows.
All names, email addresses and malformed lines are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import random

from fixcast.sources.tracker import LOG_OF_SOURCE

# "～" sorts before "\U0001f41b" by code point, but after it in UTF-16.
_VALUES = {
    "resolution_log": ["FIXED", "FIXED", "WONTFIX", "INVALID", "fixed", ""],
    "assigned_to_log": [f"dev{number}@x.example" for number in range(9)]
    + ["DEV1@x.example", "É@x.example", ""],
    "cc_log": [
        "dev1@x.example",
        " Dev2@X.example ,,w@x.example",
        "é@x.example",
        "É@x.example",
        ",",
        "\tw@x",
        "",
    ],
    "product_log": ["Core", "core", "Core ", 'Tools, "extra"', "Größe", ""],
    "op_sys_log": [
        "Windows XP",
        "Mac on Windows",
        "windows",
        "Unix All",
        "Allora",
        "x" * 3000 + "Linux",
        "",
    ],
    "component_log": [f"part {number}" for number in range(20)]
    + ["～", "\U0001f41b", ""],
    "status_log": ["NEW", "ASSIGNED", "RESOLVED", "CLOSED", "closed", ""],
    "priority_log": ["P1", "P2", "P3"],
    "severity_log": ["minor", "major", " major"],
}
_STATUSES = ["RESOLVED", "CLOSED", "VERIFIED"] * 6 + [
    "NEW",
    "REOPENED",
    "resolved",
    " CLOSED",
    "",
    None,
]
_NOT_FIXED_RESOLUTIONS = ["WONTFIX", "INVALID"] * 4 + [
    "DUPLICATE",
    "duplicate",
    "fixed",
    "",
    None,
]
_BAD_NUMBERS = [
    "abc",
    "1e3",
    "1.0",
    "2011-01-01",
    " ",
    "\t7",
    "9" * 19,
    "٧",
    "+",
    "0x10",
    "1_000",
    "",
]
_HOT_REPORTER, _HOT_ASSIGNEE, _HOT_BUG = 1, 2, 5
# Use few distinct timestamps so that ties are common. They cover 9- and 10-digit values and month boundaries.
_TIMESTAMPS = [978_307_200 + day * 86_400 for day in range(0, 1500, 15)] + [
    1_014_940_800,
    1_014_940_799,
]


def generate_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = _generate_history(
        rng, [-3, *range(1, 700), *range(2**40, 2**40 + 50), 2**63 - 1]
    )
    for log, values in _VALUES.items():
        timestamps = [
            rng.randrange(_TIMESTAMPS[0], 1_100_000_000, 100_000)
            for _ in range(len(tables[log]) // 3)
        ]
        tables[log] += [
            (_HOT_BUG, rng.choice([*values[:2], None]), timestamp, 3)
            for timestamp in timestamps
        ]
        tables[log] += [(_HOT_BUG, values[0], _TIMESTAMPS[9], 3)] * 100
        rng.shuffle(tables[log])
    tables["bug_reports"] = [
        row for row in tables["bug_reports"] if row[0] % 50 and row[0] != _HOT_BUG
    ]
    tables["bug_reports"].append((_HOT_BUG, "FIXED", "CLOSED", _TIMESTAMPS[9], 3))
    return {**tables, "export_lines": _generate_export_lines(rng, tables)}


def _generate_history(rng: random.Random, bug_ids: list[int]) -> dict[str, list[tuple]]:
    def sample_user_id(hot_user_id: int) -> int:
        return hot_user_id if rng.random() < 1 / 3 else rng.randrange(1, 45)

    def inject_nulls(row: tuple) -> tuple:
        return (row[0], *[None if rng.random() < 0.025 else value for value in row[1:]])

    tables = {name: [] for name in ("bug_reports", *_VALUES)}
    for bug_id in bug_ids:
        reporter, opened_at = sample_user_id(_HOT_REPORTER), rng.choice(_TIMESTAMPS)
        resolution = (
            "FIXED"
            if rng.random() < 0.15 + reporter % 3 * 0.35
            else rng.choice(_NOT_FIXED_RESOLUTIONS)
        )
        tables["bug_reports"].append(
            inject_nulls(
                (bug_id, resolution, rng.choice(_STATUSES), opened_at, reporter)
            )
        )
        for log, values in _VALUES.items():
            initial_events = [(opened_at, reporter)] if log != "resolution_log" else []
            update_times = [
                opened_at + rng.choice([-30, -15, 0, 7, 7, 15, 15, 390]) * 86_400
                for _ in range(3)
            ]
            for timestamp, user_id in initial_events + [
                (timestamp, sample_user_id(_HOT_ASSIGNEE))
                for timestamp in update_times[: rng.randint(1, 3)]
            ]:
                n_copies = rng.choices([0, 1, 2], [3, 94, 3])[0]
                tables[log] += [
                    inject_nulls((bug_id, rng.choice(values), timestamp, user_id))
                ] * n_copies
    return tables


def _generate_export_lines(
    rng: random.Random, existing_tables: dict[str, list[tuple]]
) -> list[tuple]:
    table_by_source = {
        "reports": "bug_reports",
        **LOG_OF_SOURCE,
        "version": "priority_log",
        "Notes/old": "severity_log",
    }
    files = []
    for exported_at in (300, 100, 300):
        new_tables = _generate_history(rng, rng.choices(range(-5, 900), k=90))
        new_tables["component_log"].append((7, f"new part {len(files)}", None, None))
        for source, table in table_by_source.items():
            records = new_tables[table] + rng.sample(existing_tables[table], 20)
            files.append(
                (source, exported_at, _generate_csv_lines(rng, source, records))
            )
    files += rng.sample(files, 3)
    files += [
        ("cc", 100, ['id,"what,when,who', "1,a,2,3"]),
        ("cc", 100, [None, "1,a,2,3", ""]),
        ("product", 100, ["what,id,what,extra,opening", "first,8,second,x,5", "only"]),
        ("reports", 100, ["reporter,current_status", "1,CLOSED"]),
    ]
    return [
        (file_id, line_no, source, exported_at, line)
        for file_id, (source, exported_at, lines) in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def _generate_csv_lines(
    rng: random.Random, source: str, records: list[tuple]
) -> list[str]:
    header = (
        "id,current_resolution,current_status,opening,reporter"
        if source == "reports"
        else "id,what,when,who"
    )
    column_order = rng.sample(range(len(records[0])), len(records[0]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])

    def format_line(record: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [record[index] for index in column_order]
        )
        return buffer.getvalue()

    def format_corrupt_line(record: tuple) -> str:
        return rng.choice(
            [
                format_line((f" {record[0]:+05d} ", *record[1:])),
                format_line((rng.choice(_BAD_NUMBERS), *record[1:])),
                format_line((*record[:-1], rng.choice(_BAD_NUMBERS))),
                format_line(record).rpartition(",")[0],
                format_line(record) + ",extra",
                format_line(record) + ',"open',
                format_line(record) + ',in"side',
                format_line(header.split(",")),
                "",
            ]
        )

    return [
        format_line(header.split(",")),
        *[
            format_corrupt_line(row) if rng.random() < 0.1 else format_line(row)
            for row in records
        ],
    ]
