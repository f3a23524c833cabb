"""Test the dump converters against Python's standard library JSON and XML parsers."""

import csv
import json
import re
from pathlib import Path
from xml.etree import ElementTree

import pytest

from fixcast.jobs.convert import quarantine_table
from fixcast.plans import ingest
from fixcast.sources.tracker import DUMPS
from fixcast.sources.warehouse import Warehouse
from tests.support import rows, run_sql, write_tracker


def make_json_dump(update, bug_id="7"):
    return '{"reports":[{"id":1,"updates":[{"when":1}]},{"id":%s,"updates":[%s]}]}' % (
        bug_id,
        update,
    )


def make_xml_dump(update, report_attrs='id="7"'):
    return f'<reports><report id="1"><update><when>1</when></update></report><report {report_attrs}>{update}</report></reports>'


# Synthetic dumps covering edge cases and deliberately malformed input.
JSON_EDGE_CASES = [
    *[
        None,
        "",
        " ",
        "null",
        "{}",
        '{"reports":[]}',
        '{"reports":null}',
        '{"reports":[{"id":3}]}',
    ],
    *[
        make_json_dump("{}")[:-1],
        make_json_dump("{}") + "}",
        make_json_dump("{}") + "x",
        make_json_dump("{}") * 2,
        f" \n{make_json_dump('{}')}\n",
    ],
    *[
        make_json_dump("{}") + "," + make_json_dump("{}"),
        make_json_dump("{},"),
        make_json_dump("{'what':'a'}"),
        make_json_dump('{"what":"a\nb"}'),
    ],
    make_json_dump(
        '{"what":" \\u00f6\\"\\\\\\ud83d\\udc1b ","who":null,"more":{"who":[1]}},{"what":""},{"what":""}'
    ),
    make_json_dump('{"what":" A@x.example ,, b@x.example,A@x.example"},{"what":" , "}'),
    make_json_dump('{"WHAT":"other case","When":"x"}'),
    '{"broken":"no","ended":false,"reports":[{"updates":[{"who":2}],"id":5}]}',
    *[
        make_json_dump(f'{{"when":{number}}}')
        for number in ('"5"', '""', "1.0", "1e3", "true", "[1]", 2**63, -(2**63), "01")
    ],
    *[make_json_dump("{}", bug_id) for bug_id in ("null", '"x"', "2.5")],
    make_json_dump("", '"x"'),
    *[
        make_json_dump("{}") + suffix
        for suffix in (
            '],"x":[1',
            '],"ended":true} junk',
            ',{"seal":""}]}',
            '],"body":[{},{}',
        )
    ],
    make_json_dump(
        '{"what":"line one\\nline two"},{"what":"trace\\r\\n99,FIXED,4,6\\nend"}'
    ),
]
XML_EDGE_CASES = [
    *[
        None,
        "",
        "text",
        "<reports/>",
        "<reports></reports>",
        '<reports><report id="3"/></reports>',
    ],
    *[
        make_xml_dump("")[:-3],
        make_xml_dump("") + "x",
        make_xml_dump("") * 2,
        make_xml_dump("<update>"),
        make_xml_dump("<update></Update>"),
    ],
    f'<?xml version="1.0"?>\n<!-- note -->{make_xml_dump("<update/>")}\n<!-- end -->',
    make_xml_dump("<update/><update></update>\n <update>\n <who>2</who>\n </update>"),
    make_xml_dump(
        "<update><what/></update><update><what></what></update><update><what> </what></update>"
    ),
    make_xml_dump(
        "<update><what> a &amp; &lt;b&gt; &#246; </what></update><update><what><![CDATA[<c>]]></what></update>"
    ),
    make_xml_dump(
        "<update><what> &amp; </what></update><update><what>a<!-- note -->b</what></update>"
    ),
    make_xml_dump(
        '<update kind="x"><more><who>9</who></more><what lang="en">a</what><who>3</who></update><note/>'
    ),
    make_xml_dump(
        "<update><what>null</what></update><update><what>007</what></update>"
    ),
    make_xml_dump("<update><what> A@x.example ,, b@x.example</what></update>"),
    *[
        make_xml_dump(f"<update><what>{text}</what></update>")
        for text in ("a & b", "&nbsp;", "a < b")
    ],
    *[
        make_xml_dump(f"<update><when>{text}</when></update>")
        for text in ("", "x", "1.0", "1e3", "1,000", 2**63, -5, " 5 ")
    ],
    *[
        make_xml_dump("<update><who>2</who></update>", report_attrs)
        for report_attrs in ("", 'id=""', 'id="x"', "id='8' more='y'")
    ],
    make_xml_dump("", 'id="x"'),
    make_xml_dump("<update><who>2</who></update>", 'ID="7"'),
    make_xml_dump("<update><When>x</When></update>"),
    *[
        make_xml_dump(f"<update><what>a{inner}</what></update>")
        for inner in ("<note/>", "<who>1</who>")
    ],
    "<!DOCTYPE reports [<!ELEMENT reports ANY>]>" + make_xml_dump("<update/>"),
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    + make_xml_dump("<update><what>a&#13;&#10;b\nc</what></update>"),
]


def parse_integer(value):
    if value is not None and (type(value) is not int or not -(2**63) <= value < 2**63):
        raise ValueError(value)
    return value


def json_updates(body):
    for report in (json.loads(body) or {}).get("reports") or []:
        bug_id = parse_integer(report.get("id"))
        for update in report.get("updates") or []:
            yield bug_id, update.get("what"), parse_integer(
                update.get("when")
            ), parse_integer(update.get("who"))


def xml_updates(body):
    def parse_integer_text(text):
        return parse_integer(
            int(text) if text and re.fullmatch(" *[+-]?[0-9]+ *", text) else text
        )

    for report in ElementTree.fromstring(body).findall("report"):
        bug_id = parse_integer_text(report.get("id"))
        for update in report.findall("update"):
            yield bug_id, update.findtext("what"), parse_integer_text(
                update.findtext("when")
            ), parse_integer_text(update.findtext("who"))


def reference_convert_dumps(data_dir, *formats, table="history_dumps"):
    updates, quarantined = [], []
    for dump_id, source, dump_format, body in rows(
        run_sql(data_dir, f"SELECT * FROM {table}")
    ):
        if dump_format in formats:
            try:
                parsed = list(
                    {"json": json_updates, "xml": xml_updates}[dump_format](body)
                )
            except (TypeError, ValueError, ElementTree.ParseError):
                quarantined.append((dump_id, source, dump_format))
            else:
                updates += [
                    (dump_id, update_no, source, *update)
                    for update_no, update in enumerate(parsed, start=1)
                ]
    return updates, quarantined


@pytest.fixture(scope="module")
def dumps_dir(tmp_path_factory, sample_dir):
    edge_cases = (
        [("json", body) for body in JSON_EDGE_CASES]
        + [("xml", body) for body in XML_EDGE_CASES]
        + [("JSON", make_json_dump("{}"))]
    )
    edge_case_dumps = [
        (-index, "cc", *dump) for index, dump in enumerate(edge_cases, start=1)
    ]
    history_dumps, pasted_dumps = (
        rows(run_sql(sample_dir, f"SELECT * FROM {table}")) for table in DUMPS
    )
    return write_tracker(
        tmp_path_factory.mktemp("dumps"),
        history_dumps=edge_case_dumps + history_dumps,
        pasted_dumps=pasted_dumps,
    )


@pytest.mark.parametrize(
    "dump_format, query",
    [("json", ingest.convert_json_dumps), ("xml", ingest.convert_xml_dumps)],
)
def test_converted_and_quarantined_dumps_match_reference(
    spark, dumps_dir, tmp_path, dump_format, query
):
    updates, quarantined = reference_convert_dumps(dumps_dir, dump_format)
    assert rows(query(spark, dumps_dir, str(tmp_path))) == updates

    warehouse = Warehouse(spark, str(tmp_path))
    assert rows(warehouse.read(quarantine_table(f"{dump_format}_dumps"))) == quarantined
    files = Path(warehouse.published(f"{dump_format}_dumps")).glob("*/*.csv")
    assert {file.parent.name for file in files} == {
        f"source_table={update[2]}" for update in updates
    }


def test_cc_lists_explode_to_one_address_per_row_in_result_and_csv(
    spark, dumps_dir, tmp_path
):
    expected = []
    for dump_id, update_no, source, bug_id, value, *rest in reference_convert_dumps(
        dumps_dir, "json", "xml"
    )[0]:
        addresses = [
            address.strip(" ")
            for address in (value or "").split(",")
            if address.strip(" ")
        ] or [value and ""]
        if source == "cc":
            expected += [
                (dump_id, update_no, entry_no, bug_id, address, *rest)
                for entry_no, address in enumerate(addresses, start=1)
            ]
    assert rows(ingest.clean_cc_lists(spark, dumps_dir, str(tmp_path))) == expected

    csv_rows = []
    for path in Path(Warehouse(spark, str(tmp_path)).published("cc_dumps")).glob(
        "source_table=cc/*.csv"
    ):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += [
                (row["id"], row["what"], row["when"], row["who"])
                for row in csv.DictReader(file)
            ]
    expected_csv_rows = [
        tuple("" if value is None else str(value) for value in row[3:])
        for row in expected
    ]
    assert sorted(csv_rows) == sorted(expected_csv_rows)


def test_converted_dumps_round_trip_with_null_text_as_empty_string(spark, dumps_dir):
    updates = [
        update
        for table in DUMPS
        for update in reference_convert_dumps(dumps_dir, "json", "xml", table=table)[0]
    ]
    expected = [
        (source, bug_id, value or "", *rest)
        for _, _, source, bug_id, value, *rest in updates
        if bug_id is not None
    ]
    assert rows(ingest.import_converted_dumps(spark, dumps_dir)) == rows(expected)
