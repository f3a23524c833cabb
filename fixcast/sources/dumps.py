"""Flatten the tracker's nested JSON and XML history dumps into change-log rows.

Spark's parsers stop after the first value and ignore trailing content. To detect this, each body is
wrapped in an envelope whose end marker is only reached if the body is exactly one complete document.
A JSON body is placed in an array between two sentinels containing its SHA-256 digest, so the body
cannot forge the marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_json,
    from_xml,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    when,
)

from fixcast.functions.text import split_comma_separated, parse_integer
from fixcast.operators.skew import ensure_parallelism
from fixcast.sources import unusual_xml

UPDATE_COLUMNS = [
    "dump_id",
    "update_no",
    "source_table",
    "bug_id",
    "what",
    "changed_at",
    "who",
]

_JSON_ENVELOPE = """
    body array<struct<seal: string, reports: array<struct<
        id: bigint, updates: array<struct<when: bigint, what: string, who: bigint>>>>>>,
    broken string"""
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_XML_ENVELOPE = """
    reports array<struct<report: array<struct<
        _id: string, update: array<struct<when: string, what: string, who: string>>>>>>,
    ended boolean, broken string"""
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "broken",
    "ignoreSurroundingSpaces": "false",
}
_XML_DOCUMENT = r"(?s)\A﻿?(?:<\?xml [^>]*\?>)?\s*+(<reports\b(?:.*</reports>|/>))\s*+\z"
# Matches markup the tracker does not emit: unknown tags, attributes or declarations, or elements nested in a value.
_XML_FALLBACK_PATTERN = r'<(?!/?(?:reports|report|update|when|what|who)/?>|report id="[^"<]*+"/?>|\?xml )|<(?:when|what|who)>[^<]*+<[^/]'


def parse_dumps(dumps: DataFrame, dump_format: str) -> DataFrame:
    """Parse each dump of the given format into an ``updates`` array in document order, or null if malformed."""
    selected_dumps = ensure_parallelism(
        dumps.where(col("dump_format") == dump_format),
        "dump_id",
        bytes_per_task=500_000,
    )
    body, document = col("body"), col("document")
    if dump_format == "json":
        parsed = selected_dumps.withColumn("document", _parse_json(body))
        updates = _json_updates(document, body)
    else:
        flagged = selected_dumps.withColumn(
            "is_unusual", body.rlike(_XML_FALLBACK_PATTERN)
        )
        needs_fallback = col("is_unusual")
        parsed = flagged.withColumn("document", _parse_xml(when(~needs_fallback, body)))
        updates = coalesce(
            _xml_updates(document),
            unusual_xml.parse_xml_updates(when(needs_fallback, body)),
        )
    return parsed.select(
        "dump_id", "source_table", "dump_format", updates.alias("updates")
    )


def explode_updates(parsed: DataFrame) -> DataFrame:
    """Explode the output of ``parse_dumps`` into one row per update, numbered from 1 within each dump."""
    updates = parsed.select(
        "dump_id", "source_table", posexplode("updates").alias("index", "update")
    )
    return updates.selectExpr("*", "index + 1 AS update_no", "update.*").select(
        UPDATE_COLUMNS
    )


def explode_cc_addresses(updates: DataFrame) -> DataFrame:
    """Explode CC updates into one row per address. An update without addresses still produces one row."""
    addresses = split_comma_separated(col("what"))
    exploded = updates.select(
        "*", posexplode_outer(addresses).alias("index", "address")
    )
    return exploded.selectExpr(
        "dump_id",
        "update_no",
        "coalesce(index, 0) + 1 AS entry",
        "bug_id",
        "if(what IS NULL, NULL, coalesce(address, '')) AS what",
        "changed_at",
        "who",
    )


def _parse_json(body: Column) -> Column:
    sentinel = concat(lit('{"seal":"'), sha2(body, 256), lit('"}'))
    envelope = concat(
        lit('{"body":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    return from_json(envelope, _JSON_ENVELOPE, _JSON_OPTIONS)


def _json_updates(document: Column, body: Column) -> Column:
    start_sentinel, payload, end_sentinel = (
        get(document["body"], index) for index in range(3)
    )
    digest = sha2(body, 256)
    has_valid_envelope = (
        (size(document["body"]) == 3)
        & (start_sentinel["seal"] == end_sentinel["seal"])
        & (end_sentinel["seal"] == digest)
    )
    return when(
        document["broken"].isNull() & has_valid_envelope,
        _flatten_updates(payload["reports"], "id", "updates"),
    )


def _parse_xml(body: Column) -> Column:
    root = regexp_extract(body, _XML_DOCUMENT, 1)
    envelope = concat(lit("<body>"), root, lit("<ended>true</ended></body>"))
    return from_xml(envelope, _XML_ENVELOPE, _XML_OPTIONS)


def _xml_updates(document: Column) -> Column:
    reports = coalesce(get(document["reports"], 0)["report"], array())
    raw_updates = _flatten_updates(reports, "_id", "update")
    integer_strings = concat(
        reports["_id"], raw_updates["changed_at"], raw_updates["who"]
    )
    has_valid_integers = forall(
        integer_strings, lambda text: text.isNull() | parse_integer(text).isNotNull()
    )
    is_well_formed = (
        document["broken"].isNull()
        & document["ended"]
        & (size(document["reports"]) == 1)
    )
    return when(
        is_well_formed & has_valid_integers,
        raw_updates.cast(unusual_xml.UPDATES_SCHEMA),
    )


def _flatten_updates(reports: Column, id_field: str, updates_field: str) -> Column:
    def extract_updates(report: Column) -> Column:
        return transform(
            report[updates_field],
            lambda update: struct(
                report[id_field].alias("bug_id"),
                update["what"].alias("what"),
                update["when"].alias("changed_at"),
                update["who"].alias("who"),
            ),
        )

    return coalesce(
        flatten(array_compact(transform(reports, extract_updates))), array()
    )
