"""Fallback XML parser for the rare dumps containing markup the tracker does not emit.

Spark's parser matches names case-insensitively, keeps unknown elements within a value as text, and rejects DOCTYPEs.
"""

from __future__ import annotations

import re
import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

UPDATES_SCHEMA = (
    "array<struct<bug_id: bigint, what: string, changed_at: bigint, who: bigint>>"
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_xml_updates(body: Column) -> Column:
    """Parse an XML dump into its updates in document order, or null if the body is null or malformed."""

    @arrow_udf(UPDATES_SCHEMA)
    def parse(bodies: pa.Array) -> pa.Array:
        update_type = pa.struct(
            {
                "bug_id": pa.int64(),
                "what": pa.string(),
                "changed_at": pa.int64(),
                "who": pa.int64(),
            }
        )
        return pa.array(
            [_parse_updates(body) if body else None for body in bodies.to_pylist()],
            pa.list_(update_type),
        )

    return parse(body)


def _parse_updates(body: str) -> list[tuple] | None:
    try:
        root, updates = ElementTree.fromstring(body), []
        for report in root.findall("{*}report"):
            bug_id = _parse_int(report.get("id"))
            for update in report.findall("{*}update"):
                what, when, who = (
                    _direct_text(update.find("{*}" + tag))
                    for tag in ("what", "when", "who")
                )
                updates.append((bug_id, what, _parse_int(when), _parse_int(who)))
    except (ElementTree.ParseError, ValueError):
        return None
    return updates if root.tag.rpartition("}")[2] == "reports" else None


def _direct_text(element: ElementTree.Element | None) -> str | None:
    """Concatenate the element's direct text nodes. Child elements are not in the schema and are ignored."""
    return (
        None
        if element is None
        else "".join(filter(None, [element.text, *[child.tail for child in element]]))
    )


def _parse_int(text: str | None) -> int | None:
    if text is not None and not (
        re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
    ):
        raise ValueError(f"{text!r} is no 64-bit integer.")
    return None if text is None else int(text)
