"""URL parsing and canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from fixcast.llm.columns import ascii_lower, let

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the referring campaign or click rather than the page.
_TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"
_PERCENT_ESCAPE = r"^%\p{XDigit}{2}"
# Percent-encoded letters, digits and - . _ ~, which are equivalent to their decoded form (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE = r"(?i)^%([46][1-9A-F]|[57][0-9A]|3[0-9]|2D|2E|5F|7E)"
_DOT_SEGMENT = r"/\.\.?(/|\z)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return ascii_lower(regexp_extract(url, _URL_PARTS, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end of the URL."""
    return regexp_extract(url, _URL_PARTS, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical URL, such as ``example.org/news?page=2``, or an empty string if ``://`` is missing.

    The scheme, user info, default port, leading ``www.``, trailing slashes, fragment and tracking parameters are
    removed, and the remaining parameters sorted. Escapes of unreserved characters are decoded, other escapes are
    upper-cased, and ``.`` and ``..`` path segments are resolved, so that these variants cannot bypass a blocklist.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = rtrim(
        let(_normalize_percent_encoding(url_path(url)), _remove_dot_segments), lit("/")
    )
    query = _normalize_percent_encoding(regexp_extract(url, _URL_PARTS, 3))
    parameters = F.filter(
        split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER)
    )
    return rtrim(
        concat(host, path, lit("?"), concat_ws("&", sort_array(parameters))), lit("?")
    )


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        hex_digits = substring(part, 2, 2)
        rest = substr(part, lit(4))
        return (
            when(
                part.rlike(_UNRESERVED_ESCAPE),
                concat(unhex(hex_digits).cast("string"), rest),
            )
            .when(
                part.rlike(_PERCENT_ESCAPE), concat(lit("%"), upper(hex_digits), rest)
            )
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve dot segments from right to left, with each ``..`` removing the next regular segment."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", acc.withField("ups", acc["ups"] + 1))
            .when(acc["ups"] > 0, acc.withField("ups", acc["ups"] - 1))
            .otherwise(acc.withField("tail", concat(lit("/"), segment, acc["tail"])))
        )

    segments = reverse(split(substr(path, lit(2)), "/"))
    resolved = aggregate(
        segments, struct(lit(0).alias("ups"), lit("").alias("tail")), merge_segment
    )["tail"]
    return when(path.rlike(_DOT_SEGMENT), resolved).otherwise(path)
