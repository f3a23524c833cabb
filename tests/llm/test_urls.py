import itertools
import posixpath
import string

from pyspark.sql.functions import col

from fixcast.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, evaluate_url_rules
from fixcast.llm.urls import canonical_url
from fixcast.session import create_local_df
from tests.llm.corpus import uses_python_udf
from tests.support import rows

# All URLs in this file are synthetic test data.
HOST = "a.example"


def make_urls(spark, paths):
    return create_local_df(
        spark,
        enumerate(f"http://{HOST}{path}" for path in paths),
        "page_id bigint, url string",
    )


def canonical_paths(spark, paths):
    canonical_df = make_urls(spark, paths).select(
        "page_id", canonical_url(col("url")).alias("url")
    )
    return [url.removeprefix(HOST) for _, url in rows(canonical_df)]


def test_only_unreserved_characters_are_percent_decoded(spark):
    unreserved = f"{string.ascii_letters}{string.digits}-._~"
    canonical_forms = [
        chr(code) if chr(code) in unreserved else f"%{code:02X}" for code in range(256)
    ]
    result = canonical_paths(
        spark, [f"/x%{code:02x}y?q=%{code:02X}" for code in range(256)]
    )
    assert result == [f"/x{form}y?q={form}" for form in canonical_forms]


def test_malformed_and_double_encoded_escapes_are_unchanged(spark):
    paths = ["/100%", "/%%", "/%4", "/%zz", "/%é1", "/%2541", "/a%2F..%2Fb"]
    assert canonical_paths(spark, paths) == paths


def test_dot_segment_resolution_matches_posix_normpath(spark):
    segment_lists = [
        segments
        for length in range(1, 5)
        for segments in itertools.product(["a", "b.", "...", ".", ".."], repeat=length)
    ]
    paths = [
        *["/" + "/".join(segments) for segments in segment_lists],
        "/kept" + "/down" * 50_000 + "/.." * 50_000,
    ]
    assert canonical_paths(spark, paths) == [
        posixpath.normpath(path).rstrip("/") for path in paths
    ]


def test_equivalent_urls_cannot_bypass_blocklist(spark):
    equivalent_paths = [
        "/~me/bad",
        "/%7Eme/%62ad",
        "/x/../~me/./bad/",
        "/x/%2e%2E/~me/bad",
        "/../~me/bad/y/..",
    ]
    other_paths = ["/~me/bad/..", "/~me%2Fbad", "/~me/%42ad"]
    empty_rules = create_local_df(spark, [], RULE_SCHEMA)
    result = evaluate_url_rules(
        make_urls(spark, equivalent_paths + other_paths),
        empty_rules,
        blocked_urls=make_urls(spark, equivalent_paths[1:2]),
    )
    verdicts = [verdict for _, verdict in rows(result.select("page_id", "verdict"))]
    assert verdicts == [BLOCK] * len(equivalent_paths) + [ALLOW] * len(other_paths)
    assert not uses_python_udf(result)
