from functools import partial

from fixcast.functions.encoding import (
    OS_FAMILIES,
    encode,
    encode_by_keyword,
    first_keyword,
)
from tests.support import evaluate


def test_unknown_values_encode_to_null_or_default(spark):
    values = ["a", "A", "a ", "", None]
    codes = {"a": 1, "": 2}
    assert evaluate(spark, partial(encode, codes=codes), values) == [
        1,
        None,
        None,
        2,
        None,
    ]
    assert evaluate(spark, partial(encode, codes=codes, default=0), values) == [
        1,
        0,
        0,
        2,
        0,
    ]


def test_encode_by_keyword_uses_leftmost_match(spark):
    expected = {
        "Mac on Windows": 2,
        "Unix All": 4,
        "Allora": 6,
        "windows": 0,
        "x" * 50_000 + "Linux": 3,
        None: 0,
    }
    for codes in (OS_FAMILIES, dict(reversed(OS_FAMILIES.items()))):
        assert evaluate(
            spark, partial(encode_by_keyword, codes=codes), expected
        ) == list(expected.values())


def test_first_keyword_matches_literally_and_prefers_longest(spark):
    extract_keyword = partial(first_keyword, keywords=["C", "C++", "a.b", "OS X"])
    assert evaluate(
        spark, extract_keyword, ["in C++", "in C+", "axb", "a.b", "OS X"]
    ) == ["C++", "C", None, "a.b", "OS X"]


def test_empty_mapping_encodes_all_values_as_zero(spark):
    assert evaluate(spark, partial(encode_by_keyword, codes={}), ["a", "", None]) == [
        0,
        0,
        0,
    ]
