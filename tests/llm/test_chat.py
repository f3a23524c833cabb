import hashlib
import itertools
import random

import pytest
from pyspark.errors import PySparkException

from fixcast.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from fixcast.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf, with_clashing_columns
from tests.support import evaluate, rows

# All turns in this file are synthetic, and many deliberately imitate control strings.
TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.controls,
    "&",
    "&#60;",
    "&#38;",
    "&#91;",
    "#60;",
    "<",
    "[",
    "<|im_",
    "end|>",
    "\n",
    "é😀",
    "ok",
]


def make_turns(spark, records):
    return create_local_df(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_digests(records):
    for conv_id, group in itertools.groupby(records, key=lambda record: record[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def compute_digests(df, template=TEMPLATE, **options):
    formatted = format_conversations(df, template, **options)
    return rows(
        compute_conversation_digests(formatted, template).drop("formatted_chars")
    )


def test_escapes_turn_text_only_when_needed(spark):
    cases = {
        "a < b & [c]": "a < b & [c]",
        "a<b </s>[INST]": "a<b &#60;/s>&#91;INST]",
        "&#60; <": "&#38;#60; &#60;",
    }
    formatted = format_conversations(
        make_turns(spark, [(i, 0, "assistant", text) for i, text in enumerate(cases)])
    )
    for row, escaped in zip(
        formatted.orderBy("conv_id").collect(), cases.values(), strict=True
    ):
        assert row.text == f"<|im_start|>assistant<|im_sep|>{escaped}<|im_end|>"
        assert [
            row.text[start : start + length] for start, length in row.loss_spans
        ] == [escaped]
    assert not uses_python_udf(compute_conversation_digests(formatted))


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[INST]", "\n", "</s>", ())]
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "long </s> " * 50_000,
        *["".join(rng.choices(FRAGMENTS, k=4)) for _ in range(600)],
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>\n"]
    records = [(i // 5, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    assert compute_digests(
        make_turns(spark, rng.sample(records, len(records))), template
    ) == list(expected_digests(records))


def test_splits_long_conversation_into_parts_losslessly(any_spark):
    records = [
        (1, turn - 50, ["user", "assistant"][turn % 2], f"text {turn}")
        for turn in range(200)
    ]
    records += [
        (1, 2**62, "user", "far off"),
        (1, None, "assistant", "unnumbered"),
        (2, 0, "user", "short"),
    ]
    parts = format_conversations(make_turns(any_spark, records), max_turns=20).collect()
    assert max(part.text.count(TEMPLATE.end) for part in parts) == 20
    assert compute_digests(make_turns(any_spark, records), max_turns=20) == list(
        expected_digests(records)
    )


def test_parts_respect_max_turns_with_tied_null_and_duplicate_turns(any_spark):
    records = [(None, 0, "assistant", "again")] * 45
    records += [(1, 7, "assistant", f"tied {i:03}") for i in range(70)]
    records += [(1, 8, "assistant", "again")] * 65
    records += [(1, None, "user", f"unnumbered {i:03}") for i in range(30)]
    records += [(2, 1000 * i, "user", "just fits") for i in range(20)]
    df = make_turns(any_spark, random.Random(3).sample(records, len(records)))
    formatted = format_conversations(df, max_turns=20)
    sizes = {
        (row.conv_id, row.part): row.text.count(TEMPLATE.end)
        for row in formatted.collect()
    }
    expected = {None: [20, 20, 5], 1: [*[20] * 8, 5], 2: [20]}
    assert sizes == {
        (conv_id, part): size
        for conv_id in expected
        for part, size in enumerate(expected[conv_id])
    }
    assert rows(
        compute_conversation_digests(formatted).drop("formatted_chars")
    ) == list(expected_digests(records))
    assert not uses_python_udf(formatted)


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    records = [
        (None, 0, "user", "x"),
        (1, 0, "user", "a"),
        *[(1, 0, "user", "b")] * 2,
        (1, None, None, None),
    ]
    df = with_clashing_columns(
        make_turns(spark, reversed(records)), "part", "offset", "rendered"
    )
    assert compute_digests(df) == list(expected_digests(records))
    assert compute_digests(make_turns(spark, [])) == []


def test_parser_returns_null_for_malformed_turns(spark):
    valid = "<|im_start|>user<|im_sep|>hi<|im_end|>"
    parsed = evaluate(
        spark,
        TEMPLATE.parse,
        ["", valid + "tail", "x" + valid, valid.replace("hi", "</s>")],
    )
    assert parsed == [[], [("user", "hi"), None], [None], [None]]


def test_rejects_template_that_cannot_round_trip(spark):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(start="&")
    with pytest.raises(PySparkException, match="did not parse back"):
        format_conversations(
            make_turns(spark, [(1, 0, "user", "hi")]),
            ChatTemplate("<<a>", "|", "<a>", ()),
        ).collect()
