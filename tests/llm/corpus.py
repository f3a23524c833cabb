"""Synthetic test corpora and pure-Python reference helpers for verifying the operators."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from fixcast.llm.queries import TOKENIZER
from fixcast.llm.tokens import resolve_tokenizer_path
from fixcast.session import create_local_df
from tests.support import physical_plan

# Synthetic edge cases: null and blank texts, unusual whitespace, and letters that ASCII lowercasing leaves unchanged.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "a a a a a a a",
    "  ÉCOLE école\x0bİstanbul\xa0ΟΔΟΣ\x1cstraße\u2028e\u0301 \u0301x  ",
    "漢字 😀😀 it's 1,234.5 <|endoftext|>#$%\x00 end.\r\n",
]


def prose(seed: int, n_words: int = 120, words_per_line: int = 20) -> str:
    """Generate lines of random words mixed with English stop words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 0
            else "".join(rng.choices("abcdefghiklmnoprstu", k=6))
        )
        for i in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return create_local_df(
        spark,
        enumerate(texts) if ids is None else zip(ids, texts),
        "doc_id bigint, text string",
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map columns whose names need quoting or may collide with an operator's internal columns."""
    extra_columns = [
        *names,
        "count",
        "row",
        "key",
        "pos",
        "col",
        "_salt",
        "_own_0",
        "a.b",
    ]
    return df.select(
        "*", *[create_map(lit(name), lit(1)).alias(name) for name in extra_columns]
    )


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(text: str | None, end_id: int, name: str = TOKENIZER) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def id_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(id_bytes(ids))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
