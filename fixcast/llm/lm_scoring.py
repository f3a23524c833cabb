"""Language model scoring: measure how well a corpus-trained model predicts each text. Noise has high bits per byte."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, octet_length

from fixcast.llm.buffers import Words, binary_array, lengths_to_offsets
from fixcast.llm.columns import coalesce_to_empty
from fixcast.llm.context_tree import build_code_length_table
from fixcast.llm.key_tables import KeyTable, count_keys, sum_weights
from fixcast.session import run_concurrently
from fixcast.sources.scratch import ScratchFolder


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = 4,
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``held_out`` and likelihood scores for each row's full ``text``, with A-Z lowercased.

    Two models are trained on all rows that are not ``held_out`` and are frozen during scoring:

    - Context-tree weighting with up to ``depth`` bytes of context produces ``score``, the log10 probability of the
      text's UTF-8 bytes plus an end-of-sequence (EOS) marker, and ``bits_per_byte``, which counts EOS as one byte.
    - A baseline unigram model with add-one smoothing produces ``base_score``. ``n_tokens`` counts the words, split
      on ASCII whitespace, plus EOS; ``n_known`` counts those seen among the ``train_tokens`` training tokens.

    At most ``broadcast_bytes`` of each model are broadcast, which only affects performance. Null or empty text is
    scored as EOS alone, and a null ``held_out`` is treated as false. Duplicate rows are each used for training and
    scored, regardless of id. With no training rows, every byte costs 8 bits. Empty input returns an empty DataFrame.
    Other columns are ignored.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), coalesce_to_empty("text").alias("text")
    )
    code_lengths, (unigrams, train_tokens) = run_concurrently(
        docs.sparkSession,
        [
            lambda: build_code_length_table(texts, depth),
            lambda: _build_unigram_table(texts),
        ],
    )
    texts_with_size = texts.withColumn("n_bytes", octet_length("text").cast("long") + 1)
    return sum_weights(
        texts_with_size, [unigrams, code_lengths], broadcast_bytes
    ).select(
        "doc_id",
        "held_out",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-math.log10(2) * col("code_bits")).alias("score"),
        (col("code_bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _build_unigram_table(texts: DataFrame) -> tuple[KeyTable, int]:
    count = col("count")
    token_counts, stats = ScratchFolder(texts.sparkSession, "unigrams").keep_measured(
        count_keys(texts, _tokenize, "binary"),
        total=coalesce(F.sum(count), lit(0)),
        distinct=count_if(count > 0),
    )
    weights = {
        "n_tokens": lit(1.0),
        "n_known": (count > 0).cast("double"),
        "base_score": log10((count + 1) / (stats["total"] + stats["distinct"] + 1)),
    }
    return (
        KeyTable(
            token_counts.withColumns(weights).drop("count"), _tokenize, tuple(weights)
        ),
        stats["total"],
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty token as the EOS marker."""
    words = Words.of(texts)
    lengths = np.insert(words.ends - words.starts, words.bounds[1:], 0)
    return binary_array(
        words.data[words.in_word], lengths_to_offsets(lengths)
    ), words.bounds + np.arange(len(words.bounds))
