"""Benchmark decontamination: find and remove passages of test items in training documents.

The items' word windows (n-grams) are broadcast as a hash set. Each task computes a rolling hash over its documents'
words and verifies every match word by word, so the corpus is never shuffled and hash collisions cannot affect results.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_union,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fixcast.llm.buffers import Words, iter_chunks, list_array, positions_to_rows
from fixcast.llm.columns import (
    ascii_lower,
    let,
    coalesce_to_empty,
    restore_with_results,
    to_working_frame,
)
from fixcast.sources.scratch import Checkpoints, ScratchFolder

# A word is a run of digits, ASCII letters and non-ASCII characters, defined as a regex and as a byte lookup table.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS}, item_ids array<string>"
)
_INITIAL_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES_PER_WINDOW = 64
BROADCAST_BYTES = 64 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the overlap between their ``text`` and the ``text`` of any ``item_id`` in ``benchmark``.

    Matching ignores ASCII case, punctuation and whitespace. Each item is split into sliding windows of ``window``
    words; a shorter item forms a single window. A word inside any occurrence of a window counts as a hit. The result
    columns are ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), ``hit_spans`` (half-open ranges of words and of
    UTF-8 bytes), and ``clean_text`` (the text without these spans). If the benchmark's windows exceed
    ``broadcast_bytes``, the scan runs in multiple passes with the same result.

    Null or empty text has no words, in either table, and long texts are never truncated. An item without an id
    produces hits but is not listed. Duplicate items count once, duplicate documents get identical results, and an
    empty benchmark matches nothing. Other columns are preserved unless a result column has the same name.
    """
    return restore_with_results(
        docs,
        _scan_documents(docs, benchmark, window, broadcast_bytes),
        n_words=col("found.n_words"),
        n_hit=col("found.n_hit"),
        item_ids=sort_array("item_ids"),
        hit_spans=col("found.spans"),
        clean_text=_remove_spans(col("text"), col("found.spans")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, with their columns unchanged."""
    return restore_with_results(
        docs,
        _scan_documents(docs, benchmark, window, broadcast_bytes).where(
            "found.n_hit = 0"
        ),
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    size = octet_length(concat_ws(" ", "words", "item_id")) + _BYTES_PER_WINDOW
    windows, metrics = ScratchFolder(spark, "windows").keep_measured(
        _extract_benchmark_windows(benchmark, window), size=F.sum(size)
    )
    n_passes = max(1, math.ceil((metrics["size"] or 0) / broadcast_bytes))

    working_df = to_working_frame(
        docs, text=coalesce_to_empty("text"), item_ids=array().cast("array<string>")
    )
    spans = array().cast(_SPANS)
    checkpoints = Checkpoints(spark, "scanned")
    for pass_idx in range(n_passes):
        if pass_idx:
            # Checkpoint between passes so a worker holds only one shard of the windows in memory.
            working_df = checkpoints.keep(working_df)
            spans = col("found.spans")
        shard = windows.where(
            pmod(xxhash64("words", "item_id"), lit(n_passes)) == pass_idx
        )
        table = (
            shard.groupBy("words")
            .agg(collect_list("item_id").alias("item_ids"))
            .toArrow()
        )
        scan_udf = _make_scanner(spark.sparkContext.broadcast(_build_hash_sets(table)))
        working_df = working_df.withColumn("found", scan_udf("text", spans))
        working_df = working_df.withColumn(
            "item_ids", array_union("item_ids", "found.item_ids")
        )
    return working_df


def _extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def build_sliding_windows(words: Column) -> Column:
        width = least(F.size(words), lit(window))
        return transform(
            sequence(lit(0), F.size(words) - width),
            lambda start: transform(
                sequence(start, start + width - 1), lambda i: words[i]
            ),
        )

    all_words = regexp_extract_all(
        ascii_lower(coalesce_to_empty("text")), lit(_WORD), 0
    )
    windows = let(
        all_words, lambda words: when(F.size(words) > 0, build_sliding_windows(words))
    )
    return benchmark.select(
        col("item_id").cast("string"), explode(windows).alias("words")
    ).distinct()


def _build_hash_sets(windows: pa.Table) -> tuple[pa.Array, list[tuple]]:
    """Return the vocabulary and one (multiplier, hashes, word ids, item ids) tuple per window length.

    The first collision-free multiplier is used, so each hash identifies at most one window.
    """
    words = windows["words"].combine_chunks()
    item_ids = windows["item_ids"].combine_chunks()
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    lengths = pc.list_value_length(words).to_numpy()
    hash_sets = []
    for length in np.unique(lengths):
        length_mask = lengths == length
        word_ids = encoded.indices.to_numpy()[np.repeat(length_mask, lengths)]
        for multiplier in itertools.count(_INITIAL_HASH_MULTIPLIER, 2):
            hashes = pd.Index(
                _rolling_hashes(word_ids, length, multiplier)[::length].copy()
            )
            if hashes.is_unique:
                break
        hash_sets.append(
            (
                multiplier,
                hashes,
                word_ids.reshape(-1, length),
                item_ids.filter(length_mask),
            )
        )
    return encoded.dictionary, hash_sets


def _rolling_hashes(word_ids: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    word_ids, hashes = word_ids.astype(np.uint64), np.zeros(
        max(0, len(word_ids) - length + 1), np.uint64
    )
    for offset in range(length):
        hashes += word_ids[offset : offset + len(hashes)]
        hashes *= np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _make_scanner(hash_sets: Broadcast):
    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _scan(texts[chunk], earlier[chunk], *hash_sets.value)
                for chunk in iter_chunks(texts)
            ]
        )

    return scan


def _scan(
    texts: pa.Array, earlier: pa.Array, vocabulary: pa.Array, hash_sets: list[tuple]
) -> pa.Array:
    """Find window matches in a chunk of texts and merge them with the spans from earlier passes."""
    words = Words.of(texts, _WORD_BYTES)
    word_ids = (
        pc.index_in(words.array(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    base = words.bounds[pc.list_parent_indices(earlier).to_numpy()]
    prev_spans = earlier.flatten()
    starts = [base + prev_spans.field("first_word").to_numpy()]
    ends = [base + prev_spans.field("end_word").to_numpy()]
    item_ids: list[set[str]] = [set() for _ in range(len(texts))]

    for multiplier, hashes, windows, items in hash_sets:
        length = windows.shape[1]
        candidates = hashes.get_indexer(_rolling_hashes(word_ids, length, multiplier))
        start = np.flatnonzero(candidates >= 0)
        window = candidates[start]
        row = positions_to_rows(start, words.bounds)
        is_match = start + length <= words.bounds[row + 1]
        for offset in range(length):
            is_match &= word_ids[start + offset] == windows[window, offset]
        starts.append(start[is_match])
        ends.append(start[is_match] + length)
        hit_rows, hit_windows = np.divmod(
            np.unique((row * len(windows) + window)[is_match]), len(windows)
        )
        for hit_row, ids in zip(
            hit_rows, items.take(hit_windows).to_pylist(), strict=True
        ):
            item_ids[hit_row].update(ids)

    n_hit, spans = _merge_spans(
        words, np.sort(np.concatenate(starts)), np.sort(np.concatenate(ends))
    )
    columns = [
        np.diff(words.bounds),
        n_hit,
        spans,
        pa.array(map(sorted, item_ids), pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_hit", "spans", "item_ids"]
    )


def _merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping or adjacent ranges, and return each text's covered word count and merged spans."""
    rows = positions_to_rows(starts, words.bounds)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    word_base = words.bounds[rows]
    byte_base = words.byte_bounds[rows]
    fields = [
        starts - word_base,
        ends - word_base,
        words.starts[starts] - byte_base,
        words.ends[ends - 1] - byte_base,
    ]
    offsets = np.searchsorted(rows, np.arange(len(words.bounds)))
    n_hit = np.bincount(rows, ends - starts, len(words.bounds) - 1).astype(np.int64)
    return n_hit, list_array(pa.StructArray.from_arrays(fields, _SPAN_FIELDS), offsets)


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_unmatched_segments(data: Column) -> Column:
        starts = array_prepend(spans["end_byte"], lit(0).cast("long"))
        ends = array_append(spans["first_byte"], octet_length(data).cast("long"))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return concat_ws("", let(text.cast("binary"), extract_unmatched_segments))
