"""Count keys in texts, such as words or byte n-grams, and sum per-key weights over each text.

A key table grows with the corpus and may be far too large to broadcast, but key frequencies are heavily skewed. The
most frequent keys, up to a byte budget, are broadcast and summed during the scan. Only the rare keys are
shuffled and joined, which also keeps hot keys out of that join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from fixcast.llm.buffers import iter_chunks, list_array
from fixcast.operators.skew import join_dimensions
from fixcast.sources.scratch import materialize

# Maps texts to a flat array of keys and each text's offsets into it. Every text must have at least one key.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
_LEVELS_PER_DOUBLING = 4


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Return each ``key`` in ``text`` with its total ``occurrences`` and its ``count`` excluding ``held_out`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                keys, offsets = extract_keys(batch["text"][chunk])
                encoded = keys.dictionary_encode()
                is_held_out = np.repeat(
                    batch["held_out"][chunk].to_numpy(zero_copy_only=False),
                    np.diff(offsets),
                )
                bins = 2 * encoded.indices.to_numpy() + is_held_out
                counts = np.bincount(bins, minlength=2 * len(encoded.dictionary))
                yield pa.record_batch(
                    {
                        "key": encoded.dictionary,
                        "count": counts[::2],
                        "held_out": counts[1::2],
                    }
                )

    partials = texts.select("text", "held_out").mapInArrow(
        count_partition, f"key {key_type}, count bigint, held_out bigint"
    )
    return partials.groupBy("key").agg(
        F.sum("count").alias("count"), expr("sum(count + held_out) AS occurrences")
    )


@dataclass(frozen=True)
class KeyTable:
    """A materialized table of every ``key`` in a corpus, its ``occurrences``, and the double columns in ``weights``."""

    rows: DataFrame
    keys_of: KeyExtractor
    weights: tuple[str, ...]

    def commonest(self, max_bytes: int) -> pa.Table:
        """Return the most frequent keys and their weights, using the lowest cutoff that fits in ``max_bytes``."""
        bucket = floor(log2("occurrences") * _LEVELS_PER_DOUBLING)
        row_bytes = octet_length(col("key").cast("string")) + 8 * (
            1 + len(self.weights)
        )
        selected_buckets = []
        for bucket_id, bucket_bytes in sorted(
            self.rows.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
        ):
            max_bytes -= bucket_bytes
            if max_bytes >= 0:
                selected_buckets.append(bucket_id)
        return (
            self.rows.where(bucket.isin(selected_buckets))
            .select("key", *self.weights)
            .toArrow()
            .combine_chunks()
        )

    def scan(self, text: Column, max_bytes: int) -> Column:
        """Return a struct with each weight summed over the text's common keys, plus its remaining ``rare`` keys."""
        common_keys = self.rows.sparkSession.sparkContext.broadcast(
            self.commonest(max_bytes)
        )
        extract_keys = self.keys_of
        weights = self.weights
        key_type = dict(self.rows.dtypes)["key"]

        def sum_chunk(texts: pa.Array) -> pa.Array:
            (keys, offsets), table = extract_keys(texts), common_keys.value
            indices = pc.index_in(keys, table["key"]).fill_null(len(table)).to_numpy()
            sums = [
                np.add.reduceat(np.append(table[name], 0.0)[indices], offsets[:-1])
                for name in weights
            ]
            rare_positions = np.flatnonzero(indices == len(table))
            rare_keys = list_array(
                keys.take(rare_positions), np.searchsorted(rare_positions, offsets)
            )
            return pa.StructArray.from_arrays([*sums, rare_keys], [*weights, "rare"])

        @arrow_udf(
            ", ".join(
                [*[f"{name} double" for name in weights], f"rare array<{key_type}>"]
            )
        )
        def sum_common_keys(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [sum_chunk(texts[chunk]) for chunk in iter_chunks(texts)]
            )

        return sum_common_keys(text)


def sum_weights(
    texts: DataFrame, tables: Sequence[KeyTable], broadcast_bytes: int
) -> DataFrame:
    """Replace the ``text`` column with one column per weight in ``tables``, summed over the text's keys."""
    other_cols = [name for name in texts.columns if name != "text"]
    scans = {f"_scan_{i}": table for i, table in enumerate(tables)}
    scan_exprs = [
        table.scan(col("text"), broadcast_bytes).alias(scan_col)
        for scan_col, table in scans.items()
    ]
    # Materialize the row ids before anything reads them, so they stay stable across task retries.
    scanned = materialize(
        texts.select(*other_cols, *scan_exprs).withColumn(
            "_row", monotonically_increasing_id()
        ),
        "key-sums",
    )

    joined, totals = scanned, []
    for scan_col, table in scans.items():
        rare_df = join_dimensions(
            scanned.select("_row", explode(f"{scan_col}.rare").alias("key")),
            (table.rows, "key"),
        )
        rare_sums = rare_df.groupBy("_row").agg(
            *[F.sum(name).alias(name) for name in table.weights]
        )
        joined = joined.join(rare_sums, "_row", "left")
        totals += [
            (col(scan_col)[name] + coalesce(name, lit(0.0))).alias(name)
            for name in table.weights
        ]
    return joined.select(*other_cols, *totals)
