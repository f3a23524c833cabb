"""Deterministic splits into training (50%), cross-validation (25%) and test (25%) sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

# The seed of the published splits. Of the four buckets, 2 is for cross-validation and 3 for testing.
SEED = 29
BUCKETS = 4
TRAIN_BUCKETS = (0, 1)
_BITS_PER_SCAN = 12


def with_split(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``bucket`` (0 to 3) and ``split`` from a seeded hash of ``bug_id``, independently of other rows."""
    bucket = f"int(bigint(conv(left(md5('{seed}:' || bug_id), 8), 16, 10)) % {BUCKETS}) AS bucket"
    split = f"CASE WHEN bucket IN {TRAIN_BUCKETS} THEN 'train' WHEN bucket = 2 THEN 'cv' ELSE 'test' END AS split"
    return rows.selectExpr("*", bucket).selectExpr("*", split)


def with_exact_split(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column with exact 50/25/25 proportions, assigning remainders to the later sets.

    Bugs are ordered by a seeded hash of their id, which has no collisions because XXH64 is a bijection
    on 64-bit values. Only the two split boundaries are computed; the rows are never sorted or shuffled.
    """
    id_hash, n_rows = _bug_id_hash(seed), rows.count()
    if not n_rows:
        return rows.withColumn("split", lit("test"))
    n_train = n_rows // 2
    cv_start, test_start = _find_hash_boundaries(
        rows.select(id_hash.alias("place")),
        [n_train, n_train + (n_rows - n_train) // 2],
    )
    split = (
        when(id_hash < cv_start, "train")
        .when(id_hash < test_start, "cv")
        .otherwise("test")
    )
    return rows.withColumn("split", split)


def with_exact_buckets(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply ``with_exact_split`` with the output schema of ``with_split``. All training bugs share one bucket."""
    bucket = f"CASE split WHEN 'train' THEN {TRAIN_BUCKETS[0]} WHEN 'cv' THEN 2 ELSE 3 END AS bucket"
    return with_exact_split(rows, seed).selectExpr(*rows.columns, bucket, "split")


def hash_sample(rows: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest seeded ``bug_id`` hashes. The input must have more rows."""
    (boundary,) = _find_hash_boundaries(
        rows.select(_bug_id_hash(seed).alias("place")), [sample_size]
    )
    return rows.where(_bug_id_hash(seed) < boundary)


def _bug_id_hash(seed: int) -> Column:
    return xxhash64(lit(seed), col("bug_id").cast("bigint"))


def _find_hash_boundaries(hashes: DataFrame, ranks: Sequence[int]) -> list[int]:
    """For each rank, find a boundary with exactly that many hashes below it. The hashes must be distinct.

    Uses radix selection: each scan counts hashes by a longer bit prefix, within the prefixes still unresolved.
    """
    boundaries: dict[int, int] = {}
    pending: dict[int, tuple[int | None, int]] = {rank: (None, rank) for rank in ranks}
    shift = 64
    while pending:
        num_bits = min(_BITS_PER_SCAN, shift)
        shift -= num_bits
        prefix_counts = sorted(
            hashes.groupBy(shiftright("place", shift)).count().collect()
        )
        for rank, (parent_prefix, remaining) in pending.items():
            for prefix, count in prefix_counts:
                if parent_prefix is None or prefix >> num_bits == parent_prefix:
                    if remaining < count:
                        break
                    remaining -= count
            boundaries[rank], pending[rank] = prefix << shift, (prefix, remaining)
        pending = {rank: state for rank, state in pending.items() if state[1]}
        hashes = hashes.where(
            shiftright("place", shift).isin([prefix for prefix, _ in pending.values()])
        )
    return [boundaries[rank] for rank in ranks]
