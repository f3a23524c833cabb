"""Line deduplication: drop the lines that many documents share, such as menus, notices and signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from fixcast.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    let,
    coalesce_to_empty,
    row_key,
    join_findings,
    restore_with_results,
    to_working_frame,
)
from fixcast.operators.skew import join_dimensions
from fixcast.sources.scratch import materialize


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and the ``kept_text`` of their ``text``.

    A line's key is the line without outer ASCII white space and with A-Z lower-cased. A key of at least
    ``min_length`` code points that occurs under at least ``min_documents`` values of ``doc_id`` loses all its
    lines everywhere. The other lines stay as they are, in order.

    A null or empty text is one empty line, and texts of any length are handled in linear time. Rows that share
    an id, or have none, count as one document, but each gets its own result. An empty table stays empty. Other
    columns are kept as they are, unless they have the name of a result.
    """
    return restore_with_results(
        docs,
        _with_dropped_positions(docs, min_documents, min_length),
        n_lines=size(split("text", "\n")).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
        kept_text=_remove_dropped_lines(col("text")),
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """``docs`` with ``text`` replaced by the ``kept_text`` of ``dedup_lines``, and all other columns unchanged."""
    marked = _with_dropped_positions(docs, min_documents, min_length)
    return restore_with_results(docs, marked, text=_remove_dropped_lines(col("text")))


def _with_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Only 128-bit hashes and positions are counted and joined. The texts move once, in the last join."""
    identified = docs.select(_evaluate_once(row_key()).alias("row"), "text")
    lines = identified.select(
        "row", posexplode(split(coalesce_to_empty("text"), "\n")).alias("pos", "line")
    )
    keys = lines.select(
        "row",
        "pos",
        _evaluate_once(ascii_lower(btrim("line", lit(WHITE_SPACE)))).alias("key"),
    )
    hashed = materialize(
        keys.where(length("key") >= min_length).select(
            "row",
            "pos",
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low"),
        ),
        "line-hashes",
    )
    holders = hashed.select("high", "low", "row.doc_id").distinct()
    shared = (
        holders.groupBy("high", "low")
        .count()
        .where(col("count") >= min_documents)
        .drop("count")
    )
    dropped = (
        join_dimensions(hashed, (shared, ["high", "low"]))
        .groupBy("row")
        .agg(collect_set("pos").alias("dropped"))
    )
    return join_findings(
        to_working_frame(docs, row=row_key(), text=coalesce_to_empty("text")),
        dropped,
        hashed,
    )


def _evaluate_once(value: Column) -> Column:
    """As a generator's output, a value is not computed again by each later step that reads it."""
    return explode(array(value))


def _remove_dropped_lines(text: Column) -> Column:
    def kept(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), col("dropped"))
        return concat_ws("\n", transform(positions, lambda position: lines[position]))

    return when(col("dropped").isNull(), text).otherwise(let(split(text, "\n"), kept))
