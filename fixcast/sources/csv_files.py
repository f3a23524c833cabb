"""Read CSV files as ``export_lines`` and write change logs as CSV."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_substr,
)

from fixcast.operators.skew import join_dimensions
from fixcast.session import create_local_df
from fixcast.sources.csv_records import merge_multiline_records
from fixcast.sources.scratch import materialize


def write_log_files(log_df: DataFrame, output_dir: str) -> None:
    """Write ``id,what,when,who`` files under a new ``folder``, in one subfolder per ``source_table``."""
    output_df = log_df.selectExpr(
        "source_table", "bug_id AS id", "what", "changed_at AS when", "who"
    )
    output_df.write.partitionBy("source_table").csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export_files(spark: SparkSession, *input_dirs: str) -> DataFrame:
    """Read all ``*.csv`` files under ``input_dirs`` into the ``export_lines`` schema, plus a ``path`` column.

    The source table comes from the ``source_table=<source>`` partition directory, falling back to the
    file name's leading letters and underscores without any ``_cleaned`` suffix. File IDs are assigned
    by name, then path, and a higher ID is treated as newer. Modification times are ignored, so
    ``exported_at`` is null. Quoted fields may span multiple lines (see ``csv_records``).
    Large files are read in parallel blocks; line numbers are derived from each block's line count.
    """
    raw_lines = spark.read.text(
        list(input_dirs),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="*.csv*",
    )
    source_table = coalesce(
        regexp_substr("_metadata.file_path", lit("(?<=/source_table=)[^/]+")),
        regexp_extract("_metadata.file_name", "^([a-z_]*?)(?:_cleaned)?_*[^a-z_]", 1),
    )
    lines = raw_lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        source_table.alias("source_table"),
        col("value").alias("line"),
    )
    lines = materialize(lines, "lines")
    block_stats = lines.groupBy("path", "block").agg(
        F.min("position").alias("start"), count("*").alias("size")
    )

    # Collecting one row per block is safe: the driver already lists every block to plan the scan.
    block_offsets, file_id, preceding_lines = [], 0, 0
    for path, block, start, line_count in sorted(
        block_stats.collect(), key=lambda row: (_file_name(row.path), *row)
    ):
        if not block_offsets or path != block_offsets[-1][0]:
            file_id, preceding_lines = file_id + 1, 0
        block_offsets.append((path, block, file_id, preceding_lines + 1 - start))
        preceding_lines += line_count
    offsets_df = create_local_df(
        spark, block_offsets, "path string, block bigint, file_id bigint, shift bigint"
    )
    numbered_lines = join_dimensions(lines, (offsets_df, ["path", "block"])).selectExpr(
        "file_id",
        "position + shift AS line_no",
        "source_table",
        "bigint(NULL) AS exported_at",
        "line",
        "path",
    )
    return merge_multiline_records(numbered_lines)


def _file_name(path: str) -> str:
    return unquote(path.rpartition("/")[2])
