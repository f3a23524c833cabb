"""Reassemble CSV records whose quoted fields span multiple lines.

The result matches a sequential parse: a line with an unclosed quote starts a record that ends at the closing line, if
the record is validly quoted and has the header's field count. Otherwise the line is its own record, and parsing resumes
on the next line.

No task needs to scan a file sequentially, though. A multiline record can only extend from a line with an odd number of
quotes to the next such line, and it can be validated by parsing each of its lines independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    left,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    when,
)

from fixcast.functions.text import parse_csv_line
from fixcast.operators.ordered import (
    GroupOrder,
    max_before,
    next_row,
    previous_row,
    sum_before,
    with_running_values,
)
from fixcast.operators.skew import join_dimensions
from fixcast.sources.scratch import ScratchFolder

# Bin size for the range join: a line is only compared with spans that overlap its chunk of the file.
_LINES_PER_CHUNK = 64


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Return one row per CSV record, with its first ``line_no`` and its full text in ``line``.

    ``lines`` must be split on line feeds, and its other columns must be constant within a ``file_id``.
    A record's trailing carriage return is stripped; embedded ones are preserved.
    """
    scratch = ScratchFolder(lines.sparkSession, "spans")
    spans, metrics = scratch.keep_measured(_candidate_spans(lines), size=count("*"))
    if metrics["size"]:
        tagged_lines = _with_span(
            lines, _drop_overlapping_spans(scratch.keep(_valid_spans(lines, spans)))
        )
        file_columns = [
            name for name in lines.columns if name not in ("line_no", "line")
        ]
        parts = tagged_lines.where("span IS NOT NULL").selectExpr(
            *file_columns, "span.first", "struct(line_no, line) AS part"
        )
        record_text = concat_ws("\n", sort_array(collect_list("part"))["line"])
        merged_records = parts.groupBy(
            *file_columns, col("first").alias("line_no")
        ).agg(record_text.alias("line"))
        lines = (
            tagged_lines.where("span IS NULL")
            .select(lines.columns)
            .unionByName(merged_records)
        )
    return lines.withColumn("line", _strip_carriage_return(col("line")))


def _candidate_spans(lines: DataFrame) -> DataFrame:
    """Pair each line that opens a quote with the next that can close it; inner lines must add ``missing`` fields."""
    line, quote = col("line"), lit('"')
    has_unbalanced_quotes = (
        octet_length(line) - octet_length(replace(line, quote))
    ) % 2 == 1
    boundary_lines = lines.where((col("line_no") > 1) & has_unbalanced_quotes).select(
        "file_id",
        "line_no",
        _count_fields(line, quote).alias("opening"),
        _count_fields(quote, _strip_carriage_return(line)).alias("closing"),
    )
    boundary_pairs = with_running_values(
        boundary_lines,
        ["file_id"],
        ["line_no"],
        following=next_row("line_no", "closing"),
    )
    header_widths = lines.where("line_no = 1").select(
        "file_id", _count_fields(_strip_carriage_return(line)).alias("width")
    )
    spans = join_dimensions(boundary_pairs, (header_widths, "file_id")).selectExpr(
        "file_id",
        "line_no AS first",
        "following.line_no AS last",
        "width - opening - following.closing + 1 AS missing",
    )
    return spans.where("missing >= 0")


def _valid_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Return spans whose inner lines start and end inside quotes and add exactly the missing number of fields."""
    inner_lines = _with_span(lines, spans).where(
        "span.first < line_no AND line_no < span.last"
    )
    field_counts = inner_lines.select(
        "file_id",
        "span.first",
        _count_fields(lit('"'), col("line"), lit('"')).alias("fields"),
    )
    totals = field_counts.groupBy("file_id", "first").agg(
        expr("sum(fields - 1) AS added"), expr("bool_or(fields IS NULL) AS is_broken")
    )
    spans_with_totals = spans.join(totals, ["file_id", "first"], "left")
    return spans_with_totals.where(
        "is_broken IS NOT TRUE AND coalesce(added, 0) = missing"
    ).select("file_id", "first", "last")


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop every second span in an overlapping chain, since a line cannot both end one record and start another."""
    order = GroupOrder.planned(spans, ["file_id"], ["first"])
    ranked = order.add(spans, rank=sum_before("1"), previous=previous_row("last"))
    ranked = ranked.withColumn("is_chained", expr("previous.last <=> first"))
    with_chain_head = order.add(ranked, head=max_before("if(is_chained, NULL, rank)"))
    return with_chain_head.where("NOT is_chained OR (rank - head) % 2 = 0")


def _with_span(lines: DataFrame, spans: DataFrame) -> DataFrame:
    chunk_expr = f"explode(sequence(first div {_LINES_PER_CHUNK}, last div {_LINES_PER_CHUNK})) AS chunk"
    exploded_spans = spans.selectExpr(
        "file_id", "struct(first, last) AS span", chunk_expr
    )
    spans_by_chunk = exploded_spans.groupBy("file_id", "chunk").agg(
        collect_list("span").alias("spans")
    )
    chunked_lines = lines.withColumn("chunk", expr(f"line_no div {_LINES_PER_CHUNK}"))
    span_expr = "get(filter(spans, span -> span.first <= line_no AND line_no <= span.last), 0) AS span"
    return join_dimensions(
        chunked_lines, (spans_by_chunk, ["file_id", "chunk"]), how="left"
    ).selectExpr(*lines.columns, span_expr)


def _count_fields(*parts: Column) -> Column:
    """Count the CSV fields in the concatenated parts, or return null if the quoting is invalid."""
    return array_size(parse_csv_line(concat(*parts)))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
