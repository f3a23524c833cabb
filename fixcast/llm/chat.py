"""Chat formatting with round-trip validation: rendered output is parsed and compared with its source.

Text containing one of the template's control strings could end its turn early and inject another. Each turn
is therefore rendered with the lowest level of escaping that lets the parser recover it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    get,
    instr,
    lit,
    raise_error,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fixcast.llm.columns import let, coalesce_to_empty
from fixcast.operators.skew import join_dimensions
from fixcast.sources.scratch import ScratchFolder

_ESCAPE = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """A template with the grammar ``(start role separator text end)*``. Roles and texts cannot contain control strings.

    ``reserved`` lists additional control strings used by tokenizers or other templates. Characters are
    escaped as numeric character references, so ``</s>`` becomes ``&#60;/s>``.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if len({self.start, self.separator, self.end}) < 3 or not all(
            re.fullmatch(r"[^&#;0-9][^&]*", control) for control in self.controls
        ):
            raise ValueError(
                "Control strings must differ, hold no '&', and not start with '#', ';' or a digit."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn with the least escaping that round-trips: none, control strings, or all escapable characters."""
        expected = array(struct(role.alias("role"), text.alias("text")))

        def render_with(escape: Callable[[Column], Column]) -> Column:
            return concat(
                lit(self.start),
                escape(role),
                lit(self.separator),
                escape(text),
                lit(self.end),
            )

        def keep_if_round_trips(turn: Column) -> Column:
            return when(self.parse(turn) == expected, turn)

        candidates = [
            let(render_with(escape), keep_if_round_trips)
            for escape in (lambda x: x, self._escape_controls)
        ]
        return coalesce(*candidates, render_with(self._escape_all))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs. Malformed turns are null."""
        control_pattern = "|".join(map(re.escape, self.controls))

        def parse_fields(fields: Column) -> Column:
            is_valid = (size(fields) == 2) & ~exists(
                fields, lambda field: field.rlike(control_pattern)
            )
            role = self.unescape(get(fields, 0))
            text = self.unescape(get(fields, 1))
            return when(is_valid, struct(role.alias("role"), text.alias("text")))

        def parse_turn(segment: Column) -> Column:
            body = segment.substr(lit(len(self.start) + 1), F.length(segment))
            return when(
                segment.startswith(self.start),
                let(split(body, re.escape(self.separator)), parse_fields),
            )

        def parse_segments(segments: Column) -> Column:
            terminated = transform(F.slice(segments, 1, size(segments) - 1), parse_turn)
            unterminated = array_repeat(
                lit(None), (element_at(segments, -1) != "").cast("int")
            )
            return concat(terminated, unterminated)

        return let(split(formatted, re.escape(self.end)), parse_segments)

    def unescape(self, text: Column) -> Column:
        for character in reversed(self._escapable):
            text = replace(
                text, lit(_to_character_reference(character)), lit(character)
            )
        return text

    @property
    def _escapable(self) -> list[str]:
        return [_ESCAPE, *sorted({control[0] for control in self.controls})]

    def _escape_controls(self, text: Column) -> Column:
        for control in self.controls:
            text = replace(
                text,
                lit(control),
                lit(_to_character_reference(control[0]) + control[1:]),
            )
        return text

    def _escape_all(self, text: Column) -> Column:
        for character in self._escapable:
            text = replace(
                text, lit(character), lit(_to_character_reference(character))
            )
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    max_turns: int = 1024,
) -> DataFrame:
    """Return the formatted ``text`` per ``conv_id`` and ``part``, with ``loss_spans`` covering ``loss_role`` texts.

    ``turns`` needs the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. Each span has a
    zero-based ``start`` and a ``length``, in code points. Conversations over ``max_turns`` rows are flagged
    ``is_split`` and split into parts of ``max_turns`` turns (the last may be shorter), numbered from 0.
    Concatenating the parts in order gives the full conversation. Each assembled part is parsed again, and the job
    fails if it does not match its source.

    Null roles and texts become empty strings, and texts are never truncated or split. Null turn numbers sort last,
    ties are broken by rendered text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id``
    form one conversation. Empty input produces empty output.
    """
    if max_turns < 1:
        raise ValueError("A part needs at least one turn.")
    role = coalesce_to_empty("role")
    text = coalesce_to_empty("text")
    rendered = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        template.render(role, text).alias("rendered"),
        xxhash64(role, text).alias("source"),
        (role == loss_role).alias("has_loss"),
    )
    part_keys = ["conversation", "part", "is_split"]
    length = F.length("rendered")
    header_length = instr("rendered", template.separator) - 1 + len(template.separator)
    with_offsets = _split_into_parts(rendered, max_turns).withColumn(
        "offset", _exclusive_running_sum(length, part_keys, _turn_order())
    )
    span = struct(
        (col("offset") + header_length).alias("start"),
        (length - header_length - len(template.end)).alias("length"),
    )
    aggregated = with_offsets.groupBy(*part_keys).agg(
        sort_array(collect_list(struct("offset", "rendered", "source"))).alias("turns"),
        sort_array(collect_list(when(col("has_loss"), span))).alias("loss_spans"),
    )

    def validate_round_trip(part_text: Column) -> Column:
        parsed_hashes = transform(
            template.parse(part_text), lambda turn: xxhash64(turn["role"], turn["text"])
        )
        error = raise_error(
            lit("The chat template is ambiguous: a conversation did not parse back.")
        )
        return when(parsed_hashes == col("turns.source"), part_text).otherwise(error)

    part_text = let(concat_ws("", "turns.rendered"), validate_round_trip)
    return aggregated.select(
        "conversation.conv_id",
        "part",
        "is_split",
        part_text.alias("text"),
        "loss_spans",
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``format_conversations`` output and compute counts and SHA-256 digests per ``conv_id``.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Parts are parsed independently, but partial SHA-256
    digests cannot be merged, so the parts of a split conversation are then collected into one row.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            col("text").substr(span["start"].cast("int") + 1, span["length"])
        )

    parts = formatted.select(
        "conv_id",
        "part",
        "is_split",
        transform(template.parse(col("text")), serialize_turn).alias("turns"),
        concat_ws("", transform("loss_spans", extract_span_text)).alias("loss"),
        F.length("text").cast("long").alias("chars"),
    )
    aggregated = (
        parts.where("is_split")
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(struct("part", "turns", "loss"))).alias("parts"),
            F.sum("chars").alias("chars"),
        )
    )
    reassembled = aggregated.select(
        "conv_id",
        flatten("parts.turns").alias("turns"),
        concat_ws("", "parts.loss").alias("loss"),
        "chars",
    )
    return reassembled.union(
        parts.where("NOT is_split").select(*reassembled.columns)
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", "turns"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        col("chars").alias("formatted_chars"),
    )


def _split_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into parts of at most ``max_turns`` turns, adding ``part`` and ``is_split``.

    Long conversations are detected from their IDs alone, so the texts of all others are shuffled only once.
    """
    scratch = ScratchFolder(turns.sparkSession, "conversations")
    is_long = col("count") > max_turns
    long_conversations, metrics = scratch.keep_measured(
        turns.groupBy("conversation").count().where(is_long), n_long=count("*")
    )
    unsplit_columns = {"part": lit(0).cast("long"), "is_split": lit(False)}
    if not metrics["n_long"]:
        return turns.withColumns(unsplit_columns)
    with_counts = join_dimensions(
        turns, (long_conversations, "conversation"), how="left"
    )
    ranked = _rank_turns(with_counts.where(is_long).drop("count"), scratch)
    # Explode duplicates one part at a time to avoid building a single array with an element per duplicate.
    part_ids = expr(
        f"sequence(first_rank DIV {max_turns}, (end_rank - 1) DIV {max_turns})"
    )
    n_copies = expr(
        f"least(end_rank, (part + 1) * {max_turns}) - greatest(first_rank, part * {max_turns})"
    )
    exploded = ranked.withColumn("part", explode(part_ids)).withColumn(
        "copy", explode(sequence(lit(1), n_copies))
    )
    split_turns = exploded.select(*turns.columns, "part", lit(True).alias("is_split"))
    return split_turns.unionByName(
        with_counts.where("count IS NULL").drop("count").withColumns(unsplit_columns)
    )


def _rank_turns(turns: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each distinct turn with the rank interval ``[first_rank, end_rank)`` that its occurrences occupy.

    Conversations are range-partitioned by turn order, so no window over turns spans more than one partition.
    Partition boundaries are sampled, so the result is materialized before it is read.
    """
    distinct_turns = scratch.keep(turns.groupBy(*turns.columns).count())
    partitioned = distinct_turns.repartitionByRange("conversation", *_turn_order())
    with_range_ids = scratch.keep(partitioned.withColumn("range", spark_partition_id()))
    range_keys = ["conversation", "range"]
    range_sizes = with_range_ids.groupBy(*range_keys).agg(F.sum("count").alias("count"))
    range_offsets = range_sizes.select(
        *range_keys,
        _exclusive_running_sum(col("count"), ["conversation"], [col("range")]).alias(
            "start"
        ),
    )
    first_rank = col("start") + _exclusive_running_sum(
        col("count"), range_keys, _turn_order()
    )
    ranked = with_range_ids.join(range_offsets, range_keys).withColumn(
        "first_rank", first_rank
    )
    return ranked.withColumn("end_rank", col("first_rank") + col("count"))


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("rendered")]


def _exclusive_running_sum(
    value: Column, partition_by: list[str], order_by: list[Column]
) -> Column:
    return (
        F.sum(value).over(
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        - value
    )


def _to_character_reference(character: str) -> str:
    return f"{_ESCAPE}#{ord(character)};"
