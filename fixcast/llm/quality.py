"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from fixcast.llm.columns import (
    WHITE_SPACE,
    let,
    coalesce_to_empty,
    restore_with_results,
    to_working_frame,
)

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is for that it was with on by as be this at are from have not".split(),
    *"der die und den von zu das sich mit des auf für ist nicht im dem ein eine als".split(),
    *"de la le et les en un du une que pour est dans qui au par sur pas avec".split(),
    *"el y los las se del por con no una su para es al".split(),
)
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE = r"[.…](?<=\.\.\.|…)\s*+$"
_REPEAT_WINDOW = 3

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Threshold:
    """A document passes if ``measure``, or ``measure / per``, lies within the limits. 0 / 0 passes."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS or self.per not in (
            None,
            *QUALITY_METRICS,
        ):
            raise ValueError(
                f"The rule {self.name} may use only these measures: {', '.join(QUALITY_METRICS)}."
            )

    def is_broken(self, measures: Column) -> Column:
        value = try_divide(
            measures[self.measure], measures[self.per] if self.per else lit(1)
        )
        return coalesce(
            (value < lit(self.at_least)) | (value > lit(self.at_most)), lit(False)
        )


THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=50),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
    Threshold("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Threshold("symbols", "n_symbols", per="n_words", at_most=0.1),
    Threshold("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """``docs`` with the ``MEASURES`` of their ``text``, the names of the ``failed_rules``, and ``kept``.

    Words are split at ASCII white space, and lines at line feeds; only lines with a word count.
    ``n_dup_lines`` counts the lines that equal an earlier one, and ``n_repeat_words`` the words inside any
    three-word phrase that the text holds twice. A corpus in other languages needs its own ``stop_words``.

    Each row is judged on its own and in whole, in O(n log n) for n words, so repeated rows get equal verdicts
    and an empty table stays empty. A null or empty text has all measures 0. A value on a limit passes. Other
    columns are kept as they are, unless they have the name of a result.
    """
    verdict = let(
        _compute_metrics(coalesce_to_empty("text"), stop_words),
        lambda measures: struct(
            measures.alias("measures"),
            _failed_rules(measures, thresholds).alias("failed"),
        ),
    )
    return restore_with_results(
        docs,
        to_working_frame(docs, verdict=verdict),
        **{name: col("verdict.measures")[name] for name in QUALITY_METRICS},
        failed_rules=col("verdict.failed"),
        kept=size("verdict.failed") == 0,
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with their columns unchanged."""
    failed = let(
        _compute_metrics(coalesce_to_empty("text"), stop_words),
        lambda measures: _failed_rules(measures, thresholds),
    )
    return docs.where(size(failed) == 0)


def _failed_rules(measures: Column, thresholds: Sequence[Threshold]) -> Column:
    names = [when(rule.is_broken(measures), rule.name) for rule in thresholds]
    return F.filter(array(*names).cast("array<string>"), lambda name: name.isNotNull())


def _compute_metrics(text: Column, stop_words: Iterable[str]) -> Column:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )

    def count(values: Column, condition) -> Column:
        return size(F.filter(values, condition))

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_stop_words": count(words, lambda word: word.isin(spellings)),
            "n_lines": size(lines),
            "n_bullet_lines": count(lines, lambda line: line.rlike(_BULLET_LINE)),
            "n_ellipsis_lines": count(lines, lambda line: line.rlike(_ELLIPSIS_LINE)),
        }
        return struct(
            *[counts[name].cast("long").alias(name) for name in QUALITY_METRICS]
        )

    all_words = array_remove(split(text, f"[{WHITE_SPACE}]+"), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return let(
        all_words, lambda words: let(all_lines, lambda lines: measure(words, lines))
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side; each such pair marks the positions of its words."""
    n_windows = size(words) - (_REPEAT_WINDOW - 1)
    places = range(_REPEAT_WINDOW)
    shifted = [F.slice(words, place + 1, n_windows) for place in places]
    # The fields of a zipped window are named 0, 1, ...: its words, and last its position.
    windows = sort_array(arrays_zip(*shifted, sequence(lit(0), n_windows - 1)))

    def marked(ordered: Column) -> Column:
        def equals_previous(at: Column) -> Column:
            is_equal = lit(True)
            for place in reversed(places):
                is_equal &= ordered[at][str(place)] == ordered[at - 1][str(place)]
            return is_equal

        def positions(at: Column) -> Column:
            return array(
                *[
                    ordered[at - back][str(_REPEAT_WINDOW)] + place
                    for back in (0, 1)
                    for place in places
                ]
            )

        repeats = F.filter(sequence(lit(1), n_windows - 1), equals_previous)
        return size(array_distinct(flatten(transform(repeats, positions))))

    return when(n_windows > 1, let(windows, marked)).otherwise(0)
