"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last preserve
their input columns, regardless of name. Every stage processes the full text, treats null text as an empty
string, and returns an empty DataFrame for empty input.

``run`` returns the packing manifest, which gives the position of each document chunk. ``write_training_data``, also
invoked by running this file as a script, writes the packed sequences and the output of each stage.
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, length

from fixcast.errors import FixcastError, MissingTableError
from fixcast.llm.decontamination import drop_contaminated
from fixcast.llm.line_dedup import drop_shared_lines
from fixcast.llm.quality import drop_low_quality
from fixcast.llm.queries import packing_manifest, read_corpus_table, training_sequences
from fixcast.llm.simhash import drop_near_duplicates
from fixcast.llm.stage_store import StageStore
from fixcast.session import build_session, create_local_df
from fixcast.sources.files import Folder
from fixcast.sources.scratch import ScratchFolder, scratch_scope

_INPUT_FILES = ("benchmark.parquet", "documents.parquet")
_REPORT_SCHEMA = "stage string, rows bigint, chars bigint, tokens bigint"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including empty ones. Duplicate rows pass or fail together."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more document ids and recompute ``n_chars``. Rows left empty are retained."""
    deduped_df = drop_shared_lines(docs, min_documents=10)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group, even if that row repeats."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and assign each chunk a position in a 2,048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    recomputes at most part of one stage. A stage's input and intermediate files are deleted once it completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ScratchFolder(spark, name)
        with scratch_scope():
            docs = checkpoint.keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


def write_training_data(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write each cleaning stage's output to ``<output_dir>/<stage>`` and packed ids to ``<output_dir>/sequences``.

    Returns one summary row per table with its ``rows`` and its ``chars`` or ``tokens``. Rerunning with the same
    output directory computes only the missing tables, and fails if the input files have changed.
    """
    input_stamps = [
        stamp for stamp in Folder(spark, data_dir).stamps() if stamp[0] in _INPUT_FILES
    ]
    if len(input_stamps) < len(_INPUT_FILES):
        raise MissingTableError(f"{data_dir} must hold {' and '.join(_INPUT_FILES)}.")
    cleaning_stages = dict(STAGES[:-1])
    store = StageStore(
        spark,
        output_dir,
        origin={"stages": list(cleaning_stages), "inputs": input_stamps},
    )
    chars, tokens = (
        expr(f"coalesce(sum({size}), 0)")
        for size in ("length(text)", "octet_length(ids) DIV 4")
    )

    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in cleaning_stages.items():
        docs = store.table(
            name, partial(stage, spark, docs, data_dir), rows=count("*"), chars=chars
        )
    store.table(
        "sequences", partial(training_sequences, docs), rows=count("*"), tokens=tokens
    )

    totals = {name: store.totals(name) for name in [*cleaning_stages, "sequences"]}
    report_rows = [
        (name, total["rows"], total.get("chars"), total.get("tokens"))
        for name, total in totals.items()
    ]
    return create_local_df(spark, report_rows, _REPORT_SCHEMA)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data_dir", help=f"a folder with {' and '.join(_INPUT_FILES)}")
    parser.add_argument(
        "output", help="a new folder, or that of a run which is to be finished"
    )
    options = parser.parse_args(argv)
    try:
        write_training_data(build_session(), options.data_dir, options.output).show()
    except FixcastError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
