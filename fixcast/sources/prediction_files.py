"""Read and write prediction files: one directory per model, with the model's accuracy in each file's header.

# ACCURACY: 75.0000%
# BugID,Prediction
4711,1
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    url_decode,
    when,
)

from fixcast.operators.skew import join_dimensions
from fixcast.session import run_concurrently
from fixcast.sources.files import Folder

# The two header lines of every file, and the suffix of each model's directory name.
_ACCURACY_PREFIX = "# ACCURACY: "
_COLUMN_HEADER = "# BugID,Prediction"
_SUFFIX = "Predictions.out"
# The lower 33 bits of ``monotonically_increasing_id`` hold the zero-based row index within a partition.
_IDS_PER_PARTITION = 2**33


def write_prediction_files(
    scores: DataFrame, accuracy_texts: Mapping[str, str], folder: str
) -> None:
    """Write ``<Model>Predictions.out`` under ``folder`` for each model in ``accuracy_texts``.

    Output is range-partitioned by ``bug_id``. Each task writes one file and prepends the header to its first row.
    """

    def write_predictions(model: str, accuracy: str) -> None:
        is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        header = when(
            is_first_row, f"{_ACCURACY_PREFIX}{accuracy}\n{_COLUMN_HEADER}\n"
        ).otherwise("")
        predictions = (
            scores.where(col("model") == model)
            .repartitionByRange("bug_id")
            .sortWithinPartitions("bug_id")
        )
        lines = predictions.select(concat(header, "bug_id", lit(","), "prediction"))
        lines.write.option("maxRecordsPerFile", 0).text(
            f"{folder}/{model.replace(' ', '')}{_SUFFIX}"
        )

    Folder(scores.sparkSession, folder).create()
    run_concurrently(
        scores.sparkSession,
        [partial(write_predictions, *entry) for entry in accuracy_texts.items()],
    )


def read_prediction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions under ``folder``, with their ``file_name`` and the ``accuracy_text`` from its header."""
    file_name = url_decode(
        regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
    ).alias("file_name")
    lines = spark.read.text(folder, recursiveFileLookup=True).select(file_name, "value")
    line = col("value")
    accuracy = substring_index(line, _ACCURACY_PREFIX, -1).alias("accuracy_text")
    headers = (
        lines.where(line.startswith(_ACCURACY_PREFIX))
        .select("file_name", accuracy)
        .distinct()
    )
    predictions = lines.where(~line.startswith("#")).select(
        "file_name",
        substring_index(line, ",", 1).cast("bigint").alias("bug_id"),
        substring_index(line, ",", -1).cast("int").alias("prediction"),
    )
    return join_dimensions(predictions, (headers, "file_name"))
