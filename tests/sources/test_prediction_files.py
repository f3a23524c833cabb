from fixcast.plans.evaluation import prediction_files
from fixcast.session import create_local_df
from fixcast.sources.prediction_files import (
    read_prediction_files,
    write_prediction_files,
)
from tests.support import rows, session_with

ACCURACIES = {"Naive Bayes": "75.0000%", "Support Vector Machine": "100.0000%"}
FILE_NAMES = {
    "Naive Bayes": "NaiveBayesPredictions.out",
    "Support Vector Machine": "SupportVectorMachinePredictions.out",
}


def test_each_part_file_has_model_accuracy_header_and_ids_round_trip(spark, tmp_path):
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    session = session_with(
        spark, {**shuffle_settings, "spark.sql.files.maxRecordsPerFile": "2"}
    )
    predictions = [
        (model, bug_id, bug_id % 2)
        for model in ACCURACIES
        for bug_id in (-1, 2**63 - 1, *range(20))
    ]
    df = create_local_df(
        session, predictions, "model string, bug_id bigint, prediction int"
    )
    write_prediction_files(df, ACCURACIES, str(tmp_path))

    for model, name in FILE_NAMES.items():
        headers = [
            file.read_text().splitlines()[:2]
            for file in (tmp_path / name).glob("part-*")
        ]
        assert (
            headers == [[f"# ACCURACY: {ACCURACIES[model]}", "# BugID,Prediction"]] * 3
        )
    expected = [
        (FILE_NAMES[model], bug_id, prediction, ACCURACIES[model])
        for model, bug_id, prediction in predictions
    ]
    assert rows(read_prediction_files(spark, str(tmp_path))) == sorted(expected)


def test_empty_partitions_do_not_write_headerless_files(spark, tmp_path):
    predictions = (
        spark.range(4, numPartitions=4)
        .where("id = 3")
        .selectExpr("'Naive Bayes'", "id", "1")
    )
    write_prediction_files(
        predictions.toDF("model", "bug_id", "prediction"),
        {"Naive Bayes": "1.0000%"},
        str(tmp_path),
    )
    assert all(
        file.read_text().startswith("# ACCURACY: 1.0000%\n")
        for file in tmp_path.glob("*/part-*")
    )
