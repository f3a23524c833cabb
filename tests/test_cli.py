import pytest

from fixcast.catalog import get_named_queries
from fixcast.cli import main
from fixcast.sources.warehouse import Warehouse
from fixcast.streaming.jobs import LATEST_RESOLUTIONS
from tests.support import assert_same_rows, run_sql_definition, rows, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_populate_loads_csv_files_into_queryable_tables(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/reports.csv").write_text(
        "id,current_resolution,current_status,opening,reporter\n7,FIXED,CLOSED,100,1\n8,,NEW,100,1\n"
    )
    values = dict(
        resolution="",
        assigned_to="q",
        cc_cleaned="",
        product='"A, B"',
        op_sys="Mac",
        component="ui",
    )
    for name, value in values.items():
        (tmp_path / f"csv/{name}.csv").write_text(
            f"id,what,when,who\n007,{value},100,1\n7,later,200,2\n"
        )

    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    assert main(["populate", warehouse_dir, str(tmp_path / "csv")]) == 0
    assert (
        main(["sql", warehouse_dir, "SELECT * FROM bugs", "--output", output_dir]) == 0
    )
    assert rows(spark.read.parquet(output_dir)) == [
        (7, "FIXED", 100, 200, 1, 2, 2, 1, "A, B", "Mac", "later", 1)
    ]


def test_build_is_idempotent_and_analyse_prints_metrics(tiny_dir, tmp_path, capsys):
    for _ in range(2):
        assert main(["build", str(tmp_path), tiny_dir]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "Finished the stages: bugs, rates, checks.",
        "The bug tables are up to date.",
    ]
    assert (
        main(
            [
                "analyse",
                str(tmp_path),
                "--calibration",
                "--exact-split",
                "--max-train-rows",
                "50",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.startswith("Cross-validation set") and stdout.count("%") == 6


def test_predict_scores_bugs_with_saved_models(spark, tiny_dir, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    assert main(["build", warehouse_dir, tiny_dir]) == 0
    assert main(["predict", warehouse_dir]) == 1
    assert main(["train", warehouse_dir]) == 0
    assert main(["predict", warehouse_dir, "--output", output_dir]) == 0
    assert (
        spark.read.parquet(output_dir).count()
        == 6 * run_sql_definition(tiny_dir, "bugs_with_rates").num_rows
    )


def test_missing_tables_print_error_and_exit_with_code_one(tmp_path, capsys):
    assert main(["analyse", str(tmp_path)]) == 1
    assert "no finished build" in capsys.readouterr().err
    assert main(["run", "closed_bugs", str(tmp_path)]) == 1
    assert "no table bug_reports" in capsys.readouterr().err


def test_named_queries_are_listed_and_run(spark, tiny_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )
    assert (
        main(["run", "latest_component", tiny_dir, "--output", str(tmp_path / "rows")])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rows")),
        run_sql_definition(tiny_dir, "latest_component"),
    )
    assert (
        main(["run", "latest_component", tiny_dir, "--warehouse", str(tmp_path)]) == 1
    )


def test_stream_processes_new_files_and_ignores_stale_update(spark, tmp_path):
    for index, event in enumerate([(1, "FIXED", 200, 5), (1, "WONTFIX", 100, 6)]):
        write_table(
            tmp_path / f"landing/resolution_log/{index}.parquet",
            "resolution_log",
            [event],
        )
        assert (
            main(
                [
                    "stream",
                    str(tmp_path / "warehouse"),
                    "latest_resolution",
                    str(tmp_path / "landing"),
                ]
            )
            == 0
        )
    assert rows(
        Warehouse(spark, str(tmp_path / "warehouse")).read(LATEST_RESOLUTIONS)
    ) == [(1, 200, 5, "FIXED")]
