"""Predict from a bug tracker's change history which bugs will get fixed."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fixcast.catalog import get_named_queries
from fixcast.errors import FixcastError
from fixcast.jobs import adhoc, analysis, build, load, merge, model_store
from fixcast.models.trees import MAX_TRAIN_ROWS
from fixcast.session import build_session
from fixcast.sources.tracker import Tracker, fingerprint
from fixcast.sources.warehouse import Warehouse
from fixcast.streaming import jobs, landing, triage

STREAM_JOBS = {
    "csv_ingest": jobs.csv_ingest,
    "latest_resolution": jobs.latest_resolution,
    "activity_counts": jobs.activity_counts,
    "creation_match": jobs.creation_match,
    "weekly_resolutions": jobs.weekly_resolutions,
    "success_rates": jobs.success_rates,
    "triage_scores": triage.triage_scores,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1, with a message instead of a traceback, for errors that the caller can mend."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fixcast").setLevel(logging.INFO)
    PySparkLogger.getLogger("SQLQueryContextLogger").setLevel(logging.CRITICAL)
    try:
        options.run(options)
    except FixcastError as error:
        print(f"fixcast: {error}", file=sys.stderr)
        return 1
    return 0


def _populate(options: argparse.Namespace) -> None:
    """Load CSV exports from disk and build the bug tables from them."""
    load.populate_from_files(_open_warehouse(options), *options.folders)


def _build(options: argparse.Namespace) -> None:
    """Build the bug tables from the tracker's Parquet tables, or finish a build that stopped."""
    warehouse = _open_warehouse(options)
    tracker = Tracker.in_folder(warehouse.spark, options.data_dir)
    stages = build.build(
        tracker, warehouse, fingerprint(warehouse.spark, options.data_dir)
    )
    print(
        f"Finished the stages: {', '.join(stages)}."
        if stages
        else "The bug tables are up to date."
    )


def _analyse(options: argparse.Namespace) -> None:
    """Train the six classifiers on the stored bug tables and compare them."""
    warehouse = _open_warehouse(options)
    switches = (
        options.calibration,
        options.explore,
        options.fit_on_train,
        options.exact_split,
    )
    analysis.analyse(
        warehouse,
        *switches,
        classifiers=analysis.get_classifiers_with_row_limit(options.max_train_rows),
    )
    if not options.calibration:
        print(f"The predictions are in {warehouse.published('predictions')}.")


def _train(options: argparse.Namespace) -> None:
    """Train the six classifiers on the stored bug tables and store them."""
    model_store.train_and_store(
        _open_warehouse(options),
        analysis.get_classifiers_with_row_limit(options.max_train_rows),
    )


def _predict(options: argparse.Namespace) -> None:
    """Score the current bugs table with the stored classifiers, without training."""
    warehouse = _open_warehouse(options)
    bugs = build.BugTables.stored(warehouse).bugs.withColumn("kind", lit("current"))
    _write_or_show(model_store.predict(warehouse, bugs), options)


def _sql(options: argparse.Namespace) -> None:
    """Run a query over the stored tables, such as bugs, assignees and reporters."""
    _write_or_show(adhoc.run_query(_open_warehouse(options), options.query), options)


def _stream(options: argparse.Namespace) -> None:
    """Keep a table current from the files that appear in a landing folder."""
    warehouse = _open_warehouse(options)
    if options.data_dir and options.job == "success_rates":
        merge.copy_tracker(warehouse, options.data_dir)
    if options.data_dir and options.job == "triage_scores":
        triage.fit_and_save_model(
            Tracker.in_folder(warehouse.spark, options.data_dir), warehouse
        )
    running = landing.start(
        STREAM_JOBS[options.job],
        options.landing,
        warehouse,
        options.every,
        options.partitions,
    )
    running.awaitTermination()


def _run(options: argparse.Namespace) -> None:
    """Run a named query."""
    query = get_named_queries()[options.query]
    stored = {"target": options.warehouse} if options.warehouse else {}
    if stored and "target" not in inspect.signature(query).parameters:
        raise FixcastError(
            f"{options.query} stores nothing in a warehouse; use --output for its rows."
        )
    _write_or_show(query(_get_spark_session(), options.data_dir, **stored), options)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:<34}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fixcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("warehouse", help="the folder of the stored tables")
    emitted = argparse.ArgumentParser(add_help=False)
    emitted.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    emitted.add_argument("--rows", type=int, default=20, help="how many rows to show")
    trained = argparse.ArgumentParser(add_help=False)
    trained.add_argument(
        "--max-train-rows",
        type=int,
        default=MAX_TRAIN_ROWS,
        help="the most bugs to grow trees on",
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.strip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=parents,
        )
        added.set_defaults(run=run)
        return added

    command(_populate, stored).add_argument(
        "folders", nargs="+", help="folders with reports.csv, cc.csv and so on"
    )
    command(_build, stored).add_argument(
        "data_dir", help="the folder of the tracker's tables"
    )
    command(_sql, stored, emitted).add_argument("query")
    command(_train, stored, trained)
    command(_predict, stored, emitted)

    analyse = command(_analyse, stored, trained)
    analyse.add_argument(
        "-c",
        "--calibration",
        action="store_true",
        help="score the cross-validation quarter",
    )
    analyse.add_argument(
        "-e",
        "--explore",
        action="store_true",
        help="store box-plot numbers and correlations",
    )
    analyse.add_argument(
        "--fit-on-train",
        action="store_true",
        help="keep held-out labels out of the features",
    )
    analyse.add_argument(
        "--exact-split",
        action="store_true",
        help="split into exactly 50, 25 and 25 percent",
    )

    stream = command(_stream, stored)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "landing", help="the folder with one subfolder of Parquet files per table"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--partitions",
        type=int,
        help="the number of state partitions, fixed by the first start",
    )
    stream.add_argument(
        "--data-dir",
        help="the tracker's tables, from which success_rates and triage_scores start",
    )

    run = command(_run, emitted)
    run.add_argument(
        "query",
        choices=get_named_queries(),
        metavar="query",
        help="a name that 'fixcast list' shows",
    )
    run.add_argument(
        "data_dir",
        help="the folder of the tracker's tables, or a warehouse to report on",
    )
    run.add_argument(
        "--warehouse", help="where to keep the tables that the query stores"
    )
    command(_list)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), options.warehouse)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)
