"""Command-line interface. Commands exit with 0 only on success, so schedulers can detect errors."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from hailstone.jobs import JOBS, JOBS_BY_AREA
from hailstone.options import add_job_options, duration, get_job_arguments, pair
from hailstone.plans.daily import Store, catch_up, describe_runs
from hailstone.plans.models import CHECKS, check_models, loaded_sources
from hailstone.session import ObjectStore, build_session
from hailstone.sources.jdbc import get_session_database
from hailstone.sources.ndjson import stream_weather_ndjson
from hailstone.sources.tables import open_table
from hailstone.sources.workspace import resolve_output_folder, scratch_scope
from hailstone.streaming.runner import Pace
from hailstone.streaming.weather_ingest import (
    MAX_LANDED_FILES,
    WEATHER_NAME,
    start_weather_ingest,
    start_weather_ingest_to_database,
    weather_table,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options, unknown = parser.parse_known_args(argv)
    if unknown:
        getattr(options, "job_parser", parser).error(
            f"unknown arguments: {' '.join(unknown)}"
        )
    if options.command == "list":
        print(format_job_list())
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hailstone").setLevel(logging.INFO)
    object_store = ObjectStore(options.s3_endpoint) if options.s3_endpoint else None
    return options.action(build_session(dict(options.conf), object_store), options)


def format_job_list() -> str:
    """Format each job's name and docstring summary, grouped by area."""
    lines = []
    for area, jobs in JOBS_BY_AREA.items():
        lines.append(area)
        lines += [
            f"  {job.__name__:<34}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def _run(spark: SparkSession, options: Namespace) -> int:
    job = JOBS[options.job]
    with scratch_scope(spark):
        result = job(spark, options.data_dir, **get_job_arguments(job, options))
        if options.save:
            result.write.parquet(options.save)
        elif options.save_to_database:
            get_session_database(spark).replace(result, options.save_to_database)
        else:
            result.show(truncate=False)
    return 0


def _catch_up(spark: SparkSession, options: Namespace) -> int:
    store = Store(spark, options.output_dir)
    catch_up(store, options.data_dir, options.cutoff)
    describe_runs(store.journal).orderBy("run_no", ascending=False).show(5)
    return 0


def _check(spark: SparkSession, options: Namespace) -> int:
    warehouse = resolve_output_folder(spark, options.output_dir)
    sources = loaded_sources(spark, options.data_dir, warehouse)
    checks = [
        model_check for model_check in CHECKS if model_check.model in options.models
    ]
    report = check_models(spark, sources, warehouse, checks)
    report.results.show(report.results.count(), truncate=False)
    return 0 if report.all_passed else 1


def _watch_weather(spark: SparkSession, options: Namespace) -> int:
    records = stream_weather_ndjson(
        spark, options.landing, maxFilesPerTrigger=options.max_files
    )
    trigger = Pace(options.every, options.compact_after)
    if options.to_database:
        run = trigger.run_for(options.output_dir, "database")
        query = start_weather_ingest_to_database(
            records, get_session_database(spark), run
        )
    else:
        run = trigger.run_for(options.output_dir, WEATHER_NAME)
        query = start_weather_ingest(
            records, weather_table(spark, options.output_dir), run
        )
    query.awaitTermination()
    return 0


def _compact(spark: SparkSession, options: Namespace) -> int:
    table = open_table(spark, options.table, options.key)
    table.compact()
    print("\n".join(table.superseded_folders()))
    return 0


def _add_job_parsers(
    run_parser: ArgumentParser, session_parser: ArgumentParser
) -> None:
    subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        parser = subparsers.add_parser(
            name,
            parents=[session_parser],
            description=inspect.getdoc(job),
            formatter_class=RawDescriptionHelpFormatter,
        )
        parser.add_argument("data_dir", help="the folder with the input tables")
        target = parser.add_mutually_exclusive_group()
        target.add_argument(
            "--save", metavar="PATH", help="keep the result in a new folder"
        )
        target.add_argument(
            "--save-to-database", metavar="TABLE", help="replace this table's rows"
        )
        add_job_options(parser, job)
        parser.set_defaults(action=_run, job_parser=parser)


def _build_parser() -> ArgumentParser:
    session_parser = ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--conf", type=pair, action="append", default=[], metavar="NAME=VALUE"
    )
    session_parser.add_argument(
        "--s3-endpoint", help="an S3-compatible store for s3a:// locations"
    )

    parser = ArgumentParser(
        prog="hailstone", description="Taxi-trip and weather jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    _add_job_parsers(
        commands.add_parser("run", help="run one job; see `run JOB --help`"),
        session_parser,
    )

    catch_up_parser = commands.add_parser(
        "catch-up", parents=[session_parser], help="load what has newly arrived"
    )
    catch_up_parser.add_argument("data_dir")
    catch_up_parser.add_argument("output_dir")
    catch_up_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="leave arrivals from this date on"
    )
    catch_up_parser.set_defaults(action=_catch_up)

    check_parser = commands.add_parser(
        "check", parents=[session_parser], help="build and check the models"
    )
    check_parser.add_argument("data_dir")
    check_parser.add_argument("--output-dir")
    models = [model_check.model for model_check in CHECKS]
    check_parser.add_argument(
        "--models", nargs="+", choices=models, default=models, metavar="MODEL"
    )
    check_parser.set_defaults(action=_check)

    watch_parser = commands.add_parser(
        "watch-weather", parents=[session_parser], help="ingest landed readings"
    )
    watch_parser.add_argument("landing", help="the folder where NDJSON files land")
    watch_parser.add_argument(
        "output_dir", help="the folder for the stream's progress and the table"
    )
    watch_parser.add_argument(
        "--every", type=duration, help="go on looking for new files, e.g. 60s"
    )
    watch_parser.add_argument(
        "--max-files", type=int, default=MAX_LANDED_FILES, help="per batch"
    )
    watch_parser.add_argument(
        "--compact-after", type=int, metavar="BATCHES", help="rewrite the table"
    )
    watch_parser.add_argument(
        "--to-database", action="store_true", help="write over JDBC, not to Parquet"
    )
    watch_parser.set_defaults(action=_watch_weather)

    compact_parser = commands.add_parser(
        "compact",
        parents=[session_parser],
        help="rewrite a table and list the folders it no longer needs",
    )
    compact_parser.add_argument(
        "table", help="the table's folder; nothing else may be writing to it"
    )
    compact_parser.add_argument(
        "--key", nargs="+", default=[], help="needed if rows were merged into it"
    )
    compact_parser.set_defaults(action=_compact)
    return parser
