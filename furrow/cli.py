"""Command-line interface: `python -m furrow batch|import|list|run|stream`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from furrow.operators.run_report import Run
from furrow.plans.batch import import_tables, run_batch
from furrow.plans.dataset import FarmData
from furrow.queries import (
    alerts,
    anomalies,
    cleaning,
    daily,
    models,
    privacy,
    quality,
    reports,
    sketches,
    stored,
    trends,
    uploads,
)
from furrow.rules import DEFAULT_ALERT_RULES, AlertRules, CleaningRules
from furrow.session import build_session
from furrow.sources.exports import OutputFolder
from furrow.sources.settings import read_alert_rules
from furrow.streaming.deployment import LIVE_TABLES, build_live_jobs
from furrow.streaming.job import reading_stream

_QUERY_MODULES = (
    cleaning,
    daily,
    alerts,
    reports,
    quality,
    anomalies,
    trends,
    uploads,
    stored,
    sketches,
    models,
    privacy,
)
_JOB_OPTIONS = {
    "score_from": "--score-from",
    "since": "--since",
    "load_starts": "--load-starts",
    "secret": "--secret-file",
    "min_farms": "--min-farms",
}


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions in `furrow.queries`, keyed by name."""
    return {
        name: job
        for module in _QUERY_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _get_provided_options(
    options: argparse.Namespace, names: Iterable[str]
) -> dict[str, object]:
    return {
        name: vars(options)[name] for name in names if vars(options)[name] is not None
    }


def _build_alert_rules(options: argparse.Namespace) -> AlertRules:
    rules = (
        read_alert_rules(build_session(), options.rules)
        if options.rules
        else DEFAULT_ALERT_RULES
    )
    return replace(rules, **_get_provided_options(options, asdict(rules)))


def _secret_in(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").rstrip("\r\n")


def _build_farm_data(options: argparse.Namespace) -> FarmData:
    cleaning_rules = CleaningRules(date_format=options.date_format)
    return FarmData(
        build_session(), options.data, _build_alert_rules(options), cleaning_rules
    )


def _create_run(options: argparse.Namespace) -> Run:
    return Run(options.run_name, options.started_at or datetime.now())


def _batch(options: argparse.Namespace) -> None:
    summary = run_batch(
        build_session(),
        options.input,
        options.output,
        _build_alert_rules(options),
        cleaning=CleaningRules(date_format=options.date_format),
        strict=not options.lenient,
        run=_create_run(options),
    )
    print(summary)


def _import(options: argparse.Namespace) -> None:
    import_tables(build_session(), options.input, options.data)


def _list(_: argparse.Namespace) -> None:
    for name, job in get_table_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = get_table_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    provided_options = _get_provided_options(options, _JOB_OPTIONS)
    for name in provided_options.keys() - job_params:
        raise SystemExit(f"{options.job} takes no {_JOB_OPTIONS[name]}")
    kwargs = {"output": options.output, "run": _create_run(options), **provided_options}
    data = _build_farm_data(options)
    result_df = job(
        data.spark, data, **{name: kwargs[name] for name in kwargs.keys() & job_params}
    )
    if options.output is None:
        result_df.show(truncate=40)
    else:
        OutputFolder(data.spark, options.output).write_parquet(
            f"{options.job}_result", result_df
        )


def _stream(options: argparse.Namespace) -> None:
    spark = build_session()
    jobs = build_live_jobs(_build_farm_data(options), options.output, options.tables)
    if options.every is None:
        for job in jobs:
            job.catch_up(reading_stream(spark, options.inbox))
    else:
        for job in jobs:
            job.start(reading_stream(spark, options.inbox), options.every)
        spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="furrow", description="Farm sensor analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    csv_input_args = argparse.ArgumentParser(add_help=False)
    csv_input_args.add_argument(
        "input", help="folder with farms.csv and sensor_readings.csv"
    )

    rule_args = argparse.ArgumentParser(add_help=False)
    rule_args.add_argument(
        "--rules", help="JSON file of alert rules, which the next three override"
    )
    rule_args.add_argument("--low-threshold", type=float)
    rule_args.add_argument("--min-days", type=int)
    rule_args.add_argument("--critical-threshold", type=float)
    rule_args.add_argument(
        "--date-format", help="of the farms' start dates, such as dd/MM/yyyy"
    )

    metadata_args = argparse.ArgumentParser(add_help=False)
    metadata_args.add_argument("--run-name", default=Run.name)
    metadata_args.add_argument(
        "--started-at", type=datetime.fromisoformat, help="default: the clock"
    )

    batch_parser = subparsers.add_parser(
        "batch",
        parents=[csv_input_args, rule_args, metadata_args],
        help="write all standard outputs",
    )
    batch_parser.add_argument(
        "output", help="folder for the outputs; earlier ones are replaced"
    )
    batch_parser.add_argument(
        "--lenient", action="store_true", help="accept unreadable farm start dates"
    )
    batch_parser.set_defaults(command=_batch)

    import_parser = subparsers.add_parser(
        "import", parents=[csv_input_args], help="store CSV input as tables"
    )
    import_parser.add_argument("data", help="folder for the new Parquet tables")
    import_parser.set_defaults(command=_import)

    subparsers.add_parser("list", help="name the jobs that `run` offers").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[rule_args, metadata_args],
        help="run one job over a folder of Parquet tables",
    )
    run_parser.add_argument("job", choices=get_table_jobs(), metavar="job")
    run_parser.add_argument("data", help="folder with the input tables")
    run_parser.add_argument(
        "output", nargs="?", help="folder for the results; without it, show a sample"
    )
    parse_date = date.fromisoformat
    run_parser.add_argument(
        "--score-from",
        type=parse_date,
        help="models learn from the days before this one",
    )
    run_parser.add_argument(
        "--since",
        type=parse_date,
        help="the first day of arrivals whose changes are wanted",
    )
    run_parser.add_argument(
        "--load-starts",
        type=parse_date,
        nargs="*",
        help="the days on which new loads begin",
    )
    run_parser.add_argument(
        "--secret-file",
        dest="secret",
        type=_secret_in,
        help="holds the secret behind pseudonyms",
    )
    run_parser.add_argument(
        "--min-farms", type=int, help="the fewest farms that a released label covers"
    )
    run_parser.set_defaults(command=_run)

    stream_parser = subparsers.add_parser(
        "stream", parents=[rule_args], help="keep tables current from arriving readings"
    )
    stream_parser.add_argument(
        "inbox", help="folder in which Parquet files of raw readings appear"
    )
    stream_parser.add_argument("data", help="folder with the farms table")
    stream_parser.add_argument(
        "output", help="folder for the live tables and the stream's progress"
    )
    stream_parser.add_argument(
        "--tables", nargs="+", choices=LIVE_TABLES, default=LIVE_TABLES
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream_parser.set_defaults(command=_stream)
    return parser
