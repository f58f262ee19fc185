"""Command-line interface, run with ``python -m starprep`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from starprep.learning import labels, numbers, prices, segments
from starprep.listings import inputs
from starprep.listings.schema import FIELDS
from starprep.listings.warehouse import Warehouse
from starprep.plans import (
    anomalies,
    cleaning,
    database_stages,
    estimates,
    expectations,
    exploration,
    exports,
    features,
    handoffs,
    incremental,
    lifecycle,
    maintenance,
    market,
    quality,
    refresh,
    repairs,
    reposts,
    salvage,
    spellings,
    staging,
    star,
    steps,
)
from starprep.runtime import build_session, log
from starprep.sources.database import Connection, Database
from starprep.sources.deliveries import audit_lines, read_lines
from starprep.streaming import loading, monitoring
from starprep.streaming.runner import Pace

_JOB_MODULES = (
    staging,
    cleaning,
    features,
    star,
    refresh,
    incremental,
    maintenance,
    exports,
    database_stages,
    exploration,
    estimates,
    quality,
    expectations,
    spellings,
    anomalies,
    reposts,
    repairs,
    salvage,
    market,
    lifecycle,
    loading,
    monitoring,
    labels,
    numbers,
    prices,
    segments,
    steps,
)
_SHOW_NUM_ROWS = 40


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose parameters start with ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On failure, log the exception and return exit status 1."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(
            inspect.getdoc(discover_jobs()[options.job])
            if options.job
            else _format_job_catalog()
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def _format_job_catalog() -> str:
    """Format the job names and summaries, grouped by module."""
    lines = []
    for module, jobs in groupby(discover_jobs().values(), inspect.getmodule):
        lines += [
            "",
            _get_doc_summary(module),
            *[f"  {job.__name__:31}{_get_doc_summary(job)}" for job in jobs],
        ]
    return "\n".join(lines[1:])


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.output)
    refresh.Refresh(
        warehouse, options.input, options.format, options.aliases, options.as_of_year
    ).run(options.resume)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    feed = inputs.read_feed(spark, options.input)
    warehouse = Warehouse(spark, options.output)
    incremental.run_incremental_load(
        feed, warehouse, options.aliases, options.as_of_year
    )


def _enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    handoffs.enrich_handoff(
        options.input, Warehouse(spark, options.output), options.as_of_year
    )


def _model(spark: SparkSession, options: argparse.Namespace) -> None:
    handoffs.load_handoff(options.input, Warehouse(spark, options.output))


def _create_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    connection = Connection.from_environment()
    if connection is None:
        raise ValueError("name a database with DB_URL, or with DB_HOST and DB_NAME")
    return Database(spark, connection, options.schema)


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    database = _create_database(spark, options)
    warehouse = Warehouse(spark, options.output)
    aliases = cleaning.store_aliases(warehouse, options.aliases)
    database_stages.clean_from_database(database, aliases, warehouse)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    database = _create_database(spark, options)
    warehouse = Warehouse(spark, options.output)
    exports.publish_star(
        refresh.read_refreshed_star(warehouse), database, warehouse
    ).show()


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    report = audit_lines(read_lines(spark, options.input), FIELDS)
    Warehouse(spark, options.output).report("file_audit", report).show(
        _SHOW_NUM_ROWS, truncate=False
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    loading.land_deliveries(
        spark, options.input, options.output, _get_trigger_config(options)
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    common_kwargs = {
        "output_dir": options.output,
        "as_of_year": options.as_of_year,
        "pace": _get_trigger_config(options),
    }
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in job_params
    }
    result = job(spark, options.input, **(job_kwargs | dict(options.set)))
    if "output_dir" not in job_params:
        result = Warehouse(spark, options.output).report(options.job, result)
    result.show(_SHOW_NUM_ROWS)


def _job_argument(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _get_trigger_config(options: argparse.Namespace) -> Pace:
    return Pace(options.files_per_batch, options.poll_seconds)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starprep", description="Property listings, ready to analyse."
    )
    parser.add_argument("--master", help="Spark master; by default Spark's own setting")
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs = subparsers.add_parser(
        "jobs", help="list the jobs that 'run' accepts, or describe one"
    )
    jobs.add_argument("job", nargs="?", choices=list(discover_jobs()), metavar="job")

    def add_command(
        name: str, action: Callable, summary: str, input_help: str | None = None
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        if input_help:
            subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument("--output", required=True, help="the warehouse folder")
        return subparser

    csv_help = "a folder of CSV files"
    reload = add_command(
        "refresh", _refresh, "run all four stages", f"{csv_help}, or a Parquet feed"
    )
    formats = get_args(refresh.SourceFormat)
    reload.add_argument(
        "--format", choices=formats, default="csv", help="how the input is stored"
    )
    reload.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )

    load = add_command(
        "load", _load, "merge one load into the warehouse", "a Parquet feed"
    )
    enrich = add_command(
        "enrich", _enrich, "run the feature stage alone", "a clean CSV hand-off"
    )
    add_command("model", _model, "reload the star alone", "a feature CSV hand-off")
    clean = add_command(
        "clean", _clean, "clean the staging table of the database in DB_*"
    )
    clean.add_argument(
        "--schema", default=database_stages.DATABASE_SCHEMA, help="its schema"
    )

    publish = add_command(
        "publish", _publish, "load the refreshed star into the database in DB_*"
    )
    publish.add_argument(
        "--schema", default=exports.DATABASE_SCHEMA, help="the database schema"
    )

    add_command("audit", _audit, "check the structure of delivered files", csv_help)
    watch = add_command(
        "watch", _watch, "land delivered files as they arrive", csv_help
    )
    run = add_command(
        "run", _run, "run one job and store its result", "a folder of Parquet tables"
    )
    run.add_argument("job", choices=list(discover_jobs()), metavar="job")
    run.add_argument(
        "--set",
        type=_job_argument,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job, such as days=30 or strict=true",
    )

    for alias_command in (reload, load, clean):
        alias_command.add_argument("--aliases", help="Parquet table of city aliases")
    for as_of_command in (reload, load, enrich, run):
        as_of_command.add_argument(
            "--as-of-year",
            type=int,
            default=date.today().year,
            help="the year that ages count to",
        )
    for streaming_command in (watch, run):
        streaming_command.add_argument(
            "--files-per-batch", type=int, help="most files in one batch"
        )
        streaming_command.add_argument(
            "--poll-seconds", type=float, help="keep watching for new files"
        )
    return parser
