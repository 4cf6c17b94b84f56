"""Command-line interface to refresh the warehouse, show its releases, run a single job, or list the jobs."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import tomllib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millwright.configuration import (
    Configuration,
    ConfigurationError,
    load_configuration,
    locate,
)
from millwright.jobs import JOBS
from millwright.plans.loading.refresh import refresh_warehouse
from millwright.session import build_session
from millwright.sources.store import ParquetStore, open_store


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 0 on success, 1 if a job failed, and 2 on a usage or configuration error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    try:
        return options.command(options)
    except ConfigurationError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config",
        metavar="FILE",
        help="TOML file with the locations and Spark settings",
    )
    common.add_argument(
        "--source",
        metavar="FOLDER",
        help="Parquet source tables, instead of the configured ones",
    )
    common.add_argument(
        "--destination",
        metavar="FOLDER",
        help="where to keep tables, instead of as configured",
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")

    parser = argparse.ArgumentParser(prog="millwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    refresh = subparsers.add_parser(
        "refresh", parents=[common], help="reload the star and both catalogs"
    )
    refresh.set_defaults(command=_refresh_command)
    run = subparsers.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter, in TOML",
    )
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result, instead of showing some rows",
    )
    run.set_defaults(command=_run_command)
    releases = subparsers.add_parser(
        "releases", parents=[common], help="show where a folder's tables lie now"
    )
    releases.set_defaults(command=_releases)
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_list_command
    )
    return parser


def _resolve_configuration(
    options: argparse.Namespace, *required_sections: str
) -> Configuration:
    base_config = (
        load_configuration(options.config) if options.config else Configuration()
    )
    overrides = {
        name: {"path": path}
        for name in ("source", "destination")
        if (path := getattr(options, name))
    }
    config = dataclasses.replace(base_config, **overrides)
    for name in required_sections:
        if not getattr(config, name):
            raise ConfigurationError(
                f"give --{name}, or a [{name}] section in the --config file"
            )
    return config


def _get_or_create_session(
    options: argparse.Namespace, config: Configuration
) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        options.master, config.spark
    )


def _refresh_command(options: argparse.Namespace) -> int:
    config = _resolve_configuration(options, "source", "destination")
    spark = _get_or_create_session(options, config)
    source = open_store(spark, locate(spark, config.source))
    destination = open_store(spark, locate(spark, config.destination))
    report = refresh_warehouse(source, destination)
    for job in report.jobs:
        load_summary = ", ".join(
            f"{row_count} into {table}" for table, row_count in job.rows_loaded.items()
        )
        status = (
            f"FAILED: {job.error}"
            if job.error
            else f"extracted {job.rows_extracted} rows, loaded {load_summary}"
        )
        print(f"{job.name}: {status}")
    print(
        f"started {report.started_at:%Y-%m-%d %H:%M:%S}, took {report.seconds:.1f} seconds"
    )
    return report.exit_status


def _run_command(options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    job_params = inspect.signature(job, eval_str=True).parameters
    required = [
        name
        for name, param in job_params.items()
        if param.default is param.empty and name != "spark"
    ]
    config = _resolve_configuration(options, *required)
    try:
        job_kwargs = config.jobs.get(options.job, {}) | tomllib.loads(
            "\n".join(options.set)
        )
    except tomllib.TOMLDecodeError as error:
        raise ConfigurationError(
            f"--set takes NAME=VALUE in TOML, with quotes around a text: {error}"
        ) from error
    if unknown_params := sorted(set(job_kwargs) - set(list(job_params)[2:])):
        raise ConfigurationError(
            f"{options.job} has no parameter {', '.join(unknown_params)}"
        )

    spark = _get_or_create_session(options, config)
    for name in ("source", "destination"):
        if name in job_params and (section := getattr(config, name)):
            job_kwargs[name] = locate(spark, section)
            if not isinstance(job_kwargs[name], job_params[name].annotation):
                raise ConfigurationError(
                    f"{options.job} cannot use that kind of {name}"
                )
    result_df = job(spark, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
    return 0


def _releases(options: argparse.Namespace) -> int:
    config = _resolve_configuration(options, "destination")
    if "path" not in config.destination:
        raise ConfigurationError("only a folder has releases")
    warehouse = ParquetStore(
        _get_or_create_session(options, config), config.destination["path"]
    )
    for release, tables in warehouse.released_tables().items():
        print(f"{release}\t{', '.join(tables) or 'superseded'}")
    return 0


def _list_command(_options: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
    return 0
