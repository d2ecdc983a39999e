"""The ``airgauge`` CLI: list jobs, run a job, or run the service."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from airgauge.catalog import Query, get_jobs, summary
from airgauge.deployment import read_settings, read_toml, run_service
from airgauge.session import start_session

_OPTION_HELP = {
    "hour": "the local hour to treat as the current one (default: that of the newest reading)",
    "input_ended": "write what is still held back and close the job; switch it off while the log may grow",
    "options": "TOML file of JDBC options such as user and password; ${NAME} is read from the environment",
    "output": "folder for the job's tables and checkpoints (default: scratch space that ends with the run)",
    "slices": "replay the message log in this many parts (default: by its size)",
    "source": "TOML file with the format and options of a live source to read in place of the stored log",
    **dict.fromkeys(
        ("target", "readings_target", "scores_target"),
        "TOML file with the table to write: a path, or a database's url, name and options",
    ),
}


def _get_job_options(job: Query) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argparse_kwargs(annotation: type) -> dict:
    """Map a type annotation to keyword arguments for ``add_argument``."""
    if typing.get_origin(annotation) is typing.Literal:
        return {"choices": typing.get_args(annotation)}
    value_type = next(iter(typing.get_args(annotation)), annotation)
    if typing.get_origin(value_type) is Mapping:
        return {"type": read_toml, "metavar": "FILE"}
    if value_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": datetime.fromisoformat if value_type is datetime else value_type}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Query) -> None:
    parser.add_argument("data_dir", help="folder that holds the tables as NAME.parquet")
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    for option in _get_job_options(job):
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            default=option.default,
            help=_OPTION_HELP.get(option.name, "default: %(default)s"),
            **_get_argparse_kwargs(option.annotation),
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, exposing each job's keyword parameters as CLI options."""
    parser = argparse.ArgumentParser(
        prog="airgauge", description="Ingest, score and analyse air-quality readings."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*] (default: as spark-submit sets it)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    jobs = subparsers.add_parser("run", help="run one job").add_subparsers(
        dest="job", metavar="JOB", required=True
    )
    for name, job in get_jobs().items():
        _add_job_arguments(jobs.add_parser(name, description=summary(job)), job)

    serve_parser = subparsers.add_parser(
        "serve", help="run ingest and scheduled scoring on a live stream"
    )
    serve_parser.add_argument(
        "settings", help="TOML file that names the source and the tables"
    )
    serve_parser.add_argument(
        "--once", action="store_true", help="stop after the messages that are waiting"
    )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a ``run`` or ``serve`` command."""
    if args.command == "serve":
        run_service(spark, read_settings(args.settings), args.once)
        return
    job = get_jobs()[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Job errors propagate and terminate the process."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "".join(f"{name:29}{summary(job)}\n" for name, job in get_jobs().items()),
            end="",
        )
        return
    with start_session(args.master) as spark:
        execute(spark, args)
