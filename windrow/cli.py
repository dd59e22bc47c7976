"""Command-line interface. Exits with 0 when a job completes or is stopped, and 1 on failure."""

import argparse
import inspect
import logging
import re
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Literal, get_args, get_origin

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from windrow import commands
from windrow.plans.catalog import named_queries
from windrow.session import build_session
from windrow.sources.locations import open_topic
from windrow.sources.topics import Topic
from windrow.streaming.runner import Job, Run

UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}
TOPIC_HELP = "kafka://host:port/name or a folder; either may end in ?partitions=N"

logger = logging.getLogger(__name__)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``10s``, ``5m``, ``1h`` or ``1d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(UNITS)})", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 10s or 1h"
        )
    return timedelta(**{UNITS[match[2]]: int(match[1])})


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with ``list`` and a subcommand per public function in ``windrow.commands``."""
    parser = argparse.ArgumentParser(prog="windrow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in vars(commands).items():
        if (
            inspect.isfunction(job)
            and job.__module__ == commands.__name__
            and name[0] != "_"
        ):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for parameter in inspect.signature(job).parameters.values():
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    if annotation is SparkSession:
        return
    if annotation is Run:
        parser.add_argument(
            "--state", required=True, help="a shared folder for the job's state"
        )
        parser.add_argument(
            "--commit-interval", type=duration, help="default: the job's own"
        )
        parser.add_argument(
            "--until-caught-up", action="store_true", help="stop when all is read"
        )
        parser.add_argument(
            "--quarantine", help="for corrupt records; default: STATE-quarantine"
        )
        parser.add_argument(
            "--fail-on-corrupt", action="store_true", help="instead of quarantine"
        )
        return
    kwargs = {"required": True}
    if parameter.default is not parameter.empty:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is Topic:
        kwargs["help"] = TOPIC_HELP
    elif annotation is bool:
        kwargs["action"] = "store_true"
    elif get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    else:
        kwargs["type"] = {timedelta: duration, int: int}.get(annotation, str)
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _call(job: Callable, spark: SparkSession, args: argparse.Namespace) -> object:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is SparkSession:
            return spark
        if parameter.annotation is Run:
            run_options = args.until_caught_up, args.fail_on_corrupt, args.quarantine
            return Run(args.state, args.commit_interval, *run_options)
        value = getattr(args, parameter.name)
        return open_topic(spark, value) if parameter.annotation is Topic else value

    return job(*map(resolve_argument, inspect.signature(job).parameters.values()))


def run_until_stopped(job: Job) -> None:
    """Wait for a job, stopping it on SIGINT or SIGTERM. A restart replays any unfinished batch."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    ]
    try:
        while not stop_event.is_set() and not job.awaitTermination(1):
            pass
    finally:
        job.stop()
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    try:
        result = _call(args.job, build_session(f"windrow {args.command}"), args)
        if isinstance(result, Job):
            run_until_stopped(result)
    except (ValueError, OSError) as error:
        logger.error("%s failed: %s", args.command, error)
        return 1
    except PySparkException as error:
        logger.error("%s failed: %s", args.command, error.getMessage() or error)
        return 1
    return 0
