"""Run any job from the command line. A job's options are the parameters of its function."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

from hayari.jobs import Job, get_all_jobs
from hayari.session import build_session
from hayari.sinks.publishing import (
    ConsoleReportSink,
    KafkaSink,
    MessageFiles,
    ReportFileSink,
)
from hayari.sources.kafka import KafkaSource
from hayari.streaming.runner import Intake, WallClock

PREVIEW_ROWS = 20
INGESTION_OPTIONS = ("poll_interval", "max_files_per_batch", "clock", "source")


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def subscription(text: str) -> KafkaSource:
    """Parse Kafka brokers and topics from `host:port,host:port/topic,topic`."""
    bootstrap_servers, topics = text.split("/")
    return KafkaSource(bootstrap_servers, topics)


def wall_clock(text: str) -> WallClock | None:
    """Parse a wall-clock lag in seconds, or return None for `off`."""
    return None if text == "off" else WallClock(int(text))


# argparse settings by parameter type. Parameters of other types can only be set from Python.
ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": instant},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job selected on the command line, then write or preview its result."""
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("function")
    output = options.pop("output")
    if "poll_interval" in options:
        options["intake"] = Intake(
            **{name: options.pop(name) for name in INGESTION_OPTIONS}
        )
    result = job(build_session(options.pop("master")), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all trend jobs."""
    parser = argparse.ArgumentParser(prog="hayari", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(function=job)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, show a preview"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if name == "sinks":
            _add_sink_options(parser)
        elif name == "intake":
            _add_ingestion_options(parser)
        elif (
            parameter.default is not parameter.empty
            and parameter.annotation in ARGPARSE_KWARGS_BY_TYPE
        ):
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s" if parameter.default else None,
                **ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def _add_ingestion_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("intake")
    for flag, arg_type, metavar, help_text in (
        (
            "--poll-interval",
            str,
            "INTERVAL",
            "keep running, such as every '60 seconds'",
        ),
        ("--max-files-per-batch", int, "N", "default: all new files"),
        (
            "--source",
            subscription,
            "SERVERS/TOPICS",
            "read Kafka in place of the table's files",
        ),
    ):
        group.add_argument(flag, type=arg_type, metavar=metavar, help=help_text)
    group.add_argument(
        "--wall-clock-lag",
        dest="clock",
        type=wall_clock,
        default=WallClock(),
        metavar="SECONDS",
        help=f"how long a running stream waits for a minute's posts, {WallClock.lag_seconds} by"
        " default; with 'off', until a later post arrives",
    )


def _add_sink_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("sinks", argument_default=argparse.SUPPRESS)
    for flag, sink_cls, metavar, help_text in (
        ("--kafka", KafkaSink, "SERVERS", "send the messages to these brokers"),
        ("--messages", MessageFiles, "FOLDER", "write the messages as Parquet"),
        ("--report", ReportFileSink, "FOLDER", "write each tick's report as text"),
    ):
        group.add_argument(
            flag,
            dest="sinks",
            action="append",
            type=sink_cls,
            metavar=metavar,
            help=help_text,
        )
    group.add_argument(
        "--console",
        dest="sinks",
        action="append_const",
        const=ConsoleReportSink(),
        help="print each tick's report",
    )
