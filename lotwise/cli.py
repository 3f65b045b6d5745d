"""Command-line interface. Each command's help and options come from its target's docstring and signature."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import extracts, flow, learning, orders, scheduling
from lotwise.queries.catalog import QUERIES
from lotwise.session import build_session
from lotwise.sources.schemas import SchemaError
from lotwise.sources.snapshot import UnfinishedJobError, read_snapshot
from lotwise.streaming.bookings import BookedLoadJob, BookingAlertsJob
from lotwise.streaming.demand import DailyDemandJob, MergeRequestsJob, OpenDemandJob
from lotwise.streaming.feeds import FeedJob
from lotwise.streaming.orders import OrderProgressJob, PlanOrdersJob, SplitOrdersJob

JOBS = {
    "validate": extracts.run_validation,
    "merge": orders.run_merge,
    "split": orders.run_split,
    "schedule": scheduling.run_schedule,
    "quote": scheduling.run_quote,
    "release": scheduling.run_release,
    "flow": flow.run_flow,
    "sheets": extracts.run_sheets,
    "learn-step-times": learning.run_step_learning,
    "score-step-times": learning.run_step_scoring,
    "learn-late-risk": learning.run_late_learning,
    "score-late-risk": learning.run_late_scoring,
    "forecast": learning.run_forecast,
}

STREAMS = {
    "merge-requests": MergeRequestsJob,
    "open-demand": OpenDemandJob,
    "daily-demand": DailyDemandJob,
    "split-orders": SplitOrdersJob,
    "plan-orders": PlanOrdersJob,
    "order-progress": OrderProgressJob,
    "booked-load": BookedLoadJob,
    "booking-alerts": BookingAlertsJob,
}

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat, int: int}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line error if the input or output directory is invalid."""
    options = vars(_parser().parse_args(argv))
    try:
        options.pop("run")(build_session(), **options)
    except (
        SchemaError,
        UnfinishedJobError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"lotwise: {error}") from error


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lotwise", description="Production planning on Spark.")
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        _add_command(subparsers.add_parser, name, job, run=job).add_argument(
            "output_dir"
        )

    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current from a feed."
    )
    add_stream = stream_parser.add_subparsers(
        metavar="STREAM", required=True
    ).add_parser
    for name, stream in STREAMS.items():
        command = _add_command(
            add_stream, name, stream, run=partial(_run_stream, stream)
        )
        command.add_argument("output_dir")
        command.add_argument(
            "feed_dir", help="the folder in which the feed's Parquet files arrive"
        )
        command.add_argument(
            "--every",
            help="keep running, and look for files this often, such as '1 minute'",
        )

    query_parser = subparsers.add_parser(
        "query", help="Show or save a ready-made query."
    )
    add_query = query_parser.add_subparsers(metavar="QUERY", required=True).add_parser
    for name, query in QUERIES.items():
        command = _add_command(add_query, name, query, run=partial(_run_query, query))
        command.add_argument(
            "--save-to", help="a new folder for the whole result as Parquet"
        )
    return parser


def _add_command(
    add_parser: Callable[..., ArgumentParser],
    name: str,
    target: Callable,
    run: Callable,
) -> ArgumentParser:
    description = inspect.getdoc(target)
    command = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(run=run)
    command.add_argument(
        "input_dir",
        help="a folder of <table>.parquet files, or the output folder of a job",
    )
    for parameter in inspect.signature(target).parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        if parameter.annotation is bool:
            command.add_argument(flag, action="store_true")
        elif parameter.kind is parameter.KEYWORD_ONLY or not required:
            arg_type = _PARSERS.get(parameter.annotation, str)
            command.add_argument(
                flag, type=arg_type, required=required, default=parameter.default
            )
    return command


def _run_stream(
    stream: type[FeedJob],
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    feed_dir: str,
    every: str | None,
    **options: object,
) -> None:
    job = stream(read_snapshot(spark, input_dir, check=True), output_dir, **options)
    if every:
        job.follow(feed_dir, every)
    else:
        job.catch_up(feed_dir)


def _run_query(
    query: Callable[..., DataFrame],
    spark: SparkSession,
    input_dir: str,
    save_to: str | None,
    **options: object,
) -> None:
    result_df = query(spark, input_dir, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show()
