"""Helpers for declaring subcommands, and their shared options."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.day_load import IfExists
from wakeline.sources.csv_archive import read_archive
from wakeline.sources.tables import replace_table
from wakeline.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)

KAFKA_PREFIX = "kafka://"
PREVIEW_ROWS = 20

Option = tuple[str, dict[str, Any]]
Runner = Callable[[SparkSession, Namespace], int | None]


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define a subcommand argument. A ``--`` flag is required unless it has a ``default`` or an ``action``."""
    if flag.startswith("--") and not {"default", "action"} & kwargs.keys():
        kwargs["required"] = True
    return flag, {"help": description, **kwargs}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Runner
    options: tuple[Option, ...]

    def add_to(self, subparsers: Any) -> None:
        """Register this command with an ``argparse`` subparser collection."""
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def command(*options: Option) -> Callable[[Runner], Command]:
    """Return a decorator that turns a ``(spark, args)`` handler into a subcommand."""
    return lambda handler: Command(handler, options)


def _start(text: str) -> StartPosition:
    return (
        text
        if text in ("latest", "earliest")
        else {int(key): offset for key, offset in json.loads(text).items()}
    )


IF_EXISTS_OPTION = option(
    "--if-exists",
    "what to do if the day is already there",
    choices=[m.value for m in IfExists],
    default="overwrite",
)
OUTPUT_OPTION = option(
    "--output",
    "Parquet table to replace; without it the first rows are printed",
    default=None,
)
REPORT_OPTIONS = (
    option(
        "--input",
        "raw zone with a folder of CSV day files per year, or a Parquet table of reports",
    ),
    option("--format", "what the input is", choices=["csv", "parquet"], default="csv"),
)
TOPIC_OPTIONS = (
    option(
        "--broker", f"{KAFKA_PREFIX}HOST:PORT, or a folder that stands in for the topic"
    ),
    option("--topic", "name of the topic", default=DEFAULT_TOPIC),
    option(
        "--kafka-option",
        "KEY=VALUE for Spark's Kafka connector; may be repeated",
        action="append",
        default=[],
    ),
)
STREAM_OPTIONS = (
    option(
        "--root",
        "folder for the job's tables and checkpoints; use the same one to resume",
    ),
    option(
        "--every",
        "run on with this interval, such as '30 seconds', instead of ending when idle",
        default=None,
    ),
    option(
        "--batch-size",
        "the most files, or Kafka messages, in one micro-batch",
        type=int,
        default=None,
    ),
)
START_OPTION = option(
    "--start",
    'latest, earliest, or offsets by partition as {"0": 42}',
    type=_start,
    default="latest",
)


def resolve_topic(args: Namespace, batch_size: int | None = None) -> Topic:
    """Return the topic specified by ``TOPIC_OPTIONS``, limiting micro-batches to ``batch_size`` messages or files."""
    if args.broker.startswith(KAFKA_PREFIX):
        kafka_options = dict(pair.split("=", 1) for pair in args.kafka_option)
        if batch_size is not None:
            kafka_options["maxOffsetsPerTrigger"] = str(batch_size)
        return KafkaTopic(
            args.broker.removeprefix(KAFKA_PREFIX), args.topic, kafka_options
        )
    return FolderTopic(args.broker, args.topic, batch_size)


def read_input_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the CSV or Parquet reports specified by ``REPORT_OPTIONS``."""
    return (
        read_archive(spark, args.input, numbered=True)
        if args.format == "csv"
        else spark.read.parquet(args.input)
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Overwrite the table specified by ``OUTPUT_OPTION`` with ``df``, or print a preview if none is given."""
    if args.output:
        replace_table(df, args.output)
    else:
        df.show(PREVIEW_ROWS, truncate=60)
