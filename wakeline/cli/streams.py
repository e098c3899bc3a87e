"""Subcommands for the streaming jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from wakeline.cli.options import (
    START_OPTION,
    STREAM_OPTIONS,
    TOPIC_OPTIONS,
    command,
    option,
    resolve_topic,
)
from wakeline.jobs.registry import VesselRegistry
from wakeline.operators.events import RejectPolicy
from wakeline.operators.feed import BoundingBox
from wakeline.schemas import CSV_SCHEMA, TABLE_SCHEMAS
from wakeline.sources.tables import stream_parquet
from wakeline.streaming.feed import start_feed_publisher
from wakeline.streaming.files import start_file_cleaning
from wakeline.streaming.fishing import start_fishing_alerts
from wakeline.streaming.geofence import start_geofence
from wakeline.streaming.ingest import (
    start_capture,
    start_ingest,
    start_repair,
    subscribe,
)
from wakeline.streaming.live import (
    start_enrichment,
    start_live_events,
    start_untimely_events,
)
from wakeline.streaming.matching import start_matching
from wakeline.streaming.metrics import start_reject_rate, start_window_traffic
from wakeline.streaming.vessels import start_latest_positions, start_sessions

LIVE_JOBS = {
    "events": start_live_events,
    "untimely": start_untimely_events,
    "positions": start_latest_positions,
    "sessions": start_sessions,
    "traffic": start_window_traffic,
    "rejects": start_reject_rate,
}

_SUBSCRIBER = (*TOPIC_OPTIONS, START_OPTION, *STREAM_OPTIONS)
_FRAMES = option(
    "--frames", "Parquet folder to which the feed's receiver adds received_at and frame"
)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return subscribe(spark, resolve_topic(args, args.batch_size), args.root, args.start)


def _read_frame_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(
        spark, args.frames, TABLE_SCHEMAS["feed_frames"], args.batch_size
    )


@command(*_SUBSCRIBER)
def capture(spark: SparkSession, args: Namespace) -> None:
    """Store a topic's raw messages, starting from the latest or the specified offsets."""
    start_capture(
        spark, resolve_topic(args, args.batch_size), args.root, args.start, args.every
    ).wait()


@command(
    *_SUBSCRIBER,
    option(
        "--policy",
        "which messages to reject",
        choices=[p.value for p in RejectPolicy],
        default="strict",
    ),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Consume the event topic into a valid and a rejected table."""
    start_ingest(
        spark,
        resolve_topic(args, args.batch_size),
        args.root,
        args.start,
        args.policy,
        args.every,
    ).wait()


@command(option("--ingest-root", "root of the ingest job"), *STREAM_OPTIONS)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Recover dead-letter messages that were rejected only for their numeric formatting."""
    start_repair(spark, args.ingest_root, args.root, args.every).wait()


@command(
    _FRAMES,
    *TOPIC_OPTIONS,
    *STREAM_OPTIONS,
    option(
        "--box",
        "publish only this area",
        type=float,
        nargs=4,
        metavar=("S", "W", "N", "E"),
        default=None,
    ),
)
def feed(spark: SparkSession, args: Namespace) -> None:
    """Publish the live feed's positions to the event topic."""
    bbox = BoundingBox(*args.box) if args.box else None
    start_feed_publisher(
        _read_frame_stream(spark, args),
        resolve_topic(args),
        args.root,
        bbox,
        args.every,
    ).wait()


@command(
    option("--input", "raw zone with a folder of CSV day files per year"),
    option(
        "--schema",
        "the files' columns as DDL, if they aren't the usual 17",
        default=CSV_SCHEMA,
    ),
    option(
        "--multiline", "allow line breaks within quoted values", action="store_true"
    ),
    *STREAM_OPTIONS,
)
def clean_stream(spark: SparkSession, args: Namespace) -> None:
    """Clean day files as they land in the raw zone."""
    start_file_cleaning(
        spark,
        args.input,
        args.root,
        args.schema,
        args.multiline,
        args.every,
        args.batch_size,
    ).wait()


@command(option("job", "the table to keep", choices=list(LIVE_JOBS)), *_SUBSCRIBER)
def live(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a live table from the event topic."""
    LIVE_JOBS[args.job](_read_message_stream(spark, args), args.root, args.every).wait()


@command(option("--registry", "the stored vessel registry"), *_SUBSCRIBER)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich events with the vessel's name, type and length from the registry."""
    start_enrichment(
        _read_message_stream(spark, args),
        VesselRegistry(spark, args.registry).read(),
        args.root,
        args.every,
    ).wait()


@command(option("--zones", "Parquet table with zone_id and ring"), *_SUBSCRIBER)
def geofence(spark: SparkSession, args: Namespace) -> None:
    """Alert whenever a vessel enters or leaves a zone."""
    start_geofence(
        _read_message_stream(spark, args),
        spark.read.parquet(args.zones),
        args.root,
        args.every,
    ).wait()


@command(_FRAMES, *_SUBSCRIBER)
def match(spark: SparkSession, args: Namespace) -> None:
    """Match the live feed against the event topic."""
    start_matching(
        _read_frame_stream(spark, args),
        _read_message_stream(spark, args),
        args.root,
        args.every,
    ).wait()


@command(
    option(
        "--model-dir",
        "the folder in which 'query stream_fishing_alerts --model-dir' stored the model",
    ),
    option("--zones", "Parquet table with zone_id, zone_kind and ring"),
    *_SUBSCRIBER,
)
def fishing_alerts(spark: SparkSession, args: Namespace) -> None:
    """Score live events with a saved model, and alert on fishing in protected zones."""
    zones = spark.read.parquet(args.zones)
    start_fishing_alerts(
        _read_message_stream(spark, args), args.model_dir, zones, args.root, args.every
    ).wait()
