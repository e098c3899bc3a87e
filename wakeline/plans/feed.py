"""Normalise, route, publish and monitor the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named
from wakeline.functions.clock import time_text
from wakeline.operators import feed
from wakeline.operators.events import published_events
from wakeline.quality import feed as quality
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table, stream_table
from wakeline.sources.topics import FolderTopic
from wakeline.streaming import ingest
from wakeline.streaming.feed import start_feed_publisher


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_frames")


def _read_position_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.position_frames(feed.classify_frames(_read_frames(spark, data_dir)))


def _publish(
    spark: SparkSession, data_dir: str, box: feed.BoundingBox | None = None
) -> FolderTopic:
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    start_feed_publisher(
        stream_table(spark, data_dir, "feed_frames"),
        topic,
        create_scratch_folder(spark, "feed"),
        box,
    ).wait()
    return topic


def feed_select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the frames that contain a position report."""
    return _read_position_frames(spark, data_dir).select("received_at", "frame")


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each frame's arrival time as an event time: a UTC string with second precision."""
    return _read_frames(spark, data_dir).select(
        "received_at", *named(base_date_time=time_text("received_at"))
    )


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the position frames to six-field events."""
    return feed.frame_events(_read_position_frames(spark, data_dir))


def feed_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each live position to every subscription with a bounding box that contains it."""
    positions = _read_position_frames(spark, data_dir).select(
        "received_at", "mmsi", "longitude", "latitude"
    )
    return feed.match_subscriptions(
        positions, read_table(spark, data_dir, "feed_boxes")
    )


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's positions to a topic, and return the messages as a subscriber reads them."""
    return published_events(_publish(spark, data_dir).read(spark))


def feed_to_valid_table(
    spark: SparkSession,
    data_dir: str,
    box: feed.BoundingBox = feed.DEFAULT_SUBSCRIPTION,
) -> DataFrame:
    """Stream the positions in the bounding box through a topic and the ingest job, and return the valid table."""
    root = create_scratch_folder(spark, "ingest")
    ingest.start_ingest(spark, _publish(spark, data_dir, box), root, "earliest").wait()
    return ingest.read_valid(spark, root)


def feed_frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's positions, other messages, errors and malformed frames."""
    return quality.count_frames_by_kind(_read_frames(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages: gaps of more than two minutes between frames."""
    return quality.find_feed_outages(_read_frames(spark, data_dir))
