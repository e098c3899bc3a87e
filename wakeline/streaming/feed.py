"""Publish the live feed's positions to the event topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import named
from wakeline.operators import feed
from wakeline.operators.events import encode_events
from wakeline.sources.topics import Topic
from wakeline.streaming.runtime import StreamJob, read_appended


def start_feed_publisher(
    frames: DataFrame,
    topic: Topic,
    root: str,
    bbox: feed.BoundingBox | None = None,
    every: str | None = None,
) -> StreamJob:
    """Publish position frames as JSON events, optionally filtered to ``bbox``.

    Errors, other message types and malformed frames are logged to a table; see :func:`read_skipped`. Each micro-batch
    also reports frame counts by kind in the observed metric ``frames``.
    """
    classified = feed.classify_frames(frames)
    skipped = classified.filter("kind != 'position'").select(
        "received_at", "kind", "detail"
    )
    counts_by_kind = named(
        **{kind: f"count_if(kind = '{kind}')" for kind in feed.FRAME_KINDS}
    )
    positions = feed.position_frames(classified.observe("frames", *counts_by_kind))
    if bbox is not None:
        positions = feed.within_box(positions, bbox)
    publisher_id = uuid.uuid5(uuid.NAMESPACE_URL, root).hex

    def publish_batch(messages: DataFrame, batch_id: int) -> None:
        topic.publish(messages, token=f"{publisher_id}-{batch_id}")

    payloads = encode_events(feed.frame_events(positions)).select("value")
    return (
        StreamJob(every)
        .each_batch(payloads, f"{root}/sent", publish_batch)
        .append(skipped, f"{root}/skipped")
    )


def read_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Read the frames skipped by the publisher under ``root``: arrival time, kind, and error text or message type."""
    return read_appended(spark, f"{root}/skipped")
