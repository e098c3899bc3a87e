"""Publish reports as events, and ingest the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.jobs import publish
from wakeline.operators import events
from wakeline.operators.events import RejectPolicy
from wakeline.plans.inputs import read_reports
from wakeline.schemas import EVENT_FIELDS, LINEAGE_FIELDS
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table, table_path
from wakeline.sources.topics import FolderTopic
from wakeline.streaming import ingest
from wakeline.streaming.runtime import read_appended


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def _ingest_topic(
    spark: SparkSession, data_dir: str, policy: RejectPolicy = RejectPolicy.STRICT
) -> str:
    """Run the ingest job over the entire topic and return its output root folder."""
    root = create_scratch_folder(spark, "ingest")
    ingest.start_ingest(
        spark,
        FolderTopic(table_path(data_dir, "topic_messages")),
        root,
        "earliest",
        policy,
    ).wait()
    return root


def project_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every report to the six event fields."""
    return events.project_event(read_reports(spark, data_dir))


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every report to an event, replacing NaN and infinity with null."""
    return events.normalize_missing(project_event(spark, data_dir))


def skip_empty_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the publishable events: those with an MMSI or at least one coordinate."""
    return events.skip_empty_positions(normalize_missing(spark, data_dir))


def encode_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each publishable event as a JSON message, without sending it."""
    return events.encode_events(skip_empty_positions(spark, data_dir))


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports to a topic, and return the messages as a subscriber reads them."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    publish.publish_reports(read_reports(spark, data_dir), topic)
    return events.published_events(topic.read(spark))


def replay_to_valid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the compressed day files through a topic and the ingest job, and return the valid table."""
    root = create_scratch_folder(spark, "replay")
    topic = FolderTopic(f"{root}/topic")
    publish.replay_day_files(read_table(spark, data_dir, "day_files"), topic)
    ingest.start_ingest(spark, topic, root, "earliest").wait()
    return ingest.read_valid(spark, root)


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message's payload to a string, keeping its lineage columns."""
    return events.decode_envelope(_read_messages(spark, data_dir))


def parse_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every payload into the six event fields, and flag whether it is well-formed."""
    return events.parse_payloads(_read_messages(spark, data_dir)).select(
        *LINEAGE_FIELDS, "accepted", *EVENT_FIELDS
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw and parsed timestamp; invalid timestamps parse to null."""
    raw_timestamps = read_reports(spark, data_dir).selectExpr(
        "line_id", "base_date_time AS written", "base_date_time"
    )
    return events.parse_event_time(raw_timestamps)


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message's lineage columns and broker time, with a processing timestamp added."""
    return events.with_processing_time(
        _read_messages(spark, data_dir).select(*LINEAGE_FIELDS, "broker_time"),
        "processed_at",
    )


def route_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the valid table in batch, using each message's broker time as its processing time."""
    return events.route_valid(
        _read_messages(spark, data_dir), clock=F.col("broker_time")
    )


def route_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the rejected table in batch, using each message's broker time as its processing time."""
    return events.route_rejected(
        _read_messages(spark, data_dir), clock=F.col("broker_time")
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as a stream, and count the valid and rejected messages per partition."""
    routed = ingest.read_routed(spark, _ingest_topic(spark, data_dir))
    return routed.groupBy("topic", "partition", "route").agg(
        F.count("*").alias("messages")
    )


def stream_ingest_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as a stream, and return the valid table."""
    return ingest.read_valid(spark, _ingest_topic(spark, data_dir))


def stream_ingest_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as a stream, and return the rejected (dead-letter) table."""
    return ingest.read_rejected(spark, _ingest_topic(spark, data_dir))


def stream_ingest_null_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic under the lenient policy, which rejects only blank payloads, and return both tables."""
    routed = ingest.read_routed(
        spark, _ingest_topic(spark, data_dir, RejectPolicy.NULL_ONLY)
    )
    return routed.select(*LINEAGE_FIELDS, "route", *EVENT_FIELDS)


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then recover the dead-letter messages rejected only for their numeric formatting."""
    root = create_scratch_folder(spark, "repair")
    ingest.start_repair(spark, _ingest_topic(spark, data_dir), root).wait()
    return read_appended(spark, root)
