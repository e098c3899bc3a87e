"""Ingest the event topic into valid and rejected tables, and repair dead-letter messages."""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import named
from wakeline.functions.text import utf8_text
from wakeline.operators.events import (
    RejectPolicy,
    repair_rejected,
    route_rejected,
    route_valid,
)
from wakeline.schemas import LINEAGE_FIELDS
from wakeline.sources.storage import StoragePath
from wakeline.sources.topics import StartPosition, Topic
from wakeline.streaming.runtime import StreamJob, stream_appended, read_appended


def subscribe(
    spark: SparkSession,
    topic: Topic,
    root: str,
    start: StartPosition | Literal["latest"],
) -> DataFrame:
    """Subscribe the job under ``root`` to the topic. ``start`` applies to the first run only.

    The start position is persisted with ``latest`` already resolved. Otherwise, each of the job's queries would
    resolve it independently and start from different offsets.
    """
    start_file = StoragePath(spark, f"{root}/first_start.json")
    if not start_file.exists():
        start = topic.end(spark) if start == "latest" else start
        start_file.write_json(
            start.isoformat() if isinstance(start, datetime) else start
        )
    saved_start = start_file.read_json()
    if isinstance(saved_start, dict):
        return topic.subscribe(
            spark, {int(partition): offset for partition, offset in saved_start.items()}
        )
    return topic.subscribe(
        spark,
        (
            saved_start
            if saved_start == "earliest"
            else datetime.fromisoformat(saved_start)
        ),
    )


def start_capture(
    spark: SparkSession,
    topic: Topic,
    root: str,
    start: StartPosition | Literal["latest"] = "latest",
    every: str | None = None,
) -> StreamJob:
    """Append every topic message from ``start`` onward to a table, with the unparsed payload as ``raw_value``."""
    messages = subscribe(spark, topic, root, start).filter(F.col("topic") == topic.name)
    raw_messages = messages.select(
        *LINEAGE_FIELDS, "broker_time", *named(raw_value=utf8_text("payload"))
    )
    return StreamJob(every).append(raw_messages, root)


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    root: str,
    start: StartPosition | Literal["latest"] = "latest",
    policy: RejectPolicy = RejectPolicy.STRICT,
    every: str | None = None,
) -> StreamJob:
    """Append every message, exactly once, to either ``<root>/valid`` or ``<root>/rejected``.

    ``start`` applies to the first run only; later runs resume from each table's checkpoint.
    """
    messages = subscribe(spark, topic, root, start)
    valid = route_valid(messages, policy)
    rejected = route_rejected(messages, policy)
    return (
        StreamJob(every)
        .append(valid, f"{root}/valid")
        .append(rejected, f"{root}/rejected")
    )


def read_valid(spark: SparkSession, root: str) -> DataFrame:
    """Read the valid table of the ingest job under ``root``."""
    return read_appended(spark, f"{root}/valid")


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejected table of the ingest job under ``root``."""
    return read_appended(spark, f"{root}/rejected")


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    """Return the union of the valid and rejected tables: one row per message, tagged with its ``route``."""
    valid = read_valid(spark, root).selectExpr("*", "'valid' AS route")
    rejected = read_rejected(spark, root).selectExpr("*", "'rejected' AS route")
    return valid.unionByName(rejected, allowMissingColumns=True)


def start_repair(
    spark: SparkSession, ingest_root: str, root: str, every: str | None = None
) -> StreamJob:
    """Attempt one repair of each dead-letter message from an ingest job, and append the results to a separate table."""
    return StreamJob(every).append(
        repair_rejected(stream_appended(spark, f"{ingest_root}/rejected")), root
    )
