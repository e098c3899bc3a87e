"""Publish historical reports to the event topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation

from wakeline.functions import named
from wakeline.operators import events
from wakeline.schemas import EVENT_FIELDS
from wakeline.sources.day_files import IS_ARCHIVE, read_records
from wakeline.sources.topics import Topic

logger = logging.getLogger(__name__)


def publish_reports(reports: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish reports as JSON events without validation, and return the loaded and skipped row counts."""
    observation = Observation()
    loaded_events = events.normalize_missing(events.project_event(reports)).observe(
        observation,
        *named(
            loaded_rows="count(*)", skipped_rows=f"count_if({events.HAS_NO_POSITION})"
        ),
    )
    topic.publish(events.encode_events(events.skip_empty_positions(loaded_events)))
    logger.info("Published to %s: %s", topic.name, observation.get)
    return observation.get


def replay_day_files(
    files: DataFrame, topic: Topic, max_records: int | None = None, share: bool = False
) -> dict[str, int]:
    """Publish the records that :func:`read_records` returns for all readable compressed daily files."""
    return publish_reports(
        read_records(files.filter(IS_ARCHIVE), EVENT_FIELDS, max_records, share), topic
    )
