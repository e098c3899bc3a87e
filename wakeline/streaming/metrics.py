"""Windowed streaming metrics: traffic per grid cell and message reject rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import DAY, HOUR, period_number, period_start
from wakeline.functions.rules import KNOWN_SOG
from wakeline.operators.events import parse_payloads
from wakeline.sources.versioned import VersionedTable
from wakeline.streaming.history import hours_near, in_hours
from wakeline.streaming.live import open_event_history, filter_timely_events
from wakeline.streaming.runtime import StreamJob, table_path

# Slide interval of the one-hour windows.
SLIDE_SECONDS = 900

# Alert when more than one in this many messages is rejected within an hour.
ALERT_ONE_IN = 10


def open_window_traffic(spark: SparkSession, root: str) -> VersionedTable:
    """Open the output table of :func:`start_window_traffic` under ``root``."""
    schema = "window_start TIMESTAMP, cell_x INT, cell_y INT, events BIGINT, vessels BIGINT, mean_sog DOUBLE"
    return VersionedTable(
        spark, table_path(root), schema, part=period_number("window_start", DAY)
    )


def _keep_latest_totals(totals: DataFrame) -> DataFrame:
    """Keep the latest totals per window and cell. Counts only increase, so the latest row has the most events."""
    return totals.groupBy("window_start", "cell_x", "cell_y").agg(
        *named(
            mean_sog="max_by(mean_sog, events)",
            vessels="max(vessels)",
            events="max(events)",
        )
    )


def _aggregate_window_totals(events: DataFrame) -> DataFrame:
    """Compute sliding-window totals, pre-aggregating by vessel, cell and slide interval to explode fewer rows."""
    by_slide = events.groupBy(
        "mmsi",
        *named(**geo.grid_cell(), slide=period_number("base_date_time", SLIDE_SECONDS)),
    )
    slide_totals = by_slide.agg(
        *named(
            events="count(*)",
            speeds=f"count({KNOWN_SOG})",
            speed_sum=f"sum({KNOWN_SOG})",
        )
    )
    windows = slide_totals.selectExpr(
        "*", f"explode(sequence(slide - {HOUR // SLIDE_SECONDS - 1}, slide)) AS start"
    )
    aggregations = named(
        events="sum(events)",
        vessels="count(DISTINCT mmsi)",
        mean_sog="try_divide(sum(speed_sum), sum(speeds))",
    )
    window_start = named(window_start=f"timestamp_seconds(start * {SLIDE_SECONDS})")
    return windows.groupBy(*window_start, "cell_x", "cell_y").agg(*aggregations)


def start_window_traffic(
    messages: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Maintain live event counts, distinct vessel counts and mean speed per one-degree cell and sliding hour.

    Each batch recomputes the affected windows from the event history, so the counts are exact.
    """
    table = open_window_traffic(messages.sparkSession, root)
    history = open_event_history(messages.sparkSession, f"{root}/events")

    def update_windows(events: DataFrame, batch_id: int) -> None:
        start_hours = hours_near(
            history.add_unseen(events, batch_id),
            "base_date_time",
            before=HOUR - SLIDE_SECONDS,
        )
        window_events = history.during(
            start_hours | {hour + 1 for hour in start_hours}, batch_id
        )
        table.upsert(
            _aggregate_window_totals(window_events).filter(
                in_hours("window_start", start_hours)
            ),
            _keep_latest_totals,
            batch_id,
        )

    return StreamJob(every).each_batch(
        filter_timely_events(messages), root, update_windows
    )


def open_reject_rates(spark: SparkSession, root: str) -> VersionedTable:
    """Open the output table of :func:`start_reject_rate` under ``root``."""
    schema = (
        "topic STRING, hour_start TIMESTAMP, messages BIGINT, rejected BIGINT, reject_share DOUBLE, "
        "payload_bytes BIGINT, alert BOOLEAN"
    )
    return VersionedTable(
        spark, table_path(root), schema, part=period_number("hour_start", DAY)
    )


def _aggregate_reject_rates(counts: DataFrame) -> DataFrame:
    aggregations = {
        name: f"sum({name})" for name in ("messages", "rejected", "payload_bytes")
    }
    hourly_totals = counts.groupBy("topic", "hour_start").agg(*named(**aggregations))
    return with_columns(
        hourly_totals,
        reject_share="rejected / messages",
        alert=f"rejected * {ALERT_ONE_IN} > messages",
    )


def start_reject_rate(
    messages: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Maintain the hourly reject rate per topic, with an ``alert`` flag to detect failing producers.

    Each batch is added to the stored counts exactly once, so messages can arrive in any order.
    """
    counts = parse_payloads(messages).select(
        "topic",
        *named(
            hour_start=period_start("broker_time", HOUR),
            messages="1L",
            rejected="bigint(NOT accepted)",
            payload_bytes="bigint(coalesce(length(payload), 0))",
        ),
    )
    table = open_reject_rates(messages.sparkSession, root)
    return StreamJob(every).each_batch(
        counts,
        root,
        lambda batch, batch_id: table.upsert(batch, _aggregate_reject_rates, batch_id),
    )
