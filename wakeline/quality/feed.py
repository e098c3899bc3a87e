"""Monitor frame counts and outages on the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.functions import named
from wakeline.functions.clock import exact_seconds_between, period_number, utc_day
from wakeline.operators.feed import classify_frames
from wakeline.operators.sequences import SequenceSpec, with_neighbours

MIN_OUTAGE_SECONDS = 120


def count_frames_by_kind(frames: DataFrame) -> DataFrame:
    """Count frames per day and kind, grouping errors by their text and other messages by their type."""
    daily_groups = classify_frames(frames).groupBy(
        *named(day=utc_day("received_at")), "kind", "detail"
    )
    return daily_groups.agg(*named(frames="count(*)"))


def find_feed_outages(
    frames: DataFrame, threshold_seconds: int = MIN_OUTAGE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in which no frame of any kind was received.

    An outage cannot fit inside a time bucket of that length, so each bucket is first aggregated to its earliest and
    latest arrival time.
    """
    buckets = frames.groupBy(
        *named(slot=period_number("received_at", threshold_seconds))
    ).agg(*named(earliest="min(received_at)", latest="max(received_at)"))
    gap_expr = exact_seconds_between("latest", "next_earliest")
    outages = with_neighbours(
        buckets,
        SequenceSpec.in_time(order="earliest"),
        keep=f"{gap_expr} > {threshold_seconds}",
    )
    return outages.select(
        *named(silent_from="latest", silent_until="next_earliest", seconds=gap_expr)
    )
