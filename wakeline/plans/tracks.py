"""Position fix extraction and per-vessel track analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import identity, simplify, strands, tracks
from wakeline.analytics.fixes import DETAIL_COLUMNS
from wakeline.jobs.fixes import write_fixes
from wakeline.plans.inputs import (
    read_detailed_fixes,
    read_fixes,
    read_ports,
    read_reports,
)
from wakeline.sources.scratch import create_scratch_folder


def track_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fixes table used for analysis: one clean, timestamped position per vessel and second."""
    return write_fixes(
        read_reports(spark, data_dir), create_scratch_folder(spark, "fixes")
    ).drop(*DETAIL_COLUMNS)


def track_legs(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Compute elapsed time, distance and implied speed between each vessel's consecutive fixes."""
    return tracks.track_legs(read_fixes(spark, data_dir, fixes))


def vessel_daily_summary(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Summarize fix counts, speeds, distance sailed and time under way per vessel and day."""
    return tracks.summarize_vessel_days(read_fixes(spark, data_dir, fixes))


def track_segments(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Split each track into continuous segments at reporting gaps and implausible position jumps."""
    return tracks.track_segments(read_fixes(spark, data_dir, fixes))


def reporting_gaps(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Find vessel reporting gaps longer than two hours and flag those that began at sea."""
    return tracks.reporting_gaps(
        read_fixes(spark, data_dir, fixes), read_ports(spark, data_dir)
    )


def position_spikes(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Detect isolated outlier fixes that are implausibly far from their track."""
    return tracks.position_spikes(read_fixes(spark, data_dir, fixes))


def vessel_stops(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Detect each vessel's stops, with location and duration."""
    return tracks.vessel_stops(read_fixes(spark, data_dir, fixes))


def track_resample(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Resample all tracks to aligned ten-minute intervals by interpolation."""
    return tracks.resample(read_fixes(spark, data_dir, fixes))


def track_simplify(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Simplify tracks for mapping and storage while preserving their shape."""
    return simplify.simplify_tracks(read_fixes(spark, data_dir, fixes))


def vessel_identity_history(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Build each vessel's name history with validity periods."""
    return identity.build_name_history(
        identity.normalize_vessel_names(read_detailed_fixes(spark, data_dir, fixes))
    )


def shared_id_detection(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Detect the days on which multiple transponders report concurrently under the same MMSI."""
    return identity.detect_shared_id_days(
        identity.normalize_vessel_names(read_detailed_fixes(spark, data_dir, fixes))
    )


def shared_id_track_split(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Split each MMSI's fixes into sub-tracks that are physically plausible for a single vessel."""
    return strands.split_strands(read_fixes(spark, data_dir, fixes))
