"""Streaming jobs that run until the event topic is fully consumed, plus merge and reconciliation with the archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.identity import build_vessel_registry
from wakeline.jobs import merge
from wakeline.plans.inputs import read_detailed_fixes, read_fixes, read_reports
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.storage import StoragePath
from wakeline.sources.tables import read_table, stream_table, table_path
from wakeline.sources.topics import FolderTopic
from wakeline.streaming import fishing, geofence, live, matching, metrics, vessels
from wakeline.streaming.runtime import read_appended

logger = logging.getLogger(__name__)


def _subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(table_path(data_dir, "topic_messages")).subscribe(spark)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a table of clean, on-time events, deduplicating producer retries."""
    output_dir = create_scratch_folder(spark, "live")
    live.start_live_events(_subscribe(spark, data_dir), output_dir).wait()
    return live.read_live_events(spark, output_dir)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that are late, future-dated or missing a timestamp."""
    output_dir = create_scratch_folder(spark, "untimely")
    live.start_untimely_events(_subscribe(spark, data_dir), output_dir).wait()
    return read_appended(spark, output_dir)


def stream_enrich_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with the vessel name, type and length from the archive's vessel registry."""
    root = create_scratch_folder(spark, "enriched")
    live.start_enrichment(
        _subscribe(spark, data_dir),
        build_vessel_registry(read_reports(spark, data_dir)),
        root,
    ).wait()
    return read_appended(spark, root)


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each vessel's latest position."""
    output_dir = create_scratch_folder(spark, "positions")
    vessels.start_latest_positions(_subscribe(spark, data_dir), output_dir).wait()
    return vessels.open_latest_positions(spark, output_dir).read()


def stream_vessel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vessel's events to track when it starts and stops reporting."""
    output_dir = create_scratch_folder(spark, "sessions")
    vessels.start_sessions(_subscribe(spark, data_dir), output_dir).wait()
    return vessels.open_vessel_sessions(spark, output_dir).read()


def stream_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live traffic per one-degree grid cell over a one-hour sliding window."""
    output_dir = create_scratch_folder(spark, "windows")
    metrics.start_window_traffic(_subscribe(spark, data_dir), output_dir).wait()
    return metrics.open_window_traffic(spark, output_dir).read()


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the hourly message reject rate to flag a failing producer."""
    output_dir = create_scratch_folder(spark, "rejects")
    metrics.start_reject_rate(_subscribe(spark, data_dir), output_dir).wait()
    return metrics.open_reject_rates(spark, output_dir).read()


def stream_geofence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a vessel enters or exits a zone."""
    output_dir = create_scratch_folder(spark, "geofence")
    geofence.start_geofence(
        _subscribe(spark, data_dir),
        read_table(spark, data_dir, "sea_zones"),
        output_dir,
    ).wait()
    return geofence.open_geofence_alerts(spark, output_dir).read()


def stream_feed_topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed positions to topic messages to find positions that never reach the topic."""
    root = create_scratch_folder(spark, "matches")
    matching.start_matching(
        stream_table(spark, data_dir, "feed_frames"), _subscribe(spark, data_dir), root
    ).wait()
    return matching.open_feed_matches(spark, root).read()


def stream_fishing_alerts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fixes: str | None = None,
) -> DataFrame:
    """Train a fishing model on the archive, score every live event, and alert on fishing in protected zones."""
    output_dir = create_scratch_folder(spark, "fishing")
    model_dir = model_dir or f"{output_dir}/model"
    labels = fishing.train_live_model(
        read_detailed_fixes(spark, data_dir, fixes), model_dir
    )
    zones = read_table(spark, data_dir, "sea_zones")
    fishing.start_fishing_alerts(
        _subscribe(spark, data_dir), model_dir, zones, output_dir
    ).wait()
    scored_events = fishing.open_scored_events(spark, output_dir).table.read()
    quality_metrics = fishing.evaluate_alerts(scored_events, labels)
    StoragePath(spark, f"{model_dir}/quality.json").write_json(quality_metrics)
    logger.info("Live fishing scores on held-out vessels: %s", quality_metrics)
    return scored_events


def history_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic messages, then the later-arriving daily files, into one position per vessel and second."""
    positions = merge.MergedPositions(spark, create_scratch_folder(spark, "merged"))
    positions.merge_messages(read_table(spark, data_dir, "topic_messages"))
    positions.merge_reports(read_reports(spark, data_dir))
    return positions.read()


def history_stream_reconcile(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Reconcile the archive with the topic by day, counting conflicts and positions missing from either side."""
    return merge.reconcile(
        read_fixes(spark, data_dir, fixes),
        read_table(spark, data_dir, "topic_messages"),
    )
