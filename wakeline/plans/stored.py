"""Inspect, monitor and compact the valid events table, and audit its source topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.compaction import compact_valid_table
from wakeline.operators import explore
from wakeline.quality import topic as quality
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table

PARTITION_DELIVERIES = """
SELECT topic, partition, count(*) AS events, count(DISTINCT mmsi) AS vessels,
       min(offset) AS first_offset, max(offset) AS last_offset,
       count_if(base_date_time IS NULL) AS untimed, max(processed_at) AS last_processed_at
FROM ais
GROUP BY topic, partition
"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the valid events table written by earlier streaming runs."""
    return read_table(spark, data_dir, "stored_events")


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently processed events."""
    return explore.latest_events(parquet_scan(spark, data_dir))


def sql_view(
    spark: SparkSession, data_dir: str, statement: str = PARTITION_DELIVERIES
) -> DataFrame:
    """Run SQL against the valid events table as the view ``ais``; by default, summarize each topic partition."""
    return explore.run_sql(parquet_scan(spark, data_dir), statement)


def stream_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the stored events that the batch cleaning rules or the producer would have dropped."""
    return quality.audit_cleaning_rules(parquet_scan(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly lag between event time and processing time."""
    return quality.compute_ingest_lag(parquet_scan(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both the valid events table and the topic's retained messages."""
    return quality.find_offset_gaps(
        parquet_scan(spark, data_dir), read_table(spark, data_dir, "topic_messages")
    )


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON keys and value types that producers send."""
    return quality.count_payload_keys(read_table(spark, data_dir, "topic_messages"))


def valid_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the valid events table into a few files per event day and return the new table."""
    return compact_valid_table(
        parquet_scan(spark, data_dir),
        f"{create_scratch_folder(spark, 'compaction')}/events",
    )
