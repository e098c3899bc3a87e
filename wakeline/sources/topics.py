"""Event topic sources and sinks, backed by Kafka or a directory of Parquet files.

Both backends expose the same message schema: topic, partition, offset, broker_time and payload.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import named
from wakeline.schemas import LINEAGE_FIELDS, TABLE_SCHEMAS
from wakeline.sources.storage import StoragePath, escape_glob
from wakeline.sources.tables import LINEAGE_COLUMN_MAPPING, stream_parquet

DEFAULT_TOPIC = "ais-events"
MESSAGE_COLUMNS = (*LINEAGE_FIELDS, "broker_time", "payload")

# Start position for a new consumer: the earliest offset, a timestamp, or per-partition offsets.
StartPosition = Literal["earliest"] | datetime | Mapping[int, int]

# Number of low-order bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package in the Spark session."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, start: StartPosition) -> dict[str, str]:
        """Return the Spark Kafka source options for consuming from ``start``."""
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(int(start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        elif isinstance(start, Mapping):
            start_options = {"startingOffsets": json.dumps({self.name: dict(start)})}
        else:
            start_options = {"startingOffsets": start}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **start_options,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Spark Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def end(self, spark: SparkSession) -> StartPosition:
        """Return the current time as a start position that skips existing messages. Sensitive to clock skew."""
        return datetime.now(timezone.utc)

    def subscribe(
        self, spark: SparkSession, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        records = (
            spark.readStream.format("kafka")
            .options(**self.source_options(start))
            .load()
        )
        return records.select(
            *LINEAGE_FIELDS, *named(broker_time="timestamp", payload="value")
        )

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Publish the string column ``value`` as unkeyed messages with at-least-once delivery. Ignores ``token``."""
        messages.select("value").write.format("kafka").options(
            **self.sink_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for replays, broker exports and deployments without Kafka. Single writer only."""

    path: str
    name: str = DEFAULT_TOPIC
    files_per_batch: int | None = None

    def end(self, spark: SparkSession) -> StartPosition:
        """Return each partition's next offset as a start position that skips existing messages."""
        by_partition = (
            self.read(spark).filter(F.col("topic") == self.name).groupBy("partition")
        )
        return dict(by_partition.agg(F.max("offset") + 1).collect())

    def subscribe(
        self, spark: SparkSession, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Return the directory's messages as a streaming DataFrame.

        Offsets are topic-specific, so passing them restricts the stream to this topic. Partitions without a starting
        offset are read from the beginning.
        """
        messages = stream_parquet(
            spark, self.path, TABLE_SCHEMAS["topic_messages"], self.files_per_batch
        )
        if isinstance(start, datetime):
            messages = messages.filter(F.col("broker_time") >= F.lit(start))
        elif isinstance(start, Mapping):
            offset_pairs = ", ".join(
                f"{int(partition)}, {int(offset)}L"
                for partition, offset in start.items()
            )
            is_before_start = (
                f"offset < try_element_at(map({offset_pairs}), partition)"
                if start
                else "false"
            )
            messages = messages.filter(F.col("topic") == self.name).filter(
                f"({is_before_start}) IS NOT TRUE"
            )
        elif start != "earliest":
            raise ValueError(f"Unknown start position: {start!r}")
        return messages.select(*MESSAGE_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all published messages as a batch DataFrame."""
        paths = (
            [escape_glob(self.path)] if StoragePath(spark, self.path).exists() else []
        )
        messages = spark.read.schema(TABLE_SCHEMAS["topic_messages"]).parquet(
            *paths, recursiveFileLookup=True
        )
        return messages.withColumnsRenamed(LINEAGE_COLUMN_MAPPING).select(
            *MESSAGE_COLUMNS
        )

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Append the string column ``value`` as unkeyed messages.

        ``token`` is an idempotency key: the write is skipped if the last batch completed with the same token.
        Each task maps to one topic partition, avoiding a shuffle. Offsets increase across batches but have gaps.
        """
        topic_dir = StoragePath(messages.sparkSession, self.path)
        batch_dirs = [
            entry.name
            for entry in topic_dir.entries()
            if entry.is_folder and entry.name[0].isdigit()
        ]
        last_batch_number, _, last_token = (
            batch_dirs[-1].partition("-") if batch_dirs else ("-1", "", "")
        )
        if token == last_token and (topic_dir / batch_dirs[-1] / "_SUCCESS").exists():
            return
        batch_number = int(last_batch_number) + 1
        message_columns = named(
            partition_no="spark_partition_id()",
            offset_no=f"{batch_number << _ROW_BITS}L + (monotonically_increasing_id() & {(1 << _ROW_BITS) - 1}L)",
            broker_time="current_timestamp()",
            msg_key="binary(NULL)",
            payload="binary(value)",
        )
        batch_path = f"{topic_dir.path}/{batch_number:09d}-{token or uuid.uuid4().hex}"
        messages.select(
            F.lit(self.name).alias("topic"), *message_columns
        ).write.parquet(batch_path)


Topic = KafkaTopic | FolderTopic
