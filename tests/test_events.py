"""Tests for event publishing, streaming ingestion, and folder-backed and Kafka topics."""

import codecs
import json
import signal
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from tests.odd_data import (
    at,
    aware_timestamp,
    append_stream_file,
    event,
    messages,
    position_frame,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_records,
    collect_sorted_rows,
    sql_records,
)
from wakeline.jobs.publish import publish_reports
from wakeline.plans import events, events_sql, feed, feed_sql, inputs_sql
from wakeline.schemas import EVENT_FIELDS, LINEAGE_FIELDS, TABLE_SCHEMAS
from wakeline.sources.tables import stream_parquet
from wakeline.sources.topics import MESSAGE_COLUMNS, FolderTopic, KafkaTopic
from wakeline.streaming import ingest
from wakeline.streaming.feed import read_skipped, start_feed_publisher
from wakeline.streaming.runtime import StreamJob, read_appended

codecs.register_error(
    "each_byte", lambda error: ("�" * (error.end - error.start), error.end)
)


def assert_payloads_match_columns(published_df):
    for message in collect_records(published_df):
        payload = json.loads(message.pop("value"))
        assert [(key, repr(value)) for key, value in payload.items()] == [
            (key, repr(message[key])) for key in EVENT_FIELDS
        ]


def load_envelopes(data_dir, condition):
    rows = sql_records(
        data_dir,
        f"SELECT payload, {inputs_sql.LINEAGE} FROM ({inputs_sql.PARSED_MESSAGES}) WHERE {condition}",
    )
    decoded_payloads = [
        None if row["payload"] is None else row["payload"].decode(errors="each_byte")
        for row in rows
    ]
    return [
        (payload, *(row[name] for name in LINEAGE_FIELDS))
        for payload, row in zip(decoded_payloads, rows)
    ]


@pytest.mark.parametrize("query", [events.event_publish, events.encode_event_json])
def test_reports_are_published_unchanged(spark, odd_dir, query):
    published_df = query(spark, odd_dir)
    assert_matches_sql(
        published_df.drop("value"), odd_dir, events_sql.SKIP_EMPTY_POSITIONS
    )
    assert_payloads_match_columns(published_df)


def test_position_frames_are_published(spark, data_dir):
    published_df = feed.feed_publish(spark, data_dir)
    assert_matches_sql(published_df.drop("value"), data_dir, feed_sql.FEED_NORMALIZE)
    assert_payloads_match_columns(published_df)


def test_positions_in_subscribed_bounding_box_reach_valid_table(spark, data_dir):
    valid_df = feed.feed_to_valid_table(spark, data_dir)
    expected_sql = f"""SELECT * REPLACE (base_date_time::TIMESTAMP AS base_date_time) FROM ({feed_sql.FEED_NORMALIZE})
                 WHERE latitude BETWEEN -10 AND 60 AND longitude BETWEEN -30 AND 60"""
    row_count = assert_matches_sql(
        valid_df.select(*EVENT_FIELDS), data_dir, expected_sql
    )
    assert valid_df.select(*LINEAGE_FIELDS).dropna().distinct().count() == row_count


def test_valid_table(spark, data_dir):
    valid_df = (
        events.stream_ingest_valid(spark, data_dir)
        .filter("processed_at IS NOT NULL")
        .drop("processed_at")
    )
    assert_matches_sql(
        valid_df,
        data_dir,
        f"SELECT * EXCLUDE processed_at FROM ({events_sql.ROUTE_VALID})",
    )


@pytest.mark.parametrize(
    "query", [events.stream_ingest_rejected, events.route_rejected]
)
def test_rejected_table(spark, odd_dir, query):
    assert_rows(
        query(spark, odd_dir).filter("rejected_at IS NOT NULL").drop("rejected_at"),
        load_envelopes(odd_dir, "NOT accepted"),
    )


def test_every_envelope_is_decoded_and_timestamped(spark, odd_dir):
    expected = load_envelopes(odd_dir, "true")
    assert_rows(events.decode_envelope(spark, odd_dir), expected)
    assert events.stamp_processing_time(spark, odd_dir).filter(
        "processed_at > broker_time"
    ).count() == len(expected)


def test_publishing_fills_missing_columns_and_skips_only_empty_positions(
    spark, tmp_path
):
    reports_df = spark.createDataFrame(
        [("7.0", None), (None, 1.5), ("NA", float("nan"))],
        "mmsi STRING, latitude DOUBLE",
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    assert publish_reports(reports_df, topic) == {"loaded_rows": 3, "skipped_rows": 1}
    null_event = dict.fromkeys(EVENT_FIELDS)
    published_events = [
        json.loads(payload)
        for (payload,) in collect_sorted_rows(topic.read(spark).select("payload"))
    ]
    assert published_events == [
        null_event | {"mmsi": 7},
        null_event | {"latitude": 1.5},
    ]


def test_publish_is_idempotent_per_token_and_offsets_are_unique(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    values_df = spark.range(10).selectExpr("string(id) AS value")
    for token in ("a", "a", "b", None):
        topic.publish(values_df, token)
    assert (
        topic.read(spark).count()
        == topic.read(spark).select(*LINEAGE_FIELDS).distinct().count()
        == 30
    )


def test_feed_publisher_counts_frames_by_kind_and_resumes_from_checkpoint(
    spark, tmp_path
):
    def publish_frames(*frames):
        append_stream_file(
            tmp_path / "frames", "feed_frames", [(at(0), frame) for frame in frames]
        )
        stream_df = stream_parquet(
            spark, str(tmp_path / "frames"), TABLE_SCHEMAS["feed_frames"]
        )
        job = start_feed_publisher(stream_df, topic, str(tmp_path / "job"))
        job.wait()
        return {
            kind: count
            for kind, count in job.queries[0]
            .lastProgress.observedMetrics["frames"]
            .asDict()
            .items()
            if count
        }

    topic = FolderTopic(str(tmp_path / "topic"))
    assert publish_frames(
        position_frame(1, 1, 1), '{"error":"made up for the test"}', None
    ) == {
        "position": 1,
        "error": 1,
        "malformed": 1,
    }
    assert publish_frames(position_frame(2, 1, 1), '{"MessageType":"Other"}') == {
        "position": 1,
        "other_type": 1,
    }
    assert topic.read(spark).count() == 2
    skipped_df = read_skipped(spark, str(tmp_path / "job")).select("kind", "detail")
    assert_rows(
        skipped_df,
        [("error", "made up for the test"), ("malformed", ""), ("other_type", "Other")],
    )


def test_messages_are_processed_exactly_once_across_restarts(spark, tmp_path):
    def run_ingest_and_repair():
        ingest.start_ingest(
            spark, FolderTopic(str(tmp_path / "topic")), root, "earliest"
        ).wait()
        ingest.start_repair(spark, root, str(tmp_path / "repair")).wait()
        return collect_sorted_rows(
            ingest.read_routed(spark, root).select(
                *LINEAGE_FIELDS, "route", "processed_at", "rejected_at"
            )
        )

    root = str(tmp_path / "job")
    batch = [(0, event(1, 0, 1, 1)), (0, b'{"mmsi":"1"}')]
    append_stream_file(tmp_path / "topic", "topic_messages", messages(batch))
    first_rows = run_ingest_and_repair()
    append_stream_file(
        tmp_path / "topic", "topic_messages", messages(batch, first_offset=1)
    )
    second_rows = run_ingest_and_repair()
    assert set(first_rows) < set(second_rows)
    assert [row[1:4] for row in second_rows] == [
        (0, 0, "valid"),
        (0, 1, "valid"),
        (1, 0, "rejected"),
        (1, 1, "rejected"),
    ]
    assert run_ingest_and_repair() == second_rows
    assert_rows(
        read_appended(spark, str(tmp_path / "repair")).select("offset", "mmsi"),
        [(0, 1), (1, 1)],
    )


@pytest.mark.parametrize(
    ("start", "vessels"), [({0: 1}, [1, 2, 3, 9]), ("latest", [9])]
)
def test_new_job_uses_configured_starting_offsets(spark, tmp_path, start, vessels):
    topic = FolderTopic(str(tmp_path / "topic"))
    root = str(tmp_path / "job")
    append_stream_file(
        tmp_path / "topic",
        "topic_messages",
        messages([(0, event(mmsi, 0, 1, 1)) for mmsi in range(4)]),
    )
    topic.publish(spark.range(0).selectExpr("'' AS value"))
    ingest.start_ingest(spark, topic, root, start).wait()
    publish_reports(spark.sql("SELECT 9 AS mmsi"), topic)
    ingest.start_ingest(spark, topic, root, start).wait()
    assert collect_sorted_rows(ingest.read_valid(spark, root).select("mmsi")) == [
        (mmsi,) for mmsi in vessels
    ]


def test_stopping_one_query_stops_the_other(spark, tmp_path):
    append_stream_file(tmp_path / "topic", "topic_messages", [])
    job = ingest.start_ingest(
        spark,
        FolderTopic(str(tmp_path / "topic")),
        str(tmp_path / "job"),
        every="1 second",
    )
    threading.Timer(1, job.queries[1].stop).start()
    job.wait()
    assert not any(query.isActive for query in job.queries)


def test_sigint_stops_both_queries(spark, tmp_path):
    append_stream_file(tmp_path / "topic", "topic_messages", [])
    job = ingest.start_ingest(
        spark,
        FolderTopic(str(tmp_path / "topic")),
        str(tmp_path / "job"),
        every="1 second",
    )
    with pytest.raises(KeyboardInterrupt):
        threading.Timer(1, signal.raise_signal, [signal.SIGINT]).start()
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_query_failure_stops_other_queries_and_propagates(spark, tmp_path):
    append_stream_file(tmp_path / "topic", "topic_messages", messages([(0, b"")]))
    stream_df = FolderTopic(str(tmp_path / "topic")).subscribe(spark)
    job = StreamJob("1 second").append(stream_df, str(tmp_path / "sound"))
    job.append(
        stream_df.filter("raise_error('made up for the test') IS NULL"),
        str(tmp_path / "broken"),
    )
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not any(query.isActive for query in job.queries)


def test_ingest_rejects_existing_table_without_checkpoint(spark, tmp_path):
    append_stream_file(tmp_path / "topic", "topic_messages", [])
    (tmp_path / "job/rejected/table").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        ingest.start_ingest(
            spark, FolderTopic(str(tmp_path / "topic")), str(tmp_path / "job")
        )
    assert not spark.streams.active


def test_kafka_options():
    # The broker address is a placeholder.
    topic = KafkaTopic("broker.invalid:9092", options={"maxOffsetsPerTrigger": "5"})
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.sink_options() == common_options | {"topic": "ais-events"}
    assert topic.source_options("earliest") == common_options | {
        "subscribe": "ais-events",
        "startingOffsets": "earliest",
    }
    assert json.loads(topic.source_options({0: 42})["startingOffsets"]) == {
        "ais-events": {"0": 42}
    }
    assert (
        topic.source_options(aware_timestamp(1))["startingTimestamp"] == "1735689601000"
    )


def test_kafka_records_map_to_same_schema_as_folder_topic(spark, monkeypatch):
    # A synthetic record with the columns of Spark's Kafka source.
    record = (None, event(1, 0, 2, 3), "ais-events", 4, 5, aware_timestamp(6))
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP"
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _: spark.createDataFrame([record], schema)
    )
    messages_df = KafkaTopic("broker.invalid:9092").subscribe(spark)
    assert messages_df.columns == list(MESSAGE_COLUMNS)
    assert_rows(messages_df, [("ais-events", 4, 5, at(6), event(1, 0, 2, 3))])
