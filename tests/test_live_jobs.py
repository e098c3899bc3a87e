"""Streaming tables and merge jobs give the same result regardless of input batching, ordering and duplicates."""

import os
import time
from datetime import timedelta

import pytest

from tests.odd_data import (
    append_stream_file,
    event,
    messages,
    numbered,
    build_edge_case_tables,
    report,
    table,
)
from tests.support import assert_matches_sql, assert_rows
from wakeline.jobs.merge import MergedPositions
from wakeline.jobs.registry import VesselRegistry
from wakeline.plans import live_sql
from wakeline.schemas import TABLE_SCHEMAS
from wakeline.sources.tables import read_table, stream_parquet
from wakeline.sources.topics import FolderTopic
from wakeline.sources.versioned import VersionedTable, read_any_table
from wakeline.streaming import geofence, live, matching, metrics, vessels
from wakeline.streaming.runtime import StreamJob, read_appended, table_path

TABLES = build_edge_case_tables()
MESSAGES_IN_BROKER_ORDER = sorted(
    TABLES["topic_messages"], key=lambda message: message[3]
)


def thirds(rows):
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def shuffled_thirds(rows):
    """Split rows into three out-of-order batches: recent rows first, then two batches that interleave in time."""
    return [
        rows[len(rows) // 2 :: 2],
        rows[: len(rows) // 2 : 2],
        rows[1 : len(rows) // 2 : 2] + rows[len(rows) // 2 + 1 :: 2],
    ]


def newest_first(rows):
    """Split rows into four batches in reverse time order, with duplicates from the first added to the last."""
    quarters = [
        rows[len(rows) * i // 4 : len(rows) * (i + 1) // 4] for i in reversed(range(4))
    ]
    return [*quarters[:3], quarters[3] + quarters[0][::5]]


def start_geofence(stream, root):
    return geofence.start_geofence(
        stream, table(stream.sparkSession, "sea_zones", TABLES["sea_zones"]), root
    )


def run_incrementally(spark, base_dir, start_job, batches):
    for rows in batches:
        append_stream_file(base_dir / "topic", "topic_messages", rows)
        start_job(
            FolderTopic(str(base_dir / "topic")).subscribe(spark), str(base_dir / "job")
        ).wait()
    return read_any_table(spark, table_path(str(base_dir / "job")))


@pytest.mark.parametrize(
    ("start", "split", "sql"),
    [
        pytest.param(
            live.start_live_events,
            thirds,
            live_sql.STREAM_DEDUPE_EVENTS,
            id="live events",
        ),
        pytest.param(
            vessels.start_sessions,
            thirds,
            live_sql.STREAM_VESSEL_SESSIONS,
            id="sessions",
        ),
        pytest.param(
            metrics.start_window_traffic,
            thirds,
            live_sql.STREAM_WINDOW_TRAFFIC,
            id="windows",
        ),
        pytest.param(
            live.start_live_events,
            newest_first,
            live_sql.STREAM_DEDUPE_EVENTS,
            id="live events backward",
        ),
        pytest.param(
            vessels.start_sessions,
            newest_first,
            live_sql.STREAM_VESSEL_SESSIONS,
            id="sessions backward",
        ),
        pytest.param(
            metrics.start_window_traffic,
            newest_first,
            live_sql.STREAM_WINDOW_TRAFFIC,
            id="windows backward",
        ),
        pytest.param(
            start_geofence, thirds, live_sql.STREAM_GEOFENCE_ALERTS, id="geofence"
        ),
        pytest.param(
            start_geofence,
            shuffled_thirds,
            live_sql.STREAM_GEOFENCE_ALERTS,
            id="geofence in any order",
        ),
        pytest.param(
            vessels.start_latest_positions,
            shuffled_thirds,
            live_sql.STREAM_LATEST_POSITION,
            id="positions",
        ),
        pytest.param(
            metrics.start_reject_rate,
            shuffled_thirds,
            live_sql.STREAM_REJECT_RATE,
            id="reject rate",
        ),
    ],
)
def test_result_is_independent_of_batching_and_restarts(
    spark, odd_dir, tmp_path, start, split, sql
):
    assert_matches_sql(
        run_incrementally(spark, tmp_path, start, split(MESSAGES_IN_BROKER_ORDER)),
        odd_dir,
        sql,
    )


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a callable that makes the next write to any versioned table raise right after it commits."""
    original_commit = VersionedTable._commit

    def commit_and_raise(*args):
        monkeypatch.setattr(VersionedTable, "_commit", original_commit)
        original_commit(*args)
        raise OSError("crash made up for the test")

    return lambda: monkeypatch.setattr(VersionedTable, "_commit", commit_and_raise)


@pytest.mark.parametrize(
    ("start", "sql"),
    [
        pytest.param(
            vessels.start_sessions, live_sql.STREAM_VESSEL_SESSIONS, id="sessions"
        ),
        pytest.param(
            metrics.start_window_traffic, live_sql.STREAM_WINDOW_TRAFFIC, id="windows"
        ),
        pytest.param(
            metrics.start_reject_rate, live_sql.STREAM_REJECT_RATE, id="reject rate"
        ),
        pytest.param(start_geofence, live_sql.STREAM_GEOFENCE_ALERTS, id="geofence"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, odd_dir, tmp_path, crash_after_commit, start, sql
):
    midpoint = len(MESSAGES_IN_BROKER_ORDER) // 2
    for rows in (
        MESSAGES_IN_BROKER_ORDER[:midpoint],
        MESSAGES_IN_BROKER_ORDER[midpoint:],
    ):
        crash_after_commit()
        with pytest.raises(Exception, match="crash made up"):
            run_incrementally(spark, tmp_path, start, [rows])
        result_df = run_incrementally(spark, tmp_path, start, [[]])
    assert_matches_sql(result_df, odd_dir, sql)


def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    initial_batch = messages(
        [(-1700, event(1, -1700, 0, 0)), (1700, event(1, 1700, 0, 0))]
    )
    assert (
        run_incrementally(
            spark, tmp_path, vessels.start_sessions, [initial_batch]
        ).count()
        == 2
    )
    (session,) = run_incrementally(
        spark,
        tmp_path,
        vessels.start_sessions,
        [messages([(3000, event(1, 50, 0, 0))], 1)],
    ).collect()
    assert (session.end_time - session.start_time, session.events) == (
        timedelta(seconds=3400),
        3,
    )


def test_deduplication_keeps_messages_that_are_weeks_late(spark, tmp_path):
    seconds = (5_000_000, 500_000, 0, 5_000_000)
    batches = [
        messages([(second, event(1, second, 0, 0))], i)
        for i, second in enumerate(seconds)
    ]
    assert (
        run_incrementally(spark, tmp_path, live.start_live_events, batches).count() == 3
    )


@pytest.mark.parametrize("name", ["topic_messages", "feed_frames"])
def test_file_stream_reads_month_old_files(spark, tmp_path, name):
    for file_index, age_days in enumerate((0, 30)):
        append_stream_file(tmp_path / "input", name, TABLES[name][:2])
        mtime = time.time() - age_days * 86_400
        os.utime(tmp_path / "input" / f"{file_index:03d}.parquet", (mtime, mtime))
        stream = stream_parquet(spark, str(tmp_path / "input"), TABLE_SCHEMAS[name])
        StreamJob().append(stream, str(tmp_path / "job")).wait()
    assert read_appended(spark, str(tmp_path / "job")).count() == 4


def test_small_batch_writes_only_upserted_positions(spark, tmp_path):
    initial_files = set(
        run_incrementally(
            spark, tmp_path, vessels.start_latest_positions, [MESSAGES_IN_BROKER_ORDER]
        ).inputFiles()
    )
    updated_df = run_incrementally(
        spark,
        tmp_path,
        vessels.start_latest_positions,
        [messages([(0, event(1, 0, 0, 0))], 9)],
    )
    assert initial_files < set(updated_df.inputFiles())
    assert (
        spark.read.parquet(*set(updated_df.inputFiles()) - initial_files).count() == 1
    )


@pytest.mark.parametrize("order", ["feed leads", "topic leads", "opposite directions"])
def test_matching_is_independent_of_stream_arrival_order(
    spark, odd_dir, tmp_path, order
):
    frames = sorted(TABLES["feed_frames"], key=lambda frame: frame[0])
    batch_pairs = {
        "feed leads": zip([frames, [], []], thirds(MESSAGES_IN_BROKER_ORDER)),
        "topic leads": zip(thirds(frames), [MESSAGES_IN_BROKER_ORDER, [], []]),
        "opposite directions": zip(
            newest_first(frames), [*thirds(MESSAGES_IN_BROKER_ORDER), []]
        ),
    }[order]
    for new_frames, new_messages in batch_pairs:
        append_stream_file(tmp_path / "frames", "feed_frames", new_frames)
        append_stream_file(tmp_path / "topic", "topic_messages", new_messages)
        feed_df = stream_parquet(
            spark, str(tmp_path / "frames"), TABLE_SCHEMAS["feed_frames"]
        )
        matching.start_matching(
            feed_df,
            FolderTopic(str(tmp_path / "topic")).subscribe(spark),
            str(tmp_path / "job"),
        ).wait()
    result_df = read_any_table(spark, table_path(str(tmp_path / "job")))
    assert_matches_sql(result_df, odd_dir, live_sql.STREAM_FEED_TOPIC_MATCH)


def test_merged_positions_are_independent_of_batch_order(spark, odd_dir, tmp_path):
    reports_df = read_table(spark, odd_dir, "daily_reports")
    topic_df = read_table(spark, odd_dir, "topic_messages")
    positions = MergedPositions(spark, str(tmp_path))
    positions.merge_reports(reports_df.filter("line_id > 900"))
    positions.merge_messages(topic_df.filter("partition = 1"))
    positions.merge_reports(reports_df.filter("line_id < 1000"))
    positions.merge_messages(topic_df)
    assert_matches_sql(positions.read(), odd_dir, live_sql.HISTORY_STREAM_MERGE)


def test_registry_handles_late_duplicate_and_interrupted_merges(
    spark, odd_dir, tmp_path, crash_after_commit
):
    reports_df = read_table(spark, odd_dir, "daily_reports")
    VesselRegistry(spark, str(tmp_path)).merge(
        reports_df.filter("file_date >= '2025-01-02'")
    )
    crash_after_commit()
    with pytest.raises(OSError, match="crash made up"):
        VesselRegistry(spark, str(tmp_path)).merge(
            reports_df.filter("file_date < '2025-01-01'")
        )
    VesselRegistry(spark, str(tmp_path)).merge(
        reports_df.filter("file_date IN ('2025-01-01', '2025-01-02')")
    )
    assert_matches_sql(
        VesselRegistry(spark, str(tmp_path)).read(), odd_dir, live_sql.VESSEL_REGISTRY
    )


def test_registry_keeps_latest_non_blank_values(spark, tmp_path):
    updates = [(0, "Old", "IMO1"), (90_000, "New ", None), (90_001, " ", "")]
    rows = numbered(
        [
            report(1, second, 0, 0, vessel_name=name, imo=imo)
            for second, name, imo in updates
        ]
    )
    registry = VesselRegistry(spark, str(tmp_path))
    registry.merge(table(spark, "daily_reports", rows[1:]))
    registry.merge(table(spark, "daily_reports", rows[:1]))
    assert_rows(
        registry.read().select("vessel_name", "imo", "fixes"), [("New", "IMO1", 3)]
    )
