"""Tests that streaming fishing scores are accurate on held-out vessels, use no future data, and emit each alert once."""

from tests.odd_data import append_stream_file, event, messages, table
from tests.support import assert_matches_sql, assert_rows
from wakeline.plans import live, live_sql
from wakeline.schemas import EVENT_FIELDS
from wakeline.sources.storage import StoragePath
from wakeline.sources.topics import FolderTopic
from wakeline.sources.versioned import read_any_table
from wakeline.streaming.fishing import start_fishing_alerts


def test_model_trained_on_archive_scores_any_topic(spark, large_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    scored_df = live.stream_fishing_alerts(spark, large_dir, model_dir)
    valid_df = scored_df.filter(
        "probability BETWEEN 0 AND 1 AND alert = (protected AND probability >= 0.5)"
    )
    assert_matches_sql(
        valid_df.select(*EVENT_FIELDS), large_dir, live_sql.STREAM_DEDUPE_EVENTS
    )
    assert StoragePath(spark, f"{model_dir}/quality.json").read_json()["f1"] >= 0.7

    ring = [
        {"longitude": x, "latitude": y}
        for x, y in ((0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0))
    ]
    zones_df = table(spark, "sea_zones", [(1, "Reserve", "protected", None, ring)])

    def score_batches(job_name, *batches):
        for partition, batch in enumerate(batches):
            append_stream_file(
                tmp_path / job_name / "topic",
                "topic_messages",
                messages(batch, partition),
            )
            stream_df = FolderTopic(str(tmp_path / job_name / "topic")).subscribe(spark)
            start_fishing_alerts(
                stream_df, model_dir, zones_df, str(tmp_path / job_name)
            ).wait()
        return (
            read_any_table(spark, str(tmp_path / job_name / table_name))
            for table_name in ("table", "alerts")
        )

    trawling_events = [
        (
            300 * i,
            event(1, 300 * i, 1 + 0.005 * (i % 2), 1, 3 + i % 3 * 0.6, i * 67.0 % 360),
        )
        for i in range(20)
    ]
    single_batch_df, _ = score_batches("at once", trawling_events)
    incremental_df, alerts_df = score_batches(
        "in steps", trawling_events[:12], trawling_events[8:]
    )
    assert_rows(incremental_df, single_batch_df)
    assert_rows(alerts_df, single_batch_df.filter("alert"))
    assert alerts_df.count() > 10
