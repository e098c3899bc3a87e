"""DuckDB SQL for the queries in :mod:`wakeline.plans.stored`."""

from wakeline.plans.inputs_sql import (
    IS_CLEAN,
    PARSED_MESSAGES,
    RULE_COUNTS,
    STORED_EVENTS,
)
from wakeline.schemas import EVENT_FIELDS

PARQUET_SCAN = STORED_EVENTS

LATEST_EVENTS = f"""
SELECT * FROM ({STORED_EVENTS}) ORDER BY processed_at DESC, topic, "partition", "offset" DESC LIMIT 10
"""

SQL_VIEW = f"""
SELECT topic, "partition", count(*) AS events, count(DISTINCT mmsi) AS vessels, min("offset") AS first_offset,
       max("offset") AS last_offset, count(*) - count(base_date_time) AS untimed, max(processed_at) AS last_processed_at
FROM ({STORED_EVENTS}) GROUP BY ALL
"""

STREAM_RULE_AUDIT = f"""
SELECT processed_at::DATE AS day, count(*) AS events, {RULE_COUNTS}, count(*) FILTER (NOT {IS_CLEAN}) AS batch_would_drop,
       count(*) FILTER (mmsi IS NULL AND coalesce(isnan(latitude), true) AND coalesce(isnan(longitude), true))
           AS producer_would_skip,
       count(*) - count(base_date_time) AS untimed
FROM ({STORED_EVENTS}) GROUP BY day
"""

INGEST_LAG_REPORT = f"""
SELECT topic, "partition", hour_start, events, batches, lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(len(lags) * 95 + 99) // 100] AS p95_lag, lags[-1] AS max_lag, late_events, future_events
FROM (
    SELECT topic, "partition", date_trunc('hour', processed_at) AS hour_start, count(*) AS events,
           count(DISTINCT processed_at) AS batches, list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags,
           count(*) FILTER (lag > 3600) AS late_events, count(*) FILTER (lag < 0) AS future_events
    FROM (SELECT *, (floor(epoch(processed_at)) - floor(epoch(base_date_time)))::BIGINT AS lag FROM ({STORED_EVENTS}))
    GROUP BY ALL)
"""

TOPIC_OFFSET_GAPS = """
SELECT topic, partition_no AS "partition", offset_no + 1 AS first_missing, following_no - 1 AS last_missing,
       following_no - offset_no - 1 AS missing,
       NOT EXISTS (FROM topic_messages m
                   WHERE m.topic = k.topic AND m.partition_no = k.partition_no AND m.offset_no <= k.offset_no)
           AS expired
FROM (SELECT *, lead(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS following_no
      FROM (SELECT topic, partition_no, offset_no FROM stored_events
            UNION SELECT topic, partition_no, offset_no FROM topic_messages)) k
WHERE following_no > offset_no + 1
"""

PAYLOAD_KEY_CENSUS = rf"""
SELECT entry.key AS json_key,
       CASE WHEN regexp_full_match(entry.value::VARCHAR, '-?\d+') THEN 'integer'
            WHEN entry.type = 'DOUBLE' THEN 'decimal'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       json_key IN {EVENT_FIELDS} AS expected
FROM ({PARSED_MESSAGES}), json_each(doc) entry GROUP BY 1, 2
"""

VALID_TABLE_COMPACTION = f"SELECT coalesce(base_date_time, processed_at)::DATE AS event_day, * FROM ({STORED_EVENTS})"
