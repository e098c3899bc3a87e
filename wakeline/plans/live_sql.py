"""DuckDB SQL for the queries in :mod:`wakeline.plans.live`."""

from wakeline.plans.feed_sql import POSITION_FRAMES
from wakeline.plans.inputs_sql import (
    IS_CLEAN,
    EVENT,
    LINEAGE,
    PARSED_MESSAGES,
    WITH_FIXES,
    parse_double,
    parse_integer,
)
from wakeline.plans.traffic_sql import build_point_in_polygon_sql

_WITH_EVENTS = f"""{WITH_FIXES}, messages AS ({PARSED_MESSAGES}), clean AS (
    SELECT *, (epoch_us(broker_time) - epoch_us(base_date_time)) / 1e6 AS delay_seconds
    FROM messages WHERE accepted AND {IS_CLEAN}
), live AS (
    SELECT DISTINCT {EVENT} FROM clean WHERE delay_seconds BETWEEN -3600 AND 3600
), streamed AS (
    SELECT mmsi, base_date_time, longitude, latitude, if(sog < 102.3::DOUBLE, sog, NULL) AS sog,
           if(cog < 360, cog, NULL) AS cog
    FROM clean WHERE delay_seconds >= -3600
    QUALIFY row_number() OVER (
        PARTITION BY mmsi, base_date_time ORDER BY broker_time DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
), registry AS (
    SELECT mmsi, arg_max(nullif(trim(vessel_name, ' '), ''), second) AS vessel_name,
           arg_max(nullif(trim(imo, ' '), ''), second) AS imo,
           arg_max(nullif(trim(call_sign, ' '), ''), second) AS call_sign,
           arg_max({parse_integer("vessel_type")}, second) AS vessel_type,
           arg_max(metres, second) FILTER (isfinite(metres)) AS length_m,
           min(base_date_time) AS first_seen, max(base_date_time) AS last_seen, count(*) AS fixes
    FROM (SELECT *, {parse_double("length_m")} AS metres FROM fixes) GROUP BY mmsi
)"""

VESSEL_REGISTRY = f"{_WITH_EVENTS} SELECT * FROM registry"

STREAM_DEDUPE_EVENTS = f"{_WITH_EVENTS} SELECT * FROM live"

STREAM_LATE_EVENTS = f"""{_WITH_EVENTS}
SELECT {LINEAGE}, broker_time, {EVENT},
       CASE WHEN delay_seconds > 3600 THEN 'late' WHEN delay_seconds < -3600 THEN 'future'
            WHEN base_date_time IS NULL THEN 'untimed' END AS reason,
       delay_seconds
FROM clean WHERE reason IS NOT NULL
"""

STREAM_ENRICH_VESSELS = f"""{_WITH_EVENTS}
SELECT {LINEAGE}, {EVENT}, first_seen IS NOT NULL AS known, vessel_name, vessel_type, length_m
FROM messages LEFT JOIN registry USING (mmsi) WHERE accepted
"""

STREAM_LATEST_POSITION = f"""{_WITH_EVENTS}
SELECT * FROM live
QUALIFY row_number() OVER (
    PARTITION BY mmsi
    ORDER BY base_date_time DESC, latitude DESC, longitude DESC, sog DESC NULLS LAST, cog DESC NULLS LAST) = 1
"""

STREAM_VESSEL_SESSIONS = f"""{_WITH_EVENTS}
SELECT mmsi, min(base_date_time) AS start_time, max(base_date_time) AS end_time, count(*) AS events,
       max(sog) FILTER (sog < 102.3::DOUBLE) AS max_sog
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND) OVER (PARTITION BY mmsi ORDER BY base_date_time) AS run
      FROM (SELECT *, base_date_time - lag(base_date_time) OVER (PARTITION BY mmsi ORDER BY base_date_time) AS pause
            FROM live))
GROUP BY mmsi, run
"""

STREAM_WINDOW_TRAFFIC = f"""{_WITH_EVENTS}
SELECT time_bucket(INTERVAL 15 MINUTE, base_date_time) - back * INTERVAL 15 MINUTE AS window_start,
       floor(longitude)::INT AS cell_x, floor(latitude)::INT AS cell_y, count(*) AS events,
       count(DISTINCT mmsi) AS vessels, avg(sog) FILTER (sog < 102.3::DOUBLE) AS mean_sog
FROM live, range(4) quarters(back) GROUP BY ALL
"""

STREAM_REJECT_RATE = f"""{_WITH_EVENTS}
SELECT topic, date_trunc('hour', broker_time) AS hour_start, count(*) AS messages,
       count(*) FILTER (NOT accepted) AS rejected, rejected / count(*) AS reject_share,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes, rejected * 10 > count(*) AS alert
FROM messages GROUP BY topic, hour_start
"""

STREAM_GEOFENCE_ALERTS = f"""{_WITH_EVENTS}, trail AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY base_date_time) AS step
    FROM (SELECT mmsi, base_date_time, longitude, latitude FROM live
          QUALIFY row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY latitude DESC, longitude DESC) = 1)
), inside AS (SELECT zone_id, mmsi, step FROM ({build_point_in_polygon_sql("trail")})
), was_inside AS (SELECT zone_id, mmsi, step + 1 AS step FROM inside
), changes AS (
    SELECT *, 'enter' AS change FROM (FROM inside EXCEPT FROM was_inside)
    UNION ALL SELECT *, 'exit' FROM (FROM was_inside EXCEPT FROM inside)
)
SELECT zone_id, mmsi, base_date_time, change, longitude, latitude FROM changes JOIN trail USING (mmsi, step)
"""

STREAM_FEED_TOPIC_MATCH = f"""{_WITH_EVENTS}
SELECT s.*, {LINEAGE}, broker_time
FROM (SELECT DISTINCT received_at, mmsi, longitude, latitude FROM ({POSITION_FRAMES})
      WHERE mmsi IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL) s
LEFT JOIN (FROM messages WHERE accepted) m
  ON m.mmsi = s.mmsi AND m.longitude = s.longitude AND m.latitude = s.latitude
 AND abs(epoch_us(broker_time) - epoch_us(received_at)) <= 60000000
"""

HISTORY_STREAM_MERGE = f"""{_WITH_EVENTS}
SELECT mmsi, base_date_time, f.longitude, f.latitude, f.sog, f.cog, 'history' AS origin,
       s.latitude IS NOT NULL AS in_stream
FROM fixes f LEFT JOIN streamed s USING (mmsi, base_date_time)
UNION ALL
SELECT *, 'stream', true FROM streamed ANTI JOIN fixes USING (mmsi, base_date_time)
"""

HISTORY_STREAM_RECONCILE = f"""{_WITH_EVENTS}
SELECT base_date_time::DATE AS day, count(*) FILTER (s.latitude IS NULL) AS history_only,
       count(*) FILTER (f.latitude IS NULL) AS stream_only,
       count(*) FILTER (f.latitude = s.latitude AND f.longitude = s.longitude) AS agreeing,
       count(*) - history_only - stream_only - agreeing AS conflicting,
       count(DISTINCT mmsi) - count(DISTINCT f.mmsi) AS stream_only_vessels
FROM fixes f FULL JOIN streamed s USING (mmsi, base_date_time) GROUP BY day
"""
