"""DuckDB SQL for the queries in :mod:`wakeline.plans.tracks`."""

import string

from wakeline.plans.inputs_sql import WITH_FIXES, distance

_NAME = f"nullif(translate(trim(vessel_name, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}'), '')"

TRACK_FIXES = f"{WITH_FIXES} SELECT mmsi, base_date_time, longitude, latitude, sog, cog, heading, line_id FROM fixes"

TRACK_LEGS = f"""{WITH_FIXES}
SELECT mmsi, base_date_time AS start_time, next_time AS end_time, seconds, distance_nm, knots, continuous
FROM legs WHERE next_time IS NOT NULL
"""

VESSEL_DAILY_SUMMARY = f"""{WITH_FIXES}
SELECT mmsi, base_date_time::DATE AS day, count(*) AS fixes, min(base_date_time) AS first_time,
       max(base_date_time) AS last_time, avg(sog) AS mean_sog, max(sog) AS max_sog,
       sum(if(continuous, distance_nm, 0)) AS distance_nm, sum(if(continuous, seconds, 0))::BIGINT AS tracked_seconds,
       sum(if(continuous AND knots >= 1, seconds, 0))::BIGINT AS moving_seconds
FROM legs GROUP BY mmsi, day
"""

TRACK_SEGMENTS = f"""{WITH_FIXES}
SELECT mmsi, segment_no, min(base_date_time) AS start_time, max(base_date_time) AS end_time,
       arg_min(longitude, second) AS start_longitude, arg_min(latitude, second) AS start_latitude,
       arg_max(longitude, second) AS end_longitude, arg_max(latitude, second) AS end_latitude,
       count(*) AS fixes, sum(if(continuous, distance_nm, 0)) AS distance_nm
FROM (SELECT *, 1 + count(*) FILTER (NOT continuous)
                 OVER (PARTITION BY mmsi ORDER BY second ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::INT
                 AS segment_no
      FROM legs)
GROUP BY mmsi, segment_no
"""

REPORTING_GAPS = f"""{WITH_FIXES}
SELECT mmsi, base_date_time AS gap_start, next_time AS gap_end, seconds, longitude, latitude, legs.distance_nm,
       NOT in_port AS at_sea
FROM legs JOIN nearest USING (mmsi, base_date_time) WHERE seconds > 7200
"""

POSITION_SPIKES = f"""{WITH_FIXES}
SELECT spike.mmsi, spike.base_date_time, spike.longitude, spike.latitude, lead_in.knots AS knots_in,
       spike.knots AS knots_out
FROM legs spike JOIN legs lead_in ON lead_in.mmsi = spike.mmsi AND lead_in.next_time = spike.base_date_time
WHERE knots_in > 60 AND knots_out > 60
  AND {distance("lead_in.", "spike.next_")} / ((lead_in.seconds + spike.seconds) / 3600) <= 60
"""

VESSEL_STOPS = f"{WITH_FIXES} SELECT * FROM stops"

TRACK_RESAMPLE = f"{WITH_FIXES} SELECT * FROM marks"

VESSEL_IDENTITY_HISTORY = f"""{WITH_FIXES}, periods AS (
    SELECT mmsi, name, min(base_date_time) AS valid_from, count(*) AS fixes
    FROM (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY second)
                    - row_number() OVER (PARTITION BY mmsi, name ORDER BY second) AS run
          FROM (SELECT *, {_NAME} AS name FROM fixes) WHERE name IS NOT NULL)
    GROUP BY mmsi, name, run
)
SELECT mmsi, (row_number() OVER history)::INT AS version, name AS vessel_name, valid_from,
       lead(valid_from) OVER history AS valid_to, fixes
FROM periods WINDOW history AS (PARTITION BY mmsi ORDER BY valid_from)
"""

SHARED_ID_DETECTION = f"""{WITH_FIXES}
SELECT * FROM (
    SELECT mmsi, base_date_time::DATE AS day, count(seconds) AS legs, count(*) FILTER (knots > 60) AS jumps,
           max(distance_nm) FILTER (knots > 60) AS max_jump_nm, count(DISTINCT {_NAME}) AS names
    FROM legs GROUP BY mmsi, day)
WHERE jumps >= 5 AND jumps * 10 >= legs
"""
