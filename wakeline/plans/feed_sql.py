"""DuckDB SQL for the queries in :mod:`wakeline.plans.feed`."""

from wakeline.plans.inputs_sql import PARSED_FRAMES, utc

POSITION_FRAMES = f"SELECT * FROM ({PARSED_FRAMES}) WHERE kind = 'position'"

FEED_SELECT_POSITIONS = f"SELECT received_at, frame FROM ({POSITION_FRAMES})"

FORMAT_EVENT_TIME = f"""
SELECT received_at, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS base_date_time FROM ({PARSED_FRAMES})
"""

FEED_NORMALIZE = f"""
SELECT mmsi, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS base_date_time, longitude, latitude, sog, cog
FROM ({POSITION_FRAMES})
"""

FEED_BOUNDING_BOXES = f"""
SELECT subscription_id, received_at, mmsi, longitude, latitude
FROM ({POSITION_FRAMES}),
     LATERAL (SELECT DISTINCT subscription_id FROM feed_boxes
              WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east
                AND NOT isnan(north) AND NOT isnan(east))
"""

FEED_FRAME_CENSUS = f"""
SELECT received_at::DATE AS day, kind,
       CASE WHEN kind = 'error' AND json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> '$.error'
            WHEN kind = 'other_type' AND json_type(doc, '$.MessageType') = 'VARCHAR' THEN doc ->> '$.MessageType'
            ELSE '' END AS detail,
       count(*) AS frames
FROM ({PARSED_FRAMES}) GROUP BY ALL
"""

FEED_SILENCES = f"""
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
FROM (SELECT arrival AS silent_from, lead(arrival) OVER (ORDER BY arrival) AS silent_until
      FROM (SELECT DISTINCT {utc("received_at")} AS arrival FROM feed_frames))
WHERE seconds > 120
"""
