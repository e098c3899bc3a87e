"""Shared DuckDB SQL fragments for parsing values and events and deriving fixes."""


def parse_double(text: str) -> str:
    """Return SQL that parses a string as a double, or null if invalid."""
    pattern = r"(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def parse_integer(text: str) -> str:
    """Return SQL that parses a numeric string as a BIGINT, truncating toward zero."""
    return rf"""CASE WHEN regexp_full_match({text}, '\s*[+-]?\d+(\.\d*)?\s*')
        THEN TRY_CAST(split_part({text}, '.', 1) AS BIGINT) ELSE TRY_CAST(trunc({parse_double(text)}) AS BIGINT) END"""


def time(text: str) -> str:
    """Return SQL that parses a string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"
    return f"if(regexp_full_match({text}, '{pattern}') AND {text} > '0001', TRY_CAST({text} AS TIMESTAMP), NULL)"


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def distance(start_prefix: str, end_prefix: str) -> str:
    """Return SQL for the haversine distance in nautical miles between two positions, given their column prefixes."""
    return f"""(2 * 3440.065 * asin(sqrt(pow(sin(radians({end_prefix}latitude - {start_prefix}latitude) / 2), 2)
        + cos(radians({start_prefix}latitude)) * cos(radians({end_prefix}latitude))
        * pow(sin(radians({end_prefix}longitude - {start_prefix}longitude) / 2), 2))))"""


def leading_json_object(text: str) -> str:
    """Return SQL that extracts a string's leading JSON object: the shortest valid prefix ending in a closing brace."""
    parts = f"string_split({text}, '}}')"
    prefixes = f"list_transform(range(1, len({parts})), lambda n: array_to_string({parts}[:n], '}}') || '}}')"
    return f"list_filter({prefixes}, lambda stretch: json_valid(stretch))[1]"


def json_integer(document: str, path: str) -> str:
    """Return SQL that extracts the value at ``path`` if it is a 64-bit JSON integer, else null."""
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({document} ->> '{path}' AS BIGINT) END"""


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts the value at ``path`` as a double if it is a JSON number, else null."""
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        THEN TRY_CAST({document} ->> '{path}' AS DOUBLE) END"""


MOTION = ("longitude", "latitude", "sog", "cog")
TEXT_FIELDS = (
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "nav_status",
    "length_m",
    "width_m",
    "draft_m",
)
TEXT_FIELDS += ("cargo", "transceiver")

EVENT = "mmsi, base_date_time, longitude, latitude, sog, cog"
LINEAGE = 'topic, "partition", "offset"'

RULES = {
    "missing_required": "(mmsi IS NULL OR latitude IS NULL OR longitude IS NULL)",
    "bad_coordinates": "coalesce(latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180, false)",
    "bad_speed": "coalesce(sog < 0, false)",
    "bad_course": "coalesce(cog NOT BETWEEN 0 AND 360, false)",
}
RULE_COUNTS = ", ".join(
    f"count(*) FILTER ({is_violated}) AS {name}" for name, is_violated in RULES.items()
)
IS_CLEAN = f"(NOT ({' OR '.join(RULES.values())}))"

TYPED_REPORTS = f"""
SELECT line_id, file_date, {parse_integer("r.mmsi")} AS mmsi, nullif(r.base_date_time, '') AS base_date_time,
       {", ".join(f"{parse_double(f'r.{name}')} AS {name}" for name in (*MOTION, "heading"))},
       {", ".join(f"nullif(r.{name}, '') AS {name}" for name in TEXT_FIELDS)}
FROM daily_reports r
"""

STORED_EVENTS = f"""
SELECT mmsi, {utc("base_date_time")} AS base_date_time, longitude, latitude, sog, cog,
       topic, partition_no AS "partition", offset_no AS "offset", {utc("processed_at")} AS processed_at
FROM stored_events
"""

# Every message with its fields parsed where possible; ``accepted`` flags the well-formed ones.
PARSED_MESSAGES = f"""
SELECT *, doc IS NOT NULL AND {" AND ".join(
    f"({name} IS NOT NULL OR coalesce(json_type(doc, '$.{name}'), 'NULL') = 'NULL')" for name in ("mmsi", *MOTION)
)} AS accepted
FROM (
    SELECT *, {json_integer("doc", "$.mmsi")} AS mmsi, {time("(doc ->> '$.base_date_time')")} AS base_date_time,
           {", ".join(f"{json_number('doc', f'$.{name}')} AS {name}" for name in MOTION)}
    FROM (
        SELECT topic, partition_no AS "partition", offset_no AS "offset", {utc("broker_time")} AS broker_time,
               payload, text, {leading_json_object("text")} AS doc
        FROM (SELECT *, decode(payload, 'replace') AS text FROM topic_messages)))
"""

# Every frame with its kind and the numeric fields of its position report.
PARSED_FRAMES = f"""
SELECT *,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_exists(doc, '$.error') THEN 'error'
            WHEN (doc ->> '$.MessageType') IS DISTINCT FROM 'PositionReport' THEN 'other_type'
            WHEN json_type(doc, '$.Message.PositionReport') IS DISTINCT FROM 'OBJECT' THEN 'no_report'
            ELSE 'position' END AS kind,
       {json_integer("doc", "$.Message.PositionReport.UserID")} AS mmsi,
       {", ".join(f"{json_number('doc', f'$.Message.PositionReport.{name.title()}')} AS {name}" for name in MOTION)}
FROM (SELECT {utc("received_at")} AS received_at, frame, {leading_json_object("frame")} AS doc FROM feed_frames)
"""

# ``fixes`` retains the other columns of each source report; ``legs`` has one row per fix, with the leg that starts there.
WITH_FIXES = f"""
WITH RECURSIVE fixes AS (
    SELECT * REPLACE (CASE WHEN sog < 102.3::DOUBLE THEN sog END AS sog, CASE WHEN cog < 360 THEN cog END AS cog,
                      CASE WHEN heading >= 0 AND heading < 360 THEN heading END AS heading),
           epoch(base_date_time)::BIGINT AS second
    FROM (SELECT * REPLACE ({time("base_date_time")} AS base_date_time) FROM ({TYPED_REPORTS}) WHERE {IS_CLEAN})
    WHERE abs(base_date_time::DATE - file_date) <= 7
    QUALIFY row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY line_id) = 1
), legs AS (
    SELECT *, epoch(next_time)::BIGINT - second AS seconds, {distance("", "next_")} AS distance_nm,
           distance_nm / (seconds / 3600) AS knots, coalesce(seconds <= 1800 AND knots <= 60, false) AS continuous
    FROM (
        SELECT *, lead(base_date_time) OVER track AS next_time, row_number() OVER track AS fix_no,
               lead(longitude) OVER track AS next_longitude, lead(latitude) OVER track AS next_latitude
        FROM fixes WINDOW track AS (PARTITION BY mmsi ORDER BY base_date_time))
), nearest AS (
    SELECT mmsi, base_date_time, port.port_id, port.distance_nm,
           coalesce(port.distance_nm <= port.radius_nm AND NOT isnan(port.radius_nm), false) AS in_port
    FROM (
        SELECT mmsi, base_date_time,
               min({{distance_nm: {distance("f.", "p.")}, port_id: p.port_id, radius_nm: p.radius_nm}}) AS port
        FROM fixes f
        LEFT JOIN (FROM ports WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) p ON true
        GROUP BY mmsi, base_date_time)
), marks AS (
    SELECT mmsi, make_timestamp(mark * 1000000) AS mark_time,
           CASE WHEN x >= 180 THEN x - 360 WHEN x < -180 THEN x + 360 ELSE x END AS longitude, y AS latitude,
           base_date_time AS fix_time, sog, cog
    FROM (
        SELECT *, next_longitude - longitude AS east, (mark - second) / seconds AS part,
               longitude + part * if(abs(east) > 180, east - 360 * sign(east)::INT, east) AS x,
               latitude + part * (next_latitude - latitude) AS y
        FROM (SELECT *, unnest(range(ceil(second / 600)::BIGINT * 600, second + seconds, 600)) AS mark
              FROM legs WHERE continuous))
), stops AS (
    SELECT mmsi, min(base_date_time) AS start_time, max(base_date_time) AS end_time,
           max(second) - min(second) AS seconds, count(*) AS fixes,
           arg_min(longitude, second) AS longitude, arg_min(latitude, second) AS latitude
    FROM (
        SELECT *, count(*) FILTER (
                   (sog < 1 AND last_sog < 1 AND second - last_second <= 1800 AND {distance("last_", "")} <= 0.5)
                   IS NOT TRUE) OVER (PARTITION BY mmsi ORDER BY second) AS run
        FROM (
            SELECT *, lag(sog) OVER track AS last_sog, lag(second) OVER track AS last_second,
                   lag(longitude) OVER track AS last_longitude, lag(latitude) OVER track AS last_latitude
            FROM fixes WHERE sog IS NOT NULL WINDOW track AS (PARTITION BY mmsi ORDER BY second)))
    WHERE sog < 1 GROUP BY mmsi, run HAVING seconds >= 1800
)"""
