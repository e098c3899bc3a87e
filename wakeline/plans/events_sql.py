"""DuckDB SQL for the queries in :mod:`wakeline.plans.events`."""

from wakeline.plans.inputs_sql import (
    EVENT,
    LINEAGE,
    MOTION,
    PARSED_MESSAGES,
    TYPED_REPORTS,
    parse_double,
    time,
    parse_integer,
)

PROJECT_EVENT = f"SELECT {EVENT} FROM ({TYPED_REPORTS})"

NORMALIZE_MISSING = f"""
SELECT mmsi, base_date_time, {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MOTION)}
FROM ({TYPED_REPORTS})
"""

SKIP_EMPTY_POSITIONS = f"SELECT * FROM ({NORMALIZE_MISSING}) WHERE coalesce(mmsi, latitude, longitude) IS NOT NULL"

PARSE_EVENT_TIME = f"""
SELECT line_id, r.base_date_time AS written, {time("r.base_date_time")} AS base_date_time FROM daily_reports r
"""

PARSE_EVENT_JSON = f"""
SELECT {LINEAGE}, accepted, if(accepted, mmsi, NULL) AS mmsi,
       if(accepted, doc ->> '$.base_date_time', NULL) AS base_date_time,
       {", ".join(f"if(accepted, {name}, NULL) AS {name}" for name in MOTION)}
FROM ({PARSED_MESSAGES})
"""

ROUTE_VALID = f"SELECT {EVENT}, {LINEAGE}, broker_time AS processed_at FROM ({PARSED_MESSAGES}) WHERE accepted"

STREAM_INGEST = f"""
SELECT topic, "partition", if(accepted, 'valid', 'rejected') AS route, count(*) AS messages
FROM ({PARSED_MESSAGES}) GROUP BY ALL
"""

STREAM_INGEST_NULL_ONLY = rf"""
SELECT {LINEAGE}, if(regexp_matches(text, '[^ \t\r\n]'), 'valid', 'rejected') AS route, {EVENT} FROM ({PARSED_MESSAGES})
"""

_LENIENT_PARSE_COLUMNS = ", ".join(
    f"""doc ->> '$.{name}' AS {name}_text, {parse_double(f"{name}_text")} AS {name}_value"""
    for name in ("mmsi", *MOTION)
)
DEAD_LETTER_REPAIR = f"""
SELECT {LINEAGE}, repaired, if(repaired, id, NULL) AS mmsi, if(repaired, base_date_time, NULL) AS base_date_time,
       {", ".join(f"if(repaired, {name}_value, NULL) AS {name}" for name in MOTION)}
FROM (
    SELECT *, {parse_integer("mmsi_text")} AS id,
           coalesce(doc IS NOT NULL AND (mmsi_text IS NULL OR mmsi_value = id)
               AND {" AND ".join(f"({name}_text IS NULL OR isfinite({name}_value))" for name in MOTION)},
               false) AS repaired
    FROM (SELECT *, {_LENIENT_PARSE_COLUMNS} FROM ({PARSED_MESSAGES}) WHERE NOT accepted))
"""
