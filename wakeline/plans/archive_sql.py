"""DuckDB SQL for the queries in :mod:`wakeline.plans.archive`."""

from wakeline.plans.inputs_sql import (
    IS_CLEAN,
    MOTION,
    RULE_COUNTS,
    RULES,
    TYPED_REPORTS,
    parse_double,
    time,
)
from wakeline.schemas import CSV_FIELDS, EVENT_FIELDS

INPUT_COUNT = "SELECT count(*) AS input_rows FROM daily_reports"

HEAD_ROWS = f"""
SELECT file_date, row_number() OVER (PARTITION BY file_date ORDER BY line_id)::INT AS row_no, line_id,
       {", ".join(f"nullif({name}, '') AS {name}" for name in CSV_FIELDS)}
FROM daily_reports QUALIFY row_no <= 5
"""

CAST_NUMERIC = TYPED_REPORTS
FILTER_REQUIRED = (
    f"SELECT * FROM ({TYPED_REPORTS}) WHERE NOT {RULES['missing_required']}"
)
FILTER_COORDINATES = f"{FILTER_REQUIRED} AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
FILTER_SPEED = f"SELECT * FROM ({TYPED_REPORTS}) WHERE sog IS NULL OR sog >= 0"
FILTER_COURSE = (
    f"SELECT * FROM ({TYPED_REPORTS}) WHERE cog IS NULL OR cog BETWEEN 0 AND 360"
)
CLEAN_POSITIONS = f"SELECT * FROM ({TYPED_REPORTS}) WHERE {IS_CLEAN}"
PARQUET_OVERWRITE = f"{CLEAN_POSITIONS} AND year(file_date) IN (2024, 2025)"

CLEANING_REPORT = f"""
SELECT count(*) AS input_rows, count(*) FILTER ({IS_CLEAN}) AS clean_rows,
       input_rows - clean_rows AS removed_rows, {RULE_COUNTS}
FROM ({TYPED_REPORTS}) WHERE year(file_date) IN (2024, 2025)
"""

CLEAN_QUARANTINE = f"""
SELECT line_id, file_date, {", ".join(f"nullif({name}, '') AS {name}" for name in EVENT_FIELDS)}, reasons
FROM daily_reports
JOIN (SELECT line_id,
             concat_ws(',', {", ".join(f"if({rule}, '{name}', NULL)" for name, rule in RULES.items())}) AS reasons
      FROM ({TYPED_REPORTS}) WHERE NOT {IS_CLEAN}) USING (line_id)
"""

DAILY_QUALITY_REPORT = f"""
SELECT file_date, count(*) AS input_rows, count(*) FILTER (NOT clean) AS removed_rows,
       removed_rows / input_rows AS removed_share,
       count(DISTINCT mmsi) FILTER (clean) AS vessels,
       count(*) FILTER (clean AND mmsi NOT BETWEEN 200000000 AND 799999999) AS odd_ids,
       count(*) FILTER (clean AND moment IS NULL) AS untimed_rows,
       count(*) FILTER (clean AND moment::DATE != file_date) AS misfiled_rows,
       count(moment) FILTER (clean)
           - count(DISTINCT (mmsi, moment)) FILTER (clean AND moment IS NOT NULL) AS repeated_rows
FROM (SELECT *, {IS_CLEAN} AS clean, {time("base_date_time")} AS moment FROM ({TYPED_REPORTS}))
GROUP BY file_date
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(text) AS missing, count(text) - count(value) AS unreadable,
           count(*) FILTER (NOT isfinite(value)) AS non_finite, count(*) FILTER (isfinite(value)) AS finite,
           count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values,
           min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
    FROM (SELECT nullif({name}, '') AS text, {parse_double(name)} AS value FROM daily_reports)
    """ for name in ("mmsi", *MOTION, "heading", "length_m", "width_m", "draft_m"))
