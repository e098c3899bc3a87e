"""Profile raw reports before they are cleaned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.functions.clock import utc_day
from wakeline.functions.rules import IS_CLEAN, IS_SHIP_ID
from wakeline.functions.text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    finite,
    is_finite,
    number,
    utc_time,
)
from wakeline.operators.cleaning import numeric_cast_exprs
from wakeline.schemas import CSV_FIELDS, MOTION_FIELDS

PROFILED_FIELDS = ("mmsi", *MOTION_FIELDS, "heading", "length_m", "width_m", "draft_m")
VALUE_CLASSES = ("missing", "unreadable", "non_finite", "finite")

# One bit flag per type. A value's mask holds all its compatible types; a column's is the bitwise AND of those masks.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8
_TYPE_FLAGS_BY_PRECEDENCE = {
    "int": _INT,
    "bigint": _BIGINT,
    "double": _DOUBLE,
    "timestamp": _TIMESTAMP,
}


def _compatible_types_mask(text: str) -> str:
    # Regexes are expensive, so skip those that can't match: the only numbers that start with a letter are NaN and
    # Infinity, only timestamps contain a colon, and integers never contain a decimal point.
    return f"""CASE WHEN {text} IS NULL OR {text} = '' THEN NULL
                    WHEN {text} >= 'A' AND left({text}, 1) NOT IN ('I', 'i', 'N', 'n') THEN 0
                    WHEN contains({text}, ':') THEN IF({utc_time(text)} IS NULL, 0, {_TIMESTAMP})
                    WHEN NOT contains({text}, '.') AND {text} RLIKE r'{INTEGER_PATTERN}' THEN
                        CASE WHEN octet_length({text}) < 10 OR try_cast({text} AS INT) IS NOT NULL
                             THEN {_INT | _BIGINT | _DOUBLE}
                             WHEN try_cast({text} AS BIGINT) IS NOT NULL THEN {_BIGINT | _DOUBLE}
                             ELSE {_DOUBLE} END
                    WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN {_DOUBLE}
                    ELSE 0 END"""


def infer_schema(reports: DataFrame, fields: Sequence[str] = CSV_FIELDS) -> DataFrame:
    """Infer the narrowest type of each string column and count its non-empty values, without sampling."""
    summaries = [
        F.struct(
            F.lit(field).alias("column_name"),
            *named(
                types=f"bit_and({_compatible_types_mask(f'`{field}`')})",
                filled=f"count_if(`{field}` != '')",
            ),
        )
        for field in fields
    ]
    type_cases = " ".join(
        f"WHEN field.types & {flag} > 0 THEN '{name}'"
        for name, flag in _TYPE_FLAGS_BY_PRECEDENCE.items()
    )
    column_stats = reports.agg(F.array(*summaries).alias("fields")).selectExpr(
        "posexplode(fields) AS (place, field)"
    )
    return column_stats.selectExpr(
        "place + 1 AS position",
        "field.column_name",
        f"CASE {type_cases} ELSE 'string' END AS data_type",
        "field.filled",
    )


def with_inferred_types(reports: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Cast string columns to the types inferred by :func:`infer_schema`. Requires an extra scan."""
    if not fields:
        return reports
    casts = {
        name: (
            utc_time(f"`{name}`")
            if data_type == "timestamp"
            else f"try_cast(`{name}` AS {data_type})"
        )
        for name, data_type in infer_schema(reports, fields)
        .select("column_name", "data_type")
        .collect()
    }
    return with_columns(reports, **casts)


def column_profile(
    reports: DataFrame, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Profile numeric string columns: counts per value class, and the min, max and exact finite distinct count."""
    unpivoted = reports.select(F.posexplode(F.array(*fields)).alias("place", "text"))
    parsed = evaluate_once(unpivoted, value=number("text"))
    value_class = f"""CASE WHEN text IS NULL OR text = '' THEN 'missing' WHEN value IS NULL THEN 'unreadable'
                           WHEN {is_finite("value")} THEN 'finite' ELSE 'non_finite' END"""
    value_counts = parsed.groupBy(
        "place", *named(value_class=value_class, value=finite("value"))
    ).count()
    counts = {
        name: f"sum(IF(value_class = '{name}', count, 0))" for name in VALUE_CLASSES
    }
    counts["distinct_values"] = "count(value)"
    profile = value_counts.groupBy("place").agg(
        *named(**counts, min_value="min(value)", max_value="max(value)")
    )
    # Emit one row per column, even if the input is empty.
    names = reports.sparkSession.sql(
        "SELECT posexplode(:fields) AS (place, column_name)", {"fields": list(fields)}
    )
    count_columns = named(**{name: f"coalesce({name}, 0)" for name in counts})
    return names.join(profile, "place", "left").select(
        "column_name", *count_columns, "min_value", "max_value"
    )


def compute_daily_quality(reports: DataFrame) -> DataFrame:
    """Count each daily file's rejected rows and, among its clean rows, non-ship MMSIs, bad times and duplicates."""
    typed = evaluate_once(
        reports,
        time=utc_time("base_date_time"),
        **numeric_cast_exprs(reports, ("mmsi", *MOTION_FIELDS)),
    )
    # Rejected rows are grouped under a null MMSI. Aggregating in stages avoids the row expansion of distinct counts.
    grouped = typed.groupBy(
        "file_date",
        *named(mmsi=f"IF({IS_CLEAN}, mmsi, NULL)", time=f"IF({IS_CLEAN}, time, NULL)"),
    )
    vessel_stats = (
        grouped.agg(*named(lines="count(*)"))
        .groupBy("file_date", "mmsi")
        .agg(
            *named(
                untimed="sum(IF(time IS NULL AND mmsi IS NOT NULL, lines, 0))",
                misfiled=f"sum(IF({utc_day('time')} != file_date, lines, 0))",
                repeated="sum(IF(time IS NULL, 0, lines - 1))",
                lines="sum(lines)",
            )
        )
    )
    removed_count = "sum(IF(mmsi IS NULL, lines, 0))"
    return vessel_stats.groupBy("file_date").agg(
        *named(
            input_rows="sum(lines)",
            removed_rows=removed_count,
            removed_share=f"{removed_count} / sum(lines)",
            vessels="count(mmsi)",
            odd_ids=f"sum(IF(NOT {IS_SHIP_ID}, lines, 0))",
            untimed_rows="sum(untimed)",
            misfiled_rows="sum(misfiled)",
            repeated_rows="sum(repeated)",
        )
    )
