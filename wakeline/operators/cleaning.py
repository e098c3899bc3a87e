"""Cast and range-check position reports. Timestamps and headings aren't validated, and duplicates are kept."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from wakeline.functions import evaluate_once, named, with_columns
from wakeline.functions.rules import (
    RULE_VIOLATIONS,
    IS_CLEAN,
    violated_rule_names,
    violation_counts,
)
from wakeline.functions.text import number, whole_number
from wakeline.schemas import MOTION_FIELDS

NUMERIC_FIELDS = ("mmsi", *MOTION_FIELDS, "heading")


def numeric_cast_exprs(
    reports: DataFrame, fields: Iterable[str] = NUMERIC_FIELDS
) -> dict[str, str]:
    """Return SQL to cast ``mmsi`` to bigint and other fields to double, handling string, typed and missing columns."""
    dtypes = {name.lower(): dtype for name, dtype in reports.dtypes}
    cast_exprs = {}
    for field in fields:
        target_type, parser = (
            ("BIGINT", whole_number) if field == "mmsi" else ("DOUBLE", number)
        )
        if dtypes.get(field) == "string":
            cast_exprs[field] = parser(field)
        else:
            cast_exprs[field] = (
                f"try_cast({field if field in dtypes else 'NULL'} AS {target_type})"
            )
    return cast_exprs


def cast_numeric(reports: DataFrame) -> DataFrame:
    """Cast MMSI, position, speed, course and heading; unparseable strings become null. Other columns are unchanged."""
    return evaluate_once(reports, **numeric_cast_exprs(reports))


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the CSV reader's behaviour."""
    return with_columns(
        df,
        **{
            name: f"nullif(`{name}`, '')"
            for name, dtype in df.dtypes
            if dtype == "string"
        },
    )


def enforce_rule(typed_reports: DataFrame, rule: str) -> DataFrame:
    """Filter out typed reports that violate the given rule from ``RULE_VIOLATIONS``."""
    return typed_reports.filter(f"NOT {RULE_VIOLATIONS[rule]}")


def clean_positions(reports: DataFrame) -> DataFrame:
    """Cast the numeric fields and return the reports that pass all validation rules."""
    return cast_numeric(reports).filter(IS_CLEAN)


def removed_reports(reports: DataFrame) -> DataFrame:
    """Return the rejected reports with their raw values, and the violated rules as ``reasons``."""
    typed_reports = evaluate_once(
        reports.selectExpr("*", "struct(*) AS original"), **numeric_cast_exprs(reports)
    )
    return typed_reports.filter(f"NOT {IS_CLEAN}").select(
        "original.*", *named(reasons=violated_rule_names())
    )


def cleaning_counts() -> list[Column]:
    """Return aggregates over typed reports that count input, clean and removed rows, and violations per rule."""
    return named(
        input_rows="count(*)",
        clean_rows=f"count_if({IS_CLEAN})",
        removed_rows=f"count_if(NOT {IS_CLEAN})",
        **violation_counts(),
    )


def cleaning_report(reports: DataFrame) -> DataFrame:
    """Return a single-row DataFrame of :func:`cleaning_counts`."""
    return cast_numeric(reports).agg(*cleaning_counts())
