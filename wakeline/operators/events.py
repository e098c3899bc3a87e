"""Serialize reports as six-field JSON events, and parse broker messages into valid events and dead letters."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import evaluate_once, json_values, named, with_columns
from wakeline.functions.clock import HOUR, exact_seconds_between
from wakeline.functions.rules import IS_CLEAN
from wakeline.functions.text import (
    finite,
    has_fraction,
    is_finite,
    number,
    utc_time,
    utf8_text,
    whole_number,
)
from wakeline.operators.cleaning import numeric_cast_exprs
from wakeline.schemas import (
    EVENT_FIELDS,
    LINEAGE_FIELDS,
    MOTION_FIELDS,
    WIRE_EVENT_SCHEMA,
)

HAS_NO_POSITION = "(mmsi IS NULL AND latitude IS NULL AND longitude IS NULL)"

# Delay from event time to broker time. Streaming jobs accept events up to an hour early or late.
DELAY_SECONDS = exact_seconds_between("base_date_time", "broker_time")
MAX_DELAY_SECONDS = HOUR


class RejectPolicy(str, Enum):
    """Controls which messages become dead letters."""

    STRICT = "strict"
    """Reject anything but a JSON object whose event fields are missing, null or correctly typed."""

    NULL_ONLY = "null_only"
    """Reject only null and blank payloads. For other messages, store whichever fields can be parsed."""


def project_event(reports: DataFrame) -> DataFrame:
    """Select the six event fields of each report. The timestamp stays a string; missing columns become null."""
    has_time = "base_date_time" in map(str.lower, reports.columns)
    time_expr = "nullif(string(base_date_time), '')" if has_time else "string(NULL)"
    typed = evaluate_once(
        reports,
        base_date_time=time_expr,
        **numeric_cast_exprs(reports, ("mmsi", *MOTION_FIELDS)),
    )
    return typed.select(*EVENT_FIELDS)


def normalize_missing(events: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, since JSON can't represent them."""
    return with_columns(events, **{field: finite(field) for field in MOTION_FIELDS})


def skip_empty_positions(events: DataFrame) -> DataFrame:
    """Drop events that have neither an id nor any coordinate. This is much less strict than cleaning."""
    return events.filter(f"NOT {HAS_NO_POSITION}")


def encode_events(events: DataFrame) -> DataFrame:
    """Prepend a ``value`` column holding the event as JSON, with a fixed key order and explicit nulls."""
    json_expr = (
        f"to_json(struct({', '.join(EVENT_FIELDS)}), map('ignoreNullFields', 'false'))"
    )
    return events.select(*named(value=json_expr), *EVENT_FIELDS)


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Return each message's payload as the UTF-8 string ``raw_value``, with its lineage columns."""
    return messages.select(*named(raw_value=utf8_text("payload")), *LINEAGE_FIELDS)


def parse_payloads(
    messages: DataFrame, policy: RejectPolicy = RejectPolicy.STRICT
) -> DataFrame:
    """Add the six event fields and an ``accepted`` flag based on ``policy``. The timestamp stays a string.

    Keys are case-sensitive. Unknown keys and text after the object are ignored; missing fields are null.
    """
    text = "string(payload)"
    if RejectPolicy(policy) is RejectPolicy.STRICT:
        is_accepted = is_parseable = (
            f"_event IS NOT NULL AND _event.{json_values.CORRUPT_RECORD_FIELD} IS NULL"
        )
    else:
        # A type mismatch in one field doesn't affect the others, but malformed JSON yields no fields.
        is_accepted = rf"({text} RLIKE r'[^ \t\r\n]') IS TRUE"
        is_parseable = json_values.is_object(text, "_event")
    parsed = evaluate_once(
        messages, _event=json_values.parse_fields(text, WIRE_EVENT_SCHEMA)
    )
    parsed = with_columns(parsed, accepted=is_accepted, _readable=is_parseable)
    field_exprs = {
        field: f"CASE WHEN _readable THEN _event.{field} END" for field in EVENT_FIELDS
    }
    return with_columns(parsed, **field_exprs).drop("_event", "_readable")


def published_events(messages: DataFrame) -> DataFrame:
    """Parse messages into the output schema of :func:`encode_events`: the string ``value`` and the event fields."""
    return parse_payloads(messages).selectExpr(
        "string(payload) AS value", *EVENT_FIELDS
    )


def parse_event_time(events: DataFrame) -> DataFrame:
    """Parse ``base_date_time`` as a UTC timestamp. Invalid values become null and the event is kept."""
    return evaluate_once(events, base_date_time=utc_time("base_date_time"))


def accepted_events(
    messages: DataFrame, policy: RejectPolicy = RejectPolicy.STRICT
) -> DataFrame:
    """Return accepted messages as typed events with lineage and ``broker_time``. Value ranges are not validated."""
    accepted = parse_payloads(messages, policy).filter("accepted")
    return parse_event_time(
        accepted.select(*EVENT_FIELDS, *LINEAGE_FIELDS, "broker_time")
    )


def clean_events(messages: DataFrame) -> DataFrame:
    """Return the accepted events that also pass the batch cleaning rules."""
    return accepted_events(messages).filter(IS_CLEAN)


def with_processing_time(
    df: DataFrame, output_col: str, clock: Column | None = None
) -> DataFrame:
    """Add the processing time as ``output_col``. Pass ``clock`` to override it for reproducible runs."""
    return df.withColumn(output_col, F.current_timestamp() if clock is None else clock)


def route_valid(
    messages: DataFrame,
    policy: RejectPolicy = RejectPolicy.STRICT,
    clock: Column | None = None,
) -> DataFrame:
    """Return rows for the valid table: event fields, lineage and ``processed_at``."""
    return with_processing_time(
        accepted_events(messages, policy), "processed_at", clock
    ).drop("broker_time")


def route_rejected(
    messages: DataFrame,
    policy: RejectPolicy = RejectPolicy.STRICT,
    clock: Column | None = None,
) -> DataFrame:
    """Return rows for the rejected table, the exact complement of :func:`route_valid`."""
    rejected = with_processing_time(
        parse_payloads(messages, policy).filter("NOT accepted"), "rejected_at", clock
    )
    return rejected.select(
        *named(raw_value=utf8_text("payload")), *LINEAGE_FIELDS, "rejected_at"
    )


def repair_rejected(rejected: DataFrame) -> DataFrame:
    """Recover dead letters that were rejected only for quoted numbers or an id written as a float.

    Returns one row per dead letter. When ``repaired`` is false, all six event fields are null.
    """
    variant_schema = (
        f"STRUCT<{', '.join(f'{field}: VARIANT' for field in EVENT_FIELDS)}>"
    )
    df = evaluate_once(
        rejected, sent=json_values.parse_object("raw_value", variant_schema)
    )
    df = with_columns(
        df,
        **{
            f"{field}_text": f"try_cast(sent.{field} AS STRING)"
            for field in EVENT_FIELDS
        },
    )
    df = evaluate_once(
        df,
        whole_id=whole_number("mmsi_text"),
        base_date_time=utc_time("base_date_time_text"),
        **{field: number(f"{field}_text") for field in MOTION_FIELDS},
    )
    validity_checks = [
        "sent IS NOT NULL",
        f"(mmsi_text IS NULL OR whole_id IS NOT NULL AND NOT {has_fraction('mmsi_text')})",
        *(
            f"({f}_text IS NULL OR {is_finite(f)} OR {json_values.is_number(f'sent.{f}')})"
            for f in MOTION_FIELDS
        ),
    ]
    df = with_columns(
        df, repaired=f"({' AND '.join(validity_checks)}) IS TRUE", mmsi="whole_id"
    )
    field_exprs = {
        field: f"CASE WHEN repaired THEN {field} END" for field in EVENT_FIELDS
    }
    return df.select(*LINEAGE_FIELDS, "repaired", *named(**field_exprs))
