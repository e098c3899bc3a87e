"""Extract fixes, the input to all track analytics, and compute the legs between them.

A fix is a valid, timestamped position, unique per vessel and second. A vessel's track is its fixes in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.functions import evaluate_once, geo, named, with_columns
from wakeline.functions.clock import HOUR, seconds_between, utc_day
from wakeline.functions.rules import IS_CLEAN, KNOWN_COG, KNOWN_HEADING, KNOWN_SOG
from wakeline.functions.text import utc_time, whole_number
from wakeline.operators.cleaning import numeric_cast_exprs
from wakeline.operators.sequences import SequenceSpec, with_overlapping_blocks
from wakeline.schemas import MOTION_FIELDS

FIX_KEY = ("mmsi", "base_date_time")
TRACK_SPEC = SequenceSpec.in_time("mmsi")

# A timestamp further than this from the file date is treated as a clock error.
MAX_CLOCK_ERROR_DAYS = 7

# A leg that lasts longer is a reporting gap, and one that implies a higher speed is a position jump.
MAX_LEG_SECONDS = 1_800
MAX_KNOTS = 60

# Below this speed a vessel is considered stationary.
MOVING_KNOTS = 1

# Report columns retained on each fix for jobs that need vessel identity or navigation status.
DETAIL_COLUMNS = {
    "vessel_name": "vessel_name",
    "vessel_type": whole_number("string(vessel_type)"),
    "nav_status": whole_number("string(nav_status)"),
}

KNOTS = f"(distance_nm / (seconds / {HOUR}))"
IS_CONTINUOUS = f"(seconds <= {MAX_LEG_SECONDS} AND {KNOTS} <= {MAX_KNOTS})"


def prepare_reports(reports: DataFrame, **detail_exprs: str) -> DataFrame:
    """Cast reports, keep the valid ones with a plausible timestamp, and replace "unknown" codes with null.

    Duplicates are not removed. ``detail_exprs`` defines additional columns derived from each report's other fields.
    """
    typed = evaluate_once(
        reports,
        base_date_time=utc_time("base_date_time"),
        **numeric_cast_exprs(reports, ("mmsi", *MOTION_FIELDS)),
    )
    has_plausible_time = f"abs(datediff({utc_day('base_date_time')}, file_date)) <= {MAX_CLOCK_ERROR_DAYS}"
    valid = with_columns(
        typed.filter(f"{IS_CLEAN} AND {has_plausible_time}"),
        **numeric_cast_exprs(reports, ["heading"]),
    )
    motion_cols = named(sog=KNOWN_SOG, cog=KNOWN_COG, heading=KNOWN_HEADING)
    return valid.select(
        *FIX_KEY,
        "longitude",
        "latitude",
        *motion_cols,
        "line_id",
        *named(**detail_exprs),
    )


def first_lines(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by vessel and second, keeping the lowest ``line_id``.

    Partial aggregation drops duplicates before the shuffle.
    """
    agg_exprs = {
        name: f"min_by({name}, line_id)"
        for name in reports.columns
        if name not in FIX_KEY
    }
    return reports.groupBy(*FIX_KEY).agg(
        *named(**{**agg_exprs, "line_id": "min(line_id)"})
    )


def extract_fixes(reports: DataFrame, **detail_exprs: str) -> DataFrame:
    """Extract fixes from raw or processed reports, evaluating ``detail_exprs`` on each fix's source report."""
    return first_lines(prepare_reports(reports, **detail_exprs))


def extract_detailed_fixes(reports: DataFrame) -> DataFrame:
    """Extract fixes with all ``DETAIL_COLUMNS``, using null for missing ones. Columns a job doesn't use are pruned."""
    missing_cols = DETAIL_COLUMNS.keys() - map(str.lower, reports.columns)
    return extract_fixes(
        with_columns(reports, **dict.fromkeys(missing_cols, "string(NULL)")),
        **DETAIL_COLUMNS,
    )


def leg_metrics(start_prefix: str = "", end_prefix: str = "next_") -> dict[str, str]:
    """Return SQL expressions for ``seconds`` and ``distance_nm`` between two fixes in one row, by column prefix."""
    return {
        "seconds": seconds_between(
            f"{start_prefix}base_date_time", f"{end_prefix}base_date_time"
        ),
        "distance_nm": geo.distance_nm(
            geo.position(start_prefix), geo.position(end_prefix)
        ),
    }


def implied_knots(start_prefix: str, end_prefix: str) -> str:
    """Return a SQL expression for the speed in knots implied by the distance and time between two fixes."""
    metrics = leg_metrics(start_prefix, end_prefix)
    return f"({metrics['distance_nm']} / ({metrics['seconds']} / {HOUR}))"


def with_continuous_leg(fixes: DataFrame) -> DataFrame:
    """Add the continuous leg that starts at each fix: ``seconds`` and ``distance_nm``, both 0 if there is none.

    If the leg exists, ``next_longitude`` and ``next_latitude`` are its endpoint. The result is partitioned by vessel
    and ``block``, the UTC day number.
    """
    day_blocks = with_overlapping_blocks(fixes, TRACK_SPEC, ahead=MAX_LEG_SECONDS)
    lead_exprs = {
        f"next_{name}": f"lead({name}) {TRACK_SPEC.over()}"
        for name in ("base_date_time", *geo.ROW_POSITION)
    }
    legs = evaluate_once(
        with_columns(day_blocks, **lead_exprs).filter("own").drop("own"),
        **leg_metrics(),
    )
    return with_columns(
        legs,
        **{
            name: f"IF({IS_CONTINUOUS}, {name}, 0)"
            for name in ("seconds", "distance_nm")
        },
    )
