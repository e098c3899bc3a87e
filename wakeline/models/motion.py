"""Vessel motion features around each fix, derived only from timestamps, positions, speeds and courses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import (
    IS_CONTINUOUS,
    KNOTS,
    MAX_LEG_SECONDS,
    MOVING_KNOTS,
    TRACK_SPEC,
    leg_metrics,
)
from wakeline.functions import geo, with_columns
from wakeline.operators.sequences import with_overlapping_blocks
from wakeline.schemas import MOTION_FIELDS


def time_window_spec(frame: str = "") -> str:
    """Return the window clause for a block of :func:`with_motion`, ordered by ``second``."""
    return TRACK_SPEC.over(frame, order="second")


def with_motion(fixes: DataFrame, behind: int = 0, ahead: int = 0) -> DataFrame:
    """Add motion features for the continuous leg ending at each fix; all are null if there is no such leg.

    ``leg_seconds``, ``leg_knots`` and ``leg_course`` come from the positions, ``turn`` and ``speed_change`` from the
    reports of a moving vessel. Blocks overlap to support windows from ``behind`` seconds before a fix to ``ahead``
    seconds after it. Filter on ``own`` afterwards to drop the duplicated overlap rows.
    """
    with_epoch = with_columns(fixes, second="unix_seconds(base_date_time)")
    blocks = with_overlapping_blocks(
        with_epoch, TRACK_SPEC, behind + MAX_LEG_SECONDS, ahead
    )
    lag_exprs = {
        f"prev_{name}": f"lag({name}) {time_window_spec()}"
        for name in ("base_date_time", *MOTION_FIELDS)
    }
    legs = with_columns(
        with_columns(with_columns(blocks, **lag_exprs), **leg_metrics("prev_", "")),
        joined=IS_CONTINUOUS,
    )
    is_moving = f"joined AND sog >= {MOVING_KNOTS} AND prev_sog >= {MOVING_KNOTS}"
    return with_columns(
        legs,
        leg_seconds="IF(joined, seconds, NULL)",
        leg_knots=f"IF(joined, {KNOTS}, NULL)",
        leg_course=f"IF(joined, {geo.bearing(geo.position('prev_'), geo.ROW_POSITION)}, NULL)",
        turn=f"IF({is_moving}, abs({geo.angle_between('prev_cog', 'cog')}), NULL)",
        speed_change=f"IF({is_moving}, abs(sog - prev_sog), NULL)",
    ).drop(*lag_exprs, "seconds", "distance_nm", "joined")


def rolling_mean(expression: str, behind: int, ahead: int = 0) -> str:
    """Return SQL for a per-vessel rolling mean from ``behind`` seconds before each fix to ``ahead`` seconds after it.

    Spark recomputes a sliding frame for every row. Subtracting two running sums instead takes constant time per row,
    regardless of how often an MMSI reports.
    """

    def build_rolling_agg(aggregate: str) -> str:
        until_end = time_window_spec(
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {ahead} FOLLOWING"
        )
        before_start = time_window_spec(
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {behind + 1} PRECEDING"
        )
        return f"{aggregate}({expression}) {until_end} - coalesce({aggregate}({expression}) {before_start}, 0)"

    return f"try_divide({build_rolling_agg('sum')}, {build_rolling_agg('count')})"
