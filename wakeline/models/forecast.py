"""Predict where a vessel will be in half an hour.

The forecast is dead reckoning with learned corrections: the observed along-track and cross-track (starboard)
displacements, as fractions of the dead-reckoning distance. One correction is learned per speed and turn bucket. Where
a grid cell has enough examples on a similar course, a location-specific correction overrides it, capturing lane bends
and port stops. Corrections are medians, because the goal is to minimise absolute rather than squared distance error.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY, MAX_LEG_SECONDS, MOVING_KNOTS, TRACK_SPEC
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import HOUR, seconds_between
from wakeline.models.motion import rolling_mean, time_window_spec, with_motion
from wakeline.models.training import StoredModel, tested_mean
from wakeline.operators import quantiles
from wakeline.operators.joins import LookupTable
from wakeline.operators.sequences import CUMULATIVE_FRAME
from wakeline.schemas import MOTION_FIELDS

HORIZON_SECONDS = 1_800

PLACE_CELLS_PER_DEGREE = 25
MIN_PLACE_EXAMPLES = 4

_MOTION_KEYS = ["speed_band", "turn_band"]
_PLACE_KEYS = ["cell_x", "cell_y", "sector", "pace"]

_TARGET = geo.position("target_")
_PREDICTED = geo.position("predicted_")
_HOURS = f"({seconds_between('base_date_time', 'target_time')} / {HOUR})"
_DEAD_RECKONING = geo.destination(
    geo.ROW_POSITION,
    "coalesce(cog, 0)",
    f"IF(cog IS NULL, 0, coalesce(sog, 0)) * {_HOURS}",
)


def forecast_examples(fixes: DataFrame) -> DataFrame:
    """Pair each fix's backward-looking features with its target: the segment's first fix at least 30 minutes later."""
    blocks = with_motion(
        fixes.select(*FIX_KEY, *MOTION_FIELDS),
        HORIZON_SECONDS,
        HORIZON_SECONDS + MAX_LEG_SECONDS,
    )
    features = with_columns(
        blocks,
        segment=f"count_if(leg_seconds IS NULL) {time_window_spec(CUMULATIVE_FRAME)}",
        winding=rolling_mean("turn", HORIZON_SECONDS),
        speed="coalesce(sog, leg_knots, 0)",
        course="coalesce(cog, leg_course)",
    )
    # In descending time order, the target is the last row of an expanding window frame.
    window = TRACK_SPEC.over(
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {HORIZON_SECONDS} PRECEDING",
        order="second DESC",
    )
    with_target = with_columns(
        features,
        target=f"last(struct(segment, base_date_time, longitude, latitude)) {window}",
    )
    target_columns = named(
        target_time="target.base_date_time",
        target_longitude="target.longitude",
        target_latitude="target.latitude",
    )
    return with_target.filter("own AND target.segment = segment").select(
        *FIX_KEY, *MOTION_FIELDS, "speed", "course", "winding", *target_columns
    )


def _situated(examples: DataFrame) -> DataFrame:
    """Add the dead-reckoning distance (0 for a stationary vessel) and the join keys of the correction tables."""
    return with_columns(
        examples,
        reckoned_nm=f"IF(speed >= {MOVING_KNOTS} AND course IS NOT NULL, speed * {_HOURS}, 0)",
        speed_band="int(speed / 2.5)",
        turn_band="coalesce(int(sqrt(winding) / 2), -1)",
        sector="int(course / 45)",
        pace="int(speed / 8)",
        **geo.grid_cell(PLACE_CELLS_PER_DEGREE),
    )


def _median_corrections(offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    by_axis = quantiles.histogram(offsets, [*keys, "axis"], "percent").groupBy(
        *keys, "axis"
    )
    medians = by_axis.agg(
        *named(share=f"{quantiles.median('percent')} / 100", examples="max(total)")
    )
    return medians.groupBy(*keys).agg(
        *named(
            ahead="min_by(share, axis)",
            starboard="max_by(share, axis)",
            examples="max(examples)",
        )
    )


class ForecastModel(StoredModel):
    """Corrected dead reckoning for :func:`forecast_examples`, evaluated against a plain dead-reckoning baseline."""

    keys = FIX_KEY
    output = (*FIX_KEY, "target_time", *_TARGET, "held_out", *_PREDICTED)
    metrics = {
        "mean_error_nm": tested_mean(geo.distance_nm(_PREDICTED, _TARGET)),
        "baseline_error_nm": tested_mean(
            geo.distance_nm(geo.position("baseline_"), _TARGET)
        ),
    }

    def _fit(self, training: DataFrame, row_count: int) -> dict[str, Any]:
        displacements = with_columns(
            _situated(training).filter("reckoned_nm > 0"),
            reach=f"100 * {geo.distance_nm(geo.ROW_POSITION, _TARGET)} / reckoned_nm",
            swerve=f"radians({geo.bearing(geo.ROW_POSITION, _TARGET)} - course)",
        )
        axes = "posexplode(array(int(rint(reach * cos(swerve))), int(rint(reach * sin(swerve))))) AS (axis, percent)"
        offsets = displacements.selectExpr("*", axes)
        _median_corrections(offsets, _MOTION_KEYS).write.parquet(
            f"{self.path}/by_motion"
        )
        by_place = _median_corrections(offsets, _PLACE_KEYS).filter(
            f"examples >= {MIN_PLACE_EXAMPLES}"
        )
        by_place.write.parquet(f"{self.path}/by_place")
        return {"by_motion": _MOTION_KEYS, "by_place": _PLACE_KEYS}

    def _predict(
        self, examples: DataFrame, metadata: dict[str, Any] | None
    ) -> DataFrame:
        df = with_columns(
            _situated(examples), correction="struct(1D AS ahead, 0D AS starboard)"
        )
        for table_name, keys in (metadata or {}).items():
            table = examples.sparkSession.read.parquet(f"{self.path}/{table_name}")
            corrections = LookupTable.counted(
                table.selectExpr(*keys, "struct(ahead, starboard) AS better"), keys
            )
            df = with_columns(
                corrections.join(df), correction="coalesce(better, correction)"
            ).drop("better")
        corrected = with_columns(
            df,
            heading="course + degrees(atan2(correction.starboard, correction.ahead))",
            run_nm="reckoned_nm * hypot(correction.ahead, correction.starboard)",
        )
        predicted = zip(
            _PREDICTED,
            geo.destination(geo.ROW_POSITION, "coalesce(heading, 0)", "run_nm"),
        )
        baseline = zip(geo.position("baseline_"), _DEAD_RECKONING)
        return corrected.select(
            *examples.columns, *named(**dict(predicted), **dict(baseline))
        )
