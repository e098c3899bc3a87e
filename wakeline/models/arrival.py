"""Predict how long a vessel under way still needs to reach its destination port."""

from __future__ import annotations

from typing import Any

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY, MOVING_KNOTS
from wakeline.analytics.ports import by_day, port_voyages
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import HOUR, seconds_between
from wakeline.models.motion import rolling_mean, with_motion
from wakeline.models.training import StoredModel, tested_mean, with_features
from wakeline.operators.joins import LookupTable
from wakeline.schemas import MOTION_FIELDS
from wakeline.sources.scratch import materialize

# The speed assumed for a vessel that hasn't been seen moving within the last hour.
ASSUMED_KNOTS = 8

FEATURES = {
    "distance_nm": "distance_nm",
    "direct_seconds": f"60 + {HOUR} * distance_nm / coalesce(cruise, {ASSUMED_KNOTS})",
    "speed": "coalesce(sog, leg_knots)",
    "cruise": "cruise",
    "winding": "winding",
    "off_course": f"abs({geo.angle_between('cog', 'port_bearing')})",
    "seconds_out": seconds_between("departure", "base_date_time"),
}


def arrival_examples(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Build one example per fix of an unbroken voyage, labelled with ``remaining_seconds``.

    ``FEATURES`` use only data up to the time of the fix.
    """
    fixes = materialize(fixes.select(*FIX_KEY, *MOTION_FIELDS), "fixes")
    destinations = ports.select(
        *named(to_port="port_id", port_longitude="longitude", port_latitude="latitude"),
        "radius_nm",
    )
    voyages = (
        port_voyages(fixes, ports)
        .filter("unbroken")
        .select("mmsi", "to_port", "departure", "arrival")
    )
    voyages = by_day(
        LookupTable.counted(destinations, ["to_port"]).join(voyages),
        "departure",
        "arrival",
    )
    motion_features = with_columns(
        with_motion(fixes, behind=HOUR),
        cruise=rolling_mean(f"IF(sog >= {MOVING_KNOTS}, sog, NULL)", HOUR),
        winding=rolling_mean("turn", HOUR),
    )
    joined = motion_features.filter("own").join(voyages, ["mmsi", "block"])
    voyage_fixes = with_columns(
        joined.filter("base_date_time > departure AND base_date_time < arrival"),
        distance_nm=f"greatest({geo.distance_nm(geo.ROW_POSITION, geo.position('port_'))} - radius_nm, 0)",
        port_bearing=geo.bearing(geo.ROW_POSITION, geo.position("port_")),
    )
    return voyage_fixes.select(
        *FIX_KEY,
        "to_port",
        *named(
            remaining_seconds=seconds_between("base_date_time", "arrival"), **FEATURES
        ),
    )


class ArrivalModel(StoredModel):
    """Random forest regressor for :func:`arrival_examples`, evaluated against a median baseline.

    The target is the log ratio of the remaining time to the straight-line travel time at cruising speed. The log
    transform keeps outliers, such as vessels that wait at anchor for a day, from inflating every estimate.
    """

    keys = FIX_KEY
    output = (*FIX_KEY, "to_port", "remaining_seconds", "held_out", "predicted_seconds")
    metrics = {
        "mean_error_seconds": tested_mean("abs(predicted_seconds - remaining_seconds)"),
        "baseline_error_seconds": tested_mean(
            "abs(baseline_seconds - remaining_seconds)"
        ),
    }

    def _fit(self, training: DataFrame, row_count: int) -> dict[str, Any]:
        forest = RandomForestRegressor(
            numTrees=12, maxDepth=6, minInstancesPerNode=20, featureSubsetStrategy="5"
        )
        (target,) = named(target="ln(remaining_seconds / direct_seconds)")
        self._fit_forest(
            forest, with_features(training, list(FEATURES)), target, row_count
        )
        return {
            "median_seconds": training.selectExpr(
                "percentile_approx(remaining_seconds, 0.5)"
            ).first()[0]
        }

    def _predict(
        self, examples: DataFrame, metadata: dict[str, Any] | None
    ) -> DataFrame:
        if metadata is None:
            return with_columns(
                examples,
                predicted_seconds="double(NULL)",
                baseline_seconds="double(NULL)",
            )
        scored = RandomForestRegressionModel.load(self._forest_path).transform(
            with_features(examples, list(FEATURES))
        )
        prediction_columns = named(
            predicted_seconds="direct_seconds * exp(prediction)",
            baseline_seconds=f"{metadata['median_seconds']}D",
        )
        return scored.select(*examples.columns, *prediction_columns)
