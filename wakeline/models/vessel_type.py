"""Predict a vessel's group from its movement, to impute missing types and flag misreported ones."""

from __future__ import annotations

from itertools import pairwise
from typing import Any

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from wakeline.analytics.fixes import MOVING_KNOTS
from wakeline.functions import named, with_columns
from wakeline.functions.clock import DAY
from wakeline.functions.rules import VESSEL_GROUPS, vessel_group
from wakeline.models.motion import with_motion
from wakeline.models.training import (
    StoredModel,
    class_index_column,
    tested_mean,
    with_features,
)

MIN_FIXES = 30

_SPEED_BANDS = (MOVING_KNOTS, 3, 5, 7, 9, 11, 13, 16, 20, 103)
_LABELS = f"array{tuple(VESSEL_GROUPS)}"


def _while_moving(expression: str) -> str:
    return f"IF(sog >= {MOVING_KNOTS}, double({expression}), NULL)"


FEATURES = {
    "still_share": f"avg(double(sog < {MOVING_KNOTS}))",
    "mean_speed": f"avg({_while_moving('sog')})",
    "speed_spread": f"stddev_pop({_while_moving('sog')})",
    "top_speed": "max(sog)",
    "mean_turn": "avg(turn)",
    "steady_share": "avg(double(turn < 10))",
    "sharp_turn_share": "avg(double(turn > 45))",
    "speed_jitter": "avg(try_divide(speed_change, sog))",
    "report_interval": "avg(leg_seconds)",
    # Proxy for mean solar elevation while under way, since pleasure craft tend to sail during the day.
    "daylight": f"avg({_while_moving(f'-cos(2 * pi() * second / {DAY} + radians(longitude))')})",
    **{
        f"share_from_{low}": f"avg({_while_moving(f'sog >= {low} AND sog < {high}')})"
        for low, high in pairwise(_SPEED_BANDS)
    },
}


def vessel_examples(fixes: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per vessel with enough detailed fixes; ``label`` is the group of its latest known type."""
    motion = with_motion(fixes).filter("own")
    latest_type = "max_by(vessel_type, IF(vessel_type IS NULL, NULL, second))"
    vessels = motion.groupBy("mmsi").agg(
        *named(fixes="count(*)", code=latest_type, **FEATURES)
    )
    label = f"nullif(nullif({vessel_group('code')}, 'other'), 'unknown')"
    return vessels.filter(f"fixes >= {MIN_FIXES}").select(
        "mmsi", *named(label=label), *FEATURES
    )


class VesselTypeModel(StoredModel):
    """Random forest classifier for :func:`vessel_examples`, evaluated against a majority-class baseline."""

    keys = ("mmsi",)
    output = ("mmsi", "label", "held_out", "predicted")
    labelled = "label IS NOT NULL"
    metrics = {
        "accuracy": tested_mean("predicted = label"),
        "baseline_accuracy": tested_mean("baseline = label"),
    }

    def _fit(self, training: DataFrame, row_count: int) -> dict[str, Any]:
        target = class_index_column(
            f"array_position({_LABELS}, label) - 1", len(VESSEL_GROUPS)
        )
        forest = RandomForestClassifier(numTrees=40, maxDepth=8)
        self._fit_forest(
            forest, with_features(training, list(FEATURES)), target, row_count
        )
        return {"commonest": training.selectExpr("mode(label, true)").first()[0]}

    def _predict(
        self, examples: DataFrame, metadata: dict[str, Any] | None
    ) -> DataFrame:
        if metadata is None:
            return with_columns(
                examples, predicted="string(NULL)", baseline="string(NULL)"
            )
        forest = RandomForestClassificationModel.load(self._forest_path)
        scored = forest.transform(with_features(examples, list(FEATURES)))
        prediction_columns = named(
            predicted=f"{_LABELS}[int(prediction)]",
            baseline=repr(metadata["commonest"]),
        )
        return scored.select(*examples.columns, *prediction_columns)
