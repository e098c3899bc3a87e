"""Detect fishing activity from movement, including for vessels that don't report their status."""

from __future__ import annotations

from typing import Any

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY, MOVING_KNOTS
from wakeline.functions import with_columns
from wakeline.models.motion import rolling_mean, with_motion
from wakeline.models.training import (
    SEED,
    StoredModel,
    class_index_column,
    with_features,
)

# Navigational status codes: 7 is fishing; 0, 1 and 5 are under way, anchored and moored.
IS_FISHING = (
    "CASE WHEN nav_status = 7 THEN true WHEN nav_status IN (0, 1, 5) THEN false END"
)

# Feature window length. Sustained low speed and frequent turns distinguish fishing from slowing down for a port.
SPAN_SECONDS = 3_600

MAX_EXAMPLES = 5_000_000


def _features(ahead: int) -> dict[str, str]:
    behind = SPAN_SECONDS - ahead
    return {
        "speed": "coalesce(sog, leg_knots)",
        "made_good": "leg_knots",
        "last_turn": "turn",
        "nearby_speed": rolling_mean(
            f"IF(sog >= {MOVING_KNOTS} AND leg_seconds > 0, sog, NULL)", behind, ahead
        ),
        "nearby_turn": rolling_mean("turn", behind, ahead),
        "nearby_speed_change": rolling_mean("speed_change", behind, ahead),
    }


FEATURES = tuple(_features(0))

_HITS = "count_if(tested AND label AND predicted)"
_CLAIMED = "count_if(tested AND predicted)"
_REAL = "count_if(tested AND label)"


def fishing_examples(fixes: DataFrame, ahead: int = SPAN_SECONDS // 2) -> DataFrame:
    """Build one example per detailed fix, with ``FEATURES`` and a nullable fishing ``label`` derived from its status.

    The features cover a one-hour window ending ``ahead`` seconds after the fix. Use 0 for real-time scoring.
    """
    motion = with_motion(fixes, SPAN_SECONDS - ahead, ahead)
    return (
        with_columns(motion, label=IS_FISHING, **_features(ahead))
        .filter("own")
        .select(*FIX_KEY, "label", *FEATURES)
    )


class FishingModel(StoredModel):
    """Random forest classifier for :func:`fishing_examples` that predicts the ``probability`` of fishing at each fix.

    Training sets larger than ``max_examples`` are downsampled to about that size using a hash of vessel and time.
    Scoring still covers all fixes, and evaluation covers all labelled held-out fixes.
    """

    keys = FIX_KEY
    output = (*FIX_KEY, "label", "held_out", "probability", "predicted")
    labelled = "label IS NOT NULL"
    metrics = {
        "precision": f"try_divide({_HITS}, {_CLAIMED})",
        "recall": f"try_divide({_HITS}, {_REAL})",
        "f1": f"try_divide(2 * {_HITS}, {_CLAIMED} + {_REAL})",
    }

    def __init__(self, path: str, max_examples: int = MAX_EXAMPLES) -> None:
        super().__init__(path)
        self.max_examples = max_examples

    def _fit(self, training: DataFrame, row_count: int) -> dict[str, Any]:
        if row_count > self.max_examples:
            training = training.filter(
                f"pmod(xxhash64({SEED}, {', '.join(self.keys)}), {row_count}) < {self.max_examples}"
            )
            row_count = training.count()
        forest = RandomForestClassifier(
            numTrees=12, maxDepth=7, maxBins=64, featureSubsetStrategy="4"
        )
        self._fit_forest(
            forest,
            with_features(training, list(FEATURES)),
            class_index_column("label", 2),
            row_count,
        )
        return {"features": list(FEATURES), "examples": row_count}

    def _predict(
        self, examples: DataFrame, metadata: dict[str, Any] | None
    ) -> DataFrame:
        if metadata is None:
            return with_columns(examples, probability="0D", predicted="false")
        forest = RandomForestClassificationModel.load(self._forest_path)
        predictions = forest.transform(with_features(examples, metadata["features"]))
        scored = predictions.select(
            *examples.columns,
            vector_to_array(predictions.probability)[1].alias("probability"),
        )
        return with_columns(scored, predicted="probability >= 0.5")
