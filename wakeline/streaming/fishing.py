"""Score live events with a saved model and alert on suspected fishing in protected zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.fixes import FIX_KEY
from wakeline.functions import named, with_columns
from wakeline.functions.rules import KNOWN_COG, KNOWN_SOG
from wakeline.models.fishing import SPAN_SECONDS, FishingModel, fishing_examples
from wakeline.models.training import IS_HELD_OUT
from wakeline.operators.spatial import ZoneIndex
from wakeline.schemas import EVENT_SCHEMA
from wakeline.sources.scratch import materialize
from wakeline.streaming.history import HistoryTable, hours_near
from wakeline.streaming.live import open_event_history, filter_timely_events
from wakeline.streaming.runtime import StreamJob, table_path

_SCORED_SCHEMA = f"{EVENT_SCHEMA}, held_out BOOLEAN, protected BOOLEAN, probability DOUBLE, alert BOOLEAN"


def train_live_model(fixes: DataFrame, model_dir: str) -> DataFrame:
    """Train and save a model without lookahead features. Return the key and ``label`` of each holdout fix."""
    examples = materialize(
        fishing_examples(fixes, ahead=0).filter("label IS NOT NULL"), "examples"
    )
    FishingModel(model_dir).train(examples.filter(f"NOT {IS_HELD_OUT}"))
    return examples.filter(IS_HELD_OUT).select(*FIX_KEY, "label")


def open_scored_events(spark: SparkSession, root: str) -> HistoryTable:
    """Open the scored events table written by :func:`start_fishing_alerts` under ``root``."""
    return HistoryTable(spark, table_path(root), _SCORED_SCHEMA, "base_date_time")


def evaluate_alerts(scored: DataFrame, labels: DataFrame) -> dict[str, float | None]:
    """Compute precision, recall and F1 for scored events that match a label on vessel and timestamp."""
    predictions = with_columns(
        scored.join(labels, list(FIX_KEY)),
        tested="true",
        predicted="probability >= 0.5",
    )
    return (
        predictions.agg(*named(tested_rows="count(*)", **FishingModel.metrics))
        .first()
        .asDict()
    )


def _events_to_fixes(events: DataFrame) -> DataFrame:
    """Deduplicate events to one per vessel and second, and convert them to the fix schema used in training."""
    deduplicated = events.groupBy(*FIX_KEY).agg(
        *named(event="max(struct(latitude, longitude, sog, cog))")
    )
    return with_columns(
        deduplicated.select(*FIX_KEY, "event.*"),
        sog=KNOWN_SOG,
        cog=KNOWN_COG,
        nav_status="bigint(NULL)",
    )


def start_fishing_alerts(
    messages: DataFrame,
    model_dir: str,
    zones: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamJob:
    """Append each live event once with its fishing ``probability``, and append alerts to ``<root>/alerts``.

    Each event is scored on arrival using the vessel's history up to its event time. Late events are scored the same
    way but do not update existing scores, so alerts are never duplicated or retracted.
    """
    spark = messages.sparkSession
    model = FishingModel(model_dir)
    history = open_event_history(spark, f"{root}/events")
    scored_table = open_scored_events(spark, root)
    alerts_table = HistoryTable(
        spark, f"{root}/alerts", _SCORED_SCHEMA, "base_date_time"
    )
    protected_zones = ZoneIndex(zones.filter("zone_kind = 'protected'"))

    def score_batch(events: DataFrame, batch_id: int) -> None:
        new_events = history.add_unseen(events, batch_id)
        recent_events = history.during(
            hours_near(new_events, "base_date_time", before=2 * SPAN_SECONDS), batch_id
        )
        scores = model.score(
            fishing_examples(_events_to_fixes(recent_events), ahead=0)
        ).select(*FIX_KEY, "probability")
        scored_events = with_columns(
            protected_zones.with_zones(new_events).join(scores, list(FIX_KEY)),
            held_out=IS_HELD_OUT,
            protected="size(zones) > 0",
            alert="size(zones) > 0 AND probability >= 0.5",
        )
        alerts_table.add(
            scored_table.add(scored_events, batch_id).filter("alert"), batch_id
        )

    return StreamJob(every).each_batch(
        filter_timely_events(messages), root, score_batch
    )
