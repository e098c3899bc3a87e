"""Train models on the archive, save them, and return the saved models' predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.ports import passages, port_calls
from wakeline.analytics.traffic import with_vessel_group
from wakeline.models import (
    anomalies,
    arrival,
    behaviour,
    fishing,
    forecast,
    lanes,
    next_port,
    vessel_type,
)
from wakeline.plans.inputs import read_detailed_fixes, read_fixes, read_ports
from wakeline.sources.scratch import create_scratch_folder


def _folder(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or create_scratch_folder(spark, "model")


def vessel_type_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fixes: str | None = None,
) -> DataFrame:
    """Predict each vessel's group from its movement features."""
    examples = vessel_type.vessel_examples(read_detailed_fixes(spark, data_dir, fixes))
    return (
        vessel_type.VesselTypeModel(_folder(spark, model_dir))
        .train_and_score(examples)
        .predictions
    )


def fishing_activity_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fixes: str | None = None,
) -> DataFrame:
    """Predict the probability that the vessel is fishing at each fix."""
    examples = fishing.fishing_examples(read_detailed_fixes(spark, data_dir, fixes))
    return (
        fishing.FishingModel(_folder(spark, model_dir))
        .train_and_score(examples)
        .predictions
    )


def position_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fixes: str | None = None,
) -> DataFrame:
    """Forecast the vessel's position 30 minutes after each fix."""
    examples = forecast.forecast_examples(read_fixes(spark, data_dir, fixes))
    return (
        forecast.ForecastModel(_folder(spark, model_dir))
        .train_and_score(examples)
        .predictions
    )


def arrival_time_estimate(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fixes: str | None = None,
) -> DataFrame:
    """Predict the remaining time to the destination at each fix of a voyage."""
    examples = arrival.arrival_examples(
        read_fixes(spark, data_dir, fixes), read_ports(spark, data_dir)
    )
    return (
        arrival.ArrivalModel(_folder(spark, model_dir))
        .train_and_score(examples)
        .predictions
    )


def next_port_prediction(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fixes: str | None = None,
) -> DataFrame:
    """Predict the next port of call for each departure."""
    calls = port_calls(read_fixes(spark, data_dir, fixes), read_ports(spark, data_dir))
    examples = next_port.departure_examples(passages(calls))
    return (
        next_port.NextPortModel(_folder(spark, model_dir))
        .train_and_score(examples)
        .predictions
    )


def vessel_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fixes: str | None = None,
) -> DataFrame:
    """Group vessels into six clusters by speed profile."""
    return behaviour.cluster_vessels(
        read_fixes(spark, data_dir, fixes), _folder(spark, model_dir)
    )


def track_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fixes: str | None = None,
) -> DataFrame:
    """Score each track segment for speed and course anomalies relative to its area and vessel group."""
    fixes_with_group = with_vessel_group(read_detailed_fixes(spark, data_dir, fixes))
    return anomalies.anomaly_scores(fixes_with_group, _folder(spark, model_dir))


def shipping_lane_network(
    spark: SparkSession, data_dir: str, fixes: str | None = None
) -> DataFrame:
    """Extract shipping lanes as directed centre lines between waypoints, with widths and traffic volumes."""
    return lanes.lane_network(
        read_fixes(spark, data_dir, fixes), read_ports(spark, data_dir)
    )
