"""Classify the text frames of the live feed and convert position frames to events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import evaluate_once, json_values, named, with_columns
from wakeline.functions.clock import time_text
from wakeline.operators.joins import LookupTable
from wakeline.schemas import MOTION_FIELDS

POSITION_TYPE = "PositionReport"

# Maps each event field to its JSON key in a frame's position report.
REPORT_KEYS = {
    "mmsi": "UserID",
    "longitude": "Longitude",
    "latitude": "Latitude",
    "sog": "Sog",
    "cog": "Cog",
}

FRAME_KINDS = ("malformed", "error", "other_type", "no_report", "position")

_FRAME_SCHEMA = (
    f"MessageType STRING, Message STRUCT<{POSITION_TYPE}: "
    "STRUCT<UserID: BIGINT, Longitude: DOUBLE, Latitude: DOUBLE, Sog: DOUBLE, Cog: DOUBLE>>"
)

# Tile size of the spatial index for bounding boxes.
_TILE_DEGREES = 5


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude rectangle with inclusive bounds. It never wraps around the antimeridian."""

    south: float
    west: float
    north: float
    east: float


DEFAULT_SUBSCRIPTION = BoundingBox(south=-10.0, west=-30.0, north=60.0, east=60.0)


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's ``kind``, a ``detail`` for errors and other types, and its numeric position report fields.

    The kind is the first match in ``FRAME_KINDS``. An ``error`` key marks an error even if its value is null.
    Numeric fields with a type mismatch become null.
    """
    report = f"_frame.Message.{POSITION_TYPE}"
    error = json_values.get_json_field("frame", "error")
    message_type = json_values.get_json_field("frame", "MessageType")
    # Parsing with a schema can't distinguish a null value from a missing key, so reparse frames that may contain it.
    has_error = rf"(contains(frame, 'error') OR contains(frame, r'\u00')) AND {error} IS NOT NULL"
    kind = f"""CASE WHEN NOT {json_values.is_object("frame", "_frame")} THEN 'malformed'
                    WHEN {has_error} THEN 'error'
                    WHEN NOT _frame.MessageType <=> '{POSITION_TYPE}' THEN 'other_type'
                    WHEN {report} IS NULL THEN 'no_report'
                    ELSE 'position' END"""
    detail = json_values.as_string(
        f"CASE kind WHEN 'error' THEN {error} WHEN 'other_type' THEN {message_type} END"
    )
    parsed = evaluate_once(
        frames, _frame=json_values.parse_fields("frame", _FRAME_SCHEMA)
    )
    fields = {field: f"{report}.{key}" for field, key in REPORT_KEYS.items()}
    return with_columns(
        evaluate_once(parsed, kind=kind), detail=f"coalesce({detail}, '')", **fields
    ).drop("_frame")


def position_frames(classified: DataFrame) -> DataFrame:
    """Return the frames that contain a position report, even an empty one."""
    return classified.filter("kind = 'position'").drop("kind", "detail")


def within_box(positions: DataFrame, box: BoundingBox) -> DataFrame:
    """Filter positions to a bounding box. Rows with a null coordinate are dropped."""
    in_bounds = F.col("latitude").between(box.south, box.north) & F.col(
        "longitude"
    ).between(box.west, box.east)
    return positions.filter(in_bounds)


def frame_events(positions: DataFrame) -> DataFrame:
    """Convert position frames to events. Frames have no report time, so ``received_at`` is used as the event time."""
    return positions.select(
        "mmsi", *named(base_date_time=time_text("received_at")), *MOTION_FIELDS
    )


def _tile_index(coordinate: str, limit: int) -> str:
    """Return SQL for a coordinate's tile index. Out-of-range boxes and positions are clamped to the outer tiles."""
    return f"CAST(floor(greatest(least({coordinate}, {limit}), -{limit}) / {_TILE_DEGREES}) AS INT)"


def match_subscriptions(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per position and matching ``subscription_id``, even if several of its bounding boxes match."""
    tiles = (
        boxes.filter(
            "south <= north AND west <= east AND NOT isnan(north) AND NOT isnan(east)"
        )
        .selectExpr(
            "*",
            f"explode(sequence({_tile_index('west', 180)}, {_tile_index('east', 180)})) AS tile_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_tile_index('south', 90)}, {_tile_index('north', 90)})) AS tile_y",
        )
        .groupBy("tile_x", "tile_y", "subscription_id")
        .agg(*named(boxes="collect_set(struct(south, west, north, east))"))
    )
    with_coords = positions.dropna(subset=["longitude", "latitude"])
    tiled = with_columns(
        with_coords,
        tile_x=_tile_index("longitude", 180),
        tile_y=_tile_index("latitude", 90),
    )
    in_bounds = "latitude >= box.south AND latitude <= box.north AND longitude >= box.west AND longitude <= box.east"
    candidates = LookupTable.measured(
        tiles, ["tile_x", "tile_y"], extra_bytes="48 * size(boxes)"
    ).join(tiled, "inner")
    return candidates.filter(f"exists(boxes, box -> {in_bounds})").select(
        "subscription_id", *positions.columns
    )
