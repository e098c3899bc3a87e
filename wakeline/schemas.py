"""Column names and types shared by all jobs. Units are degrees, knots and nautical miles; times are UTC."""

# Columns of a daily CSV file, in header order.
CSV_FIELDS = (
    "mmsi",
    "base_date_time",
    "longitude",
    "latitude",
    "sog",
    "cog",
    "heading",
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "nav_status",
    "length_m",
    "width_m",
    "draft_m",
    "cargo",
    "transceiver",
)

# Keys of a JSON event, in serialization order.
EVENT_FIELDS = ("mmsi", "base_date_time", "longitude", "latitude", "sog", "cog")

# Position, speed over ground and course over ground.
MOTION_FIELDS = ("longitude", "latitude", "sog", "cog")

# Columns that uniquely identify a message on the broker.
LINEAGE_FIELDS = ("topic", "partition", "offset")

CSV_SCHEMA = ", ".join(f"{name} STRING" for name in CSV_FIELDS)
MOTION_SCHEMA = ", ".join(f"{name} DOUBLE" for name in MOTION_FIELDS)
WIRE_EVENT_SCHEMA = f"mmsi BIGINT, base_date_time STRING, {MOTION_SCHEMA}"
EVENT_SCHEMA = f"mmsi BIGINT, base_date_time TIMESTAMP, {MOTION_SCHEMA}"
LINEAGE_SCHEMA = "topic STRING, partition INT, offset BIGINT"

_STORED_LINEAGE_SCHEMA = "topic STRING, partition_no INT, offset_no BIGINT"

# Schemas of the Parquet tables in a data directory.
TABLE_SCHEMAS = {
    "daily_reports": f"line_id BIGINT, file_date DATE, {CSV_SCHEMA}",
    "topic_messages": f"{_STORED_LINEAGE_SCHEMA}, broker_time TIMESTAMP, msg_key BINARY, payload BINARY",
    "stored_events": f"{EVENT_SCHEMA}, {_STORED_LINEAGE_SCHEMA}, processed_at TIMESTAMP",
    "feed_frames": "received_at TIMESTAMP, frame STRING",
    "day_files": "file_id BIGINT, source_id BIGINT, file_name STRING, file_bytes BINARY",
    "load_requests": (
        "request_id BIGINT, source_id BIGINT, run_year INT, run_date STRING, if_exists STRING, file_id BIGINT"
    ),
    "feed_boxes": "box_id BIGINT, subscription_id BIGINT, south DOUBLE, west DOUBLE, north DOUBLE, east DOUBLE",
    "ports": "port_id BIGINT, port_name STRING, longitude DOUBLE, latitude DOUBLE, radius_nm DOUBLE",
    "sea_zones": (
        "zone_id BIGINT, zone_name STRING, zone_kind STRING, speed_limit DOUBLE, "
        "ring ARRAY<STRUCT<longitude: DOUBLE, latitude: DOUBLE>>"
    ),
}
