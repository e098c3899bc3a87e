"""Builders for test input. All vessels, places and broken payloads here are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from itertools import cycle, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import CSV_FIELDS
from wakeline.sources.tables import LINEAGE_COLUMN_MAPPING

NAN, INF = math.nan, math.inf
NEW_YEAR = datetime(2025, 1, 1)
HEADER = ",".join(CSV_FIELDS)

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_POSITION_COLUMNS = {"longitude": _DOUBLE, "latitude": _DOUBLE}
_LINEAGE_COLUMNS = {"topic": _TEXT, "partition_no": pa.int32(), "offset_no": _LONG}
_EVENT_COLUMNS = {
    "mmsi": _LONG,
    "base_date_time": _TIME,
    **_POSITION_COLUMNS,
    "sog": _DOUBLE,
    "cog": _DOUBLE,
}
COLUMNS = {
    "daily_reports": {
        "line_id": _LONG,
        "file_date": pa.date32(),
        **dict.fromkeys(CSV_FIELDS, _TEXT),
    },
    "topic_messages": {
        **_LINEAGE_COLUMNS,
        "broker_time": _TIME,
        "msg_key": pa.binary(),
        "payload": pa.binary(),
    },
    "stored_events": {**_EVENT_COLUMNS, **_LINEAGE_COLUMNS, "processed_at": _TIME},
    "feed_frames": {"received_at": _TIME, "frame": _TEXT},
    "day_files": {
        "file_id": _LONG,
        "source_id": _LONG,
        "file_name": _TEXT,
        "file_bytes": pa.binary(),
    },
    "load_requests": {
        "request_id": _LONG,
        "source_id": _LONG,
        "run_year": pa.int32(),
        "run_date": _TEXT,
        "if_exists": _TEXT,
        "file_id": _LONG,
    },
    "feed_boxes": {
        "box_id": _LONG,
        "subscription_id": _LONG,
        **dict.fromkeys(("south", "west", "north", "east"), _DOUBLE),
    },
    "ports": {
        "port_id": _LONG,
        "port_name": _TEXT,
        **_POSITION_COLUMNS,
        "radius_nm": _DOUBLE,
    },
    "sea_zones": {
        "zone_id": _LONG,
        "zone_name": _TEXT,
        "zone_kind": _TEXT,
        "speed_limit": _DOUBLE,
        "ring": pa.list_(pa.struct(_POSITION_COLUMNS)),
    },
}


def arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples with a value for every column."""
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[name], row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame of the rows as ``read_table`` would return them."""
    return spark.createDataFrame(arrow_table(name, rows)).withColumnsRenamed(
        LINEAGE_COLUMN_MAPPING
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_stream_file(folder: Path, name: str, rows: list) -> None:
    """Add a Parquet file to a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), folder / f"{len(list(folder.iterdir())):03d}.parquet"
    )


def at(seconds: float) -> datetime:
    """Return the naive timestamp ``seconds`` after the start of 2025."""
    return NEW_YEAR + timedelta(seconds=seconds)


def aware_timestamp(seconds: float) -> datetime:
    """Return the timezone-aware UTC timestamp ``seconds`` after the start of 2025."""
    return at(seconds).replace(tzinfo=timezone.utc)


def report(
    mmsi, second: int, longitude, latitude, sog=10.0, cog=90.0, **fields
) -> dict:
    """Build a ``daily_reports`` row, with ``file_date`` defaulting to the date of the report."""
    record = {
        "mmsi": mmsi,
        "base_date_time": at(second),
        "longitude": longitude,
        "latitude": latitude,
    }
    record |= {"sog": sog, "cog": cog, "file_date": at(second).date(), **fields}
    return {
        name: str(value) if name in CSV_FIELDS and value is not None else value
        for name, value in record.items()
    }


def numbered(reports: list[dict]) -> list[dict]:
    """Assign each report a sequential ``line_id``, starting at 1."""
    return [
        {**record, "line_id": line_id}
        for line_id, record in enumerate(reports, start=1)
    ]


def event(mmsi, second: int, longitude, latitude, sog=10.0, cog=90.0) -> bytes:
    """Build a well-formed JSON event payload."""
    return json.dumps(
        dict(
            zip(_EVENT_COLUMNS, (mmsi, str(at(second)), longitude, latitude, sog, cog))
        )
    ).encode()


def messages(
    arrivals: list[tuple[float, bytes | None]],
    first_offset: int = 0,
    topic: str = "ais-events",
) -> list[tuple]:
    """Build topic messages from (arrival second, payload) pairs, assigned round-robin to two partitions."""
    return [
        (topic, i % 2, first_offset + i // 2, at(second), None, payload)
        for i, (second, payload) in enumerate(arrivals)
    ]


def position_frame(mmsi, longitude, latitude, **overrides) -> str:
    """Build a JSON position report frame in the live feed format."""
    position_report = {
        "UserID": mmsi,
        "Longitude": longitude,
        "Latitude": latitude,
        "Sog": 7,
        "Cog": 45.5,
    }
    return json.dumps(
        {
            "MessageType": "PositionReport",
            "Message": {"PositionReport": position_report},
            **overrides,
        }
    )


def compress_day_file(*lines: str, end: str = "\n") -> bytes:
    """Return the lines as a Zstandard-compressed day file."""
    return zstandard.compress("".join(line + end for line in lines).encode())


def simulate_track(
    mmsi: int, waypoints: list[tuple], interval: int, rng: random.Random, **fields
) -> list[dict]:
    """Generate reports every ``interval`` seconds along (hour, longitude, latitude) waypoints, with position jitter."""
    reports = []
    for (hour0, x0, y0), (hour1, x1, y1) in pairwise(waypoints):
        east_nm = (x1 - x0) * 60 * math.cos(math.radians(y0))
        north_nm = (y1 - y0) * 60
        sog = round(math.hypot(east_nm, north_nm) / (hour1 - hour0), 1)
        cog = round(math.degrees(math.atan2(east_nm, north_nm)) % 360)
        for second in range(int(hour0 * 3600) + mmsi % 7, int(hour1 * 3600), interval):
            fraction = (second / 3600 - hour0) / (hour1 - hour0)
            x, y = (
                start + fraction * (end - start) + rng.uniform(-2e-4, 2e-4)
                for start, end in ((x0, x1), (y0, y1))
            )
            reports.append(
                report(
                    mmsi,
                    second,
                    round((x + 180) % 360 - 180, 5),
                    round(y, 5),
                    sog,
                    cog,
                    **fields,
                )
            )
    return reports


def _build_track_reports() -> list[dict]:
    rng = random.Random(5)
    west = (179.7, 10.0)
    east = (180.3, 10.0)
    north = (180.0, 10.4)
    port_calls = [west, east, west, north, east, north, west, east, west]
    ferry_route = [
        (-9 + 3 * i + dwell_hours, *port)
        for i, port in enumerate(port_calls)
        for dwell_hours in (0, 1)
    ]
    reports = simulate_track(
        200000001,
        ferry_route,
        300,
        rng,
        vessel_name=" Ferry one",
        vessel_type="60",
        nav_status="0",
        length_m="80",
    )
    reports += simulate_track(
        200000005,
        [(hour + 0.5, x, y) for hour, x, y in ferry_route[2:]],
        420,
        rng,
        vessel_type="70.0",
        imo=" IMO1 ",
    )
    # Three vessels anchor side by side on the antimeridian over midnight, and a fourth later joins the third.
    for mmsi, x, hours in (
        (300000001, 179.998, (-2, 2)),
        (300000002, 180.001, (-1, 1)),
        (300000003, 180.004, (-1, 6)),
    ):
        reports += simulate_track(
            mmsi,
            [(hours[0], x, 11.0), (hours[1], x, 11.0)],
            500,
            rng,
            vessel_type="80",
            nav_status="1",
        )
    reports += simulate_track(
        300000004,
        [
            (4, 180.006, 11.0),
            (6, 180.006, 11.0),
            (7, 180.03, 11.025),
            (9, 180.03, 11.025),
        ],
        600,
        rng,
    )
    # Two head-on encounters across the antimeridian, one of them near the North Pole.
    for first_mmsi, y, lon_offset in ((400000001, -20.0, 0.2), (400000003, 89.9, 60)):
        reports += simulate_track(
            first_mmsi,
            [(-1.04, 180 - lon_offset, y), (0.96, 180 + lon_offset, y)],
            120,
            rng,
            vessel_type="30",
            nav_status="7",
        )
        reports += simulate_track(
            first_mmsi + 1,
            [(-0.88, 180 + lon_offset, y + 0.001), (1.12, 180 - lon_offset, y + 0.001)],
            120,
            rng,
        )
    # A port call with a multi-day gap, a vessel stationary for three days, and an MMSI shared by three transponders.
    reports += simulate_track(500000001, [(-60, *north), (-59.8, *north)], 600, rng)
    reports += simulate_track(500000001, [(30, *north), (31, *north)], 900, rng)
    reports += simulate_track(
        500000002,
        [(-30, 0.5, 0.5), (50, 0.5, 0.5)],
        1800,
        rng,
        vessel_name="Straße",
        vessel_type="99",
    )
    for interval, name, waypoints in (
        (310, "alpha", [(-7, 0.0, -0.5), (7, 1.0, 1.5)]),
        (470, "ALPHA ", [(-7, 3.0, 0.5), (3, 0.8, 1.0)]),
        (190, 'Gamma, "II" \\', [(-3, -60.0, -45.0), (8, -61.0, -45.5)]),
    ):
        reports += simulate_track(
            111111111, waypoints, interval, rng, vessel_name=name, vessel_type="36"
        )
    return reports


def _build_edge_case_reports() -> list[dict]:
    raw_ids = [None, "", " 7 ", "7.0", "7.9", "+7", "-7.9", "7e0", "NA", "NaN"]
    raw_ids += ["1e30", "9007199254740993", str(2**63), "0x7"]
    raw_numbers = [
        None,
        "",
        "NaN",
        "nan",
        "-Infinity",
        "+inf",
        "12,5",
        "1d",
        "0x1p1",
        " 5.5\t",
        ".5",
        "5.",
        "1e1",
        "-0.0",
    ]
    raw_numbers += [
        "0",
        "-0.1",
        "90",
        "-90",
        "90.001",
        "102.3",
        "180",
        "-180",
        "180.001",
        "360",
        "360.1",
        "511",
    ]
    raw_timestamps = [
        None,
        "",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.5",
        "2025-02-30 00:00:00",
        "2025-1-1 00:00:00",
    ]
    raw_timestamps += [
        "2025-01-01 24:00:00",
        " 2025-01-01 00:00:00",
        "1970-01-01 00:00:00",
        "2024-12-25 00:00:00",
    ]
    raw_timestamps += [
        "2024-12-24 23:59:59",
        "2025-01-08 23:59:59",
        "2025-01-09 00:00:00",
    ]
    reports = [report(mmsi, 10 * i, 5, 5) for i, mmsi in enumerate(raw_ids)]
    for field_index, field in enumerate(
        ("longitude", "latitude", "sog", "cog", "heading", "length_m", "vessel_type")
    ):
        reports += [
            {**report(600000000 + field_index, 60 * i, 6, 6), field: text}
            for i, text in enumerate(raw_numbers)
        ]
    reports += [
        {**report(600000010, 0, 7, 7), "base_date_time": text}
        for text in raw_timestamps
    ]
    # Position spikes on either side of midnight, legs of exactly 1,800 and 7,200 seconds, and a reverted name change.
    seconds = [
        -3000,
        -2400,
        -1,
        600,
        2400,
        4201,
        11401,
        18602,
        86000,
        86400,
        87000,
        300000,
    ]
    names = ["a", " A", None, "  ", "b", "é", "É", "a", "a", "a", "x" * 5000, ""]
    for second, name in zip(seconds, names, strict=True):
        reports.append(
            report(
                600000011,
                second,
                30 if second in (-1, 86400) else 8,
                8,
                0.2,
                vessel_name=name,
            )
        )
    # Conflicting reports in the same second, a duplicate in a later file, the St John's DST gap, and a file from 2023.
    reports += [
        report(600000011, 600, 9, 9, vessel_name="loser"),
        report(600000011, -1, 30, 8, file_date=date(2025, 1, 3)),
    ]
    reports += [
        report(600000012, second, 1, 1) for second in (5797800, 5808600, -31622401)
    ]
    return reports


EDGE_CASE_PAYLOADS = [
    # Blank or not a JSON object.
    None,
    b"",
    b" \n\t",
    b"null",
    b"42",
    b"ping",
    b"[]",
    b'[{"mmsi":1}]',
    b'"{\\"mmsi\\":1}"',
    b'{"mmsi":1,"sog":2',
    b"\xff\xfeabc",
    b"cut \xe4\xb8",
    b"\xef\xbb\xbf{}",
    b'{"mmsi":1,"note":"a\t}',
    # Unusual but parseable.
    b"{}",
    b' {"MMSI":1} ',
    b'{"mmsi":1} #x',
    b'{"mmsi":9223372036854775807}',
    b'{"mmsi":null,"base_date_time":17,"longitude":181,"latitude":-91,"sog":-1}',
    b'{"site":{"mmsi":"x"},"mmsi":4,"a\\u00e9 b":[1,{}],"":false}',
    b'{"mmsi":5,"longitude":1,"latitude":2,"site":"\xff"}',
    # Type mismatches that can be coerced.
    b'{"mmsi":"7","sog":1}',
    b'{"mmsi":7.0,"sog":" 1e1 "}',
    b'{"mmsi":700.00}',
    b'{"mmsi":7e2}',
    b'{"mmsi":"9007199254740993"}',
    b'{"mmsi":"6","base_date_time":"2025-03-09 02:30:00","longitude":"1.5","latitude":null}',
    # Type mismatches that cannot be coerced.
    b'{"mmsi":7.5}',
    b'{"mmsi":"7.5"}',
    b'{"mmsi":9223372036854775808,"cog":3}',
    b'{"mmsi":[1],"sog":2}',
    b'{"mmsi":{"id":1},"sog":2}',
    b'{"mmsi":2,"sog":""}',
    b'{"mmsi":2,"cog":true}',
    b'{"mmsi":"3","sog":"slow"}',
]

EDGE_CASE_FRAMES = [
    # Not a JSON object.
    None,
    "",
    "pong",
    "[]",
    "{",
    position_frame(1, 1, 1)[:-1],
    f"[{position_frame(1, 1, 1)}]",
    # Error frames.
    '{"error":"busy "}',
    '{"error":7}',
    r'{"error":"escaped"}',
    position_frame(1, 1, 1, error=None),
    # Missing or other message types.
    "{}",
    '{"MessageType":7}',
    '{"MessageType":"Other"}',
    position_frame(1, 1, 1, MessageType="positionreport"),
    # PositionReport frames without a valid body, with MessageType before or after Message.
    *(position_frame(1, 1, 1, Message=body) for body in (None, [], "", 7)),
    *(
        json.dumps(
            {"Message": {"PositionReport": body}, "MessageType": "PositionReport"}
        )
        for body in (None, [], "", [{"Sog": 1}])
    ),
    # Position reports.
    position_frame(1, 1, 1, Message={"PositionReport": {}}),
    position_frame([7], {"x": 1}, 2),
    position_frame(2**63, "", 2),
    position_frame("2", "1", 1),
    position_frame(2.0, 60, -10),
    position_frame(None, -30, 60),
    position_frame(3, 181, 91),
    position_frame(4, 180, 90) + " tail",
    position_frame(5, 60.001, 0),
    position_frame(6, 5, 5),
    position_frame(6, 5, 5),
]


def _reports_to_events(reports: list[dict]) -> list[tuple]:
    """Convert reports to argument tuples for :func:`event`."""
    return [
        (
            int(record["mmsi"]),
            int(
                (
                    datetime.fromisoformat(record["base_date_time"]) - NEW_YEAR
                ).total_seconds()
            ),
        )
        + tuple(float(record[name]) for name in ("longitude", "latitude", "sog", "cog"))
        for record in reports
    ]


def _build_arrivals(events: list[tuple]) -> list[tuple[float, bytes | None]]:
    rng = random.Random(6)
    delays = [0.25] * 12 + [1500, 3000, 3600, 3600.001, -3600, -3600.001, 200000]
    arrivals = [
        (fields[1] + rng.choice(delays), event(*fields))
        for fields in events + events[::9]
    ]
    # Conflicting events in the same second (some differ only by signed zero), and gaps of 1,800 and 1,801 seconds.
    variants = [
        (0.0, 0.0, 0.0, None),
        (-0.0, 0.0, -0.0, None),
        (0.5, 0.5, 102.3, 360.0),
        (0.5, 0.5, None, 1.0),
    ]
    arrivals += [
        (second + 5, event(700000001, second, *motion))
        for second in (-900, 900, 2701)
        for motion in variants
    ]
    arrivals += [(5, event(600000011, 600, 8.5, 8)), (6, event(600000011, 2400, 8, 8))]
    arrivals += [(100 * i, payload) for i, payload in enumerate(EDGE_CASE_PAYLOADS)]
    return sorted(arrivals, key=lambda arrival: arrival[0])


def _build_day_files() -> list[tuple]:
    valid_line = (
        '1,2025-01-01 00:00:00,1.5,2.5,3,4,5,"Name, ""quoted""",,C\\,70,0,1,2,3,,A'
    )
    malformed_lines = [
        "2,bad time,181,0",
        f"{valid_line},surplus",
        "",
        ",,,",
        'NA,,NaN,,,,,a"b,"x"y,"open, to the end',
        '3.0,,0,0,Inf,,,"",é',
    ]
    files = [
        (
            1,
            "ais-2025-01-01.csv.zst",
            compress_day_file(HEADER, valid_line, valid_line, *malformed_lines),
        ),
        (
            1,
            "ais-2025-01-01.csv.zst",
            compress_day_file(HEADER, valid_line, end="\r\n"),
        ),
        (1, "ais-2025-01-01.csv", f"{HEADER}\n{valid_line}".encode()),
        (
            1,
            "ais-2025-01-02.csv.zst",
            compress_day_file(HEADER, *[valid_line] * 50)[:-3],
        ),
        (
            1,
            "ais-2025-01-02.csv",
            b"latitude,mmsi,station,longitude,mmsi,station\n1,2,3,4,5,6\n",
        ),
        (1, "ais-2025-01-05.csv.zst", b""),
        (
            2,
            "ais-2024-01-01.csv.zst",
            compress_day_file('"mmsi", sog,LATITUDE,latitude,longitude')
            + compress_day_file("9,8,7,6,5"),
        ),
        (2, "ais-2024-01-03.csv.zst", b"<no such day/>"),
        (2, "ais-2023-12-31.csv.zst", compress_day_file(HEADER, valid_line)),
        (2, "ais-2024-02-30.csv.zst", compress_day_file(HEADER)),
        (
            3,
            "ais-2025-01-01.csv.zst",
            compress_day_file("", HEADER, valid_line, end="\r\n"),
        ),
        (
            3,
            "ais-2025-01-02.csv.zst",
            zstandard.compress(HEADER.encode() + b"\n1,\xff\n"),
        ),
        (3, "ais-2025-01-03.csv.zst", compress_day_file(HEADER, valid_line) + b"junk"),
        (3, "ais-2025-01-04.CSV.ZST", compress_day_file(HEADER, valid_line)),
        (3, "notes.txt", b"x" * 131072),
    ]
    return [(file_id, *fields) for file_id, fields in enumerate(files, start=1)]


def _build_load_requests() -> list[tuple]:
    first_day, second_day = "2025-01-01", "2025-01-02"
    requests = [
        (1, 2025, first_day, "skip", 6),
        (1, 2025, first_day, "fail", 2),
        (1, None, first_day, None, 1),
        (1, 2025, None, "skip", 2),
        (1, 2025, first_day, "fail", 2),
        (1, 2024, first_day, None, 2),
        (1, None, first_day, "append", 2),
        (1, None, first_day, None, 3),
        (1, None, second_day, None, 1),
        (1, None, second_day, "overwrite", 4),
        (1, None, "2025-1-3", None, 1),
        (2, None, None, "skip", 7),
        (2, None, "2023-12-31", None, 9),
        (2, None, "2024-02-30", None, 10),
        (2, 25, None, None, 7),
        (3, None, first_day, None, None),
        (3, None, first_day, None, 99),
        (3, None, second_day, None, 14),
    ]
    return [
        (request_id, *request) for request_id, request in enumerate(requests, start=1)
    ][::-1]


def _build_ring(*vertices: tuple | None) -> list[dict | None]:
    return [vertex and dict(zip(_POSITION_COLUMNS, vertex)) for vertex in vertices]


PORTS = [
    (1, "West", 179.7, 10.0, 2.0),
    (2, "East", -179.7, 10.0, 2.0),
    (4, "North", 180.0, 10.4, 3.0),
    (3, "North", 180.0, 10.4, 1.5),
    (5, None, 179.72, 10.02, None),
    (6, "Shoal", 0.52, 0.5, NAN),
    (7, "Wide", 0.3, 0.5, 40.0),
    (8, "Pole", 0.0, 90.0, 1.0),
    (9, "Lost", None, 1.0, 9.0),
    (10, "Off", 6.0, 91.0, 9.0),
    (11, "Vague", NAN, 6.0, 9.0),
    (13, "Left", 4.0, 5.0, 1.0),
    (12, "Right", 6.0, 5.0, 1.0),
]

SEA_ZONES = [
    (
        1,
        "Notch",
        "slow",
        12.0,
        _build_ring(
            (179.6, 9.9), (179.99, 9.9), (179.99, 10.3), (179.85, 9.95), (179.6, 10.3)
        ),
    ),
    (
        2,
        "Overlap",
        None,
        NAN,
        _build_ring(
            (179.65, 9.0), (179.65, 11.5), (185.0, 11.5), (185.0, 9.0), (179.65, 9.0)
        ),
    ),
    (
        3,
        "Bow tie",
        "protected",
        5.0,
        _build_ring((-0.3, -0.1), (1.3, 1.1), (1.3, -0.2), (-0.2, 1.6)),
    ),
    (
        4,
        "Equator",
        "slow",
        0.0,
        _build_ring((0.1, 0.1), (9.5, 0.2), (9.5, 9.9), (0.2, 9.0)),
    ),
    (5, "None", "slow", 1.0, None),
    (6, "Line", "slow", 1.0, _build_ring((0, 0), (9, 9))),
    (7, "Torn", "slow", 1.0, _build_ring((0, 0), (9, 0), None, (0, 9))),
    (8, "Endless", "slow", 1.0, _build_ring((0, 0), (INF, 0), (0, 9))),
]

FEED_BOXES = [
    (1, 1, -90, -180, 90, 180),
    (2, 2, 0, 179, 20, 180),
    (3, 2, 0, -180, 20, -179),
    (4, 2, 0, 179, 20, 180),
    (5, 3, 5, 5, 5, 5),
    (6, 4, 20, 0, 0, 20),
    (7, 4, None, 0, 20, 20),
    (8, 4, 0, 0, NAN, 20),
    (9, 5, 60, -INF, INF, INF),
]


def _build_stored_events(events: list[tuple]) -> list[tuple]:
    """Build stored events in 15-minute batches with late arrivals and offset gaps, followed by invalid events."""
    rows = []
    for i, (mmsi, second, *motion) in enumerate(events):
        processed_second = second // 900 * 900 + 600.5 + (4000 if i % 11 == 0 else 0)
        rows.append(
            (
                mmsi,
                at(second),
                *motion,
                "ais-events",
                i % 3,
                i + 5 * (i // 50),
                at(processed_second),
            )
        )
    for i, motion in enumerate(
        [(None,) * 4, (NAN,) * 4, (181, 0, -1, 361), (0, None, INF, 360)] * 4
    ):
        rows.append(
            (
                i % 3 or None,
                None,
                *motion,
                ("Other", "ais-events", "é")[i % 3],
                7 + i % 2,
                3 * i,
                at(900000),
            )
        )
    return rows


def _build_feed_frames(events: list[tuple]) -> list[tuple]:
    """Build frames at the bounds of the one-minute message match window, then edge cases about two minutes apart."""
    time_offsets = cycle((0.25, 60.25, -59.75, 60.251))
    frames = [
        (at(second + next(time_offsets)), position_frame(mmsi, x, y))
        for mmsi, second, x, y, *_ in events[::3]
    ]
    frames += [
        (at(400000 + 120 * (i // 2) + i // 8 / 1000), frame)
        for i, frame in enumerate(EDGE_CASE_FRAMES)
    ]
    return (
        frames
        + [(at(905), position_frame(700000001, -0.0, 0))] * 2
        + [(at(5808600.9), position_frame(8, 1, 1))]
    )


def build_edge_case_tables() -> dict[str, list]:
    """Build all input tables, covering the year boundary, the antimeridian, the North Pole and dirty data."""
    tracks = _build_track_reports()
    events = _reports_to_events(tracks[::2])
    arrivals = _build_arrivals(events)
    messages_with_gaps = [
        message
        for message in messages(arrivals, first_offset=1 << 18)
        if message[2] % 97
    ]
    return {
        "daily_reports": numbered(tracks + _build_edge_case_reports() + tracks[::40])[
            ::-1
        ],
        "topic_messages": messages_with_gaps + messages(arrivals[:9], 4, "Other"),
        "stored_events": _build_stored_events(events),
        "feed_frames": _build_feed_frames(events),
        "day_files": _build_day_files(),
        "load_requests": _build_load_requests(),
        "feed_boxes": FEED_BOXES,
        "ports": PORTS,
        "sea_zones": SEA_ZONES,
    }
