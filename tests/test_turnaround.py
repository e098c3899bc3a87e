"""Tests for waiting and turnaround times, using a pure-Python reference, and for the turnaround job."""

import statistics

import pytest

from tests.brute_force import distance_nm, group_by
from tests.odd_data import NAN, at, aware_timestamp, table
from tests.support import assert_rows, sql_records
from wakeline.analytics.turnaround import compute_port_turnaround
from wakeline.functions.rules import VESSEL_GROUPS
from wakeline.jobs.turnaround import report_turnaround
from wakeline.plans import inputs_sql, ports_sql, tracks_sql
from wakeline.plans.inputs import read_detailed_fixes, read_ports

FIX_SCHEMA = "mmsi BIGINT, base_date_time TIMESTAMP, longitude DOUBLE, latitude DOUBLE, sog DOUBLE, vessel_type BIGINT"

# A synthetic port on the equator, and the longitudes of its quay and of the anchorage (roads) outside it.
HARBOUR = (1, "Harbour", 1.0, 0.0, 1.0)
QUAY = 1.0
ROADS = 1.1


def simulate_port_call(mmsi, anchorage_speeds, vessel_type=70, start=-1800):
    """Generate fixes ten minutes apart: at the anchorage, at the quay for 30 minutes with null speed, then leaving."""
    track = [
        *((ROADS, sog, 30) for sog in anchorage_speeds),
        (QUAY, None, vessel_type),
        *[(QUAY, None, 30)] * 3,
    ]
    return [
        (mmsi, aware_timestamp(start + 600 * step), longitude, 0.0, sog, type_code)
        for step, (longitude, sog, type_code) in enumerate([*track, (ROADS, 9.0, 30)])
    ]


def expected_port_calls(data_dir):
    ports = sql_records(
        data_dir,
        "FROM ports WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 ORDER BY port_id",
    )
    stops_by_mmsi = group_by(
        sql_records(data_dir, tracks_sql.VESSEL_STOPS), lambda stop: stop["mmsi"]
    )
    calls_with_type_sql = f"""SELECT calls.*, {inputs_sql.parse_integer("vessel_type")} AS code
        FROM ({ports_sql.PORT_CALLS}) calls JOIN ({tracks_sql.TRACK_FIXES}) fix
        ON fix.mmsi = calls.mmsi AND fix.base_date_time = arrival JOIN daily_reports USING (line_id) ORDER BY arrival"""
    last_departure_by_mmsi = {}
    for call in sql_records(data_dir, calls_with_type_sql):
        wait_seconds = 0
        prev_departure = last_departure_by_mmsi.get(call["mmsi"], at(-1e9))
        for stop in stops_by_mmsi.get(call["mmsi"], []):
            if (
                prev_departure < stop["start_time"]
                and stop["end_time"] < call["arrival"]
            ):
                port = min(ports, key=lambda port: distance_nm(stop, port))
                is_in_port = (
                    port["radius_nm"] is not None
                    and distance_nm(stop, port) <= port["radius_nm"]
                )
                wait_seconds += stop["seconds"] * (
                    port["port_id"] == call["port_id"] and not is_in_port
                )
        last_departure_by_mmsi[call["mmsi"]] = call["departure"]
        groups = [
            group for group, codes in VESSEL_GROUPS.items() if call["code"] in codes
        ]
        yield {
            **call,
            "wait": wait_seconds,
            "group": "unknown" if call["code"] is None else [*groups, "other"][0],
        }


def test_report_matches_python_reference(spark, data_dir):
    expected = []
    for key, calls in group_by(
        expected_port_calls(data_dir), lambda call: (call["port_id"], call["group"])
    ).items():
        waits = [call["wait"] for call in calls if call["wait"]]
        vessels = {call["mmsi"] for call in calls}
        turnaround_times = [
            float(call["wait"] + call["seconds"])
            for call in calls
            if not call["still_in_port"]
        ]
        median = statistics.median(turnaround_times) if turnaround_times else None
        expected.append(
            (*key, len(calls), len(vessels), len(waits), sum(waits), median)
        )
    assert_rows(
        compute_port_turnaround(
            read_detailed_fixes(spark, data_dir), read_ports(spark, data_dir)
        ),
        expected,
    )


@pytest.mark.parametrize("sog, wait", [(0.99, 2400), (None, 2400), (1.0, 0), (NAN, 0)])
def test_wait_across_midnight_is_interrupted_by_motion_but_not_by_null_speed(
    spark, sog, wait
):
    fixes = spark.createDataFrame(
        simulate_port_call(7, [0.0, 0.5, sog, 0.5, 0.0]), FIX_SCHEMA
    )
    expected = [(1, "cargo", 1, 1, int(wait > 0), wait, wait + 1800.0)]
    assert_rows(
        compute_port_turnaround(fixes, table(spark, "ports", [HARBOUR])), expected
    )


def test_handles_null_ids_null_types_and_duplicate_rows(spark):
    fixes = spark.createDataFrame(
        [
            *simulate_port_call(None, [0.0] * 4),
            *simulate_port_call(7, [0.0] * 5, vessel_type=None) * 2,
        ],
        FIX_SCHEMA,
    )
    ports = table(spark, "ports", [HARBOUR, HARBOUR, (2, None, None, None, None)])
    expected = [
        (1, "cargo", 1, 0, 1, 1800, 3600.0),
        (1, "unknown", 1, 1, 1, 2400, 4200.0),
    ]
    assert_rows(compute_port_turnaround(fixes, ports), expected)


def test_counts_distinct_vessels_per_group_and_excludes_open_calls_from_turnaround(
    spark,
):
    completed = [
        *simulate_port_call(7, [0.0] * 4),
        *simulate_port_call(7, [0.0] * 5, 80, start=10_000),
        *simulate_port_call(7, [], start=20_000),
    ]
    still_in_port = [
        *simulate_port_call(7, [0.0] * 6, start=30_000)[:-1],
        *simulate_port_call(8, [0.0] * 4, 60)[:-1],
    ]
    anchorage_only = simulate_port_call(9, [0.0] * 4)[:4]
    fixes = spark.createDataFrame(
        [*completed, *still_in_port, *anchorage_only], FIX_SCHEMA
    )
    expected = [
        (1, "cargo", 3, 1, 2, 4800, 2700.0),
        (1, "tanker", 1, 1, 1, 2400, 4200.0),
        (1, "passenger", 1, 1, 1, 1800, None),
    ]
    assert_rows(
        compute_port_turnaround(fixes, table(spark, "ports", [HARBOUR])), expected
    )


@pytest.mark.parametrize(
    "fixes, ports", [([], [HARBOUR]), (simulate_port_call(7, [0.0] * 4), [])]
)
def test_empty_fixes_or_ports_produce_empty_report(spark, fixes, ports):
    assert_rows(
        compute_port_turnaround(
            spark.createDataFrame(fixes, FIX_SCHEMA), table(spark, "ports", ports)
        ),
        [],
    )


def test_job_resumes_from_stored_table(spark, tmp_path):
    # One hour at anchor, two hours in port, then departure.
    track = [(1.1, 0)] * 3 + [(1.05, 9)] + [(1, 0)] * 5 + [(1.1, 9)]
    lines = [
        f"7,{at(1800 * step)},{longitude},1,{sog},70"
        for step, (longitude, sog) in enumerate(track)
    ]
    (tmp_path / "raw/2025").mkdir(parents=True)
    header = "mmsi,base_date_time,longitude,latitude,sog,vessel_type"
    (tmp_path / "raw/2025/ais-2025-01-01.csv").write_text("\n".join([header, *lines]))
    ports = table(spark, "ports", [(1, "Harbour", 1.0, 1.0, 1.0)])
    expected = [(1, "cargo", 1, 1, 1, 3600, 10800.0)]
    assert_rows(
        report_turnaround(str(tmp_path / "raw"), ports, str(tmp_path / "job")), expected
    )
    assert_rows(
        report_turnaround("unused", ports, str(tmp_path / "job"), first_stage="fixes"),
        expected,
    )
