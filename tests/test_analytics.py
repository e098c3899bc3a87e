"""Test analytics that have no SQL equivalent against brute-force references or their documented error bounds."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, takewhile

import pytest

from tests import brute_force
from tests.brute_force import group_by
from tests.support import assert_rows, collect_records, run_sql, sql_records
from wakeline.analytics import simplify
from wakeline.plans import ports, ports_sql, tracks, traffic, traffic_sql
from wakeline.plans.inputs import read_fixes
from wakeline.plans.inputs_sql import WITH_FIXES


def load_tracks(data_dir):
    return group_by(
        sql_records(data_dir, f"{WITH_FIXES} FROM legs ORDER BY second"),
        lambda fix: fix["mmsi"],
    )


def simplify_reference_track(track):
    segment_ids = accumulate((not fix["continuous"] for fix in track), initial=1)
    simplified_rows = []
    for segment_id, members in group_by(
        zip(track, segment_ids), lambda member: member[1]
    ).items():
        fixes, points = [fix for fix, _ in members], []
        for fix in fixes:
            wrap_count = (
                round((points[-1].real - fix["longitude"]) / 360) if points else 0
            )
            points.append(complex(fix["longitude"] + 360 * wrap_count, fix["latitude"]))
        for fix in (fixes[i] for i in brute_force.douglas_peucker(points, 0.002)):
            simplified_rows.append(
                (
                    fix["mmsi"],
                    segment_id,
                    fix["base_date_time"],
                    fix["longitude"],
                    fix["latitude"],
                )
            )
    return simplified_rows


def test_track_simplification_matches_reference(spark, data_dir):
    expected = [
        fix
        for track in load_tracks(data_dir).values()
        for fix in simplify_reference_track(track)
    ]
    assert_rows(tracks.track_simplify(spark, data_dir), expected)


def test_simplification_matches_reference_when_segments_exceed_task_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(simplify, "TASK_FIXES", 120)
    expected = [
        fix
        for track in load_tracks(odd_dir).values()
        for fix in simplify_reference_track(track)
    ]
    assert_rows(simplify.simplify_tracks(read_fixes(spark, odd_dir)), expected)


def test_shared_id_track_split_matches_reference(spark, data_dir):
    expected = []
    for mmsi, track in load_tracks(data_dir).items():
        edges = [
            (i, j)
            for i, start_fix in enumerate(track)
            for j in takewhile(
                lambda j: track[j]["second"] - start_fix["second"] <= 1800,
                range(i + 1, len(track)),
            )
            if brute_force.distance_nm(start_fix, track[j])
            <= (track[j]["second"] - start_fix["second"]) / 60
        ]
        for component in brute_force.components(range(len(track)), edges):
            start_time = track[min(component)]["base_date_time"]
            expected += [
                (mmsi, track[i]["base_date_time"], start_time, len(component))
                for i in component
            ]
    assert_rows(tracks.shared_id_track_split(spark, data_dir), expected)


def test_anchorage_clusters_match_reference(spark, data_dir):
    stops = run_sql(
        data_dir,
        f"""{WITH_FIXES} SELECT floor(longitude * 50)::INT, floor(latitude * 50)::INT, stops.mmsi, seconds
            FROM stops JOIN nearest ON stops.mmsi = nearest.mmsi AND start_time = base_date_time WHERE NOT in_port""",
    ).fetchall()
    cells = {stop[:2] for stop in stops}
    adjacent_pairs = [
        (a, b)
        for a, b in combinations(cells, 2)
        if (a[0] - b[0] + 1) % 18_000 <= 2 and abs(a[1] - b[1]) <= 1
    ]
    expected = []
    for cluster in brute_force.components(cells, adjacent_pairs):
        _, _, vessels, durations = zip(*(stop for stop in stops if stop[:2] in cluster))
        expected.append(
            (
                *min(cluster),
                len(cluster),
                len(vessels),
                len(set(vessels)),
                sum(durations),
            )
        )
    assert_rows(ports.anchorage_clusters(spark, data_dir), expected)


def test_encounter_groups_match_reference(spark, data_dir):
    edges = {
        encounter[:2]
        for encounter in run_sql(data_dir, traffic_sql.VESSEL_ENCOUNTERS).fetchall()
    }
    partner_counts = Counter(vessel for edge in edges for vessel in edge)
    groups = brute_force.components(partner_counts, edges)
    expected = [
        (vessel, min(group), len(group), partner_counts[vessel])
        for group in groups
        for vessel in group
    ]
    assert_rows(traffic.encounter_groups(spark, data_dir), expected)


def test_port_rank_matches_reference(spark, data_dir):
    flows = {
        (flow["from_port"], flow["to_port"]): flow["voyages"]
        for flow in sql_records(data_dir, ports_sql.PORT_FLOWS)
    }
    expected = [
        (
            port,
            score,
            *(
                sum(
                    voyages
                    for route, voyages in flows.items()
                    if route[endpoint] == port
                )
                for endpoint in (1, 0)
            ),
        )
        for port, score in brute_force.page_rank(flows).items()
    ]
    assert_rows(ports.port_rank(spark, data_dir), expected)


def test_fastest_routes_match_reference(spark, data_dir):
    flows = sql_records(data_dir, ports_sql.PORT_FLOWS)
    expected = brute_force.shortest_routes(
        {(flow["from_port"], flow["to_port"]): flow["median_seconds"] for flow in flows}
    )
    assert_rows(ports.port_fastest_routes(spark, data_dir), expected)


def load_cell_fixes(data_dir):
    cell_columns = "floor(longitude)::INT AS cell_x, floor(latitude)::INT AS cell_y, base_date_time::DATE AS day"
    return sql_records(
        data_dir,
        f"{WITH_FIXES} SELECT {cell_columns}, mmsi, sog, vessel_group FROM ({traffic_sql.GROUPED_FIXES})",
    )


def test_distinct_vessel_estimates_are_within_tolerance(spark, data_dir):
    fixes_by_cell_day = dict(
        group_by(
            load_cell_fixes(data_dir),
            lambda fix: (fix["cell_x"], fix["cell_y"], fix["day"]),
        )
    )
    estimates = collect_records(traffic.approx_distinct_vessels(spark, data_dir))
    assert len(estimates) == len(fixes_by_cell_day)
    for x, y, day, fix_count, vessels_day, vessels_week in (
        estimate.values() for estimate in estimates
    ):
        assert fix_count == len(fixes_by_cell_day[x, y, day])
        for estimate, window_days in ((vessels_day, 1), (vessels_week, 7)):
            vessels = {
                fix["mmsi"]
                for days_ago in range(window_days)
                for fix in fixes_by_cell_day.get((x, y, day - timedelta(days_ago)), [])
            }
            assert estimate == pytest.approx(len(vessels), rel=0.05)


def test_speed_quantile_estimates_are_within_tolerance(spark, data_dir):
    moving_fixes = [fix for fix in load_cell_fixes(data_dir) if (fix["sog"] or 0) >= 1]
    groups = group_by(
        moving_fixes, lambda fix: (fix["cell_x"], fix["cell_y"], fix["vessel_group"])
    )
    estimates = collect_records(traffic.approx_speed_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for x, y, group, fix_count, *quantiles in (
        estimate.values() for estimate in estimates
    ):
        speeds = [fix["sog"] for fix in groups[x, y, group]]
        assert fix_count == len(speeds)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(sog < estimate for sog in speeds) / fix_count <= probability + 0.01
            )
            assert (
                sum(sog <= estimate for sog in speeds) / fix_count >= probability - 0.01
            )
