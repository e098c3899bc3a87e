"""Compare the generic operators with brute-force results, on both their single-task and distributed code paths."""

import random
import statistics
from itertools import accumulate, combinations, groupby, pairwise

import pyarrow as pa
import pytest

from tests import brute_force
from tests.odd_data import INF, table
from tests.support import assert_rows, physical_plan, collect_sorted_rows, settings
from wakeline.functions import named
from wakeline.operators import components, graphs, joins, quantiles, sequences, spatial
from wakeline.operators.groups import map_groups

# A block size of 7 puts most rows next to a block boundary, and leaves many blocks empty or with a single row.
SEQUENCE_SPEC = sequences.SequenceSpec(("key",), "t", "t", 7)


@pytest.fixture(scope="module")
def series():
    rng = random.Random(2)
    return {
        key: [
            (t, rng.choice([0, 0, 0, 1, None]))
            for t in sorted(rng.sample(range(-60, 60), size))
        ]
        for key, size in enumerate((1, 2, 15, 60, 120))
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    return spark.createDataFrame(
        [(key, *point) for key, points in series.items() for point in points],
        "key INT, t BIGINT, v INT",
    )


def test_with_neighbours(rows, series):
    expected = []
    for key, points in series.items():
        padded = [(None, None), *points, (None, None)]
        expected += [
            (key, *current, *lead, *lag)
            for lag, current, lead in zip(padded, points, padded[2:])
        ]
    assert_rows(
        sequences.with_neighbours(rows, SEQUENCE_SPEC, ["v"], previous=True), expected
    )
    expected_filtered = [
        row[:5] for row in expected if row[3] is not None and row[3] - row[1] > 2
    ]
    assert_rows(
        sequences.with_neighbours(rows, SEQUENCE_SPEC, ["v"], keep="next_t - t > 2"),
        expected_filtered,
    )


def test_with_neighbours_handles_duplicates_at_block_boundaries(rows, series):
    steps_df = sequences.with_neighbours(
        rows.union(rows), SEQUENCE_SPEC, keep="next_t > t"
    ).select("key", "t", "next_t")
    assert_rows(
        steps_df,
        [
            (key, a[0], b[0])
            for key, points in series.items()
            for a, b in pairwise(points)
        ],
    )


def test_running_total(rows, series):
    expected = [
        (key, *point, total)
        for key, points in series.items()
        for point, total in zip(points, accumulate(t for t, _ in points))
    ]
    assert_rows(sequences.running_total(rows, SEQUENCE_SPEC, "total", "t"), expected)


@pytest.mark.parametrize("least", [1, 3])
def test_find_runs(rows, series, least):
    expected = []
    for key, points in series.items():
        run_ids = accumulate(
            (a[1] != b[1] or b[0] - a[0] > 9 for a, b in pairwise(points)), initial=0
        )
        for _, members in groupby(zip(points, run_ids), lambda member: member[1]):
            run = [point for point, _ in members]
            (first, value), (last, _) = run[0], run[-1]
            expected += [
                (key, value, first, last, len(run), last - first, run[-1] == points[-1])
            ] * (len(run) >= least)
    runs_df = sequences.find_runs(
        rows,
        SEQUENCE_SPEC,
        same=["v"],
        steps={"gap": "t - prev_t"},
        linked="gap <= 9",
        keep=f"members >= {least}",
    )
    assert_rows(
        runs_df.select("key", "v", "first_t", "last_t", "members", "gap", "is_last"),
        expected,
    )


def test_overlapping_blocks_cover_full_window_frame(rows, series):
    count_expr = f"count(*) {SEQUENCE_SPEC.over('RANGE BETWEEN 3 PRECEDING AND 9 FOLLOWING')} AS nearby"
    result_df = (
        sequences.with_overlapping_blocks(rows, SEQUENCE_SPEC, behind=3, ahead=9)
        .selectExpr("*", count_expr)
        .filter("own")
    )
    expected = [
        (key, t, sum(t - 3 <= other_t <= t + 9 for other_t, _ in points))
        for key, points in series.items()
        for t, _ in points
    ]
    assert_rows(result_df.select("key", "t", "nearby"), expected)


def test_exact_quantiles(rows, series):
    histogram_df = quantiles.histogram(
        rows.selectExpr("key", "pmod(t * t, 11) AS x"), ["key"], "x"
    )
    result_df = histogram_df.groupBy("key").agg(
        *named(median=quantiles.median("x"), p95=quantiles.percentile("x", 95))
    )
    values = {
        key: sorted(t * t % 11 for t, _ in points) for key, points in series.items()
    }
    assert_rows(
        result_df,
        [
            (key, float(statistics.median(xs)), xs[-(-len(xs) * 95 // 100) - 1])
            for key, xs in values.items()
        ],
    )


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, rows, series):
    def count_by_key(arrow_table, _):
        return pa.TableGroupBy(arrow_table, "key").aggregate([("t", "count")])

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_sorted_rows(
            map_groups(rows, ["key"], ["t"], count_by_key, "key INT, t_count BIGINT")
        )
    assert actual == [(key, len(points)) for key, points in series.items()]


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [(joins.BROADCAST_LIMIT_BYTES, "BroadcastHashJoin"), (10, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, rows, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    lookup_df = spark.createDataFrame([(0, "zero"), (5, "five")], "v INT, name STRING")
    joined_df = joins.LookupTable.measured(lookup_df, ["v"]).join(rows)
    assert strategy in physical_plan(joined_df)
    assert_rows(joined_df, rows.join(lookup_df, "v", "left"))


@pytest.mark.parametrize("task_edges", [components.TASK_EDGES, 30])
def test_connected_components(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(3)
    graphs_by_scope = {
        1: [*pairwise(rng.sample(range(-100, 100), 200)), (500, 500)],
        2: [(0, leaf) for leaf in range(1, 40)]
        + [(rng.randrange(50, 150), rng.randrange(50, 150)) for _ in range(45)],
    }
    expected = [
        (scope, node, min(component))
        for scope, edges in graphs_by_scope.items()
        for component in brute_force.components(
            {node for edge in edges for node in edge}, edges
        )
        for node in component
    ]
    edges_df = spark.createDataFrame(
        [(scope, *edge) for scope, edges in graphs_by_scope.items() for edge in edges],
        ["s", "a", "b"],
    )
    assert_rows(
        components.connected_components(edges_df, "a", "b", scope="s"), expected
    )


def test_contracted_components_merge_across_arrow_batches(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(-40, 40), 80)),
        (500, 500),
        *[(100, leaf) for leaf in range(101, 120)] * 2,
    ]
    rng.shuffle(edges)
    expected_components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        labels_df = components.contracted_components(
            spark.createDataFrame(edges, ["a", "b"]), "a", "b"
        )
    assert_rows(
        labels_df,
        [
            (0, node, min(component))
            for component in expected_components
            for node in component
        ],
    )


WEIGHTED_EDGES = {
    (1, 2): 1.0,
    (2, 3): 1.5,
    (1, 3): 2.5,
    (3, 4): 1.0,
    (1, 4): 9.0,
    (4, 1): 2.0,
    (4, 5): 3.0,
    (6, 5): 1.0,
}


@pytest.fixture
def links(spark):
    return spark.createDataFrame(
        [(*edge, weight) for edge, weight in WEIGHTED_EDGES.items()],
        ["origin", "target", "weight"],
    ).coalesce(1)


def test_page_rank(links):
    scores = dict(
        collect_sorted_rows(
            graphs.page_rank(links, tolerance=1e-3).select("node", "score")
        )
    )
    assert scores == pytest.approx(brute_force.page_rank(WEIGHTED_EDGES), abs=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_shortest_routes(links):
    assert_rows(
        graphs.shortest_routes(links), brute_force.shortest_routes(WEIGHTED_EDGES)
    )


def test_long_routes_with_shortcuts_and_ties(spark):
    rng = random.Random(6)
    weights = {(node, node + 1): 1.0 for node in range(20)}
    weights |= {
        (a, b): float(abs(a - b) + rng.randint(0, 1))
        for a, b in (rng.sample(range(21), 2) for _ in range(6))
    }
    edges_df = spark.createDataFrame(
        [(*edge, cost) for edge, cost in weights.items()],
        ["origin", "target", "weight"],
    )
    assert_rows(graphs.shortest_routes(edges_df), brute_force.shortest_routes(weights))


def generate_positions(rng, count, spread):
    """Generate random positions near the antimeridian, the origin and both poles."""
    centres = [
        (180, 0, 1),
        (180, 70, 3),
        (0, 0, 1),
        (0, 90, 180 / spread),
        (0, -90, 180 / spread),
    ]
    points = []
    for x, y, longitude_scale in rng.choices(centres, k=count):
        longitude = (
            x + rng.uniform(-spread, spread) * longitude_scale + 180
        ) % 360 - 180
        points.append(
            {
                "longitude": longitude,
                "latitude": y - rng.uniform(0, spread) * (1 if y > 0 else -1),
            }
        )
    return points


def positions(spark, points):
    return spark.createDataFrame(
        [(i, i % 2, *point.values()) for i, point in enumerate(points)],
        "id INT, mark INT, longitude DOUBLE, latitude DOUBLE",
    )


@pytest.mark.parametrize(
    ("crowd", "cube_nm"), [(spatial.CROWD_ROWS, 1), (3, 1), (spatial.CROWD_ROWS, 0.3)]
)
def test_close_pairs(spark, monkeypatch, crowd, cube_nm):
    monkeypatch.setattr(spatial, "CROWD_ROWS", crowd)
    points = generate_positions(random.Random(4), 400, 0.03)
    distances = {
        (a, b): brute_force.distance_nm(points[a], points[b])
        for a, b in combinations(range(400), 2)
        if a % 2 == b % 2
    }
    pairs_df = spatial.close_pairs(
        positions(spark, points), ["mark"], "id", 0.25, cube_nm
    )
    result_df = pairs_df.select("a_id", "b_id", "distance_nm")
    assert_rows(
        result_df,
        [(*pair, distance) for pair, distance in distances.items() if distance <= 0.25],
    )


@pytest.mark.parametrize("widest", [float(spatial.WIDE_PORT_NM), 400.0, INF])
def test_nearest_port_matches_brute_force_worldwide(spark, widest):
    rng = random.Random(5)
    ports = [
        {"port_id": i, **point, "radius_nm": rng.choice([None, 50.0, widest])}
        for i, point in enumerate(generate_positions(rng, 60, 12))
    ]
    points = (
        generate_positions(rng, 300, 15)
        + generate_positions(rng, 300, 90)
        + [{"longitude": 180.0, "latitude": 90.0}]
    )
    expected = []
    for i, point in enumerate(points):
        distance, port_id = min(
            (brute_force.distance_nm(point, port), port["port_id"]) for port in ports
        )
        expected.append(
            (i, port_id, distance, distance <= (ports[port_id]["radius_nm"] or -1))
        )
    input_dfs = positions(spark, points), table(spark, "ports", ports)
    assert_rows(
        spatial.with_nearest_port(*input_dfs).select(
            "id", "port_id", "distance_nm", "in_port"
        ),
        expected,
    )
    assert_rows(
        spatial.with_port(*input_dfs).select("id", "port_id"),
        [(i, port if in_port else None) for i, port, _, in_port in expected],
    )


def test_port_lookup_returns_null_without_valid_ports(spark):
    input_dfs = positions(spark, [{"longitude": 1.0, "latitude": 1.0}]), table(
        spark, "ports", [{"port_id": 1}]
    )
    assert_rows(
        spatial.with_nearest_port(*input_dfs).select(
            "port_id", "distance_nm", "in_port"
        ),
        [(None, None, False)],
    )
    assert_rows(spatial.with_port(*input_dfs).select("port_id"), [(None,)])


def build_ring(vertices):
    return [{"longitude": float(x), "latitude": float(y)} for x, y in vertices]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_zone_index_matches_point_in_polygon_for_all_zone_sizes(
    spark, monkeypatch, broadcast_limit
):
    def contains_point(vertices, longitude, latitude):
        spanning_edges = [
            (a, b)
            for a, b in pairwise([*vertices, vertices[0]])
            if (a[1] > latitude) != (b[1] > latitude)
        ]
        return (
            sum(
                longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1
                for (x1, y1), (x2, y2) in spanning_edges
            )
            % 2
        )

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(6)
    extents = (1, 7, 9, 30, 90)
    rings = [
        [(rng.uniform(-r, r), rng.uniform(-r, r)) for _ in range(7)] for r in extents
    ]
    rings += [
        [(-8, -8), (8, -8), (8, 8), (-8, 8)],
        [(-180, -90), (180, -90), (180, 90), (-180, 90)],
    ]
    points = [
        (rng.uniform(-r, r), rng.uniform(-r, r)) for r in extents for _ in range(100)
    ]
    points += [(-180, -90), (180, 90), (0, 0), (-8, -8), (8, 8), (45, 0.25)]
    zones_df = table(
        spark,
        "sea_zones",
        [{"zone_id": i, "ring": build_ring(ring)} for i, ring in enumerate(rings)],
    )
    result_df = spatial.ZoneIndex(zones_df).with_zones(
        positions(spark, build_ring(points))
    )
    expected = [
        (i, zone)
        for i, point in enumerate(points)
        for zone, ring in enumerate(rings)
        if contains_point(ring, *point)
    ]
    assert {zone for _, zone in expected} == set(range(len(rings)))
    assert_rows(result_df.selectExpr("id", "explode(zones)"), expected)


@pytest.mark.parametrize("sides", [(), (1,), (80,), (1, 80)])
def test_zone_index_joins_only_non_empty_grids(spark, sides):
    squares = [
        {
            "zone_id": side,
            "ring": build_ring([(0, 0), (side, 0), (side, side), (0, side)]),
        }
        for side in sides
    ]
    result_df = spatial.ZoneIndex(table(spark, "sea_zones", squares)).with_zones(
        positions(spark, build_ring([(0.5, 0.5)]))
    )
    assert physical_plan(result_df).count("BroadcastHashJoin") == max(len(sides), 1)
    assert result_df.first().zones == list(sides)


def test_worldwide_zone_has_small_index(spark):
    worldwide_zone = {
        "zone_id": 1,
        "ring": build_ring([(-180, -90), (180, -90), (180, 90), (-180, 90)]),
    }
    assert (
        spatial.ZoneIndex(table(spark, "sea_zones", [worldwide_zone])).size_bytes
        < 2 << 20
    )
