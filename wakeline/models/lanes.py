"""Extract the shipping lanes from all tracks, as a network of waypoints and directed centre lines.

Waypoints are ports and locations where many vessels change course. Tracks are split into passages at the waypoints,
and passages between the same two waypoints form a lane if enough vessels use them. The approach follows Pallotta, Vespe
and Bryan, "Vessel Pattern Knowledge Discovery from AIS Data" (2013), with grid peaks in place of density clustering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.analytics.fixes import FIX_KEY
from wakeline.analytics.ports import by_day
from wakeline.analytics.simplify import simplify_segments
from wakeline.analytics.tracks import resample, with_segment_number
from wakeline.functions import geo, named, with_columns
from wakeline.functions.clock import DAY, HOUR, period_number, seconds_between
from wakeline.operators.joins import LookupTable
from wakeline.operators.sequences import SequenceSpec, find_runs, with_neighbours
from wakeline.operators.spatial import filter_valid_ports, with_port
from wakeline.sources.scratch import materialize

# Slower vessels are fishing, drifting or manoeuvring rather than following a lane.
TRANSIT_KNOTS = 5

# Minimum number of vessels for a waypoint or a lane. In dense traffic that many can turn anywhere by
# chance, so a waypoint also requires a minimum ratio of turning to passing vessels.
MIN_VESSELS = 3
MIN_TURNING_RATIO = 0.2

CORNER_TOLERANCE_DEGREES = 0.01
MIN_TURN_DEGREES = 20
CELLS_PER_DEGREE = 50
WAYPOINT_RADIUS_NM = 2.0

# Passages at least this many times as long as the straight-line distance are excluded from lanes as detours.
MAX_DETOUR = 1.5

# Resampling interval, short enough that even a fast ferry can't cross a waypoint between two samples.
STEP_SECONDS = 180

# Number of sections per lane. Lane width covers the middle 90% of the traffic.
SECTIONS = 8

_LANE_KEYS = ["from_waypoint", "to_waypoint"]
_FROM = geo.position("from_")
_TO = geo.position("to_")


def _find_turns(segments: DataFrame, ports: DataFrame) -> DataFrame:
    """Return simplified track vertices outside ports where the course changes by at least ``MIN_TURN_DEGREES``."""
    vertices = simplify_segments(segments, CORNER_TOLERANCE_DEGREES)
    neighbours = with_neighbours(
        vertices,
        SequenceSpec.in_time("mmsi", "segment_no"),
        geo.ROW_POSITION,
        previous=True,
    )
    inbound = geo.bearing(geo.position("prev_"), geo.ROW_POSITION)
    outbound = geo.bearing(geo.ROW_POSITION, geo.position("next_"))
    courses = with_columns(neighbours, inbound=inbound, outbound=outbound)
    turns = courses.filter(
        f"abs({geo.angle_between('inbound', 'outbound')}) >= {MIN_TURN_DEGREES}"
    )
    return with_port(turns.select("mmsi", *geo.ROW_POSITION), ports).filter(
        "port_id IS NULL"
    )


def _explode_to_neighbour_cells(cells: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to all cells within ``radius`` cells of its own; ``home`` flags the original cell."""
    offsets_expr = f"explode(sequence(-{radius}, {radius}))"
    exploded = cells.selectExpr("*", f"{offsets_expr} AS east").selectExpr(
        "*", f"{offsets_expr} AS north"
    )
    return with_columns(
        exploded,
        cell_x=f"pmod(cell_x + east, {360 * CELLS_PER_DEGREE})",
        cell_y="cell_y + north",
        home="east = 0 AND north = 0",
    )


def _filter_by_turning_ratio(cells: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep cells where the turning ``vessels`` make up at least ``MIN_TURNING_RATIO`` of those passing nearby."""
    visits = samples.select("mmsi", *named(**geo.grid_cell(CELLS_PER_DEGREE)))
    visits = with_columns(
        visits, cell_x=f"pmod(cell_x, {360 * CELLS_PER_DEGREE})"
    ).distinct()
    nearby = visits.join(
        _explode_to_neighbour_cells(cells.select("cell_x", "cell_y", "waypoint"), 1),
        ["cell_x", "cell_y"],
    )
    traffic = nearby.groupBy("waypoint").agg(*named(passing="count(DISTINCT mmsi)"))
    return cells.join(traffic, "waypoint").filter(
        f"vessels >= {MIN_TURNING_RATIO} * passing"
    )


def find_waypoints(
    segments: DataFrame, samples: DataFrame, ports: DataFrame, min_vessels: int
) -> DataFrame:
    """Return ``waypoint``, position and ``radius_nm`` for each port and each local peak in turning-vessel density."""
    axes = geo.unit_vector(geo.ROW_POSITION)
    turns = with_columns(
        _find_turns(segments, ports), **geo.grid_cell(CELLS_PER_DEGREE), **axes
    )
    means = {axis: f"avg({axis})" for axis in axes}
    by_vessel = (
        _explode_to_neighbour_cells(turns, 1)
        .groupBy("cell_x", "cell_y", "mmsi")
        .agg(*named(**means))
    )
    density = by_vessel.groupBy("cell_x", "cell_y").agg(
        *named(vessels="count(*)", **means)
    )
    candidates = with_columns(
        density.filter(f"vessels >= {min_vessels}"),
        waypoint="concat_ws(':', 'turn', cell_x, cell_y)",
    )
    candidates = _filter_by_turning_ratio(materialize(candidates, "turns"), samples)
    neighbourhood_max = (
        _explode_to_neighbour_cells(candidates, 2)
        .groupBy("cell_x", "cell_y")
        .agg(*named(best="max(struct(vessels, waypoint, home, x, y, z))"))
    )
    peaks = neighbourhood_max.select("best.*").filter("home")
    centroid = named(
        longitude="degrees(atan2(y, x))", latitude="degrees(atan2(z, hypot(x, y)))"
    )
    port_waypoints = filter_valid_ports(ports).select(
        *named(waypoint="concat('port:', port_id)"), *geo.ROW_POSITION, "radius_nm"
    )
    return port_waypoints.union(
        peaks.select("waypoint", *centroid, *named(radius_nm=f"{WAYPOINT_RADIUS_NM}D"))
    )


def _find_passages(samples: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Split tracks into passages, each from the time midpoint of one waypoint visit to that of the next."""
    at_waypoints = with_port(
        samples, waypoints.withColumnRenamed("waypoint", "port_id")
    )
    segment_spec = SequenceSpec.in_time("mmsi", "segment_no", order="mark_time")
    visits = find_runs(
        at_waypoints, segment_spec, same=["port_id"], keep="port_id IS NOT NULL"
    )
    visits = with_columns(
        visits,
        mark_time="timestamp_seconds((unix_seconds(first_mark_time) + unix_seconds(last_mark_time)) DIV 2)",
    )
    passages = with_neighbours(
        visits, segment_spec, ["port_id"], keep="next_port_id != port_id"
    ).select(
        *segment_spec.keys,
        *named(
            from_waypoint="port_id",
            to_waypoint="next_port_id",
            since="mark_time",
            until="next_mark_time",
        ),
    )
    for key, position in zip(_LANE_KEYS, (_FROM, _TO)):
        passages = LookupTable.counted(
            waypoints.select("waypoint", *geo.ROW_POSITION).toDF(key, *position), [key]
        ).join(passages)
    return passages


def _join_passages(samples: DataFrame, passages: DataFrame) -> DataFrame:
    """Range-join samples to the passages that contain them, binning by day regardless of passage duration."""
    binned = with_columns(samples, block=period_number("mark_time", DAY))
    joined = binned.join(
        by_day(passages, "since", "until"), ["mmsi", "segment_no", "block"]
    )
    return joined.filter("mark_time >= since AND mark_time <= until")


def _filter_direct_passages(samples: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep passages with a detour ratio below ``MAX_DETOUR`` and add their straight-line distance as ``chord_nm``."""
    keys = ["mmsi", "segment_no", "since", "until"]
    passages = materialize(
        with_columns(passages, chord_nm=geo.distance_nm(_FROM, _TO)), "passages"
    )
    speeds = (
        _join_passages(samples, passages.select(keys))
        .groupBy(keys)
        .agg(*named(knots="avg(sog)"))
    )
    sailed_nm = f"knots * {seconds_between('since', 'until')} / {HOUR}"
    return passages.join(speeds, keys).filter(f"{sailed_nm} < {MAX_DETOUR} * chord_nm")


def _project_onto_lanes(samples: DataFrame, passages: DataFrame) -> DataFrame:
    """Project each direct passage's samples onto its chord, adding ``section`` and cross-track ``starboard_nm``."""
    polar = with_columns(
        _join_passages(samples, _filter_direct_passages(samples, passages)),
        out_nm=geo.distance_nm(_FROM, geo.ROW_POSITION),
        swerve=f"radians({geo.bearing(_FROM, geo.ROW_POSITION)} - {geo.bearing(_FROM, _TO)})",
    )
    offsets = named(
        section=f"greatest(0, least(floor(try_divide({SECTIONS} * out_nm * cos(swerve), chord_nm)), {SECTIONS - 1}))",
        starboard_nm="out_nm * sin(swerve)",
    )
    return polar.select(
        "mmsi", "since", "sog", *_LANE_KEYS, *_FROM, *_TO, "chord_nm", *offsets
    )


def _centre_lines(samples: DataFrame) -> DataFrame:
    """Build each lane's centre line from the median cross-track offset per section, with its mean width and speed."""
    offset_percentiles = "percentile_approx(starboard_nm, array(0.05, 0.5, 0.95), 1000)"
    sections = samples.groupBy(*_LANE_KEYS, *_FROM, *_TO, "chord_nm", "section").agg(
        *named(across=offset_percentiles, sog="avg(sog)", marks="count(*)")
    )
    along_track_nm = f"((section + 0.5) / {SECTIONS} * chord_nm)"
    polar = with_columns(
        sections,
        course=f"{geo.bearing(_FROM, _TO)} + degrees(atan2(across[1], {along_track_nm}))",
        run_nm=f"hypot(across[1], {along_track_nm})",
    )

    def to_struct(position: geo.Position) -> str:
        return f"struct({position[0]} AS longitude, {position[1]} AS latitude)"

    midpoints = "sort_array(collect_list(struct(section, middle))).middle"
    return (
        with_columns(
            polar, middle=to_struct(geo.destination(_FROM, "course", "run_nm"))
        )
        .groupBy(*_LANE_KEYS, *_FROM, *_TO)
        .agg(
            *named(
                centre_line=f"concat(array({to_struct(_FROM)}), {midpoints}, array({to_struct(_TO)}))",
                width_nm="sum((across[2] - across[0]) * marks) / sum(marks)",
                mean_sog="sum(sog * marks) / sum(marks)",
            )
        )
    )


def lane_network(
    fixes: DataFrame, ports: DataFrame, min_vessels: int = MIN_VESSELS
) -> DataFrame:
    """Return one row per directed lane with its waypoints, their positions, centre line, length, width and traffic."""
    in_transit = fixes.filter(f"sog >= {TRANSIT_KNOTS}").select(
        *FIX_KEY, *geo.ROW_POSITION, "sog"
    )
    segments = materialize(with_segment_number(in_transit), "segments")
    samples = materialize(
        resample(segments, STEP_SECONDS, carry=["segment_no", "sog"]).drop("fix_time"),
        "marks",
    )
    waypoints = materialize(
        find_waypoints(segments, samples, ports, min_vessels), "waypoints"
    )
    projected = materialize(
        _project_onto_lanes(samples, _find_passages(samples, waypoints)), "lanes"
    )

    passages = projected.select(*_LANE_KEYS, "mmsi", "since").distinct()
    traffic = passages.groupBy(*_LANE_KEYS).agg(
        *named(passages="count(*)", vessels="count(DISTINCT mmsi)")
    )
    lanes = _centre_lines(projected).join(
        traffic.filter(f"vessels >= {min_vessels}"), _LANE_KEYS
    )
    edge_length = geo.distance_nm(
        geo.position("centre_line[i]."), geo.position("corner.")
    )
    edge_lengths = f"transform(slice(centre_line, 2, {SECTIONS + 1}), (corner, i) -> {edge_length})"
    length = named(
        length_nm=f"aggregate({edge_lengths}, 0D, (total, piece) -> total + piece)"
    )
    return lanes.select(
        *_LANE_KEYS,
        *_FROM,
        *_TO,
        "centre_line",
        *length,
        "width_nm",
        "passages",
        "vessels",
        "mean_sog",
    )
