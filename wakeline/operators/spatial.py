"""Exact spatial joins implemented as equi-joins on grid cells: proximity, nearest port and point-in-polygon.

Positions are rows with an in-range ``longitude`` and ``latitude``. Ports and zones are indexed once; joining
positions to an index then needs no shuffle, unless the index is too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions import evaluate_once, geo, named, with_columns
from wakeline.functions.text import is_finite
from wakeline.operators.joins import LookupTable
from wakeline.sources.scratch import materialize

_CELL = ["_column", "_row"]
_CUBE = ["_cube_x", "_cube_y", "_cube_z"]

# Pad the search radius by about a metre so that floating-point error cannot exclude a neighbour.
_SLACK_NM = 0.0005

# A cube with more rows than this is treated as skewed and salted into buckets of about this size.
CROWD_ROWS = 1_000

_PORT = "struct(port_id, longitude, latitude, nanvl(radius_nm, NULL) AS radius_nm)"
_PORT_BYTES = 56

# Above this port radius, the cubes would be so large that each would contain too many candidate ports.
WIDE_PORT_NM = 100

# The nearest-port index uses quarter-degree cells. It is built coarse to fine, from tiles of this many cells per side.
_PORT_CELLS_PER_DEGREE = 4
_REFINEMENT = (120, 8, 1)

# Zone cells are wide and short, because a position is tested against all edges that cross its cell's latitude range.
# Small zones use a fine grid and large zones a coarse one, which limits each edge to a few thousand cells.
_ZONE_CELL = ["_coarse", *_CELL]
_ZONE_CELL_WIDTH = "IF(_coarse, 45D, 2D)"
_ZONE_CELL_HEIGHT = "IF(_coarse, 1D / 4, 1D / 32)"
LARGE_ZONE_DEGREES = 16


def _with_grid_cube(rows: DataFrame, side: float) -> DataFrame:
    """Add the coordinates of each position's cube in a 3D grid over the unit sphere."""
    axes = geo.unit_vector(geo.ROW_POSITION).values()
    return with_columns(
        rows,
        **{
            key: f"CAST(floor({axis} / {side}D) AS INT)"
            for key, axis in zip(_CUBE, axes)
        },
    )


def _explode_to_nearby_cubes(
    rows: DataFrame, side: float, reach: float | str
) -> DataFrame:
    """Replicate each row to every cube within ``reach``: at most eight if ``side`` is at least twice ``reach``."""
    rows = with_columns(
        rows,
        **{
            f"{key}_at": axis
            for key, axis in zip(_CUBE, geo.unit_vector(geo.ROW_POSITION).values())
        },
    )
    for key in _CUBE:
        low, high = (
            f"CAST(floor(({key}_at {sign} double({reach})) / {side}D) AS INT)"
            for sign in "-+"
        )
        rows = rows.selectExpr("*", f"explode(sequence({low}, {high})) AS {key}")
    return rows.drop(*(f"{key}_at" for key in _CUBE))


def close_pairs(
    positions: DataFrame,
    same: Sequence[str],
    id_column: str,
    within_nm: float | str,
    cube_nm: float,
) -> DataFrame:
    """Return row pairs that match on the ``same`` columns and are at most ``within_nm`` apart, with ``distance_nm``.

    Other columns are prefixed ``a_`` for the row with the lower ``id_column`` and ``b_`` for the other; ``within_nm``
    may be an expression over the former row. Only rows in neighbouring cubes of side ``cube_nm`` are compared:
    smaller cubes mean fewer comparisons but more row replication. Skewed cubes are salted, and neighbouring rows
    are replicated to every salt bucket, to spread the comparisons across tasks.
    """
    positions = with_columns(
        materialize(positions, "positions"), _limit=f"double({within_nm})"
    )
    side = geo.chord_length(cube_nm)
    reach = f"(_limit + {_SLACK_NM}D) * {geo.chord_length(1)}D"
    join_keys = [*same, *_CUBE]
    left = _explode_to_nearby_cubes(positions, side, reach)
    right = _with_grid_cube(positions, side)

    salt_counts = right.groupBy(*join_keys).agg(
        *named(_shares=f"ceil(count(*) / {CROWD_ROWS})")
    )
    skewed_cubes = LookupTable.measured(salt_counts.filter("_shares > 1"), join_keys)
    if skewed_cubes.size_bytes:
        left = with_columns(
            skewed_cubes.join(left),
            _share="explode(sequence(0, coalesce(_shares, 1) - 1))",
        )
        right = with_columns(
            skewed_cubes.join(right),
            _share=f"pmod(xxhash64({id_column}), coalesce(_shares, 1))",
        )
        join_keys = [*join_keys, "_share"]

    def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(
            *join_keys,
            *named(
                **{
                    prefix + name: name
                    for name in positions.columns
                    if name not in same
                }
            ),
        )

    candidates = prefix_columns(left, "a_").join(prefix_columns(right, "b_"), join_keys)
    pairs = candidates.filter(f"a_{id_column} < b_{id_column}").drop(*_CUBE, "_share")
    distance = geo.distance_nm(geo.position("a_"), geo.position("b_"))
    return (
        with_columns(pairs, distance_nm=distance)
        .filter("distance_nm <= a__limit")
        .drop("a__limit", "b__limit")
    )


def filter_valid_ports(ports: DataFrame) -> DataFrame:
    """Keep the ports whose centre has a valid longitude and latitude."""
    return ports.filter("abs(longitude) <= 180 AND abs(latitude) <= 90")


def _with_nearest_candidate(positions: DataFrame) -> DataFrame:
    """Replace ``_ports`` with ``_nearest``: the nearest port's distance, id and radius. Ties go to the lowest id."""
    distance = geo.distance_nm(geo.ROW_POSITION, geo.position("port."))
    candidates = f"transform(_ports, port -> struct({distance} AS distance_nm, port.port_id, port.radius_nm))"
    return with_columns(positions, _nearest=f"array_min({candidates})").drop("_ports")


def with_port(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Add ``port_id``: the nearest port if the position lies within that port's radius, else null.

    The search is limited to the largest port radius, since a more distant port can neither contain the position nor
    be nearer than one that does. Open-sea positions therefore have no candidates. If a radius exceeds
    ``WIDE_PORT_NM``, this prunes too few ports, so the :func:`with_nearest_port` index is used for the same result.
    """
    ports = filter_valid_ports(ports)
    port_count, max_radius_nm = ports.selectExpr(
        "count(*)", "greatest(max(nanvl(radius_nm, NULL)), 0)"
    ).first()
    if max_radius_nm > WIDE_PORT_NM:
        enriched = _with_nearest_anywhere(materialize(positions, "positions"), ports)
    else:
        reach = geo.chord_length(max_radius_nm + _SLACK_NM)
        cubes = (
            _explode_to_nearby_cubes(ports, 2 * reach, reach)
            .groupBy(*_CUBE)
            .agg(*named(_ports=f"collect_list({_PORT})"))
        )
        index = LookupTable(cubes, _CUBE, size_bytes=8 * port_count * 2 * _PORT_BYTES)
        enriched = _with_nearest_candidate(
            index.join(_with_grid_cube(positions, 2 * reach))
        )
    port_id = (
        "CASE WHEN _nearest.distance_nm <= _nearest.radius_nm THEN _nearest.port_id END"
    )
    return enriched.select(*positions.columns, *named(port_id=port_id))


def _nearest_port_index(ports: DataFrame, occupied_cells: DataFrame) -> LookupTable:
    """Build a lookup from each occupied cell to the ports that could be nearest to some point in it.

    The globe is repeatedly subdivided into tiles that inherit their parent's candidates. A port is pruned from a tile
    that lies entirely beyond the great-circle bisector between that port and the port nearest to the tile's centre.
    """
    tiles = filter_valid_ports(ports).select(
        *named(port=_PORT, **geo.unit_vector(geo.ROW_POSITION), _column="0", _row="0")
    )
    columns, parent_sides = tiles.columns, (
        360 * _PORT_CELLS_PER_DEGREE,
        180 * _PORT_CELLS_PER_DEGREE,
    )
    for side in _REFINEMENT:
        for key, splits in zip(
            _CELL, (parent_side // side for parent_side in parent_sides)
        ):
            tiles = with_columns(
                tiles,
                **{
                    key: f"explode(sequence({key} * {splits}, ({key} + 1) * {splits} - 1))"
                },
            )
        occupied_tiles = occupied_cells.select(
            *named(**{key: f"int({key} DIV {side})" for key in _CELL})
        ).distinct()
        degrees, parent_sides = side / _PORT_CELLS_PER_DEGREE, (side, side)
        centre = geo.unit_vector(
            (f"(_column + 0.5D) * {degrees}D - 180", f"(_row + 0.5D) * {degrees}D - 90")
        )
        dot_product = " + ".join(f"{axis} * {value}" for axis, value in centre.items())
        scored = with_columns(
            with_columns(
                tiles.join(occupied_tiles, _CELL, "left_semi"), closeness=dot_product
            ),
            best="max(struct(closeness, x, y, z)) OVER (PARTITION BY _column, _row)",
        )
        chord_to_best = (
            "sqrt(pow(best.x - x, 2) + pow(best.y - y, 2) + pow(best.z - z, 2))"
        )
        tile_radius = math.sin(math.radians(degrees / math.sqrt(2)))
        tiles = scored.filter(
            f"best.closeness - closeness <= {chord_to_best} * {tile_radius}D + 1e-12"
        ).select(*columns)
    index = tiles.groupBy(*_CELL).agg(*named(_ports="collect_list(port)"))
    return LookupTable.measured(
        index, _CELL, extra_bytes=f"{_PORT_BYTES} * size(_ports)"
    )


def _with_nearest_anywhere(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Add ``_nearest`` with no distance limit, indexing only the cells that contain positions."""
    scale = _PORT_CELLS_PER_DEGREE
    gridded = with_columns(
        positions,
        _column=f"least(int((longitude + 180) * {scale}), {360 * scale - 1})",
        _row=f"least(int((latitude + 90) * {scale}), {180 * scale - 1})",
    )
    index = _nearest_port_index(
        ports, materialize(gridded.select(*_CELL).distinct(), "cells")
    )
    return _with_nearest_candidate(index.join(gridded))


def with_nearest_port(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the nearest port at any distance: ``port_id``, ``distance_nm`` and ``in_port`` (true within its radius).

    The positions are scanned twice, first to find the occupied cells, so they should be materialized.
    """
    enriched = _with_nearest_anywhere(positions, ports)
    in_port = named(in_port="(_nearest.distance_nm <= _nearest.radius_nm) IS TRUE")
    return enriched.select(
        *positions.columns, "_nearest.port_id", "_nearest.distance_nm", *in_port
    )


def _zone_column(longitude: str) -> str:
    return f"CAST(floor(greatest(least({longitude}, 180), -180) / {_ZONE_CELL_WIDTH}) AS INT)"


def _zone_row(latitude: str) -> str:
    return f"CAST(floor(greatest(least({latitude}, 90), -90) / {_ZONE_CELL_HEIGHT}) AS INT)"


class ZoneIndex:
    """Grid index for point-in-polygon lookups, using ray casting (even-odd rule) on the longitude-latitude plane.

    Each cell stores only the edges that an eastward ray from inside it can cross, so a position is tested against only
    a few of a ring's hundreds of edges. ``label`` is the SQL expression that identifies a zone in the output. Rings
    that are null, have fewer than three vertices, or have a non-finite vertex are ignored.
    """

    def __init__(self, zones: DataFrame, label: str = "zone_id") -> None:
        is_valid_vertex = f"({is_finite('corner.longitude')} AND {is_finite('corner.latitude')}) IS TRUE"
        next_vertex = "ring[(i + 1) % size(ring)]"
        edge = f"""named_struct('x1', corner.longitude, 'y1', corner.latitude,
                                'x2', {next_vertex}.longitude, 'y2', {next_vertex}.latitude)"""
        grid_rows = f"sequence({_zone_row('least(edge.y1, edge.y2)')}, {_zone_row('greatest(edge.y1, edge.y2)')})"
        east = "greatest(edge.x1, edge.x2)"
        grid_columns = f"sequence({_zone_column('west')}, {_zone_column(east)})"
        extents = ", ".join(
            f"array_max(ring.{axis}) - array_min(ring.{axis})"
            for axis in geo.ROW_POSITION
        )
        is_large = f"greatest({extents}) > {LARGE_ZONE_DEGREES}"
        cells = (
            zones.filter(
                f"size(ring) >= 3 AND forall(ring, corner -> {is_valid_vertex})"
            )
            .select(
                "zone_id",
                "ring",
                *named(label=label, west="array_min(ring.longitude)", _coarse=is_large),
            )
            .selectExpr(
                "* EXCEPT (ring)",
                f"explode(transform(ring, (corner, i) -> {edge})) AS edge",
            )
            .filter("edge.y1 != edge.y2")
            .selectExpr("*", f"explode({grid_rows}) AS _row")
            .selectExpr("*", f"explode({grid_columns}) AS _column")
            .repartition(*_ZONE_CELL)
            .groupBy(*_ZONE_CELL, "zone_id")
            .agg(
                *named(
                    label="first(label)",
                    west="min(west)",
                    east=f"max({east})",
                    edges="collect_list(edge)",
                )
            )
            .groupBy(*_ZONE_CELL)
            .agg(*named(_zones="collect_list(struct(label, west, east, edges))"))
        )
        zone_bytes = "64 + octet_length(string(zone.label)) + 48 * size(zone.edges)"
        self._cells = LookupTable.measured(
            cells,
            _ZONE_CELL,
            f"aggregate(_zones, 0L, (sum, zone) -> sum + {zone_bytes})",
        )
        self._used_grids = sorted(
            is_coarse
            for (is_coarse,) in self._cells.table.select("_coarse").distinct().collect()
        )

    @property
    def size_bytes(self) -> int:
        """Estimated in-memory size of the index, in bytes."""
        return self._cells.size_bytes

    def with_zones(self, positions: DataFrame) -> DataFrame:
        """Add ``zones``: the labels of all zones that contain the position, or an empty array if there are none."""
        ray_crosses_edge = """(edge.y1 > latitude) != (edge.y2 > latitude)
                     AND longitude < (edge.x2 - edge.x1) * (latitude - edge.y1) / (edge.y2 - edge.y1) + edge.x1"""
        matching_zones = f"""filter(_zones, zone -> longitude >= zone.west AND longitude <= zone.east
                                             AND size(filter(zone.edges, edge -> {ray_crosses_edge})) % 2 = 1)"""
        cell_exprs = {
            "_column": _zone_column("longitude"),
            "_row": _zone_row("latitude"),
        }
        grids = {
            "_large" if is_coarse else "_small": is_coarse
            for is_coarse in self._used_grids or [False]
        }
        enriched = positions
        for labels_column, is_coarse in grids.items():
            gridded = with_columns(
                with_columns(enriched, _coarse=str(is_coarse)), **cell_exprs
            )
            enriched = evaluate_once(
                self._cells.join(gridded),
                **{labels_column: f"coalesce({matching_zones}.label, array())"},
            )
            enriched = enriched.drop("_zones")
        return enriched.select(
            *positions.columns, *named(zones=f"concat({', '.join(grids)})")
        )
