"""DuckDB SQL for the queries in :mod:`wakeline.plans.traffic`."""

from wakeline.plans.inputs_sql import TYPED_REPORTS, WITH_FIXES, distance, parse_integer

GROUPED_FIXES = f"""
SELECT *, CASE WHEN code IS NULL THEN 'unknown' WHEN code = 30 THEN 'fishing' WHEN code IN (31, 32, 52) THEN 'tug'
               WHEN code IN (36, 37) THEN 'pleasure' WHEN code BETWEEN 60 AND 69 THEN 'passenger'
               WHEN code BETWEEN 70 AND 79 THEN 'cargo' WHEN code BETWEEN 80 AND 89 THEN 'tanker'
               ELSE 'other' END AS vessel_group
FROM (SELECT *, {parse_integer("vessel_type")} AS code FROM fixes)
"""


def build_point_in_polygon_sql(positions_table: str) -> str:
    """Build SQL joining each row of ``positions_table`` to the zones containing it, using even-odd ray casting."""
    return f"""
    SELECT p.*, zone_id, zone_kind, speed_limit
    FROM {positions_table} p
    JOIN (SELECT *, unnest(ring) AS a, unnest(list_append(ring[2:], ring[1])) AS b FROM sea_zones
          WHERE len(ring) >= 3
            AND len(list_filter(ring, lambda c: isfinite(c.longitude) AND isfinite(c.latitude))) = len(ring))
      ON p.latitude >= least(a.latitude, b.latitude) AND p.latitude < greatest(a.latitude, b.latitude)
     AND p.longitude < (b.longitude - a.longitude) * (p.latitude - a.latitude) / (b.latitude - a.latitude) + a.longitude
    GROUP BY ALL HAVING count(*) % 2 = 1
    """


TRAFFIC_DENSITY_GRID = f"""{WITH_FIXES}
SELECT floor(longitude * 10)::INT AS cell_x, floor(latitude * 10)::INT AS cell_y, count(*) AS fixes,
       count(DISTINCT mmsi) AS vessels, avg(sog) AS mean_sog, sum(if(continuous, seconds, 0)) / 3600 AS vessel_hours
FROM legs GROUP BY cell_x, cell_y
"""

FLEET_TRAFFIC_ROLLUP = f"""{WITH_FIXES}
SELECT coalesce(date, 'all') AS day, coalesce(fleet, 'all') AS vessel_group, count(*) AS fixes,
       count(DISTINCT mmsi) AS vessels, avg(sog) AS mean_sog
FROM (SELECT mmsi, sog, strftime(base_date_time, '%Y-%m-%d') AS date, vessel_group AS fleet FROM ({GROUPED_FIXES}))
GROUP BY CUBE (date, fleet) HAVING count(*) > 0
"""

APPROX_HEAVY_REPORTERS = f"""
SELECT mmsi, count(*) AS reports, sum(count(*)) OVER ()::BIGINT AS total_reports
FROM ({TYPED_REPORTS}) WHERE mmsi IS NOT NULL GROUP BY mmsi QUALIFY reports * 200 >= total_reports
"""

ZONE_VISITS = f"""{WITH_FIXES}, numbered AS (SELECT mmsi, base_date_time, second, fix_no, longitude, latitude FROM legs)
SELECT zone_id, zone_kind, mmsi, min(base_date_time) AS first_time, max(base_date_time) AS last_time,
       max(second) - min(second) AS seconds, count(*) AS fixes
FROM (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY zone_id, mmsi ORDER BY second) AS run
    FROM (SELECT *, fix_no - lag(fix_no) OVER stay = 1 AND second - lag(second) OVER stay <= 1800 AS continues
          FROM ({build_point_in_polygon_sql("numbered")}) WINDOW stay AS (PARTITION BY zone_id, mmsi ORDER BY second)))
GROUP BY zone_id, zone_kind, mmsi, run
"""

ZONE_SPEEDING = f"""{WITH_FIXES}, speeds AS (
    SELECT mmsi, base_date_time, longitude, latitude, sog FROM fixes WHERE sog IS NOT NULL
)
SELECT zone_id, mmsi, count(*) AS fixes, count(*) FILTER (sog > speed_limit) AS speeding_fixes,
       speeding_fixes / count(*) AS speeding_share, max(sog) AS max_sog,
       first(base_date_time ORDER BY sog DESC, base_date_time) AS max_time
FROM ({build_point_in_polygon_sql("speeds")}) WHERE isfinite(speed_limit) GROUP BY zone_id, mmsi
"""

VESSEL_ENCOUNTERS = f"""{WITH_FIXES}, at_sea AS (
    SELECT marks.* FROM marks JOIN nearest ON marks.mmsi = nearest.mmsi AND fix_time = base_date_time WHERE NOT in_port
), together AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.mark_time, {distance("a.", "b.")} AS apart
    FROM at_sea a JOIN at_sea b ON a.mark_time = b.mark_time AND a.mmsi < b.mmsi WHERE apart <= 0.25
)
SELECT mmsi_a, mmsi_b, min(mark_time) AS start_time, max(mark_time) AS end_time, count(*) AS marks,
       avg(apart) AS mean_distance_nm
FROM (SELECT *, epoch(mark_time) - 600 * row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY mark_time) AS run
      FROM together)
GROUP BY mmsi_a, mmsi_b, run HAVING count(*) >= 4
"""

COLLISION_RISK = f"""{WITH_FIXES}, moving AS (FROM marks WHERE sog >= 3 AND cog IS NOT NULL), pairs AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.mark_time, 60 * (b.latitude - a.latitude) AS y,
           60 * ((b.longitude - a.longitude + 540) % 360 - 180) * cos(radians((a.latitude + b.latitude) / 2)) AS x,
           b.sog * sin(radians(b.cog)) - a.sog * sin(radians(a.cog)) AS u,
           b.sog * cos(radians(b.cog)) - a.sog * cos(radians(a.cog)) AS v, -(x * u + y * v) / (u * u + v * v) AS t
    FROM moving a JOIN moving b ON a.mark_time = b.mark_time AND a.mmsi < b.mmsi
)
SELECT mmsi_a, mmsi_b, mark_time, sqrt(x * x + y * y) AS range_nm, 60 * t AS minutes_to_closest,
       sqrt(pow(x + u * t, 2) + pow(y + v * t, 2)) AS closest_nm
FROM pairs
WHERE range_nm <= 1 AND sqrt(u * u + v * v) > 1.05 AND t > 0 AND minutes_to_closest <= 20 AND closest_nm < 0.25
"""
