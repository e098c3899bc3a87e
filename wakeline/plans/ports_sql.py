"""DuckDB SQL for the queries in :mod:`wakeline.plans.ports`."""

from wakeline.plans.inputs_sql import WITH_FIXES

WITH_VOYAGES = f"""{WITH_FIXES}, calls AS (
    SELECT mmsi, port AS port_id, min(base_date_time) AS arrival, max(base_date_time) AS departure,
           date_diff('second', arrival, departure) AS seconds, count(*) AS fixes,
           departure = max(last_time) AS still_in_port
    FROM (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY base_date_time)
                    - row_number() OVER (PARTITION BY mmsi, port ORDER BY base_date_time) AS run,
                 max(base_date_time) OVER (PARTITION BY mmsi) AS last_time
          FROM (SELECT *, if(in_port, port_id, NULL) AS port FROM nearest))
    WHERE in_port GROUP BY mmsi, port, run HAVING seconds >= 1800
), voyages AS (
    SELECT v.mmsi, from_port, to_port, departure, arrival, date_diff('second', departure, arrival) AS seconds,
           sum(if(continuous, distance_nm, 0)) AS distance_nm, bool_and(continuous) AS unbroken
    FROM (SELECT mmsi, port_id AS from_port, lead(port_id) OVER visits AS to_port, departure,
                 lead(calls.arrival) OVER visits AS arrival
          FROM calls WINDOW visits AS (PARTITION BY mmsi ORDER BY departure)) v
    JOIN legs ON legs.mmsi = v.mmsi AND base_date_time >= departure AND next_time <= arrival
    WHERE from_port != to_port GROUP BY ALL
)"""

NEAREST_PORT = f"{WITH_FIXES} SELECT * FROM nearest"

PORT_CALLS = f"{WITH_VOYAGES} SELECT * FROM calls"

PORT_VOYAGES = f"{WITH_VOYAGES} SELECT * FROM voyages"

PORT_FLOWS = f"""{WITH_VOYAGES}
SELECT *, voyages / sum(voyages) OVER (PARTITION BY from_port) AS share,
       row_number() OVER (PARTITION BY from_port ORDER BY voyages DESC, to_port)::INT AS destination_rank
FROM (SELECT from_port, to_port, count(*) AS voyages, count(DISTINCT mmsi) AS vessels, median(seconds) AS median_seconds
      FROM voyages GROUP BY ALL)
"""

PORT_OCCUPANCY = f"""{WITH_VOYAGES}, stays AS (
    SELECT *, greatest(arrival, midnight) AS since, least(departure, midnight + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest(generate_series(arrival::DATE::TIMESTAMP, departure, INTERVAL 1 DAY)) AS midnight FROM calls)
)
SELECT port_id, midnight::DATE AS day, count(*) FILTER (arrival >= midnight) AS arrivals,
       count(*) FILTER (departure::DATE = midnight::DATE AND NOT still_in_port) AS departures,
       max((SELECT count(*) FROM calls c WHERE c.port_id = s.port_id AND s.since BETWEEN c.arrival AND c.departure))
           AS peak_vessels,
       sum(date_diff('second', since, until)) / 3600 AS vessel_hours
FROM stays s GROUP BY port_id, midnight
"""
