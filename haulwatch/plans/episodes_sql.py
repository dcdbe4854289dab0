"""DuckDB SQL equivalents of the plans in :mod:`haulwatch.plans.episodes`."""

from haulwatch.plans.common_sql import km, minutes, steps, with_cells, with_run_numbers
from haulwatch.plans.detection_sql import (
    DECISIONS,
    ENRICH_PINGS,
    DWELL_P90,
    IS_UNKNOWN_DWELL,
    scored,
)
from haulwatch.plans.evaluation_sql import MERGE_ALERT_REVIEWS
from haulwatch.plans.movement_sql import CLEAN_TRACKS, with_zone_ids
from haulwatch.plans.zones_sql import PLACES

_TRACKS_WITH_ZONES = with_zone_ids(CLEAN_TRACKS)
_RUN_MINUTES = minutes("min(ts)", "max(ts)")
_IS_UNKNOWN_STOP = "coalesce(authorized_id IS NULL AND speed_kmh < 5, false)"
_OFF_HOURS_DRIVING_PINGS = f"SELECT * FROM ({_TRACKS_WITH_ZONES}) WHERE hour(ts) NOT BETWEEN 7 AND 18 AND speed_kmh >= 5"

RESTRICTED_INCIDENTS = f"""
SELECT truck_id, min(ts) AS entered_at, max(ts) AS left_at, zone_id, zone_name,
       {_RUN_MINUTES} AS minutes, count(*) AS n_pings,
       'Entered ' || zone_name || ' at ' || strftime(entered_at, '%Y-%m-%d %H:%M')
           || ' for ' || round(minutes)::BIGINT || ' min' AS message
FROM ({with_run_numbers(_TRACKS_WITH_ZONES, "restricted_id", 15)}) JOIN zones ON zone_id = restricted_id
GROUP BY truck_id, run_no, zone_id, zone_name"""

OFF_HOURS_TRIPS = f"""
SELECT truck_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_pings,
       sum({km("lat", "lon", "latitude", "longitude")}) FILTER (lat IS NOT NULL) AS km,
       arg_min(zone, ts) AS start_zone, arg_max(zone, ts) AS end_zone
FROM (SELECT *, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
      FROM ({with_run_numbers(_OFF_HOURS_DRIVING_PINGS, "truck_id", 30)})
      WINDOW w AS (PARTITION BY truck_id, run_no ORDER BY ts))
GROUP BY truck_id, run_no HAVING count(*) > 5"""

UNKNOWN_STOPS = f"""
SELECT truck_id, min(ts) AS started_at, max(ts) AS ended_at, {_RUN_MINUTES} AS minutes,
       count(*) AS n_pings, avg(latitude) AS lat, avg(longitude) AS lon
FROM ({with_run_numbers(_TRACKS_WITH_ZONES, _IS_UNKNOWN_STOP, 15)}) WHERE {_IS_UNKNOWN_STOP}
GROUP BY truck_id, run_no HAVING minutes >= 10"""

NEAREST_ZONE_TO_STOPS = f"""
SELECT truck_id, started_at, minutes, zone_id, zone_name,
       if(zone_id IS NULL, NULL, {km("s.lat", "s.lon", "z.lat", "z.lon")}) AS distance_km
FROM ({UNKNOWN_STOPS}) s LEFT JOIN (FROM ({PLACES}) WHERE NOT restricted) z ON true
QUALIFY row_number() OVER (PARTITION BY truck_id, started_at ORDER BY distance_km, zone_id) = 1"""

_CLUSTERED_STOPS = f"""
WITH RECURSIVE stops AS MATERIALIZED ({with_cells(UNKNOWN_STOPS, "lat", "lon")}),
links AS MATERIALIZED (
    SELECT DISTINCT a.cell AS near, b.cell AS far FROM stops a, stops b
    WHERE {steps("a.q - b.q", "a.r - b.r")} = 1),
reach AS (
    SELECT cell, cell AS other FROM stops
    UNION SELECT cell, far FROM reach JOIN links ON other = near)
FROM stops JOIN (SELECT cell, min(other) AS cluster_id FROM reach GROUP BY cell) USING (cell)"""

UNKNOWN_SITE_CLUSTERS = f"""
SELECT cluster_id, count(DISTINCT cell) AS n_cells, count(*) AS n_stops,
       count(DISTINCT truck_id) AS n_trucks, count(DISTINCT started_at::DATE) AS n_dates,
       sum(minutes) AS total_minutes, avg(lat) AS lat, avg(lon) AS lon
FROM ({_CLUSTERED_STOPS}) GROUP BY cluster_id HAVING count(*) >= 2"""

REVIEW_ZONE_PROPOSALS = f"""
WITH alerts AS MATERIALIZED (SELECT truck_id, date, review_status FROM ({MERGE_ALERT_REVIEWS})),
cluster_days AS MATERIALIZED (
    SELECT DISTINCT cluster_id, truck_id, started_at::DATE AS date FROM ({_CLUSTERED_STOPS})),
proposed AS MATERIALIZED (
    FROM ({with_cells(UNKNOWN_SITE_CLUSTERS, "lat", "lon")}) WHERE cluster_id IN (
        SELECT cluster_id FROM cluster_days JOIN alerts USING (truck_id, date) GROUP BY cluster_id
        HAVING count(*) FILTER (review_status = 'false_positive')
               > count(*) FILTER (review_status = 'true_positive'))),
dwell AS (
    SELECT truck_id, date, latitude, longitude FROM ({ENRICH_PINGS}) WHERE {IS_UNKNOWN_DWELL}),
excused AS (
    SELECT truck_id, date, count(*) AS n FROM ({with_cells("FROM dwell")}) d
    WHERE EXISTS (FROM proposed p WHERE {steps("p.q - d.q", "p.r - d.r")} <= 3) GROUP BY ALL),
earlier AS MATERIALIZED ({DECISIONS}),
recounted AS (
    SELECT truck_id, date, restricted_ping_count, restricted_zone_hit, off_hours_pings,
           dwell_unknown_pings - coalesce(n, 0) AS dwell_unknown_pings
    FROM earlier LEFT JOIN excused USING (truck_id, date))
SELECT truck_id, date, cluster_id, b.dwell_unknown_pings AS dwell_before,
       a.dwell_unknown_pings AS dwell_after, b.severity AS severity_before,
       a.severity AS severity_after,
       CASE WHEN a.is_anomaly = b.is_anomaly THEN 'same' WHEN a.is_anomaly THEN 'raised'
            ELSE 'cleared' END AS flag_change, review_status
FROM earlier b
JOIN ({scored("FROM recounted", f"SELECT {DWELL_P90} FROM recounted")}) a USING (truck_id, date)
LEFT JOIN (SELECT truck_id, date, min(cluster_id) AS cluster_id
           FROM cluster_days SEMI JOIN proposed USING (cluster_id) GROUP BY ALL)
    USING (truck_id, date)
LEFT JOIN alerts USING (truck_id, date)"""

TRUCK_ENCOUNTERS = f"""
WITH stops AS ({UNKNOWN_STOPS})
SELECT a.truck_id AS truck_a, a.started_at AS started_a, b.truck_id AS truck_b,
       b.started_at AS started_b, greatest(started_a, started_b) AS met_at,
       {minutes("met_at", "least(a.ended_at, b.ended_at)")} AS overlap_minutes,
       {km("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km
FROM stops a JOIN stops b ON a.truck_id < b.truck_id
WHERE overlap_minutes >= 5 AND distance_km <= 0.2"""

ENCOUNTER_GROUPS = f"""
WITH RECURSIVE met AS MATERIALIZED ({TRUCK_ENCOUNTERS}),
links AS (
    SELECT truck_a AS near, truck_b AS far FROM met UNION SELECT truck_b, truck_a FROM met),
reach AS (
    SELECT near AS truck_id, near AS other FROM links
    UNION SELECT truck_id, far FROM reach JOIN links ON other = near),
members AS (
    SELECT truck_id, min(other) AS group_id, count(*) AS group_size, list(other) AS ring
    FROM reach GROUP BY truck_id)
SELECT truck_id, group_id, group_size,
       (SELECT count(*) FROM met WHERE list_contains(ring, truck_a)) AS group_encounters,
       (SELECT count(*) FROM links WHERE near = truck_id) AS n_partners
FROM members"""

ZONE_VISITS = f"""
SELECT truck_id, min(ts) AS arrived_at, max(ts) AS left_at,
       row_number() OVER (PARTITION BY truck_id ORDER BY min(ts)) AS visit_no,
       zone_id, zone_name, zone_type, {_RUN_MINUTES} AS minutes, count(*) AS n_pings
FROM ({with_run_numbers(_TRACKS_WITH_ZONES, "authorized_id", 15)}) JOIN zones ON zone_id = authorized_id
GROUP BY truck_id, run_no, zone_id, zone_name, zone_type HAVING minutes >= 10"""

ZONE_TURNAROUND = f"""
SELECT zone_id, z.zone_name, count(truck_id) AS n_visits, count(DISTINCT truck_id) AS n_trucks,
       median(minutes) AS p50_minutes, quantile_cont(minutes, 0.9) AS p90_minutes,
       count(*) FILTER (overlong) AS n_overlong, max(arrived_at) AS last_visit_at
FROM ({PLACES}) z
LEFT JOIN (SELECT *, epoch_us(left_at) - epoch_us(arrived_at) AS micros,
                  micros > 2 * median(micros) OVER (PARTITION BY zone_id) AS overlong
           FROM ({ZONE_VISITS})) USING (zone_id)
WHERE NOT restricted GROUP BY ALL"""

ZONE_OCCUPANCY_PEAKS = f"""
WITH visits AS ({ZONE_VISITS})
SELECT zone_id, arrived_at::DATE AS date, count(*) AS n_arrivals, max(present) AS peak_trucks,
       first(arrived_at ORDER BY present DESC, arrived_at) AS peak_at, sum(minutes) AS truck_minutes
FROM (SELECT *, (SELECT count(*) FROM visits o WHERE o.zone_id = v.zone_id
                 AND v.arrived_at BETWEEN o.arrived_at AND o.left_at) AS present
      FROM visits v)
GROUP BY zone_id, date"""

HAUL_CYCLES = f"""
SELECT truck_id, date, length(letters)::INT AS n_calls, pattern,
       len(regexp_extract_all(letters, 'qs'))::INT AS quarry_loads,
       len(regexp_extract_all(letters, 'sw'))::INT AS disposal_loads,
       regexp_full_match(letters, 'ds(qs)+wd') AS is_standard
FROM (SELECT truck_id, date, string_agg(zone_type, '>' ORDER BY arrived_at) AS pattern,
             string_agg(CASE zone_type WHEN 'depot' THEN 'd' WHEN 'site' THEN 's'
                             WHEN 'quarry' THEN 'q' WHEN 'disposal' THEN 'w' ELSE '?' END,
                        '' ORDER BY arrived_at) AS letters
      FROM (SELECT *, arrived_at::DATE AS date FROM ({ZONE_VISITS})
            QUALIFY zone_id IS DISTINCT FROM
                    lag(zone_id) OVER (PARTITION BY truck_id, date ORDER BY arrived_at))
      GROUP BY truck_id, date)"""

TRANSITS = f"""
WITH visits AS (SELECT v.*, lat, lon FROM ({ZONE_VISITS}) v JOIN zones USING (zone_id))
SELECT a.truck_id, a.left_at AS departed_at, a.zone_id AS from_zone_id, b.zone_id AS to_zone_id,
       {minutes("a.left_at", "b.arrived_at")} AS actual_minutes,
       {km("a.lat", "a.lon", "b.lat", "b.lon")} AS km,
       greatest(10, floor(km / 35 * 60))::INT AS expected_minutes
FROM visits a JOIN visits b ON a.truck_id = b.truck_id AND b.visit_no = a.visit_no + 1
WHERE a.zone_id != b.zone_id AND actual_minutes <= 180"""

ZONE_TRANSIT_MATRIX = f"""
SELECT from_zone_id, to_zone_id, count(*) AS n_transits, count(DISTINCT truck_id) AS n_trucks,
       median(actual_minutes) AS median_minutes, quantile_cont(actual_minutes, 0.9) AS p90_minutes,
       km, expected_minutes
FROM ({TRANSITS}) GROUP BY ALL"""
