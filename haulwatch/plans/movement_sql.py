"""DuckDB reference queries for the plans in :mod:`haulwatch.plans.movement`."""

from haulwatch.plans.common_sql import (
    finite_or_null,
    km,
    plane_x,
    plane_y,
    seconds_between,
    valid_position,
    with_cells,
)
from haulwatch.plans.zones_sql import AUTHORIZED_COVER, RESTRICTED_COVER


def tracks(pings_sql: str) -> str:
    """Build a query that drops invalid pings and deduplicates by truck and timestamp."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY truck_id, ts) AS n_copies
    FROM (SELECT * REPLACE ({finite_or_null("speed_kmh")} AS speed_kmh) FROM ({pings_sql}))
    WHERE truck_id IS NOT NULL AND ts IS NOT NULL AND {valid_position()}
    QUALIFY row_number() OVER (PARTITION BY truck_id, ts
        ORDER BY received_at, latitude, longitude, speed_kmh NULLS LAST) = 1"""


def with_zone_ids(pings_sql: str) -> str:
    """Build a query that adds the authorized and restricted zone IDs to each ping."""
    return f"""
    SELECT p.*, a.zone_id AS authorized_id, coalesce(a.zone, 'unknown') AS zone,
           b.zone_id AS restricted_id
    FROM ({with_cells(pings_sql)}) p
    LEFT JOIN ({AUTHORIZED_COVER}) a ON p.cell = a.cell
    LEFT JOIN ({RESTRICTED_COVER}) b ON p.cell = b.cell"""


CLEAN_TRACKS = tracks("FROM gps_pings")

_NUMBERED_TRACKS = f"""
SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY ts) AS n FROM ({CLEAN_TRACKS})"""


def _leg_distance_km(start: str, end: str) -> str:
    return km(
        f"{start}.latitude", f"{start}.longitude", f"{end}.latitude", f"{end}.longitude"
    )


def _leg_speed_kmh(start: str, end: str) -> str:
    return f"{_leg_distance_km(start, end)} / {seconds_between(f'{start}.ts', f'{end}.ts')} * 3600"


PING_LEGS = f"""
WITH track AS ({_NUMBERED_TRACKS})
SELECT a.truck_id, a.ts AS start_ts, b.ts AS end_ts, a.ts::DATE AS date,
       {seconds_between("a.ts", "b.ts")} AS seconds, {_leg_distance_km("a", "b")} AS km, {_leg_speed_kmh("a", "b")} AS implied_kmh
FROM track a JOIN track b ON a.truck_id = b.truck_id AND b.n = a.n + 1
WHERE a.ts::DATE = b.ts::DATE"""

GPS_SPIKES = f"""
WITH track AS ({_NUMBERED_TRACKS})
SELECT b.truck_id, b.ts, b.latitude, b.longitude, {_leg_speed_kmh("a", "b")} AS kmh_in,
       {_leg_speed_kmh("b", "c")} AS kmh_out, {_leg_speed_kmh("a", "c")} AS kmh_skipped
FROM track b
JOIN track a ON a.truck_id = b.truck_id AND a.n = b.n - 1
JOIN track c ON c.truck_id = b.truck_id AND c.n = b.n + 1
WHERE kmh_in > 150 AND kmh_out > 150 AND kmh_skipped <= 150"""

_INTERPOLATION_FRACTION = (
    f"{seconds_between('a.ts', 'mark_ts')} / {seconds_between('a.ts', 'b.ts')}"
)

TRACK_RESAMPLE = f"""
WITH track AS ({_NUMBERED_TRACKS})
SELECT truck_id, ts AS mark_ts, latitude, longitude, false AS interpolated
FROM track WHERE epoch_us(ts) % 300000000 = 0
UNION ALL
SELECT a.truck_id, mark_ts,
       a.latitude + (b.latitude - a.latitude) * {_INTERPOLATION_FRACTION},
       a.longitude + (b.longitude - a.longitude) * {_INTERPOLATION_FRACTION},
       true
FROM track a JOIN track b ON a.truck_id = b.truck_id AND b.n = a.n + 1,
     (SELECT time_bucket(INTERVAL 5 MINUTE, a.ts) + INTERVAL 5 MINUTE * i AS mark_ts
      FROM range(1, 5) AS marks(i))
WHERE b.ts <= a.ts + INTERVAL 15 MINUTE AND mark_ts < b.ts"""

TRUCK_DAY_UTILIZATION = f"""
SELECT truck_id, date, min(start_ts) AS first_ts, max(end_ts) AS last_ts,
       coalesce(sum(km) FILTER (seen AND implied_kmh >= 5), 0) AS km_driven,
       coalesce(sum(seconds / 60) FILTER (seen AND implied_kmh >= 5), 0) AS driving_minutes,
       coalesce(sum(seconds / 60) FILTER (seen AND implied_kmh < 5), 0) AS standing_minutes,
       coalesce(sum(seconds / 60) FILTER (NOT seen), 0) AS unobserved_minutes
FROM (SELECT *, seconds <= 900 AND implied_kmh <= 150 AS seen FROM ({PING_LEGS})) GROUP BY ALL"""

TRUCK_HABIT_OUTLIERS = f"""
SELECT truck_id, date, km_driven, count(*) OVER w AS n_days, median(km_driven) OVER w AS median_km,
       mad(km_driven) OVER w AS mad_km,
       if(n_days >= 5, 0.6745 * (km_driven - median_km) / greatest(mad_km, 1), NULL) AS robust_z,
       coalesce(abs(robust_z) > 3.5, false) AS is_outlier
FROM ({TRUCK_DAY_UTILIZATION}) WINDOW w AS (PARTITION BY truck_id)"""

_WAYPOINTS = f"""
SELECT plan_id, truck_id, plan_date, stop.zone_name, stop.lat, stop.lon,
       row_number() OVER (PARTITION BY plan_id ORDER BY position) AS n
FROM route_plans, unnest(stops) WITH ORDINALITY AS s(stop, position)
WHERE plan_id IN (SELECT max(plan_id) FROM route_plans GROUP BY truck_id, plan_date)
  AND {valid_position("stop.lat", "stop.lon")}"""

_LEGS = f"""
WITH waypoints AS ({_WAYPOINTS})
SELECT a.plan_id, a.n::INT AS leg_no, a.truck_id, a.plan_date, a.zone_name AS origin,
       b.zone_name AS destination, {km("a.lat", "a.lon", "b.lat", "b.lon")} AS km,
       greatest(10, floor(km / 35 * 60))::INT AS expected_minutes,
       greatest(5, expected_minutes // 2) AS expected_pings,
       a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
FROM waypoints a JOIN waypoints b ON a.plan_id = b.plan_id AND b.n = a.n + 1"""

ROUTE_LEGS = f"SELECT * EXCLUDE (lat1, lon1, lat2, lon2) FROM ({_LEGS})"

ROUTE_DENSIFY = f"""
SELECT plan_id, leg_no, i::INT AS point_no, lat1 + i / (expected_pings - 1) * (lat2 - lat1) AS lat,
       lon1 + i / (expected_pings - 1) * (lon2 - lon1) AS lon
FROM (SELECT *, unnest(range(expected_pings)) AS i FROM ({_LEGS}))"""

ROUTE_DEVIATION = f"""
WITH offsets AS (
    SELECT t.truck_id, ts, plan_id,
           {plane_x("longitude")} - {plane_x("lon1")} AS px,
           {plane_y("latitude")} - {plane_y("lat1")} AS py,
           {plane_x("lon2")} - {plane_x("lon1")} AS dx, {plane_y("lat2")} - {plane_y("lat1")} AS dy,
           if(dx = 0 AND dy = 0, 0,
              greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy)))) AS along
    FROM ({CLEAN_TRACKS}) t JOIN ({_LEGS}) l ON t.truck_id = l.truck_id AND ts::DATE = plan_date)
SELECT truck_id, ts::DATE AS date, plan_id, count(*) AS n_pings,
       count(*) FILTER (metres > 2000) AS off_route_pings,
       min(ts) FILTER (metres > 2000) AS first_off_route_at,
       avg(metres) AS mean_deviation_m, max(metres) AS max_deviation_m
FROM (SELECT truck_id, ts, plan_id,
             min(sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2)) AS metres
      FROM offsets GROUP BY ALL)
GROUP BY ALL"""

# Extend each in-order stop sequence from the earliest time it can end at a given waypoint.
PLAN_ADHERENCE = f"""
WITH RECURSIVE waypoints AS ({_WAYPOINTS}),
track AS (SELECT *, ts::DATE AS plan_date FROM ({CLEAN_TRACKS})),
served AS MATERIALIZED (
    SELECT plan_id, n, ts FROM waypoints JOIN track USING (truck_id, plan_date)
    WHERE speed_kmh < 5 AND {km("latitude", "longitude", "lat", "lon")} <= 0.5),
chains AS (
    SELECT plan_id, n, min(ts) AS ts, 1 AS length FROM served GROUP BY ALL
    UNION ALL
    SELECT s.plan_id, s.n, min(s.ts), length + 1
    FROM chains c JOIN served s ON s.plan_id = c.plan_id AND s.n > c.n AND s.ts > c.ts
    GROUP BY s.plan_id, s.n, length)
SELECT plan_id, truck_id, plan_date, n_waypoints, coalesce(pings, 0) AS n_pings,
       coalesce(reached, 0)::INT AS n_reached, coalesce(longest, 0) AS n_in_order,
       CASE WHEN n_pings = 0 THEN 'silent' WHEN n_in_order = n_waypoints THEN 'followed'
            ELSE 'departed' END AS status
FROM (SELECT plan_id, truck_id, plan_date, count(*)::INT AS n_waypoints FROM waypoints GROUP BY ALL)
LEFT JOIN (SELECT truck_id, plan_date, count(*) AS pings FROM track GROUP BY ALL)
    USING (truck_id, plan_date)
LEFT JOIN (SELECT plan_id, count(DISTINCT n) AS reached, max(length) AS longest
           FROM chains GROUP BY ALL) USING (plan_id)"""

ROUTE_RARITY = f"""
WITH visited AS (
    SELECT DISTINCT truck_id, ts::DATE AS date, cell FROM ({with_zone_ids(CLEAN_TRACKS)})
    WHERE authorized_id IS NULL)
SELECT truck_id, date, count(*) AS n_cells, count(*) FILTER (popularity = 1) AS n_private_cells,
       avg(ln(n_trucks / popularity)) AS rarity,
       first(cell ORDER BY popularity, cell) AS rarest_cell
FROM (SELECT *, count(DISTINCT truck_id) OVER (PARTITION BY cell) AS popularity,
             count(DISTINCT truck_id) OVER () AS n_trucks
      FROM visited)
GROUP BY truck_id, date"""

DRIVING_BEHAVIOR_SCORES = f"""
WITH moving AS MATERIALIZED (FROM ({with_cells(CLEAN_TRACKS)}) WHERE speed_kmh BETWEEN 5 AND 150),
compared AS (
    SELECT a.truck_id, a.ts, count(b.ts) AS peers,
           count(*) FILTER (b.speed_kmh < a.speed_kmh) AS slower
    FROM moving a LEFT JOIN moving b ON a.cell = b.cell AND a.truck_id != b.truck_id GROUP BY ALL),
shares AS (
    SELECT truck_id, count(*) AS n_moving, count(*) FILTER (peers >= 10) AS n_compared,
           count(*) FILTER (peers >= 10 AND 10 * slower >= 9 * peers) AS n_fast,
           count(*) FILTER (hour(ts) NOT BETWEEN 7 AND 18) AS n_off_hours,
           n_fast / nullif(n_compared, 0) AS fast_share, n_off_hours / n_moving AS off_hours_share
    FROM compared GROUP BY truck_id)
SELECT *, CASE WHEN n_compared > 0
               THEN (rank() OVER (ORDER BY fast_share NULLS LAST) - 1) / count(fast_share) OVER ()
          END AS speed_score
FROM shares"""
