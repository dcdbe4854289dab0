"""DuckDB reference queries for the plans in :mod:`haulwatch.plans.reports` with exact results."""

from haulwatch.plans.common_sql import (
    CENTRE_LAT,
    CENTRE_LON,
    cell_id,
    seconds_between,
    steps,
    valid_position,
)
from haulwatch.plans.detection_sql import (
    CELL_INDEX,
    DECISIONS,
    ENRICH_PINGS,
    TRUCK_DAY_FEATURES,
    IS_UNKNOWN_DWELL,
)
from haulwatch.plans.evaluation_sql import SEVERITY_COUNTS

DECISION_SUMMARY = (
    f"SELECT count(*) AS n_decisions, {SEVERITY_COUNTS} FROM ({DECISIONS})"
)

FLAGGED_DAYS = f"""
SELECT truck_id, date, severity, final_score, primary_reason FROM ({DECISIONS}) WHERE is_anomaly"""

FIRST_HIGH_DAYS = f"""
SELECT truck_id, date, final_score, primary_reason FROM ({DECISIONS})
WHERE severity = 'high' ORDER BY truck_id, date LIMIT 3"""

REPEAT_OFFENDERS = f"""
SELECT truck_id, fleet_id,
       (row_number() OVER (PARTITION BY fleet_id
                           ORDER BY n_flagged DESC, n_high DESC, truck_id))::INT AS fleet_rank,
       n_days, n_flagged, n_high,
       list_max([length(streak) FOR streak IN string_split(marks, '.')]) AS longest_streak,
       last_flagged
FROM (SELECT truck_id, count(*) AS n_days, {SEVERITY_COUNTS},
             string_agg(if(is_anomaly, 'x', '.'), '' ORDER BY date) AS marks,
             max(date) FILTER (is_anomaly) AS last_flagged
      FROM ({DECISIONS}) GROUP BY truck_id)
LEFT JOIN trucks USING (truck_id)
WHERE n_flagged > 0 QUALIFY fleet_rank <= 10"""

FLEET_WEEKLY_ROLLUP = f"""
SELECT CASE grouping(fleet_id, week_start) WHEN 0 THEN 'fleet_week' WHEN 1 THEN 'fleet'
            WHEN 2 THEN 'week' ELSE 'total' END AS level,
       fleet_id, week_start, count(*) AS n_truck_days, count(DISTINCT truck_id) AS n_trucks,
       {SEVERITY_COUNTS}, count(DISTINCT truck_id) FILTER (is_anomaly) AS n_flagged_trucks,
       100 * n_flagged / n_truck_days AS flagged_pct
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start
      FROM ({DECISIONS}) LEFT JOIN trucks USING (truck_id))
GROUP BY CUBE (fleet_id, week_start) HAVING count(*) > 0"""

FEATURE_DRIFT = f"""
WITH weekly AS (
    SELECT feature, date_trunc('week', date)::DATE AS week_start, list(value) AS sample
    FROM (UNPIVOT (SELECT date, COLUMNS(* EXCLUDE (truck_id, date, restricted_zone_hit))::DOUBLE
                   FROM ({TRUCK_DAY_FEATURES}))
          ON COLUMNS(* EXCLUDE (date)) INTO NAME feature VALUE value)
    GROUP BY ALL),
compared AS (
    SELECT a.feature, a.week_start, a.sample AS now, b.sample AS earlier,
           unnest(list_distinct(a.sample || b.sample)) AS v
    FROM weekly a JOIN weekly b ON a.feature = b.feature AND a.week_start = b.week_start + 7)
SELECT feature, week_start, len(now) AS n_current, len(earlier) AS n_previous,
       list_avg(now) AS mean_current, list_avg(earlier) AS mean_previous,
       max(abs(len([x FOR x IN now IF x <= v]) / len(now)
               - len([x FOR x IN earlier IF x <= v]) / len(earlier))) AS drift
FROM compared GROUP BY ALL"""

PING_PROFILE = """
SELECT count(*) AS n_pings, count(DISTINCT truck_id) AS n_trucks,
       count(DISTINCT ts::DATE) AS n_days
FROM gps_pings"""

TELEMETRY_QUALITY = f"""
SELECT truck_id, bool_or(t.truck_id IS NOT NULL) AS registered, tracker_model,
       count(received_at) AS n_pings, count(received_at) - count(ts) AS n_no_time,
       count(received_at) FILTER (NOT {valid_position()}) AS n_bad_position,
       count(received_at) FILTER (speed_kmh IS NULL OR isnan(speed_kmh) OR speed_kmh < 0
                                  OR speed_kmh > 150) AS n_bad_speed,
       count(ts) - count(DISTINCT ts) AS n_repeats,
       count(DISTINCT ts) FILTER (n_places > 1) AS n_conflicts,
       count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS n_late,
       max({seconds_between("ts", "received_at")}) AS max_delay_seconds
FROM (SELECT *, count(DISTINCT (latitude, longitude)) FILTER ({valid_position()})
                OVER (PARTITION BY truck_id, ts) AS n_places
      FROM gps_pings)
FULL JOIN trucks t USING (truck_id)
GROUP BY ALL"""

CELL_DISK = f"""
SELECT DISTINCT cell, {cell_id("q + a", "r + b")} AS neighbour
FROM ({CELL_INDEX}), range(-1, 2) AS qs(a), range(-1, 2) AS rs(b)
WHERE cell IS NOT NULL AND {steps("a", "b")} <= 1"""

CELL_HEATMAP = f"""
WITH cells AS (
    SELECT cell, cell // 67108864 - 33554432 AS q, cell % 67108864 - 33554432 AS r, zone,
           count(*) AS n_pings, count(DISTINCT truck_id) AS n_trucks,
           count(*) FILTER ({IS_UNKNOWN_DWELL}) AS dwell_pings, avg(speed_kmh) AS mean_speed
    FROM ({ENRICH_PINGS}) WHERE cell IS NOT NULL GROUP BY ALL),
around AS (
    SELECT cell, {cell_id("q + a", "r + b")} AS neighbour
    FROM cells, range(-2, 3) AS qs(a), range(-2, 3) AS rs(b) WHERE {steps("a", "b")} <= 2)
SELECT cell, {CENTRE_LAT} AS lat, {CENTRE_LON} AS lon, zone, n_pings, n_trucks, dwell_pings,
       mean_speed, nearby_dwell_pings
FROM cells
JOIN (SELECT around.cell, sum(dwell_pings)::BIGINT AS nearby_dwell_pings
      FROM around JOIN cells ON cells.cell = neighbour GROUP BY ALL) USING (cell)"""
