"""DuckDB batch reference queries for the final results of :mod:`haulwatch.plans.streams`."""

from haulwatch.plans.common_sql import (
    finite_or_null,
    minutes,
    seconds_between,
    with_run_numbers,
)
from haulwatch.plans.detection_sql import (
    FEATURE_COLUMNS,
    IS_OFF_HOURS,
    IS_RESTRICTED,
    IS_UNKNOWN_DWELL,
    VERDICT_COLUMNS,
    enriched,
    aggregate_day_features,
    scored,
)
from haulwatch.plans.evaluation_sql import VALID_REVIEWS
from haulwatch.plans.files_sql import ACCEPTED_PING_COLUMNS, parse_strict_timestamp
from haulwatch.plans.movement_sql import CLEAN_TRACKS, with_zone_ids, tracks
from haulwatch.plans.zones_sql import AUTHORIZED_COVER, json_number, json_string

_ON_TIME_PINGS = """
SELECT * FROM gps_pings
WHERE truck_id IS NOT NULL
  AND received_at BETWEEN ts - INTERVAL 15 MINUTE AND ts + INTERVAL 6 HOUR"""

STREAM_INGEST_FEED = f"""
SELECT message_id, received_at,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(id, '') = '' OR time IS NULL THEN 'bad_key'
            WHEN list_has_any(json_type(doc, ['$.latitude', '$.longitude', '$.speed_kmh']),
                              ['VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY']) THEN 'bad_number'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
            ELSE 'accepted' END AS status,
       {ACCEPTED_PING_COLUMNS}
FROM (SELECT *, {json_string("doc", "truck_id")} AS id,
             {parse_strict_timestamp(json_string("doc", "timestamp"))} AS time,
             {json_number("doc", "latitude")} AS lat, {json_number("doc", "longitude")} AS lon,
             {json_number("doc", "speed_kmh")} AS speed
      FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS doc FROM feed_messages))"""

STREAM_ENRICH_PINGS = (
    f"SELECT DISTINCT * EXCLUDE (received_at) FROM ({enriched(_ON_TIME_PINGS)})"
)

STREAM_DETECT_ANOMALIES = f"""
SELECT truck_id, date, {VERDICT_COLUMNS}, {FEATURE_COLUMNS} FROM ({scored(aggregate_day_features(enriched(_ON_TIME_PINGS)), "5")})"""

STREAM_RULE_ALERTS = f"""
SELECT truck_id, date, kind, received_at AS alerted_at, rule_score::DOUBLE AS rule_score
FROM ({enriched(_ON_TIME_PINGS)}),
     (VALUES ('restricted_violation', 3, 1), ('off_hours', 6, 0.85)) AS k(kind, needed, rule_score)
WHERE if(kind = 'off_hours', {IS_OFF_HOURS}, {IS_RESTRICTED})
QUALIFY row_number() OVER (PARTITION BY truck_id, date, kind ORDER BY received_at) = needed"""

_UNKNOWN_DWELL_PINGS = f"SELECT * FROM ({STREAM_ENRICH_PINGS}) WHERE cell IS NOT NULL AND {IS_UNKNOWN_DWELL}"

STREAM_DWELL_SESSIONS = f"""
SELECT truck_id, min(ts) AS started_at, max(ts) AS ended_at,
       {minutes("min(ts)", "max(ts)")} AS minutes, count(*) AS n_pings,
       count(DISTINCT cell) AS n_cells
FROM ({with_run_numbers(_UNKNOWN_DWELL_PINGS, "truck_id", 15)})
GROUP BY truck_id, run_no HAVING count(*) >= 3"""

STREAM_ZONE_TRAFFIC = f"""
SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL 15 MINUTE * i AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_pings,
       count(DISTINCT truck_id) AS n_trucks, count(*) FILTER (speed_kmh < 5) AS n_standing,
       avg(speed_kmh) AS mean_speed
FROM ({STREAM_ENRICH_PINGS}) JOIN ({AUTHORIZED_COVER}) USING (cell), range(4) AS quarters(i)
GROUP BY zone_id, window_start"""

STREAM_LAST_POSITION = f"""
SELECT truck_id, ts, latitude, longitude, speed_kmh, received_at, zone, restricted_violation
FROM ({enriched(CLEAN_TRACKS)}) QUALIFY ts = max(ts) OVER (PARTITION BY truck_id)"""

STREAM_SIGNAL_GAPS = f"""
SELECT truck_id, ts AS silent_from, lead(ts) OVER (PARTITION BY truck_id ORDER BY ts) AS resumed_at,
       {minutes("ts", "coalesce(resumed_at, max(ts) OVER ())")} AS minutes
FROM (SELECT truck_id, ts, bool_or(zone_type = 'depot') AS parked
      FROM ({STREAM_ENRICH_PINGS}) GROUP BY ALL)
QUALIFY minutes > 20 AND NOT parked"""

STREAM_ZONE_CROSSINGS = f"""
WITH moves AS (
    SELECT truck_id, ts, layer, if(layer = 'authorized', authorized_id, restricted_id) AS here,
           lag(here) OVER (PARTITION BY truck_id, layer ORDER BY ts) AS there
    FROM ({with_zone_ids(tracks(_ON_TIME_PINGS))}), unnest(['authorized', 'restricted']) AS layers(layer)
    QUALIFY here IS DISTINCT FROM there)
SELECT truck_id, ts, layer, 'exit' AS event, there AS zone_id FROM moves WHERE there IS NOT NULL
UNION ALL
SELECT truck_id, ts, layer, 'enter', here FROM moves WHERE here IS NOT NULL"""

STREAM_ALERT_FOLLOWUPS = f"""
SELECT a.truck_id, a.date, kind, alerted_at, review_id, verdict, reviewed_at,
       {minutes("alerted_at", "reviewed_at")} AS response_minutes
FROM ({STREAM_RULE_ALERTS}) a
LEFT JOIN ({VALID_REVIEWS}) r ON a.truck_id = r.truck_id AND a.date = r.date
     AND reviewed_at BETWEEN alerted_at AND alerted_at + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY a.truck_id, a.date, kind
                           ORDER BY reviewed_at, review_id) = 1"""

STREAM_FEED_RECONCILIATION = f"""
WITH live AS (
    SELECT truck_id, ts, {finite_or_null("latitude")} AS latitude, {finite_or_null("longitude")} AS longitude,
           min(received_at) AS came
    FROM ({_ON_TIME_PINGS}) GROUP BY ALL),
feed AS (
    SELECT DISTINCT ON (truck_id, ts, latitude, longitude) *, received_at AS came
    FROM ({_ON_TIME_PINGS.replace("gps_pings", f"({STREAM_INGEST_FEED})")}) ORDER BY came, message_id)
SELECT coalesce(l.truck_id, f.truck_id) AS truck_id, coalesce(l.ts, f.ts) AS ts,
       coalesce(l.latitude, f.latitude) AS latitude,
       coalesce(l.longitude, f.longitude) AS longitude,
       CASE WHEN f.came IS NULL THEN 'live_only' WHEN l.came IS NULL THEN 'feed_only'
            ELSE 'both' END AS status,
       l.came AS live_received_at, f.came AS feed_received_at, message_id,
       {seconds_between("l.came", "f.came")} AS lag_seconds
FROM live l FULL JOIN feed f ON l.truck_id = f.truck_id AND l.ts = f.ts
    AND l.latitude IS NOT DISTINCT FROM f.latitude AND l.longitude IS NOT DISTINCT FROM f.longitude
"""
