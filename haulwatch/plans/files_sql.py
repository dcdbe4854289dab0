"""DuckDB SQL equivalents of the plans in :mod:`haulwatch.plans.files`."""

from haulwatch.plans.detection_sql import (
    AUDIT_TRAIL,
    ENRICH_PINGS,
    DWELL_P90,
    enriched,
    aggregate_day_features,
    scored,
)
from haulwatch.plans.evaluation_sql import LABEL_PROFILE, MERGE_ALERT_REVIEWS
from haulwatch.plans.movement_sql import CLEAN_TRACKS
from haulwatch.plans.reports_sql import PING_PROFILE
from haulwatch.plans.zones_sql import COMBINED_CATALOG_ENTRIES

ACCEPTED_PING_COLUMNS = """
if(status = 'accepted', id, NULL) AS truck_id, if(status = 'accepted', time, NULL) AS ts,
if(status = 'accepted', lat, NULL) AS latitude, if(status = 'accepted', lon, NULL) AS longitude,
if(status = 'accepted', speed, NULL) AS speed_kmh"""


def parse_strict_timestamp(expr: str) -> str:
    return rf"""if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d'),
        try_strptime(replace({expr}, 'T', ' '), '%Y-%m-%d %H:%M:%S'), NULL)"""


_CSV_FIELD_PATTERN = r'( *"(?:[^"]|"")*" *| *[^," ][^,]*| *),'
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

INGEST_PING_CSV = rf"""
WITH split AS (
    SELECT line_id, regexp_replace(raw_line, '^\x{{FEFF}}|\r$', '', 'g') AS record,
           [nullif(trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' '), '')
            FOR f IN [trim(g, ' ') FOR g IN regexp_extract_all(record || ',', '{_CSV_FIELD_PATTERN}', 1)]]
               AS fields
    FROM upload_lines),
typed AS (
    SELECT *, fields[1] AS id, {parse_strict_timestamp("fields[2]")} AS time,
           try_cast(fields[3] AS DOUBLE) AS lat, try_cast(fields[4] AS DOUBLE) AS lon,
           try_cast(fields[5] AS DOUBLE) AS speed
    FROM split)
SELECT line_id,
       CASE WHEN trim(record, ' ') = '' THEN 'blank'
            WHEN NOT regexp_full_match(record || ',', '(?:{_CSV_FIELD_PATTERN}){{5}}') THEN 'bad_shape'
            WHEN fields = ['truck_id', 'timestamp', 'latitude', 'longitude', 'speed_kmh']
                THEN 'header'
            WHEN id IS NULL OR time IS NULL THEN 'bad_key'
            WHEN false IN [regexp_full_match(f, '{_NUMBER_PATTERN}') AND isfinite(try_cast(f AS DOUBLE))
                           FOR f IN fields[3:]] THEN 'bad_number'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
            ELSE 'accepted' END AS status,
       {ACCEPTED_PING_COLUMNS}
FROM typed"""

MERGE_PING_UPLOADS = f"""
SELECT truck_id, ts, coalesce(u.latitude, s.latitude) AS latitude,
       coalesce(u.longitude, s.longitude) AS longitude,
       if(line_id IS NULL, s.speed_kmh, u.speed_kmh) AS speed_kmh,
       CASE WHEN line_id IS NULL THEN 'untouched' WHEN n_copies IS NULL THEN 'inserted'
            WHEN u.latitude = s.latitude AND u.longitude = s.longitude
                 AND u.speed_kmh IS NOT DISTINCT FROM s.speed_kmh THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM ({CLEAN_TRACKS}) s
FULL JOIN (SELECT * FROM ({INGEST_PING_CSV}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
           QUALIFY line_id = max(line_id) OVER (PARTITION BY truck_id, ts)) u
    USING (truck_id, ts)"""

_PRE_UPLOAD_P90 = f"SELECT coalesce({DWELL_P90}, 5) FROM live_days"

RESCORE_AFTER_UPLOADS = f"""
WITH merged AS MATERIALIZED ({MERGE_PING_UPLOADS}),
live_days AS MATERIALIZED ({aggregate_day_features(enriched(CLEAN_TRACKS))})
SELECT truck_id, date, n_inserted, n_updated, b.severity AS severity_before,
       b.final_score AS score_before, a.severity AS severity_after, a.final_score AS score_after,
       a.primary_reason AS reason_after,
       CASE a.is_anomaly::INT - coalesce(b.is_anomaly::INT, 0)
            WHEN 1 THEN 'raised' WHEN -1 THEN 'cleared' ELSE 'same' END AS flag_change
FROM (SELECT truck_id, ts::DATE AS date, count(*) FILTER (outcome = 'inserted') AS n_inserted,
             count(*) FILTER (outcome = 'updated') AS n_updated
      FROM merged GROUP BY ALL)
JOIN ({scored(aggregate_day_features(enriched("FROM merged")), _PRE_UPLOAD_P90)}) a USING (truck_id, date)
LEFT JOIN ({scored("FROM live_days", _PRE_UPLOAD_P90)}) b USING (truck_id, date)
WHERE n_inserted + n_updated > 0"""

PING_STORE_RETENTION = f"""
SELECT date, count(*) AS n_before, count(*) FILTER (is_old AND NOT is_held) AS n_expired,
       count(*) FILTER (is_old AND is_held) AS n_held, n_before - n_expired AS n_after
FROM (
    SELECT date, max(received_at::DATE) OVER () - date > 14 AS is_old,
           coalesce(ts IS NOT NULL AND review_status != 'false_positive', false) AS is_held
    FROM (SELECT *, coalesce(ts, received_at)::DATE AS date FROM gps_pings)
    LEFT JOIN ({MERGE_ALERT_REVIEWS}) USING (truck_id, date))
GROUP BY date"""

EXPORT_FLEET_DATASET = f"SELECT * FROM ({PING_PROFILE}), ({LABEL_PROFILE})"

PINGS_THROUGH_CSV = "SELECT truck_id, ts, latitude, longitude, speed_kmh FROM gps_pings"
LABELS_THROUGH_CSV = (
    "SELECT truck_id, label_date, is_anomaly, anomaly_type FROM day_labels"
)
ENRICHED_PINGS_THROUGH_CSV = f"SELECT * EXCLUDE (received_at) FROM ({ENRICH_PINGS})"
DECISIONS_THROUGH_CSV = AUDIT_TRAIL
ZONES_THROUGH_JSON = COMBINED_CATALOG_ENTRIES
