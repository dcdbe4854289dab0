"""DuckDB reference queries for the plans in :mod:`haulwatch.plans.maps` with exact results."""

from haulwatch.plans.common_sql import finite_or_null, valid_position
from haulwatch.plans.detection_sql import DECISIONS, ENRICH_PINGS, FLAG_COLUMNS
from haulwatch.plans.zones_sql import PLACES

_FINDING_TEXT = "'score ' || printf('%.2f', final_score) || ', ' || primary_reason"

TRAJECTORIES = f"""
SELECT truck_id, ts::DATE AS date,
       row_number() OVER (PARTITION BY truck_id, ts::DATE ORDER BY ts, latitude, longitude) - 1
           AS point_no,
       ts, latitude, longitude, count(*) OVER (PARTITION BY truck_id, ts::DATE) AS n_points
FROM gps_pings WHERE truck_id IS NOT NULL AND ts IS NOT NULL AND {valid_position()}
QUALIFY n_points >= 2"""

PATHS_THROUGH_GEOJSON = f"""
SELECT truck_id, date, n_points, latitude AS start_lat, longitude AS start_lon
FROM ({TRAJECTORIES}) WHERE point_no = 0"""

ZONE_LAYER = f"""
SELECT zone_id, zone_name, lat, lon, if(restricted, 'circle', 'marker') AS shape,
       if(restricted, NULL, coalesce(m.icon, 'info-sign')) AS icon,
       if(restricted, '#d32f2f', coalesce(m.color, 'gray')) AS color,
       if(restricted, {finite_or_null("radius_km * 1000")}, NULL) AS radius_m,
       zone_name || ' (' || if(restricted, 'restricted', zone_type) || ')' AS tooltip
FROM ({PLACES})
LEFT JOIN (VALUES ('depot', 'home', 'blue'), ('site', 'wrench', 'green'),
                  ('quarry', 'industry', 'darkgreen'), ('disposal', 'trash', 'gray'))
    AS m(zone_type, icon, color) USING (zone_type)"""

NORMAL_DAYS = f"SELECT truck_id, date FROM ({DECISIONS}) WHERE NOT is_anomaly"

NORMAL_DAY_SAMPLE = f"""
SELECT truck_id, date,
       (row_number() OVER (ORDER BY md5('1:' || truck_id || ':' || date), truck_id, date))::INT
           AS draw_no,
       severity, count(*) OVER () AS pool_size
FROM ({DECISIONS}) WHERE NOT is_anomaly QUALIFY draw_no <= 8"""

FLAGGED_DAY_PINGS = f"""
SELECT truck_id, date, ts, latitude, longitude, speed_kmh, zone, severity, {FLAG_COLUMNS}
FROM ({ENRICH_PINGS}) JOIN ({DECISIONS}) USING (truck_id, date) WHERE is_anomaly"""

DRILLDOWN_CENTRE = f"""
SELECT truck_id, date, coalesce(avg(latitude), 48.8566) AS lat,
       coalesce(avg(longitude), 2.3522) AS lon
FROM (FROM ({DECISIONS}) WHERE severity = 'high' ORDER BY truck_id, date LIMIT 1)
LEFT JOIN (SELECT *, ts::DATE AS date FROM gps_pings WHERE {valid_position()}) USING (truck_id, date)
GROUP BY truck_id, date"""

OVERVIEW_LAYER = f"""
SELECT truck_id, date, if(is_anomaly, 'anomalies', 'normal') AS layer, d.severity, final_score,
       primary_reason,
       CASE WHEN d.severity = 'high' THEN '#c62828' WHEN is_anomaly THEN '#ef6c00'
            ELSE '#2e7d32' END AS color,
       CASE WHEN d.severity = 'high' THEN 4 WHEN is_anomaly THEN 3 ELSE 2 END AS weight,
       if(is_anomaly, 0.85, 0.6)::DOUBLE AS opacity, n_points,
       if(d.severity = 'high', p.start_lat, NULL) AS start_lat,
       if(d.severity = 'high', p.start_lon, NULL) AS start_lon,
       truck_id || ' on ' || date || ': '
           || if(is_anomaly, d.severity || ' severity, ' || {_FINDING_TEXT}, 'normal') AS tooltip
FROM ({DECISIONS}) d
JOIN ({PATHS_THROUGH_GEOJSON}) p USING (truck_id, date)
LEFT JOIN ({NORMAL_DAY_SAMPLE}) USING (truck_id, date)
WHERE is_anomaly OR draw_no IS NOT NULL"""

DRILLDOWN_LAYER = f"""
SELECT truck_id, date, final_score, primary_reason, n_points, '#c62828' AS color, 4 AS weight,
       0.9::DOUBLE AS opacity, lat AS center_lat, lon AS center_lon,
       truck_id || ' on ' || date || ': ' || {_FINDING_TEXT} AS tooltip
FROM ({DECISIONS}) JOIN ({PATHS_THROUGH_GEOJSON}) USING (truck_id, date),
     (SELECT lat, lon FROM ({DRILLDOWN_CENTRE}))
WHERE severity = 'high'"""

OVERVIEW_MAP_EXPORT = OVERVIEW_LAYER
DRILLDOWN_MAP_EXPORT = DRILLDOWN_LAYER

MAP_LAYER_MANIFEST = f"""
WITH overview AS MATERIALIZED ({OVERVIEW_LAYER}),
maps AS (
    SELECT 'overview' AS map, 10 AS zoom,
           48.8566::DOUBLE AS center_lat, 2.3522::DOUBLE AS center_lon
    UNION ALL SELECT 'drilldown', 12, lat, lon FROM ({DRILLDOWN_CENTRE})),
features AS (
    SELECT map, 'zones' AS layer, shape FROM maps, ({ZONE_LAYER})
    UNION ALL SELECT 'overview', layer, 'path' FROM overview
    UNION ALL SELECT 'overview', layer, 'start' FROM overview WHERE severity = 'high'
    UNION ALL SELECT 'drilldown', 'anomalies', 'path' FROM overview WHERE severity = 'high')
SELECT map, layer, shape,
       (SELECT count(*) FROM features f
        WHERE f.map = maps.map AND f.layer = listed.layer AND f.shape = listed.shape) AS n_features,
       layer != 'normal' AS visible, if(shape = 'circle', 0.25, NULL)::DOUBLE AS fill_opacity,
       if(shape = 'circle', 2, NULL) AS outline_weight, if(shape = 'start', 4, NULL) AS radius_px,
       zoom, center_lat, center_lon
FROM maps, (VALUES ('zones', 'marker'), ('zones', 'circle'), ('anomalies', 'path'),
                   ('anomalies', 'start'), ('normal', 'path')) AS listed(layer, shape)
WHERE map = 'overview' OR (layer != 'normal' AND shape != 'start')"""


def _tile_boundary_crossings(axis: str) -> str:
    endpoints = f"{axis}, {axis} + d{axis}"
    boundaries = (
        f"range(floor(least({endpoints}))::INT + 1, ceil(greatest({endpoints}))::INT)"
    )
    return f"[(border - {axis}) / d{axis} FOR border IN {boundaries}]"


# Split each segment at tile boundaries and assign each part to the tile containing its midpoint.
PATH_MAP_TILES = f"""
WITH projected AS (
    SELECT *, 2 ** zoom * (longitude + 180) / 360 AS x,
           radians(least(greatest(latitude, -85.05), 85.05)) AS clamped,
           2 ** zoom * (1 - asinh(tan(clamped)) / pi()) / 2 AS y
    FROM ({TRAJECTORIES}), (VALUES (10), (11), (12)) AS zooms(zoom)),
steps AS (
    SELECT *, lead(x) OVER w - x AS dx, lead(y) OVER w - y AS dy FROM projected
    WINDOW w AS (PARTITION BY zoom, truck_id, date ORDER BY point_no) QUALIFY dx IS NOT NULL),
cuts AS (
    SELECT *, unnest([0, 1]::DOUBLE[] || {_tile_boundary_crossings("x")} || {_tile_boundary_crossings("y")}) AS t
    FROM steps),
pieces AS (
    SELECT *, lead(t) OVER (PARTITION BY zoom, truck_id, date, point_no ORDER BY t) AS u FROM cuts)
SELECT zoom, least(floor(x + dx * (t + u) / 2), 2 ** zoom - 1)::INT AS tile_x,
       floor(y + dy * (t + u) / 2)::INT AS tile_y, truck_id, date,
       if(is_anomaly, 'anomalies', 'normal') AS layer,
       256 * sum((u - t) * sqrt(dx * dx + dy * dy)) AS length_px
FROM pieces JOIN ({DECISIONS}) USING (truck_id, date) WHERE u > t
GROUP BY ALL HAVING length_px > 0.001"""
