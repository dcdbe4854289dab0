"""DuckDB reference queries for the plans in :mod:`haulwatch.plans.user_queries`."""

from haulwatch.plans.common_sql import cell_id, km, steps, with_cells
from haulwatch.plans.detection_sql import ENRICH_PINGS, IS_UNKNOWN_DWELL
from haulwatch.plans.zones_sql import PLACES

SQL_ZONE_RINGS = f"""
WITH rings AS (
    SELECT zone_id, zone_name, lat, lon, {steps("a", "b")}::INT AS ring,
           {cell_id("q + a", "r + b")} AS cell
    FROM ({with_cells(PLACES, "lat", "lon")}), range(-6, 7) AS qs(a), range(-6, 7) AS rs(b)
    WHERE NOT restricted AND ring <= 6)
SELECT zone_id, ring, zone_name, count(zone) AS n_pings,
       count(*) FILTER (speed_kmh < 5) AS n_standing,
       count(*) FILTER ({IS_UNKNOWN_DWELL}) AS n_unknown_dwell,
       avg({km("latitude", "longitude", "lat", "lon")}) FILTER (zone IS NOT NULL) AS mean_km
FROM rings LEFT JOIN ({ENRICH_PINGS}) USING (cell) GROUP BY zone_id, ring, zone_name"""

SQL_ENRICH_PINGS = ENRICH_PINGS
