"""DuckDB SQL equivalents of the queries in :mod:`haulwatch.plans.zones`."""

from haulwatch.plans.common_sql import (
    CENTRE_LAT,
    CENTRE_LON,
    cell_id,
    finite_or_null,
    km,
    steps,
    valid_position,
    with_cells,
)

PLACES = f"""
SELECT *, list_name = 'restricted_zones' AS restricted,
       list_position(['depot', 'construction_sites', 'quarries', 'disposal_zones',
                      'restricted_zones'], list_name) AS list_rank
FROM zones WHERE list_rank IS NOT NULL AND {valid_position("lat", "lon")}"""


def covered_cells(zones_query: str, rings: int = 3) -> str:
    """Build a query that expands each zone into one row per grid cell it covers."""
    return f"""
    SELECT * EXCLUDE (q, r, cell, a, b), {cell_id("q + a", "r + b")} AS cell
    FROM ({with_cells(zones_query, "lat", "lon")}), range(-3, 4) AS qs(a), range(-3, 4) AS rs(b)
    WHERE {steps("a", "b")}
          <= CASE WHEN NOT restricted THEN {rings} WHEN radius_km < 1 THEN 1 ELSE 2 END"""


AUTHORIZED_COVER = f"""
SELECT DISTINCT ON (cell) cell, zone_id, zone_type || ':' || zone_name AS zone
FROM ({covered_cells(PLACES)}) WHERE NOT restricted ORDER BY cell, list_rank, zone_id"""

RESTRICTED_COVER = f"""
SELECT DISTINCT ON (cell) cell, zone_id, zone_name
FROM ({covered_cells(PLACES)}) WHERE restricted ORDER BY cell, zone_id DESC"""

AUTHORIZED_LOCATIONS = f"""
SELECT (row_number() OVER (ORDER BY list_rank, zone_id) - 1)::INT AS list_pos,
       zone_name, zone_type, lat, lon
FROM ({PLACES}) WHERE NOT restricted"""

ZONE_OVERLAPS = f"""
WITH cells AS ({covered_cells(PLACES)})
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b,
       CASE WHEN a.restricted AND b.restricted THEN 'restricted'
            WHEN a.restricted OR b.restricted THEN 'mixed' ELSE 'authorized' END AS kind,
       count(*)::INT AS n_shared_cells,
       CASE kind WHEN 'restricted' THEN b.zone_id
                 WHEN 'authorized' THEN if(a.list_rank <= b.list_rank, a.zone_id, b.zone_id)
       END AS winner_id
FROM cells a JOIN cells b ON a.cell = b.cell AND a.zone_id < b.zone_id
GROUP BY a.zone_id, b.zone_id, a.restricted, b.restricted, a.list_rank, b.list_rank"""


def _catalog_entries(fleet_id_expr: str) -> str:
    return f"""
    WITH places AS ({PLACES})
    SELECT {fleet_id_expr} AS fleet_id, key AS list_name,
           (row_number() OVER (PARTITION BY {fleet_id_expr}, key ORDER BY list_rank, zone_id) - 1)::INT
               AS list_pos,
           zone_name, zone_type, lat, lon,
           if(restricted, {finite_or_null("radius_km")}, NULL) AS radius_km
    FROM (SELECT *, list_name AS key FROM places
          UNION ALL SELECT *, 'authorized_locations' FROM places WHERE NOT restricted)
    QUALIFY key != 'depot' OR list_pos = 0"""


PUBLISH_ZONE_CATALOGS = _catalog_entries("fleet_id")
COMBINED_CATALOG_ENTRIES = (
    f"SELECT * EXCLUDE (fleet_id) FROM ({_catalog_entries('NULL')})"
)

PARSEABLE_CATALOGS = """
SELECT * FROM (SELECT *, if(json_valid(catalog_json), catalog_json, NULL) AS doc FROM zone_catalogs)
WHERE json_type(doc, '$.authorized_locations') = 'ARRAY'
  AND json_type(doc, '$.restricted_zones') = 'ARRAY'"""


def json_string(doc: str, key: str) -> str:
    return f"if(json_type({doc}, '$.{key}') = 'VARCHAR', {doc} ->> '$.{key}', NULL)"


def json_number(doc: str, key: str) -> str:
    return f"""if(json_type({doc}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast({doc} ->> '$.{key}' AS DOUBLE), NULL)"""


LOAD_ZONE_CATALOGS = f"""
SELECT catalog_id, list_name, (n - 1)::INT AS list_pos, fleet_id, saved_at,
       {json_string("entry", "name")} AS zone_name, {json_string("entry", "type")} AS zone_type,
       {json_number("entry", "lat")} AS lat, {json_number("entry", "lon")} AS lon,
       {json_number("entry", "radius_km")} AS radius_km,
       coalesce(zone_name != '' AND zone_type != '', false) AND {valid_position("lat", "lon")} AS usable
FROM ({PARSEABLE_CATALOGS}),
     unnest(['authorized_locations', 'restricted_zones']) AS lists(list_name),
     unnest(json_extract(doc, list_name)::JSON[]) WITH ORDINALITY AS entries(entry, n)"""

SNAPSHOTS = f"""
SELECT fleet_id, saved_at, max(catalog_id) AS catalog_id,
       lag(saved_at) OVER w AS previous_at, lead(saved_at) OVER w AS next_at
FROM ({PARSEABLE_CATALOGS}) GROUP BY fleet_id, saved_at
WINDOW w AS (PARTITION BY fleet_id ORDER BY saved_at)"""

ZONE_HISTORY = f"""
WITH held AS (
    SELECT e.*, previous_at, next_at, (zone_type, lat, lon, radius_km) AS version
    FROM ({LOAD_ZONE_CATALOGS}) e JOIN ({SNAPSHOTS}) USING (catalog_id)
    WHERE usable
    QUALIFY list_pos = min(list_pos) OVER (PARTITION BY catalog_id, list_name, zone_name)),
marked AS (
    SELECT *, lag(saved_at) OVER w IS DISTINCT FROM previous_at
              OR lag(version) OVER w IS DISTINCT FROM version AS opens
    FROM held WINDOW w AS (PARTITION BY fleet_id, list_name, zone_name ORDER BY saved_at)),
spells AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY fleet_id, list_name, zone_name ORDER BY saved_at)
              AS spell
    FROM marked)
SELECT fleet_id, list_name, zone_name, min(saved_at) AS valid_from,
       last(next_at ORDER BY saved_at) AS valid_to, zone_type, lat, lon, radius_km
FROM spells GROUP BY fleet_id, list_name, zone_name, spell, zone_type, lat, lon, radius_km"""

RADIUS_GEOFENCE_AUDIT = f"""
WITH circles AS (
    SELECT * FROM ({with_cells(PLACES, "lat", "lon")})
    WHERE restricted AND isfinite(radius_km) AND radius_km >= 0),
pairs AS (
    SELECT zone_id, {km("latitude", "longitude", "lat", "lon")} <= radius_km AS in_circle,
           {steps("p.q - z.q", "p.r - z.r")} <= if(radius_km < 1, 1, 2) AS in_cells
    FROM circles z, ({with_cells(f"SELECT * FROM gps_pings WHERE {valid_position()}")}) p)
SELECT zone_id, zone_name, radius_km,
       count(*) FILTER (in_circle AND in_cells) AS n_both,
       count(*) FILTER (in_circle AND NOT in_cells) AS n_circle_only,
       count(*) FILTER (in_cells AND NOT in_circle) AS n_cells_only,
       n_both / nullif(n_both + n_circle_only, 0) AS cell_recall
FROM circles LEFT JOIN (SELECT * FROM pairs WHERE in_circle OR in_cells) USING (zone_id)
GROUP BY zone_id, zone_name, radius_km"""

_FENCE_EDGES = f"""
SELECT fence_id, zone_id, ring[i].lat AS lat, ring[i].lon AS lon,
       ring[i % len(ring) + 1].lat AS next_lat, ring[i % len(ring) + 1].lon AS next_lon
FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM geofences
      WHERE len(ring) >= 3 AND list_bool_and([{valid_position("v.lat", "v.lon")} FOR v IN ring]))"""

_CROSSES_RAY = """
latitude >= least(lat, next_lat) AND latitude < greatest(lat, next_lat)
AND longitude < lon + (next_lon - lon) * (latitude - lat) / (next_lat - lat)"""

POLYGON_GEOFENCE_HITS = f"""
WITH pings AS (
    SELECT truck_id, ts, latitude, longitude, count(*) AS copies FROM gps_pings
    WHERE truck_id IS NOT NULL AND ts IS NOT NULL AND {valid_position()} GROUP BY ALL),
inside AS (
    SELECT fence_id, zone_id, pings.* FROM pings JOIN ({_FENCE_EDGES}) ON {_CROSSES_RAY}
    GROUP BY ALL HAVING count(*) % 2 = 1)
SELECT fence_id, truck_id, ts::DATE AS date, zone_id, sum(copies)::BIGINT AS n_pings,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM inside GROUP BY ALL"""

POLYGON_COVER = f"""
WITH edges AS ({_FENCE_EDGES}),
corners AS ({with_cells("SELECT * FROM edges", "lat", "lon")}),
centres AS (
    SELECT fence_id, {cell_id()} AS cell, {CENTRE_LAT} AS latitude, {CENTRE_LON} AS longitude
    FROM (SELECT fence_id, range(min(q) - 1, max(q) + 2) AS qs, range(min(r) - 1, max(r) + 2) AS rs
          FROM corners GROUP BY fence_id), unnest(qs) AS a(q), unnest(rs) AS b(r))
SELECT fence_id, cell, zone_id, bool_or(inside) AS centre_inside
FROM (SELECT fence_id, cell, zone_id, true AS inside
      FROM centres JOIN edges USING (fence_id) WHERE {_CROSSES_RAY}
      GROUP BY ALL HAVING count(*) % 2 = 1
      UNION ALL SELECT fence_id, cell, zone_id, false FROM corners)
GROUP BY ALL"""
