"""DuckDB SQL equivalents of the plans in :mod:`haulwatch.plans.detection`."""

from haulwatch.plans.common_sql import (
    finite_or_null,
    km,
    round_score,
    with_cells,
    with_world_cells,
)
from haulwatch.plans.zones_sql import (
    AUTHORIZED_COVER,
    LOAD_ZONE_CATALOGS,
    PLACES,
    RESTRICTED_COVER,
    SNAPSHOTS,
    covered_cells,
)

IS_RESTRICTED = "restricted_violation != ''"
IS_OFF_HOURS = "(hour < 7 OR hour > 18)"
IS_UNKNOWN_DWELL = "(zone = 'unknown' AND speed_kmh < 5)"
FLAG_COLUMNS = f"""{IS_RESTRICTED} AS is_restricted, coalesce({IS_OFF_HOURS}, false) AS is_off_hours,
    coalesce({IS_UNKNOWN_DWELL}, false) AS is_unknown_dwell"""
DWELL_P90 = "round(quantile_cont(dwell_unknown_pings, 0.9), 6)"
VERDICT_COLUMNS = "is_anomaly, severity, primary_reason, final_score"
FEATURE_COLUMNS = """n_pings, restricted_zone_hit, restricted_ping_count, off_hours_pings,
    dwell_unknown_pings, unique_cells_visited, unique_zones_visited, avg_speed"""


def enriched(pings: str) -> str:
    """Return SQL that enriches the ``pings`` query with cell, zone, hour and date columns."""
    return _with_zones(with_cells(pings), AUTHORIZED_COVER, RESTRICTED_COVER)


def _with_zones(
    indexed_pings: str, authorized_cover: str, restricted_cover: str
) -> str:
    return f"""
    SELECT p.* EXCLUDE (q, r) REPLACE ({finite_or_null("latitude")} AS latitude,
               {finite_or_null("longitude")} AS longitude, {finite_or_null("speed_kmh")} AS speed_kmh),
           coalesce(a.zone, 'unknown') AS zone,
           split_part(coalesce(a.zone, 'unknown'), ':', 1) AS zone_type,
           coalesce(b.zone_name, '') AS restricted_violation,
           hour(ts)::INT AS hour, ts::DATE AS date
    FROM ({indexed_pings}) p
    LEFT JOIN ({authorized_cover}) a ON p.cell = a.cell
    LEFT JOIN ({restricted_cover}) b ON p.cell = b.cell"""


def aggregate_day_features(enriched_pings: str) -> str:
    """Return SQL that aggregates the ``enriched_pings`` query into eight features per truck-day."""
    return f"""
    SELECT truck_id, date, count(*) AS n_pings,
           max(restricted_violation) FILTER ({IS_RESTRICTED}) AS restricted_zone_hit,
           count(*) FILTER ({IS_RESTRICTED}) AS restricted_ping_count,
           count(*) FILTER ({IS_OFF_HOURS}) AS off_hours_pings,
           count(*) FILTER ({IS_UNKNOWN_DWELL}) AS dwell_unknown_pings,
           count(DISTINCT cell) AS unique_cells_visited,
           count(DISTINCT zone) AS unique_zones_visited,
           sign(avg(speed_kmh)) * floor(abs(avg(speed_kmh)) * 10 + 0.5 + 1e-8) / 10 AS avg_speed
    FROM ({enriched_pings}) WHERE truck_id IS NOT NULL AND ts IS NOT NULL GROUP BY truck_id, date"""


def scored(
    day_features: str, p90: str, min_restricted: str = "3", max_off_hours: str = "5"
) -> str:
    """Return SQL that adds scores, severity and reasons to each truck-day in ``day_features``."""
    return f"""
    SELECT *, {round_score("rule")} AS rule_score, {round_score("stat")} AS statistical_score,
           {round_score("score")} AS final_score, score >= 0.55::DOUBLE AS is_anomaly,
           CASE WHEN score >= 0.85::DOUBLE THEN 'high' WHEN score >= 0.55::DOUBLE THEN 'medium'
                WHEN score >= 0.3::DOUBLE THEN 'low' ELSE 'none' END AS severity,
           if(trespassed, 'restricted_zone:' || restricted_zone_hit, NULL) AS restricted_reason,
           if(worked_late, 'off_hours_activity:' || off_hours_pings || '_pings', NULL)
               AS off_hours_reason,
           if(stat > 0.55::DOUBLE,
              'excessive_dwell_unknown:' || dwell_unknown_pings || '_pings', NULL)
               AS dwell_reason,
           coalesce(restricted_reason, off_hours_reason, dwell_reason, 'none') AS primary_reason
    FROM (
        SELECT *, restricted_ping_count >= {min_restricted} AS trespassed,
               off_hours_pings > {max_off_hours} AS worked_late,
               (CASE WHEN trespassed THEN 1 WHEN worked_late THEN 0.85 ELSE 0 END)::DOUBLE AS rule,
               if(dwell_unknown_pings > p90,
                  least(1, 0.5 + 0.25 * (dwell_unknown_pings / greatest(p90, 1) - 1)), 0) AS stat,
               greatest(rule, 0.7::DOUBLE * stat) AS score
        FROM (SELECT *, ({p90})::DOUBLE AS p90 FROM ({day_features})))"""


CELL_INDEX = (
    f"SELECT truck_id, ts, q, r, cell FROM ({with_cells('SELECT * FROM gps_pings')})"
)

ENRICH_PINGS = enriched("SELECT * FROM gps_pings")

PING_FLAGS = f"SELECT truck_id, ts, {FLAG_COLUMNS} FROM ({ENRICH_PINGS})"

ENRICHMENT_COVERAGE = f"""
SELECT count(*) AS n_pings, count(*) FILTER (zone != 'unknown') AS n_authorized,
       100 * n_authorized / nullif(n_pings, 0) AS authorized_pct,
       count(*) FILTER ({IS_RESTRICTED}) AS n_restricted,
       count(*) FILTER (zone != 'unknown' AND {IS_RESTRICTED}) AS n_both,
       count(*) - count(cell) AS n_unplaced
FROM ({ENRICH_PINGS})"""

TRUCK_DAY_FEATURES = aggregate_day_features(ENRICH_PINGS)
TRUCK_DAY_FEATURES_SQL = TRUCK_DAY_FEATURES

FLEET_BASELINE = f"""
SELECT count(*) AS n_truck_days, median(dwell_unknown_pings) AS dwell_unknown_p50,
       {DWELL_P90} AS dwell_unknown_p90,
       round(quantile_cont(dwell_unknown_pings, 0.95), 6) AS dwell_unknown_p95
FROM ({TRUCK_DAY_FEATURES})"""

DECISIONS = f"""
WITH days AS ({TRUCK_DAY_FEATURES}) {scored("FROM days", f"SELECT {DWELL_P90} FROM days")}"""

RULE_SCORES = f"""
SELECT truck_id, date, restricted_ping_count, off_hours_pings, rule_score FROM ({DECISIONS})"""

DWELL_SCORES = f"""
SELECT truck_id, date, dwell_unknown_pings, p90 AS fleet_p90, statistical_score
FROM ({DECISIONS})"""

SCORE_TRUCK_DAYS = f"""
SELECT truck_id, date, rule_score, statistical_score, final_score, severity, is_anomaly,
       primary_reason
FROM ({DECISIONS})"""

DECISION_REASONS = f"""
WITH decisions AS ({DECISIONS})
SELECT truck_id, date, kind,
       (row_number() OVER (PARTITION BY truck_id, date ORDER BY priority))::INT AS reason_no,
       reason, pings, zone, fleet_p90
FROM (SELECT truck_id, date, 1 AS priority, 'restricted_violation' AS kind,
             restricted_reason AS reason, restricted_ping_count AS pings,
             restricted_zone_hit AS zone, NULL AS fleet_p90 FROM decisions
      UNION ALL
      SELECT truck_id, date, 2, 'off_hours', off_hours_reason, off_hours_pings, NULL, NULL
      FROM decisions
      UNION ALL
      SELECT truck_id, date, 3, 'dwell_outlier', dwell_reason, dwell_unknown_pings, NULL, p90
      FROM decisions)
WHERE reason IS NOT NULL"""

_SELECT_AUDIT = f"""
SELECT truck_id, date, is_anomaly, severity, primary_reason, rule_score, statistical_score,
       final_score,
       struct_pack(
           restricted_violation := if(trespassed,
               struct_pack(zone := restricted_zone_hit, ping_count := restricted_ping_count), NULL),
           off_hours := if(worked_late, struct_pack(pings := off_hours_pings), NULL),
           dwell_outlier := if(dwell_reason IS NOT NULL,
               struct_pack(pings := dwell_unknown_pings, fleet_p90 := p90), NULL)) AS evidence,
       {FEATURE_COLUMNS}"""

AUDIT_TRAIL = f"{_SELECT_AUDIT} FROM ({DECISIONS})"
DETECT_ANOMALIES = AUDIT_TRAIL

NIGHTLY_DETECTION = f"""
SELECT truck_id, date, n_pings, unique_cells_visited, {VERDICT_COLUMNS}, n_batches, last_batch
FROM ({DECISIONS})
JOIN (SELECT truck_id, ts::DATE AS date, count(DISTINCT received_at::DATE) AS n_batches,
             max(received_at::DATE) AS last_batch
      FROM gps_pings GROUP BY ALL) USING (truck_id, date)"""

_CATALOG_PLACES = f"""
SELECT *, list_name = 'restricted_zones' AS restricted FROM ({LOAD_ZONE_CATALOGS}) WHERE usable"""

DETECT_PER_FLEET = f"""
WITH cells AS ({covered_cells(_CATALOG_PLACES)}),
owners AS (
    SELECT catalog_id, cell,
           arg_min(zone_type || ':' || zone_name, list_pos) FILTER (NOT restricted) AS label,
           arg_max(zone_name, list_pos) FILTER (restricted) AS barred
    FROM cells GROUP BY ALL),
gps AS (
    SELECT p.*, coalesce(label, 'unknown') AS zone, coalesce(barred, '') AS restricted_violation,
           hour(ts) AS hour, ts::DATE AS date
    FROM ({with_cells("SELECT * FROM gps_pings JOIN trucks USING (truck_id)")}) p
    ASOF LEFT JOIN ({SNAPSHOTS}) s ON p.fleet_id = s.fleet_id AND p.ts >= s.saved_at
    LEFT JOIN owners o ON o.catalog_id = s.catalog_id AND o.cell = p.cell
    WHERE p.fleet_id IS NOT NULL),
days AS (SELECT * FROM ({aggregate_day_features("FROM gps")}) JOIN trucks USING (truck_id)),
baselines AS (SELECT fleet_id, {DWELL_P90} AS fleet_p90 FROM days GROUP BY fleet_id)
SELECT truck_id, date, fleet_id, n_pings, restricted_ping_count, off_hours_pings,
       dwell_unknown_pings, fleet_p90, {VERDICT_COLUMNS}
FROM ({scored("FROM days JOIN baselines USING (fleet_id)", "fleet_p90")})"""

TRAILING_BASELINE_SCORES = f"""
WITH days AS ({TRUCK_DAY_FEATURES}),
baselines AS (
    SELECT d.date, count(truck_id) AS history_days, coalesce({DWELL_P90}, 5) AS dwell_unknown_p90
    FROM (SELECT DISTINCT date FROM days) d
    LEFT JOIN days h ON h.date BETWEEN d.date - 7 AND d.date - 1
    GROUP BY d.date)
SELECT truck_id, date, history_days, dwell_unknown_p90, statistical_score, final_score, severity,
       is_anomaly, primary_reason
FROM ({scored("FROM days JOIN baselines USING (date)", "dwell_unknown_p90")})"""

_SCORED_PASS = scored(
    "FROM passes",
    "round(quantile_cont(dwell_unknown_pings, 0.9) OVER (PARTITION BY round_no), 6)",
)

PURGED_FLEET_BASELINE = f"""
WITH RECURSIVE passes AS (
    SELECT 1 AS round_no, {FEATURE_COLUMNS} FROM ({TRUCK_DAY_FEATURES})
    UNION ALL
    SELECT round_no + 1, {FEATURE_COLUMNS} FROM ({_SCORED_PASS})
    QUALIFY bool_or(is_anomaly) OVER () AND NOT is_anomaly)
SELECT round_no, count(*) AS n_truck_days, max(p90) AS dwell_unknown_p90,
       count(*) FILTER (is_anomaly) AS n_removed, round_no = max(round_no) OVER () AS is_final
FROM ({_SCORED_PASS}) GROUP BY round_no"""

_WORLDWIDE_PINGS = _with_zones(
    "FROM indexed",
    """SELECT DISTINCT ON (cell) cell, zone_type || ':' || zone_name AS zone
       FROM reached WHERE NOT restricted ORDER BY cell, list_rank, zone_id""",
    """SELECT DISTINCT ON (cell) cell, zone_name
       FROM reached WHERE restricted ORDER BY cell, zone_id DESC""",
)

# Instead of precomputing zone covers, range-join visited cells to zones on latitude and filter by distance.
_WORLDWIDE_DECISIONS = f"""
WITH indexed AS ({with_world_cells("FROM gps_pings")}),
reached AS (
    SELECT v.cell, zone_id, zone_name, zone_type, restricted, list_rank
    FROM (SELECT DISTINCT cell, centre_lat, centre_lon FROM indexed) v
    JOIN ({with_world_cells(PLACES, "lat", "lon")}) z
        ON v.centre_lat BETWEEN lat - 0.02 AND lat + 0.02
    WHERE v.cell = z.cell
       OR pi() * {km("lat", "lon", "v.centre_lat", "v.centre_lon")} ** 2 / (0.3 * 0.2 * sqrt(3))
          <= CASE WHEN NOT restricted THEN 37 WHEN radius_km < 1 THEN 7 ELSE 19 END),
days AS ({aggregate_day_features(_WORLDWIDE_PINGS)})
{scored("FROM days", f"SELECT {DWELL_P90} FROM days")}"""

WORLDWIDE_AUDIT_TRAIL = f"{_SELECT_AUDIT} FROM ({_WORLDWIDE_DECISIONS})"

GRID_SENSITIVE_DAYS = f"""
SELECT truck_id, date, h.severity, h.restricted_ping_count, h.dwell_unknown_pings,
       w.severity AS worldwide_severity, w.restricted_ping_count AS worldwide_restricted_ping_count,
       w.dwell_unknown_pings AS worldwide_dwell_unknown_pings
FROM ({DECISIONS}) h JOIN ({_WORLDWIDE_DECISIONS}) w USING (truck_id, date)
WHERE h.severity != w.severity"""
