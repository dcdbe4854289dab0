"""Explicit schemas as DDL strings. Schemas are never inferred from data."""

DAY_KEY = ["truck_id", "date"]

FIX = "truck_id string, ts timestamp_ntz, latitude double, longitude double, speed_kmh double"
FIX_COLUMNS = ["truck_id", "ts", "latitude", "longitude", "speed_kmh"]
PINGS = f"{FIX}, received_at timestamp_ntz"

ENRICHMENT = "cell bigint, zone string, zone_type string, restricted_violation string, hour int, date date"
ENRICHMENT_COLUMNS = [
    "cell",
    "zone",
    "zone_type",
    "restricted_violation",
    "hour",
    "date",
]

FEATURES = (
    "n_pings bigint, restricted_zone_hit string, restricted_ping_count bigint,"
    " off_hours_pings bigint, dwell_unknown_pings bigint, unique_cells_visited bigint,"
    " unique_zones_visited bigint, avg_speed double"
)
FEATURE_COLUMNS = [
    "n_pings",
    "restricted_zone_hit",
    "restricted_ping_count",
    "off_hours_pings",
    "dwell_unknown_pings",
    "unique_cells_visited",
    "unique_zones_visited",
    "avg_speed",
]
COUNT_COLUMNS = [
    c for c in FEATURE_COLUMNS if c not in ("restricted_zone_hit", "avg_speed")
]

BASELINE = (
    "n_truck_days bigint, dwell_unknown_p50 double, dwell_unknown_p90 double,"
    " dwell_unknown_p95 double"
)
EVIDENCE = (
    "struct<restricted_violation:struct<zone:string,ping_count:bigint>,"
    "off_hours:struct<pings:bigint>,dwell_outlier:struct<pings:bigint,fleet_p90:double>>"
)
VERDICT_COLUMNS = ["is_anomaly", "severity", "primary_reason", "final_score"]
DECISIONS = (
    "truck_id string, date date, is_anomaly boolean, severity string, primary_reason string,"
    " rule_score double, statistical_score double, final_score double,"
    f" evidence {EVIDENCE}, {FEATURES}"
)

LABELS = "truck_id string, label_date string, is_anomaly boolean, anomaly_type string"
REVIEWS = (
    "review_id bigint, truck_id string, work_date date, verdict string, reviewer string,"
    " reviewed_at timestamp_ntz, note string"
)
FEED_MESSAGES_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"
CATALOG_SAVES_SCHEMA = (
    "catalog_id bigint, fleet_id bigint, saved_at timestamp_ntz, catalog_json string"
)

CATALOG_ENTRY_TYPE = (
    "struct<name:string,lat:double,lon:double,type:string,radius_km:double>"
)
CATALOG_SCHEMA = (
    f"depot {CATALOG_ENTRY_TYPE}, construction_sites array<{CATALOG_ENTRY_TYPE}>,"
    f" quarries array<{CATALOG_ENTRY_TYPE}>, disposal_zones array<{CATALOG_ENTRY_TYPE}>,"
    f" restricted_zones array<{CATALOG_ENTRY_TYPE}>, authorized_locations array<{CATALOG_ENTRY_TYPE}>,"
    " work_hours struct<start:int,end:int>"
)

TABLE_SCHEMAS = {
    "gps_pings": PINGS,
    "upload_lines": "line_id bigint, file_name string, line_no int, raw_line string",
    "feed_messages": FEED_MESSAGES_SCHEMA,
    "trucks": "truck_id string, fleet_id bigint, tracker_model string",
    "day_labels": LABELS,
    "alert_reviews": REVIEWS,
    "route_plans": (
        "plan_id bigint, truck_id string, plan_date date,"
        " stops array<struct<zone_name:string,lat:double,lon:double>>"
    ),
    "zones": (
        "zone_id bigint, fleet_id bigint, list_name string, zone_name string, zone_type string,"
        " lat double, lon double, radius_km double"
    ),
    "zone_catalogs": CATALOG_SAVES_SCHEMA,
    "geofences": "fence_id bigint, zone_id bigint, ring array<struct<lat:double,lon:double>>",
}
