"""Per-stage and end-to-end detection queries: cells, zones, features, baseline and decisions."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.functions.columns import round_mean
from haulwatch.functions.worldgrid import WorldGrid
from haulwatch.jobs.detection import run_detection
from haulwatch.jobs.loading import store_enriched_pings
from haulwatch.jobs.nightly import NightlyDetection
from haulwatch.operators import baselines, enrich, features, scoring
from haulwatch.operators.catalogs import nest_catalogs
from haulwatch.parallel import run_in_parallel
from haulwatch.plans.fleet import Fleet
from haulwatch.sources.catalog_files import write_catalog
from haulwatch.sources.datasets import DECISIONS, PINGS
from haulwatch.sources.schemas import DAY_KEY, FIX_COLUMNS, VERDICT_COLUMNS
from haulwatch.sources.tables import table_path, write_table
from haulwatch.sources.workspace import new_scratch_path


def cell_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each ping's hex cell as axial coordinates and a cell id."""
    indexed = enrich.index_cells(Fleet(spark, tables_dir).pings)
    return indexed.select("truck_id", "ts", "q", "r", "cell")


def enrich_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every ping with its cell, zones, hour and date, preserving any extra columns."""
    pings = PINGS.read(spark, table_path(tables_dir, "gps_pings"))
    zone_index = Fleet(spark, tables_dir).index
    return store_enriched_pings(pings, zone_index, new_scratch_path(spark, "enriched"))


def ping_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each ping's restricted-zone, off-hours and unknown-location dwell flags."""
    flagged = enrich.with_ping_flags(Fleet(spark, tables_dir).enriched)
    return flagged.select("truck_id", "ts", *enrich.ping_flags())


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row counting the pings in authorized zones, restricted zones, both or neither."""
    return Fleet(spark, tables_dir).enriched.agg(*enrich.coverage_measures())


def truck_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the eight features per truck-day and register enriched pings as the ``gps`` view."""
    fleet = Fleet(spark, tables_dir)
    features.register_pings_view(fleet.enriched)
    return fleet.features


def truck_day_features_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute truck-day features with ``spark.sql``, as an example of a custom query on ``gps``."""
    features.register_pings_view(Fleet(spark, tables_dir).enriched)
    flags = enrich.ping_flags()
    return spark.sql(f"""
        SELECT truck_id, date,
               count(*) AS n_pings,
               {features.RESTRICTED_ZONE_HIT} AS restricted_zone_hit,
               count_if({flags["is_restricted"]}) AS restricted_ping_count,
               count_if({flags["is_off_hours"]}) AS off_hours_pings,
               count_if({flags["is_unknown_dwell"]}) AS dwell_unknown_pings,
               count(DISTINCT cell) AS unique_cells_visited,
               count(DISTINCT zone) AS unique_zones_visited,
               {round_mean("avg(speed_kmh)")} AS avg_speed
        FROM gps
        WHERE {features.HAS_DAY}
        GROUP BY ALL
        """)


def fleet_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row with the exact p50, p90 and p95 of daily dwell at unknown locations."""
    return scoring.fleet_baseline(Fleet(spark, tables_dir).counts)


def rule_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each truck-day using only the two hard rules, which need no baseline."""
    scored = scoring.score_truck_days(Fleet(spark, tables_dir).counts, baseline={})
    return scored.select(
        *DAY_KEY, "restricted_ping_count", "off_hours_pings", "rule_score"
    )


def dwell_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each truck-day's dwell outlier score with the underlying ping count and fleet p90."""
    decisions = Fleet(spark, tables_dir).decisions
    return decisions.select(
        *DAY_KEY, "dwell_unknown_pings", "fleet_p90", "statistical_score"
    )


def score_truck_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each truck-day's three scores, severity, anomaly flag and primary reason."""
    return Fleet(spark, tables_dir).decisions.select(
        *DAY_KEY,
        "rule_score",
        "statistical_score",
        "final_score",
        "severity",
        "is_anomaly",
        "primary_reason",
    )


def decision_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every reason triggered for each truck-day, with its evidence."""
    return scoring.decision_reasons(Fleet(spark, tables_dir).decisions)


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each truck-day's anomaly decision with its evidence and features."""
    return scoring.audit_trail(Fleet(spark, tables_dir).audited_decisions)


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the file-based detection job on the tables and read back its decisions."""
    fleet = Fleet(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "detection")
    pings_path, zones_path = run_in_parallel(
        spark,
        lambda: PINGS.write(fleet.pings.select(*FIX_COLUMNS), scratch_dir),
        lambda: write_catalog(nest_catalogs(fleet.places), scratch_dir),
    )
    run = run_detection(spark, pings_path, zones_path, scratch_dir)
    return DECISIONS.read(spark, run.decisions_path)


def nightly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all but the last nightly batch, run that one incrementally, and return decisions."""
    fleet = Fleet(spark, tables_dir)
    job = NightlyDetection(spark, new_scratch_path(spark, "nightly"))
    for batch in job.pending_batches(fleet.pings)[-2:]:
        job.run(fleet.pings, fleet.index, complete_until=batch)
    return job.decisions().select(
        *DAY_KEY,
        "n_pings",
        "unique_cells_visited",
        *VERDICT_COLUMNS,
        "n_batches",
        "last_batch",
    )


def detect_per_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each fleet with its own catalogs and baseline; write decisions partitioned by fleet."""
    fleet = Fleet(spark, tables_dir)
    trucks = fleet.table("trucks")
    catalog_versions = fleet.table("zone_catalogs")
    decisions = baselines.score_per_fleet(fleet.pings, trucks, catalog_versions).select(
        *DAY_KEY, "fleet_id", *features.PING_COUNTS, "fleet_p90", *VERDICT_COLUMNS
    )
    return write_table(
        decisions, new_scratch_path(spark, "fleets"), "fleet_decisions", ["fleet_id"]
    )


def trailing_baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score truck-days against the fleet's previous seven dates, so later days have no effect."""
    return baselines.score_against_history(Fleet(spark, tables_dir).counts).selectExpr(
        *DAY_KEY,
        "history_days",
        "fleet_p90 AS dwell_unknown_p90",
        "statistical_score",
        "final_score",
        "severity",
        "is_anomaly",
        "primary_reason",
    )


def purged_fleet_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove flagged days until none remain, returning the dwell baseline after each iteration."""
    return baselines.trim_baseline_outliers(Fleet(spark, tables_dir).counts)


def worldwide_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the audit trail using the worldwide grid, whose cell size is consistent everywhere."""
    return scoring.audit_trail(Fleet(spark, tables_dir, WorldGrid()).audited_decisions)


def grid_sensitive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find truck-days whose severity differs on the worldwide grid because of cell boundaries."""
    compare_columns = ["severity", "restricted_ping_count", "dwell_unknown_pings"]
    regional = Fleet(spark, tables_dir).decisions.select(*DAY_KEY, *compare_columns)
    worldwide = Fleet(spark, tables_dir, WorldGrid()).decisions.selectExpr(
        *DAY_KEY, *(f"{name} AS worldwide_{name}" for name in compare_columns)
    )
    return regional.join(worldwide, DAY_KEY).filter("severity != worldwide_severity")
