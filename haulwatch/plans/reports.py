"""Plans that summarize decisions, features and raw telemetry."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.operators import cells, enrich, quality, reports, sketches
from haulwatch.plans.fleet import Fleet
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.tables import write_table
from haulwatch.sources.workspace import new_scratch_path


def decision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a single row of total, flagged and per-severity decision counts."""
    return reports.decision_summary(Fleet(spark, tables_dir).decisions)


def flagged_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return flagged truck-days with their severity, score and primary reason."""
    flagged = Fleet(spark, tables_dir).decisions.filter("is_anomaly")
    return flagged.select(*DAY_KEY, "severity", "final_score", "primary_reason")


def first_high_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first three high-severity truck-days by truck and date, as report examples."""
    return reports.first_high_days(Fleet(spark, tables_dir).decisions)


def repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most frequently flagged trucks in each fleet."""
    fleet = Fleet(spark, tables_dir)
    return reports.repeat_offenders(fleet.decisions, fleet.table("trucks"))


def fleet_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate decisions by fleet and week, with subtotals, for a dashboard."""
    fleet = Fleet(spark, tables_dir)
    return reports.fleet_weekly_rollup(fleet.decisions, fleet.table("trucks"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute week-over-week drift per feature to detect a stale baseline or model."""
    return reports.feature_drift(Fleet(spark, tables_dir).features)


def ping_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a single row with the counts of pings, distinct trucks and distinct dates."""
    return quality.ping_profile(Fleet(spark, tables_dir).pings)


def telemetry_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report data quality issues per tracker, including unregistered and non-reporting trucks."""
    fleet = Fleet(spark, tables_dir)
    return quality.telemetry_quality(fleet.pings, fleet.table("trucks"))


def cell_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand each visited cell to its radius-1 disk (seven cells) to form the fleet's corridor."""
    visited = (
        enrich.index_cells(Fleet(spark, tables_dir).pings)
        .select("cell")
        .distinct()
        .dropna()
    )
    return cells.cell_neighbours(visited, steps=1)


def cell_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate traffic and unknown-location dwell per hex cell for a heat map."""
    return cells.cell_heatmap(Fleet(spark, tables_dir).enriched)


def approx_fleet_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct truck and cell counts from the sketches alone."""
    daily_sketches = sketches.daily_coverage_sketches(Fleet(spark, tables_dir).pings)
    stored_sketches = write_table(
        daily_sketches, new_scratch_path(spark, "coverage"), "daily_sketches"
    )
    return sketches.fleet_coverage(stored_sketches)


def approx_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate driving speed percentiles by zone type and hour."""
    return sketches.speed_percentiles(Fleet(spark, tables_dir).enriched)


def approx_dwell_hot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the heavy-hitter cells that account for a large share of unknown-location dwell."""
    return sketches.dwell_hot_cells(Fleet(spark, tables_dir).enriched)
