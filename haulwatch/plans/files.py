"""Plans for upload ingestion, exports and file format round trips."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from haulwatch.jobs.dataset import export_dataset, profile_dataset
from haulwatch.jobs.loading import ingest_upload_lines
from haulwatch.jobs.retention import apply_retention
from haulwatch.jobs.uploads import DecisionStore, TrackStore
from haulwatch.operators.catalogs import nest_catalogs, unnest_catalogs
from haulwatch.operators.scoring import audit_trail
from haulwatch.plans.fleet import Fleet
from haulwatch.sources.catalog_files import read_catalog, write_catalog
from haulwatch.sources.datasets import DECISIONS, ENRICHED_PINGS, LABELS, PINGS, Dataset
from haulwatch.sources.ping_store import PingStore
from haulwatch.sources.schemas import FIX_COLUMNS
from haulwatch.sources.workspace import new_scratch_path
from haulwatch.streaming.replay import ReplaySource

_STORED_BATCHES = 4


def ingest_ping_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate uploaded CSV lines, store the valid records and return each line's status."""
    lines = Fleet(spark, tables_dir).table("upload_lines")
    return ingest_upload_lines(lines, new_scratch_path(spark, "uploads"))


def merge_ping_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the live tracks, upsert the uploads and return every ping with its merge outcome."""
    fleet = Fleet(spark, tables_dir)
    track_store = TrackStore(spark, new_scratch_path(spark, "tracks"))
    track_store.start(fleet.tracks)
    track_store.merge_uploads(fleet.table("upload_lines"))
    return track_store.read().drop("date")


def rescore_after_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the live tracks, upsert the uploads and return old and new scores for changed days."""
    fleet = Fleet(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "backfill")
    track_store = TrackStore(spark, scratch_dir)
    decision_store = DecisionStore(spark, scratch_dir, fleet.index)
    track_store.start(fleet.tracks)
    decision_store.start(track_store.read())
    track_store.merge_uploads(fleet.table("upload_lines"))
    return decision_store.rescore(track_store)


def ping_store_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store pings in arrival order, expire old ones not held as evidence and count by date."""
    fleet = Fleet(spark, tables_dir)
    store = PingStore(spark, new_scratch_path(spark, "store"))
    _, batch_no_col = ReplaySource(fleet.pings).deliveries(_STORED_BATCHES)
    for batch_no in range(_STORED_BATCHES):
        store.append(fleet.pings.filter(batch_no_col == batch_no))
    as_of_date = fleet.pings.selectExpr("date(max(received_at))").first()[0]
    return apply_retention(store, fleet.alerts, as_of_date or datetime.date.today())


def export_fleet_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the detection input files and return a single-row data profile."""
    fleet = Fleet(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "dataset")
    export_dataset(fleet.pings, fleet.table("day_labels"), fleet.places, scratch_dir)
    return profile_dataset(spark, scratch_dir)


def pings_through_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the pings through CSV."""
    return _round_trip_csv(PINGS, Fleet(spark, tables_dir).pings.select(*FIX_COLUMNS))


def labels_through_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the labels through CSV."""
    return _round_trip_csv(LABELS, Fleet(spark, tables_dir).table("day_labels"))


def enriched_pings_through_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the enriched pings through CSV."""
    return _round_trip_csv(
        ENRICHED_PINGS, Fleet(spark, tables_dir).enriched.drop("received_at")
    )


def decisions_through_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the decisions, including their evidence, through CSV."""
    return _round_trip_csv(
        DECISIONS, audit_trail(Fleet(spark, tables_dir).audited_decisions)
    )


def zones_through_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip all valid zones through a single JSON catalog and return the flattened entries."""
    catalog = nest_catalogs(Fleet(spark, tables_dir).places)
    path = write_catalog(catalog, new_scratch_path(spark, "catalog"))
    return unnest_catalogs(read_catalog(spark, path))


def _round_trip_csv(dataset: Dataset, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return dataset.read(spark, dataset.write(df, new_scratch_path(spark, dataset.name)))
