"""Jobs that publish zone catalogs, load saved catalogs and maintain zone history."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.operators import catalogs
from haulwatch.sources import schemas
from haulwatch.sources.catalog_files import read_fleet_catalogs, write_fleet_catalogs
from haulwatch.sources.folders import join_path
from haulwatch.sources.incremental import BatchLog, KeyedTable
from haulwatch.sources.tables import write_table

_HISTORY_SCHEMA = (
    "fleet_id bigint, list_name string, zone_name string, valid_from timestamp_ntz,"
    " valid_to timestamp_ntz, zone_type string, lat double, lon double, radius_km double"
)


def publish_catalogs(places: DataFrame, output_dir: str) -> DataFrame:
    """Write one JSON catalog per fleet and return the entries read back from those files."""
    path = write_fleet_catalogs(
        catalogs.nest_catalogs(places, per=["fleet_id"]), output_dir
    )
    return catalogs.unnest_catalogs(
        read_fleet_catalogs(places.sparkSession, path), ["fleet_id"]
    )


def load_catalogs(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write ``catalog_entries`` and ``quarantined_catalogs``, and return the entries."""
    parsed = catalogs.parse_saves(snapshots)
    malformed = parsed.filter("NOT readable").select(*snapshots.columns)
    write_table(malformed, output_dir, "quarantined_catalogs")
    return write_table(catalogs.saved_entries(parsed), output_dir, "catalog_entries")


class ZoneHistory:
    """A persisted history of zone versions and their validity intervals (SCD Type 2).

    Catalog snapshots are stored alongside the history, and each merge rebuilds only the affected
    fleets from them. Late, out-of-order and duplicate snapshots are therefore safe to merge.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self._saves = KeyedTable(
            spark,
            join_path(store_dir, "catalog_saves"),
            schemas.CATALOG_SAVES_SCHEMA,
            ["catalog_id"],
        )
        self._history = BatchLog(
            spark, join_path(store_dir, "zone_history"), _HISTORY_SCHEMA
        )

    def read(self) -> DataFrame:
        return self._history.read_latest()

    def merge(self, snapshots: DataFrame) -> None:
        self._saves.upsert(snapshots)
        affected_snapshots = self._saves.read().join(snapshots, "fleet_id", "left_semi")
        rebuilt_history = catalogs.zone_history(
            catalogs.parse_saves(affected_snapshots)
        )
        unchanged_history = self.read().join(snapshots, "fleet_id", "left_anti")
        self._history.write(
            unchanged_history.unionByName(rebuilt_history), self._history.next_number()
        )
