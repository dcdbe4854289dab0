"""Job that imports tracker CSV exports with varying timestamp formats."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from haulwatch.functions.columns import aliased_columns
from haulwatch.functions.parsing import parse_wall_clock
from haulwatch.operators.enrich import with_finite_measures
from haulwatch.operators.ingest import MEASURES
from haulwatch.parallel import run_in_parallel
from haulwatch.sources.csv_files import read_csv
from haulwatch.sources.tables import write_table
from haulwatch.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

STATUSES = ("parsed", "missing", "unreadable")

_EXPORT_SCHEMA = "truck_id string, timestamp string, latitude double, longitude double, speed_kmh double"


@dataclass(frozen=True)
class ImportResult:
    """The stored pings, the quarantined records, and the record counts by status."""

    pings: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]

    def records(self) -> DataFrame:
        """Return the union of the imported pings and the quarantined records."""
        return self.pings.drop("date").unionByName(self.quarantined)


def import_exports(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    table: str = "imported_pings",
    multiline: bool = False,
) -> ImportResult:
    """Load CSV files with headers into the date-partitioned Parquet ``table`` in ``output_dir``.

    Timestamps are parsed as wall-clock times, year first with dashes or slashes, ignoring any ``Z``
    or UTC offset. Records with a ``missing`` or ``unreadable`` timestamp go to ``TABLE_quarantine``
    with that status and the raw value. Both tables are overwritten. Raises ``ValueError``, before
    writing either table, if timestamps are present but none can be parsed.
    """
    raw_records = with_finite_measures(
        read_csv(spark, export_dir, _EXPORT_SCHEMA, multiline=multiline)
    )
    status = """CASE WHEN raw_timestamp IS NULL THEN 'missing'
        WHEN ts IS NULL THEN 'unreadable' ELSE 'parsed' END"""
    timestamp_columns = aliased_columns(
        raw_timestamp="nullif(timestamp, '')", ts=parse_wall_clock("timestamp")
    )
    observation = Observation()
    validated = (
        raw_records.select("truck_id", *timestamp_columns, *MEASURES)
        .select(
            "truck_id",
            "raw_timestamp",
            *aliased_columns(status=status),
            "ts",
            *MEASURES,
        )
        .observe(
            observation,
            *aliased_columns(
                **{name: f"count_if(status = '{name}')" for name in STATUSES}
            ),
        )
    )
    with scratch_scope(spark):
        records = materialize(validated, "records")
        counts = observation.get
        valid = records.filter("ts IS NOT NULL")
        invalid = records.filter("ts IS NULL")
        if counts["unreadable"] and not counts["parsed"]:
            example = invalid.selectExpr("min(raw_timestamp)").first()[0]
            raise ValueError(
                f"{export_dir} has no readable timestamp; one of them is {example!r}"
            )
        pings_with_date = valid.selectExpr("*", "date(ts) AS date")
        tables = run_in_parallel(
            spark,
            lambda: write_table(pings_with_date, output_dir, table, ["date"]),
            lambda: write_table(invalid, output_dir, f"{table}_quarantine"),
        )
    log.log(
        logging.WARNING if counts["unreadable"] else logging.INFO, "Records: %s", counts
    )
    return ImportResult(*tables, counts)
