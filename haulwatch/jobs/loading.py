"""Jobs that load raw input into typed tables and quarantine invalid records with a reason."""

from pyspark.sql import DataFrame

from haulwatch.operators import labels, tracks
from haulwatch.operators.enrich import enrich_pings
from haulwatch.operators.ingest import parse_ping_lines
from haulwatch.operators.zones import ZoneIndex
from haulwatch.sources.datasets import ENRICHED_PINGS
from haulwatch.sources.schemas import FIX_COLUMNS
from haulwatch.sources.tables import write_table
from haulwatch.sources.workspace import materialize


def store_enriched_pings(
    pings: DataFrame, index: ZoneIndex, output_dir: str
) -> DataFrame:
    """Write the table ``enriched_pings``, partitioned by date, and return it."""
    enriched = enrich_pings(pings, index)
    return write_table(
        enriched, output_dir, ENRICHED_PINGS.name, ["date"], scattered=False
    )


def store_tracks(pings: DataFrame, output_dir: str) -> DataFrame:
    """Write ``tracks`` (partitioned by date) and ``quarantined_pings``, and return the tracks."""
    write_table(tracks.find_untrackable_pings(pings), output_dir, "quarantined_pings")
    tracks_with_date = tracks.build_clean_tracks(pings).selectExpr(
        "*", "date(ts) AS date"
    )
    return write_table(tracks_with_date, output_dir, "tracks", ["date"])


def ingest_upload_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``uploaded_pings`` and ``quarantined_lines``, and return each line's status and ping."""
    is_rejected = "status != 'accepted'"
    parsed = materialize(
        parse_ping_lines(lines).selectExpr(
            "* EXCEPT (raw_line)", f"if({is_rejected}, raw_line, NULL) AS raw_line"
        ),
        "lines",
    )
    accepted = parsed.filter("status = 'accepted'").select("line_id", *FIX_COLUMNS)
    write_table(accepted, output_dir, "uploaded_pings")
    quarantined = parsed.filter(is_rejected).select(*lines.columns, "status")
    write_table(quarantined, output_dir, "quarantined_lines")
    return parsed.select("line_id", "status", *FIX_COLUMNS)


def store_labels(raw_labels: DataFrame, output_dir: str) -> DataFrame:
    """Write ``quarantined_labels``, then write and return ``usable_labels`` with disputes flagged."""
    invalid_labels = (
        labels.validate_labels(raw_labels).filter("reason IS NOT NULL").drop("date")
    )
    write_table(invalid_labels, output_dir, "quarantined_labels")
    valid_labels = labels.with_disputes(labels.usable_labels(raw_labels))
    return write_table(valid_labels, output_dir, "usable_labels")
