"""The main job: read ping files and a zone catalog, and write decisions with an audit trail."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from haulwatch.functions.columns import aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID
from haulwatch.functions.worldgrid import Grid
from haulwatch.operators import scoring
from haulwatch.operators.catalogs import catalog_places
from haulwatch.operators.enrich import coverage_measures, enrich_pings
from haulwatch.operators.evaluation import evaluate
from haulwatch.operators.features import register_pings_view, truck_day_features
from haulwatch.operators.labels import usable_labels
from haulwatch.operators.reports import run_report
from haulwatch.operators.zones import ZoneIndex
from haulwatch.parallel import run_in_parallel
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.catalog_files import read_catalog
from haulwatch.sources.csv_files import CORRUPT_RECORD_COLUMN
from haulwatch.sources.datasets import (
    DECISIONS,
    DEFAULT_INPUT_NAMES,
    ENRICHED_PINGS,
    LABELS,
    PINGS,
    InputNames,
)
from haulwatch.sources.folders import join_path
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize

log = logging.getLogger(__name__)

# Counts of pings with a timestamp or numeric field that was present but failed to parse.
DATA_QUALITY_COUNTS = {
    "n_unreadable_times": f"count_if({CORRUPT_RECORD_COLUMN}.ts)",
    "n_unreadable_numbers": f"""count_if(
        {CORRUPT_RECORD_COLUMN}.latitude OR {CORRUPT_RECORD_COLUMN}.longitude OR {CORRUPT_RECORD_COLUMN}.speed_kmh)""",
}


@dataclass(frozen=True)
class DetectionRun:
    """The output paths and sanity-check metrics of a detection run."""

    enriched_path: str
    decisions_path: str
    coverage: dict[str, float | None]
    baseline: dict[str, float | None]


def run_detection(
    spark: SparkSession,
    pings_path: str,
    zones_path: str,
    output_dir: str,
    output_format: str = "csv",
    rules: Rules = DEFAULT_RULES,
    grid: Grid = DEFAULT_GRID,
    multiline: bool = False,
) -> DetectionRun:
    """Classify the pings, score every truck-day, and write both results to ``output_dir``.

    Existing output is overwritten, and decisions are sorted by truck and date. The input is parsed
    once, and the enriched pings are also registered as the SQL view ``gps``. Unparseable values
    become null and are counted. Raises ``ValueError``, before writing anything, if a ping column
    or a zone list is missing, or if timestamps are present but none can be parsed.
    """
    pings, index = run_in_parallel(
        spark,
        lambda: _read_pings(spark, pings_path, multiline),
        lambda: _read_zones(spark, zones_path, grid),
    )
    observation = Observation()
    quality_metrics = (
        DATA_QUALITY_COUNTS
        if CORRUPT_RECORD_COLUMN in pings.columns
        else dict.fromkeys(DATA_QUALITY_COUNTS, "0L")
    )
    enriched = enrich_pings(pings, index).observe(
        observation, *coverage_measures(), *aliased_columns(**quality_metrics)
    )
    enriched_path = ENRICHED_PINGS.path(output_dir, output_format)
    if output_format == "parquet":
        ENRICHED_PINGS.write(
            enriched.drop(CORRUPT_RECORD_COLUMN), output_dir, output_format
        )
        materialized, export_tasks = ENRICHED_PINGS.read(spark, enriched_path), []
    else:
        materialized = materialize(enriched.drop(CORRUPT_RECORD_COLUMN), "enriched")
        export_tasks = [
            lambda: ENRICHED_PINGS.write(materialized, output_dir, output_format)
        ]
    register_pings_view(materialized)
    (decisions_path, baseline), *_ = run_in_parallel(
        spark,
        lambda: _write_decisions(materialized, output_dir, output_format, rules),
        *export_tasks,
    )
    coverage = observation.get
    level = (
        logging.WARNING
        if any(coverage[name] for name in quality_metrics)
        else logging.INFO
    )
    log.log(level, "Coverage and unreadable values: %s", coverage)
    log.info("Dwell baseline: %s", baseline)
    return DetectionRun(enriched_path, decisions_path, coverage, baseline)


def _read_pings(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    pings = PINGS.read(spark, path, multiline=multiline, mark_unreadable=True)
    # The first isEmpty() check is cheap, as it normally stops at the first row.
    if (
        CORRUPT_RECORD_COLUMN in pings.columns
        and pings.filter("ts IS NOT NULL").isEmpty()
    ):
        if not pings.filter(f"{CORRUPT_RECORD_COLUMN}.ts").isEmpty():
            raise ValueError(
                f"{path} has no readable timestamp, such as 2025-03-17 08:00:00"
            )
    return pings


def _read_zones(spark: SparkSession, path: str, grid: Grid) -> ZoneIndex:
    places = catalog_places(read_catalog(spark, path))
    out_of_range = places.filter(grid.is_far("lat", "lon"))
    index, (n_out_of_range, *median_position) = run_in_parallel(
        spark,
        lambda: ZoneIndex.build(places, grid=grid),
        out_of_range.selectExpr("count(*)", "median(lat)", "median(lon)").first,
    )
    if n_out_of_range:
        log.warning(
            "%d zones lie far from the grid's origin, where its cells lose their size or end at the"
            " date line. Pass --worldwide, or --origin-lat %.1f --origin-lon %.1f.",
            n_out_of_range,
            *median_position,
        )
    return index


def _write_decisions(
    enriched: DataFrame, output_dir: str, output_format: str, rules: Rules
) -> tuple[str, dict]:
    features = materialize(truck_day_features(enriched, rules), "features")
    baseline = scoring.fleet_baseline(features).first().asDict()
    decisions = scoring.score_truck_days(features.orderBy(*DAY_KEY), baseline, rules)
    return (
        DECISIONS.write(scoring.audit_trail(decisions), output_dir, output_format),
        baseline,
    )


def run_evaluation(
    spark: SparkSession, decisions_path: str, labels_path: str
) -> DataFrame:
    """Evaluate stored decisions against a label file and return one row of metrics."""
    labels = usable_labels(LABELS.read(spark, labels_path))
    return evaluate(DECISIONS.read(spark, decisions_path), labels)


def detect_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    output_format: str = "csv",
    rules: Rules = DEFAULT_RULES,
    grid: Grid = DEFAULT_GRID,
    input_names: InputNames = DEFAULT_INPUT_NAMES,
    multiline: bool = False,
) -> DataFrame:
    """Run detection on ``data_dir``, evaluate against its labels, and return the report."""
    labels = usable_labels(LABELS.read(spark, join_path(data_dir, input_names.labels)))
    pings_path = join_path(data_dir, input_names.pings)
    zones_path = join_path(data_dir, input_names.catalog)
    run = run_detection(
        spark, pings_path, zones_path, output_dir, output_format, rules, grid, multiline
    )
    decisions = DECISIONS.read(spark, run.decisions_path)
    quality_metrics = {name: lit(run.coverage[name]) for name in DATA_QUALITY_COUNTS}
    return run_report(decisions, evaluate(decisions, labels)).withColumns(
        quality_metrics
    )
