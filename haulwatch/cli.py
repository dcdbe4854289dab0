"""Find and explain anomalous truck-days in GPS telemetry."""

import argparse
import datetime
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from haulwatch.functions.hexgrid import HexGrid
from haulwatch.functions.worldgrid import Grid, WorldGrid
from haulwatch.jobs import dataset, detection, maps
from haulwatch.jobs.imports import import_exports
from haulwatch.jobs.nightly import NightlyDetection
from haulwatch.jobs.proposals import build_draft_catalog
from haulwatch.jobs.retention import RETENTION_DAYS, apply_retention
from haulwatch.jobs.tiles import export_tiles
from haulwatch.operators.catalogs import catalog_places
from haulwatch.operators.layers import truck_day_pings
from haulwatch.operators.tiles import TILE_KEY, ZOOMS
from haulwatch.operators.zones import ZoneIndex
from haulwatch.plans.fleet import Fleet
from haulwatch.plans.registry import TOPICS, plans
from haulwatch.rules import Rules
from haulwatch.session import get_session
from haulwatch.sources import schemas
from haulwatch.sources.catalog_files import read_catalog
from haulwatch.sources.datasets import ENRICHED_PINGS, FORMATS, InputNames
from haulwatch.sources.folders import glob_paths
from haulwatch.sources.ping_store import PingStore
from haulwatch.sources.tables import read_table, write_table
from haulwatch.sql import register_functions
from haulwatch.streaming.aggregates import LastPosition, LiveDetection, ZoneTraffic
from haulwatch.streaming.alerts import AlertFollowups, RuleAlerts
from haulwatch.streaming.base import MAX_BATCH_BYTES, read_stream
from haulwatch.streaming.ingest import FeedIngest, PingEnrichment
from haulwatch.streaming.reconciliation import FeedReconciliation
from haulwatch.streaming.sequences import DwellSessions, SignalGaps, ZoneCrossings

PING_STREAMS = {
    "enrich": PingEnrichment,
    "detect": LiveDetection,
    "alerts": RuleAlerts,
    "followups": AlertFollowups,
    "dwell": DwellSessions,
    "traffic": ZoneTraffic,
    "positions": LastPosition,
    "gaps": SignalGaps,
    "crossings": ZoneCrossings,
}


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect, evaluate against the labels, and print a report."""
    report = detection.detect_and_report(
        spark,
        args.data_dir,
        args.output_dir,
        args.format,
        _dataclass_from_args(Rules, args),
        _build_grid(args),
        _dataclass_from_args(InputNames, args),
        args.multiline,
    )
    _print_row(report)


def detect_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store enriched pings and truck-day decisions."""
    run = detection.run_detection(
        spark,
        args.pings_path,
        args.catalog_path,
        args.output_dir,
        args.format,
        _dataclass_from_args(Rules, args),
        _build_grid(args),
        args.multiline,
    )
    _print_json(asdict(run))


def evaluate_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare stored decisions with a label file."""
    _print_row(detection.run_evaluation(spark, args.decisions_path, args.labels_path))


def maps_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the overview and drill-down maps as GeoJSON layers."""
    where = (spark, args.data_dir, args.output_dir, args.format)
    names = _dataclass_from_args(InputNames, args)
    overview = maps.export_overview(
        *where, args.sample_size, args.seed, names, _build_grid(args)
    )
    drilldown = maps.export_drilldown(*where, names, _build_grid(args))
    _print_json(
        {"overview_paths": overview.count(), "drilldown_paths": drilldown.count()}
    )


def tiles_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut all paths in detection's output into map tiles."""
    where = spark, args.output_dir, args.tile_dir, args.format
    tiles = export_tiles(*where, args.zooms, wrap=args.worldwide)
    per_zoom = tiles.select(*TILE_KEY).distinct().groupBy("zoom").count()
    _print_json({"tiles_by_zoom": dict(sorted(per_zoom.collect()))})


def outlines_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the cells of a catalog's zones as GeoJSON polygons."""
    places = catalog_places(read_catalog(spark, args.catalog_path))
    corners = maps.export_outlines(places, args.output_dir, _build_grid(args))
    rings = "count_if(ring_no = 0) AS areas", "count_if(ring_no > 0) AS holes"
    _print_row(corners.filter("vertex_no = 0").selectExpr(*rings))


def pings_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the stored pings of one truck on one date."""
    enriched = ENRICHED_PINGS.read(
        spark, ENRICHED_PINGS.path(args.output_dir, args.format)
    )
    pings = truck_day_pings(
        enriched, args.truck_id, datetime.date.fromisoformat(args.date)
    )
    pings.orderBy("ts").show(args.rows, truncate=False)


def export_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tables out as the files that detection reads."""
    fleet = Fleet(spark, args.tables_dir)
    dataset.export_dataset(
        fleet.pings, fleet.table("day_labels"), fleet.places, args.data_dir
    )
    _print_row(dataset.profile_dataset(spark, args.data_dir))


def import_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import trackers' CSV exports into a table by date, setting aside unreadable times."""
    imported = import_exports(
        spark, args.export_dir, args.output_dir, args.table, args.multiline
    )
    _print_json(imported.counts)


def store_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append Parquet pings to the long-term store."""
    pings = spark.read.schema(schemas.PINGS).parquet(args.pings_path)
    PingStore(spark, args.store_dir).append(pings)


def retain_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire the store's old pings, but for those of undismissed alerts, and compact the rest."""
    store = PingStore(spark, args.store_dir)
    alerts = spark.read.parquet(args.alerts_path)
    report = apply_retention(store, alerts, args.today, args.keep_days)
    report.orderBy("date").show(args.rows)


def propose_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Draft a catalog with the places at which operators keep dismissing alerts."""
    fleet = Fleet(spark, args.tables_dir)
    draft = build_draft_catalog(
        fleet.pings, fleet.places, fleet.table("alert_reviews"), args.output_dir
    )
    _print_json(
        {
            "catalog_path": draft.catalog_path,
            "n_proposals": draft.proposals.count(),
            "n_dismissed_cleared": draft.n_dismissed_cleared,
            "n_confirmed_cleared": draft.n_confirmed_cleared,
        }
    )


def nightly_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the pings that arrived since the last run into the stored decisions."""
    fleet = Fleet(spark, args.tables_dir)
    job = NightlyDetection(spark, args.store_dir, _dataclass_from_args(Rules, args))
    index = ZoneIndex.build(fleet.places, grid=_build_grid(args))
    _print_json({"batches": job.run(fleet.pings, index, args.until)})


def stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet ping files that appear in a folder."""
    if (args.job == "followups") != bool(args.reviews_dir):
        raise ValueError("--reviews-dir goes with the job followups, which needs it")
    if args.baseline and args.job != "detect":
        raise ValueError("--baseline goes with the job detect")
    places = catalog_places(read_catalog(spark, args.catalog_path))
    index = ZoneIndex.build(places, grid=_build_grid(args)).stored()
    streams = [read_stream(spark, args.source_dir, schemas.PINGS, args.batch_bytes)]
    extras = {}
    if args.reviews_dir:
        streams.append(
            read_stream(spark, args.reviews_dir, schemas.REVIEWS, args.batch_bytes)
        )
    if args.baseline:
        extras["baseline"] = spark.read.schema(schemas.BASELINE).parquet(args.baseline)
    job = PING_STREAMS[args.job](
        spark, args.store_dir, index, _dataclass_from_args(Rules, args), **extras
    )
    job.run(*streams, interval=args.interval)
    job.result().show(args.rows, truncate=False)


def feed_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in the Parquet files of feed messages that appear in a folder."""
    job = FeedIngest(spark, args.store_dir)
    messages = read_stream(
        spark, args.source_dir, schemas.FEED_MESSAGES_SCHEMA, args.batch_bytes
    )
    job.run(messages, interval=args.interval)
    job.result().show(args.rows, truncate=False)


def reconcile_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match the live pings and the feed messages that appear in two folders."""
    job = FeedReconciliation(spark, args.store_dir)
    pings = read_stream(spark, args.pings_dir, schemas.PINGS, args.batch_bytes)
    messages = read_stream(
        spark, args.messages_dir, schemas.FEED_MESSAGES_SCHEMA, args.batch_bytes
    )
    n_late = job.run(pings, messages, interval=args.interval)
    fixes = dict(job.result().groupBy("status").count().collect())
    _print_json({"fixes": fixes, "set_aside": job.set_aside(), "out_of_order": n_late})


def sql_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run your own SQL, with the cell and distance functions, on a folder of tables."""
    register_functions(spark, _build_grid(args))
    for name in schemas.TABLE_SCHEMAS:
        if glob_paths(spark, args.tables_dir, f"{name}.parquet"):
            read_table(spark, args.tables_dir, name).createOrReplaceTempView(name)
    spark.sql(args.statement).show(args.rows, truncate=False)


def query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a folder of tables."""
    result = plans()[args.name](spark, args.tables_dir)
    if args.output_dir:
        result = write_table(result, args.output_dir, args.name)
    result.show(args.rows, truncate=False)


def list_queries() -> None:
    """List the ready-made queries."""
    for topic in TOPICS:
        print(topic)
        for name, plan in plans(topic).items():
            print(f"  {name}: {plan.__doc__}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="haulwatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help=list_queries.__doc__)

    tuning = _build_option_parser(Rules, HexGrid)
    names = _build_option_parser(InputNames)
    gridded = _build_option_parser(HexGrid)
    for options in (tuning, gridded):
        options.add_argument(
            "--worldwide", action="store_true", help="use the whole Earth's grid"
        )
    text, stored, shown, live = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    text.add_argument(
        "--multiline", action="store_true", help="ping values may hold line breaks"
    )
    stored.add_argument(
        "--format", choices=FORMATS, default="csv", help="of detection's output"
    )
    shown.add_argument("--rows", type=int, default=20, help="how many rows to print")
    live.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    live.add_argument(
        "--batch-bytes", type=int, default=MAX_BATCH_BYTES, help="of a micro-batch"
    )

    def add(
        handler: Callable, arguments: str, *parents, **choices
    ) -> argparse.ArgumentParser:
        name = handler.__name__.removesuffix("_command")
        purpose = handler.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        for argument in arguments.split():
            command.add_argument(
                argument, choices=choices.get(argument), metavar=argument
            )
        command.set_defaults(handler=handler)
        return command

    add(run_command, "data_dir output_dir", text, stored, names, tuning)
    add(detect_command, "pings_path catalog_path output_dir", text, stored, tuning)
    add(evaluate_command, "decisions_path labels_path")
    command = add(maps_command, "data_dir output_dir", stored, names, gridded)
    command.add_argument(
        "--sample-size", type=int, default=8, help="normal days on the overview"
    )
    command.add_argument("--seed", type=int, default=1, help="of that sample")
    command = add(tiles_command, "output_dir tile_dir", stored)
    command.add_argument("--zooms", type=int, nargs="+", default=ZOOMS)
    command.add_argument(
        "--worldwide", action="store_true", help="let paths cross the date line"
    )
    add(outlines_command, "catalog_path output_dir", gridded)
    add(pings_command, "output_dir truck_id date", stored, shown)
    add(export_command, "tables_dir data_dir")
    command = add(import_command, "export_dir output_dir", text)
    command.add_argument(
        "--table", default="imported_pings", help="the name of the table"
    )
    add(store_command, "pings_path store_dir")
    command = add(retain_command, "store_dir alerts_path", shown)
    command.add_argument("--today", type=datetime.date.fromisoformat, required=True)
    command.add_argument(
        "--keep-days", type=int, default=RETENTION_DAYS, metavar=str(RETENTION_DAYS)
    )
    add(propose_command, "tables_dir output_dir")
    command = add(nightly_command, "tables_dir store_dir", tuning)
    command.add_argument(
        "--until",
        type=datetime.date.fromisoformat,
        default=datetime.date.today() - datetime.timedelta(days=1),
        help="the last date whose arrivals are complete; by default yesterday",
    )
    arguments = "job source_dir catalog_path store_dir"
    command = add(stream_command, arguments, live, shown, tuning, job=PING_STREAMS)
    command.epilog = f"jobs: {', '.join(PING_STREAMS)}"
    command.add_argument(
        "--baseline", help="a stored baseline, in Parquet, for the job detect"
    )
    command.add_argument("--reviews-dir", help="the second source of the job followups")
    add(feed_command, "source_dir store_dir", live, shown)
    add(reconcile_command, "pings_dir messages_dir store_dir", live)
    add(sql_command, "statement tables_dir", shown, gridded)
    command = add(query_command, "name tables_dir", shown, name=plans())
    command.add_argument(
        "--output-dir", help="where to store the whole result, as NAME.parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        list_queries()
        return
    try:
        args.handler(SparkSession.getActiveSession() or get_session(args.master), args)
    except (ValueError, AnalysisException) as problem:
        parser.exit(1, f"{parser.prog}: error: {problem}\n")


def _build_option_parser(*settings: type) -> argparse.ArgumentParser:
    """One option for each field of the given dataclasses."""
    parser = argparse.ArgumentParser(add_help=False)
    for kind in settings:
        group = parser.add_argument_group(kind.__name__, kind.__doc__.splitlines()[0])
        for field in fields(kind):
            flag = "--" + field.name.replace("_", "-")
            group.add_argument(
                flag, type=field.type, default=field.default, metavar=str(field.default)
            )
    return parser


def _dataclass_from_args(kind: type, args: argparse.Namespace):
    return kind(*(getattr(args, field.name) for field in fields(kind)))


def _build_grid(args: argparse.Namespace) -> Grid:
    return _dataclass_from_args(WorldGrid if args.worldwide else HexGrid, args)


def _print_row(result: DataFrame) -> None:
    _print_json(result.first().asDict(recursive=True))


def _print_json(values: dict) -> None:
    print(json.dumps(values, indent=2, default=str, ensure_ascii=False))
