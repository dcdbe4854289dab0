"""Export the fleet map as tiles, so that a viewer loads only the visible area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulwatch.operators.joins import lookup_join
from haulwatch.operators.layers import with_line_style
from haulwatch.operators.tiles import TILE_KEY, ZOOMS, clip_to_tiles
from haulwatch.operators.trajectories import path_points, path_segments
from haulwatch.sources.datasets import DECISIONS, ENRICHED_PINGS
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.tables import read_table, replacing_writer, table_path
from haulwatch.sources.workspace import scratch_scope

_TABLE = "path_tiles"
_SCHEMA = (
    "tile_x int, tile_y int, truck_id string, date date, segment_no bigint, layer string,"
    " color string, weight int, opacity double, length_px double,"
    " lines array<array<struct<x:double,y:double>>>, zoom int"
)
# Keep Parquet pages small, since readers can only skip whole pages.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "200"}


def export_tiles(
    spark: SparkSession,
    output_dir: str,
    tile_dir: str,
    output_format: str = "csv",
    zooms: Sequence[int] = ZOOMS,
    wrap: bool = False,
) -> DataFrame:
    """Clip every truck-day's path in the detection output to styled tiles, and return the tiles.

    Overwrites any previous export in ``tile_dir``. The output is partitioned by zoom and each file
    is sorted by tile, so a tile spans several files and readers use Parquet statistics to find its
    pages. Set ``wrap`` for a fleet that operates across the antimeridian.
    """
    pings = ENRICHED_PINGS.read(spark, ENRICHED_PINGS.path(output_dir, output_format))
    decisions = DECISIONS.read(spark, DECISIONS.path(output_dir, output_format))
    decision_cols = ["is_anomaly", "severity"]
    flagged_days = decisions.filter("is_anomaly").select(*DAY_KEY, *decision_cols)
    sort_cols = [*TILE_KEY, *DAY_KEY, "segment_no"]
    with scratch_scope(spark):
        segments = path_points(pings, then=path_segments)
        labeled_segments = lookup_join(segments, flagged_days, DAY_KEY, "left").fillna(
            {"is_anomaly": False}
        )
        clipped = clip_to_tiles(labeled_segments, zooms, wrap, keep=decision_cols)
        styled = (
            with_line_style(clipped)
            .drop(*decision_cols)
            .sortWithinPartitions(*sort_cols)
        )
        replacing_writer(styled, ["zoom"]).options(**_WRITE_OPTIONS).parquet(
            table_path(tile_dir, _TABLE)
        )
    return read_tiles(spark, tile_dir)


def read_tiles(spark: SparkSession, tile_dir: str) -> DataFrame:
    """Read the clipped and styled lines of all tiles."""
    return read_table(spark, tile_dir, _TABLE, _SCHEMA)


def read_tile(
    spark: SparkSession, tile_dir: str, zoom: int, x: int, y: int
) -> DataFrame:
    """Read the lines of one tile. All three filters are pushed down to the scan."""
    tile_filter = (col("zoom") == zoom) & (col("tile_x") == x) & (col("tile_y") == y)
    return read_tiles(spark, tile_dir).filter(tile_filter)
