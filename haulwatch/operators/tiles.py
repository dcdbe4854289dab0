"""Clip paths to Web Mercator tiles at multiple zoom levels.

Path segments are repartitioned evenly before clipping, so no single task holds all the data for
a dense tile. The clipped lines are several times larger than the input and are never shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from haulwatch.functions import clipping
from haulwatch.functions.columns import double, aliased_columns
from haulwatch.operators.sizing import task_count
from haulwatch.sources.schemas import DAY_KEY

ZOOMS = (10, 11, 12)
TILE_KEY = ["zoom", "tile_x", "tile_y"]

_MAX_ZOOM = 20
_SLIVER_PX = 0.001


def clip_to_tiles(
    segments: DataFrame,
    zooms: Sequence[int] = ZOOMS,
    wrap: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clip each path segment to every tile it crosses, even tiles containing none of its points.

    Returns one row (occasionally several) per tile and segment. ``lines`` has one line per
    crossing, as ``x`` and ``y`` in pixels from the tile's top left corner, and ``length_px`` is
    their total length. Lines are not simplified. With ``wrap``, consecutive points are connected
    the shorter way around the Earth, crossing the antimeridian if needed; otherwise they never
    cross it. Segment columns listed in ``keep`` are passed through.
    """
    if not zooms or not all(0 <= zoom <= _MAX_ZOOM for zoom in zooms):
        raise ValueError(f"Give at least one zoom, and only such from 0 to {_MAX_ZOOM}")
    segment_key, zooms = [*DAY_KEY, "segment_no"], sorted(set(zooms))
    schema = f"{segments.select(*segment_key, *keep).schema.toNullable().toDDL()}, {clipping.CLIPPED_SCHEMA}"
    return (
        segments.select(
            *segment_key,
            *keep,
            *aliased_columns(lats="points.latitude", lons="points.longitude"),
        )
        .repartition(task_count(segments, row_cost=len(zooms)), *segment_key)
        .mapInArrow(partial(clipping.clip, zooms, wrap), schema)
        .filter("length_px > 0")
    )


def path_lengths(tiles: DataFrame) -> DataFrame:
    """Sum each path's length per tile and ``layer``, dropping negligible lengths."""
    return (
        tiles.groupBy(*TILE_KEY, *DAY_KEY, "layer")
        .agg(*aliased_columns(length_px="sum(length_px)"))
        .filter(f"length_px > {double(_SLIVER_PX)}")
    )
