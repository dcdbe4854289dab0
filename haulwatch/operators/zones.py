"""Map zones to the grid cells they cover.

Zones are represented as *places*: rows of ``zone_id``, ``zone_name``, ``zone_type``, ``lat``,
``lon``, ``radius_km``, ``restricted`` and ``list_rank``, ordered by ``list_rank``, then
``zone_id``. Both the flat register and the JSON catalogs are normalized to this schema.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulwatch.functions.columns import Sql, double, aliased_columns
from haulwatch.functions.geo import is_valid_position
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid, disk
from haulwatch.functions.worldgrid import Grid
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.ranking import with_rank
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.sources.workspace import materialize

# List names in the zone register. Earlier authorized lists take precedence over later ones.
AUTHORIZED_LISTS = ("depot", "construction_sites", "quarries", "disposal_zones")
RESTRICTED_LIST = "restricted_zones"

# Number of rings a zone covers around its centre cell. Restricted zones use fewer rings to avoid
# flagging traffic on adjacent roads.
AUTHORIZED_RINGS = 3
SMALL_RESTRICTED_RINGS = 1
LARGE_RESTRICTED_RINGS = 2
LARGE_RESTRICTED_MIN_RADIUS_KM = 1.0

CATALOG_ORDER = "struct(list_rank, zone_id)"


def select_valid_places(zones: DataFrame) -> DataFrame:
    """Convert register zones with a known list name and a valid position to places."""
    list_names = ", ".join(f"'{name}'" for name in (*AUTHORIZED_LISTS, RESTRICTED_LIST))
    return zones.filter(
        f"list_name IN ({list_names}) AND {is_valid_position('lat', 'lon')}"
    ).select(
        "*",
        *aliased_columns(
            restricted=f"list_name = '{RESTRICTED_LIST}'",
            list_rank=f"int(array_position(array({list_names}), list_name))",
        ),
    )


def authorized_locations(places: DataFrame) -> DataFrame:
    """Return all authorized places with a zero-based ``list_pos`` in order of precedence."""
    ranked = with_rank(places.filter("NOT restricted"), ["list_rank", "zone_id"])
    return ranked.selectExpr(
        "int(rank - 1) AS list_pos", "zone_name", "zone_type", "lat", "lon"
    )


def cover_ring_count(authorized_rings: int = AUTHORIZED_RINGS) -> Sql:
    """Return SQL for the number of rings a place covers around its centre cell."""
    if authorized_rings < 0:
        raise ValueError("the number of steps must not be negative")
    return f"""CASE
        WHEN NOT restricted THEN {authorized_rings}
        WHEN radius_km < {double(LARGE_RESTRICTED_MIN_RADIUS_KM)} THEN {SMALL_RESTRICTED_RINGS}
        ELSE {LARGE_RESTRICTED_RINGS} END"""


def explode_place_cells(
    places: DataFrame,
    authorized_rings: int = AUTHORIZED_RINGS,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return one row per place and covered ``cell`` around its ``centre``, keeping overlaps."""
    indexed_places = places.select(
        "*",
        *aliased_columns(
            centre=grid.cell("lat", "lon"), steps=cover_ring_count(authorized_rings)
        ),
    )
    cover_expr = grid.cover("lat", "lon", "centre", "steps")
    return indexed_places.selectExpr("*", f"explode({cover_expr}) AS cell")


def resolve_cell_zones(
    places: DataFrame,
    authorized_rings: int = AUTHORIZED_RINGS,
    grid: Grid = DEFAULT_GRID,
    per: Sequence[str] = (),
) -> DataFrame:
    """Map each covered cell to its first authorized and last restricted place in catalog order.

    The two are resolved independently, so a cell can have both. Overlaps are resolved separately
    within each group defined by the ``per`` columns.
    """
    authorized = "struct(zone_id AS id, concat(zone_type, ':', zone_name) AS label)"
    restricted = "struct(zone_id AS id, zone_name AS name)"
    return (
        explode_place_cells(places, authorized_rings, grid)
        .groupBy(*per, "cell")
        .agg(
            *aliased_columns(
                allowed=f"min_by({authorized}, {CATALOG_ORDER}) FILTER (WHERE NOT restricted)",
                barred=f"max_by({restricted}, {CATALOG_ORDER}) FILTER (WHERE restricted)",
            )
        )
        .selectExpr(
            *per,
            "cell",
            "allowed.id AS authorized_id",
            "allowed.label AS authorized_label",
            "barred.id AS restricted_id",
            "barred.name AS restricted_name",
        )
    )


def build_authorized_cover(
    places: DataFrame, steps: int = AUTHORIZED_RINGS, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Map each cell within ``steps`` of an authorized place to its resolved zone id and label."""
    return resolve_cell_zones(places.filter("NOT restricted"), steps, grid).selectExpr(
        "cell", "authorized_id AS zone_id", "authorized_label AS zone"
    )


def build_restricted_cover(places: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Map each cell covered by a restricted place to its resolved zone id and name."""
    return resolve_cell_zones(places.filter("restricted"), grid=grid).selectExpr(
        "cell", "restricted_id AS zone_id", "restricted_name AS zone_name"
    )


@dataclass(frozen=True)
class ZoneIndex:
    """A cell-to-zone lookup table and the grid it was built on."""

    owners: DataFrame
    is_small: bool
    grid: Grid = DEFAULT_GRID
    per: Sequence[str] = ()

    @classmethod
    def build(
        cls,
        places: DataFrame,
        authorized_rings: int = AUTHORIZED_RINGS,
        grid: Grid = DEFAULT_GRID,
        per: Sequence[str] = (),
    ) -> "ZoneIndex":
        """Build the index, counting the places to decide whether it can be broadcast."""
        max_rings = max(authorized_rings, LARGE_RESTRICTED_RINGS)
        can_broadcast = fits_broadcast(places, grid.cover_size(max_rings))
        return cls(
            resolve_cell_zones(places, authorized_rings, grid, per),
            can_broadcast,
            grid,
            per,
        )

    def stored(self) -> "ZoneIndex":
        """Return a materialized copy of the index, so jobs that reuse it avoid recomputation."""
        return replace(self, owners=materialize(self.owners, "zone-index"))

    def locate(self, pings: DataFrame) -> DataFrame:
        """Add ``cell`` and the :func:`resolve_cell_zones` columns to batch or streaming pings."""
        indexed = pings.withColumn("cell", expr(self.grid.cell()))
        return lookup_join(
            indexed, self.owners, [*self.per, "cell"], "left", self.is_small
        )


def find_zone_overlaps(places: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Find pairs of places that share cells, and which of the two takes precedence.

    Shared cells are counted once per pair of distinct disks, even if a place has duplicate entries.
    """
    place_disks = places.select(
        "zone_id",
        "restricted",
        *aliased_columns(
            listing=CATALOG_ORDER,
            disk=f"struct({grid.cell('lat', 'lon')} AS centre, {cover_ring_count()} AS steps)",
        ),
    )
    cells = (
        place_disks.select("disk")
        .distinct()
        .selectExpr("disk", f"explode({disk('disk.centre', 'disk.steps')}) AS cell")
    )
    overlap_counts = (
        cells.toDF("disk_a", "cell")
        .join(cells.toDF("disk_b", "cell"), "cell")
        .groupBy("disk_a", "disk_b")
        .agg(*aliased_columns(n_shared_cells="int(count(*))"))
    )
    return (
        overlap_counts.join(place_disks.alias("a"), expr("disk_a = a.disk"))
        .join(place_disks.alias("b"), expr("disk_b = b.disk AND a.zone_id < b.zone_id"))
        .select(
            *aliased_columns(
                zone_a="a.zone_id",
                zone_b="b.zone_id",
                kind="""CASE WHEN a.restricted != b.restricted THEN 'mixed'
                    WHEN a.restricted THEN 'restricted' ELSE 'authorized' END""",
                n_shared_cells="n_shared_cells",
                winner_id="""CASE WHEN a.restricted != b.restricted THEN NULL
                    WHEN a.restricted THEN greatest(a.listing, b.listing).zone_id
                    ELSE least(a.listing, b.listing).zone_id END""",
            )
        )
    )
