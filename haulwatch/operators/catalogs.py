"""Convert between nested zone catalogs and flat zone tables, and track their version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from haulwatch.functions.columns import Sql, finite_or_null, aliased_columns
from haulwatch.functions.geo import is_valid_position
from haulwatch.functions.parsing import json_number, json_string, parse_json_object
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.operators.zones import AUTHORIZED_LISTS, RESTRICTED_LIST

COMBINED_LIST = "authorized_locations"

# Informational only. Detection reads its working hours from the rules.
WORK_HOURS = "named_struct('start', 7, 'end', 17)"

_FLEET_PARTS = 256
_ZONE_KEY = ["fleet_id", "list_name", "zone_name"]
_ZONE_VERSION = ["zone_type", "lat", "lon", "radius_km"]


def nest_catalogs(places: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate the register's places into one nested catalog, or one for each ``per`` group.

    Each list is sorted by ``zone_id``. ``authorized_locations`` concatenates the authorized lists
    in order of precedence, and ``depot`` holds only the first depot.
    """
    entry = f"""struct(zone_name AS name, lat, lon, zone_type AS type,
        if(restricted, {finite_or_null("radius_km")}, NULL) AS radius_km)"""

    def collect_entries(condition: Sql) -> Sql:
        sortable_entry = f"struct(list_rank, zone_id, {entry} AS entry)"
        return f"sort_array(collect_list({sortable_entry}) FILTER (WHERE {condition})).entry"

    list_exprs = {
        n: collect_entries(f"list_name = '{n}'")
        for n in (*AUTHORIZED_LISTS, RESTRICTED_LIST)
    }
    list_exprs["depot"] = f"get({list_exprs['depot']}, 0)"
    list_exprs[COMBINED_LIST] = collect_entries("NOT restricted")
    return places.groupBy(*per).agg(
        *aliased_columns(**list_exprs, work_hours=WORK_HOURS)
    )


def unnest_catalogs(catalogs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten all catalog lists to one row per entry, with its ``list_name`` and ``list_pos``."""
    list_exprs = {
        name: name for name in (*AUTHORIZED_LISTS, RESTRICTED_LIST, COMBINED_LIST)
    }
    list_exprs["depot"] = "array_compact(array(depot))"
    return _explode_lists(catalogs, keep, list_exprs).selectExpr(
        *keep,
        "list_name",
        "list_pos",
        "entry.name AS zone_name",
        "entry.type AS zone_type",
        "entry.lat",
        "entry.lon",
        "entry.radius_km",
    )


def catalog_places(catalog: DataFrame) -> DataFrame:
    """Return a single catalog's places: its named zones with valid coordinates."""
    in_used_list = f"list_name IN ('{COMBINED_LIST}', '{RESTRICTED_LIST}')"
    has_required_fields = (
        "zone_name IS NOT NULL AND (zone_type IS NOT NULL OR restricted)"
    )
    entries = unnest_catalogs(catalog)
    places = entry_places(entries.filter(in_used_list))
    return places.filter(f"{has_required_fields} AND {is_valid_position('lat', 'lon')}")


def entry_places(entries: DataFrame) -> DataFrame:
    """Convert catalog entries to places, using the list position as ``zone_id``."""
    return entries.select(
        "*",
        *aliased_columns(
            zone_id="bigint(list_pos)",
            restricted=f"list_name = '{RESTRICTED_LIST}'",
            list_rank="0",
        ),
    )


def parse_saves(saves: DataFrame) -> DataFrame:
    """Parse the two lists in ``catalog_json`` into variant arrays and add a ``readable`` flag.

    A save is readable if it is a single JSON object in which both lists are arrays.
    """
    list_names = (COMBINED_LIST, RESTRICTED_LIST)
    document = parse_json_object(
        "catalog_json", ", ".join(f"{n} array<variant>" for n in list_names)
    )
    return saves.select("*", *aliased_columns(document=document)).selectExpr(
        *saves.columns,
        "document.*",
        " AND ".join(f"document.{name} IS NOT NULL" for name in list_names)
        + " AS readable",
    )


def saved_entries(parsed_saves: DataFrame) -> DataFrame:
    """Explode the readable saves to one row per entry. Fields of the wrong type become null.

    An entry is ``usable`` if it has a name, a type and a valid position.
    """
    save_cols = ["catalog_id", "fleet_id", "saved_at"]
    list_exprs = {name: name for name in (COMBINED_LIST, RESTRICTED_LIST)}
    entries = _explode_lists(
        parsed_saves.filter("readable"), save_cols, list_exprs
    ).select(
        "catalog_id",
        "list_name",
        "list_pos",
        "fleet_id",
        "saved_at",
        *aliased_columns(
            zone_name=json_string("variant_get(entry, '$.name')"),
            zone_type=json_string("variant_get(entry, '$.type')"),
            lat=json_number("variant_get(entry, '$.lat')"),
            lon=json_number("variant_get(entry, '$.lon')"),
            radius_km=json_number("variant_get(entry, '$.radius_km')"),
        ),
    )
    is_usable = f"(zone_name != '' AND zone_type != '') IS TRUE AND {is_valid_position('lat', 'lon')}"
    return entries.select("*", *aliased_columns(usable=is_usable))


def catalog_periods(parsed_saves: DataFrame) -> DataFrame:
    """Return the validity interval ``[valid_from, valid_to)`` of each readable save.

    A fleet's saves with the same timestamp are deduplicated, keeping the highest ``catalog_id``.
    """
    fleet_window = "OVER (PARTITION BY fleet_id ORDER BY saved_at)"
    return (
        parsed_saves.filter("readable")
        .groupBy("fleet_id", "saved_at")
        .agg(*aliased_columns(catalog_id="max(catalog_id)"))
        .selectExpr(
            "fleet_id",
            "catalog_id",
            f"row_number() {fleet_window} AS snapshot_no",
            "saved_at AS valid_from",
            f"lead(saved_at) {fleet_window} AS valid_to",
        )
    )


def with_effective_catalog(pings: DataFrame, parsed_saves: DataFrame) -> DataFrame:
    """Add the ``catalog_id`` effective for each ping's ``fleet_id`` as of its ``ts``, if any."""
    periods = catalog_periods(parsed_saves).withColumnRenamed("fleet_id", "owner")
    join_condition = (
        "fleet_id = owner AND ts >= valid_from AND (ts < valid_to OR valid_to IS NULL)"
    )
    if fits_broadcast(parsed_saves):
        periods = broadcast(periods)
    else:
        # Avoid skew from large fleets: salt pings by timestamp and replicate periods per salt.
        periods = periods.selectExpr(
            "*", f"explode(sequence(0, {_FLEET_PARTS - 1})) AS time_part"
        )
        periods = periods.hint("merge")
        join_condition += f" AND pmod(hash(ts), {_FLEET_PARTS}) = time_part"
    return pings.join(periods, expr(join_condition), "left").select(
        *pings.columns, "catalog_id"
    )


def zone_history(parsed_saves: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per contiguous period a fleet's zone was unchanged."""
    versions = (
        saved_entries(parsed_saves)
        .filter("usable")
        .groupBy("catalog_id", *_ZONE_KEY)
        .agg(
            *aliased_columns(
                version=f"min_by(struct({', '.join(_ZONE_VERSION)}), list_pos)"
            )
        )
        .join(catalog_periods(parsed_saves), ["fleet_id", "catalog_id"])
    )
    # Gaps and islands: snapshot_no - row_number is constant over a version's consecutive snapshots.
    version_window = (
        f"PARTITION BY {', '.join(_ZONE_KEY)}, version ORDER BY snapshot_no"
    )
    return (
        versions.select(
            "*",
            *aliased_columns(
                spell=f"snapshot_no - row_number() OVER ({version_window})"
            ),
        )
        .groupBy(*_ZONE_KEY, "version", "spell")
        .agg(
            *aliased_columns(
                valid_from="min(valid_from)", valid_to="max_by(valid_to, snapshot_no)"
            )
        )
        .select(*_ZONE_KEY, "valid_from", "valid_to", "version.*")
    )


def _explode_lists(
    catalogs: DataFrame, keep: Sequence[str], list_exprs: dict[str, Sql]
) -> DataFrame:
    map_args = ", ".join(f"'{name}', {entries}" for name, entries in list_exprs.items())
    return catalogs.selectExpr(
        *keep, f"explode(map({map_args})) AS (list_name, entries)"
    ).selectExpr(*keep, "list_name", "posexplode(entries) AS (list_pos, entry)")
