"""Enrich individual pings with cell, zone and time attributes without shuffling the pings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from haulwatch.functions.columns import (
    Sql,
    double,
    finite_or_null,
    aliased_columns,
    percent,
)
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid, cell_q, cell_r
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.schemas import ENRICHMENT_COLUMNS

ZONE_LABEL = "coalesce(authorized_label, 'unknown')"
RESTRICTED_VIOLATION = "coalesce(restricted_name, '')"


def index_cells(pings: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Add ``cell`` and its axial coordinates ``q`` and ``r``, all null for invalid positions."""
    indexed = pings.select("*", *aliased_columns(cell=grid.cell()))
    return indexed.select("*", *aliased_columns(q=cell_q("cell"), r=cell_r("cell")))


def with_finite_measures(pings: DataFrame) -> DataFrame:
    """Replace NaN and infinite coordinates and speeds with null so they can't corrupt averages."""
    measures = ("latitude", "longitude", "speed_kmh")
    return pings.withColumns({name: expr(finite_or_null(name)) for name in measures})


def enrich_pings(pings: DataFrame, index: ZoneIndex) -> DataFrame:
    """Add ``cell``, ``zone``, ``zone_type``, ``restricted_violation``, ``hour`` and ``date``.

    All rows and columns are preserved, including incomplete rows. ``zone`` is ``'unknown'``
    outside authorized zones, and ``restricted_violation`` is empty outside restricted zones.
    """
    passthrough_columns = [
        f"`{name}`" for name in pings.columns if name not in ENRICHMENT_COLUMNS
    ]
    return index.locate(with_finite_measures(pings)).selectExpr(
        *passthrough_columns,
        "cell",
        f"{ZONE_LABEL} AS zone",
        f"substring_index({ZONE_LABEL}, ':', 1) AS zone_type",
        f"{RESTRICTED_VIOLATION} AS restricted_violation",
        "hour(ts) AS hour",
        "date(ts) AS date",
    )


def with_zone_flags(pings: DataFrame, index: ZoneIndex) -> DataFrame:
    """Add only ``cell`` and the ``authorized`` and ``restricted`` zone membership flags."""
    flags = aliased_columns(
        authorized="authorized_id IS NOT NULL", restricted="restricted_id IS NOT NULL"
    )
    return index.locate(pings).select(
        *(f"`{name}`" for name in pings.columns), "cell", *flags
    )


def is_off_hours(hour: Sql, rules: Rules = DEFAULT_RULES) -> Sql:
    return f"({hour} < {rules.first_work_hour} OR {hour} > {rules.last_work_hour})"


def is_stationary(rules: Rules = DEFAULT_RULES) -> Sql:
    """Return a SQL predicate for stationary pings, which is null when the speed is missing."""
    return f"(speed_kmh < {double(rules.standing_kmh)})"


def ping_flags(rules: Rules = DEFAULT_RULES) -> dict[str, Sql]:
    """Return SQL expressions for the three anomaly flags of an enriched ping (never null)."""
    return {
        "is_restricted": "restricted_violation != '' IS TRUE",
        "is_off_hours": f"{is_off_hours('hour', rules)} IS TRUE",
        "is_unknown_dwell": f"(zone = 'unknown' AND {is_stationary(rules)}) IS TRUE",
    }


def with_ping_flags(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the flag columns defined by :func:`ping_flags`."""
    return enriched.withColumns(
        {name: expr(flag) for name, flag in ping_flags(rules).items()}
    )


def coverage_measures() -> list[Column]:
    """Return aggregate expressions that measure zone coverage of enriched pings."""
    authorized = "zone != 'unknown'"
    restricted = "restricted_violation != ''"
    return aliased_columns(
        n_pings="count(*)",
        n_authorized=f"count_if({authorized})",
        authorized_pct=percent(f"count_if({authorized})", "count(*)"),
        n_restricted=f"count_if({restricted})",
        n_both=f"count_if({authorized} AND {restricted})",
        n_unplaced="count_if(cell IS NULL)",
    )
