"""Aggregate fleet activity by grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, ln

from haulwatch.functions.columns import aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid, disk
from haulwatch.operators.enrich import with_ping_flags
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize


def cell_neighbours(cells: DataFrame, steps: int) -> DataFrame:
    """Explode each row to one row per ``neighbour`` within ``steps`` of its ``cell``."""
    return cells.selectExpr("*", f"explode({disk('cell', steps)}) AS neighbour")


def cell_heatmap(
    enriched: DataFrame,
    steps: int = 2,
    rules: Rules = DEFAULT_RULES,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Aggregate traffic and unknown dwell per visited cell, plus its neighbourhood's dwell."""
    cell_stats = materialize(
        with_ping_flags(enriched.filter("cell IS NOT NULL"), rules)
        .groupBy("cell", "zone")
        .agg(
            *aliased_columns(
                n_pings="count(*)",
                n_trucks="count(DISTINCT truck_id)",
                dwell_pings="count_if(is_unknown_dwell)",
                mean_speed="avg(speed_kmh)",
            )
        ),
        "cells",
    )
    nearby_dwell = (
        cell_neighbours(cell_stats.filter("dwell_pings > 0"), steps)
        .groupBy(*aliased_columns(cell="neighbour"))
        .agg(*aliased_columns(nearby_dwell_pings="sum(dwell_pings)"))
    )
    return cell_stats.join(nearby_dwell, "cell", "left").selectExpr(
        "cell",
        f"{grid.centre_lat('cell')} AS lat",
        f"{grid.centre_lon('cell')} AS lon",
        *cell_stats.columns[1:],
        "nvl(nearby_dwell_pings, 0) AS nearby_dwell_pings",
    )


def route_rarity(tracks: DataFrame, index: ZoneIndex) -> DataFrame:
    """Score each truck-day by the rarity of its cells outside authorized zones. Needs no plan.

    Rarity is inverse document frequency (IDF): the fewer trucks ever visited a cell, the higher.
    """
    day_cells = materialize(
        index.locate(tracks)
        .filter("authorized_id IS NULL")
        .selectExpr("truck_id", "date(ts) AS date", "cell")
        .distinct(),
        "day-cells",
    )
    popularity = day_cells.groupBy("cell").agg(
        *aliased_columns(popularity="count(DISTINCT truck_id)")
    )
    n_trucks = day_cells.agg(count_distinct("truck_id")).scalar()
    cell_idf = popularity.withColumn("rarity", ln(n_trucks / col("popularity")))
    return (
        lookup_join(day_cells, cell_idf, ["cell"])
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                n_cells="count(*)",
                n_private_cells="count_if(popularity = 1)",
                rarity="avg(rarity)",
                rarest_cell="min(struct(popularity, cell)).cell",
            )
        )
    )
