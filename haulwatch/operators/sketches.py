"""Approximate aggregations using fixed-size sketches, which avoid shuffling the raw pings."""

import math

from pyspark.sql import DataFrame

from haulwatch.functions.clock import week_start
from haulwatch.functions.columns import double, aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid
from haulwatch.operators.enrich import is_stationary, ping_flags
from haulwatch.operators.features import HAS_DAY
from haulwatch.rules import DEFAULT_RULES, Rules

# 2^14 HyperLogLog buckets: about 8 KB per sketch, with a standard error of 0.8 percent.
_HLL_LOG_BUCKETS = 14


def daily_coverage_sketches(
    pings: DataFrame, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Return the exact ping count and mergeable sketches of distinct trucks and cells per date."""
    return (
        pings.filter(HAS_DAY)
        # Hash the ids first because the sketch ignores empty strings.
        .select(
            *aliased_columns(
                date="date(ts)", truck="xxhash64(truck_id)", cell=grid.cell()
            )
        )
        .groupBy("date")
        .agg(
            *aliased_columns(
                n_pings="count(*)",
                trucks=f"hll_sketch_agg(truck, {_HLL_LOG_BUCKETS})",
                cells=f"hll_sketch_agg(cell, {_HLL_LOG_BUCKETS})",
            )
        )
    )


def fleet_coverage(daily_sketches: DataFrame) -> DataFrame:
    """Roll up ping counts and approximate distinct trucks and cells by day, week and overall."""
    periods = f"""stack(3, 'day', date, 'week', {week_start("date")}, 'total', NULL)
        AS (level, period)"""
    return (
        daily_sketches.selectExpr("*", periods)
        .groupBy("level", "period")
        .agg(
            *aliased_columns(
                period_start="nvl(period, min(date))",
                n_pings="sum(n_pings)",
                approx_trucks="hll_sketch_estimate(hll_union_agg(trucks))",
                approx_cells="hll_sketch_estimate(hll_union_agg(cells))",
            )
        )
        .drop("period")
    )


def speed_percentiles(
    enriched_pings: DataFrame, rank_error: float = 0.002, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p95 driving speeds per zone type and hour of day."""
    accuracy = math.ceil(1 / rank_error)
    percentiles = f"percentile_approx(speed_kmh, array(0.5D, 0.9D, 0.95D), {accuracy})"
    return (
        enriched_pings.filter(f"hour IS NOT NULL AND NOT {is_stationary(rules)}")
        .groupBy("zone_type", "hour")
        .agg(*aliased_columns(n_pings="count(*)", kmh=percentiles))
        .selectExpr(
            "* EXCEPT (kmh)",
            "kmh[0] AS p50_kmh",
            "kmh[1] AS p90_kmh",
            "kmh[2] AS p95_kmh",
        )
    )


def dwell_hot_cells(
    enriched_pings: DataFrame,
    min_share: float = 0.003,
    rules: Rules = DEFAULT_RULES,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return cells whose estimated share of all unknown dwell pings is at least ``min_share``.

    Counts come from a frequent-items sketch, accurate to within ``min_share / 8`` of the total.
    """
    max_cells = math.ceil(2 / min_share)
    return (
        enriched_pings.filter(
            f"cell IS NOT NULL AND {ping_flags(rules)['is_unknown_dwell']}"
        )
        .agg(
            *aliased_columns(
                total_pings="count(*)",
                frequent=f"approx_top_k(cell, {max_cells}, {15 * max_cells})",
            )
        )
        .selectExpr("total_pings", "inline(frequent) AS (cell, approx_pings)")
        .filter(f"approx_pings >= {double(min_share)} * total_pings")
        .selectExpr(
            "cell",
            f"{grid.centre_lat('cell')} AS lat",
            f"{grid.centre_lon('cell')} AS lon",
            "approx_pings",
            "total_pings",
        )
    )
