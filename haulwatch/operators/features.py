"""Compute the eight features of a truck-day: one exact ``truck_id`` on one calendar date."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from haulwatch.functions.columns import Sql, aliased_columns, round_mean
from haulwatch.functions.hexgrid import bit_in_block, block
from haulwatch.operators.enrich import with_ping_flags
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.schemas import DAY_KEY, FEATURE_COLUMNS

HAS_DAY = "truck_id IS NOT NULL AND ts IS NOT NULL"

# These aggregates require the columns added by with_ping_flags.
PING_COUNTS = {
    "n_pings": "count(ts)",
    "restricted_ping_count": "count_if(is_restricted)",
    "off_hours_pings": "count_if(is_off_hours)",
    "dwell_unknown_pings": "count_if(is_unknown_dwell)",
}
RESTRICTED_ZONE_HIT = "max(nullif(restricted_violation, ''))"
ZONES_VISITED = "bigint(size(collect_set(zone)))"


def truck_day_features(
    enriched: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_counts: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Return one row per truck-day with the features used by scoring and the audit trail.

    Pings are pre-aggregated by truck-day, zone and 64-cell block. This distributes hot truck keys
    across the cluster, and each block's visited cells fit in a single integer bitmap, giving an
    exact distinct count. Only zone labels are collected into a set, bounded by the zone register.

    All pings for a day must be enriched with the same index, so that each cell maps to one zone.
    ``extra_counts`` maps additional column names to predicates whose matching pings are counted.
    """
    extra_aggs = {
        name: f"count_if({condition})"
        for name, condition in (extra_counts or {}).items()
    }
    speed_aggs = {"speed_sum": "sum(speed_kmh)", "n_speeds": "count(speed_kmh)"}
    additive_aggs = PING_COUNTS | extra_aggs | speed_aggs
    per_block = (
        with_ping_flags(enriched.filter(HAS_DAY), rules)
        .groupBy(
            *DAY_KEY,
            "zone",
            "restricted_violation",
            *aliased_columns(block=block("cell")),
        )
        .agg(*aliased_columns(**additive_aggs, cells=f"bit_or({bit_in_block('cell')})"))
    )
    per_day = per_block.groupBy(*DAY_KEY).agg(
        *aliased_columns(
            **_sums(additive_aggs),
            restricted_zone_hit=RESTRICTED_ZONE_HIT,
            unique_cells_visited="nvl(sum(bit_count(cells)), 0)",
            unique_zones_visited=ZONES_VISITED,
            avg_speed=round_mean("try_divide(sum(speed_sum), sum(n_speeds))"),
        )
    )
    return per_day.selectExpr(*DAY_KEY, *FEATURE_COLUMNS, *extra_aggs)


def truck_day_counts(
    enriched: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return only the features needed for scoring, skipping the expensive distinct counts.

    ``keep`` lists additional columns to retain, which must be constant within a truck-day.
    """
    return (
        with_ping_flags(enriched.filter(HAS_DAY), rules)
        .groupBy(*DAY_KEY, *keep, "restricted_violation")
        .agg(*aliased_columns(**PING_COUNTS))
        .groupBy(*DAY_KEY, *keep)
        .agg(
            *aliased_columns(
                **_sums(PING_COUNTS), restricted_zone_hit=RESTRICTED_ZONE_HIT
            )
        )
    )


def _sums(columns: Iterable[str]) -> dict[str, Sql]:
    return {name: f"sum({name})" for name in columns}


def register_pings_view(enriched: DataFrame, view: str = "gps") -> None:
    """Register the enriched pings as a session-scoped temporary view named ``view``."""
    enriched.createOrReplaceTempView(view)
