"""Rolling, trimmed and per-fleet alternatives to a single global baseline."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulwatch.functions.columns import aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid
from haulwatch.operators import catalogs
from haulwatch.operators.enrich import enrich_pings
from haulwatch.operators.features import truck_day_counts
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.scoring import (
    with_decisions,
    dwell_percentile,
    flag_anomalies,
    with_baseline,
)
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.workspace import materialize


def score_against_history(
    features: DataFrame, lookback_days: int = 7, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each day against a trailing fleet baseline, so later data never changes the result.

    Only each date's small histogram of dwell counts is exploded to the following dates, rather
    than its truck-days. ``history_days`` is the number of truck-days in the baseline.
    """
    features = materialize(features, "features")
    baselines = (
        features.groupBy("date", "dwell_unknown_pings")
        .agg(*aliased_columns(n_days="count(*)"))
        .selectExpr("*", f"explode(sequence(1, {lookback_days})) AS ahead")
        .groupBy(*aliased_columns(date="date_add(date, ahead)"))
        .agg(
            *aliased_columns(
                history_days="sum(n_days)", fleet_p90=dwell_percentile(90, "n_days")
            )
        )
    )
    days = lookup_join(features, baselines, ["date"], "left")
    return with_decisions(
        days.fillna({"history_days": 0, "fleet_p90": rules.default_p90}), rules
    )


def trim_baseline_outliers(
    features: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Iteratively compute the p90 and drop flagged days until none or all of them are flagged.

    Returns one row per iteration; the last has a baseline not inflated by anomalies. Iterations
    run on a histogram of the count features, which stays small regardless of the number of days.
    """
    # Cap counts at their rule thresholds to share buckets; larger values don't affect decisions.
    histogram = materialize(
        features.select(
            *aliased_columns(
                restricted_ping_count=f"least(restricted_ping_count, {rules.min_restricted_pings})",
                off_hours_pings=f"least(off_hours_pings, {rules.max_off_hours_pings + 1})",
                dwell_unknown_pings="dwell_unknown_pings",
            )
        )
        .groupBy("restricted_ping_count", "off_hours_pings", "dwell_unknown_pings")
        .agg(*aliased_columns(n_days="count(*)")),
        "tallies",
    )
    iterations = []
    while True:
        p90 = histogram.agg(expr(dwell_percentile(90, "n_days"))).first()[0]
        scored = flag_anomalies(
            with_baseline(histogram, {"dwell_unknown_p90": p90}, rules), rules
        )
        n_removed = "sum(if(is_anomaly, n_days, 0))"
        summary = scored.agg(
            *aliased_columns(
                round_no=f"{len(iterations) + 1}",
                n_truck_days="sum(n_days)",
                dwell_unknown_p90="max(fleet_p90)",
                n_removed=n_removed,
                is_final=f"{n_removed} IN (0, sum(n_days))",
            )
        )
        iterations.append(summary.filter("n_truck_days > 0"))
        if summary.filter("NOT is_final").isEmpty():
            return reduce(DataFrame.unionByName, iterations)
        histogram = scored.filter("NOT is_anomaly").select(*histogram.columns)


def score_per_fleet(
    pings: DataFrame,
    trucks: DataFrame,
    catalog_saves: DataFrame,
    rules: Rules = DEFAULT_RULES,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Score each fleet's days against its own baseline, using the catalog effective at each ping.

    Pings from trucks without a fleet are dropped. Pings that predate a fleet's first readable
    catalog are treated as being in unknown locations.
    """
    saves = materialize(
        catalogs.parse_saves(catalog_saves).drop("catalog_json"), "catalogs"
    )
    places = catalogs.entry_places(catalogs.saved_entries(saves).filter("usable"))
    fleet_pings = lookup_join(
        pings, trucks.select("truck_id", "fleet_id").dropna(), ["truck_id"]
    )
    with_catalog = catalogs.with_effective_catalog(fleet_pings, saves)
    enriched = enrich_pings(
        with_catalog, ZoneIndex.build(places, grid=grid, per=["catalog_id"])
    )
    days = materialize(
        truck_day_counts(enriched, rules, keep=["fleet_id"]), "fleet-days"
    )
    baselines = days.groupBy("fleet_id").agg(
        *aliased_columns(fleet_p90=dwell_percentile(90))
    )
    return with_decisions(lookup_join(days, baselines, ["fleet_id"]), rules)
