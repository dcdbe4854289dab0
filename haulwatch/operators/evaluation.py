"""Evaluate detection quality against usable labels.

Every (decision, label) pair for a truck-day counts, including duplicate and conflicting labels.
Labels are aggregated per truck-day before joining, so duplicates never cause join fan-out.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from haulwatch.functions.columns import aliased_columns, round_score
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid, disk_size, grid_distance
from haulwatch.operators import scoring
from haulwatch.operators.enrich import enrich_pings, is_stationary, with_ping_flags
from haulwatch.operators.features import HAS_DAY, PING_COUNTS
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.labels import label_votes
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.operators.zones import ZoneIndex, explode_place_cells
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize

CONFUSION = {
    "true_positives": "nvl(sum(if(is_anomaly, n_anomalous, 0)), 0)",
    "false_positives": "nvl(sum(if(is_anomaly, n_normal, 0)), 0)",
    "false_negatives": "nvl(sum(if(is_anomaly, 0, n_anomalous)), 0)",
    "true_negatives": "nvl(sum(if(is_anomaly, 0, n_normal)), 0)",
}

# Expected detection reason for each labelled anomaly type.
EXPECTED_REASON = {
    "restricted_zone": "restricted_violation",
    "off_hours": "off_hours",
    "off_route": "dwell_outlier",
}

_COUNT_AGGREGATES = {
    "n_days": "count(*)",
    "n_anomalous": "sum(n_anomalous)",
    "n_normal": "sum(n_normal)",
}
_N_FLAGGED = "nvl(sum(if(is_anomaly, n_days, 0)), 0)"


def evaluate(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the pair count, confusion matrix, precision, recall and F1."""
    pairs = decisions.select(*DAY_KEY, "is_anomaly").join(label_votes(labels), DAY_KEY)
    total = "nvl(sum(n_anomalous + n_normal), 0)"
    return _with_quality_metrics(
        pairs.agg(*aliased_columns(total_truck_days=total, **CONFUSION))
    )


def _with_quality_metrics(confusion: DataFrame) -> DataFrame:
    precision = "(true_positives / greatest(true_positives + false_positives, 1))"
    recall = "(true_positives / greatest(true_positives + false_negatives, 1))"
    f1 = f"2 * {precision} * {recall} / greatest({precision} + {recall}, 0.001D)"
    return confusion.select(
        "*",
        *aliased_columns(
            precision=round_score(precision),
            recall=round_score(recall),
            f1=round_score(f1),
        ),
    )


def labelled_decisions(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each decision to every ``label`` for its truck-day, returning one row per pair."""
    return lookup_join(
        labels.withColumnRenamed("is_anomaly", "label"), decisions, DAY_KEY
    )


def misclassified_days(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return truck-days where any label contradicts the decision, with the underlying counts."""
    votes = labels.groupBy(*DAY_KEY).agg(
        *aliased_columns(
            n_anomalous="count_if(is_anomaly)",
            n_normal="count_if(NOT is_anomaly)",
            anomalous_type="min(anomaly_type) FILTER (WHERE is_anomaly)",
            normal_type="min(anomaly_type) FILTER (WHERE NOT is_anomaly)",
        )
    )
    return (
        decisions.join(votes, DAY_KEY)
        .selectExpr(
            *DAY_KEY,
            "if(is_anomaly, 'false_positive', 'false_negative') AS error",
            "if(is_anomaly, n_normal, n_anomalous) AS n_labels",
            "if(is_anomaly, normal_type, anomalous_type) AS anomaly_type",
            "n_anomalous > 0 AND n_normal > 0 AS disputed",
            "severity",
            "primary_reason",
            "final_score",
            "restricted_ping_count",
            "off_hours_pings",
            "dwell_unknown_pings",
        )
        .filter("n_labels > 0")
    )


def recall_by_anomaly_type(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return recall per anomaly type, with detection, near-miss and expected-reason counts."""
    has_expected_reason = " OR ".join(
        f"(anomaly_type = '{anomaly_type}' AND evidence.{reason} IS NOT NULL)"
        for anomaly_type, reason in EXPECTED_REASON.items()
    )
    return (
        labelled_decisions(decisions, labels.filter("is_anomaly"))
        .withColumn(
            "anomaly_type",
            expr("nvl(nullif(lower(trim(anomaly_type)), ''), 'untyped')"),
        )
        .groupBy("anomaly_type")
        .agg(
            *aliased_columns(
                n_labelled="count(*)",
                n_caught="count_if(is_anomaly)",
                n_near_misses="count_if(severity = 'low')",
                n_right_reason=f"count_if(is_anomaly AND ({has_expected_reason}))",
                recall="count_if(is_anomaly) / count(*)",
            )
        )
    )


def threshold_sweep(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute detection metrics at each flagging threshold from 0 to 100 percent.

    Truck-days are aggregated once by the highest threshold they meet, so the sweep itself
    processes at most 101 groups.
    """
    # Multiplying by 100 can introduce floating-point error, so verify with a direct comparison.
    nearest_pct = "int(rint(exact_score * 100))"
    highest_reached = f"{nearest_pct} - if(exact_score >= {nearest_pct} / 100, 0, 1)"
    outcomes = (
        decisions.join(label_votes(labels), DAY_KEY, "left")
        .groupBy(*aliased_columns(highest_reached=highest_reached))
        .agg(*aliased_columns(**_COUNT_AGGREGATES))
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .selectExpr("*", "highest_reached >= threshold_pct AS is_anomaly")
    )
    thresholds = decisions.sparkSession.range(101).selectExpr(
        "int(id) AS threshold_pct"
    )
    return _with_quality_metrics(
        thresholds.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(*aliased_columns(n_flagged=_N_FLAGGED, **CONFUSION))
    )


def backtest_grid(
    pings: DataFrame,
    places: DataFrame,
    labels: DataFrame,
    rings: Sequence[int] = (1, 2, 3),
    min_restricted: Sequence[int] = (1, 2, 3, 5),
    max_off_hours: Sequence[int] = (3, 5, 10),
    rules: Rules = DEFAULT_RULES,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Compute detection metrics for every combination of authorized-zone size and rule thresholds.

    Pings are scanned once regardless of the size of the parameter grid. Truck-days with identical
    counts are then grouped, and each group is scored under every parameter combination.
    """
    dwell_by_rings = ", ".join(f"{k}, dwell_{k}" for k in rings)
    grouped_counts = materialize(
        _counts_by_rings(pings, places, rings, rules, grid)
        .join(label_votes(labels), DAY_KEY, "left")
        .selectExpr(
            "*", f"explode(map({dwell_by_rings})) AS (rings, dwell_unknown_pings)"
        )
        .groupBy(
            "rings", "restricted_ping_count", "off_hours_pings", "dwell_unknown_pings"
        )
        .agg(*aliased_columns(**_COUNT_AGGREGATES)),
        "tallies",
    )
    p90 = scoring.dwell_percentile(90, "n_days")
    baselines = grouped_counts.groupBy("rings").agg(*aliased_columns(fleet_p90=p90))
    threshold_pairs = ", ".join(
        f"({a}, {b})" for a, b in product(min_restricted, max_off_hours)
    )
    thresholds = f"inline(array({threshold_pairs})) AS (min_restricted, max_off_hours)"
    trials = grouped_counts.join(broadcast(baselines), "rings").selectExpr(
        "*", thresholds
    )
    outcomes = scoring.with_exact_scores(
        scoring.with_rule_hits(trials, "min_restricted", "max_off_hours"), rules
    )
    param_grid = (
        pings.sparkSession.range(1)
        .select(explode(lit(list(rings))).alias("rings"))
        .selectExpr("rings", thresholds)
    )
    return _with_quality_metrics(
        param_grid.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("rings", "min_restricted", "max_off_hours")
        .agg(
            *aliased_columns(
                dwell_unknown_p90="max(fleet_p90)", n_flagged=_N_FLAGGED, **CONFUSION
            )
        )
    )


def _counts_by_rings(
    pings: DataFrame,
    places: DataFrame,
    rings: Sequence[int],
    rules: Rules,
    grid: HexGrid,
) -> DataFrame:
    """Return both rule counts per truck-day, plus ``dwell_K`` for authorized zones of K rings."""
    authorized = places.filter("NOT restricted")
    zone_distances = (
        explode_place_cells(authorized, max(rings), grid)
        .groupBy("cell")
        .agg(*aliased_columns(steps_to_zone=f"min({grid_distance('cell', 'centre')})"))
    )
    is_small = fits_broadcast(authorized, disk_size(max(rings)))
    stationary = is_stationary(rules)
    enriched = enrich_pings(pings.filter(HAS_DAY), ZoneIndex.build(places, grid=grid))
    return (
        lookup_join(
            with_ping_flags(enriched, rules), zone_distances, ["cell"], "left", is_small
        )
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                restricted_ping_count=PING_COUNTS["restricted_ping_count"],
                off_hours_pings=PING_COUNTS["off_hours_pings"],
                **{
                    f"dwell_{k}": f"count_if({stationary} AND (steps_to_zone <= {k}) IS NOT TRUE)"
                    for k in rings
                },
            )
        )
    )
