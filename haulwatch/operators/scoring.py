"""Score truck-day features to produce explainable anomaly decisions.

Two hard rules (restricted zones, off-hours work) always take precedence. A third, statistical
score flags days with far more dwell at unknown locations than the rest of the fleet.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from haulwatch.functions.columns import Sql, double, aliased_columns, round_score
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.schemas import DAY_KEY, EVIDENCE, FEATURE_COLUMNS
from haulwatch.sources.workspace import materialize

Baseline = DataFrame | Mapping[str, float | None]

# Maps each reason kind to its ping count column and reason code expression, in priority order.
_REASONS = {
    "restricted_violation": (
        "restricted_ping_count",
        "concat('restricted_zone:', restricted_zone_hit)",
    ),
    "off_hours": (
        "off_hours_pings",
        "concat('off_hours_activity:', off_hours_pings, '_pings')",
    ),
    "dwell_outlier": (
        "dwell_unknown_pings",
        "concat('excessive_dwell_unknown:', dwell_unknown_pings, '_pings')",
    ),
}


def dwell_percentile(percent: int, weight: Sql = "1L") -> Sql:
    """Build a SQL aggregate for the exact, interpolated percentile of ``dwell_unknown_pings``.

    Spark keeps one counter per distinct value, and N pings allow at most sqrt(2N) distinct daily
    counts. The exact result is a multiple of 0.01, so rounding only removes floating-point error.
    """
    return (
        f"round(percentile(dwell_unknown_pings, {double(percent / 100)}, {weight}), 2)"
    )


def fleet_baseline(features: DataFrame) -> DataFrame:
    """Return one row with the truck-day count and the p50, p90 and p95 of unknown dwell."""
    percentiles = {f"dwell_unknown_p{p}": dwell_percentile(p) for p in (50, 90, 95)}
    return features.agg(*aliased_columns(n_truck_days="count(*)", **percentiles))


def with_baseline(
    truck_days: DataFrame, baseline: Baseline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``fleet_p90`` from a one-row DataFrame or mapping, defaulting to ``rules.default_p90``."""
    if not isinstance(baseline, DataFrame):
        p90 = lit(baseline.get("dwell_unknown_p90"))
    elif "dwell_unknown_p90" in baseline.columns:
        p90 = baseline.select("dwell_unknown_p90").scalar()
    else:
        p90 = lit(None)
    return truck_days.withColumn(
        "fleet_p90", coalesce(p90, lit(float(rules.default_p90)))
    )


def with_rule_hits(
    truck_days: DataFrame,
    min_restricted_pings: Sql | int,
    max_off_hours_pings: Sql | int,
) -> DataFrame:
    """Add a boolean column for each hard rule. Thresholds may be numbers or SQL expressions."""
    return truck_days.selectExpr(
        "*",
        f"restricted_ping_count >= {min_restricted_pings} AS restricted_violation_fired",
        f"off_hours_pings > {max_off_hours_pings} AS off_hours_fired",
    )


def with_exact_scores(truck_days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the unrounded scores and ``is_anomaly`` to days with rule hits and ``fleet_p90``."""
    rule_score = f"""greatest(
        if(restricted_violation_fired, {double(rules.restricted_score)}, 0),
        if(off_hours_fired, {double(rules.off_hours_score)}, 0))"""
    excess_ratio = "(dwell_unknown_pings / greatest(fleet_p90, 1) - 1)"
    dwell_score = f"""if(dwell_unknown_pings > fleet_p90,
        least(1, {double(rules.dwell_base_score)} + {double(rules.dwell_slope)} * {excess_ratio}), 0)"""
    return truck_days.selectExpr(
        "*",
        f"{rule_score} AS exact_rule",
        f"{dwell_score} AS exact_dwell",
        f"greatest(exact_rule, {double(rules.dwell_weight)} * exact_dwell) AS exact_score",
        f"exact_dwell > {double(rules.dwell_reason_above)} AS dwell_outlier_fired",
        f"exact_score >= {double(rules.flag_from)} AS is_anomaly",
    )


def flag_anomalies(truck_days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the unrounded scores and ``is_anomaly`` from the three ping counts and ``fleet_p90``."""
    rule_hits = with_rule_hits(
        truck_days, rules.min_restricted_pings, rules.max_off_hours_pings
    )
    return with_exact_scores(rule_hits, rules)


def with_decisions(truck_days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add scores, severity, reason and evidence to truck-days that have a ``fleet_p90`` column.

    Thresholds apply to the exact scores; only the three published scores are rounded.
    """
    reason_clauses = " ".join(
        f"WHEN {kind}_fired THEN {code_expr}"
        for kind, (_, code_expr) in _REASONS.items()
    )
    return flag_anomalies(truck_days, rules).select(
        "*",
        *aliased_columns(
            severity=f"""CASE
                WHEN exact_score >= {double(rules.high_from)} THEN 'high'
                WHEN exact_score >= {double(rules.medium_from)} THEN 'medium'
                WHEN exact_score >= {double(rules.low_from)} THEN 'low'
                ELSE 'none' END""",
            primary_reason=f"CASE {reason_clauses} ELSE 'none' END",
            rule_score=round_score("exact_rule"),
            statistical_score=round_score("exact_dwell"),
            final_score=round_score("exact_score"),
            evidence=f"""cast(struct(
                if(restricted_violation_fired,
                   struct(restricted_zone_hit, restricted_ping_count), NULL),
                if(off_hours_fired, struct(off_hours_pings), NULL),
                if(dwell_outlier_fired, struct(dwell_unknown_pings, fleet_p90), NULL)
            ) AS {EVIDENCE})""",
        ),
    )


def score_truck_days(
    features: DataFrame, baseline: Baseline | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each truck-day against ``baseline``, which is computed from ``features`` if omitted.

    In that case the features are materialized first, so the pings are scanned only once.
    """
    if baseline is None:
        features = materialize(features, "features")
        baseline = fleet_baseline(features)
    return with_decisions(with_baseline(features, baseline, rules), rules)


def audit_trail(decisions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the published audit columns: decision, scores, evidence and input features."""
    return decisions.selectExpr(
        *DAY_KEY,
        "is_anomaly",
        "severity",
        "primary_reason",
        "rule_score",
        "statistical_score",
        "final_score",
        "evidence",
        *FEATURE_COLUMNS,
        *extra_columns,
    )


def decision_reasons(decisions: DataFrame) -> DataFrame:
    """Return one row per truck-day and triggered reason, numbered in priority order."""
    reasons = ", ".join(
        f"""if(evidence.{kind} IS NOT NULL,
            struct('{kind}' AS kind, {code_expr} AS reason, {count_column} AS pings), NULL)"""
        for kind, (count_column, code_expr) in _REASONS.items()
    )
    fired_reasons = decisions.selectExpr(
        *DAY_KEY,
        "evidence",
        f"posexplode(array_compact(array({reasons}))) AS (pos, fired)",
    )
    return fired_reasons.selectExpr(
        *DAY_KEY,
        "fired.kind",
        "pos + 1 AS reason_no",
        "fired.reason",
        "fired.pings",
        "if(fired.kind = 'restricted_violation', evidence.restricted_violation.zone, NULL) AS zone",
        "if(fired.kind = 'dwell_outlier', evidence.dwell_outlier.fleet_p90, NULL) AS fleet_p90",
    )
