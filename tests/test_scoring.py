import datetime

from haulwatch import Rules
from haulwatch.operators import scoring
from haulwatch.operators.baselines import trim_baseline_outliers
from haulwatch.operators.evaluation import evaluate, threshold_sweep
from tests.support import make_df, records, rows

DAY = datetime.date(2025, 3, 17)
COUNTS_SCHEMA = (
    "truck_id string, date date, restricted_zone_hit string, restricted_ping_count bigint,"
    " off_hours_pings bigint, dwell_unknown_pings bigint, fleet_p90 double"
)
LABELS_SCHEMA = "truck_id string, date date, is_anomaly boolean"


def make_truck_days(spark, counts):
    """Build one truck-day per tuple of restricted, off-hours and dwell counts and an optional p90."""
    return make_df(
        spark,
        [(f"T{n:05}", DAY, "park", *day_counts) for n, day_counts in enumerate(counts)],
        COUNTS_SCHEMA,
    )


# Input: restricted, off-hours and dwell counts, p90. Expected: dwell score, final score, severity, reason.
BOUNDARY_CASES = [
    ((2, 5, 0, 0), (0, 0, "none", "none")),
    ((3, 0, 0, 0), (0, 1.0, "high", "restricted_zone:park")),
    ((0, 6, 0, 0), (0, 0.85, "high", "off_hours_activity:6_pings")),
    ((3, 6, 12, 0), (1.0, 1.0, "high", "restricted_zone:park")),
    ((0, 0, 1, 0), (0.5, 0.35, "low", "none")),
    ((0, 0, 2, 0), (0.75, 0.525, "low", "excessive_dwell_unknown:2_pings")),
    ((0, 0, 3, 0), (1.0, 0.7, "medium", "excessive_dwell_unknown:3_pings")),
    ((0, 0, 1, 0.5), (0.5, 0.35, "low", "none")),
    ((0, 0, 5, 5), (0, 0, "none", "none")),
    ((0, 0, 6, 5), (0.55, 0.385, "low", "none")),
    ((0, 0, 5, 4), (0.562, 0.394, "low", "excessive_dwell_unknown:5_pings")),
    ((0, 0, 15, 7), (0.786, 0.55, "low", "excessive_dwell_unknown:15_pings")),
    ((0, 0, 16, 7), (0.821, 0.575, "medium", "excessive_dwell_unknown:16_pings")),
]


def test_decisions_at_threshold_boundaries(spark):
    decisions_df = scoring.with_decisions(
        make_truck_days(spark, [counts for counts, _ in BOUNDARY_CASES])
    )
    actual_df = decisions_df.select(
        "truck_id", "statistical_score", "final_score", "severity", "primary_reason"
    )
    assert [row[1:] for row in rows(actual_df)] == [
        expected for _, expected in BOUNDARY_CASES
    ]
    assert decisions_df.filter(
        "is_anomaly != (severity IN ('high', 'medium'))"
    ).isEmpty()


def test_score_rounding_matches_python_round(spark):
    counts = [
        (0, 0, dwell, tenths / 10)
        for dwell in range(1, 60)
        for tenths in range(0, 400, 4)
    ]
    for row in records(scoring.with_decisions(make_truck_days(spark, counts))):
        assert row["statistical_score"] == round(row["exact_dwell"], 3)
        assert row["final_score"] == round(row["exact_score"], 3)


def test_lists_every_reason_with_evidence(spark):
    decisions_df = scoring.with_decisions(
        make_truck_days(spark, [(3, 6, 12, 2), (1, 0, 12, 2), (0, 0, 0, 2)])
    )
    assert rows(scoring.decision_reasons(decisions_df).drop("date", "reason")) == [
        ("T00000", "dwell_outlier", 3, 12, None, 2.0),
        ("T00000", "off_hours", 2, 6, None, None),
        ("T00000", "restricted_violation", 1, 3, "park", None),
        ("T00001", "dwell_outlier", 1, 12, None, 2.0),
    ]


def test_percentiles_are_interpolated_without_float_error(spark):
    features_df = make_truck_days(spark, [(0, 0, dwell) for dwell in (0, 0, 1, 2, 12)])
    assert rows(scoring.fleet_baseline(features_df)) == [(5, 1.0, 8.0, 10.0)]


def test_p90_defaults_to_five_when_missing_from_supplied_baseline(spark):
    features_df = make_truck_days(spark, [(0, 0, 40)])
    empty_baseline_df = scoring.fleet_baseline(features_df.limit(0))
    for baseline in (
        {},
        {"dwell_unknown_p90": None},
        empty_baseline_df,
        empty_baseline_df.limit(0),
        spark.range(1),
    ):
        assert rows(
            scoring.score_truck_days(features_df, baseline).select("fleet_p90")
        ) == [(5.0,)]
    scored_df = scoring.score_truck_days(features_df, {"dwell_unknown_p90": 20})
    assert rows(scored_df.select("statistical_score")) == [(0.75,)]


def test_thresholds_and_weights_are_configurable(spark):
    strict_rules = Rules(min_restricted_pings=1, restricted_score=0.6, dwell_weight=1.0)
    decisions_df = scoring.with_decisions(
        make_truck_days(spark, [(1, 0, 0, 0), (0, 0, 3, 0)]), strict_rules
    )
    assert rows(decisions_df.select("severity", "final_score")) == [
        ("high", 1.0),
        ("medium", 0.6),
    ]


def test_evaluation_metrics_with_seven_false_negatives(spark):
    normal = (0, 0, 0)
    off_hours = (0, 20, 0)
    dwell_outlier = (0, 0, 12)
    features_df = make_truck_days(
        spark, [normal] * 261 + [off_hours] * 14 + [dwell_outlier] * 18 + [normal] * 7
    )
    labels_df = make_df(
        spark, [(f"T{n:05}", DAY, n >= 261) for n in range(300)], LABELS_SCHEMA
    )
    decisions_df = scoring.score_truck_days(features_df)

    assert rows(scoring.fleet_baseline(features_df)) == [(300, 0.0, 0.0, 12.0)]
    assert rows(evaluate(decisions_df, labels_df)) == [
        (300, 32, 0, 7, 261, 1.0, 0.821, 0.901)
    ]
    flagged_counts = [row[1] for row in rows(threshold_sweep(decisions_df, labels_df))]
    assert flagged_counts == [300] + [32] * 70 + [14] * 15 + [0] * 15


def test_outlier_trimming_iterates_until_convergence(spark):
    dwell_counts = [0] * 5 + [1000**power for power in range(1, 5)]
    passes = rows(
        trim_baseline_outliers(
            make_truck_days(
                spark, [(3, 0, 0)] + [(0, 0, dwell) for dwell in dwell_counts]
            )
        )
    )
    assert [
        (n_input, n_removed, is_final) for _, n_input, _, n_removed, is_final in passes
    ] == [
        (10, 2, False),
        (8, 1, False),
        (7, 1, False),
        (6, 0, True),
    ]


def test_outlier_trimming_stops_when_no_rows_remain(spark):
    assert rows(trim_baseline_outliers(make_truck_days(spark, [(3, 0, 0)]))) == [
        (1, 1, 0.0, 1, True)
    ]
