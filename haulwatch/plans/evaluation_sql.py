"""DuckDB SQL equivalents of the plans in :mod:`haulwatch.plans.evaluation`."""

from haulwatch.plans.common_sql import round_score, seconds_between
from haulwatch.plans.detection_sql import (
    DECISIONS,
    ENRICH_PINGS,
    DWELL_P90,
    VERDICT_COLUMNS,
    aggregate_day_features,
    scored,
)
from haulwatch.plans.zones_sql import PLACES, covered_cells

LOAD_DAY_LABELS = r"""
SELECT truck_id, date, is_anomaly, anomaly_type,
       count(DISTINCT is_anomaly) OVER (PARTITION BY truck_id, date) = 2 AS disputed
FROM (SELECT *, try_cast(left(trim(label_date, ' '), 10) AS DATE) AS date FROM day_labels)
WHERE truck_id IS NOT NULL AND is_anomaly IS NOT NULL AND date IS NOT NULL
  AND regexp_matches(trim(label_date, ' '), '^\d{4}-\d\d-\d\d([ T]|$)')"""

_LABELS = f"SELECT * RENAME (is_anomaly AS label) FROM ({LOAD_DAY_LABELS})"
_DECISIONS_WITH_LABELS = (
    f"SELECT * FROM ({DECISIONS}) JOIN ({_LABELS}) USING (truck_id, date)"
)

_PRECISION = "(true_positives / greatest(true_positives + false_positives, 1))"
_RECALL = "(true_positives / greatest(true_positives + false_negatives, 1))"
_QUALITY_METRICS = f"""
count(*) FILTER (is_anomaly AND label) AS true_positives,
count(*) FILTER (is_anomaly AND NOT label) AS false_positives,
count(*) FILTER (NOT is_anomaly AND label) AS false_negatives,
count(*) FILTER (NOT is_anomaly AND NOT label) AS true_negatives,
{round_score(_PRECISION)} AS "precision", {round_score(_RECALL)} AS recall,
{round_score(f"2 * {_PRECISION} * {_RECALL} / greatest({_PRECISION} + {_RECALL}, 0.001)")} AS f1"""
_N_FLAGGED = "count(DISTINCT (truck_id, date)) FILTER (is_anomaly) AS n_flagged"

SEVERITY_COUNTS = """
count(*) FILTER (is_anomaly) AS n_flagged, count(*) FILTER (severity = 'high') AS n_high,
count(*) FILTER (severity = 'medium') AS n_medium, count(*) FILTER (severity = 'low') AS n_low"""

LABEL_PROFILE = """
SELECT count(*) AS n_labels, count(*) FILTER (is_anomaly) AS n_anomalous,
       100 * n_anomalous / nullif(n_labels, 0) AS anomalous_pct
FROM day_labels"""

LABEL_TYPE_COUNTS = """
SELECT anomaly_type, count(*) AS n_labels,
       (row_number() OVER (ORDER BY count(*) DESC, anomaly_type))::INT AS type_rank
FROM day_labels WHERE is_anomaly AND anomaly_type IS NOT NULL GROUP BY anomaly_type"""

LABELLED_DECISIONS = f"SELECT truck_id, date, {VERDICT_COLUMNS}, label, anomaly_type FROM ({_DECISIONS_WITH_LABELS})"

DETECTION_QUALITY = f"SELECT count(*) AS total_truck_days, {_QUALITY_METRICS} FROM ({_DECISIONS_WITH_LABELS})"
EVALUATE_DETECTION = DETECTION_QUALITY

DETECTION_RUN_REPORT = f"""
SELECT summary.* EXCLUDE (first_high), quality.*, first_high
FROM (SELECT count(*) AS n_decisions, {SEVERITY_COUNTS},
             coalesce(list(struct_pack(truck_id, date, final_score, primary_reason)
                           ORDER BY truck_id, date) FILTER (severity = 'high'),
                      [])[:3] AS first_high
      FROM ({DECISIONS})) summary, ({DETECTION_QUALITY}) quality"""

MISCLASSIFIED_DAYS = f"""
SELECT truck_id, date, if(is_anomaly, 'false_positive', 'false_negative') AS error,
       count(*) AS n_labels, min(anomaly_type) AS anomaly_type, disputed, severity, primary_reason,
       final_score, restricted_ping_count, off_hours_pings, dwell_unknown_pings
FROM ({_DECISIONS_WITH_LABELS}) WHERE label != is_anomaly GROUP BY ALL"""

RECALL_BY_ANOMALY_TYPE = f"""
SELECT kind AS anomaly_type, count(*) AS n_labelled, count(*) FILTER (is_anomaly) AS n_caught,
       count(*) FILTER (severity = 'low') AS n_near_misses,
       count(CASE kind WHEN 'restricted_zone' THEN restricted_reason
                       WHEN 'off_hours' THEN off_hours_reason
                       WHEN 'off_route' THEN dwell_reason END) FILTER (is_anomaly)
           AS n_right_reason,
       n_caught / n_labelled AS recall
FROM (SELECT *, coalesce(nullif(lower(trim(anomaly_type, ' ')), ''), 'untyped') AS kind
      FROM ({_DECISIONS_WITH_LABELS}) WHERE label)
GROUP BY kind"""

SCORE_THRESHOLD_SWEEP = f"""
SELECT threshold_pct::INT AS threshold_pct, {_N_FLAGGED}, {_QUALITY_METRICS}
FROM (SELECT threshold_pct, truck_id, date, label, score >= threshold_pct / 100 AS is_anomaly
      FROM range(101) AS t(threshold_pct)
      LEFT JOIN (FROM ({DECISIONS}) LEFT JOIN ({_LABELS}) USING (truck_id, date)) ON true)
GROUP BY threshold_pct"""


def _day_features_for_rings(rings: int) -> str:
    authorized_cells = (
        f"SELECT cell FROM ({covered_cells(PLACES, rings)}) WHERE NOT restricted"
    )
    rezoned_pings = f"SELECT * REPLACE (if(cell IN ({authorized_cells}), 'known', 'unknown') AS zone) FROM gps"
    return f"SELECT {rings} AS rings, * FROM ({aggregate_day_features(rezoned_pings)})"


_FROM_PARAMETER_GRID = (
    "FROM settings LEFT JOIN days USING (rings) LEFT JOIN baselines USING (rings)"
)

RULE_BACKTEST_GRID = f"""
WITH gps AS ({ENRICH_PINGS}),
days AS ({" UNION ALL ".join(_day_features_for_rings(rings) for rings in (1, 2, 3))}),
baselines AS (SELECT rings, {DWELL_P90} AS dwell_unknown_p90 FROM days GROUP BY rings),
settings AS (
    FROM unnest([1, 2, 3]) AS a(rings), unnest([1, 2, 3, 5]) AS b(min_restricted),
         unnest([3, 5, 10]) AS c(max_off_hours))
SELECT rings, min_restricted, max_off_hours, dwell_unknown_p90, {_N_FLAGGED}, {_QUALITY_METRICS}
FROM ({scored(_FROM_PARAMETER_GRID, "dwell_unknown_p90", "min_restricted", "max_off_hours")})
LEFT JOIN ({_LABELS}) USING (truck_id, date)
GROUP BY rings, min_restricted, max_off_hours, dwell_unknown_p90"""

VALID_REVIEWS = """
SELECT DISTINCT review_id, truck_id, work_date AS date, lower(trim(verdict, ' ')) AS verdict,
       reviewer, reviewed_at
FROM alert_reviews
WHERE lower(trim(verdict, ' ')) IN ('true_positive', 'false_positive', 'unclear')"""

MERGE_ALERT_REVIEWS = f"""
SELECT truck_id, date, coalesce(d.is_anomaly, false) AS is_anomaly, severity, primary_reason,
       coalesce(verdict, 'pending') AS review_status, reviewer, reviewed_at,
       coalesce(len(verdicts), 0) AS n_reviews,
       coalesce(list_has_all(verdicts, ['true_positive', 'false_positive']), false) AS contested
FROM ({DECISIONS}) d
FULL JOIN (
    SELECT *, list(verdict) OVER (PARTITION BY truck_id, date) AS verdicts FROM ({VALID_REVIEWS})
    QUALIFY row_number() OVER (PARTITION BY truck_id, date
                               ORDER BY reviewed_at DESC, review_id DESC) = 1
) USING (truck_id, date)
WHERE d.is_anomaly OR verdict IS NOT NULL"""

REVIEW_PRECISION = f"""
SELECT split_part(primary_reason, ':', 1) AS reason_code, count(*) AS n_alerts,
       count(*) FILTER (review_status = 'true_positive') AS n_confirmed,
       count(*) FILTER (review_status = 'false_positive') AS n_dismissed,
       count(*) FILTER (review_status = 'unclear') AS n_unclear,
       count(*) FILTER (review_status = 'pending') AS n_pending,
       count(*) FILTER (contested) AS n_contested,
       n_confirmed / nullif(n_confirmed + n_dismissed, 0) AS "precision",
       median({seconds_between("(date + 1)::TIMESTAMP", "reviewed_at")} / 3600) AS median_review_hours
FROM ({MERGE_ALERT_REVIEWS}) WHERE is_anomaly GROUP BY reason_code"""
