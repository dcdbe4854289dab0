"""Process operator reviews of alerts and measure alert precision."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from haulwatch.functions.clock import seconds_between
from haulwatch.functions.columns import aliased_columns
from haulwatch.operators.ranking import exact_percentiles
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize

_CLEAN_VERDICT = "lower(trim(verdict))"
KNOWN_VERDICT = (
    f"({_CLEAN_VERDICT} IN ('true_positive', 'false_positive', 'unclear')) IS TRUE"
)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a known verdict, trimming and lowercasing it. Does not deduplicate."""
    return reviews.filter(KNOWN_VERDICT).selectExpr(
        "review_id",
        "truck_id",
        "work_date AS date",
        f"{_CLEAN_VERDICT} AS verdict",
        "reviewer",
        "reviewed_at",
    )


def review_status(cleaned_reviews: DataFrame) -> DataFrame:
    """Return each truck-day's latest review, distinct review count and whether reviews conflict."""
    latest_review = "max(struct(reviewed_at, review_id, verdict, reviewer))"
    return (
        cleaned_reviews.distinct()
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                review_status=f"{latest_review}.verdict",
                reviewer=f"{latest_review}.reviewer",
                reviewed_at=f"{latest_review}.reviewed_at",
                n_reviews="count(*)",
                contested="any(verdict = 'true_positive') AND any(verdict = 'false_positive')",
            )
        )
    )


def reviewed_alerts(decisions: DataFrame, cleaned_reviews: DataFrame) -> DataFrame:
    """Return one row per flagged or reviewed truck-day, marked ``'pending'`` if unreviewed."""
    return (
        decisions.select(*DAY_KEY, "is_anomaly", "severity", "primary_reason")
        .join(review_status(cleaned_reviews), DAY_KEY, "full")
        .fillna({"is_anomaly": False})
        .fillna({"review_status": "pending", "n_reviews": 0, "contested": False})
        .filter("is_anomaly OR n_reviews > 0")
    )


def review_precision(alerts: DataFrame) -> DataFrame:
    """Compute verdict counts, precision and median review latency per alert reason code."""
    day_end = "cast(date_add(date, 1) AS timestamp_ntz)"
    flagged = materialize(
        alerts.filter("is_anomaly").select(
            "review_status",
            "contested",
            substring_index("primary_reason", ":", 1).alias("reason_code"),
            *aliased_columns(
                review_hours=f"{seconds_between(day_end, 'reviewed_at')} / 3600"
            ),
        ),
        "alerts",
    )
    counts = flagged.groupBy("reason_code").agg(
        *aliased_columns(
            n_alerts="count(*)",
            n_confirmed="count_if(review_status = 'true_positive')",
            n_dismissed="count_if(review_status = 'false_positive')",
            n_unclear="count_if(review_status = 'unclear')",
            n_pending="count_if(review_status = 'pending')",
            n_contested="count_if(contested)",
        )
    )
    reviewed = flagged.filter("review_status != 'pending'")
    latencies = exact_percentiles(
        reviewed, ["reason_code"], "review_hours", median_review_hours=50
    )
    precision = "try_divide(n_confirmed, n_confirmed + n_dismissed)"
    return counts.select("*", *aliased_columns(precision=precision)).join(
        latencies, "reason_code", "left"
    )
