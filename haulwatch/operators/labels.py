"""Validate and summarize manually maintained ground-truth anomaly labels for truck-days."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from haulwatch.functions.columns import aliased_columns, percent
from haulwatch.functions.parsing import parse_day
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.ranking import with_rank
from haulwatch.sources.schemas import DAY_KEY


def validate_labels(raw_labels: DataFrame) -> DataFrame:
    """Parse ``label_date`` into ``date`` and add a rejection ``reason``, null for valid rows."""
    return raw_labels.select(
        "*", *aliased_columns(date=parse_day("label_date"))
    ).select(
        "*",
        *aliased_columns(reason="""CASE WHEN truck_id IS NULL THEN 'no_truck_id'
                WHEN date IS NULL THEN 'bad_date'
                WHEN is_anomaly IS NULL THEN 'no_verdict' END"""),
    )


def usable_labels(raw_labels: DataFrame) -> DataFrame:
    """Return labels with a truck ID, valid date and non-null ``is_anomaly``, keeping duplicates."""
    validated = validate_labels(raw_labels)
    return validated.filter("reason IS NULL").select(
        *DAY_KEY, "is_anomaly", "anomaly_type"
    )


def label_votes(labels: DataFrame) -> DataFrame:
    """Count the usable labels that mark each truck-day as anomalous and as normal."""
    return labels.groupBy(*DAY_KEY).agg(
        *aliased_columns(
            n_anomalous="count_if(is_anomaly)", n_normal="count_if(NOT is_anomaly)"
        )
    )


def with_disputes(labels: DataFrame) -> DataFrame:
    """Add a ``disputed`` flag that is true when the truck-day has conflicting labels."""
    return lookup_join(labels, label_votes(labels), DAY_KEY).selectExpr(
        *labels.columns, "n_anomalous > 0 AND n_normal > 0 AS disputed"
    )


def undisputed_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` for each truck-day on which all labels agree."""
    unanimous_votes = label_votes(labels).filter("n_anomalous = 0 OR n_normal = 0")
    return unanimous_votes.selectExpr(*DAY_KEY, "n_anomalous > 0 AS label")


def label_profile(raw_labels: DataFrame) -> DataFrame:
    """Return one row with the total label count and the count and percentage of anomalies."""
    return raw_labels.agg(
        *aliased_columns(
            n_labels="count(*)",
            n_anomalous="count_if(is_anomaly)",
            anomalous_pct=percent("count_if(is_anomaly)", "count(*)"),
        )
    )


def label_type_counts(raw_labels: DataFrame) -> DataFrame:
    """Count anomalous labels per exact ``anomaly_type``, ranked by descending frequency."""
    counts = (
        raw_labels.filter("is_anomaly AND anomaly_type IS NOT NULL")
        .groupBy("anomaly_type")
        .agg(*aliased_columns(n_labels="count(*)"))
    )
    ranked = with_rank(counts, [desc("n_labels"), "anomaly_type"])
    return ranked.selectExpr("anomaly_type", "n_labels", "int(rank) AS type_rank")
