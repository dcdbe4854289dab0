"""Plans for evaluating detection against ground-truth labels and operator reviews."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.jobs.dataset import export_dataset
from haulwatch.jobs.detection import (
    DATA_QUALITY_COUNTS,
    detect_and_report,
    run_evaluation,
)
from haulwatch.jobs.loading import store_labels
from haulwatch.jobs.reviews import AlertStore
from haulwatch.operators import evaluation, labels, reviews
from haulwatch.operators.scoring import audit_trail
from haulwatch.plans.fleet import Fleet
from haulwatch.sources.datasets import DECISIONS, LABELS
from haulwatch.sources.schemas import DAY_KEY, VERDICT_COLUMNS
from haulwatch.sources.workspace import new_scratch_path


def load_day_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store valid labels with parsed dates, flagging truck-days with conflicting labels."""
    raw_labels = Fleet(spark, tables_dir).table("day_labels")
    return store_labels(raw_labels, new_scratch_path(spark, "labels"))


def label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a single-row summary of total and anomalous label counts."""
    return labels.label_profile(Fleet(spark, tables_dir).table("day_labels"))


def label_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count anomalous labels per type, ranked by descending frequency."""
    return labels.label_type_counts(Fleet(spark, tables_dir).table("day_labels"))


def labelled_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each decision to all labels for the same truck-day."""
    fleet = Fleet(spark, tables_dir)
    joined = evaluation.labelled_decisions(fleet.decisions, fleet.labels)
    return joined.select(*DAY_KEY, *VERDICT_COLUMNS, "label", "anomaly_type")


def detection_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 directly from the source tables."""
    fleet = Fleet(spark, tables_dir)
    return evaluation.evaluate(fleet.decisions, fleet.labels)


def evaluate_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the evaluation job on decision and label files to get the ``detection_quality`` metrics."""
    fleet = Fleet(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "evaluation")
    decisions_path = DECISIONS.write(audit_trail(fleet.audited_decisions), scratch_dir)
    labels_path = LABELS.write(fleet.table("day_labels"), scratch_dir)
    return run_evaluation(spark, decisions_path, labels_path)


def detection_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run detection and evaluation from files and return one row of counts, metrics and examples."""
    fleet = Fleet(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "detection")
    export_dataset(fleet.pings, fleet.table("day_labels"), fleet.places, scratch_dir)
    return detect_and_report(spark, scratch_dir, scratch_dir).drop(*DATA_QUALITY_COUNTS)


def misclassified_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return false positives and false negatives with the ping counts used to score them."""
    fleet = Fleet(spark, tables_dir)
    return evaluation.misclassified_days(fleet.decisions, fleet.labels)


def recall_by_anomaly_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute recall per anomaly type and count true positives whose reason matches the label."""
    fleet = Fleet(spark, tables_dir)
    return evaluation.recall_by_anomaly_type(fleet.decisions, fleet.labels)


def score_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision and recall at each anomaly score threshold, for threshold tuning."""
    fleet = Fleet(spark, tables_dir)
    return evaluation.threshold_sweep(fleet.decisions, fleet.labels)


def rule_backtest_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision and recall for 36 combinations of zone size and rule thresholds."""
    fleet = Fleet(spark, tables_dir)
    return evaluation.backtest_grid(fleet.pings, fleet.places, fleet.labels)


def merge_alert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store flagged truck-days as alerts, merge in reviews and return each truck-day's status."""
    fleet = Fleet(spark, tables_dir)
    store = AlertStore(spark, new_scratch_path(spark, "alerts"))
    store.raise_alerts(fleet.decisions)
    store.merge_reviews(fleet.table("alert_reviews"), fleet.decisions)
    return store.alerts.read()


def review_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute operator-reviewed precision and the pending alert count per reason code."""
    return reviews.review_precision(Fleet(spark, tables_dir).alerts)
