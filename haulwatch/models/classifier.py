"""Logistic regression on truck-day profiles, trained on labels or operator review outcomes."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from haulwatch.functions.columns import double, aliased_columns
from haulwatch.models.common import (
    PROFILE_COLUMNS,
    Scaling,
    load_model,
    save_model,
    with_test_period,
)
from haulwatch.operators.evaluation import evaluate
from haulwatch.operators.labels import undisputed_labels
from haulwatch.operators.ranking import with_rank
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.tables import write_table
from haulwatch.sources.workspace import materialize


@dataclass(frozen=True)
class DayClassifier:
    """Logistic model with one weight per scaled feature, or none if training lacked a class."""

    scaling: Scaling
    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame, reg_param: float = 0.01) -> "DayClassifier":
        """Fit on day profiles with a boolean ``label``. Learning weights requires both classes."""
        scaling = Scaling.fit(examples, PROFILE_COLUMNS)
        if not examples.selectExpr("any(label) AND any(NOT label)").first()[0]:
            return cls(scaling, [], 0.0)
        training = examples.select(
            *aliased_columns(
                label="double(label)", features=array_to_vector(expr(scaling.vector()))
            )
        )
        model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(training)
        weights = [round(weight, 8) for weight in model.coefficients.toArray().tolist()]
        return cls(scaling, weights, round(model.intercept, 8))

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Add ``probability`` and ``main_factor``, the feature that increases it the most."""
        terms = [
            f"{double(w)} * {score}"
            for w, score in zip(self.weights, self.scaling.scores())
        ]
        log_odds = " + ".join([double(self.intercept), *terms])
        contributions = [
            f"struct({term} AS push, '{name}' AS name)"
            for term, name in zip(terms, self.scaling.columns)
        ]
        main_factor = (
            f"greatest({', '.join(contributions)}).name"
            if contributions
            else "string(NULL)"
        )
        return profiles.select(
            "*",
            *aliased_columns(
                probability=f"1 / (1 + exp(-({log_odds})))", main_factor=main_factor
            ),
        )


def _train_and_predict(days: DataFrame, model_dir: str) -> DataFrame:
    """Train on the labelled days before the last week, save the model, and score that week."""
    spark = days.sparkSession
    days = materialize(with_test_period(days), "examples")
    save_model(
        spark,
        DayClassifier.fit(days.filter("NOT in_test AND label IS NOT NULL")),
        model_dir,
    )
    return load_model(spark, DayClassifier, model_dir).predict(days.filter("in_test"))


def classify_latest_week(
    scored_profiles: DataFrame, labels: DataFrame, model_dir: str
) -> DataFrame:
    """Score the last seven dates with a model trained on earlier undisputed labels.

    Writes the model to ``model_dir``, along with a ``test_quality`` table that compares the
    precision, recall and F1 of the model and the rules on those dates.
    """
    days = scored_profiles.select(*DAY_KEY, *PROFILE_COLUMNS, "is_anomaly")
    scored = _train_and_predict(
        days.join(undisputed_labels(labels), DAY_KEY, "left"), model_dir
    )
    scored = scored.withColumn("predicted", expr("probability >= 0.5D"))

    ground_truth = scored.filter("label IS NOT NULL").selectExpr(
        *DAY_KEY, "label AS is_anomaly"
    )
    model_metrics, rule_metrics = (
        evaluate(
            scored.selectExpr(*DAY_KEY, f"{flag_col} AS is_anomaly"), ground_truth
        ).selectExpr(f"'{detector}' AS detector", "*")
        for detector, flag_col in (("model", "predicted"), ("rules", "is_anomaly"))
    )
    write_table(model_metrics.unionByName(rule_metrics), model_dir, "test_quality")
    return scored.select(*DAY_KEY, "label", "probability", "predicted", "main_factor")


def triage_latest_alerts(
    profiles: DataFrame, alerts: DataFrame, model_dir: str
) -> DataFrame:
    """Rank alerts from the last seven dates by the probability that an operator confirms them.

    The model is trained on earlier alerts that were confirmed or dismissed.
    """
    label_expr = """CASE review_status
        WHEN 'true_positive' THEN true WHEN 'false_positive' THEN false END"""
    alert_cols = [*DAY_KEY, "primary_reason", "review_status"]
    days = (
        alerts.filter("is_anomaly")
        .select(*alert_cols, *aliased_columns(label=label_expr))
        .join(profiles.select(*DAY_KEY, *PROFILE_COLUMNS), DAY_KEY)
    )
    scored = _train_and_predict(days, model_dir).select(*alert_cols, "probability")
    ranked = with_rank(scored, [desc("probability"), *DAY_KEY])
    return ranked.selectExpr(*scored.columns, "rank AS queue_no")
