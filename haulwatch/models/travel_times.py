"""Predict travel times between zones by fitting correction factors to the planning estimate.

The estimate is multiplied by one factor each for trip distance, departure hour and zone pair.
Each factor is fitted to the residuals of the previous ones, and defaults to 1 for levels not seen
in training.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulwatch.functions.columns import aliased_columns
from haulwatch.models.common import with_test_period
from haulwatch.operators.joins import lookup_join
from haulwatch.sources.tables import read_table, write_table
from haulwatch.sources.workspace import materialize

_FACTORS = {
    "distance": "array(floor(4 * log2(1 + km)))",
    "hour": "array(bigint(hour(departed_at)))",
    "zone_pair": "array(from_zone_id, to_zone_id)",
}
_FACTOR_TABLE = "level array<bigint>, factor double, n_transits bigint"
# Prior strength: a factor fitted on this many trips is shrunk halfway towards 1 on a log scale.
_PRIOR_TRIPS = 3


def fit(transits: DataFrame, model_dir: str) -> None:
    """Fit on transits with ``km`` and ``expected_minutes``, and write one table per factor."""
    predictions = transits.withColumn(
        "predicted_minutes", expr("double(expected_minutes)")
    )
    # Use the median for robustness to outliers, such as trips that include a lunch break.
    median_ratio = "percentile_approx(minutes / predicted_minutes, 0.5D, 1000)"
    factor = f"pow({median_ratio}, count(*) / (count(*) + {_PRIOR_TRIPS}))"
    for name, level in _FACTORS.items():
        by_level = predictions.groupBy(*aliased_columns(level=level))
        factors = by_level.agg(*aliased_columns(factor=factor, n_transits="count(*)"))
        write_table(factors, model_dir, f"{name}_factors")
        predictions = _apply_factor(predictions, model_dir, name)


def predict(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_minutes`` by applying the saved distance, hour and zone pair factors."""
    predictions = trips.withColumn(
        "predicted_minutes", expr("double(expected_minutes)")
    )
    for name in _FACTORS:
        predictions = _apply_factor(predictions, model_dir, name)
    return predictions


def _apply_factor(predictions: DataFrame, model_dir: str, name: str) -> DataFrame:
    factors = read_table(
        predictions.sparkSession, model_dir, f"{name}_factors", _FACTOR_TABLE
    )
    with_level = predictions.withColumn("level", expr(_FACTORS[name]))
    return (
        lookup_join(with_level, factors, ["level"], "left")
        .withColumn("predicted_minutes", expr("predicted_minutes * nvl(factor, 1)"))
        .select(*predictions.columns)
    )


def predict_latest_week(transits: DataFrame, model_dir: str) -> DataFrame:
    """Predict travel times for the last seven dates with a model fitted on earlier transits."""
    transits = with_test_period(materialize(transits, "transits"), "date(departed_at)")
    fit(transits.filter("NOT in_test"), model_dir)
    return predict(transits.filter("in_test"), model_dir)
