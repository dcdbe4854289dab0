"""Tests for the ML models, evaluated on held-out days."""

import numpy as np
import pandas as pd
import pytest

from haulwatch.models import patterns, travel_times
from haulwatch.operators.scoring import score_truck_days
from haulwatch.plans.fleet import Fleet
from haulwatch.sources.schemas import COUNT_COLUMNS
from tests.support import at, make_df, rows

LAST_WEEK_FILTER = "date >= '2025-03-31'"


@pytest.fixture(scope="module")
def large_fleet(spark, data_dir) -> Fleet:
    return Fleet(spark, data_dir / "sf0.1")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.dropna().astype(bool)
    ranks = scores[is_positive.index].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_few_distinct_feature_vectors_get_one_cluster_each(spark, tmp_path):
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    features = make_df(
        spark, [(n_pings, 0, 0, 0, 1, 1) for n_pings in (5, 5, 5, 9, 9, 70)], schema
    )
    result = patterns.cluster_days(features, tmp_path).select(
        "n_pings", "cluster", "cluster_size"
    )
    assert rows(result.distinct()) == [(5, 0, 3), (9, 1, 2), (70, 2, 1)]


def test_prediction_falls_back_to_planning_estimate_without_history(spark, tmp_path):
    schema = """departed_at timestamp_ntz, from_zone_id long, to_zone_id long, minutes double,
        km double, expected_minutes int"""
    transits = make_df(spark, [(at("08:00"), 1, 2, 50.0, 9.0, 15)], schema)
    predictions = travel_times.predict_latest_week(transits, tmp_path)
    assert rows(predictions.select("predicted_minutes")) == [(15.0,)]
