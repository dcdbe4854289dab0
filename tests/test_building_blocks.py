"""Tests for skew-resistant operators against naive reference implementations."""

import heapq
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id
from haulwatch.operators import graphs, ranking, slices
from haulwatch.operators.joins import many_to_many_join
from haulwatch.operators.sizing import SLICE_ROWS, estimated_rows, fits_one_task
from haulwatch.sources.folders import escape_glob
from tests.support import (
    assert_tables_equal,
    at,
    make_df,
    records,
    rows,
    seconds,
    settings,
)

TRACK_SCHEMA = "truck_id string, ts timestamp_ntz, zone int"


@pytest.fixture(scope="module")
def track():
    """Generate pings for two trucks with occasional zone changes, bursts and long gaps."""
    rng, pings = random.Random(3), []
    for truck_id in ("a", "b"):
        ts, zone = at("2025-03-29 22:00"), None
        for _ in range(900):
            ts += seconds(rng.choice([0.001, 1, 40, 200] * 8 + [600, 601, 90000]))
            zone = rng.choice([None, 1, 2]) if rng.random() < 0.2 else zone
            pings.append((truck_id, ts, zone))
    return pings


@pytest.fixture(params=[2, 10, 100_000])
def any_slice_size(spark, request):
    with settings(spark, {SLICE_ROWS: request.param}):
        yield


def test_neighbours_match_lag_and_lead_across_slice_boundaries(
    spark, track, any_slice_size
):
    pings = make_df(spark, track, TRACK_SCHEMA)
    truck_window = "OVER (PARTITION BY truck_id ORDER BY ts)"
    expected = pings.selectExpr(
        "*",
        f"lag(struct(ts, zone)) {truck_window} AS prev",
        f"lead(struct(ts, zone)) {truck_window} AS next",
    )
    assert_tables_equal(slices.with_neighbours(pings, ["zone"]), expected)


@pytest.mark.parametrize("min_minutes", [0, 5])
def test_state_runs_are_merged_across_slice_boundaries(
    spark, track, any_slice_size, min_minutes
):
    all_runs = [[track[0]]]
    for prev, ping in itertools.pairwise(track):
        if (ping[0], ping[2]) != (prev[0], prev[2]) or ping[1] - prev[1] > seconds(600):
            all_runs.append([])
        all_runs[-1].append(ping)
    expected = [
        (run[0][0], run[0][2], run[0][1], run[-1][1], len(run))
        for run in all_runs
        if run[0][2] and run[-1][1] - run[0][1] >= seconds(60 * min_minutes)
    ]
    actual = slices.find_state_runs(
        make_df(spark, track, TRACK_SCHEMA), "zone", 10, min_minutes
    )
    assert rows(actual) == sorted(expected)


def test_hot_key_is_split_into_balanced_slices(spark):
    pings = [("hot", at("09:30") + seconds(n / 500)) for n in range(30_000)]
    pings += [("hot", at("09:00") + seconds(n + 0.0005)) for n in range(3600)]
    with settings(spark, {SLICE_ROWS: 1000}):
        sliced = slices.with_time_slices(make_df(spark, pings, TRACK_SCHEMA))
    assert sliced.groupBy("slice_no").count().agg(F.max("count")).first()[0] < 1200


def test_fits_one_task_handles_highly_compressed_input(spark, tmp_path):
    path = str(tmp_path / "100% [copies]")
    spark.range(200_000, numPartitions=2).selectExpr("'hot' AS truck_id").write.parquet(
        path
    )
    df = spark.read.parquet(escape_glob(path))
    assert estimated_rows(df) < 1000
    assert not fits_one_task(df, 10_000) and fits_one_task(df, 200_000)


@pytest.mark.parametrize("crowd", [100, 3000])
def test_skewed_join_key_is_distributed_across_tasks(spark, crowd):
    left = spark.range(crowd + 50).selectExpr(
        f"greatest(id - {crowd}, 0) AS key", "id AS shard"
    )
    right = spark.range(60).selectExpr("greatest(id - 5, 0) AS key", "id AS n_shards")
    joined = many_to_many_join(left, right, ["key"], "shard")
    assert_tables_equal(joined, left.join(right, "key"))
    partition_ids = joined.select(spark_partition_id().alias("task")).toPandas().task
    assert partition_ids.value_counts().max() < 9000


def test_exact_percentiles(spark):
    rng = np.random.default_rng(4)
    groups = {
        "one": [7.5],
        "tied": [1.0, 1.0, 1.0, 9.0],
        "many": rng.normal(0, 5, 999).round(1),
    }
    df = make_df(
        spark, [(k, v) for k in groups for v in groups[k]], "k string, v double"
    )
    actual = ranking.exact_percentiles(df, ["k"], "v", p0=0, p50=50, p90=90, p100=100)
    for key, *percentiles in rows(actual):
        assert percentiles == pytest.approx(
            np.percentile(groups[key], [0, 50, 90, 100])
        )


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "id % 3 AS tied")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked = records(ranking.with_rank(df, [desc("tied"), "id"]))
    ranked.sort(key=lambda row: (-row["tied"], row["id"]))
    assert [(row["rank"], row["total"]) for row in ranked] == [
        (n + 1, 5000) for n in range(5000)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 500)
    chain = nodes[:200]
    star = nodes[200:400]
    mesh = nodes[400:]
    edges = [*itertools.pairwise(chain), *((star[0], node) for node in star)]
    edges += [*itertools.pairwise(mesh), *(rng.sample(mesh, 2) for _ in range(200))]
    expected = [
        (node, min(component))
        for component in (chain, star, mesh)
        for node in component
    ]
    components = graphs.connected_components(make_df(spark, edges, "a int, b int"))
    assert rows(components) == sorted(expected)


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(6)
    cost = {
        tuple(rng.sample(range(30), 2)): float(rng.randint(1, 9)) for _ in range(70)
    }
    edges = make_df(
        spark, [(*edge, cost[edge]) for edge in cost], "src long, dst long, cost double"
    )
    actual = rows(graphs.shortest_paths(edges, spark.range(0, 40, 8).toDF("origin")))

    expected = {}
    queue = [(0.0, origin, origin) for origin in range(0, 40, 8)]
    while queue:
        distance, origin, node = heapq.heappop(queue)
        if expected.setdefault((origin, node), distance) == distance:
            for (src, dst), weight in cost.items():
                if src == node and (origin, dst) not in expected:
                    heapq.heappush(queue, (distance + weight, origin, dst))
    assert {
        (origin, node): distance for origin, node, distance, _ in actual
    } == expected
    for origin, node, distance, previous in actual:
        assert (
            node == origin
            or distance == expected[origin, previous] + cost[previous, node]
        )
