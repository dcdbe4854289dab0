import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from haulwatch.llm import queries
from haulwatch.llm.neighbours import ForestIndex, measure_recall, nearest_neighbours
from tests.support import assert_tables_equal, make_df, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string"
HITS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_knn(ids, matrix, query_indices, k=10):
    for query_idx in query_indices:
        distances = np.linalg.norm(matrix - matrix[query_idx], axis=1)
        nearest = [
            idx for idx in np.lexsort((ids, distances))[: k + 1] if idx != query_idx
        ][:k]
        for rank, idx in enumerate(nearest, start=1):
            yield int(ids[query_idx]), rank, int(ids[idx]), float(distances[idx])


def test_handles_invalid_vectors_ties_and_fewer_than_k_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors = [
        *[
            (0, [1.0, 0.0]),
            (3, [1.0, 0.0]),
            (2, [4.0, 4.0]),
            (1, [4.0, -4.0]),
            (1, [4.0, -4.0]),
        ],
        *[
            (4, [1.0, 0.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, start=10),
        ],
    ]
    df = make_df(spark, vectors, VECTORS_SCHEMA).repartition(2)
    hits_df = nearest_neighbours(df, df.filter("nvl(vec_id, 0) NOT IN (1, 2, 3)"))
    assert rows(hits_df) == [
        (0, 1, 3, 0.0),
        (0, 2, 1, 5.0),
        (0, 3, 1, 5.0),
        (0, 4, 2, 5.0),
    ]
    assert nearest_neighbours(df, df.limit(0)).isEmpty()
    assert nearest_neighbours(df.limit(0), df).isEmpty()


def test_handles_many_duplicates_and_widely_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = 50 + rng.standard_normal((1500, 12)) * rng.lognormal(size=(1500, 1))
    matrix[::3] = matrix[0]
    df = make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA).repartition(2)
    query_df = df.filter("vec_id % 50 = 0")
    exact_df = make_df(
        spark, brute_force_knn(np.arange(1500), matrix, range(0, 1500, 50)), HITS_SCHEMA
    )
    assert_tables_equal(
        nearest_neighbours(df, query_df, recall=1, values_per_block=1500), exact_df
    )
    assert measure_recall(nearest_neighbours(df, query_df), exact_df) >= 0.9


def test_index_is_reusable_and_prunes_most_distance_computations(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((400, 16)).repeat(20, axis=0) + rng.normal(
        0, 0.05, (8000, 16)
    )
    df = make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA).repartitionByRange(
        4, "vec_id"
    )
    index = ForestIndex.build(df)
    for remainder in (0, 7):
        distance_count = spark.sparkContext.accumulator(0)
        query_indices = range(remainder, 8000, 400)
        hits_df = index.search(
            df.filter(f"vec_id % 400 = {remainder}"), measured=distance_count
        )
        exact_df = make_df(
            spark, brute_force_knn(np.arange(8000), matrix, query_indices), HITS_SCHEMA
        )
        assert hits_df.count() == 200 and measure_recall(hits_df, exact_df) >= 0.95
        assert distance_count.value < 0.1 * len(query_indices) * len(matrix)


def test_recall_and_exact_distances_on_the_sample_embeddings(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    exact_df = make_df(
        spark, brute_force_knn(ids, matrix, np.flatnonzero(ids % 100 == 0)), HITS_SCHEMA
    )
    hits_df = queries.embedding_neighbours(spark, data_dir / "sf0.1")
    assert (
        hits_df.count() == exact_df.count() and measure_recall(hits_df, exact_df) >= 0.9
    )
    vectors_by_id = dict(zip(ids, matrix))
    for query_id, _, vec_id, score in rows(hits_df):
        assert score == pytest.approx(
            math.dist(vectors_by_id[query_id], vectors_by_id[vec_id]), rel=1e-12
        )
