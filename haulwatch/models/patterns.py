"""Cluster truck-days into typical activity patterns using k-means on the count features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from haulwatch.functions.columns import Sql, double, aliased_columns
from haulwatch.models.common import Scaling, load_model, save_model
from haulwatch.parallel import run_in_parallel
from haulwatch.sources.schemas import COUNT_COLUMNS
from haulwatch.sources.workspace import materialize

_SEEDS = (1, 2, 3)


@dataclass(frozen=True)
class DayPatterns:
    """Assigns days to the nearest of ``centres``. ``means`` and ``sizes`` describe each cluster."""

    scaling: Scaling
    centres: list[list[float]]
    means: list[list[float]]
    sizes: list[int]

    @classmethod
    def fit(cls, features: DataFrame, n_clusters: int = 6) -> "DayPatterns":
        """Fit ``n_clusters`` non-empty clusters, or one per distinct point if there are fewer."""
        scaling = Scaling.fit(features, COUNT_COLUMNS)
        points = materialize(
            features.groupBy(*COUNT_COLUMNS).agg(
                *aliased_columns(point=scaling.vector(), n_days="count(*)")
            ),
            "points",
        )
        centres = [row.point for row in points.take(n_clusters + 1)]
        if not centres:
            return cls(scaling, [], [], [])
        if len(centres) > n_clusters:
            centres = _k_means(points, n_clusters)
        while True:
            clusters = _describe_clusters(points, centres)
            centres = [centres[cluster.cluster] for cluster in clusters]
            farthest = max(cluster.farthest for cluster in clusters)
            if len(clusters) == n_clusters or farthest.distance == 0:
                return cls(
                    scaling,
                    centres,
                    [c.mean for c in clusters],
                    [c.size for c in clusters],
                )
            # k-means can leave a cluster empty. Reseed it with the point farthest from its centre.
            centres.append(farthest.point)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``cluster``, its ``cluster_size`` in training, and the ``distance`` to its mean."""
        return (
            features.select("*", *aliased_columns(point=self.scaling.vector()))
            .select("*", *aliased_columns(cluster=_nearest_centre(self.centres)))
            .select(
                *features.columns,
                "cluster",
                *aliased_columns(
                    cluster_size=f"bigint(array({', '.join(map(str, self.sizes))})[cluster])",
                    distance=f"{_distances(self.means)}[cluster]",
                ),
            )
        )


def _k_means(points: DataFrame, k: int) -> list[list[float]]:
    """Return the lowest-cost centres over several seeds, as one run can hit a local minimum."""
    vectors = points.select("n_days", array_to_vector("point").alias("features"))
    estimators = [
        KMeans(k=k, seed=s, weightCol="n_days", maxIter=200, tol=1e-3) for s in _SEEDS
    ]
    models = run_in_parallel(
        points.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _distances(centres: Sequence[Sequence[float]]) -> Sql:
    squared_distances = (
        " + ".join(
            f"pow(point[{i}] - {double(value)}, 2)" for i, value in enumerate(centre)
        )
        for centre in centres
    )
    return f"cast(array({', '.join(f'sqrt({expr})' for expr in squared_distances)}) AS array<double>)"


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Sql:
    return f"int(array_position({_distances(centres)}, array_min({_distances(centres)})) - 1)"


def _describe_clusters(points: DataFrame, centres: Sequence[Sequence[float]]) -> list:
    """Return the size, mean and farthest point of each non-empty cluster, largest first."""
    mean = ", ".join(
        f"sum(point[{i}] * n_days) / sum(n_days)" for i in range(len(COUNT_COLUMNS))
    )
    farthest = f"max(struct(array_min({_distances(centres)}) AS distance, point))"
    clusters = points.groupBy(*aliased_columns(cluster=_nearest_centre(centres))).agg(
        *aliased_columns(size="sum(n_days)", mean=f"array({mean})", farthest=farthest)
    )
    return sorted(clusters.collect(), key=lambda cluster: (-cluster.size, cluster.mean))


def cluster_days(features: DataFrame, model_dir: str, n_clusters: int = 6) -> DataFrame:
    """Fit the model, save it to ``model_dir``, and assign each day to a cluster."""
    spark = features.sparkSession
    save_model(spark, DayPatterns.fit(features, n_clusters), model_dir)
    return load_model(spark, DayPatterns, model_dir).assign(features)
