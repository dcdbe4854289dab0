"""Graph algorithms as joins and aggregates. Each iteration is materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from haulwatch.functions.columns import aliased_columns
from haulwatch.operators.joins import lookup_join
from haulwatch.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its component's minimum ID.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond") until the graph is a star forest. Long chains shrink geometrically, the edge
    count never grows, and adjacency lists are never collected.
    """
    # Orient every edge from the larger node ID to the smaller.
    links = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS lesser")
        .distinct(),
        "links",
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links", replacing=links)
    roots = links.selectExpr("lesser AS node", "lesser").distinct()
    return links.unionByName(roots).withColumnRenamed("lesser", "component")


def _min_neighbours(links: DataFrame, key: str) -> DataFrame:
    return links.groupBy("node").agg(F.min("lesser")).toDF(key, "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = lookup_join(links, _min_neighbours(links, "lesser"), ["lesser"], "left")
    return joined.selectExpr("node", "nvl(least, lesser) AS lesser")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    return (
        lookup_join(links, _min_neighbours(links, "node"), ["node"])
        .selectExpr("if(lesser = least, node, lesser) AS node", "least AS lesser")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    return (
        links.selectExpr("stack(2, node, true, lesser, false) AS (node, points)")
        .groupBy("node")
        .agg(*aliased_columns(unsettled="any(points) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Find the chain root (``start``) of each ``node`` that has a ``previous`` node.

    Chains must have no branches or cycles. Pointer jumping quadruples the hop count per iteration.
    """
    pointers = links.selectExpr("node", "previous AS start", "false AS at_start")
    while True:
        ancestors = pointers.toDF("start", "further", "further_is_start")
        jumped = pointers
        for _ in range(3):
            jumped = jumped.join(ancestors, "start", "left").selectExpr(
                "node",
                "nvl(further, start) AS start",
                "nvl(further_is_start, true) AS at_start",
            )
        pointers = materialize(jumped, "chains", replacing=pointers)
        if pointers.filter("NOT at_start").isEmpty():
            return pointers.drop("at_start")


def cycle_positions(links: DataFrame) -> DataFrame:
    """Return each ``node``'s zero-based ``position`` from its cycle's minimum node, ``start``.

    Every node must have exactly one ``previous`` node and one successor. Each node tracks the
    minimum over a span of predecessors, and each iteration merges four spans by pointer jumping.
    A cycle has converged when no minimum changes.
    """
    pointers = links.selectExpr(
        "node", "previous", "struct(node AS start, 0L AS position) AS least"
    )
    span = 1
    while True:
        predecessors = pointers.selectExpr(
            "node AS previous", "previous AS further", "least AS theirs"
        )
        joined = pointers.selectExpr(
            "node", "previous", "least", "least.start AS known"
        )
        for jump in (1, 2, 3):
            predecessor_min = (
                f"struct(theirs.start, theirs.position + {jump * span} AS position)"
            )
            joined = joined.join(predecessors, "previous").selectExpr(
                "node",
                "further AS previous",
                f"least(least, {predecessor_min}) AS least",
                "known",
            )
        pointers = materialize(joined, "cycles", replacing=pointers)
        span = 4 * span
        if pointers.filter("least.start != known").isEmpty():
            return pointers.select("node", "least.*")


def shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``origin`` to each reachable ``node``.

    ``previous`` is the node's predecessor on that path. ``links`` must have ``src``, ``dst`` and
    a non-negative ``cost``. Each iteration extends only the paths improved by the previous one.
    """
    best_paths = origins.selectExpr(
        "origin",
        "origin AS node",
        "0D AS distance",
        "true AS improved",
        "origin AS previous",
    )
    while True:
        extended_paths = (
            best_paths.filter("improved")
            .join(links, expr("node = src"))
            .selectExpr(
                "origin",
                "dst AS node",
                "distance + cost AS distance",
                "true AS improved",
                "src AS previous",
            )
        )
        # Break distance ties in favour of the existing path so that the loop terminates.
        candidates = best_paths.withColumn("improved", lit(False)).unionByName(
            extended_paths
        )
        best_paths = materialize(
            candidates.groupBy("origin", "node")
            .agg(*aliased_columns(path="min(struct(distance, improved, previous))"))
            .select("origin", "node", "path.*"),
            "paths",
            replacing=best_paths,
        )
        if best_paths.filter("improved").isEmpty():
            return best_paths.drop("improved")
