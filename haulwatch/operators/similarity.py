"""Finding normal days that took nearly the same route as a flagged one.

A day's *footprint* is the set of coarse hexagons that it drove through, and two days are as
similar as the Jaccard index of their footprints. Days with equal footprints are searched as one
*shape*.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from haulwatch.functions.columns import double, aliased_columns
from haulwatch.functions.hexgrid import HexGrid
from haulwatch.operators.joins import lookup_join
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize

FOOTPRINT_GRID = HexGrid(edge_m=2000)

# The forest: its trees, the prefix lengths tried, the fewest shapes that make a bucket worth
# probing, and about how many of a crowded one are enough to bound the search.
_TREES = 16
_DEPTHS = (2, 4, 6, 9, 13, 18)
_MIN_BUCKET = 6
_BUCKET_PART = 32
_SHAPES_PER_TASK = 1000


def footprint_cells(tracks: DataFrame, grid: HexGrid = FOOTPRINT_GRID) -> DataFrame:
    """One row per truck-day and ``cell`` of its footprint."""
    return tracks.select(
        "truck_id", *aliased_columns(date="date(ts)", cell=grid.cell())
    ).distinct()


def similar_normal_days(
    tracks: DataFrame,
    decisions: DataFrame,
    matches: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """For each flagged day, its most similar unflagged days, numbered by ``match_no``.

    The result is exact. A hash forest first finds a few good matches for each day, but only to
    learn how similar its best ones are at the least. A lossless prefix filter then finds all days
    that could be that similar, and is the more selective the higher this bound is.
    """
    days = materialize(
        _matchable_footprints(tracks, decisions, min_similarity), "footprints"
    )
    # Of equal days, only as many as are asked for can ever be returned.
    twin_no = (
        "row_number() OVER (PARTITION BY is_anomaly, footprint ORDER BY truck_id, date)"
    )
    shapes = materialize(
        days.select("*", *aliased_columns(twin_no=twin_no))
        .filter(f"twin_no <= {matches}")
        .groupBy("is_anomaly", "footprint")
        .agg(*aliased_columns(examples="collect_list(struct(truck_id, date))"))
        .selectExpr("monotonically_increasing_id() AS shape", "*"),
        "shapes",
    )
    wanted = shapes.filter("is_anomaly").selectExpr("shape AS wanted", "footprint")
    normal = shapes.filter("NOT is_anomaly").drop("is_anomaly")

    def best_of(candidates: DataFrame) -> DataFrame:
        return _best_matches(candidates, wanted, normal, matches, min_similarity)

    quick = best_of(_forest_candidates(wanted, normal)).filter(f"match_no = {matches}")
    bounded = wanted.join(materialize(quick, "bounds"), "wanted", "left").select(
        "wanted",
        "footprint",
        *aliased_columns(at_least=f"nvl(similarity, {double(min_similarity)})"),
    )
    found = best_of(_all_candidates(bounded, normal))
    matched = lookup_join(
        days.filter("is_anomaly"), wanted.join(found, "wanted"), ["footprint"]
    )
    return matched.select(
        *DAY_KEY, "match_no", "match_truck_id", "match_date", "similarity"
    )


def _matchable_footprints(
    tracks: DataFrame, decisions: DataFrame, min_similarity: float
) -> DataFrame:
    """Each day's ``footprint`` as an array, with ``is_anomaly``.

    A footprint far larger than any on the other side, like that of a shared id, cannot be similar
    to one, and is never gathered.
    """
    cells = materialize(footprint_cells(tracks), "day-cells")
    days = (
        cells.groupBy(*DAY_KEY)
        .count()
        .join(decisions.select(*DAY_KEY, "is_anomaly"), DAY_KEY)
    )
    largest_on_both_sides = days.selectExpr(
        "least(max(if(is_anomaly, count, 0)), max(if(is_anomaly, 0, count)))"
    ).scalar()
    matchable = days.filter(largest_on_both_sides / col("count") >= min_similarity)
    return (
        lookup_join(cells, matchable, DAY_KEY)
        .groupBy(*DAY_KEY, "is_anomaly")
        .agg(*aliased_columns(footprint="sort_array(collect_list(cell))"))
    )


def _forest_candidates(wanted: DataFrame, normal: DataFrame) -> DataFrame:
    """Pair each wanted shape with its neighbours in an LSH forest (Bawa et al., 2005).

    Each tree orders a footprint's cells by a hash of its own. The more alike two footprints
    are, the longer the start that they share. A wanted shape takes the deepest bucket of each
    tree that holds a few normal shapes, and a crowded bucket is split once more, by hash.
    """

    def buckets(shapes: DataFrame, key: str) -> DataFrame:
        return (
            shapes.selectExpr(
                key, "footprint", f"explode(sequence(1, {_TREES})) AS tree"
            )
            .select(
                "*",
                *aliased_columns(
                    path="sort_array(transform(footprint, c -> xxhash64(c, tree)))"
                ),
            )
            .selectExpr("*", f"explode(array{_DEPTHS}) AS depth")
            .selectExpr(
                key, "tree", "depth", "xxhash64(depth, slice(path, 1, depth)) AS bucket"
            )
        )

    members = buckets(normal, "shape").select("shape", "bucket")
    sizes = members.groupBy("bucket").agg(*aliased_columns(size="count(*)"))
    preference = f"if(size >= {_MIN_BUCKET}, depth, -depth)"
    probes = (
        lookup_join(buckets(wanted, "wanted"), sizes, ["bucket"])
        .groupBy("wanted", "tree")
        .agg(
            *aliased_columns(
                bucket=f"max_by(bucket, {preference})",
                parts=f"ceil(max_by(size, {preference}) / {_BUCKET_PART})",
            )
        )
    )
    probed = lookup_join(
        members, probes.select("bucket", "parts").distinct(), ["bucket"]
    )
    return probes.withColumn(
        "part", expr("pmod(xxhash64(wanted, bucket), parts)")
    ).join(
        probed.selectExpr(
            "shape", "bucket", "pmod(xxhash64(shape, bucket), parts) AS part"
        ),
        ["bucket", "part"],
    )


def _all_candidates(wanted: DataFrame, normal: DataFrame) -> DataFrame:
    """Pair each wanted shape with every normal shape that could be ``at_least`` so similar.

    Such a shape can miss only so many of the wanted cells, so it has one of that many plus one.
    Asking for the least travelled ones keeps busy roads out of the join. The shapes of a cell
    that is busy all the same are dealt into parts, and each part is asked.
    """
    postings = normal.selectExpr(
        "shape", "size(footprint) AS size", "explode(footprint) AS cell"
    )
    traffic = materialize(
        postings.groupBy("cell").agg(*aliased_columns(n_shapes="count(*)")), "traffic"
    )
    n_parts = f"ceil(n_shapes / {_SHAPES_PER_TASK})"
    dealt = lookup_join(postings, traffic, ["cell"]).selectExpr(
        "shape", "size", "cell", f"pmod(xxhash64(shape), {n_parts}) AS part"
    )
    may_miss = "int(count(*) - ceil(at_least * count(*) - 1e-9D))"
    rarest = (
        f"slice(sort_array(collect_list(struct(n_shapes, cell))), 1, {may_miss} + 1)"
    )
    cells = wanted.selectExpr("wanted", "at_least", "explode(footprint) AS cell")
    return (
        lookup_join(cells, traffic, ["cell"], "left")
        .groupBy("wanted", "at_least")
        .agg(*aliased_columns(wanted_size="count(*)", rarest=rarest))
        .selectExpr("* EXCEPT (rarest)", "inline(rarest)")
        .selectExpr("*", f"explode(sequence(0, {n_parts} - 1)) AS part")
        .join(dealt, ["cell", "part"])
        .filter("least(size, wanted_size) / greatest(size, wanted_size) >= at_least")
    )


def _best_matches(
    candidates: DataFrame,
    wanted: DataFrame,
    normal: DataFrame,
    matches: int,
    min_similarity: float,
) -> DataFrame:
    best_first = (
        "PARTITION BY wanted ORDER BY similarity DESC, match_truck_id, match_date"
    )
    return (
        candidates.select("wanted", "shape")
        .distinct()
        .join(normal, "shape")
        .join(wanted.withColumnRenamed("footprint", "route"), "wanted")
        .selectExpr(
            "wanted",
            "examples",
            "size(array_intersect(route, footprint)) AS in_both",
            "in_both / (size(route) + size(footprint) - in_both) AS similarity",
        )
        .selectExpr(
            "wanted", "inline(examples) AS (match_truck_id, match_date)", "similarity"
        )
        .select("*", *aliased_columns(match_no=f"row_number() OVER ({best_first})"))
        .filter(f"match_no <= {matches} AND similarity >= {double(min_similarity)}")
    )
