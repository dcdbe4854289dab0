"""Running totals, exact percentiles and ranks over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from haulwatch.functions.columns import Sql, double, aliased_columns
from haulwatch.operators.joins import lookup_join
from haulwatch.sources.workspace import materialize


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order_by: Sequence[str],
    weight: Sql,
) -> DataFrame:
    """Add ``before``, the cumulative weight of preceding rows in the group, and its ``total``.

    The ``bucket`` column must be non-decreasing when sorted by ``order_by``. Running sums are
    computed within buckets, so the group-wide window sorts only one subtotal per bucket.
    """
    partition_by = ", ".join(keys)
    offsets = (
        df.groupBy(*keys, bucket)
        .agg(*aliased_columns(subtotal=f"sum({weight})"))
        .select(
            *keys,
            bucket,
            *aliased_columns(
                in_earlier_buckets=_sum_before("subtotal", partition_by, bucket),
                total=f"sum(subtotal) OVER (PARTITION BY {partition_by})",
            ),
        )
    )
    bucket_prefix_sum = _sum_before(
        weight, f"{partition_by}, {bucket}", ", ".join(order_by)
    )
    return (
        df.select("*", *aliased_columns(in_own_bucket=bucket_prefix_sum))
        .join(offsets, [*keys, bucket])
        .select(
            *df.columns,
            "total",
            *aliased_columns(before="in_earlier_buckets + in_own_bucket"),
        )
    )


def _sum_before(weight: Sql, partition_by: Sql, order_by: Sql) -> Sql:
    window = f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return f"sum({weight}) OVER ({window}) - ({weight})"


def with_weight_below(
    df: DataFrame, group: str, value: str, weight: Sql, bucket_width: float = 1
) -> DataFrame:
    """Add ``below``, the weight of the group's rows with a strictly lower value, and ``total``.

    Only distinct values are sorted, in buckets of ``bucket_width``, so ties add no sorting cost.
    """
    return lookup_join(
        df, _ranks(df, group, value, weight, bucket_width), [group, value]
    )


def _ranks(
    df: DataFrame, group: str, value: str, weight: Sql, bucket_width: float = 1
) -> DataFrame:
    histogram = df.groupBy(group, value).agg(*aliased_columns(weight=f"sum({weight})"))
    bucketed = histogram.select(
        "*", *aliased_columns(bucket=f"floor({value} / {double(bucket_width)})")
    )
    ranked = with_running_total(bucketed, [group], "bucket", [value], "weight")
    return ranked.selectExpr(group, value, "before AS below", "total")


def with_peer_counts(
    histogram: DataFrame, group: str, member: str, value: str, weight: str
) -> DataFrame:
    """Compute each row's leave-one-out rank against the other members of its group.

    ``histogram`` has one row per group, member and value. Adds ``n_peers``, the other members'
    total weight, and ``n_peers_below``, their weight at strictly lower values. Both subtract the
    member's running total from the group's, which avoids a pairwise self-join.
    """
    bucketed = histogram.select("*", *aliased_columns(bucket=f"floor({value})"))
    member_ranks = with_running_total(
        bucketed, [group, member], "bucket", [value], weight
    )
    member_ranks = member_ranks.selectExpr(
        *histogram.columns, "before AS own_below", "total AS own_total"
    )
    group_ranks = _ranks(histogram, group, value, weight)
    return lookup_join(member_ranks, group_ranks, [group, value]).selectExpr(
        *histogram.columns,
        "total - own_total AS n_peers",
        "below - own_below AS n_peers_below",
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value`` per group, one column per keyword.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This
    instead ranks them in unit-width buckets and keeps only the values adjacent to each target rank.
    """
    histogram = df.groupBy(*keys, value).agg(*aliased_columns(copies="count(*)"))
    bucketed = histogram.select("*", *aliased_columns(bucket=f"floor({value})"))
    ranked = with_running_total(bucketed, keys, "bucket", [value], "copies")

    def interpolate(percent: int) -> Sql:
        position = f"(total - 1) * {percent}"
        lower = f"max(if(before <= {position} div 100, {value}, NULL))"
        upper = f"max(if(before <= {position} div 100 + 1, {value}, NULL))"
        return f"{lower} + ({upper} - {lower}) * max(mod({position}, 100)) / 100"

    return ranked.groupBy(*keys).agg(
        *aliased_columns(**{n: interpolate(p) for n, p in percentiles.items()})
    )


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global ``rank`` following ``order_by``, and the row count as ``total``.

    Range partitions are sorted in parallel, then materialized to keep their boundaries and row
    positions stable.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            "*",
            *aliased_columns(
                range_no="spark_partition_id()", at="monotonically_increasing_id()"
            ),
        ),
        "ranges",
    )
    partition_stats = (
        partitioned.groupBy("range_no").agg(F.min("at"), count("*")).collect()
    )
    offsets = [0] * (max((row.range_no for row in partition_stats), default=0) + 1)
    total = 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = total + 1 - first_row_id
        total += row_count
    rank = f"at + array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    return partitioned.select(
        *df.columns, *aliased_columns(rank=rank, total=f"{total}L")
    )
