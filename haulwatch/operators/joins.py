"""Skew-aware joins that choose a strategy from input sizes. The strategy never affects results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc

from haulwatch.functions.columns import Sql, double, aliased_columns, unique_column_name
from haulwatch.operators.sizing import (
    BROADCAST_ROWS,
    MAX_HOT_KEYS,
    PROBES_PER_SLICE,
    SLICE_ROWS,
    estimated_rows,
    fits_broadcast,
    fits_one_task,
    shuffle_partitions,
    size_setting,
)
from haulwatch.sources.workspace import materialize

_MANY_TO_MANY_ROWS_PER_SHARD = 200


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_small: bool = False,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    Adaptive query execution does not optimize a skewed join that is preceded or followed by an
    aggregate, as is usual here. The lookup is therefore materialized, counted and broadcast if
    small; otherwise hot keys are salted. ``is_small`` means the caller has already verified that
    the lookup can be broadcast. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if is_small:
        return facts.join(broadcast(lookup), keys, how)
    if not facts.isStreaming and fits_one_task(facts, size_setting(facts, SLICE_ROWS)):
        return facts.join(lookup, keys, how)
    lookup = materialize(lookup, "lookup")
    if estimated_rows(lookup) <= size_setting(
        lookup, BROADCAST_ROWS
    ) and fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    if facts.isStreaming:
        return facts.join(lookup.hint("merge"), keys, how)
    return _salted_join(facts, lookup, keys, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], shard_by: Sql
) -> DataFrame:
    """Inner join two DataFrames where a key may have many rows on both sides.

    A key's cost is the product of its row counts, so it can overload a task long before Spark
    detects skew by byte size. The left rows of each hot key are therefore hashed into shards by
    ``shard_by``, and its right rows are replicated to every shard.
    """
    n_shards, shard = (
        unique_column_name(name, left, right) for name in ("n_shards", "shard")
    )
    shard_counts = left.groupBy(*keys).agg(
        ceil(count("*") / _MANY_TO_MANY_ROWS_PER_SHARD).alias(n_shards)
    )
    hot_keys = materialize(shard_counts.filter(f"{n_shards} > 1"), "crowds")
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    is_small = fits_broadcast(hot_keys)

    def assign_shards(df: DataFrame, shard_expr: Sql) -> DataFrame:
        with_shard_counts = lookup_join(df, hot_keys, keys, "left", is_small)
        sharded = with_shard_counts.selectExpr(
            f"* EXCEPT ({n_shards})", f"{shard_expr} AS {shard}"
        )
        return sharded.repartition(shuffle_partitions(df), *keys, shard)

    sharded_left = assign_shards(
        left, f"pmod(xxhash64({shard_by}), nvl({n_shards}, 1))"
    )
    replicated_right = assign_shards(
        right, f"explode(sequence(0L, nvl({n_shards}, 1) - 1))"
    )
    return sharded_left.join(replicated_right.hint("merge"), [*keys, shard]).drop(shard)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    salt, n_slices = (
        unique_column_name(name, facts, lookup) for name in ("salt", "n_slices")
    )
    hot_keys = broadcast(
        materialize(_hot_keys(facts, keys).toDF(*keys, n_slices), "hot-keys")
    )
    # Salting by input partition also distributes exact duplicate rows.
    salted_facts = facts.join(hot_keys, keys, "left").selectExpr(
        f"* EXCEPT ({n_slices})", f"spark_partition_id() % nvl({n_slices}, 1) AS {salt}"
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").selectExpr(
        f"* EXCEPT ({n_slices})",
        f"explode(sequence(0, nvl({n_slices}, 1) - 1)) AS {salt}",
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*keys, salt], how).drop(
        salt
    )


def _hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys estimated to exceed one slice of rows, with the number of slices each needs.

    The estimate comes from a small sample and only affects partitioning, never results.
    """
    slice_rows = size_setting(df, SLICE_ROWS)
    fraction = min(PROBES_PER_SLICE / slice_rows, 1.0)
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_slices=f"int(ceil(count(*) / {double(fraction * slice_rows)}))"
            )
        )
        .filter("n_slices > 1")
        .orderBy(desc("n_slices"))
        .limit(MAX_HOT_KEYS)
    )
