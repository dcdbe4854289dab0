"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, documents occupy consecutive intervals whose lengths are their expected copy
counts. The intervals are shifted by one random offset, and a document is sampled once per integer
in its interval, so its copy count is the expected count rounded up or down. Documents are sorted
by size, which keeps each source's sampled total within one document's size of its target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from haulwatch.functions.columns import unique_column_name
from haulwatch.llm.frames import with_lookup_columns
from haulwatch.operators.ranking import with_rank, with_running_total
from haulwatch.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Sum expected copy counts as decimals so that the totals don't depend on the partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size`` and ``target``.

    A budget of ``volume`` times the total document size is allocated to sources by weight. Each is
    capped at ``max_epochs`` times its own size, and the excess is redistributed by weight.

    ``weights`` is either a mapping keyed by ``source``, where unlisted sources get weight 0, or a
    list cycled over the sorted sources. Null is treated as a regular source and sorts last.
    ``size`` defaults to :func:`word_count`; null or negative sizes count as 0. A source of size 0
    yields no copies. Duplicate rows are sampled individually, and ties in size are broken by a hash
    of ``seed`` and ``doc_id``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, volume, max_epochs) < 0:
        raise ValueError(
            "Weights are needed, and neither they nor the amounts may be negative"
        )
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    row_id_col = unique_column_name("row", docs)
    # Materialize to keep the row ids stable; they distinguish even exact duplicate rows.
    indexed_docs = materialize(
        docs.withColumns({"size": size, row_id_col: monotonically_increasing_id()}),
        "numbered",
    )
    doc_sizes = indexed_docs.select(
        col(row_id_col).alias("key"),
        struct("source").alias("origin"),
        "size",
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    targets = materialize(
        _compute_target_sizes(
            _assign_source_weights(doc_sizes, weights), volume, max_epochs
        ),
        "targets",
    )
    plan = _sample_copy_counts(doc_sizes.join(targets, "origin"), seed)
    output_cols = ["source_size", "target", "copies"]
    return with_lookup_columns(
        indexed_docs,
        col(row_id_col),
        plan,
        lambda row: {name: row[name] for name in output_cols},
    ).drop(row_id_col)


def emit_copies(plan: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per copy, with a 1-based ``copy_no``."""
    copy_numbers = sequence(lit(1), col("copies"))
    return plan.filter("copies > 0").withColumn("copy_no", explode(copy_numbers))


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per ``origin`` with its ``rank`` by name, ``source_size`` and ``weight``."""
    source = col("origin.source")
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        names = lit(list(by_name)).cast("array<string>")
        lookup = try_element_at(
            map_from_arrays(names, lit(list(by_name.values()))), source
        )
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(lookup)
    else:
        weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[weight_idx]
    ranked = with_rank(source_sizes, [source.asc_nulls_last()])
    return ranked.withColumn("weight", coalesce(weight, lit(0.0)))


def _compute_target_sizes(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate by water-filling: raise the size per unit weight until no new source is capped."""
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        budget = F.sum(size) * float(volume) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        new_scale = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            target = least(cap, weight * scale)
            return sources.select(
                "origin", "rank", "source_size", target.alias("target")
            )
        scale = new_scale


def _sample_copy_counts(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Sample ``copies`` for each ``key`` from per-source running totals over range partitions."""
    sort_cols = ["size", "draw", "key"]
    expected = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = pmod(xxhash64(lit(seed), "origin"), lit(10**9)) / 10**9
    partitioned = materialize(
        doc_sizes.withColumns(
            {
                "expected": expected.cast(_DECIMAL_TYPE),
                "shift": offset.cast(_DECIMAL_TYPE),
            }
        )
        .drop("origin")
        .repartitionByRange("rank", *sort_cols)
        .withColumn("range_no", spark_partition_id()),
        "ranges",
    )
    start = col("before") + col("shift")
    copies = floor(start + col("expected")) - floor(start)
    return with_running_total(
        partitioned, ["rank"], "range_no", sort_cols, "expected"
    ).select("key", "source_size", "target", copies.cast("int").alias("copies"))
