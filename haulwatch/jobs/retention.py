"""Expire old pings, except those held as evidence, and compact the remaining files."""

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from haulwatch.functions.columns import aliased_columns
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.sources.ping_store import PingStore
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize

RETENTION_DAYS = 14
ROWS_PER_FILE = 2_000_000
# Compact a date partition if its files average less than this fraction of the target row count.
_MIN_FILL_RATIO = 0.25


def apply_retention(
    store: PingStore,
    alerts: DataFrame,
    today: datetime.date,
    keep_days: int = RETENTION_DAYS,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Delete pings dated more than ``keep_days`` before ``today`` from the store's files.

    A ping with a timestamp is *held* (exempt from deletion) if its truck-day appears in ``alerts``
    with any ``review_status`` other than ``false_positive``. Only date partitions with expired
    pings or many small files are rewritten. An interrupted run is completed by the next one.

    Returns ping counts per date: the initial total, expired, retained only because of a hold, and
    the final total.
    """
    if keep_days < 0 or rows_per_file < 1:
        raise ValueError(
            "keep_days must not be negative, and rows_per_file must be positive"
        )
    store.finish_rewrite()
    is_past_retention = col("date") < today - datetime.timedelta(days=keep_days)
    undismissed_alerts = alerts.filter(is_past_retention).filter(
        "review_status IS DISTINCT FROM 'false_positive'"
    )
    held_days = materialize(undismissed_alerts.select(*DAY_KEY).distinct(), "holds")
    pings = _with_retention_status(
        store.read().selectExpr("*", "_metadata.file_path"),
        is_past_retention,
        held_days,
    )
    count_exprs = {
        "n_before": "count(*)",
        "n_expired": "count_if(fate = 'expired')",
        "n_held": "count_if(fate = 'held')",
    }
    partition_stats = materialize(
        pings.groupBy("date", "file_path")
        .agg(*aliased_columns(**count_exprs))
        .groupBy("date")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in count_exprs}, n_files="count(*)"
            )
        ),
        "census",
    )
    needs_compaction = col("n_files") > ceil(
        col("n_before") / (_MIN_FILL_RATIO * rows_per_file)
    )
    partitions_to_rewrite = partition_stats.filter(
        (col("n_expired") > 0) | needs_compaction
    )
    # Safe to collect: there is at most one row per date.
    if retained_counts := dict(
        partitions_to_rewrite.selectExpr(
            "string(date)", "n_before - n_expired"
        ).collect()
    ):
        retained_pings = pings.filter(col("date").isin(*retained_counts)).filter(
            "fate != 'expired'"
        )
        file_counts = {
            date: math.ceil(n_rows / rows_per_file)
            for date, n_rows in retained_counts.items()
        }
        store.rewrite(
            sorted(retained_counts),
            _repartition_into_files(
                retained_pings.drop("file_path", "fate"), file_counts
            ),
        )
    final_counts = (
        store.read().groupBy("date").agg(*aliased_columns(n_after="count(*)"))
    )
    report = (
        partition_stats.drop("n_files")
        .join(final_counts, "date", "left")
        .fillna({"n_after": 0})
    )
    return materialize(report, "retention")


def _with_retention_status(
    pings: DataFrame, is_past_retention: Column, held_days: DataFrame
) -> DataFrame:
    """Label pings ``recent``, ``held`` or ``expired``. Only dates past retention are joined."""
    hold_flags = held_days.withColumn("has_alert", lit(True))
    old_pings = lookup_join(
        pings.filter(is_past_retention),
        hold_flags,
        DAY_KEY,
        "left",
        fits_broadcast(held_days),
    )
    status_expr = "if(has_alert AND ts IS NOT NULL, 'held', 'expired') AS fate"
    recent_pings = pings.filter(~is_past_retention).withColumn("fate", lit("recent"))
    return recent_pings.unionByName(old_pings.selectExpr(*pings.columns, status_expr))


def _repartition_into_files(pings: DataFrame, file_counts: dict[str, int]) -> DataFrame:
    """Hash-partition each date's pings evenly across its files, sorted for fast lookup by truck."""
    file_count_map = map_from_arrays(
        lit(list(file_counts)), lit(list(file_counts.values()))
    )
    row_hash = xxhash64(*pings.columns)
    file_bucket = pmod(
        row_hash, greatest(file_count_map[col("date").cast("string")], lit(1))
    )
    repartitioned = pings.repartition(
        max(sum(file_counts.values()), 1), "date", file_bucket
    )
    return repartitioned.sortWithinPartitions("date", "truck_id", "ts")
