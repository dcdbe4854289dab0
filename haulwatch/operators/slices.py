"""Skew-resistant window operations that avoid sending all of a truck's pings to one task.

A single id can account for a large share of all pings, for example when unconfigured trackers
report under a factory default. Windows are therefore partitioned by short time slices, and a
second, small window over the first and last row of each slice handles the slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from haulwatch.functions.clock import EPOCH, minutes, period_index, seconds_between
from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.functions.geo import great_circle_km
from haulwatch.operators.sizing import (
    MAX_HOT_KEYS,
    PROBES_PER_SLICE,
    SLICE_ROWS,
    fits_one_task,
    size_setting,
)
from haulwatch.sources.workspace import materialize

_SLICES_PER_PERIOD = 2**32

_SECOND = seconds_between(EPOCH, "ts")
_SLICE_WINDOW = "PARTITION BY slice_no, truck_id ORDER BY ts"


def with_time_slices(
    pings: DataFrame,
    key_columns: Sequence[str] = ("truck_id", "ts"),
    period_minutes: int = 60,
    row_cost: int = 1,
) -> DataFrame:
    """Add ``slice_no``, which is non-decreasing in ``ts`` for each truck.

    Each period is one slice, unless a truck has enough rows in it to require further splitting.
    ``key_columns`` uniquely identify a row. ``row_cost`` is the per-row cost of the downstream
    work relative to a sort; the target slice size is divided by it.
    """
    period = period_index("ts", period_minutes)
    rows_per_slice = max(size_setting(pings, SLICE_ROWS) // row_cost, 1)
    if fits_one_task(pings, rows_per_slice):
        return pings.select("*", *aliased_columns(slice_no=period))
    period_pings = pings.select("*", *aliased_columns(period=period))
    split_index = f"if(pieces IS NULL, 0, nvl(width_bucket({_SECOND}, busy_from, busy_to, pieces), 0))"
    skewed_periods = materialize(
        _busy_periods(period_pings, key_columns, period_minutes, rows_per_slice),
        "busy-periods",
    )
    return period_pings.join(
        broadcast(skewed_periods), ["truck_id", "period"], "left"
    ).select(
        *pings.columns,
        *aliased_columns(slice_no=f"period * {_SLICES_PER_PERIOD} + {split_index}"),
    )


def _busy_periods(
    period_pings: DataFrame,
    key_columns: Sequence[str],
    period_minutes: int,
    rows_per_slice: int,
) -> DataFrame:
    """Find each truck's periods that exceed ``rows_per_slice``, and how many splits they need.

    Splits have equal duration and are sized for the densest sixtieth of the period. Row counts are
    estimated from a small sample. Sampling is hash-based rather than random, so a retried task
    produces the same split boundaries.
    """
    stride = max(rows_per_slice // PROBES_PER_SLICE, 1)
    sample_hash = f"shiftrightunsigned(xxhash64({', '.join(key_columns)}), 2)"
    buckets_spanned = f"greatest((max(busy_to) - min(busy_from)) / {period_minutes}, 1)"
    return (
        period_pings.filter(f"{sample_hash} < {2**62 // stride}")
        .groupBy(
            "truck_id",
            "period",
            *aliased_columns(sixtieth=f"floor({_SECOND} / {period_minutes})"),
        )
        .agg(
            *aliased_columns(
                n_rows=f"count(*) * {stride}",
                busy_from=f"min({_SECOND})",
                busy_to=f"max({_SECOND})",
            )
        )
        .groupBy("truck_id", "period")
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                pieces=f"ceil(max(n_rows) * {buckets_spanned} / {rows_per_slice})",
                busy_from="min(busy_from)",
                busy_to="max(busy_to)",
            )
        )
        .filter(f"n_rows > {rows_per_slice}")
        .orderBy(desc("n_rows"), "truck_id", "period")
        .limit(MAX_HOT_KEYS)
    )


def with_neighbours(track: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``prev`` and ``next`` structs holding ``ts`` and ``columns`` of the adjacent pings.

    ``track`` must have one row per ``truck_id`` and ``ts``. The structs are null at a track's ends.
    """
    sliced = with_time_slices(track)
    fields = ["ts", *columns]

    def boundary_ping(agg_func: str) -> Sql:
        return f"struct({', '.join(f'{agg_func}({name}, ts) AS {name}' for name in fields)})"

    # Pad each slice with the boundary pings of adjacent slices; min_by/max_by avoid sorting pings.
    over_slices = "OVER (PARTITION BY truck_id ORDER BY slice_no)"
    overlap_pings = (
        sliced.groupBy("truck_id", "slice_no")
        .agg(
            *aliased_columns(
                earliest=boundary_ping("min_by"), latest=boundary_ping("max_by")
            )
        )
        .select(
            "*",
            *aliased_columns(
                beside=f"array(lag(latest) {over_slices}, lead(earliest) {over_slices})"
            ),
        )
        .selectExpr("truck_id", "slice_no", "inline(beside)", "true AS is_borrowed")
        .filter("ts IS NOT NULL")
    )
    ping_over_window = f"(struct({', '.join(fields)})) OVER ({_SLICE_WINDOW})"
    return (
        sliced.unionByName(overlap_pings, allowMissingColumns=True)
        .select(
            "*",
            *aliased_columns(
                prev=f"lag{ping_over_window}", next=f"lead{ping_over_window}"
            ),
        )
        .filter("is_borrowed IS NULL")
        .select(*track.columns, "prev", "next")
    )


def find_state_runs(
    track: DataFrame,
    state: Sql,
    max_gap_minutes: int,
    min_minutes: int = 0,
    sum_columns: Sequence[str] = (),
    ends: Sequence[str] = (),
    with_km: bool = False,
) -> DataFrame:
    """Sessionize consecutive pings into runs with the same non-null ``state``.

    A state change or a gap longer than ``max_gap_minutes`` starts a new run. Returns one row per
    run lasting at least ``min_minutes``, with ``truck_id``, ``state``, ``started_at``,
    ``ended_at``, ``n_pings``, the total of each of ``sum_columns``, and ``first_X`` and ``last_X``
    for each column X in ``ends``. ``with_km`` adds ``km``, the distance along the run's pings.
    """
    if with_km:
        sum_columns, ends = [*sum_columns, "km"], [*ends, "latitude", "longitude"]
    is_valid_run = (
        f"state IS NOT NULL AND ended_at - started_at >= {minutes(min_minutes)}"
    )
    max_gap = minutes(max_gap_minutes)
    totals = {
        "n_pings": "sum(n_pings)",
        **{name: f"sum({name})" for name in sum_columns},
    }
    partial_aggs = {"started_at": "min(ts)", "ended_at": "max(ts)", **totals}
    merge_aggs = {
        "started_at": "min(started_at)",
        "ended_at": "max(ended_at)",
        **totals,
    }
    for name in ends:
        partial_aggs[f"first_{name}"] = f"min_by({name}, ts)"
        partial_aggs[f"last_{name}"] = f"max_by({name}, ts)"
        merge_aggs[f"first_{name}"] = f"min_by(first_{name}, started_at)"
        merge_aggs[f"last_{name}"] = f"max_by(last_{name}, started_at)"

    pings = with_time_slices(track).select(
        "*", *aliased_columns(state=state, n_pings="1L")
    )
    # Keep boundary runs even if short or with a null state: they may connect or separate others.
    partial_runs = _runs_within_slices(pings, max_gap, partial_aggs, with_km)
    candidate_runs = partial_runs.filter(f"opens OR closes OR ({is_valid_run})")
    return _merge_runs_across_slices(
        candidate_runs, max_gap, merge_aggs, with_km
    ).filter(is_valid_run)


def _km_from_previous_row(
    continues_run: Sql, window: Sql, prev_prefix: str = "", current_prefix: str = ""
) -> Sql:
    """Build SQL for the distance from the previous row, or 0 if the row starts a new run.

    The prefixes select the position columns of the previous and current rows.
    """
    prev_position = (
        f"lag({prev_prefix}{name}) OVER ({window})"
        for name in ("latitude", "longitude")
    )
    km = great_circle_km(
        *prev_position, f"{current_prefix}latitude", f"{current_prefix}longitude"
    )
    return f"if({continues_run}, {km}, 0)"


def _runs_within_slices(
    pings: DataFrame, max_gap: Sql, aggregations: dict[str, Sql], with_km: bool
) -> DataFrame:
    """Aggregate pings into partial runs, flagging whether each ``opens`` or ``closes`` its slice."""
    continues_run = f"""state <=> lag(state) OVER ({_SLICE_WINDOW})
        AND ts - lag(ts) OVER ({_SLICE_WINDOW}) <= {max_gap}"""
    distance_columns = (
        {"km": _km_from_previous_row(continues_run, _SLICE_WINDOW)} if with_km else {}
    )
    flagged_pings = pings.select(
        "*",
        *aliased_columns(
            opens_slice=f"lag(ts) OVER ({_SLICE_WINDOW}) IS NULL",
            closes_slice=f"lead(ts) OVER ({_SLICE_WINDOW}) IS NULL",
            continues=continues_run,
            **distance_columns,
        ),
    ).filter("state IS NOT NULL OR opens_slice OR closes_slice")
    return (
        _number_runs(flagged_pings, _SLICE_WINDOW)
        .groupBy("truck_id", "slice_no", "run_no", "state")
        .agg(
            *aliased_columns(
                **aggregations, opens="any(opens_slice)", closes="any(closes_slice)"
            )
        )
    )


def _merge_runs_across_slices(
    partial_runs: DataFrame, max_gap: Sql, aggregations: dict[str, Sql], with_km: bool
) -> DataFrame:
    # A truck's boundary runs share one window partition; interior runs stay partitioned by slice.
    partial_runs = partial_runs.select(
        "*", *aliased_columns(inner_slice="if(opens OR closes, NULL, slice_no)")
    )
    window = "PARTITION BY truck_id, inner_slice ORDER BY started_at"
    continues_run = f"""opens AND state <=> lag(state) OVER ({window})
        AND started_at - lag(ended_at) OVER ({window}) <= {max_gap}"""
    new_columns = {"continues": expr(continues_run)}
    if with_km:
        new_columns["km"] = expr(
            f"km + {_km_from_previous_row(continues_run, window, 'last_', 'first_')}"
        )
    return (
        _number_runs(partial_runs.withColumns(new_columns), window)
        .groupBy("truck_id", "inner_slice", "run_no", "state")
        .agg(*aliased_columns(**aggregations))
        .drop("inner_slice", "run_no")
    )


def _number_runs(df: DataFrame, window: Sql) -> DataFrame:
    run_no = f"count_if(continues IS NOT TRUE) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    return df.withColumn("run_no", expr(run_no))
