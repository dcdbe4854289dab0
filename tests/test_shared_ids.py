"""Tests for splitting shared truck IDs: shuffle volume and invariance to block and batch sizes."""

from unittest import mock

from haulwatch.functions.columns import aliased_columns
from haulwatch.functions.geo import METRES_PER_DEGREE
from haulwatch.operators import shared_ids
from haulwatch.operators.shared_ids import shared_days, split_shared_tracks
from haulwatch.operators.tracks import build_clean_tracks, build_ping_legs
from tests.support import rows, settings, traffic


def crowd(spark, n_vehicles: int, pings_per_vehicle: int):
    """Generate pings for vehicles sharing one ID, heading north-east across the equator and prime meridian."""
    vehicle_index = f"(id div {pings_per_vehicle})"
    ping_index = f"(id % {pings_per_vehicle})"

    def build_coordinate_expr(seed: int) -> str:
        start_metres = f"pmod(hash({vehicle_index}, {seed}), 20000) - 30000"
        return f"({start_metres} + {ping_index} * 800) / {METRES_PER_DEGREE}D"

    offset_seconds = (
        f"{vehicle_index} * 37 % 600 + {ping_index} * 120 + pmod(hash(id), 5)"
    )
    return spark.range(n_vehicles * pings_per_vehicle).select(
        *aliased_columns(
            truck_id="'shared'",
            ts=f"TIMESTAMP_NTZ '2025-03-17 08:30' + ({offset_seconds}) * INTERVAL 1 SECOND",
            latitude=build_coordinate_expr(1),
            longitude=build_coordinate_expr(2),
            speed_kmh="if(id % 9 = 0, NULL, 30D)",
            received_at="ts",
        )
    )


def test_splitting_many_vehicles_shuffles_few_rows_per_fix(spark):
    with traffic(spark) as metrics:
        split_pdf = split_shared_tracks(crowd(spark, 100, 40)).toPandas()
    assert len(split_pdf) == split_pdf.shared.sum() == 4000
    assert len(split_pdf) < metrics["rows_shuffled"] < 8 * len(split_pdf)


def test_tracks_are_independent_of_block_and_batch_sizes(spark):
    pings_df = crowd(spark, 60, 20)
    small_blocks_patch = mock.patch.dict(
        shared_ids._BLOCK_SIZES, second=500, x=21_000, y=17_000
    )
    with small_blocks_patch, settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    ):
        small_block_rows = rows(split_shared_tracks(pings_df))
    assert small_block_rows == rows(split_shared_tracks(pings_df))


def test_leg_counts_match_clean_tracks(spark):
    # Synthetic pings spanning several days, with conflicting fixes per timestamp and null arrival times.
    pings_df = spark.range(3000).select(
        *aliased_columns(
            truck_id="string(id % 3)",
            ts="TIMESTAMP_NTZ '2025-03-17 20:00' + pmod(hash(id), 500) * INTERVAL 7 MINUTES",
            latitude="48 + pmod(hash(id, 1), 4) / 10",
            longitude="2D",
            speed_kmh="double(id % 7)",
            received_at="if(id % 5 = 0, NULL, ts + pmod(hash(id, 2), 3) * INTERVAL 1 SECOND)",
        )
    )
    legs_df = build_ping_legs(build_clean_tracks(pings_df))
    counts_df = shared_ids._count_legs_and_jumps(
        shared_ids._deduplicate_fixes(pings_df)
    )
    count_exprs = aliased_columns(
        n_legs="count(*)", n_jumps="count_if(implied_kmh > 150)"
    )
    daily_totals_df = counts_df.groupBy("truck_id", "date").sum("n_legs", "n_jumps")
    assert rows(daily_totals_df) == rows(
        legs_df.groupBy("truck_id", "date").agg(*count_exprs)
    )
    assert rows(shared_days(counts_df)) == rows(shared_days(legs_df)) != []
