"""Score each truck's driving behaviour against other trucks at the same locations."""

from pyspark.sql import DataFrame

from haulwatch.functions.columns import double, aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID
from haulwatch.functions.worldgrid import Grid
from haulwatch.operators.enrich import is_off_hours
from haulwatch.operators.ranking import with_peer_counts, with_weight_below
from haulwatch.operators.tracks import MAX_PLAUSIBLE_KMH
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.workspace import materialize

_SHARE_BUCKETS = 1000


def driving_scores(
    tracks: DataFrame,
    min_peers: int = 10,
    fast_percentile: int = 90,
    rules: Rules = DEFAULT_RULES,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Compute the share of fast and off-hours pings for each truck that moved.

    No speed limit data is needed. A moving ping's peers are the moving pings of all other trucks
    in its cell. A ping is compared if it has at least ``min_peers`` peers, and is fast if at least
    ``fast_percentile`` percent of them are strictly slower. ``speed_score`` is the fraction of
    compared trucks with a lower ``fast_share``.
    """
    is_moving = f"speed_kmh BETWEEN {double(rules.standing_kmh)} AND {double(MAX_PLAUSIBLE_KMH)}"
    speed_counts = materialize(
        tracks.filter(is_moving)
        .groupBy(*aliased_columns(cell=grid.cell()), "truck_id", "speed_kmh")
        .agg(
            *aliased_columns(
                n="count(*)", n_off_hours=f"count_if({is_off_hours('hour(ts)', rules)})"
            )
        ),
        "speeds",
    )
    has_enough_peers = f"n_peers >= {min_peers}"
    is_fast = (
        f"{has_enough_peers} AND 100 * n_peers_below >= {fast_percentile} * n_peers"
    )
    truck_stats = materialize(
        with_peer_counts(speed_counts, "cell", "truck_id", "speed_kmh", "n")
        .groupBy("truck_id")
        .agg(
            *aliased_columns(
                n_moving="sum(n)",
                n_compared=f"sum(if({has_enough_peers}, n, 0))",
                n_fast=f"sum(if({is_fast}, n, 0))",
                n_off_hours="sum(n_off_hours)",
            )
        )
        .selectExpr(
            "*",
            "try_divide(n_fast, n_compared) AS fast_share",
            "n_off_hours / n_moving AS off_hours_share",
        ),
        "trucks",
    )
    shares = truck_stats.select(
        "*", *aliased_columns(has_share="n_compared > 0", share="nvl(fast_share, 0)")
    )
    ranked = with_weight_below(shares, "has_share", "share", "1L", 1 / _SHARE_BUCKETS)
    return ranked.selectExpr(
        *truck_stats.columns, "if(has_share, below / total, NULL) AS speed_score"
    )
