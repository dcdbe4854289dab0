"""Draft an extended zone catalog from operator verdicts and backtest it on all decisions."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from haulwatch.functions.columns import aliased_columns
from haulwatch.operators import proposals
from haulwatch.operators.catalogs import nest_catalogs
from haulwatch.operators.enrich import enrich_pings
from haulwatch.operators.episodes import unknown_stops
from haulwatch.operators.features import truck_day_counts
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.reviews import clean_reviews, reviewed_alerts
from haulwatch.operators.scoring import score_truck_days
from haulwatch.operators.stops import with_cluster_ids
from haulwatch.operators.tracks import build_clean_tracks
from haulwatch.operators.zones import ZoneIndex
from haulwatch.parallel import run_in_parallel
from haulwatch.sources.catalog_files import write_catalog
from haulwatch.sources.folders import join_path
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.tables import write_table
from haulwatch.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogDraft:
    """A draft catalog with its proposals, changes per truck-day, and counts of cleared alerts."""

    catalog_path: str
    proposals: DataFrame
    changes: DataFrame
    n_dismissed_cleared: int
    n_confirmed_cleared: int


def build_draft_catalog(
    pings: DataFrame, places: DataFrame, reviews: DataFrame, output_dir: str
) -> CatalogDraft:
    """Propose zones where alerts get dismissed, and rescore all truck-days with those zones added.

    Writes ``catalog.json``, which detection can read, and the ``proposals`` and ``changes`` tables
    to ``output_dir/draft``. Existing zones are unchanged. The baseline is recomputed, so a draft
    can raise flags as well as clear them.
    """
    spark = pings.sparkSession
    draft_dir = join_path(output_dir, "draft")
    current_index = ZoneIndex.build(places)

    def score_with_zones(zone_index: ZoneIndex) -> DataFrame:
        return score_truck_days(
            materialize(truck_day_counts(enrich_pings(pings, zone_index)), "counts")
        )

    current_decisions, stops = run_in_parallel(
        spark,
        lambda: score_with_zones(current_index),
        lambda: with_cluster_ids(
            unknown_stops(build_clean_tracks(pings), current_index)
        ),
    )
    alerts = reviewed_alerts(current_decisions, clean_reviews(reviews)).select(
        *DAY_KEY, "review_status"
    )
    alerts = materialize(alerts, "alerts")
    proposed_zones = write_table(
        proposals.propose_zones(stops, alerts), draft_dir, "proposals"
    )
    extended_places = proposals.with_proposals(places, proposed_zones)
    draft_decisions, catalog_path = run_in_parallel(
        spark,
        lambda: score_with_zones(ZoneIndex.build(extended_places)),
        lambda: write_catalog(nest_catalogs(extended_places), draft_dir),
    )
    cluster_per_day = (
        lookup_join(
            proposals.cluster_days(stops), proposed_zones, ["cluster_id"], "left_semi"
        )
        .groupBy(*DAY_KEY)
        .agg(*aliased_columns(cluster_id="min(cluster_id)"))
    )
    decision_diff = proposals.decision_changes(current_decisions, draft_decisions).join(
        alerts, DAY_KEY, "left"
    )
    changes = write_table(
        cluster_per_day.join(decision_diff, DAY_KEY, "right"), draft_dir, "changes"
    )
    count_exprs = (
        f"count_if(review_status = '{v}_positive')" for v in ("false", "true")
    )
    cleared_counts = (
        changes.filter("flag_change = 'cleared'").selectExpr(*count_exprs).first()
    )
    log.info(
        "The draft would clear %d dismissed and %d confirmed alerts", *cleared_counts
    )
    return CatalogDraft(catalog_path, proposed_zones, changes, *cleared_counts)
