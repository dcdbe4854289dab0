"""Fleet source tables and the intermediate DataFrames shared across plans."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from haulwatch.functions.hexgrid import DEFAULT_GRID
from haulwatch.functions.worldgrid import Grid
from haulwatch.operators import episodes
from haulwatch.operators.enrich import enrich_pings
from haulwatch.operators.features import truck_day_counts, truck_day_features
from haulwatch.operators.labels import usable_labels
from haulwatch.operators.reviews import clean_reviews, reviewed_alerts
from haulwatch.operators.routes import current_plans
from haulwatch.operators.scoring import score_truck_days
from haulwatch.operators.tracks import build_clean_tracks
from haulwatch.operators.zones import ZoneIndex, select_valid_places
from haulwatch.sources.tables import read_table


class Fleet:
    """Lazily read ``tables_dir/NAME.parquet`` tables and derive DataFrames using the default rules."""

    def __init__(self, spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID):
        self.spark = spark
        self.tables_dir = tables_dir
        self.grid = grid

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def pings(self) -> DataFrame:
        return self.table("gps_pings")

    @cached_property
    def places(self) -> DataFrame:
        return select_valid_places(self.table("zones"))

    @cached_property
    def labels(self) -> DataFrame:
        return usable_labels(self.table("day_labels"))

    @cached_property
    def plans(self) -> DataFrame:
        return current_plans(self.table("route_plans"))

    @cached_property
    def index(self) -> ZoneIndex:
        return ZoneIndex.build(self.places, grid=self.grid)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_pings(self.pings, self.index)

    @cached_property
    def counts(self) -> DataFrame:
        return truck_day_counts(self.enriched)

    @cached_property
    def features(self) -> DataFrame:
        return truck_day_features(self.enriched)

    @cached_property
    def decisions(self) -> DataFrame:
        """Scored truck-days with only the features required for scoring."""
        return score_truck_days(self.counts)

    @cached_property
    def audited_decisions(self) -> DataFrame:
        """Scored truck-days with all eight features."""
        return score_truck_days(self.features)

    @cached_property
    def alerts(self) -> DataFrame:
        return reviewed_alerts(
            self.decisions, clean_reviews(self.table("alert_reviews"))
        )

    @cached_property
    def tracks(self) -> DataFrame:
        return build_clean_tracks(self.pings)

    @cached_property
    def stops(self) -> DataFrame:
        return episodes.unknown_stops(self.tracks, self.index)

    @cached_property
    def visits(self) -> DataFrame:
        return episodes.zone_visits(self.tracks, self.index, self.places)
