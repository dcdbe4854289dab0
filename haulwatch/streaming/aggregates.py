"""Live tables built from stateful streaming aggregations by upserting the changed rows.

Streaming doesn't support exact ``count(DISTINCT ...)``, and a set per key would grow without bound
for a hot truck or zone. Distinct values are instead found by deduplication, whose state is
partitioned by value, and unioned with the pings as extra rows to count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.functions.clock import EPOCH, to_wall_clock
from haulwatch.functions.columns import aliased_columns, round_mean
from haulwatch.operators import scoring
from haulwatch.operators.enrich import enrich_pings, is_stationary, with_ping_flags
from haulwatch.operators.features import PING_COUNTS, RESTRICTED_ZONE_HIT, ZONES_VISITED
from haulwatch.operators.tracks import DEDUP_ORDER, IS_TRACKABLE
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources import schemas
from haulwatch.sources.incremental import DatePartitionedTable, KeyedTable
from haulwatch.sources.schemas import DAY_KEY, FIX_COLUMNS
from haulwatch.streaming.base import StreamJob, filter_on_time_pings, deduplicate_pings
from haulwatch.streaming.dedup import deduplicate_stream


class _UpsertingJob(StreamJob):
    output_mode = "update"
    table_name: str
    schema: str
    keys: list[str]

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        index: ZoneIndex,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, store_dir)
        self.index = index
        self.rules = rules
        table_cls = DatePartitionedTable if "date" in self.keys else KeyedTable
        self.table = table_cls(
            spark, self.path(self.table_name), self.schema, self.keys
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LiveDetection(_UpsertingJob):
    """Maintains the decision for each truck-day from its on-time pings, including duplicates.

    Scores against a fixed ``baseline``, such as last night's, or the default p90 if none is given.
    """

    table_name = "decisions"
    schema = schemas.DECISIONS
    keys = DAY_KEY

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        index: ZoneIndex,
        rules: Rules = DEFAULT_RULES,
        baseline: scoring.Baseline | None = None,
    ):
        super().__init__(spark, store_dir, index, rules)
        self.baseline = {} if baseline is None else baseline

    def transform(self, pings: DataFrame) -> DataFrame:
        enriched = enrich_pings(filter_on_time_pings(pings), self.index)
        windowed = enriched.withColumn("day", F.window("event_time", "1 day"))
        flagged = with_ping_flags(windowed, self.rules)
        group_keys = [*DAY_KEY, "day"]
        located = flagged.filter("cell IS NOT NULL")
        distinct_cells = deduplicate_stream(
            located.selectExpr(*group_keys, "cell AS new_cell")
        )
        return (
            flagged.drop("event_time")
            .unionByName(distinct_cells, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                *aliased_columns(
                    **PING_COUNTS,
                    restricted_zone_hit=RESTRICTED_ZONE_HIT,
                    unique_cells_visited="count(new_cell)",
                    unique_zones_visited=ZONES_VISITED,
                    avg_speed=round_mean("avg(speed_kmh)"),
                )
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        decisions = scoring.score_truck_days(batch, self.baseline, self.rules)
        self.table.upsert(scoring.audit_trail(decisions), batch_id)


class ZoneTraffic(_UpsertingJob):
    """Aggregates traffic per authorized zone over one-hour windows that slide every 15 minutes."""

    table_name = "zone_traffic"
    schema = (
        "zone_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, n_pings bigint,"
        " n_trucks bigint, n_standing bigint, mean_speed double, date date"
    )
    keys = ["zone_id", "window_start", "date"]

    def transform(self, pings: DataFrame) -> DataFrame:
        def assign_windows(df: DataFrame, *columns: Column | str) -> DataFrame:
            window = F.window("event_time", "1 hour", "15 minutes")
            return df.select(
                *aliased_columns(zone_id="authorized_id"), window, *columns
            )

        in_zones = self.index.locate(filter_on_time_pings(pings)).filter(
            "authorized_id IS NOT NULL"
        )
        distinct_trucks = deduplicate_stream(
            assign_windows(in_zones, *aliased_columns(new_truck="truck_id"))
        )
        return (
            assign_windows(deduplicate_pings(in_zones), "truck_id", "speed_kmh")
            .unionByName(distinct_trucks, allowMissingColumns=True)
            .groupBy("zone_id", "window")
            .agg(
                *aliased_columns(
                    window_start=to_wall_clock("window.start"),
                    window_end=to_wall_clock("window.end"),
                    n_pings="count(truck_id)",
                    n_trucks="count(new_truck)",
                    n_standing=f"count_if({is_stationary(self.rules)})",
                    mean_speed="avg(speed_kmh)",
                )
            )
            .selectExpr("* EXCEPT (window)", "date(window_start) AS date")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("date")


class LastPosition(_UpsertingJob):
    """Maintains each truck's latest trackable ping and its zone. Pings may arrive in any order."""

    table_name = "positions"
    schema = f"{schemas.PINGS}, zone string, restricted_violation string"
    keys = ["truck_id"]

    def transform(self, pings: DataFrame) -> DataFrame:
        latest_first = f"struct({EPOCH} - ts AS age, {DEDUP_ORDER} AS fix, ts)"
        return (
            pings.filter(IS_TRACKABLE)
            .groupBy("truck_id")
            .agg(*aliased_columns(latest=f"min({latest_first})"))
            .select("truck_id", "latest.ts", "latest.fix.*")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        columns = [*FIX_COLUMNS, "received_at", "zone", "restricted_violation"]
        self.table.upsert(enrich_pings(batch, self.index).select(*columns), batch_id)
