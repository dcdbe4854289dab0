"""Real-time alerts for hard rule violations, and the operator reviews that respond to them."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.functions.clock import minutes, minutes_between
from haulwatch.functions.columns import double, aliased_columns
from haulwatch.operators.enrich import enrich_pings, with_ping_flags
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.reviews import clean_reviews
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.incremental import (
    BatchLog,
    DatePartitionedLog,
    DatePartitionedTable,
    collect_partition_dates,
)
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import cached
from haulwatch.streaming.base import ON_TIME_CONDITION, StreamJob

_ALERT_KEY = [*DAY_KEY, "kind"]
_ALERT_SCHEMA = "truck_id string, date date, kind string, alerted_at timestamp_ntz"
_REVIEW_FIELDS = "review_id bigint, verdict string, reviewed_at timestamp_ntz"
_REVIEWS_SCHEMA = f"truck_id string, date date, {_REVIEW_FIELDS}"
_FOLLOWUPS_SCHEMA = f"{_ALERT_SCHEMA}, {_REVIEW_FIELDS}, response_minutes double"


class RuleAlerts(StreamJob):
    """Appends one alert per truck-day and hard rule, in the batch that reaches its threshold.

    Only the first few violating pings of each open day are retained. Spark applies that limit
    before the shuffle, so a hot truck doesn't cause skew.
    """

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
        self.alerts = DatePartitionedLog(
            spark, self.path("alerts"), f"{_ALERT_SCHEMA}, rule_score double"
        )
        self._first_hits = BatchLog(
            spark,
            self.path("first_hits"),
            f"{_ALERT_SCHEMA}, came_in bigint, hit_no int",
        )

    def transform(self, pings: DataFrame) -> DataFrame:
        kinds = """array_compact(array(
            if(is_restricted, 'restricted_violation', NULL),
            if(is_off_hours, 'off_hours', NULL)))"""
        return (
            with_ping_flags(
                enrich_pings(pings.filter(ON_TIME_CONDITION), self.index), self.rules
            )
            .filter("is_restricted OR is_off_hours")
            .selectExpr(
                *DAY_KEY, f"explode({kinds}) AS kind", "received_at AS alerted_at"
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rules = self.rules
        thresholds = (rules.min_restricted_pings, rules.max_off_hours_pings + 1)
        scores = (double(rules.restricted_score), double(rules.off_hours_score))
        by_kind = "if(kind = 'restricted_violation', {}, {})"

        previous_hits = self._first_hits.read_latest(up_to=batch_id - 1).drop("hit_no")
        # An on-time ping can't be dated more than one day before the latest date seen.
        min_open_date = previous_hits.selectExpr("date_sub(max(date), 1)").scalar()
        arrival_window = (
            f"PARTITION BY {', '.join(_ALERT_KEY)} ORDER BY came_in, alerted_at"
        )
        self._first_hits.write(
            previous_hits.filter(previous_hits["date"] >= min_open_date)
            .unionByName(batch.select("*", *aliased_columns(came_in=f"{batch_id}L")))
            .select(
                "*", *aliased_columns(hit_no=f"row_number() OVER ({arrival_window})")
            )
            .filter(f"hit_no <= {max(thresholds)}"),
            batch_id,
        )
        self.alerts.write(
            self._first_hits.read([batch_id])
            .filter(f"came_in = {batch_id} AND hit_no = {by_kind.format(*thresholds)}")
            .select(
                *_ALERT_KEY,
                "alerted_at",
                *aliased_columns(rule_score=by_kind.format(*scores)),
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


class AlertFollowups(StreamJob):
    """Joins each live alert to its first review within the response deadline, if any.

    An alert is written immediately with null review fields, and updated when its review arrives.
    Both sides of the join are persisted, so either stream may lag the other by any amount.
    """

    answer_within_hours = 48

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        index: ZoneIndex,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, store_dir)
        self._alerting = RuleAlerts(spark, store_dir, index, rules)
        self._reviews = DatePartitionedLog(spark, self.path("reviews"), _REVIEWS_SCHEMA)
        self.table = DatePartitionedTable(
            spark, self.path("followups"), _FOLLOWUPS_SCHEMA, _ALERT_KEY
        )

    def transform(self, pings: DataFrame, reviews: DataFrame) -> DataFrame:
        valid_reviews = clean_reviews(reviews).select(
            *DAY_KEY, "review_id", "verdict", "reviewed_at"
        )
        return self._alerting.transform(pings).unionByName(
            valid_reviews, allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            hits = batch.filter("kind IS NOT NULL").select(*_ALERT_KEY, "alerted_at")
            self._alerting.write_batch(hits, batch_id)
            self._reviews.write(
                batch.filter("kind IS NULL").drop("kind", "alerted_at"), batch_id
            )

        logs = (self._alerting.alerts, self._reviews)
        alert_keys, review_keys = (
            log.read([batch_id]).select(*DAY_KEY) for log in logs
        )
        changed_keys = alert_keys.union(review_keys).distinct()
        dates = collect_partition_dates(changed_keys)
        alerts, reviews = (log.read_dates(dates) for log in logs)
        self.table.upsert(
            self._answer(alerts.join(changed_keys, DAY_KEY, "left_semi"), reviews),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _answer(self, alerts: DataFrame, reviews: DataFrame) -> DataFrame:
        deadline = f"alerted_at + {minutes(60 * self.answer_within_hours)}"
        first_reviews = (
            lookup_join(reviews.drop("batch"), alerts, DAY_KEY)
            .filter(f"reviewed_at BETWEEN alerted_at AND {deadline}")
            .groupBy(*_ALERT_KEY)
            .agg(
                *aliased_columns(answer="min(struct(reviewed_at, review_id, verdict))")
            )
        )
        return (
            alerts.join(first_reviews, _ALERT_KEY, "left")
            .select(*_ALERT_KEY, "alerted_at", "answer.*")
            .select(
                "*",
                *aliased_columns(
                    response_minutes=minutes_between("alerted_at", "reviewed_at")
                ),
            )
        )
