"""Streaming ingestion jobs that append to the ping tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from haulwatch.operators.enrich import enrich_pings, with_finite_measures
from haulwatch.operators.ingest import parse_ping_messages
from haulwatch.operators.zones import ZoneIndex
from haulwatch.sources import schemas
from haulwatch.sources.incremental import (
    BatchLog,
    DatePartitionedLog,
    collect_partition_dates,
)
from haulwatch.sources.schemas import ENRICHMENT_COLUMNS, FIX_COLUMNS
from haulwatch.sources.workspace import cached
from haulwatch.streaming.base import ON_TIME_CONDITION, StreamJob


class FeedIngest(StreamJob):
    """Ingests each JSON feed message exactly once, as either a typed ping or a dead letter.

    A message may be redelivered at any time, so a watermark can't bound the deduplication state.
    Redeliveries keep their ``received_at``, so only that date's partition is checked for the ID.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        envelope = (
            "message_id bigint, received_at timestamp_ntz, status string, date date"
        )
        self.pings = DatePartitionedLog(
            spark, self.path("pings"), f"{envelope}, {schemas.FIX}"
        )
        self.dead_letters = DatePartitionedLog(
            spark, self.path("dead_letters"), f"{envelope}, payload string"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("date", to_date("received_at"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        dates = collect_partition_dates(batch)
        logs = (self.pings, self.dead_letters)
        accepted_ids, rejected_ids = (
            log.read_dates(dates, batch_id - 1).select("message_id") for log in logs
        )
        new_messages = batch.distinct().join(
            accepted_ids.union(rejected_ids), "message_id", "left_anti"
        )
        with cached(parse_ping_messages(new_messages)) as parsed:
            self.pings.write(
                parsed.filter("status = 'accepted'").drop("payload"), batch_id
            )
            self.dead_letters.write(
                parsed.filter("status != 'accepted'").drop(*FIX_COLUMNS), batch_id
            )

    def result(self) -> DataFrame:
        messages = self.pings.read().unionByName(
            self.dead_letters.read(), allowMissingColumns=True
        )
        return messages.select("message_id", "received_at", "status", *FIX_COLUMNS)


class PingEnrichment(StreamJob):
    """Enriches distinct on-time pings into a date-partitioned table, and quarantines the rest.

    Each batch is deduplicated against the stored pings in its time range. The job has no streaming
    state or watermark, so files may arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, store_dir: str, index: ZoneIndex):
        super().__init__(spark, store_dir)
        self.index = index
        enriched_schema = f"{schemas.FIX}, {schemas.ENRICHMENT}"
        self.enriched = DatePartitionedLog(
            spark, self.path("enriched_pings"), enriched_schema
        )
        self.untimely = BatchLog(spark, self.path("untimely_pings"), schemas.PINGS)

    def transform(self, pings: DataFrame) -> DataFrame:
        return pings

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        on_time = with_finite_measures(
            batch.filter(ON_TIME_CONDITION).select(*FIX_COLUMNS)
        )
        range_exprs = (
            "collect_set(date(ts))::array<string>",
            "string(min(ts))",
            "string(max(ts))",
        )
        dates, *bounds = on_time.selectExpr(*range_exprs).first()
        in_range = col("ts").between(
            *(lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
        existing = (
            self.enriched.read_dates(dates, batch_id - 1)
            .filter(in_range)
            .select(*FIX_COLUMNS)
        )
        self.enriched.write(
            enrich_pings(on_time.distinct().subtract(existing), self.index), batch_id
        )
        self.untimely.write(batch.filter(f"NOT ({ON_TIME_CONDITION})"), batch_id)

    def result(self) -> DataFrame:
        return self.enriched.read().select(*FIX_COLUMNS, *ENRICHMENT_COLUMNS)
