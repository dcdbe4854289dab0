"""Shared storage layout, query startup and ping filtering for all streaming jobs."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from haulwatch.functions.clock import event_time, minutes
from haulwatch.operators.enrich import with_finite_measures
from haulwatch.sources.folders import join_path
from haulwatch.sources.schemas import FIX_COLUMNS
from haulwatch.sources.workspace import scratch_scope
from haulwatch.streaming.dedup import deduplicate_stream
from haulwatch.streaming.settings import query_settings

log = logging.getLogger(__name__)

# A ping is on time if it arrives within these bounds of its event time. Clocks may run ahead.
MAX_EARLY_MINUTES = 15
MAX_LATE_MINUTES = 6 * 60
ON_TIME_CONDITION = f"""(truck_id IS NOT NULL AND received_at - ts
    BETWEEN -{minutes(MAX_EARLY_MINUTES)} AND {minutes(MAX_LATE_MINUTES)}) IS TRUE"""

# When pings are read in arrival order, no on-time ping lags this far behind the max event time.
MAX_OUT_OF_ORDER_MINUTES = MAX_EARLY_MINUTES + MAX_LATE_MINUTES + 1

MAX_BATCH_BYTES = 64 << 30
_REPORT_INTERVAL_SECONDS = 10


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream.

    A backlog is processed oldest files first, in micro-batches of about ``max_batch_bytes``.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(str(path), recursiveFileLookup=True)


def filter_on_time_pings(pings: DataFrame) -> DataFrame:
    """Keep on-time pings and add a watermark that drops none if they are read in arrival order."""
    on_time = pings.filter(ON_TIME_CONDITION).withColumn(
        "event_time", expr(event_time("ts"))
    )
    return on_time.withWatermark("event_time", f"{MAX_OUT_OF_ORDER_MINUTES} minutes")


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Deduplicate watermarked on-time pings. Conflicting fixes with the same timestamp are kept."""
    # State keys are compared bitwise, so add zero to normalize -0.0 to 0.0.
    normalized_columns = {
        name: expr(f"{name} + 0") for name in ("latitude", "longitude", "speed_kmh")
    }
    normalized = with_finite_measures(pings).withColumns(normalized_columns)
    return deduplicate_stream(normalized, [*FIX_COLUMNS, "event_time"])


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one directory.

    Restarting with the same directory resumes from the checkpoint. Writes are keyed by batch ID
    and idempotent: a batch replayed after a failure overwrites its earlier output.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir
        # Counts of late rows dropped by `write_batch` rather than by Spark's watermark.
        self.late_rows_by_batch: dict[int, int] = {}

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last written batch."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or if unset, process available data and stop.

        ``partitions`` overrides the session's shuffle partitions. For a stateful job, the
        partition count is fixed at the first start and can't be changed later.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._write_and_tidy)
        )
        with query_settings(self.spark, partitions):
            return writer.start()

    def run(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> int:
        """:meth:`start` the job, await termination and return the number of late rows dropped.

        A job that finalizes its results drops rows that arrive behind the watermark. Drops are
        logged per batch. A counted row may be a state row that represents several pings.
        """
        query = self.start(*streams, interval=interval, partitions=partitions)
        dropped_by_batch, terminated = {}, False
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                n_dropped = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                n_dropped += self.late_rows_by_batch.get(progress.batchId, 0)
                if n_dropped and progress.batchId not in dropped_by_batch:
                    dropped_by_batch[progress.batchId] = n_dropped
                    log.warning(
                        "Batch %d dropped %d late rows", progress.batchId, n_dropped
                    )
        return sum(dropped_by_batch.values())

    def path(self, name: str) -> str:
        return join_path(self.store_dir, name)

    def _write_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch, batch_id)
