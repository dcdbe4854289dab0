"""Replays stored tables through a streaming job, for backfills or testing on historical data."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from haulwatch.functions.columns import double
from haulwatch.operators.sizing import estimated_rows, shuffle_partitions
from haulwatch.sources.folders import join_path, glob_paths, write_marker, move_into
from haulwatch.sources.workspace import new_scratch_path
from haulwatch.streaming.base import StreamJob, read_stream

_MIN_ROWS_PER_FILE = 25_000
# Each state partition adds fixed overhead per batch, so small replays use fewer partitions.
_ROWS_PER_PARTITION = 75_000


@dataclass(frozen=True)
class ReplaySource:
    """A stored table to replay, and the name of its arrival time column."""

    rows: DataFrame
    arrival: str = "received_at"

    def play(self, n_batches: int) -> Iterator[DataFrame]:
        """Publish all rows in batches of roughly equal size, yielding the stream after each."""
        spark = self.rows.sparkSession
        replay_dir = new_scratch_path(spark, "replay")
        staging_dir = join_path(replay_dir, "waiting")
        input_dir = join_path(replay_dir, "inbox")
        self._write_deliveries(staging_dir, n_batches)
        write_marker(spark, input_dir, "_OPEN")
        # Files within a replay batch are unordered, so they must be read in a single micro-batch.
        stream = read_stream(spark, input_dir, self.rows.schema, max_batch_bytes=None)
        for batch_index in range(n_batches):
            for partition_dir in glob_paths(
                spark, staging_dir, f"delivery={batch_index}"
            ):
                move_into(spark, partition_dir, input_dir)
            yield stream

    def deliveries(self, n_batches: int) -> tuple[int, Column]:
        """Return the row count and a zero-based batch index column, by arrival time quantile."""
        fractions = ", ".join(double(i / n_batches) for i in range(n_batches))
        quantiles = f"percentile_approx({self.arrival}, array({fractions}), 100)"
        n_rows, starts = self.rows.selectExpr(
            "count(*)", f"{quantiles}::array<string>"
        ).first()
        after_start_flags = [
            f"int({self.arrival} > TIMESTAMP_NTZ '{start}')" for start in starts or []
        ]
        return n_rows, expr(" + ".join(["0", *after_start_flags[1:]]))

    def _write_deliveries(self, path: str, n_batches: int) -> None:
        n_rows, batch_index = self.deliveries(n_batches)
        # Write enough files per batch for every core to read one.
        n_files = n_batches * self.rows.sparkSession.sparkContext.defaultParallelism
        (
            self.rows.withColumn("delivery", batch_index)
            .write.option(
                "maxRecordsPerFile", max(n_rows // n_files, _MIN_ROWS_PER_FILE)
            )
            .parquet(path, partitionBy="delivery")
        )


def replay(
    job: StreamJob, sources: Sequence[ReplaySource], n_batches: int = 3
) -> DataFrame:
    """Replay the sources through the job in arrival order, and return its final result.

    The job stops after each batch, and resumes from its checkpoint for the next.
    """
    df = sources[0].rows
    partitions = min(
        estimated_rows(df) // _ROWS_PER_PARTITION + 2, shuffle_partitions(df)
    )
    for streams in zip(*(source.play(n_batches) for source in sources)):
        job.start(*streams, partitions=partitions).awaitTermination()
    return job.result()
