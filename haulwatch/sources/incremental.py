"""Incremental Parquet tables for nightly merges and streaming sinks.

Batch N is written to ``batch=N`` and committed with a ``_SUCCESS`` marker. An interrupted
job therefore leaves the table unchanged, and rewriting batch N is idempotent.

This module never deletes committed batches. For a keyed table, or one date of a date-partitioned
table, a retention policy may remove batches older than the latest snapshot (marked ``_FULL``).
For a table read only with :meth:`BatchLog.read_latest`, it may remove all but the last two.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from haulwatch.functions.columns import Sql
from haulwatch.sources.folders import join_path, glob_paths, write_marker
from haulwatch.sources.tables import repartition_for_write, replacing_writer
from haulwatch.sources.workspace import cached

COMPACT_AFTER_BATCHES = 20

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchLog:
    """A table to which numbered batches of rows are appended."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def folder(self, batch_id: int) -> str:
        return join_path(self.path, f"batch={batch_id}")

    def has_marker(self, batch_id: int, marker: str = "_SUCCESS") -> bool:
        return bool(glob_paths(self.spark, self.folder(batch_id), marker))

    def numbers(self, up_to: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, self.path, "batch=*/_SUCCESS")
        batch_ids = sorted(
            int(path.split("/")[-2].removeprefix("batch=")) for path in markers
        )
        return [
            batch_id for batch_id in batch_ids if up_to is None or batch_id <= up_to
        ]

    def newest_first(self, up_to: int | None = None) -> Iterator[int]:
        """Return committed batch IDs in descending order. Passing ``up_to`` avoids a full listing."""
        if up_to is None:
            return reversed(self.numbers())
        return filter(self.has_marker, range(up_to, -1, -1))

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write_files(df, batch_id)
        write_marker(self.spark, self.folder(batch_id), "_SUCCESS")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), with the batch ID in ``batch``."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        return self.read_folders([self.folder(batch_id) for batch_id in batch_ids])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, batch bigint")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*schema.names)

    def read_latest(self, up_to: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return self.read(list(islice(self.newest_first(up_to), 1))).drop("batch")

    def _write_files(self, df: DataFrame, batch_id: int) -> None:
        replacing_writer(df).option(_SUCCESS_MARKER_OPTION, False).parquet(
            self.folder(batch_id)
        )


class DatePartitionedLog(BatchLog):
    """A batch log partitioned by ``date``, indexed so that date lookups avoid a full listing.

    The index folder ``_dates/date=D`` contains an empty file for each batch that wrote that date.
    """

    def folders_by_date(
        self, dates: Sequence[str] | None = None, up_to: int | None = None
    ) -> dict[str, list[str]]:
        """Return committed partition folders for each given date (default: all), oldest first."""
        patterns = (
            ["date=*/*"] if dates is None else [f"date={date}/*" for date in dates]
        )
        partitions_by_batch = defaultdict(set)
        for pattern in patterns:
            for entry in glob_paths(
                self.spark, join_path(self.path, "_dates"), pattern
            ):
                partition, batch_id = entry.split("/")[-2:]
                partitions_by_batch[int(batch_id)].add(partition)
        folders = defaultdict(list)
        for batch_id in sorted(
            n for n in partitions_by_batch if up_to is None or n <= up_to
        ):
            # An index entry may be stale if an interrupted attempt was later overwritten.
            existing_names = {
                path.split("/")[-1]
                for path in glob_paths(self.spark, self.folder(batch_id), "*")
            }
            if "_SUCCESS" in existing_names:
                for name in partitions_by_batch[batch_id] & existing_names:
                    folders[name.removeprefix("date=")].append(
                        join_path(self.folder(batch_id), name)
                    )
        return folders

    def read_dates(self, dates: Sequence[str], up_to: int | None = None) -> DataFrame:
        """Read the given dates from all committed batches, or only through batch ``up_to``."""
        by_date = self.folders_by_date(dates, up_to)
        return self.read_folders(
            [folder for folders in by_date.values() for folder in folders]
        )

    def _write_files(self, df: DataFrame, batch_id: int) -> None:
        replacing_writer(df, ["date"]).option(_SUCCESS_MARKER_OPTION, False).parquet(
            self.folder(batch_id)
        )
        for folder in glob_paths(self.spark, self.folder(batch_id), "date=*"):
            write_marker(
                self.spark,
                join_path(self.path, "_dates", folder.split("/")[-1]),
                str(batch_id),
            )


class KeyedTable:
    """A merge-on-read table with one current row per key. Key columns must not be null.

    An upsert writes only the changed rows, and reads merge them with the latest snapshot.
    Periodic compaction writes a new snapshot to keep reads cheap. A key is soft-deleted
    while its row fails the ``present`` predicate.
    """

    _log_type = BatchLog

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        present: Sql = "true",
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        self.log = self._log_type(spark, path, schema)
        self.keys = list(keys)
        self.present = present
        self.compact_after = compact_after

    def exists(self) -> bool:
        return bool(self.log.numbers())

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of batch ``up_to``."""
        active_folders = self._live(map(self.log.folder, self.log.newest_first(up_to)))
        return self._merged([active_folders]).filter(self.present)

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows as batch ``batch_id`` (default: the next). Keys must be unique."""
        batch_id = self.log.next_number() if batch_id is None else batch_id
        if batch_id < self.compact_after:
            self._write(changes_df, batch_id)
            return
        with cached(changes_df):
            compaction_plan = self._due(changes_df, batch_id)
            existing_df = self._merged(list(compaction_plan.values()))
            self._write(
                (
                    self._overlay(existing_df, changes_df)
                    if compaction_plan
                    else changes_df
                ),
                batch_id,
            )
        for folder in compaction_plan:
            write_marker(self.log.spark, folder, "_FULL")

    def _write(self, df: DataFrame, batch_id: int) -> None:
        self.log.write(df, batch_id)

    def _due(self, changes_df: DataFrame, batch_id: int) -> dict[str, list[str]]:
        """Map each snapshot folder this batch should write to the folders it compacts."""
        active_folders = self._live(
            map(self.log.folder, self.log.newest_first(batch_id - 1))
        )
        return (
            {self.log.folder(batch_id): active_folders}
            if len(active_folders) >= self.compact_after
            else {}
        )

    def _live(self, folders_newest_first: Iterator[str]) -> list[str]:
        """Return the latest snapshot folder and all subsequent folders, oldest first."""
        active_folders = []
        for folder in folders_newest_first:
            active_folders.insert(0, folder)
            if glob_paths(self.log.spark, folder, "_FULL"):
                break
        return active_folders

    def _merged(self, folder_groups: list[list[str]]) -> DataFrame:
        """Return the latest row per key from groups of active folders. Groups must not share keys."""
        snapshot_df = self.log.read_folders(
            [f for group in folder_groups for f in group[:1]]
        ).drop("batch")
        max_batch_count = max(map(len, folder_groups), default=0)
        if max_batch_count < 2:
            return snapshot_df
        changes_df = self.log.read_folders(
            [f for group in folder_groups for f in group[1:]]
        )
        if max_batch_count > 2:
            dedup_window = Window.partitionBy(*self.keys).orderBy(desc("batch"))
            changes_df = changes_df.withColumn(
                "age", row_number().over(dedup_window)
            ).filter("age = 1")
        return self._overlay(snapshot_df, changes_df)

    def _overlay(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(changes_df, self.keys, "left_anti")
        return changes_df.select(*existing_df.columns).unionByName(unchanged_df)


class DatePartitionedTable(KeyedTable):
    """A keyed table whose key includes ``date``. Each date is stored and compacted independently.

    An upsert only lists, reads and writes the date partitions present in its input.
    """

    _log_type = DatePartitionedLog

    def read(
        self, up_to: int | None = None, dates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read rows as in :meth:`KeyedTable.read`, optionally restricted to ``dates``."""
        by_date = self.log.folders_by_date(dates, up_to)
        return self._merged([self._live(reversed(f)) for f in by_date.values()]).filter(
            self.present
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        self.log.write(repartition_for_write(df, ["date"]), batch_id)

    def _due(self, changes_df: DataFrame, batch_id: int) -> dict[str, list[str]]:
        return {
            join_path(self.log.folder(batch_id), f"date={date}"): active_folders
            for date, folders in self.log.folders_by_date(
                collect_partition_dates(changes_df), batch_id - 1
            ).items()
            if len(active_folders := self._live(reversed(folders)))
            >= self.compact_after
        }


def collect_partition_dates(df: DataFrame) -> list[str]:
    """Collect the distinct ``date`` values, formatted as in partition folder names."""
    return df.selectExpr("collect_set(date)::array<string>").first()[0]
