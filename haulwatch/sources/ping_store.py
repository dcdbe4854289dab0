"""Long-term storage for raw pings: a plain Parquet table partitioned by date."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from haulwatch.parallel import run_in_parallel
from haulwatch.sources import schemas
from haulwatch.sources.folders import join_path, glob_paths, write_marker
from haulwatch.sources.tables import replacing_writer

_STORED_PINGS_SCHEMA = f"{schemas.PINGS}, date date"
_MARKER_FILE = "_PING_STORE"
_DATE_BATCH_SIZE = 8


class PingStore:
    """A table in ``pings``, partitioned by the date of ``ts`` (falling back to ``received_at``).

    Overwriting a partition is not atomic, so a rewrite first stages all the new rows and then
    writes a manifest of the affected dates. While a date is in the manifest, reads use its
    staged rows instead of the table's, and the next writer finishes copying them. Only one job
    may write at a time.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir
        self.path = join_path(store_dir, "pings")
        self._staged_rows = join_path(store_dir, "rewrite", "rows")
        self._staged_dates = join_path(store_dir, "rewrite", "dates")

    def exists(self) -> bool:
        return bool(glob_paths(self.spark, self.store_dir, _MARKER_FILE))

    def append(self, pings: DataFrame) -> None:
        """Append a batch, including duplicate and incomplete rows, creating the store if needed.

        Raises ``ValueError`` if the store would be created in a non-empty folder.
        """
        if not self.exists():
            if glob_paths(self.spark, self.store_dir, "*"):
                raise ValueError(f"{self.store_dir} is neither empty nor a ping store")
            write_marker(self.spark, self.store_dir, _MARKER_FILE)
        self.finish_rewrite()
        date_expr = "date(nvl(ts, received_at)) AS date"
        output_df = pings.selectExpr(*schemas.FIX_COLUMNS, "received_at", date_expr)
        output_df.write.mode("append").partitionBy("date").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all pings with their ``date`` column. Filtering on it enables partition pruning."""
        stored_df = self._read(self.path)
        if pending_dates := self._unfinished_dates():
            return stored_df.filter(~col("date").isin(pending_dates)).union(
                self._read(self._staged_rows)
            )
        return stored_df

    def rewrite(self, dates: Sequence[str], rows: DataFrame) -> None:
        """Overwrite the given dates with ``rows``, whose partitioning determines the file layout.

        The rows may come from :meth:`read`, provided no earlier rewrite is pending.
        """
        if self._unfinished_dates():
            raise RuntimeError("An earlier rewrite must be finished first")
        replacing_writer(rows, ["date"]).parquet(self._staged_rows)
        self._list_dates(dates)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending or interrupted rewrite. Copying a partition is idempotent."""
        pending_dates = self._unfinished_dates()
        for offset in range(0, len(pending_dates), _DATE_BATCH_SIZE):
            date_batch = pending_dates[offset : offset + _DATE_BATCH_SIZE]
            run_in_parallel(
                self.spark, *(partial(self._copy_date, date) for date in date_batch)
            )
        if pending_dates:
            self._list_dates([])
        # Clear staged data so that no copy of a ping is kept past its retention period.
        if glob_paths(self.spark, self._staged_rows, "{date=*,_temporary}"):
            replacing_writer(self._no_rows(), ["date"]).parquet(self._staged_rows)

    def _copy_date(self, date: str) -> None:
        staged_paths = glob_paths(self.spark, self._staged_rows, f"date={date}")
        rows = self._read(*staged_paths) if staged_paths else self._no_rows()
        replacing_writer(rows.drop("date")).parquet(
            join_path(self.path, f"date={date}")
        )

    def _list_dates(self, dates: Sequence[str]) -> None:
        date_column = explode(lit(list(dates)).cast("array<string>"))
        replacing_writer(self.spark.sql("SELECT 1").select(date_column)).text(
            self._staged_dates
        )

    def _unfinished_dates(self) -> list[str]:
        if not self.exists():
            raise ValueError(f"{self.store_dir} is not a ping store")
        if not glob_paths(self.spark, self._staged_dates, "_SUCCESS"):
            return []
        return [row.value for row in self.spark.read.text(self._staged_dates).collect()]

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(_STORED_PINGS_SCHEMA).parquet(path)

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], _STORED_PINGS_SCHEMA).limit(0)
