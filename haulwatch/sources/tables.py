"""Read and write Parquet tables stored at ``folder/NAME.parquet``."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from haulwatch.sources import schemas
from haulwatch.sources.folders import join_path, escape_glob


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table. ``schema`` is optional for the input tables declared in :mod:`.schemas`."""
    return spark.read.schema(schema or schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(folder, name)
    )


def count_stored_rows(rows: DataFrame) -> int:
    """Count the rows in a DataFrame's Parquet input files, reading only the file footers."""
    paths = [
        escape_glob(unquote(uri))
        for uri in rows.inputFiles()
        if uri.endswith(".parquet")
    ]
    return (
        rows.sparkSession.read.schema("unread int").parquet(*paths).count()
        if paths
        else 0
    )


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    scattered: bool = True,
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written files.

    Pass ``scattered=False`` to skip the shuffle if rows are already roughly clustered by partition.
    """
    path = table_path(folder, name)
    output_df = repartition_for_write(rows, partition_by) if scattered else rows
    replacing_writer(output_df, partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.to(rows.schema.toNullable())


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def replacing_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the entire table, using static partition overwrite mode."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer
