"""Read and write zone catalogs as nested, pretty-printed JSON, one document per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from haulwatch.sources import schemas
from haulwatch.sources.folders import join_path
from haulwatch.sources.tables import replacing_writer

REQUIRED_LISTS = ("authorized_locations", "restricted_zones")


def catalog_path(folder: str) -> str:
    return join_path(folder, "catalog.json")


def write_catalog(catalog_df: DataFrame, folder: str) -> str:
    """Write a single-row catalog to ``folder``, overwriting any existing one; return its path."""
    return _write_documents(catalog_df, catalog_path(folder))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a single catalog. Raises ``ValueError`` if a list required for detection is missing."""
    catalog_df = spark.read.json(
        str(path), schema=schemas.CATALOG_SCHEMA, multiLine=True
    )
    null_flags = catalog_df.selectExpr(
        *(f"{name} IS NULL" for name in REQUIRED_LISTS)
    ).take(2)
    if len(null_flags) != 1:
        raise ValueError(f"{path} must hold exactly one zone catalog")
    missing_lists = [
        name for name, is_null in zip(REQUIRED_LISTS, null_flags[0]) if is_null
    ]
    if missing_lists:
        raise ValueError(
            f"{path} is unreadable or lacks the zone list(s) {', '.join(missing_lists)}"
        )
    return catalog_df


def write_fleet_catalogs(catalogs_df: DataFrame, folder: str) -> str:
    """Write each catalog to ``folder/fleet_catalogs/fleet_id=N``; return the base path."""
    return _write_documents(
        catalogs_df, join_path(folder, "fleet_catalogs"), ["fleet_id"]
    )


def read_fleet_catalogs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(
        path, schema=f"{schemas.CATALOG_SCHEMA}, fleet_id bigint", multiLine=True
    )


def _write_documents(
    catalogs_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> str:
    data_columns = [name for name in catalogs_df.columns if name not in partition_by]
    document = to_json(
        struct(*data_columns), {"pretty": "true", "ignoreNullFields": "false"}
    )
    replacing_writer(catalogs_df.select(*partition_by, document), partition_by).text(
        path
    )
    return path
