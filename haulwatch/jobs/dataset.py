"""Jobs that export and profile the input files for detection."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.operators.catalogs import nest_catalogs
from haulwatch.operators.labels import label_profile
from haulwatch.operators.quality import ping_profile
from haulwatch.operators.reports import beside
from haulwatch.parallel import run_in_parallel
from haulwatch.sources.catalog_files import catalog_path, read_catalog, write_catalog
from haulwatch.sources.datasets import LABELS, PINGS
from haulwatch.sources.schemas import FIX_COLUMNS


def export_dataset(
    pings: DataFrame, raw_labels: DataFrame, places: DataFrame, data_dir: str
) -> None:
    """Write ``pings.csv``, ``labels.csv`` and ``catalog.json``, without cleaning any row."""
    run_in_parallel(
        pings.sparkSession,
        lambda: PINGS.write(pings.select(*FIX_COLUMNS), data_dir),
        lambda: LABELS.write(raw_labels, data_dir),
        lambda: write_catalog(nest_catalogs(places), data_dir),
    )


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the catalog is readable, then return a one-row profile of the pings and labels."""
    read_catalog(spark, catalog_path(data_dir))
    pings = PINGS.read(spark, PINGS.path(data_dir))
    raw_labels = LABELS.read(spark, LABELS.path(data_dir))
    return beside(ping_profile(pings), label_profile(raw_labels))
