"""CSV and Parquet datasets used to exchange pings, labels and decisions between jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from haulwatch.sources import schemas
from haulwatch.sources.csv_files import read_csv, write_csv
from haulwatch.sources.folders import join_path, glob_paths
from haulwatch.sources.tables import write_table

FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class Dataset:
    """A dataset definition: its base file name, schema and CSV header overrides.

    Set ``by_date`` to partition Parquet output by date.
    """

    name: str
    schema: str
    headings: Mapping[str, str] = field(default_factory=dict)
    by_date: bool = False

    def path(self, folder: str, file_format: str = "csv") -> str:
        if file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {file_format!r}"
            )
        return join_path(folder, f"{self.name}.{file_format}")

    def write(self, df: DataFrame, folder: str, file_format: str = "csv") -> str:
        """Write ``df`` to ``folder``, overwriting existing output, and return the path."""
        path = self.path(folder, file_format)
        if file_format == "csv":
            write_csv(df, folder, self.name, self.headings)
        else:
            write_table(
                df, folder, self.name, ["date"] if self.by_date else [], scattered=False
            )
        return path

    def read(self, spark: SparkSession, path: str, **csv_options: bool) -> DataFrame:
        """Read Parquet if the path ends in ``.parquet``, otherwise CSV, keeping any extra columns.

        Raises ``ValueError`` if a declared column is missing.
        """
        if not str(path).rstrip("/").endswith(".parquet"):
            return read_csv(spark, path, self.schema, self.headings, **csv_options)
        if (
            self.by_date
            and not glob_paths(spark, path, "date=*")
            and glob_paths(spark, path, "_SUCCESS")
        ):
            # An empty partitioned table has no data files to infer the schema from.
            return spark.read.schema(self.schema).parquet(str(path))
        df = spark.read.parquet(str(path))
        expected_schema = StructType.fromDDL(self.schema)
        missing_columns = [
            name for name in expected_schema.names if name not in df.columns
        ]
        if missing_columns:
            raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
        if self.by_date:
            df = df.withColumn("date", col("date").cast("date"))
        extra_fields = [f for f in df.schema if f.name not in expected_schema.names]
        return df.to(StructType(expected_schema.fields + extra_fields))


@dataclass(frozen=True)
class InputNames:
    """File names of the three detection inputs in a data folder."""

    pings: str = "pings.csv"
    catalog: str = "catalog.json"
    labels: str = "labels.csv"


DEFAULT_INPUT_NAMES = InputNames()

PINGS = Dataset("pings", schemas.FIX, {"ts": "timestamp"})
LABELS = Dataset("labels", schemas.LABELS, {"label_date": "date"})
ENRICHED_PINGS = Dataset(
    "enriched_pings",
    f"{schemas.FIX}, {schemas.ENRICHMENT}",
    {"ts": "timestamp"},
    by_date=True,
)
DECISIONS = Dataset("decisions", schemas.DECISIONS)
